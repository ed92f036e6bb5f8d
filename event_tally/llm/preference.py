"""Quality scores by pairwise preference, after Bradley and Terry.

The probability that one document is preferred to another is the logistic
function of the difference of their scores, and a score is linear in measures
of the text: symbols, capitals, digits, repeated words, phrases and lines,
length.  Fitting needs no scale of quality, only pairs of which one is better:
here each document of the rarer label with several of the other, and every
labelled document with at least one.  The quantile of the scores below which as
many labelled documents lie as are poor is the bound, and a text at the bound
scores BOUND.

Documents, pairs and scores stay in tables; each step of the fit adds up sums
over all pairs.  Null and empty texts have no words and are scored like other
short texts.  Without documents of both labels every text scores BOUND.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, islice
from math import lcm
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from event_tally.session import written

#: The score of a text at the bound between poor and good.
BOUND = 0.7
#: In how many pairs at least each document of the rarer label meets one of the other.
PAIRS = 8
PENALTY, STEPS, SETTLED = 1e-3, 30, 1e-9
#: Clipping of centred and scaled measures.
FARTHEST = 8
#: Into how many parts each pass cuts the range of scores that holds a quantile.
PARTS = 1000

_SYMBOLS, _CAPITALS, _DIGITS = b"#$%&*+/<=>@[\\]^_`{|}~", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"
_CHUNK, _PHRASE = 100, 5
MEASURES = ("symbols", "exclamations", "capitals", "digits", "doubled words", "repeated words", "repeated phrases", "repeated lines", "shortness", "word length")


def measures(text: str | None) -> list[float]:
    """The MEASURES of one text; shares enter by their root, so that small ones count."""
    data = (text or "").encode("utf-8", "replace")
    words, size = data.split(), max(1, len(data))
    n = max(1, len(words))
    shares = [(len(data) - len(data.translate(None, group))) / size for group in (_SYMBOLS, b"!?", _CAPITALS, _DIGITS)]
    shares.append(sum(map(eq, words, islice(words, 1, None))) / n)
    shares.append(1 - sum(len({*words[i : i + _CHUNK]}) for i in range(0, len(words), _CHUNK)) / n if words else 0)
    phrases = len(words) - _PHRASE + 1
    shares.append(1 - len({*zip(*(islice(words, i, None) for i in range(_PHRASE)), strict=False)}) / phrases if phrases > 0 else 0)
    lines = [line for line in data.split(b"\n") if line.strip()]
    shares.append(1 - len({*lines}) / max(1, len(lines)))
    return [*(s**0.5 for s in shares), 1 / n, np.log(sum(map(len, words)) / n + 1)]


@dataclass(frozen=True)
class Ranking:
    """Weights of the centred and scaled measures, and the score at the bound."""

    centre: tuple[float, ...]
    scale: tuple[float, ...]
    weights: tuple[float, ...]
    bound: float

    def strengths(self, measured: np.ndarray) -> np.ndarray:
        """Scores on the scale whose differences are log-odds of preference."""
        return np.clip((measured - self.centre) / self.scale, -FARTHEST, FARTHEST) @ np.array(self.weights)


def _sums(difference: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Over all pairs: their number, the slope of the log-likelihood, and its curvature row by row."""
    doubt = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
    curve = (difference * (doubt * (1 - doubt))[:, None]).T @ difference
    return np.concatenate([[len(difference)], difference.T @ doubt, curve.ravel()])


def _climbed(sums: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The most likely weights, by Newton's steps on what ``sums`` gives for weights."""
    weights = np.zeros(size)
    for _ in range(STEPS):
        total = sums(weights)
        slope = total[1 : size + 1] / total[0] - PENALTY * weights
        step = np.linalg.solve(total[size + 1 :].reshape(size, size) / total[0] + PENALTY * np.eye(size), slope)
        weights += step / max(1, np.abs(step).max())
        if np.abs(step).max() < SETTLED:
            break
    return weights


def fit_preferences(better: np.ndarray, worse: np.ndarray) -> np.ndarray:
    """Weights under which row i of ``better`` is most likely preferred to row i of ``worse``."""
    return _climbed(lambda weights: _sums(better - worse, weights), better.shape[1])


def _fit_table(pairs: DataFrame) -> np.ndarray:
    """As :func:`fit_preferences`, for a table of differences ``d``."""
    def sums(weights: np.ndarray) -> np.ndarray:
        def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(_sums(b.column(0).flatten().to_numpy().reshape(len(b), -1), weights) for b in batches if len(b))
            if np.ndim(total):
                yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], ["s"])

        return sum(np.array(r.s) for r in pairs.mapInArrow(added, "s array<double>").toLocalIterator())

    return _climbed(sums, len(MEASURES))


def _numbered(rows: DataFrame) -> DataFrame:
    """``m`` of all rows, in an order without meaning, with ``number`` from 0 on without gaps."""
    placed = written(rows.orderBy(F.xxhash64("doc_id"), "doc_id").select("m", F.monotonically_increasing_id().alias("row")), "preference")
    part, place = F.shiftright("row", 33), F.col("row").bitwiseAND((1 << 33) - 1)
    sizes = placed.groupBy(part.alias("part")).count().orderBy("part").collect()
    starts = placed.sparkSession.createDataFrame([*zip((r.part for r in sizes), accumulate((r["count"] for r in sizes), initial=0), strict=False)], "part long, start long")
    return placed.withColumn("part", part).join(F.broadcast(starts), "part").select("m", (F.col("start") + place).alias("number"))


def pairs(good: DataFrame, poor: DataFrame, n_good: int, n_poor: int) -> DataFrame:
    """Good and poor documents that are compared (their ``m``); every document takes part, no pair comes twice."""
    many = min(n_good * n_poor, max(n_good, n_poor, PAIRS * min(n_good, n_poor)))
    # Both numbers go round; after a common multiple of both lengths the second starts one further on.
    turn = F.floor(F.col("id") / lcm(n_good, n_poor))
    drawn = good.sparkSession.range(many).select((F.col("id") % n_good).alias("a"), ((F.col("id") + turn) % n_poor).alias("b"))
    one, other = _numbered(good).withColumnsRenamed({"m": "good", "number": "a"}), _numbered(poor).withColumnsRenamed({"m": "poor", "number": "b"})
    return drawn.join(one, "a").join(other, "b").select("good", "poor")


def in_order(scores: DataFrame, place: int) -> float:
    """The score ``s`` that has ``place`` rows before it when all are sorted."""
    low, high = scores.agg(F.min("s"), F.max("s")).first()
    before = 0
    while low < high:
        part = F.floor((F.col("s") - low) / (high - low) * PARTS).alias("part")
        found = scores.where(F.col("s").between(low, high)).groupBy(part).agg(F.count("*").alias("n"), F.min("s").alias("low"), F.max("s").alias("high"))
        for r in found.orderBy("part").collect():
            if before + r.n > place:
                low, high = r.low, r.high
                break
            before += r.n
    return low


def train(docs: DataFrame, labels: DataFrame) -> Ranking | None:
    """Learn from all ``docs`` with a row in ``labels`` (doc_id, quality); None without both labels."""
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
    # Measures are small, so they are joined instead of the texts.
    found = written(docs.select("doc_id", _measured("text").alias("m")).join(known, "doc_id"), "preference")
    counts = {r.good: r["count"] for r in found.groupBy("good").count().collect()}
    if len(counts) < 2:
        return None
    each = range(len(MEASURES))
    spread = found.agg(*(F.avg(F.col("m")[i]) for i in each), *(F.stddev_pop(F.col("m")[i]) for i in each)).first()
    centre, scale = spread[: len(each)], [s + 1e-6 for s in spread[len(each) :]]

    def scaled(m: str, i: int) -> Column:
        return F.greatest(F.least((F.col(m)[i] - centre[i]) / scale[i], F.lit(float(FARTHEST))), F.lit(-float(FARTHEST)))

    compared = pairs(found.where("good"), found.where("NOT good"), counts[True], counts[False])
    weights = _fit_table(written(compared.select(F.array(*(scaled("good", i) - scaled("poor", i) for i in each)).alias("d")), "preference")).tolist()
    scores = written(found.select(reduce(Column.__add__, (scaled("m", i) * weights[i] for i in each)).alias("s")), "preference")
    bound = (in_order(scores, counts[False] - 1) + in_order(scores, counts[False])) / 2
    return Ranking(tuple(centre), tuple(scale), tuple(weights), bound)


@F.pandas_udf(ArrayType(DoubleType()))
def _measured(texts: pd.Series) -> pd.Series:
    return texts.map(measures, na_action=None)


def scorer(model: Ranking | None) -> Callable[[str | Column], Column]:
    """A column function: the score (0 to 1) of a text column, at least BOUND where the text passes."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if model is None or not len(texts):
            return pd.Series(BOUND, index=texts.index)
        above = model.strengths(np.array([measures(t) for t in texts])) - model.bound
        return pd.Series(BOUND / (BOUND + (1 - BOUND) * np.exp(-np.clip(above, -500, 500))))

    return score
