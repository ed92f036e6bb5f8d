"""Toxicity scores by weak supervision.

Voters are lexicon words and word-beginning patterns that labelled documents
suggest.  A generative label model finds, from how the voters agree, how often
each one fires on toxic and on clean texts and which voters repeat each other;
its posteriors are the labels of a linear classifier, which scores every text.

Only the label fit uses a sample: at most LABELLED_ROWS documents of either
label, those with the smallest hashes of their ids.  Null and empty texts have
no words and get the score of a text in which nothing speaks for toxicity.
Without labelled rows, every text gets the prior.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled documents of each label that a fit reads.
LABELLED_ROWS = 6000
#: A voter or feature is in so many sampled documents at least.
LEAST_DOCUMENTS = 5
#: Its share of toxic and of clean documents differs by so many standard errors at least.
LEAST_EVIDENCE = 5
MOST_VOTERS = 256
MOST_FEATURES = 1024
#: Lengths of the word beginnings that patterns look for.
BEGINNINGS = (4, 5, 6)
PRIOR = 0.1
PENALTY = 1e-3

_WORD = re.compile(r"\w+")


def signs(word: str) -> list[str]:
    """The word itself and its beginnings, marked by a star."""
    return [word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) >= n)]


def _signs_of(text: str | None) -> set[str]:
    return {s for w in {*_WORD.findall((text or "").lower())} for s in signs(w)}


@dataclass(frozen=True)
class LinearModel:
    """Weights by word or word beginning; a text's evidence is the sum over its distinct signs."""

    weights: dict[str, float]
    bias: float


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> DataFrame:
    """text and toxic of at most ``rows`` documents of each label."""
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for k in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("text", "toxic")


def _sign_counts(sample: DataFrame) -> list:
    """How many toxic and clean sampled documents have each sign that separates them."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found[toxic > 0].update(_signs_of(text))
        names = [*(found[0] | found[1])]
        yield pa.RecordBatch.from_pydict({"sign": pa.array(names, pa.string()), "clean": pa.array([found[0][s] for s in names], pa.int64()), "toxic": pa.array([found[1][s] for s in names], pa.int64())})

    counts = sample.mapInArrow(counted, "sign string, clean long, toxic long").groupBy("sign").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    n = {r.bad: r["count"] for r in sample.groupBy((F.col("toxic") > 0).alias("bad")).count().collect()}
    if len(n) < 2:
        return []
    toxic, clean = F.col("toxic"), F.col("clean")
    by_chance = F.sqrt((toxic + clean) / sum(n.values()) * (1 / n[True] + 1 / n[False]))
    return (
        counts.where(toxic + clean >= LEAST_DOCUMENTS)
        .withColumn("evidence", (toxic / n[True] - clean / n[False]) / by_chance)
        .where(F.abs("evidence") >= LEAST_EVIDENCE).orderBy(F.desc(F.abs("evidence")), "sign").limit(MOST_FEATURES).collect()
    )


def choose_voters(candidates: list[str]) -> list[str]:
    """Signs, strongest first, without those that a chosen beginning covers or that begin like a chosen sign."""
    chosen: list[str] = []
    for sign in candidates:
        stem = sign.rstrip("*")
        if len(chosen) < MOST_VOTERS and not any(stem.startswith(c.rstrip("*")) or c.startswith(stem) for c in chosen):
            chosen.append(sign)
    return chosen


def _presence(sample: DataFrame, names: list[str]) -> np.ndarray:
    """Documents by signs: whether a sampled document has the sign."""
    number = {s: i for i, s in enumerate(names)}

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [sorted(number[s] for s in _signs_of(t) if s in number) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_pydict({"signs": pa.array(rows, pa.list_(pa.int32()))})

    rows = sample.select("text").mapInArrow(present, "signs array<int>").collect()
    out = np.zeros((len(rows), len(names)), bool)
    for i, r in enumerate(rows):
        out[i, r.signs] = True
    return out


def label_posteriors(votes: np.ndarray, steps: int = 12) -> np.ndarray:
    """P(toxic) of each row of ``votes`` by expectation maximisation, without labels.

    Each voter has a firing rate on toxic and on clean rows.  One that doesn't
    fire abstains (a word of another language says nothing), but a row on which
    all abstain is judged by how often that happens.  Voters whose votes follow each
    other beyond what the label explains share one vote where they fire together.
    """
    fired, silent = votes.astype(float), ~votes.any(axis=1)
    posterior = np.where(fired.any(axis=1), 0.9, 0.02)
    for _ in range(steps):
        toxic, clean = posterior.sum() + 1e-9, (1 - posterior).sum() + 1e-9
        on_toxic = (posterior @ fired + 0.5) / (toxic + 10)
        on_clean = ((1 - posterior) @ fired + 0.01) / (clean + 10)
        rest = fired - np.outer(posterior, on_toxic) - np.outer(1 - posterior, on_clean)
        spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        correlation = (rest.T @ rest) / np.outer(spread, spread)
        repeated = np.maximum(1, fired @ np.where(correlation > 0.2, correlation, 0))
        silence = np.log((posterior @ silent + 0.01) / (toxic + 10)) - np.log(((1 - posterior) @ silent + 0.01) / (clean + 10))
        prior = np.clip(toxic / len(fired), 0.01, 0.99)
        odds = np.log(prior / (1 - prior)) + (fired / repeated) @ np.log(on_toxic / on_clean) + silent * silence
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def _fit_linear(present: np.ndarray, target: np.ndarray, steps: int = 200) -> tuple[np.ndarray, float]:
    """Logistic regression on posterior labels; both classes weigh the same.

    The absolute-weight penalty keeps words that merely come along with others at 0.
    """
    x = present.astype(np.float32)
    weight = np.where(target > 0.5, 0.5 / max(1, (target > 0.5).sum()), 0.5 / max(1, (target <= 0.5).sum())).astype(np.float32)
    w, b, speed, speed_b = np.zeros(x.shape[1], np.float32), 0.0, np.zeros(x.shape[1], np.float32), 0.0
    for _ in range(steps):
        error = weight * (1 / (1 + np.exp(-(x @ w + b))) - target)
        speed, speed_b = 0.8 * speed - x.T @ error, 0.8 * speed_b - error.sum()
        moved = w + speed
        w, b = np.sign(moved) * np.maximum(np.abs(moved) - PENALTY, 0), b + speed_b
    return w, float(b)


def train(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> LinearModel:
    """Fit the label model and the classifier on the labelled documents."""
    sample = labelled_sample(docs, labels, rows).persist()
    try:
        found = _sign_counts(sample)
        voters = choose_voters([r.sign for r in found if r.evidence > 0 and r.toxic > 20 * r.clean])
        if not voters:
            return LinearModel({}, float(np.log(PRIOR / (1 - PRIOR))))
        names = voters + [r.sign for r in found if r.sign not in {*voters}]
        present = _presence(sample, names)
    finally:
        sample.unpersist()
    target = label_posteriors(present[:, : len(voters)])
    weights, bias = _fit_linear(present, target)
    return LinearModel({s: float(w) for s, w in zip(names, weights, strict=True) if abs(w) > 1e-3}, bias)


def scorer(model: LinearModel) -> Callable[[str | Column], Column]:
    """A column function: the score (0 to 1) of a text column; whole texts are read, and nothing else."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weights, seen, odds = model.weights, {}, []
        for text in (t.as_py() for t in texts):
            found: set[str] = set()
            for word in {*_WORD.findall((text or "").lower())}:
                if (hits := seen.get(word)) is None:
                    if len(seen) > 50_000:
                        seen.clear()
                    hits = seen[word] = tuple(s for s in signs(word) if s in weights)
                found.update(hits)
            odds.append(model.bias + sum(weights[s] for s in sorted(found)))
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(odds, float), -500, 500))))

    return score
