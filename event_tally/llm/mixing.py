"""Mixing documents to target domain weights, with soft membership.

Labelled documents tell what each domain looks like.  A naive Bayes classifier
over binned text measures and domain words gives every document a posterior for
each domain, so a document of n tokens counts n * posterior tokens for each.
Projected gradient descent finds nonnegative rates (expected copies of a
document) whose expected domain totals meet the targets.  Of all such rates it
finds those nearest to 1: a rate is 1 plus a weighted sum of the posteriors, held
at 0 or above.

Posteriors are sharpened.  A text in which nothing speaks for a domain would else
keep a share of that domain's prior, and a target below that share could only be
met by dropping nearly every document.

Documents of equal bins have equal posteriors, so a step aggregates cells of
bins, whose number the bins bound, and never moves documents.  A null text has
no tokens.  Without labelled rows, or tokens, every rate is 1.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from event_tally.llm.quality import WHITE, WHITE_CHARS
from event_tally.session import written

#: A word that speaks for a domain is in so many of its labelled documents at least, and in such a share of them.
#: A domain has at least as many labelled documents itself.
LEAST_DOCUMENTS, LEAST_SHARE = 8, 0.001
STEPS, TOLERANCE = 50, 1e-4
#: The power to which posteriors are raised before they are scaled to 1 again.
SHARPNESS = 2.0
#: Lengths of a gradient step that are tried together.
LENGTHS = (1.0, 0.3, 0.1, 0.03)
_SHARES = (0.0, 0.01, 0.03, 0.1, 0.3, 0.6)


@dataclass(frozen=True)
class Mix:
    """Everything that gives a document its rate."""

    domains: tuple[str, ...]
    words: dict[str, list[str]]
    evidence: dict[tuple[str, int], tuple[float, ...]]  # (measure, bin): log-probability by domain
    prior: tuple[float, ...]
    pull: tuple[float, ...]  # what membership in each domain adds to a rate


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _bin(share: Column) -> Column:
    """The number of the share's bin: how many edges it exceeds."""
    return _bound(share, lambda x: sum((F.when(x > edge, 1).otherwise(0) for edge in _SHARES), F.lit(0)))


def _numbers(values: Iterable[float]) -> Column:
    return F.array(*(F.lit(float(v)) for v in values))


def _among(words: str, known: list[str]) -> Column:
    """Those ``words`` that are known; a long list of known words is a hash set that is built once."""
    return F.filter(words, lambda w: w.isin(known))


def _cells(docs: DataFrame, words: dict[str, list[str]]) -> DataFrame:
    """Each row of ``docs`` (as the struct ``row``) with its tokens (_n) and binned measures (_cell)."""
    docs = docs.select(F.struct("*").alias("row"))
    text = F.coalesce("row.text", F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    # A text of white space only leaves one empty word, which isn't counted.
    listed = docs.withColumn("_words", F.split(F.btrim(F.lower(text), F.lit(WHITE_CHARS)), WHITE + "+"))
    listed = listed.withColumn("_distinct", F.array_distinct("_words")).withColumn("_n", F.when(F.get("_words", F.lit(0)) == "", 0).otherwise(F.size("_words")).cast("long"))
    listed = listed.withColumn("_listed", _among("_distinct", sorted({w for known in words.values() for w in known})))
    bins = {
        "marks": _bin((F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>!=+~^_@{}\[\]\\]+", ""))) / chars),
        "capitals": _bin((F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", ""))) / chars),
        "repeats": _bin(1 - F.size("_distinct") / F.size("_words")),
    }
    for i, known in enumerate(words.values()):
        if known:
            bins[f"words{i}"] = F.least(F.size(_among("_listed", known)), F.lit(2))
    cell = F.struct(*(b.cast("int").alias(name) for name, b in bins.items()))
    return listed.select("row", "_n", cell.alias("_cell"))


def _domain_words(labelled: DataFrame, sizes: dict[str, int]) -> dict[str, list[str]]:
    """For each domain, the words whose documents lie there much more often than elsewhere."""
    seen = labelled.select("_domain", F.explode(F.array_distinct(F.split(F.lower("text"), WHITE + "+"))).alias("word")).where("word <> ''")
    within = {d: F.col(f"n{i}") for i, d in enumerate(sizes)}
    counts = seen.groupBy("word").agg(F.count("*").alias("n"), *(F.count_if(F.col("_domain") == d).alias(f"n{i}") for i, d in enumerate(sizes)))
    speaks = {
        d: (n >= max(LEAST_DOCUMENTS, LEAST_SHARE * sizes[d])) & ((n / sizes[d]) / ((F.col("n") - n + 1) / (sum(sizes.values()) - sizes[d] + 1)) > 20)
        for d, n in within.items()
    }
    found = counts.select("word", F.array(*speaks.values()).alias("speaks")).where(F.array_contains("speaks", True)).orderBy("word").collect()
    return {d: [r.word for r in found if r.speaks[i]] for i, d in enumerate(sizes)}


def _posteriors(mix: Mix) -> Column:
    """P(domain) of a row of ``_cells``, as an array."""
    tables = [
        F.get(F.array(*(_numbers(mix.evidence[measure, b]) for b in range(len(_SHARES) + 1))), F.col(f"_cell.{measure}"))
        for measure in dict.fromkeys(m for m, _ in mix.evidence)
    ]
    odds = F.aggregate(F.array(*tables), _numbers(mix.prior), lambda total, row: F.zip_with(total, row, lambda x, y: x + y))
    raised = _bound(odds, lambda all_odds: F.transform(all_odds, lambda o: F.exp(SHARPNESS * (o - F.array_max(all_odds)))))
    return _bound(raised, lambda parts: F.transform(parts, lambda x: x / F.aggregate(parts, F.lit(0.0), lambda a, y: a + y)))


def _rate(pull: Iterable[float]) -> Column:
    """1 plus the pull of the row's posteriors, held at 0 or above."""
    pulled = sum((F.get("_p", F.lit(k)) * float(x) for k, x in enumerate(pull)), F.lit(0.0))
    return F.greatest(F.lit(0.0), 1 + pulled)


def nearest_rates(cells: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """The pull of each domain under which ``cells`` (_n tokens of posteriors _p) have the ``wanted`` shares."""
    share, pull = [F.get("_p", F.lit(k)) for k in range(len(wanted))], np.zeros(len(wanted))
    for _ in range(STEPS):
        now = cells.withColumn("_r", _rate(pull)).agg(
            F.sum("_n"), *(F.sum(F.col("_r") * F.col("_n") * p) for p in share),
            *(F.sum(F.when(F.col("_r") > 0, F.col("_n") * p * q).otherwise(0.0)) for p in share for q in share),
        ).first()
        if not now[0]:
            break
        missing = wanted - np.array(now[1 : 1 + len(wanted)]) / now[0]
        if np.abs(missing).max() < TOLERANCE:
            break
        # The gradient, each direction scaled by how far a unit step moves the totals.
        curvature = np.array(now[1 + len(wanted) :]).reshape(len(wanted), -1) / now[0]
        step = np.linalg.solve(curvature + 1e-6 * np.eye(len(wanted)), missing)
        # Clipped rates bend the way, so the length with the least squared distance is taken.
        tried = [pull + length * step for length in LENGTHS]
        costs = cells.agg(*(F.sum(F.col("_n") * _rate(x) ** 2) for x in tried)).first()
        pull = min(zip(costs, tried, strict=True), key=lambda t: t[0] / now[0] / 2 - wanted @ t[1])[1]
    return pull


def fit(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> tuple[Mix, DataFrame]:
    """Learn the posteriors from ``labelled`` (doc_id, domain) and the rates from all ``docs``.

    Returns the mix, and ``docs`` measured for ``rated`` and ``mixed``: texts are
    measured once, which is most of the work.

    ``targets`` are weights by domain; those of domains with fewer than
    LEAST_DOCUMENTS labelled documents are left out and the others rescaled.  The total number of tokens stays.
    """
    known = labelled.where("doc_id IS NOT NULL AND domain IS NOT NULL").groupBy("doc_id").agg(F.min("domain").alias("_domain")).where(F.col("_domain").isin([*targets]))
    counts = docs.select("doc_id").join(known, "doc_id").groupBy("_domain").count().where(F.col("count") >= LEAST_DOCUMENTS)
    found = {r["_domain"]: r["count"] for r in counts.orderBy("_domain").collect()}
    if not found:
        return Mix((), {}, {}, (), ()), _cells(docs, {})
    domains, known = [*found], known.where(F.col("_domain").isin([*found]))
    words = _domain_words(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(known, "doc_id"), found)
    measured = written(_cells(docs, words), "mixing")
    cells = measured.select("row.doc_id", "_cell").join(known, "doc_id").groupBy("_domain", "_cell").count().collect()
    sizes = np.array([sum(r["count"] for r in cells if r["_domain"] == d) for d in domains], float)
    evidence = {}
    for measure in cells[0]["_cell"].asDict():
        table = np.full((len(_SHARES) + 1, len(domains)), 0.5)
        for r in cells:
            table[r["_cell"][measure], domains.index(r["_domain"])] += r["count"]
        for b, row in enumerate(np.log(table / (sizes + 0.5 * len(table)))):
            evidence[measure, b] = tuple(row.tolist())
    mix = Mix(tuple(domains), words, evidence, tuple(np.log(sizes / sizes.sum()).tolist()), ())

    grouped = written(measured.groupBy("_cell").agg(F.sum("_n").alias("_n")).withColumn("_p", _posteriors(mix)), "mixing")
    wanted = np.array([targets[d] for d in domains]) / sum(targets[d] for d in domains)
    return replace(mix, pull=tuple(nearest_rates(grouped, wanted).tolist())), measured


def rated(measured: DataFrame, mix: Mix) -> DataFrame:
    """Measured documents (``row``) with _n (tokens), _p (posteriors in the order of ``mix.domains``), _r (rate) and _copies.

    A row's copies are its rate, rounded up or down by a hash of its doc_id and
    text so that they meet the rate on average.
    """
    cells = measured.withColumn("_p", _posteriors(mix) if mix.domains else F.array().cast("array<double>")).withColumn("_r", _rate(mix.pull))
    chance = F.pmod(F.xxhash64(F.lit("copies"), "row.doc_id", "row.text"), F.lit(1 << 30)) / (1 << 30)
    return cells.withColumn("_copies", F.floor(F.col("_r") + chance).cast("int")).drop("_cell")


def mixed(measured: DataFrame, mix: Mix) -> DataFrame:
    """Every document as often as its copies say, with its own columns."""
    copies = F.explode(F.array_repeat(F.lit(1), F.col("_copies")))
    return rated(measured, mix).select("row", copies).select("row.*")


def label_domains(labels: DataFrame) -> DataFrame:
    """Domains from quality and toxicity labels: toxic, poor or good."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return labels.select("doc_id", domain.alias("domain"))
