"""Expected domain totals against the targets, and odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from event_tally.llm import mixing

TARGETS = {"good": 0.5, "poor": 0.4, "toxic": 0.1}


def test_expected_totals_meet_the_targets(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = mixing.label_domains(spark.read.parquet(f"{tables}/labels.parquet"))
    mix, measured = mixing.fit(docs, labels, TARGETS)
    rows = mixing.rated(measured, mix).withColumn("doc_id", F.col("row.doc_id")).join(labels, "doc_id", "left").select("_n", "_p", "_r", "_copies", "domain").collect()
    n, p, r = (np.array([x[k] for x in rows]) for k in ("_n", "_p", "_r"))
    assert (r >= 0).all() and np.allclose(p.sum(axis=1), 1)
    assert np.allclose((r * n) @ p / n.sum(), [TARGETS[d] for d in mix.domains], atol=0.002)
    assert abs(sum(x["_copies"] for x in rows) / r.sum() - 1) < 0.1
    told = [mix.domains[int(np.argmax(x["_p"]))] == x["domain"] for x in rows if x["domain"]]
    assert np.mean(told) > 0.85
    kept = mixing.mixed(measured, mix)
    assert kept.columns == docs.columns and kept.count() == sum(x["_copies"] for x in rows)


def test_a_mild_change_keeps_most_documents(spark, tables):
    labels = mixing.label_domains(spark.read.parquet(f"{tables}/labels.parquet"))
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    targets = {"good": 0.9, "poor": 0.09, "toxic": 0.01}
    mix, measured = mixing.fit(docs, labels, targets)
    rows = mixing.rated(measured, mix).select("_n", "_p", "_r", "_copies").collect()
    n, p, r = (np.array([x[k] for x in rows]) for k in ("_n", "_p", "_r"))
    assert np.allclose((r * n) @ p / n.sum(), [targets[d] for d in mix.domains], atol=0.002)
    assert np.mean([x["_copies"] > 0 for x in rows]) > 0.8
    present = n @ p / n.sum()
    assert r.max() < 1.5 * max(targets[d] / x for d, x in zip(mix.domains, present, strict=True))


def test_rates_are_the_nearest_to_one(spark):
    """Against a plain projected gradient descent over every document's own rate."""
    rng = np.random.default_rng(4)
    p, wanted, rates = rng.dirichlet([0.5, 0.3], 300), np.array([0.9, 0.1]), np.ones(300)
    pull = np.zeros(2)
    for _ in range(20_000):
        rates = np.maximum(0, 1 + p @ pull)
        pull += 0.5 * (wanted - rates @ p / 300)
    cells = spark.createDataFrame([(10, x.tolist()) for x in p], "_n long, _p array<double>")
    found = mixing.nearest_rates(cells, wanted)
    assert np.allclose(np.maximum(0, 1 + p @ found), rates, atol=0.01)


def test_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None, 3), (1, None, 3), (None, "", 4), (2, "word " * 30000, 5)], "doc_id long, text string, words int")
    docs = docs.withColumns({"_n": F.lit("x"), "_cell": F.lit(1), "_copies": F.lit(2)})  # names that the fit uses too
    none = spark.createDataFrame([], "doc_id long, domain string")
    for labels in (none, none.union(spark.createDataFrame([(2, "good"), (None, "poor"), (1, None), (1, "other")]))):
        mix, measured = mixing.fit(docs, labels, TARGETS)
        assert {x["_r"] for x in mixing.rated(measured, mix).select(F.round("_r", 6).alias("_r")).collect()} == {1.0}
        assert mixing.fit(docs.limit(0), labels, TARGETS)[0].pull in ((), (0.0,))
    assert mixing.mixed(measured, mix).count() == 4


def test_every_word_that_speaks_for_a_domain_counts(spark):
    """Made-up texts of 90 words that only toxic documents have, each in ten of them."""
    rows = [(i, f"plain text insult{i % 90}", "toxic") for i in range(900)] + [(i, "plain text", "good") for i in range(900, 12_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    mix, measured = mixing.fit(docs.select("doc_id", "text"), docs.select("doc_id", "domain"), {"good": 0.9, "toxic": 0.1})
    assert mix.words == {"good": [], "toxic": sorted(f"insult{i}" for i in range(90))}
    likely = mixing.rated(measured, mix).select("row.doc_id", F.get("_p", F.lit(1)).alias("p")).collect()
    assert all((r.p > 0.5) == (r.doc_id < 900) for r in likely)
