"""Held-out accuracy of the toxicity scores, and odd rows."""

from __future__ import annotations

import random

import numpy as np

from event_tally.llm import toxicity
from event_tally.llm.queries import toxicity_scores


def test_held_out_documents_are_told_apart(spark, tables):
    labels = spark.read.parquet(f"{tables}/labels.parquet").where("toxic IS NOT NULL")
    rows = toxicity_scores(spark, tables).join(labels, "doc_id").collect()
    held = [r for r in rows if r.held_out]
    assert len(held) > 30 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert np.mean([r.predicted == r.toxic for r in held]) >= 0.95


def made_up_documents(n: int) -> list[tuple]:
    """Made-up texts; those with a multiple of 5 as id hold insults made up for the test."""
    rng = random.Random(3)
    plain = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(200)]
    insults = ["grumpole", "snivelwort", "dunderkin"]
    return [(i, " ".join(rng.choices(plain, k=60) + (rng.choices(insults, k=2) if i % 5 == 0 else []))) for i in range(n)]


def test_odd_rows(spark):
    rows = made_up_documents(600)
    docs = spark.createDataFrame([(*r, "x") for r in rows] + [(None, None, "x"), (7, "", "x"), (7, "", "x"), (8, "grumpole " * 50000, "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(3, None), (None, 1), (0, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    got = docs.select("doc_id", "text", toxicity.scorer(model)("text").alias("s")).collect()
    assert len(got) == len(rows) + 4
    for r in got:
        assert (r.s >= 0.5) == any(w in (r.text or "") for w in ("grumpole", "snivelwort", "dunderkin")), r.text


def test_without_labels_every_text_gets_the_prior(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {round(r[0], 6) for r in docs.select(toxicity.scorer(model)("text")).collect()} == {toxicity.PRIOR}
    assert toxicity.train(docs.limit(0), spark.createDataFrame([(1, 1)], "doc_id long, toxic int")).weights == {}


def test_label_model_discounts_voters_that_repeat_each_other():
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.2
    votes = np.stack([np.where(truth, rng.random(4000) < 0.6, rng.random(4000) < 0.002) for _ in range(6)] * 2, axis=1)
    assert ((toxicity.label_posteriors(votes) > 0.5) == truth).mean() > 0.98
