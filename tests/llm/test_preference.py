"""Held-out accuracy of the quality ranking, the preference fit, and odd rows."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import functions as F

from event_tally.llm import preference
from event_tally.llm.queries import quality_ranking


def test_held_out_documents_are_told_apart(spark, tables):
    labels = spark.read.parquet(f"{tables}/labels.parquet").where("quality IS NOT NULL")
    rows = quality_ranking(spark, tables).join(labels, "doc_id").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    held = [r for r in rows if r.held_out]
    assert len(held) > 50 and np.mean([r.predicted == r.quality for r in held]) >= 0.95


def test_preferences_recover_the_scores_behind_them():
    rng = np.random.default_rng(5)
    truth = np.array([1.5, -1.0, 0.0])
    one, other = rng.normal(size=(2, 20_000, 3))
    first = rng.random(20_000) < 1 / (1 + np.exp((other - one) @ truth))
    better, worse = np.where(first[:, None], one, other), np.where(first[:, None], other, one)
    assert np.abs(preference.fit_preferences(better, worse) - truth).max() < 0.1


def test_every_labelled_document_counts(spark):
    # Made-up texts: 9,000 good ones, and 9,000 poor ones of which a third only shout.
    shout = [i % 3 == 0 for i in range(9_000)]
    docs = [(i, "plain words here " + str(i), 1) for i in range(9_000)] + [(9_000 + i, "LOUD WORDS HERE" if s else "plain ### here " + str(i), 0) for i, s in enumerate(shout)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, quality int")
    model = preference.train(frame, frame)
    measured = np.array([preference.measures(t) for _, t, _ in docs])
    assert np.allclose(model.centre, measured.mean(axis=0)) and np.allclose(model.scale, measured.std(axis=0) + 1e-6)
    assert (model.strengths(measured) < model.bound).sum() == 9_000


def test_pairs_use_every_document_and_no_pair_twice(spark):
    for n_good, n_poor in ((6, 4), (1, 30), (40, 3), (12, 12)):
        good, poor = (spark.range(n).select(F.col("id").alias("doc_id"), F.col("id").alias("m")).repartition(3) for n in (n_good, n_poor))
        met = [tuple(r) for r in preference.pairs(good, poor, n_good, n_poor).collect()]
        assert len({*met}) == len(met) == min(n_good * n_poor, max(n_good, n_poor, 8 * min(n_good, n_poor)))
        assert {a for a, _ in met} == {*range(n_good)} and {b for _, b in met} == {*range(n_poor)}


def test_scores_in_order(spark):
    values = [0.5] * 7 + [-1e9, 1e9, 0.1, 0.1 + 2**-56, 0.3]
    scores = spark.createDataFrame([(v,) for v in values], "s double")
    assert [preference.in_order(scores, i) for i in range(len(values))] == sorted(values)


def test_odd_rows(spark):
    good = [(i, " ".join(f"word{(i * 7 + k * k) % 997}" for k in range(60)), 1) for i in range(0, 300, 2)]
    poor = [(i, "### $$$ same same same " * (1 + i % 9), 0) for i in range(1, 300, 2)]
    odd = [(None, None), (1000, ""), (1000, ""), (1001, "$ same " * 300_000), (1002, " \t\n")]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in good + poor] + [(*r, None) for r in odd], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, q) for i, _, q in good + poor] + [(0, 1), (None, 0), (5, None)], "doc_id long, quality int")
    model = preference.train(docs, labels)
    got = {r.doc_id: r.s for r in docs.select("doc_id", preference.scorer(model)("text").alias("s")).collect()}
    assert len(got) == 304 and all(0 <= s <= 1 for s in got.values())
    assert all((got[i] >= preference.BOUND) == (q == 1) for i, _, q in good + poor) and got[1001] < preference.BOUND


def test_without_both_labels_every_text_is_at_the_bound(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, 1)]):
        model = preference.train(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert [r[0] for r in docs.select(preference.scorer(model)("text")).collect()] == [preference.BOUND] * 2
