"""Removed bytes against a brute-force search."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from event_tally.llm.repeated_passages import _repeated_runs, without_repeats


def brute_force(texts: list[bytes], width: int = 100) -> list[tuple]:
    seen, out = set(), []
    for text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - width + 1):
            window = text[i : i + width]
            if window in seen:
                gone[i : i + width] = [True] * width
            seen.add(window)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone, strict=True) if not g)))
    return out


def test_removed_bytes_equal_brute_force(spark):
    rng = random.Random(11)
    draw = lambda n: "".join(rng.choices("abcdefé \n", k=n))
    shared = [draw(rng.randrange(80, 400)) for _ in range(12)]
    texts = [None, "", "a", "x" * 99, "x" * 100, "x" * 101, "ab" * 400, draw(3000)]
    for _ in range(150):
        texts.append("".join(rng.choice([draw(rng.randrange(150)), rng.choice(shared)[rng.randrange(40) :]]) for _ in range(rng.randrange(1, 7))))
    texts += [texts[7]] * 20 + [texts[7][:1500] + "!" + texts[7][1500:]] * 3
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(docs).collect()}
    assert got == dict(enumerate(brute_force([(t or "").encode() for t in texts])))


def test_repeated_rows_and_no_documents(spark):
    docs = spark.createDataFrame([(5, "long enough " * 20), (5, "long enough " * 20), (None, "long enough " * 20)], "doc_id long, text string")
    assert sorted(r.n_removed for r in without_repeats(docs).collect())[1:] == [240, 240]
    assert without_repeats(docs.limit(0)).count() == 0


def test_a_very_common_run_does_not_meet_in_one_group(spark):
    docs = spark.range(2000, numPartitions=2).select(F.col("id").alias("row"), (-F.col("id")).alias("doc_id"), F.lit("a common line, " * 10).alias("text"))
    groups = _repeated_runs(docs).groupBy("run", "again").count()
    assert groups.agg(F.max("count")).first()[0] < 100
    cut = {r.doc_id: r.n_removed for r in without_repeats(docs.drop("row")).collect()}
    assert [i for i, n in cut.items() if n < 150] == [-1999]
