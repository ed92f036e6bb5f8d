"""Shards of nearly equal bytes with gapless slots, and odd rows."""

from __future__ import annotations

import zlib
from collections import defaultdict

import pytest

from event_tally.llm.sharding import sharded


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_shards_are_even_and_slots_gapless(spark, shards):
    texts = [None, "", "é"] + [f"text {i} " * (i % 50 + 1) for i in range(900)] + ["one hot text"] * 500
    docs = spark.createDataFrame([(i % 1400, t, ["en", "de", None][i % 3], "x") for i, t in enumerate(texts)], "doc_id long, text string, lang string, shard string")
    rows = sharded(docs, shards).collect()
    assert sorted((r.size, r.text_crc32) for r in rows) == sorted((len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for t in texts)
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert sorted(sizes) == [*range(shards)]
    assert all(sorted(s) == [*range(len(s))] for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 4 * max(r.size for r in rows)


def test_few_and_no_documents(spark):
    schema = "doc_id long, text string, lang string"
    assert sharded(spark.createDataFrame([], schema), 8).count() == 0
    assert {(r.slot >= 0, 0 <= r.shard < 8) for r in sharded(spark.createDataFrame([(None, None, None)] * 3, schema), 8).collect()} == {(True, True)}
