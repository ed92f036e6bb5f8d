"""K-d tree partitioning of documents into shards of nearly equal bytes.

A node is cut at its byte-weighted median along the metadata dimension in which
its documents spread most, until every leaf holds its share.  A median is found
by descending through the digits of an ordered key: each pass sums bytes by the
next digit on the executors, and the driver sees at most one row for each node
and digit.

The key is the dimension's value, then the text's checksum, then a hash of the
doc_id, so equal texts lie side by side and only a group that straddles a cut is
split.  A null text has no bytes; a null dimension counts as the lowest value.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from event_tally.session import written

#: Bits of a digit of the ordered key, and of the whole key: value 16, checksum 20, doc_id 20.
DIGIT, KEY = 14, 56
#: Rows that one task numbers together.
ROWS_NUMBERED = 20_000


def metadata() -> dict[str, Column]:
    """Dimensions of a documents table, each from 0 to 1: language, length in log scale, and line length."""
    size = F.octet_length(F.coalesce("text", F.lit("")))
    lines = size - F.length(F.translate(F.coalesce("text", F.lit("")), "\n", "")) + 1
    return {
        "lang": F.coalesce(F.crc32("lang") / 2**32, F.lit(0.0)),
        "size": F.least(F.log2(size + 1) / 32, F.lit(1.0)),
        "line": F.least(F.log2(size / F.greatest(lines, F.lit(1)) + 1) / 32, F.lit(1.0)),
    }


def _keyed(docs: DataFrame, dimensions: dict[str, Column]) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.array(*dimensions.values()).alias("at"))
    tail = F.shiftleft(F.shiftright("text_crc32", 12), 20) + F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(1 << 20))
    keys = F.transform("at", lambda v: F.shiftleft(F.floor(v * 65535).cast("long"), 40))
    return rows.withColumn("_tail", tail).withColumn("keys", F.transform(keys, lambda k: k + F.col("_tail"))).drop("_tail").withColumn("node", F.lit(0))


def _cuts(rows: DataFrame, leaves: dict[int, int]) -> dict[int, tuple[int, int]]:
    """The dimension and the last key on the lower side, for each node of two leaves or more."""
    n = len(rows.select("at").first()["at"])
    spread = rows.where(F.col("node").isin([*leaves])).groupBy("node").agg(F.sum("size").alias("bytes"), *(F.stddev_pop(F.col("at")[i]).alias(f"s{i}") for i in range(n))).collect()
    widest = {r.node: max(range(n), key=lambda i: r[f"s{i}"]) for r in spread}
    left = {r.node: r.bytes * (leaves[r.node] // 2) / leaves[r.node] for r in spread}
    prefix = dict.fromkeys(widest, 0)
    chosen = F.create_map(*(F.lit(x) for pair in widest.items() for x in pair))
    keyed = rows.where(F.col("node").isin([*widest])).withColumn("key", F.element_at("keys", F.element_at(chosen, F.col("node")) + 1))
    for shift in range(KEY - DIGIT, -1, -DIGIT):
        known = F.create_map(*(F.lit(x) for pair in prefix.items() for x in pair))
        digits = (
            keyed.where(F.shiftright("key", shift + DIGIT) == F.element_at(known, F.col("node")))
            .groupBy("node", F.shiftright("key", shift).alias("digit")).agg(F.sum("size").alias("bytes")).collect()
        )
        for node in prefix:
            own = sorted((r.digit, r.bytes) for r in digits if r.node == node)
            sums = np.cumsum([b for _, b in own])
            i = min(int(np.searchsorted(sums, left[node])), len(own) - 1)
            left[node] -= int(sums[i]) - own[i][1]
            prefix[node] = own[i][0]
    return {node: (widest[node], key) for node, key in prefix.items()}


def sharded(docs: DataFrame, shards: int, dimensions: dict[str, Column] | None = None) -> DataFrame:
    """doc_id, size, text_crc32, shard (from 0) and slot (gapless from 0 in each shard) of every row."""
    rows = base = written(_keyed(docs, dimensions or metadata()), "sharding")
    leaves, first = {0: shards}, {0: 0}
    while (open_nodes := {k: v for k, v in leaves.items() if v > 1}) and not base.isEmpty():
        cuts = _cuts(rows, open_nodes)
        moved = F.col("node")
        for node, (dimension, key) in cuts.items():
            moved = F.when((F.col("node") == node) & (F.col("keys")[dimension] > key), 2 * node + 2).when(F.col("node") == node, 2 * node + 1).otherwise(moved)
        for node, n in open_nodes.items():
            start = first.pop(node)
            del leaves[node]
            if node in cuts:
                leaves |= {2 * node + 1: n // 2, 2 * node + 2: n - n // 2}
                first |= {2 * node + 1: start, 2 * node + 2: start + n // 2}
        rows = written(rows.withColumn("node", moved.cast("int")), "sharding")
    number = F.create_map(*(F.lit(x) for pair in first.items() for x in pair))
    return _numbered(rows.select("doc_id", "size", "text_crc32", F.element_at(number, F.col("node")).alias("shard")))


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with their slots; a task numbers one block of a shard, and blocks are offset by those before."""
    blocks = rows.count() // ROWS_NUMBERED + 1
    dealt = written(rows.withColumn("row", F.monotonically_increasing_id()).withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks))), "sharding")
    sizes = dealt.groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = sizes.selectExpr("shard", "block", "sum(n) OVER (PARTITION BY shard ORDER BY block) - n AS before")
    within = dealt.selectExpr("*", "row_number() OVER (PARTITION BY shard, block ORDER BY row) - 1 AS place")
    return within.join(before, ["shard", "block"]).select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).cast("long").alias("slot"))
