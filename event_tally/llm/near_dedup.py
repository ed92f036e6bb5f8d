"""Near-duplicates by BagMinHash signatures of five-word shingle bags.

A shingle that occurs w times weighs w.  The weight axis is cut into dyadic
intervals [0, 1), [1, 2), [2, 4), ..., each with a Poisson process whose points
have a time, a register and a place on the axis; a text takes the points below
its weights, and each register keeps its earliest.  Two registers agree with
the probability of the weighted Jaccard similarity.  Only the points that can
still be earliest are drawn, so long texts need little more than one each.

Bands of registers put texts into buckets, and exact bag overlap decides: texts
are linked from THRESHOLD on, and links join into classes over all bands.  First
every text of a bucket meets the bucket's representative, the one with the most
company in all its buckets, as an original has more of it than its copies.  That
joins most texts of a large bucket into one class.  Then all texts of a bucket that
are still in different classes meet, however many they are: large buckets are cut
into blocks, and each pair of blocks is a piece of work of its own.  Pairs whose
registers rule out the threshold aren't read.  Texts with equal bags form one node.

A null text is empty, and empty texts are copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from event_tally.llm import shingles
from event_tally.llm.components import smallest_members
from event_tally.llm.exact_dedup import in_bitmap, without
from event_tally.session import written

THRESHOLD = 0.8
BANDS, ROWS = 16, 4
REGISTERS = BANDS * ROWS
#: How many registers of texts at the threshold agree, save one pair in some hundred thousands.
LEAST_AGREEING = 36
#: Texts in a block of a large bucket, and their bytes, at most on average.
BLOCK, BLOCK_BYTES = 1000, 4_000_000
#: Cells are compared together up to about this many bytes of text, one cell at least.
CELLS_BYTES = 1_000_000


def signatures(keys: np.ndarray, counts: np.ndarray, rows: int) -> np.ndarray:
    """Registers (rows by REGISTERS, 32 bits each) of bags as ``shingles.bags`` returns them."""
    levels = 1 + np.ceil(np.log2(counts)).astype(np.int64)
    item = np.repeat(np.arange(len(keys)), levels)
    level = np.arange(len(item)) - np.repeat(np.cumsum(levels) - levels, levels)
    start = np.where(level == 0, 0, 1 << np.maximum(level - 1, 0))
    width = np.maximum(start, 1)
    row = (keys >> np.uint64(48)).astype(np.int64)[item]
    weight = counts[item]
    seed = shingles.mixed((keys[item] << np.uint64(16)) + level.astype(np.uint64), 1)
    time, best, turn = np.zeros(len(item)), np.full(rows * REGISTERS, np.inf), 0
    while len(row):
        drawn = shingles.mixed(seed, 2 + turn)
        time = time - np.log(((drawn >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53) / width
        other = shingles.mixed(drawn, 0)
        place = start + ((other >> np.uint64(32)) % width.astype(np.uint64)).astype(np.int64)
        taken = place < weight
        np.minimum.at(best, (row * REGISTERS + (other % np.uint64(REGISTERS)).astype(np.int64))[taken], time[taken])
        left = time < best.reshape(rows, REGISTERS).max(axis=1)[row]
        row, weight, seed, time, start, width = (x[left] for x in (row, weight, seed, time, start, width))
        turn += 1
    return best.astype(np.float32).view(np.uint32).reshape(rows, REGISTERS)


def _band_keys(registers: np.ndarray) -> np.ndarray:
    """A 64-bit key for each row and band."""
    bands = registers.reshape(len(registers), BANDS, ROWS).astype(np.uint64)
    key = np.zeros(bands.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        key = shingles.mixed(key ^ bands[:, :, i], i + 1)
    return key.view(np.int64)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Key, doc_id, a digest of the bag, the band keys and a byte of each register of each text."""
    for batch in batches:
        for a, b, data, offsets in shingles.portions(batch.column(2)):
            keys, counts, sizes = shingles.bags(data, offsets)
            row = (keys >> np.uint64(48)).astype(np.int64)
            starts = np.searchsorted(row, np.arange(b - a))
            parts = shingles.mixed((keys << np.uint64(16)) ^ counts.astype(np.uint64), 9)
            bag = shingles.mixed(np.add.reduceat(parts, starts) + sizes.astype(np.uint64)).view(np.int64)
            registers = signatures(keys, counts, b - a)
            bands, sketch = _band_keys(registers), shingles.mixed(registers.astype(np.uint64)).astype(np.uint8)
            sketches = pa.Array.from_buffers(pa.binary(REGISTERS), b - a, [None, pa.py_buffer(sketch.tobytes())]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[a:b], batch.column(1)[a:b], pa.array(bag), pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel()), sketches],
                ["key", "doc_id", "bag", "bands", "sketch"],
            )


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = pa.array(shingles.similarities(batch.column(2), batch.column(3)) >= THRESHOLD)
        yield pa.RecordBatch.from_arrays([batch.column(0).filter(near), batch.column(1).filter(near)], ["a", "b"])


def row_key() -> Column:
    """Names a row by its doc_id and text; rows that agree in both share it."""
    return F.xxhash64("doc_id", "text")


def _bytes_of(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, REGISTERS)


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs a and b whose registers (one, other) don't rule out the threshold."""
    for batch in batches:
        agreeing = (_bytes_of(batch.column(2)) == _bytes_of(batch.column(3))).sum(axis=1)
        near = pa.array(agreeing >= LEAST_AGREEING)
        yield pa.RecordBatch.from_arrays([batch.column(0).filter(near), batch.column(1).filter(near)], ["a", "b"])


def _near_in_cells(texts: pa.Array, cell: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether each pair of rows of one cell is similar; holds the bags of few cells at once."""
    before = np.concatenate([[0], np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)])
    part = before[np.searchsorted(cell, cell[one])] // CELLS_BYTES
    order, near = np.argsort(part, kind="stable"), np.zeros(len(one), bool)
    for pairs in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
        near[pairs] = shingles.similarities_within(texts, one[pairs], other[pairs]) >= THRESHOLD
    return near


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All links between different classes, from rows (cell, block, meets, key, class, sketch, text) in the order of cells."""
    kept = None
    for batch in batches:
        rows = *(batch.column(i).to_numpy() for i in range(5)), _bytes_of(batch.column(5))
        new, rows = len(kept[0]) if kept else 0, [np.concatenate(p) for p in zip(kept, rows, strict=True)] if kept else rows
        texts = pa.concat_arrays([kept_texts, batch.column(6)]) if kept else batch.column(6)
        cell, block, meets, key, group, sketch = rows
        back, at, found = 1, np.arange(max(new, 1), len(cell)), [np.empty((2, 0), np.int64)]
        while len(at := at[cell[at] == cell[at - back]]):
            one = at[(block[at] == meets[at - back]) & (group[at] != group[at - back])]
            one = one[(sketch[one] == sketch[one - back]).sum(axis=1) >= LEAST_AGREEING]
            found.append(np.stack([one, one - back]))
            back += 1
            at = at[at >= back]
        one, other = np.concatenate(found, axis=1)
        near = _near_in_cells(texts, cell, one, other)
        one, other = key[one[near]], key[other[near]]
        yield pa.RecordBatch.from_arrays([pa.array(np.maximum(one, other)), pa.array(np.minimum(one, other))], ["a", "b"])
        last = np.searchsorted(cell, cell[-1]) if len(cell) else 0
        kept, kept_texts = [r[last:].copy() for r in rows], texts.take(pa.array(np.arange(last, len(cell))))


def _members(nodes: DataFrame) -> DataFrame:
    """Band, key, company and sketch of each node in each bucket that it shares."""
    members = nodes.select("key", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = members.join(sizes, "band")
    company = members.groupBy("key").agg(F.sum("size").alias("company"))
    return members.select("band", "key").join(company.join(nodes.select("key", "sketch"), "key"), "key")


def _in_cells(members: DataFrame, texts: DataFrame) -> DataFrame:
    """The members of buckets with several classes, once for each block of their bucket, their own included.

    The texts of two blocks, or of one, share a cell.
    """
    mixed = members.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    members = written(members.join(mixed.select("band"), "band", "left_semi").join(texts, "key"), "near_dedup")
    sizes = members.groupBy("band").agg(F.ceil(F.greatest(F.count("*") / BLOCK, F.sum(F.octet_length("text")) / BLOCK_BYTES, F.lit(1))).alias("blocks"))
    placed = members.join(sizes, "band").withColumn("block", F.pmod(F.xxhash64("key"), "blocks"))
    placed = placed.withColumn("meets", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cell = F.xxhash64("band", F.least("block", "meets"), F.greatest("block", "meets"))
    return placed.select(cell.alias("cell"), "block", "meets", "key", "class", "sketch", "text")


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those pairs (a, b) whose texts are similar."""
    one, other = (texts.select(F.col("key").alias(k), F.col("text").alias(t)) for k, t in (("a", "one"), ("b", "other")))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other").mapInArrow(_similar, "a long, b long")


def _joined(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """node and first of every node that is linked with one of a smaller key."""
    members = written(_members(nodes), "near_dedup")
    needed = members.select("key").distinct()
    wanted = in_bitmap(needed.select(F.col("key").alias("digest")))
    texts = written(texts.where(wanted(F.col("key"))).join(needed, "key", "left_semi").dropDuplicates(["key"]), "near_dedup")
    first = written(members.groupBy("band").agg(F.max(F.struct("company", "key", "sketch")).alias("r")).select("band", "r.key", "r.sketch"), "near_dedup")
    led = members.join(first.select("band", F.col("key").alias("lead"), F.col("sketch").alias("other")), "band").where("key <> lead")
    led = led.select(F.greatest("key", "lead").alias("a"), F.least("key", "lead").alias("b"), "sketch", "other")
    joined = smallest_members(_linked(led.mapInArrow(_likely, "a long, b long").distinct(), texts))
    left = members.join(first.select("band", "key"), ["band", "key"], "left_anti").join(joined.withColumnRenamed("node", "key"), "key", "left")
    cells = _in_cells(left.select("band", "key", F.coalesce("first", "key").alias("class"), "sketch"), texts)
    links = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(_met, "a long, b long")
    return smallest_members(links.unionByName(joined.select(F.col("node").alias("a"), F.col("first").alias("b"))))


def near_classes(docs: DataFrame) -> DataFrame:
    """key, doc_id, first (the key of the class's first row) and class_id (its smallest doc_id) of every row."""
    ids = docs.schema["doc_id"].dataType.simpleString()
    described = written(docs.select(row_key().alias("key"), "doc_id", "text").mapInArrow(_described, f"key long, doc_id {ids}, bag long, bands array<long>, sketch binary"), "near_dedup")
    nodes = described.groupBy("bag").agg(F.min_by(F.struct("key", "bands", "sketch"), "key").alias("n")).select("n.*")
    joined = _joined(nodes, docs.select(row_key().alias("key"), "text"))
    heads = described.groupBy("bag").agg(F.min("key").alias("node"))
    placed = described.select("key", "doc_id", "bag").join(heads, "bag").join(joined, "node", "left").select("key", "doc_id", F.coalesce("first", "node").alias("class"))
    placed = written(placed, "near_dedup")
    named = placed.groupBy("class").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("f"), F.count("*").alias("class_size"))
    return placed.join(named, "class").select("key", "doc_id", F.col("f.key").alias("first"), F.col("f.doc_id").alias("class_id"), "class_size")


def keep_first(docs: DataFrame) -> DataFrame:
    """One document of each class, that of the smallest doc_id, with the columns of ``docs``.

    Rows that repeat both doc_id and text all stay or all go; exact
    de-duplication before this step removes them.
    """
    going = near_classes(docs).where("key <> first").select(F.struct("doc_id", "key").alias("key")).distinct()
    return without(docs, F.struct("doc_id", row_key().alias("key")), written(going, "near_dedup"))
