"""Exact de-duplication against an immutable snapshot, screened by binary-fuse filters.

A snapshot's distinct digests are dealt into buckets, and each bucket gets a
static binary-fuse filter (about nine bits a digest).  Digests of an incoming
batch meet only their bucket's filter.  Those it lets through are joined with
the snapshot's exact buckets; duplicates inside the batch are grouped on their
own.  Every group of two or more is then checked byte by byte.

Texts are equal when they are identical after each run of white space became
one space; a null text counts as empty.  The row with the smallest doc_id of a
group stays, rows without a doc_id come last, and of repeated rows one stays.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from event_tally.session import written

if TYPE_CHECKING:
    import pandas as pd

#: Digests in a bucket, and so in one filter, on average.
DIGESTS_PER_FILTER = 8192
#: Bits of the map that spares texts without a copy the shuffle of the byte check; a multiple of 32.
BITMAP_BITS = 1 << 22

_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit finaliser over ``keys``, another one for each seed."""
    x = keys + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * _ODD[1]
    x = (x ^ (x >> np.uint64(27))) * _ODD[2]
    return x ^ (x >> np.uint64(31))


def _slots(hashes: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """Three slots of each hash, in consecutive segments."""
    first = (hashes >> np.uint64(40)) % np.uint64(segments)
    within = [(hashes >> np.uint64(s)) & np.uint64(segment - 1) for s in (0, 13, 26)]
    return np.stack([(first + np.uint64(i)) * np.uint64(segment) + w for i, w in enumerate(within)]).astype(np.int64)


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * _ODD[0]) >> np.uint64(56)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> bytes:
    """A binary-fuse filter of distinct 64-bit ``keys``: three numbers, then a byte per slot."""
    n = len(keys)
    segment = 1 << int(np.clip(np.log(max(n, 2)) / np.log(3.33) + 2.25, 2, 13))
    slots = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 2))) + 8
    segments = max(1, int(np.ceil(slots / segment)) - 2)
    for seed in range(1000):
        if seed % 20 == 19:
            segments += 1 + segments // 20
        hashes = _mixed(keys, seed)
        at = _slots(hashes, segment, segments)
        size = (segments + 2) * segment
        degree = np.bincount(at.ravel(), minlength=size)
        owners = np.zeros(size, np.int64)  # sum of the numbers of the keys at a slot
        np.add.at(owners, at.ravel(), np.tile(np.arange(n), 3))
        peeled: list[tuple[np.ndarray, np.ndarray]] = []
        left = n
        while left and len(free := np.flatnonzero(degree == 1)):
            who, first = np.unique(owners[free], return_index=True)
            peeled.append((who, free[first]))
            np.subtract.at(degree, at[:, who].ravel(), 1)
            np.subtract.at(owners, at[:, who].ravel(), np.tile(who, 3))
            left -= len(who)
        if not left:
            table, prints = np.zeros(size, np.uint8), _fingerprints(hashes)
            for who, slot in reversed(peeled):
                others = table[at[0, who]] ^ table[at[1, who]] ^ table[at[2, who]]
                table[slot] = prints[who] ^ others ^ table[slot]
            return np.array([seed, segment, segments], np.int64).tobytes() + table.tobytes()
    raise ValueError("the keys of a filter must be distinct")


def may_contain(built: bytes, keys: np.ndarray) -> np.ndarray:
    """False where a key is certainly not in the filter."""
    seed, segment, segments = np.frombuffer(built[:24], np.int64).tolist()
    table, hashes = np.frombuffer(built[24:], np.uint8), _mixed(keys, seed)
    at = _slots(hashes, segment, segments)
    return (table[at[0]] ^ table[at[1]] ^ table[at[2]]) == _fingerprints(hashes)


def normalised(text: str | Column) -> Column:
    """The text with each run of white space as one space."""
    return F.regexp_replace(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def index_snapshot(digests: DataFrame, buckets: int) -> DataFrame:
    """A filter for each bucket of the snapshot's distinct digests: bucket, built."""
    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        import pandas as pd  # here only: workers that need Arrow alone stay smaller

        return pd.DataFrame({"bucket": [key[0]], "built": [build_filter(rows["key"].unique().astype(np.int64).view(np.uint64))]})

    return digests.select(_bucket(buckets), _key()).groupBy("bucket").applyInPandas(build, "bucket long, built binary")


def screen(digests: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """Those incoming digests that their bucket's filter lets through."""
    def passed(rows: pd.DataFrame, built: pd.DataFrame) -> pd.DataFrame:
        import pandas as pd

        if rows.empty or built.empty:
            return pd.DataFrame({"digest": pd.Series([], dtype=object)})
        return rows.loc[may_contain(built["built"].iloc[0], rows["key"].to_numpy(np.int64).view(np.uint64)), ["digest"]]

    incoming = digests.select(_bucket(buckets), _key(), "digest")
    return incoming.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(passed, "digest string")


def _key() -> Column:
    return F.xxhash64("digest").alias("key")


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("bucket"), "digest"), F.lit(buckets)).alias("bucket")


def in_bitmap(digests: DataFrame, bits: int = BITMAP_BITS) -> Callable[[Column], Column]:
    """A column function that is true for the given digests, and for few others while the bitmap is sparse.

    The bitmap has a fixed size, whatever the number of digests.
    """
    place = F.pmod(F.xxhash64("digest"), F.lit(bits))
    words = digests.select((place / 32).cast("long").alias("word"), F.expr("shiftleft(1L, CAST(pmod(xxhash64(digest), 32) AS INT))").alias("bit"))
    table = np.zeros(bits // 32, np.uint32)
    for word, bit in words.groupBy("word").agg(F.bit_or("bit")).toLocalIterator():
        table[word] = bit
    shared = digests.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("boolean")
    def found(keys: pa.Array) -> pa.Array:
        at = keys.to_numpy(zero_copy_only=False) % bits
        return pa.array((shared.value[at // 32] >> (at % 32).astype(np.uint32)) & 1 == 1)

    return lambda digest: found(F.xxhash64(digest))


def _groups(rows: DataFrame) -> DataFrame:
    """Distinct digests with the row to keep and the number of rows; combined before the shuffle."""
    return rows.groupBy("digest").agg(F.min("rank").alias("first"), F.count("*").alias("n"))


def find_copies(docs: DataFrame, in_snapshot: Column) -> DataFrame:
    """Every row of ``docs`` with the row of equal text that stays.

    ``in_snapshot`` says which rows the snapshot holds; the others are the
    incoming batch.  Returns row (long, the order of reading), doc_id, keep_id,
    group_size, kept and digest (SHA-256 of the normalised text, lowercase hex).
    """
    rows = written(
        docs.select("doc_id", "text", in_snapshot.alias("old")).select(
            F.monotonically_increasing_id().alias("row"), "doc_id",
            F.coalesce("old", F.lit(False)).alias("old"), F.sha2(normalised("text"), 256).alias("digest"),
        ), "exact_dedup",
    )
    ranked = rows.withColumn("rank", F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row"))
    old, new = written(_groups(ranked.where("old")), "exact_dedup"), written(_groups(ranked.where("NOT old")), "exact_dedup")
    buckets = old.count() // DIGESTS_PER_FILTER + 1
    positives = screen(new, index_snapshot(old, buckets), buckets)
    known = positives.join(new, "digest").join(old.select("digest", F.col("first").alias("old_first"), F.col("n").alias("old_n")), "digest")
    across = known.select("digest", F.least("first", "old_first").alias("first"), (F.col("n") + F.col("old_n")).alias("n"))
    within = old.unionByName(new).where("n > 1").join(across, "digest", "left_anti")
    copied = written(across.unionByName(within), "exact_dedup")

    texts = docs.select(normalised("text").alias("text")).withColumn("digest", F.sha2("text", 256)).where(in_bitmap(copied)(F.col("digest")))
    checked = (
        texts.join(copied.select("digest"), "digest", "left_semi").groupBy("digest", "text").agg(F.count("*").alias("same"))
        .groupBy("digest").agg(F.count("*").alias("texts"))
        .select("digest", F.when(F.col("texts") == 1, True).otherwise(F.raise_error(F.concat(F.lit("different texts share the digest "), "digest"))).alias("checked"))
    )
    groups = copied.join(checked, "digest").where("checked").select("digest", "first", "n")
    return rows.join(groups, "digest", "left").select(
        "row", "doc_id",
        F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"),
        "digest",
    )


def older_half(docs: DataFrame) -> Column:
    """The half of the doc_id range that came first, as the snapshot of a first run."""
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    return F.col("doc_id") <= F.lit(None if low is None else (low + high) // 2)


def keep_first(docs: DataFrame, in_snapshot: Column) -> DataFrame:
    """One document of each text, that of the smallest doc_id, with the columns of ``docs``.

    Documents that go are joined away by doc_id and digest; of rows that repeat
    both, one stays.
    """
    found = find_copies(docs, in_snapshot)
    going = found.groupBy("doc_id", "digest").agg(F.max("kept").alias("stays"), F.count("*").alias("same")).where("NOT stays OR same > 1")
    going = written(going.select(F.struct("doc_id", "digest").alias("key"), "stays"), "exact_dedup")
    key = F.struct("doc_id", F.sha2(normalised("text"), 256).alias("digest"))
    keyed = docs.select(F.struct("*").alias("row"), key.alias("key"))
    again = going.where("stays").select("key")
    maybe = in_bitmap(again.select(F.col("key").alias("digest")))
    repeated = keyed.where(maybe(F.col("key"))).join(again, "key", "left_semi").dropDuplicates(["key"])
    return without(docs, key, going.select("key")).unionByName(repeated.select("row.*"))


def without(docs: DataFrame, key: Column, going: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is in ``going``; only rows that the bitmap can't clear are shuffled."""
    maybe = in_bitmap(going.select(F.col("key").alias("digest")))
    marked = docs.select(F.struct("*").alias("row"), key.alias("key")).withColumn("maybe", maybe(F.col("key")))
    checked = marked.where("maybe").join(going, "key", "left_anti")
    return marked.where("NOT maybe").select("row.*").unionByName(checked.select("row.*"))
