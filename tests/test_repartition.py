"""Moved topics against a plain loop, and the hash against known values."""

from __future__ import annotations

import random
from collections import defaultdict

from builders import at, ts
from pyspark.sql import functions as F

from event_tally.functions.hashing import murmur2
from event_tally.plans.repartition import repartition_keyed_events, repartitioned
from event_tally.schemas import TOPIC_RECORDS

# Signed hashes that producers' partitioners give for these keys.
KNOWN = {b"foobar": -790332482, b"21": -973932308, b"a-little-bit-long-string": -985981536, b"abc": 479470107}


def plain_hash(key: bytes) -> int:
    m, low = 0x5BD1E995, 0xFFFFFFFF
    h = 0x9747B28C ^ len(key)
    whole = len(key) // 4 * 4
    for i in range(0, whole, 4):
        k = int.from_bytes(key[i : i + 4], "little") * m & low
        h = (h * m & low) ^ ((k ^ k >> 24) * m & low)
    if key[whole:]:
        h = (h ^ int.from_bytes(key[whole:], "little")) * m & low
    h = (h ^ h >> 13) * m & low
    return h ^ h >> 15


def moved(rows, partitions):
    """(partition, offset, old partition, old offset) of every distinct record."""
    arrival, new = {}, defaultdict(list)
    for p, o, key, time in sorted({(r[1], r[2], r[3], r[5]) for r in rows}, key=lambda r: r[:2]):
        arrival[p] = max(time, arrival.get(p, time))
        new[((plain_hash(key) & 0x7FFFFFFF) if key is not None else p) % partitions].append((arrival[p], p, o))
    return sorted((n, i, p, o) for n, found in new.items() for i, (_, p, o) in enumerate(sorted(found)))


def test_hash(spark):
    rng = random.Random(2)
    keys = [*KNOWN, b"", *(rng.randbytes(n) for n in range(40))]
    got = spark.createDataFrame([(k,) for k in [*keys, None]], "key binary").select("key", murmur2("key").alias("h")).collect()
    assert [r.h for r in got] == [*map(plain_hash, keys), None]
    assert all(plain_hash(k) == h % 2**32 for k, h in KNOWN.items())


def test_moved_records(spark):
    rng = random.Random(5)
    rows = [("keyed-events", p, 3 * o, rng.choice([None, b"", b"hot", b"hot", rng.randbytes(5)]), rng.choice([None, b"v"]), ts(at(o + rng.randrange(-40, 40))), 0) for p in range(5) for o in range(200)]
    # A broker clock that runs ahead makes all later records of its partition arrive at once.
    rows[300] = (*rows[300][:5], ts(at(9999)), 0)
    copies = rows + rng.sample(rows, 300)
    rng.shuffle(copies)
    got = repartitioned(spark.createDataFrame(copies, TOPIC_RECORDS).repartition(7), 6)
    assert sorted((r.partition, r.offset, r.old_partition, r.old_offset) for r in got.collect()) == moved(rows, 6)


def test_whole_topic_moves_unchanged(spark, odd_tables, tmp_path):
    got = repartition_keyed_events(spark, odd_tables, str(tmp_path))
    old = spark.read.parquet(f"{odd_tables}/topic_records.parquet").where("topic = 'keyed-events'")
    rows = [("", r.partition, r.offset, None if r.key is None else bytes(r.key), None, r.broker_time) for r in old.collect()]
    assert sorted((r.partition, r.offset, r.old_partition, r.old_offset) for r in got.collect()) == moved(rows, 24)
    content = ["key", "value", "broker_time"]
    before = old.select("partition", "offset", *content).distinct()
    after = got.select(F.col("old_partition").alias("partition"), F.col("old_offset").alias("offset"), *content)
    assert before.exceptAll(after).count() == after.exceptAll(before).count() == 0
