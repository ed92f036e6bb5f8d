"""Synthetic events: exact counts and ranges, monotone times, repeatable draws."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from event_tally.schemas import PRODUCER_CONFIGS
from event_tally.sources.generator import synthetic_events
from event_tally.streaming.generator import GeneratorStream

START = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)


def configs(spark):
    return spark.createDataFrame([
        (1, "client-a", "keyed-events", 300, 3000, START, 250),
        (2, "client-b", "keyed-events", None, None, START, 7),
        (3, None, "keyed-events", 300, 3000, START, 5),
        (4, "client-d", "keyed-events", 0, 3000, START, 5),
        (5, "client-e", "keyed-events", 300, 0, START, 5),
        (6, "None", "keyed-events", 15, 1, START, 40),
        (7, "client-g", "keyed-events", 300, 3000, START, 0),
    ], PRODUCER_CONFIGS)


def test_counts_ranges_and_order(spark):
    ev = synthetic_events(configs(spark), seed=5, block_size=16).cache()
    counts = {r["producer_id"]: (r["n"], r["lo"], r["hi"]) for r in
              ev.groupBy("producer_id").agg(F.count("*").alias("n"), F.min("seq").alias("lo"),
                                            F.max("seq").alias("hi")).collect()}
    assert counts == {1: (250, 1, 250), 2: (7, 1, 7), 6: (40, 1, 40)}
    w = Window.partitionBy("producer_id").orderBy("seq")
    gaps = ev.withColumn("prev", F.coalesce(F.lag("event_time").over(w), F.lit(START)))
    gaps = gaps.withColumn("gap_ms", (F.unix_micros("event_time") - F.unix_micros("prev")) / 1000)
    bounds = {1: (300, 3000), 2: (300, 3000), 6: (15, 1)}
    for r in gaps.collect():
        max_value, max_delay = bounds[r["producer_id"]]
        assert 0 <= r["value"] < max_value
        assert 0 <= r["gap_ms"] < max_delay
    assert {r["name"] for r in ev.collect()} == {"client-a", "client-b", "None"}


def test_same_seed_same_rows_whatever_the_blocks(spark):
    a = synthetic_events(configs(spark), seed=9, block_size=8)
    b = synthetic_events(configs(spark), seed=9, block_size=1000, num_partitions=3)
    c = synthetic_events(configs(spark), seed=10, block_size=8)
    assert _rows(a) == _rows(b)
    assert _rows(a) != _rows(c)


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_topic_offsets_follow_event_time_without_gaps(spark, tmp_path):
    topic = str(tmp_path / "topic")
    stream = GeneratorStream(spark, configs(spark), str(tmp_path / "out"), topic_dir=topic, topic_partitions=2)
    stream(configs(spark), 0)
    rows = spark.read.parquet(topic).select("partition", "offset", "broker_time").orderBy("partition", "offset").collect()
    assert rows and len(rows) == stream.events().count()
    for one, other in zip(rows, rows[1:], strict=False):
        if one.partition == other.partition:
            assert other.offset == one.offset + 1 and other.broker_time >= one.broker_time
        else:
            assert other.offset == 0


def test_topic_records_are_framed_where_they_are_numbered(spark, tmp_path):
    stream = GeneratorStream(spark, configs(spark), str(tmp_path / "out"))
    plan = stream._topic_records(synthetic_events(configs(spark)).localCheckpoint(), 0)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1
