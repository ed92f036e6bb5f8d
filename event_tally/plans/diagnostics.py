"""Operational reports over the landed events: lateness per client and hot clients.

Both are plain grouped aggregates with map-side combining, so a client with
a third of all events costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from event_tally.operators import items as it
from event_tally.operators.windows import WindowSpec
from event_tally.plans.late_replay import timed_items
from event_tally.sources.tables import read_table

# Relative accuracy parameter of the lateness percentiles (rank error about 1/accuracy).
PERCENTILE_ACCURACY = 10_000
# Clients listed by the hot-client report.
TOP_CLIENTS = 20


def client_lateness_summary(spark: SparkSession, tables_dir: str, window_ms: int = 20_000) -> DataFrame:
    """Per client: counted events, how many arrive behind stream time, how far, and how many
    the default grace drops from their tumbling window of ``window_ms``.

    ``p50_lateness_ms`` and ``p99_lateness_ms`` are approximate percentiles
    (bounded-size sketches, so no client's values are gathered in one place).
    One aggregate over the events with their stream time.
    """
    spec = WindowSpec(window_ms, window_ms)
    timed = timed_items(spark, tables_dir).withColumn("lateness_ms", F.col("stream_ms") - F.col("event_ms"))
    stop = F.col("event_ms") - F.pmod(F.col("event_ms"), F.lit(window_ms)) + F.lit(window_ms)
    dropped = stop <= F.col("stream_ms") - F.lit(spec.default_grace_ms())
    return timed.groupBy("name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("lateness_ms") > 0).alias("late_events"),
        F.max("lateness_ms").alias("max_lateness_ms"),
        F.percentile_approx("lateness_ms", 0.5, PERCENTILE_ACCURACY).alias("p50_lateness_ms"),
        F.percentile_approx("lateness_ms", 0.99, PERCENTILE_ACCURACY).alias("p99_lateness_ms"),
        F.count_if(dropped).alias("dropped_events"),
    )


def hot_key_report(spark: SparkSession, tables_dir: str, top: int = TOP_CLIENTS) -> DataFrame:
    """The ``top`` clients by number of counted events, with their share and partition spread.

    A top-k report: the limit is the point of the report.  Ties rank by name.
    """
    items = it.counted_items(read_table(spark, tables_dir, "input_events")).select("name", "topic", "partition")
    per_client = items.groupBy("name").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("topic", "partition").alias("partitions"),
    )
    total = items.count()
    ranked = per_client.orderBy(F.desc("events"), F.asc("name")).limit(top)
    share = F.col("events") / F.lit(total) if total else F.lit(None).cast("double")
    rank_order = Window.orderBy(F.desc("events"), F.asc("name"))
    return ranked.select(
        F.row_number().over(rank_order).alias("rank"), "name", "events",
        share.cast("double").alias("share"), "partitions",
    )
