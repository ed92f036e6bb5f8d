"""Batch replays of the streaming counter's late-data rule.

Stream time per input partition is computed once over the counted items;
window assignment, expiry and totals then follow as in the plain counts.
Two big shuffles: one on ``(topic, partition, offset block)`` for stream
time, one on ``(name, window)`` for the totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from event_tally.functions.timecols import from_epoch_ms
from event_tally.operators import items as it
from event_tally.operators.late import expired, with_stream_time
from event_tally.operators.windows import (
    WindowSpec,
    assign_windows,
    assign_windows_by_column,
    count_classes,
    format_bounds,
)
from event_tally.plans.batch_counts import HOPPING_20S_BY_15S, TUMBLING_20S
from event_tally.plans.settings import window_profiles
from event_tally.sources.tables import read_table

TOTALS = ["fizz", "buzz", "fizz_buzz"]


def timed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted items of ``input_events`` with their partition's stream time."""
    events = read_table(spark, tables_dir, "input_events")
    items = it.counted_items(events).select(
        "topic", "partition", "offset", "name", "event_time", "event_ms", "class"
    )
    return with_stream_time(items)


def replay_counts(timed: DataFrame, spec: WindowSpec, grace_ms: int | None = None) -> DataFrame:
    """Totals per (name, window) of the pairs the late-data rule keeps."""
    grace = spec.default_grace_ms() if grace_ms is None else grace_ms
    pairs = assign_windows(timed.select("name", "event_ms", "stream_ms", "class"), spec)
    kept = pairs.where(~expired(grace=grace))
    counted = count_classes(kept, ["name", "window_start_ms", "window_stop_ms"])
    return format_bounds(counted).select("name", "window_start", "window_stop", *TOTALS)


def late_event_replay_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20 s tumbling totals after the default-grace expiry rule."""
    return replay_counts(timed_items(spark, tables_dir), TUMBLING_20S)


def hopping_late_replay_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20 s windows every 15 s after expiry, each (event, window) pair on its own."""
    return replay_counts(timed_items(spark, tables_dir), HOPPING_20S_BY_15S)


def zero_grace_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20 s tumbling totals when windows close as soon as stream time reaches their end."""
    return replay_counts(timed_items(spark, tables_dir), TUMBLING_20S, grace_ms=0)


def late_dropped_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (event, 20 s window) pair the default grace expires, with the stream time."""
    pairs = assign_windows(timed_items(spark, tables_dir), TUMBLING_20S)
    dropped = pairs.where(expired(grace=TUMBLING_20S.default_grace_ms()))
    return format_bounds(dropped).select(
        "partition", "offset", "name", "class", "event_time", "window_start", "window_stop",
        from_epoch_ms("stream_ms").alias("stream_time"),
    )


def event_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far behind its partition's stream time each counted event arrives."""
    timed = timed_items(spark, tables_dir)
    return timed.select(
        "partition", "offset", "name", "event_time",
        from_epoch_ms("stream_ms").alias("stream_time"),
        (F.col("stream_ms") - F.col("event_ms")).alias("lateness_ms"),
    )


def profile_late_replay_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The late-data rule under every valid job profile, with its own grace.

    Stream time does not depend on the profile, so it is computed once; the
    checked profile list is then embedded as a literal array.
    """
    profiles = window_profiles(read_table(spark, tables_dir, "job_profiles"), require_grace=True)
    if not profiles:
        return spark.createDataFrame(
            [], "profile string, name string, window_start string, window_stop string, "
                "fizz bigint, buzz bigint, fizz_buzz bigint")
    settings = F.array(*[
        F.struct(F.lit(p).alias("profile"), F.lit(size).cast("bigint").alias("size"),
                 F.lit(step).cast("bigint").alias("step"), F.lit(grace).cast("bigint").alias("grace"))
        for p, size, step, grace in profiles
    ])
    timed = timed_items(spark, tables_dir).select("name", "event_ms", "stream_ms", "class")
    tagged = timed.withColumn("_p", F.explode(settings)).select("name", "event_ms", "stream_ms", "class", "_p.*")
    pairs = assign_windows_by_column(tagged, "size", "step")
    kept = pairs.where(~expired(grace=F.col("grace")))
    counted = count_classes(kept, ["profile", "name", "window_start_ms", "window_stop_ms"])
    return format_bounds(counted).select("profile", "name", "window_start", "window_stop", *TOTALS)
