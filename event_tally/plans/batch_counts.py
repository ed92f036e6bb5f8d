"""Batch jobs over the landed input events: item steps and windowed totals.

All of them read ``input_events`` with its declared schema; Catalyst prunes
the scan to the columns each job uses and pushes the null and key filters
into it.  The totals jobs shuffle once, on ``(name, window)``, after a
map-side partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from event_tally.operators import items as it
from event_tally.operators.windows import (
    WindowSpec,
    add_slices,
    assign_windows,
    assign_windows_by_column,
    count_classes,
    count_slices,
    format_bounds,
    windowed_counts,
)
from event_tally.plans.settings import window_profiles
from event_tally.session import run_dir
from event_tally.sources.tables import read_table

TUMBLING_20S = WindowSpec(20_000, 20_000)
HOPPING_20S_BY_10S = WindowSpec(20_000, 10_000)
HOPPING_20S_BY_15S = WindowSpec(20_000, 15_000)
DAILY = WindowSpec(86_400_000, 86_400_000)
DAILY_BY_6H = WindowSpec(86_400_000, 21_600_000)
HALF_SECOND_BY_QUARTER = WindowSpec(500, 250)


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "input_events")


def event_time_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed event with a usable time, plus its time in epoch ms."""
    return it.assign_event_time(_events(spark, tables_dir)).select(
        "topic", "partition", "offset", "name", "value", "event_ms", "event_time"
    )


def drop_missing_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed events that carry a client."""
    return it.drop_missing_keys(_events(spark, tables_dir))


def classify_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed event with the class of its integer."""
    return it.with_class(_events(spark, tables_dir)).select(
        "topic", "partition", "offset", "name", "value", "event_time", "class"
    )


def drop_unclassified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed events whose integer falls into a counted class."""
    return it.drop_unclassified(_events(spark, tables_dir)).select(
        "topic", "partition", "offset", "name", "value", "event_time", "class"
    )


def counted_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classified item stream the counter aggregates."""
    return it.counted_items(_events(spark, tables_dir)).select(
        "topic", "partition", "offset", "name", "event_ms", F.col("event_time").alias("timestamp"), "class"
    )


def windowed_items(spark: SparkSession, tables_dir: str, spec: WindowSpec = HOPPING_20S_BY_10S) -> DataFrame:
    """Each counted event once per window containing it, bounds as UTC text."""
    pairs = assign_windows(it.counted_items(_events(spark, tables_dir)), spec)
    return format_bounds(pairs).select("partition", "offset", "name", "class", "window_start", "window_stop")


def class_counts(spark: SparkSession, tables_dir: str, spec: WindowSpec = TUMBLING_20S) -> DataFrame:
    """Final class totals per client and window, no expiry."""
    return windowed_counts(it.counted_items(_events(spark, tables_dir)), spec)


def windowed_class_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The core batch job: totals per client in 20 s tumbling windows.

    Writes the result table and, beside it, the quarantine of events whose
    payload is empty, then returns the written result.  ``out_dir`` defaults
    to a fresh folder under the session's shared checkpoint folder.
    """
    events = _events(spark, tables_dir)
    out = out_dir or run_dir(spark, "windowed_class_counts")
    quarantine = it.invalid_events(events).where(F.col("reason") == "null_payload")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    windowed_counts(it.counted_items(events), TUMBLING_20S).write.mode("overwrite").parquet(f"{out}/result")
    return spark.read.parquet(f"{out}/result")


def daily_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per client per UTC calendar day."""
    return class_counts(spark, tables_dir, DAILY)


def daily_hopping_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per client in one-day windows advancing every six hours."""
    return class_counts(spark, tables_dir, DAILY_BY_6H)


def half_second_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per client in 500 ms windows advancing every 250 ms."""
    return class_counts(spark, tables_dir, HALF_SECOND_BY_QUARTER)


def hopping_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per client in 20 s windows advancing every 15 s."""
    return class_counts(spark, tables_dir, HOPPING_20S_BY_15S)


def client_class_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time class totals per client."""
    return count_classes(it.counted_items(_events(spark, tables_dir)), ["name"])


def replay_safe_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20 s totals counting each (topic, partition, offset) record once.

    Re-delivered copies are exact, so the filter is applied first and only
    the narrow counted items are shuffled for de-duplication.
    """
    items = it.counted_items(_events(spark, tables_dir)).select(
        "topic", "partition", "offset", "name", "event_ms", "class"
    )
    return windowed_counts(items.dropDuplicates(["topic", "partition", "offset"]), TUMBLING_20S)


def invalid_event_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events the counter cannot process, with the reason."""
    return it.invalid_events(_events(spark, tables_dir))


def dropped_event_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of landed events counted and dropped, by first reason."""
    return it.drop_summary(_events(spark, tables_dir))


def profile_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class totals under every valid job profile, tagged with the profile.

    Events are scanned once and counted per client and slice, a stretch that no
    window of any profile cuts.  The slices' totals are then added up for each
    distinct window setting, and profiles of equal windows share the result.
    The validated profiles (a checked, small list) are embedded as literals.
    """
    profiles = window_profiles(read_table(spark, tables_dir, "job_profiles"), require_grace=False)
    items = it.counted_items(_events(spark, tables_dir)).select("name", "event_ms", "class")
    if not profiles:
        return _empty_profile_counts(spark)
    sharing: dict[WindowSpec, list[str]] = {}
    for profile, size, step, _ in profiles:
        sharing.setdefault(WindowSpec(size, step), []).append(profile)
    settings = F.array(*[
        F.struct(F.lit(i).alias("setting"), F.lit(s.size_ms).cast("bigint").alias("size"),
                 F.lit(s.step_ms).cast("bigint").alias("step"))
        for i, s in enumerate(sharing)
    ])
    slices = count_slices(items, ["name"], [*sharing])
    pairs = assign_windows_by_column(slices.select("*", F.inline(settings)), "size", "step")
    counted = add_slices(pairs, ["setting", "name", "window_start_ms", "window_stop_ms"])
    names = F.array(*[F.array(*map(F.lit, profiles)) for profiles in sharing.values()])
    return format_bounds(counted.withColumn("profile", F.explode(F.get(names, F.col("setting"))))).select(
        "profile", "name", "window_start", "window_stop", "fizz", "buzz", "fizz_buzz"
    )


def _empty_profile_counts(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "profile string, name string, window_start string, window_stop string, "
            "fizz bigint, buzz bigint, fizz_buzz bigint"
    )
