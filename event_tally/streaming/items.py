"""Per-record running totals and late-pair side output as continuous jobs.

A micro-batch drops the (row, window) pairs whose window ended more than the
grace period before the largest counted event time of all earlier batches; each
batch notes that time in its own folder.  Published updates are totals, so the
updates of a window's hour tell what the window had before.  They are stored by
hour, and a batch reads those of its own hours only.  A repeated batch
overwrites its own output and reads earlier batches alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from event_tally.functions.classes import COUNTED_CLASSES
from event_tally.operators.late import expired
from event_tally.operators.windows import WindowSpec, assign_windows, format_bounds
from event_tally.plans.running import WINDOW_KEY, arrival_block, running_window_totals
from event_tally.session import run_dir
from event_tally.sources import fs
from event_tally.sources.tables import table_path
from event_tally.streaming.inputs import counted_event_stream
from event_tally.streaming.runner import read_batches, run

TOTALS = [col for _, col in COUNTED_CLASSES]
HOUR_MS = 3_600_000
DROPPED = "partition int, offset bigint, name string, class string, event_time timestamp, window_start string, window_stop string"
UPDATES = ("partition int, offset bigint, name string, window_start_ms bigint, window_stop_ms bigint, "
           "fizz bigint, buzz bigint, fizz_buzz bigint, hour bigint, batch_id bigint")


def _seen_before(spark: SparkSession, path: str, batch_id: int) -> int | None:
    """Largest counted event time of all batches before this one."""
    earlier = [int(c.split("=")[1]) for c in fs.list_children(spark, path) if c.startswith("batch_id=")]
    earlier = [b for b in earlier if b < batch_id]
    return spark.read.schema("seen bigint").parquet(f"{path}/batch_id={max(earlier)}").first()["seen"] if earlier else None


def _totals_before(spark: SparkSession, path: str, pairs: DataFrame, batch_id: int) -> DataFrame:
    """The totals that earlier batches published for windows in the hours of ``pairs``."""
    stored = {*fs.list_children(spark, path)}
    # Hours of the calendar: a century has fewer than a million.
    hours = [f"hour={r[0]}" for r in pairs.select("hour").distinct().collect()] if stored else []
    found = [f"{path}/{h}" for h in hours if h in stored]
    reader = spark.read.schema(UPDATES).option("basePath", path)
    updates = reader.parquet(*found).where(F.col("batch_id") < batch_id) if found else spark.createDataFrame([], UPDATES)
    return updates.groupBy(*WINDOW_KEY).agg(*[F.max(c).alias(f"_before_{c}") for c in TOTALS])


def run_item_outputs(spark: SparkSession, items: DataFrame, out_dir: str, spec: WindowSpec = WindowSpec(),
                     grace_ms: int | None = None, running: bool = True) -> None:
    """Write dropped pairs and, if ``running``, the update after each kept pair, per micro-batch.

    ``items`` is a stream of counted items with partition, offset and ingest_time.
    """
    grace = spec.default_grace_ms() if grace_ms is None else grace_ms

    def publish(kept: DataFrame, batch_id: int) -> None:
        kept = kept.withColumn("hour", F.floor(F.col("window_start_ms") / HOUR_MS))
        before = _totals_before(spark, f"{out_dir}/updates", kept, batch_id)
        totals = running_window_totals(kept, ["ingest_time", "partition", "offset"], arrival_block()).join(before, WINDOW_KEY, "left")
        summed = [(F.col(c) + F.coalesce(F.col(f"_before_{c}"), F.lit(0))).alias(c) for c in TOTALS]
        rows = totals.select("partition", "offset", *WINDOW_KEY, *summed, "hour", F.lit(batch_id).alias("batch_id"))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour", "batch_id").parquet(f"{out_dir}/updates")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            seen = _seen_before(spark, f"{out_dir}/seen", batch_id)
            pairs = assign_windows(batch, spec).withColumn("_seen", F.lit(seen).cast("bigint"))
            late = F.coalesce(expired(stream_col="_seen", grace=grace), F.lit(False))
            dropped = format_bounds(pairs.where(late)).select("partition", "offset", "name", "class", "event_time", "window_start", "window_stop")
            dropped.write.mode("overwrite").parquet(f"{out_dir}/dropped/batch_id={batch_id}")
            if running:
                publish(pairs.where(~late), batch_id)
            largest = batch.agg(F.greatest(F.max("event_ms"), F.lit(seen).cast("bigint")).alias("seen"))
            largest.write.mode("overwrite").parquet(f"{out_dir}/seen/batch_id={batch_id}")
        finally:
            batch.unpersist()

    run(items, handle, f"{out_dir}/checkpoint", "append")


def running_updates(spark: SparkSession, out_dir: str) -> DataFrame:
    """One running-total row per kept pair, over all batches."""
    stored = bool(fs.list_children(spark, f"{out_dir}/updates"))
    updates = spark.read.schema(UPDATES).parquet(f"{out_dir}/updates") if stored else spark.createDataFrame([], UPDATES)
    return format_bounds(updates).select("partition", "offset", "name", "window_start", "window_stop", *TOTALS)


def dropped_pairs(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every (row, window) pair dropped as late, over all batches."""
    dropped = read_batches(spark, f"{out_dir}/dropped")
    return spark.createDataFrame([], DROPPED) if dropped is None else dropped.drop("batch_id")


def stream_running_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Every counted event read from the stream emits its window's new totals."""
    out = out_dir or run_dir(spark, "stream_running")
    run_item_outputs(spark, counted_event_stream(spark, table_path(tables_dir, "input_events"), max_files_per_trigger), out)
    return running_updates(spark, out)


def stream_dropped_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The (event, window) pairs the continuous job drops as late, written per batch."""
    out = out_dir or run_dir(spark, "stream_dropped")
    items = counted_event_stream(spark, table_path(tables_dir, "input_events"), max_files_per_trigger)
    run_item_outputs(spark, items, out, running=False)
    return dropped_pairs(spark, out)
