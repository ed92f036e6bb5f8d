"""The counting job as a continuous query: windowed class totals per micro-batch.

The totals are one stateful aggregation of Spark's, so a micro-batch reads and
writes the state of the windows that it touches.  The watermark follows the
largest event time of the counted rows of all earlier micro-batches, and a
(row, window) pair is dropped when its window ended more than the grace period
before that.  Each micro-batch writes the windows that it changed to its own
folder; the current table is the latest change of every key.

Set ``RocksDBStateStoreProvider`` for large state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from event_tally.functions.classes import COUNTED_CLASSES
from event_tally.functions.timecols import iso_utc
from event_tally.operators.windows import WindowSpec, class_totals
from event_tally.session import run_dir
from event_tally.sources.tables import table_path
from event_tally.streaming.inputs import counted_event_stream
from event_tally.streaming.runner import interrupted_after, latest_by_batch, per_batch_writer, read_batches, run

TOTALS = [col for _, col in COUNTED_CLASSES]
RESULT_KEY = ["name", "window_start", "window_stop"]


def _duration(ms: int) -> str:
    return f"{int(ms)} milliseconds"


def window_column(spec: WindowSpec, ts_col: str = "event_time"):
    """Spark's event-time window (epoch-aligned) for a window spec."""
    if spec.hopping:
        return F.window(ts_col, _duration(spec.size_ms), _duration(spec.step_ms))
    return F.window(ts_col, _duration(spec.size_ms))


def windowed_totals_stream(items: DataFrame, spec: WindowSpec, grace_ms: int | None = None) -> DataFrame:
    """Streaming class totals per (name, window) with watermark expiry.

    ``items`` are counted items (see :func:`event_tally.operators.items.counted_items`).
    """
    grace = spec.default_grace_ms() if grace_ms is None else grace_ms
    windowed = (
        items.withWatermark("event_time", _duration(grace))
        .withColumn("window", window_column(spec))
        .where(F.col("window.start") >= F.timestamp_millis(F.lit(0)))
    )
    totals = windowed.groupBy("name", "window").agg(*class_totals())
    return totals.select(
        "name",
        iso_utc(F.unix_millis("window.start")).alias("window_start"),
        iso_utc(F.unix_millis("window.end")).alias("window_stop"),
        *TOTALS,
    )


def run_stream_counts(spark: SparkSession, source: str, out_dir: str, spec: WindowSpec = WindowSpec(),
                      grace_ms: int | None = None, max_files_per_trigger: int | None = None,
                      interrupt_after: int | None = None) -> DataFrame:
    """Run (or resume) the streaming counts over ``source`` and return the current table.

    ``out_dir`` holds the checkpoint and the per-batch changes; calling again
    with the same ``out_dir`` resumes where the last run ended, also if that was
    within a batch (``interrupt_after`` batches).
    """
    totals = windowed_totals_stream(counted_event_stream(spark, source, max_files_per_trigger), spec, grace_ms)
    write = per_batch_writer(f"{out_dir}/changes")
    run(totals, interrupted_after(write, interrupt_after) if interrupt_after else write, f"{out_dir}/checkpoint")
    return current_totals(spark, out_dir)


def current_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current totals table: every key's latest change."""
    changes = read_batches(spark, f"{out_dir}/changes")
    if changes is None:
        return spark.createDataFrame([], "name string, window_start string, window_stop string, "
                                         "fizz bigint, buzz bigint, fizz_buzz bigint")
    return latest_by_batch(changes, RESULT_KEY, TOTALS)


def stream_class_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The core counts as a continuous job over ``input_events`` (20 s tumbling, default grace)."""
    out = out_dir or run_dir(spark, "stream_counts")
    return run_stream_counts(spark, table_path(tables_dir, "input_events"), out,
                             max_files_per_trigger=max_files_per_trigger)


def stream_hopping_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuous totals over 20 s windows every 15 s, default grace."""
    out = out_dir or run_dir(spark, "stream_hopping")
    return run_stream_counts(spark, table_path(tables_dir, "input_events"), out, WindowSpec(20_000, 15_000),
                             max_files_per_trigger=max_files_per_trigger)


def stream_restart_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stop the continuous counts within their first micro-batch, and resume on the same checkpoint.

    The batch was written but not committed, so the second run repeats it from
    the stored offsets and state, and goes on from there.  Nothing is lost or
    counted twice.
    """
    out = out_dir or run_dir(spark, "stream_restart")
    source = table_path(tables_dir, "input_events")
    run_stream_counts(spark, source, out, max_files_per_trigger=max_files_per_trigger, interrupt_after=1)
    return run_stream_counts(spark, source, out, max_files_per_trigger=max_files_per_trigger)
