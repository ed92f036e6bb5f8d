"""Continuous jobs over raw topic records: landing, update consumers, whole-job counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from event_tally.operators.windows import WindowSpec
from event_tally.operators.updates import bounds_violations
from event_tally.plans.records import land_records, quarantine_rows
from event_tally.schemas import LANDED_EVENTS, TOPIC_RECORDS, WINDOW_UPDATES
from event_tally.session import run_dir
from event_tally.sources import codec
from event_tally.sources.current_table import CurrentTotalsTable
from event_tally.sources.landing import KeyedAppendTable
from event_tally.sources.registry import Registry
from event_tally.sources.tables import stream_table, table_path
from event_tally.streaming.counts import current_totals
from event_tally.streaming.jobs import start_counting
from event_tally.streaming.runner import finish, per_batch_writer, read_batches, run, start


def _record_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    return stream_table(spark, source, TOPIC_RECORDS, max_files_per_trigger)


def run_landing(spark: SparkSession, source: str, registry: Registry, out_dir: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Land ``keyed-events`` records continuously; returns the landed table."""
    decoded = codec.decode_input_records(_record_stream(spark, source, max_files_per_trigger), registry)

    def handle(batch: DataFrame, batch_id: int) -> None:
        land_records(spark, batch, f"{out_dir}/landed", f"{out_dir}/quarantine", batch_id)

    run(decoded, handle, f"{out_dir}/checkpoint", "append")
    landed = KeyedAppendTable(spark, f"{out_dir}/landed", LANDED_EVENTS).read()
    return landed if landed is not None else spark.createDataFrame(
        [], "topic string, partition int, offset bigint, name string, value int, event_time timestamp, "
            "ingest_time timestamp")


def stream_landing_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Land the keyed-events topic from the raw record stream, each record once."""
    out = out_dir or run_dir(spark, "stream_landing")
    return run_landing(spark, table_path(tables_dir, "topic_records"), Registry.load(spark, tables_dir), out,
                       max_files_per_trigger)


def _current_table(spark: SparkSession, out_dir: str) -> DataFrame:
    current = CurrentTotalsTable(spark, f"{out_dir}/current", extra=[]).read()
    if current is None:
        return spark.createDataFrame([], "partition int, name string, window_start string, window_stop string, "
                                         "fizz int, buzz int, fizz_buzz int, offset bigint")
    return current


def run_latest_per_key(spark: SparkSession, updates: DataFrame, out_dir: str) -> DataFrame:
    """Merge a stream of decoded updates into the current-totals table, batch by batch."""
    table = CurrentTotalsTable(spark, f"{out_dir}/current", extra=[])

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch)

    run(updates, handle, f"{out_dir}/checkpoint", "append")
    return _current_table(spark, out_dir)


def stream_latest_per_key(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Current totals of each window key while reading the update stream continuously."""
    out = out_dir or run_dir(spark, "stream_latest")
    updates = stream_table(spark, table_path(tables_dir, "window_updates"), WINDOW_UPDATES, max_files_per_trigger)
    return run_latest_per_key(spark, updates, out)


def stream_update_stream_consumer(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Decode ``class-totals`` records as they arrive and keep each key's current totals."""
    out = out_dir or run_dir(spark, "stream_consumer")
    registry = Registry.load(spark, tables_dir)
    decoded = codec.decode_output_records(
        _record_stream(spark, table_path(tables_dir, "topic_records"), max_files_per_trigger), registry)
    table = CurrentTotalsTable(spark, f"{out}/current", extra=[])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.where(F.col("status") != "ok").write.mode("overwrite").parquet(
                f"{out}/quarantine/batch_id={batch_id}")
            table.upsert(batch.where(F.col("status") == "ok"))
        finally:
            batch.unpersist()

    run(decoded, handle, f"{out}/checkpoint", "append")
    return _current_table(spark, out)


def run_topic_counts(spark: SparkSession, source: str, registry: Registry, out_dir: str,
                     spec: WindowSpec = WindowSpec(), max_files_per_trigger: int | None = None) -> DataFrame:
    """The whole job over a raw record stream: decode, count with expiry, write framed updates.

    A second query over the same records sets the undecodable ones and the
    tombstones aside.  Returns the current totals.
    """
    records = _record_stream(spark, source, max_files_per_trigger)

    def set_aside(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            quarantine_rows(batch).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
            batch.where(F.col("status") == "tombstone").select("topic", "partition", "offset", "key", "broker_time") \
                .write.mode("overwrite").parquet(f"{out_dir}/tombstones/batch_id={batch_id}")
        finally:
            batch.unpersist()

    counting = start_counting(records, registry, per_batch_writer(f"{out_dir}/changes"), f"{out_dir}/checkpoint", spec)
    unused = codec.decode_input_records(records, registry).where(F.col("status") != "ok")
    aside = start(unused, set_aside, f"{out_dir}/set_aside_checkpoint", "append")
    finish(counting)
    finish(aside)
    return current_totals(spark, out_dir)


def raw_topic_stream_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Final totals of the whole job run continuously over the raw topic records."""
    out = out_dir or run_dir(spark, "stream_topic_counts")
    return run_topic_counts(spark, table_path(tables_dir, "topic_records"), Registry.load(spark, tables_dir), out,
                            max_files_per_trigger=max_files_per_trigger)


__all__ = [
    "stream_landing_ingest",
    "stream_latest_per_key",
    "stream_update_stream_consumer",
    "raw_topic_stream_counts",
    "stream_window_bounds_check",
]


def run_bounds_check(spark: SparkSession, updates: DataFrame, out_dir: str) -> DataFrame:
    """Validate window keys of a stream of decoded updates, writing violations per micro-batch.

    Returns every violating record found so far, each ``(partition, offset)``
    once even when re-delivered in several batches.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        bounds_violations(batch).write.mode("overwrite").parquet(f"{out_dir}/violations/batch_id={batch_id}")

    run(updates, handle, f"{out_dir}/checkpoint", "append")
    found = read_batches(spark, f"{out_dir}/violations",
                         "partition int, offset bigint, name string, window_start string, window_stop string, "
                         "problem string, batch_id bigint")
    if found is None:
        return spark.createDataFrame([], "partition int, offset bigint, name string, window_start string, "
                                         "window_stop string, problem string")
    return found.drop("batch_id").dropDuplicates(["partition", "offset"])


def stream_window_bounds_check(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuous validation of the update stream's window keys (canonical, aligned, one window long)."""
    out = out_dir or run_dir(spark, "stream_bounds")
    updates = stream_table(spark, table_path(tables_dir, "window_updates"), WINDOW_UPDATES, max_files_per_trigger)
    return run_bounds_check(spark, updates, out)
