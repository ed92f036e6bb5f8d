"""Batch jobs over raw topic records: decode, encode, quarantine, land, count.

The schema registry is read once per job (a small, size-checked settings
table) and compiled into Column expressions, so decoding is a narrow
projection on the executors.  Jobs that write several outputs from the same
decoded records write them to the shared folder first, so the records are
decoded once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from event_tally.functions.classes import COUNTED_CLASSES
from event_tally.operators import items as it
from event_tally.operators.late import expired, with_stream_time
from event_tally.operators.updates import latest_per_key
from event_tally.operators.windows import WindowSpec, assign_windows, count_classes, format_bounds
from event_tally.plans.running import running_window_totals
from event_tally.schemas import LANDED_EVENTS, RECORD_QUARANTINE
from event_tally.session import run_dir, written
from event_tally.sources import codec
from event_tally.sources.landing import KeyedAppendTable
from event_tally.sources.registry import Registry
from event_tally.sources.tables import read_table, spread_for_cpu

TUMBLING_20S = WindowSpec(20_000, 20_000)
TOTALS = [col for _, col in COUNTED_CLASSES]
# Broker-time block of the running totals, in microseconds.
BROKER_BLOCK_US = 1_000_000


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_for_cpu(read_table(spark, tables_dir, "topic_records"))


def decoded_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``keyed-events`` records with status and decoded fields."""
    return codec.decode_input_records(_records(spark, tables_dir), Registry.load(spark, tables_dir))


def decode_input_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the raw ``keyed-events`` records, each marked ok, tombstone or undecodable."""
    return decoded_input(spark, tables_dir).select(
        "partition", "offset", "status", "name", F.col("value_int").alias("value"),
        "event_time", "origin", "value_schema_id",
    )


def decode_output_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window keys and totals of the raw ``class-totals`` records."""
    d = codec.decode_output_records(_records(spark, tables_dir), Registry.load(spark, tables_dir))
    return d.drop("broker_time")


def undecodable_record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw record whose key or value cannot be decoded, with the first reason."""
    return codec.undecodable_records(_records(spark, tables_dir), Registry.load(spark, tables_dir))


def encode_input_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed input events framed as ``keyed-events`` records."""
    return codec.encode_input_events(read_table(spark, tables_dir, "input_events"))


def encode_output_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded window totals framed as ``class-totals`` records."""
    enc = codec.encode_window_totals(read_table(spark, tables_dir, "window_updates"))
    return enc.select("partition", "offset", F.col("out_key").alias("key"), F.col("out_value").alias("value"))


def schema_usage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Framed fields per topic, field and schema id, with subject and version."""
    return codec.schema_usage(_records(spark, tables_dir), read_table(spark, tables_dir, "schema_registry"))


def landing_rows(decoded: DataFrame) -> DataFrame:
    """Landing form of decoded ``keyed-events`` records that decoded or are tombstones."""
    return decoded.where(F.col("status").isin("ok", "tombstone")).select(
        "topic", "partition", "offset", "name", F.col("value_int").alias("value"), "event_time",
        F.col("broker_time").alias("ingest_time"),
    )


def quarantine_rows(decoded: DataFrame) -> DataFrame:
    """Undecodable ``keyed-events`` records with their raw bytes, status and reason."""
    return decoded.where(F.col("status").isin("bad_key", "bad_value")).select(
        "topic", "partition", "offset", "key", "value", "status", "reason", "broker_time",
    )


def land_records(spark: SparkSession, decoded: DataFrame, landing_path: str, quarantine_path: str,
                 batch_id: int | None = None) -> None:
    """Merge one batch of decoded records into the landing and quarantine tables."""
    KeyedAppendTable(spark, landing_path, LANDED_EVENTS).merge(landing_rows(decoded), batch_id)
    KeyedAppendTable(spark, quarantine_path, RECORD_QUARANTINE).merge(quarantine_rows(decoded), batch_id)


def raw_to_landing_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the ``keyed-events`` topic as a typed table, each record once.

    Writes the landing table and the quarantine of undecodable records under
    ``out_dir`` (a fresh folder under the shared checkpoint folder by
    default) and returns the landed table.
    """
    out = out_dir or run_dir(spark, "landing")
    land_records(spark, written(decoded_input(spark, tables_dir), "decoded"), f"{out}/landed", f"{out}/quarantine")
    return KeyedAppendTable(spark, f"{out}/landed", LANDED_EVENTS).read()


def update_stream_consumer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current totals of each window key from the raw ``class-totals`` records."""
    d = codec.decode_output_records(_records(spark, tables_dir), Registry.load(spark, tables_dir))
    return latest_per_key(d.where(F.col("status") == "ok"))


def counted_wire_items(decoded: DataFrame) -> DataFrame:
    """Counted items of decoded ``keyed-events`` records (status ok only)."""
    ok = decoded.where(F.col("status") == "ok").withColumnRenamed("value_int", "event_value")
    return (
        it.counted_items(ok, value_col="event_value")
        .select("topic", "partition", "offset", "broker_time", "name", "event_ms", "class")
    )


def surviving_pairs(decoded: DataFrame, spec: WindowSpec = TUMBLING_20S, grace_ms: int | None = None,
                    distinct: bool = False) -> DataFrame:
    """(record, window) pairs that the per-partition expiry rule keeps; re-delivered records once if ``distinct``."""
    grace = spec.default_grace_ms() if grace_ms is None else grace_ms
    items = counted_wire_items(decoded)
    timed = with_stream_time(items.dropDuplicates(["topic", "partition", "offset"]) if distinct else items)
    return assign_windows(timed, spec).where(~expired(grace=grace))


def topic_update_stream(decoded: DataFrame) -> DataFrame:
    """One encoded running-total update per surviving (record, window) pair."""
    pairs = surviving_pairs(decoded)
    block = F.expr(f"unix_micros(`broker_time`) div {BROKER_BLOCK_US}")
    totals = running_window_totals(pairs, ["broker_time", "partition", "offset"], block)
    formatted = format_bounds(totals)
    encoded = codec.encode_window_totals(formatted)
    return encoded.select(
        F.col("partition").alias("in_partition"), F.col("offset").alias("in_offset"),
        "name", "window_start", "window_stop", *TOTALS, "out_key", "out_value",
    )


def _write_side_outputs(decoded: DataFrame, out: str) -> None:
    quarantine_rows(decoded).write.mode("overwrite").parquet(f"{out}/quarantine")
    decoded.where(F.col("status") == "tombstone").select(
        "topic", "partition", "offset", "key", "broker_time"
    ).write.mode("overwrite").parquet(f"{out}/tombstones")


def raw_topic_update_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole job on wire records: decode, count with expiry, emit encoded updates.

    Writes quarantined and tombstone records and the encoded update records
    under ``out_dir`` and returns the update records.
    """
    out = out_dir or run_dir(spark, "raw_topic_updates")
    decoded = written(decoded_input(spark, tables_dir), "decoded")
    _write_side_outputs(decoded, out)
    topic_update_stream(decoded).write.mode("overwrite").parquet(f"{out}/updates")
    return spark.read.parquet(f"{out}/updates")


def raw_topic_class_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Final window totals the job leaves in the output topic (last update per key).

    Writes the side outputs and the encoded final totals, and returns the totals.
    """
    out = out_dir or run_dir(spark, "raw_topic_totals")
    decoded = written(decoded_input(spark, tables_dir), "decoded")
    _write_side_outputs(decoded, out)
    counted = count_classes(surviving_pairs(decoded), ["name", "window_start_ms", "window_stop_ms"])
    final = format_bounds(counted).select("name", "window_start", "window_stop", *TOTALS)
    codec.encode_window_totals(final).write.mode("overwrite").parquet(f"{out}/final_totals")
    return spark.read.parquet(f"{out}/final_totals").select("name", "window_start", "window_stop", *TOTALS)


__all__ = [
    "decode_input_records",
    "decode_output_records",
    "undecodable_record_quarantine",
    "encode_input_records",
    "encode_output_records",
    "schema_usage_report",
    "raw_to_landing_ingest",
    "update_stream_consumer",
    "raw_topic_update_stream",
    "raw_topic_class_counts",
]
