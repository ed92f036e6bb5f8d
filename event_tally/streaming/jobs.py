"""The whole counting job on topic records, started from its profile.

A job reads framed records from its input topic, counts classes per client and
window, and publishes every changed total as a framed record.  Where records
come from and where they go are arguments: a stream with the ``topic_records``
columns and a function of (batch, batch id).  :mod:`event_tally.sources.kafka`
gives both for live topics, a folder of parquet records serves as a topic too.
Progress and totals are in the job's checkpoint, so a restarted job goes on where
it stopped, whatever its reset policy.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from event_tally.operators.windows import WindowSpec
from event_tally.plans.records import counted_wire_items
from event_tally.plans.settings import valid_profiles
from event_tally.schemas import TOPIC_RECORDS
from event_tally.session import run_dir
from event_tally.sources import codec, fs, kafka
from event_tally.sources.registry import Registry
from event_tally.sources.tables import read_table, stream_table, table_path
from event_tally.streaming.counts import TOTALS, current_totals, windowed_totals_stream
from event_tally.streaming.runner import Handler, finish, per_batch_writer, start

#: When the jobs of :func:`profile_counting_jobs` first start.
FIRST_START = dt.datetime(2025, 6, 9, tzinfo=dt.timezone.utc)
RESULT = ("profile string, application_id string, output_topic string, name string, window_start string, "
          "window_stop string, fizz bigint, buzz bigint, fizz_buzz bigint")


def start_counting(records: DataFrame, registry: Registry, publish: Handler, checkpoint: str,
                   spec: WindowSpec = WindowSpec(), grace_ms: int | None = None, query_name: str | None = None,
                   input_topic: str = codec.INPUT_TOPIC, processing_time: str | None = None) -> StreamingQuery:
    """Start counting a stream of topic records.

    ``publish`` gets, per micro-batch, the changed totals with their framed
    record (``key``, ``value``).  Records that don't decode take no part.
    """
    decoded = codec.decode_input_records(records, registry, input_topic)
    items = counted_wire_items(decoded).withColumn("event_time", F.timestamp_millis("event_ms"))
    totals = codec.encode_window_totals(windowed_totals_stream(items, spec, grace_ms))
    totals = totals.withColumnsRenamed({"out_key": "key", "out_value": "value"})
    return start(totals, publish, checkpoint, query_name=query_name, processing_time=processing_time)


def job_dir(out_dir: str, profile: str) -> str:
    return f"{out_dir}/{quote(profile, safe='')}"


def start_profile_jobs(profiles: list[Row], source: Callable[[Row], DataFrame], sink: Callable[[Row], Handler],
                       registry: Registry, out_dir: str, processing_time: str | None = None) -> list[StreamingQuery]:
    """Start one job per profile, side by side; each has its own windows, grace and checkpoint."""
    return [
        start_counting(source(p), registry, sink(p), f"{job_dir(out_dir, p.profile)}/checkpoint",
                       WindowSpec(p.window_size_ms, p.window_step_ms), p.effective_grace_ms,
                       f"{p.application_id}/{p.profile}", p.input_topic, processing_time)
        for p in profiles
    ]


def start_live_jobs(spark: SparkSession, profiles: DataFrame, registry: Registry, bootstrap_servers: str,
                    out_dir: str, processing_time: str = "1 second") -> list[StreamingQuery]:
    """Start the job of every valid profile on live Kafka topics, from its reset policy's offset."""
    return start_profile_jobs(
        valid_profiles(profiles),
        lambda p: kafka.read_topic_stream(spark, bootstrap_servers, p.input_topic, p.reset_offset),
        lambda p: lambda batch, _: kafka.write_records(batch, bootstrap_servers, p.output_topic),
        registry, out_dir, processing_time,
    )


def _first_start(spark: SparkSession, folder: str, now: dt.datetime) -> dt.datetime:
    """When the job of this folder started first; ``now`` if it never did."""
    path = f"{folder}/first_start"
    if not fs.exists(spark, f"{path}/_SUCCESS"):
        spark.createDataFrame([(now.timestamp(),)], "at double").write.mode("overwrite").parquet(path)
    return dt.datetime.fromtimestamp(spark.read.parquet(path).first()["at"], dt.timezone.utc)


def folder_topic(spark: SparkSession, path: str, profile: Row, since: dt.datetime,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of records as the profile's input topic: from ``since`` on if it resets to the latest offset."""
    records = stream_table(spark, path, TOPIC_RECORDS, max_files_per_trigger).where(F.col("topic") == profile.input_topic)
    return records.where(F.col("broker_time") >= F.lit(since)) if profile.reset_offset == "latest" else records


def run_profile_jobs(spark: SparkSession, profiles: DataFrame, registry: Registry, source: str, out_dir: str,
                     first_start: dt.datetime = FIRST_START, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) every valid profile's job over a folder of records; returns all current totals."""
    chosen = valid_profiles(profiles)
    folders = {p.profile: job_dir(out_dir, p.profile) for p in chosen}
    queries = start_profile_jobs(
        chosen,
        lambda p: folder_topic(spark, source, p, _first_start(spark, folders[p.profile], first_start), max_files_per_trigger),
        lambda p: per_batch_writer(f"{folders[p.profile]}/changes"),
        registry, out_dir,
    )
    for query in queries:
        finish(query)
    tables = [
        current_totals(spark, folders[p.profile]).select(
            F.lit(p.profile).alias("profile"), F.lit(p.application_id).alias("application_id"), F.lit(p.output_topic).alias("output_topic"),
            "name", "window_start", "window_stop", *TOTALS)
        for p in chosen
    ]
    return reduce(DataFrame.unionByName, tables, spark.createDataFrame([], RESULT))


def profile_counting_jobs(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The continuous counting job of every valid profile over the stored topic records."""
    return run_profile_jobs(spark, read_table(spark, tables_dir, "job_profiles"), Registry.load(spark, tables_dir),
                            table_path(tables_dir, "topic_records"), out_dir or run_dir(spark, "profile_jobs"),
                            max_files_per_trigger=max_files_per_trigger)
