"""Kafka topics as sources and sinks of framed records.

Kafka's source yields ``key, value, topic, partition, offset, timestamp,
timestampType``; the jobs here read the same records as the
``topic_records`` columns (``broker_time``, ``timestamp_type``), so every
decoding, landing and counting job runs unchanged on a live topic.  The
Kafka connector is a separate Spark package; without it on the classpath
these functions raise a clear error instead of failing inside a job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Offset reset policy of a job profile -> Kafka source ``startingOffsets``.
STARTING_OFFSETS = {"earliest": "earliest", "latest": "latest"}


class KafkaUnavailable(RuntimeError):
    """The Kafka connector is not on the session's classpath."""


def as_topic_records(kafka: DataFrame) -> DataFrame:
    """Kafka source rows in the ``topic_records`` layout."""
    return kafka.select(
        F.col("topic").cast("string").alias("topic"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.col("timestamp").alias("broker_time"),
        F.col("timestampType").cast("int").alias("timestamp_type"),
    )


def _check(exc: Exception) -> None:
    text = str(exc).lower()
    if "kafka" in text and ("failed to find data source" in text or "data_source_not_found" in text):
        raise KafkaUnavailable("the Spark Kafka connector (spark-sql-kafka) is not available") from exc
    raise exc


def read_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str, reset_offset: str = "latest",
                      options: Mapping[str, str] | None = None) -> DataFrame:
    """A topic as a stream of ``topic_records`` rows.

    ``reset_offset`` is a job profile's policy; later runs resume from the
    query's checkpoint, as a consumer group resumes from committed offsets.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", STARTING_OFFSETS[reset_offset])
        .option("includeHeaders", "false")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    try:
        return as_topic_records(reader.load())
    except Exception as exc:
        _check(exc)
        raise


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
               options: Mapping[str, str] | None = None) -> DataFrame:
    """A topic's current contents as a batch of ``topic_records`` rows."""
    reader = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    try:
        return as_topic_records(reader.load())
    except Exception as exc:
        _check(exc)
        raise


def write_records(records: DataFrame, bootstrap_servers: str, topic: str,
                  options: Mapping[str, str] | None = None) -> None:
    """Append framed ``key``/``value`` records to a topic (batch)."""
    writer = (
        records.select("key", "value").write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
    )
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    try:
        writer.save()
    except Exception as exc:
        _check(exc)
        raise
