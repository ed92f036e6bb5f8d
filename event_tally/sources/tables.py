"""Read the project's tables with their declared schemas, as batch or stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from event_tally.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir`` (``<dir>/<name>.parquet``)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Batch read of one table with its declared schema."""
    return spark.read.schema(schema or TABLES[name]).parquet(table_path(tables_dir, name))


def stream_source_path(path: str) -> str:
    """Path form the file stream source accepts.

    The file source watches a directory or a glob.  A single parquet file is
    turned into a one-file glob so it can be replayed as a stream too.
    """
    if os.path.isfile(path):
        head, tail = os.path.split(path)
        return os.path.join(head, f"[{tail[0]}]{tail[1:]}")
    return path


def stream_table(spark: SparkSession, path: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a parquet folder (or file) as a stream with a declared schema.

    Each new file is picked up once; ``max_files_per_trigger`` bounds the
    micro-batch size the way a Kafka source's ``maxOffsetsPerTrigger`` would.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_source_path(path))


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Give CPU-heavy per-row work at least one partition per core.

    Large inputs already arrive in many file splits and pass through
    unchanged; a small input that fits in a few splits (one row group, say)
    is redistributed round-robin so its decoding is not left to a single
    task.  Only batch DataFrames are redistributed.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
