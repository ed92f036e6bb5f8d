"""Batch jobs over the decoded update stream (``window_updates``)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from event_tally.operators import updates as up
from event_tally.schemas import WINDOW_UPDATES
from event_tally.session import run_dir
from event_tally.sources.current_table import CurrentTotalsTable
from event_tally.sources.tables import read_table


def _updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "window_updates")


def latest_update_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current table: the latest totals of each window key."""
    return up.latest_per_key(_updates(spark, tables_dir))


def update_increments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The increment (and class) each update added over its key's previous one."""
    return up.increments(_updates(spark, tables_dir))


def update_sequence_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates that break per-record running totals."""
    return up.sequence_violations(_updates(spark, tables_dir))


def window_bounds_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates whose window bounds are not canonical 20 s windows."""
    return up.bounds_violations(_updates(spark, tables_dir))


def upsert_batches(spark: SparkSession, batches: Iterable[DataFrame], table_path: str) -> DataFrame:
    """Apply update batches in the given order to the table at ``table_path``."""
    table = CurrentTotalsTable(spark, table_path)
    for batch in batches:
        table.upsert(batch)
    result = table.read()
    return result if result is not None else up.latest_per_key(
        spark.createDataFrame([], WINDOW_UPDATES), ["record_time"])


def window_totals_upsert(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the update stream into a keyed current-totals table.

    The landed update stream is applied as one batch to the table at
    ``table_path`` (a fresh table under the shared checkpoint folder by
    default); later batches can be applied with :func:`upsert_batches`.
    """
    path = table_path or run_dir(spark, "window_totals")
    return upsert_batches(spark, [_updates(spark, tables_dir)], path)
