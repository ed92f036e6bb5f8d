"""Streaming inputs shared by the continuous jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from event_tally.operators import items as it
from event_tally.schemas import INPUT_EVENTS
from event_tally.sources.tables import stream_table


def counted_event_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Counted items of an input-events folder (or file) read as a stream."""
    return it.counted_items(stream_table(spark, source, INPUT_EVENTS, max_files_per_trigger))
