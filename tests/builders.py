"""Small hand-built tables for unit tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from event_tally.schemas import INPUT_EVENTS

# 2020-02-14T14:26:00Z, the base time of the whole-query cases.
BASE_MS = 1_581_690_360_000
UTC = dt.timezone.utc


def ts(ms: int | None) -> dt.datetime | None:
    if ms is None:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(milliseconds=ms)


def events(spark: SparkSession, rows, topic: str = "keyed-events") -> DataFrame:
    """input_events rows from (partition, offset, name, value, event_ms[, ingest_ms]).

    Without an ingest time, rows arrive one millisecond apart in list order.
    """
    out = []
    for i, r in enumerate(rows):
        part, off, name, value, ems = r[:5]
        ims = r[5] if len(r) > 5 else BASE_MS + 10 * 86_400_000 + i
        out.append((topic, part, off, name, value, ts(ems), ts(ims)))
    return spark.createDataFrame(out, INPUT_EVENTS)


def at(seconds: float) -> int:
    """Epoch ms ``seconds`` after the base time."""
    return BASE_MS + round(seconds * 1000)
