"""Consumers of the update stream: current tables, increments and checks.

The counter publishes running totals per window key.  A key is
``(partition, name, window_start, window_stop)``: the same client and window
in two output partitions are two keys.  Rows with equal ``(partition,
offset)`` are re-delivered copies of one record.

``latest`` is a grouped ``max_by`` (partial aggregation, so a hot key costs
one row per task before the shuffle).  Increments and sequence checks need
each record's predecessor within its key; that uses the block-wise
:func:`event_tally.operators.prefix.previous_in_group`, so a long-lived key
is not sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from event_tally.functions.classes import COUNTED_CLASSES
from event_tally.functions.timecols import parse_iso_utc_ms
from event_tally.operators.prefix import previous_in_group

KEY = ["partition", "name", "window_start", "window_stop"]
TOTALS = [col for _, col in COUNTED_CLASSES]
# Offsets per block when looking up a record's predecessor.
OFFSET_BLOCK = 1 << 16


def distinct_records(updates: DataFrame) -> DataFrame:
    """One row per (partition, offset): re-delivered copies are identical."""
    return updates.dropDuplicates(["partition", "offset"])


def latest_per_key(updates: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Totals of each key's greatest-offset row, with that offset."""
    carried = [*TOTALS, "offset", *extra]
    packed = F.struct(*[F.col(c) for c in carried])
    return (
        updates.groupBy(*KEY)
        .agg(F.max_by(packed, F.col("offset")).alias("_latest"))
        .select(*KEY, *[F.col(f"_latest.{c}").alias(c) for c in carried])
    )


def with_deltas(updates: DataFrame, offset_block: int = OFFSET_BLOCK) -> DataFrame:
    """Distinct records with their key's previous offset and the total deltas.

    Adds ``prev_offset`` (null for a key's first record) and ``d_fizz``,
    ``d_buzz``, ``d_fizz_buzz`` = totals minus the previous record's totals
    (minus zero for the first record).
    """
    block = F.expr(f"`offset` div {int(offset_block)}")
    prev = previous_in_group(distinct_records(updates), KEY, "offset", block, TOTALS)
    for c in TOTALS:
        prev = prev.withColumn(f"d_{c}", F.col(c).cast("bigint") - F.coalesce(F.col(f"prev_{c}"), F.lit(0)).cast("bigint"))
    return prev.drop(*[f"prev_{c}" for c in TOTALS])


def increment_class(prefix: str = "d_") -> Column:
    """The class an update added: the one delta that is 1 while the others are 0."""
    d = {c: F.col(prefix + c) for c in TOTALS}
    expr = None
    for label, col in COUNTED_CLASSES:
        cond = d[col] == 1
        for other in TOTALS:
            if other != col:
                cond = cond & (d[other] == 0)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def increments(updates: DataFrame) -> DataFrame:
    """Per distinct record: the deltas over its key's previous record and the class added."""
    return with_deltas(updates).select(
        "partition", "offset", "name", "window_start", "window_stop",
        *[f"d_{c}" for c in TOTALS], increment_class().alias("class"),
    )


def sequence_violations(updates: DataFrame) -> DataFrame:
    """Records that break per-record running totals: not exactly one counter up by one."""
    d = with_deltas(updates)
    ok = (
        (F.col("d_fizz") >= 0) & (F.col("d_buzz") >= 0) & (F.col("d_fizz_buzz") >= 0)
        & ((F.col("d_fizz") + F.col("d_buzz") + F.col("d_fizz_buzz")) == 1)
    )
    return d.where(~ok).select(
        "partition", "offset", "name", "window_start", "window_stop", *TOTALS,
        *[f"d_{c}" for c in TOTALS], "prev_offset",
    )


def bounds_problem(start_ms: str, stop_ms: str, size_ms: int = 20_000) -> Column:
    """First problem of a window key, given its parsed bounds (null = not canonical)."""
    start, stop = F.col(start_ms), F.col(stop_ms)
    rt = F.unix_micros(F.col("record_time"))
    return (
        F.when(start.isNull(), F.lit("bad_start"))
        .when(stop.isNull(), F.lit("bad_stop"))
        .when(F.pmod(start, F.lit(size_ms)) != 0, F.lit("misaligned"))
        .when(stop - start != size_ms, F.lit("bad_length"))
        .when(rt.isNull() | (rt < start * 1000) | (rt >= stop * 1000), F.lit("late_record_time"))
    )


def bounds_violations(updates: DataFrame, size_ms: int = 20_000) -> DataFrame:
    """Distinct records whose window bounds are not canonical, aligned and one window long."""
    parsed = (
        distinct_records(updates)
        .withColumn("_start_ms", parse_iso_utc_ms("window_start"))
        .withColumn("_stop_ms", parse_iso_utc_ms("window_stop"))
    )
    return (
        parsed.withColumn("problem", bounds_problem("_start_ms", "_stop_ms", size_ms))
        .where(F.col("problem").isNotNull())
        .select("partition", "offset", "name", "window_start", "window_stop", "problem")
    )
