"""Per-record running totals: the update stream the counter emits.

After every counted event the counter publishes the new totals of each
window holding it.  In batch that is a running count per (name, window) in
arrival order ``(ingest_time, partition, offset)``.  Arrival seconds serve as
blocks of :func:`event_tally.operators.prefix.running_counts`, so a hot
client's window is split across tasks instead of sorted in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from event_tally.functions.classes import COUNTED_CLASSES
from event_tally.operators import items as it
from event_tally.operators.prefix import running_counts
from event_tally.operators.windows import WindowSpec, assign_windows, format_bounds
from event_tally.plans.batch_counts import HOPPING_20S_BY_15S, TUMBLING_20S
from event_tally.sources.tables import read_table

WINDOW_KEY = ["name", "window_start_ms", "window_stop_ms"]
TOTALS = [col for _, col in COUNTED_CLASSES]
# Arrival-time block of the running counts, in microseconds.
ARRIVAL_BLOCK_US = 1_000_000


def class_counters(class_col: str = "class") -> dict[str, Column]:
    """0/1 indicator per counted class, keyed by total column name."""
    return {col: (F.col(class_col) == F.lit(label)) for label, col in COUNTED_CLASSES}


def arrival_block(ts_col: str = "ingest_time", block_us: int = ARRIVAL_BLOCK_US) -> Column:
    """Block number of an arrival timestamp (non-decreasing in arrival order)."""
    return F.expr(f"unix_micros(`{ts_col}`) div {int(block_us)}")


def running_window_totals(pairs: DataFrame, order_cols: list[str], block: Column) -> DataFrame:
    """Running class totals per (name, window) over (item, window) pairs."""
    return running_counts(pairs, WINDOW_KEY, order_cols, block, class_counters())


def per_record_running_counts(spark: SparkSession, tables_dir: str,
                              spec: WindowSpec = TUMBLING_20S) -> DataFrame:
    """Running totals of each window after every counted event, no expiry."""
    events = read_table(spark, tables_dir, "input_events")
    items = it.counted_items(events).select("partition", "offset", "name", "event_ms", "class", "ingest_time")
    pairs = assign_windows(items, spec)
    totals = running_window_totals(pairs, ["ingest_time", "partition", "offset"], arrival_block())
    return format_bounds(totals).select(
        "partition", "offset", "name", "window_start", "window_stop", *TOTALS
    )


def hopping_running_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals with 20 s windows advancing every 15 s."""
    return per_record_running_counts(spark, tables_dir, HOPPING_20S_BY_15S)
