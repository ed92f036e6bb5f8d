"""Exact batch replay of the streaming counter's late-data rule.

The counter keeps, per input partition, a *stream time*: the largest event
time among the counted records it has seen so far, in offset order.  A
(record, window) pair is dropped when ``window_stop <= stream_time - grace``;
dropped records still advance stream time.  Re-delivered copies share their
original's offset, so they see the same stream time.

Stream time is a running maximum per ``(topic, partition)`` in offset order,
computed with :func:`event_tally.operators.prefix.running_max` over offset
blocks so that a Kafka partition holding a third of all rows is still spread
over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from event_tally.operators.prefix import running_max

# Offsets per block of the stream-time running maximum.
OFFSET_BLOCK = 1 << 17


def with_stream_time(items: DataFrame, partition_cols: Sequence[str] = ("topic", "partition"),
                     order_col: str = "offset", ms_col: str = "event_ms", out_col: str = "stream_ms",
                     offset_block: int = OFFSET_BLOCK) -> DataFrame:
    """Add each counted item's partition stream time (epoch ms)."""
    block = F.expr(f"`{order_col}` div {int(offset_block)}")
    return running_max(items, list(partition_cols), order_col, block, ms_col, out_col)


def expired(stop_col: str = "window_stop_ms", stream_col: str = "stream_ms",
            grace: int | Column = 0) -> Column:
    """True when the pair's window closed more than ``grace`` ms before stream time."""
    g = grace if isinstance(grace, Column) else F.lit(int(grace)).cast("bigint")
    return F.col(stop_col) <= F.col(stream_col) - g
