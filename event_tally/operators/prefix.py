"""Skew-safe running aggregates over ordered groups.

A running aggregate ("the maximum so far", "the count so far") over a group
in some order is normally a window function partitioned by the group.  That
sends a whole group to one task: a Kafka partition, or a client holding a
third of all rows, becomes one sort.  Here the order is cut into blocks with
a block column that is monotone in the order (an offset range, a second of
ingest time).  Each block is first reduced to one row (map-side partial
aggregation), a running aggregate runs over the small block table, and the
rows then only need a window within their own block, combined with the
result of all earlier blocks.  Work per task is bounded by the block size,
not the group size, and the big input is shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_max(df: DataFrame, group_cols: Sequence[str], order_col: str, block_col: Column,
                value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over rows of the group whose order
    value is at most this row's (ties included), for a numeric ``order_col``.

    ``block_col`` must be non-decreasing in ``order_col`` within a group.
    """
    keyed = df.withColumn("_blk", block_col)
    block_max = keyed.groupBy(*group_cols, "_blk").agg(F.max(value_col).alias("_bmax"))
    earlier = Window.partitionBy(*group_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prior = block_max.select(*group_cols, "_blk", F.max("_bmax").over(earlier).alias("_prior"))
    within = (
        Window.partitionBy(*group_cols, "_blk").orderBy(order_col)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        keyed.join(prior, [*group_cols, "_blk"], "left")
        .withColumn(out_col, F.greatest(F.max(value_col).over(within), F.col("_prior")))
        .drop("_blk", "_prior")
    )


def running_counts(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                   block_col: Column, counters: dict[str, Column]) -> DataFrame:
    """Add one running count per entry of ``counters`` (name -> 0/1 column).

    Each count covers the rows of the group up to and including this one in
    ``order_cols`` order (rows frame: tied rows are counted one after
    another).  ``block_col`` must be non-decreasing in that order.
    """
    names = list(counters)
    keyed = df.withColumn("_blk", block_col)
    for n, c in counters.items():
        keyed = keyed.withColumn(f"_{n}_hit", c.cast("bigint"))
    block_sums = keyed.groupBy(*group_cols, "_blk").agg(*[F.sum(f"_{n}_hit").alias(f"_{n}_b") for n in names])
    earlier = Window.partitionBy(*group_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prior = block_sums.select(
        *group_cols, "_blk", *[F.coalesce(F.sum(f"_{n}_b").over(earlier), F.lit(0)).alias(f"_{n}_p") for n in names]
    )
    within = (
        Window.partitionBy(*group_cols, "_blk").orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = keyed.join(prior, [*group_cols, "_blk"], "left")
    for n in names:
        out = out.withColumn(n, F.sum(f"_{n}_hit").over(within) + F.col(f"_{n}_p"))
    return out.drop("_blk", *[f"_{n}_hit" for n in names], *[f"_{n}_p" for n in names])


def previous_in_group(df: DataFrame, group_cols: Sequence[str], order_col: str, block_col: Column,
                      carry: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: the values of the row
    before this one in the group (by a unique ``order_col``), or null.

    The last row of every block is found by a partial aggregate, the block
    before each block by a window over the small block table, and only the
    rows of one block are sorted together.
    """
    keyed = df.withColumn("_blk", block_col)
    packed = F.struct(F.col(order_col).alias("_o"), *[F.col(c) for c in carry])
    last = keyed.groupBy(*group_cols, "_blk").agg(F.max_by(packed, F.col(order_col)).alias("_last"))
    earlier = Window.partitionBy(*group_cols).orderBy("_blk")
    prior = last.select(*group_cols, "_blk", F.lag("_last").over(earlier).alias("_before"))
    within = Window.partitionBy(*group_cols, "_blk").orderBy(order_col)
    out = keyed.join(prior, [*group_cols, "_blk"], "left")
    for c in [order_col, *carry]:
        fallback = F.col("_before._o") if c == order_col else F.col(f"_before.{c}")
        out = out.withColumn(prefix + c, F.coalesce(F.lag(c).over(within), fallback)
                             if c == order_col else
                             F.when(F.lag(order_col).over(within).isNotNull(), F.lag(c).over(within))
                             .otherwise(fallback))
    return out.drop("_blk", "_before")
