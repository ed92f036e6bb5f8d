"""Move a keyed topic to another number of partitions.

Each client's records stay together, since a key decides its partition as
producers place it, and records of one old partition never overtake each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from event_tally.functions.hashing import murmur2
from event_tally.operators.late import OFFSET_BLOCK
from event_tally.operators.prefix import running_max
from event_tally.session import run_dir, written
from event_tally.sources.codec import INPUT_TOPIC
from event_tally.sources.tables import read_table


def new_partition(partitions: int) -> Column:
    """Where a record goes: by its key's hash, or by its old partition if it has no key."""
    by_key = murmur2("key").bitwiseAND(0x7FFFFFFF)
    return F.pmod(F.coalesce(by_key, F.col("old_partition").cast("long")), F.lit(partitions)).cast("int")


def repartitioned(records: DataFrame, partitions: int) -> DataFrame:
    """Every distinct record with its new partition and offset.

    A record arrives at the largest broker time in its old partition up to its
    own offset; new offsets follow arrival, old partition and old offset.  The
    records are sorted once over all tasks by that whole order, which no frequent
    key or time can make uneven.  Offsets then need only the number of records
    that earlier tasks hold of the same partition.
    """
    old = records.select(
        F.col("partition").alias("old_partition"), F.col("offset").alias("old_offset"), "key", "value", "broker_time",
    ).dropDuplicates(["old_partition", "old_offset"])
    block = F.expr(f"old_offset div {OFFSET_BLOCK}")
    placed = running_max(old, ["old_partition"], "old_offset", block, "broker_time", "arrival").withColumn("partition", new_partition(partitions))
    order = ["partition", "arrival", "old_partition", "old_offset"]
    lined_up = placed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    lined_up = written(lined_up.withColumn("task", F.spark_partition_id()), "repartition")
    runs = lined_up.groupBy("partition", "task").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("partition").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("partition", "task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return lined_up.join(runs, ["partition", "task"]).select(
        "partition", (F.col("place") + F.col("shift")).alias("offset"), "old_partition", "old_offset", "key", "value", "broker_time")


def repartition_keyed_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None, partitions: int = 24) -> DataFrame:
    """Write the keyed-events topic anew with more partitions, so that counting can scale out."""
    out = out_dir or run_dir(spark, "repartitioned_events")
    records = read_table(spark, tables_dir, "topic_records").where(F.col("topic") == INPUT_TOPIC)
    repartitioned(records, partitions).write.mode("overwrite").parquet(f"{out}/records")
    return spark.read.parquet(f"{out}/records")
