"""Synthetic keyed events drawn from producer settings, at scale.

Each valid producer emits ``event_count`` events, ``seq`` 1..event_count:
a value uniform in ``[0, max_value)`` and a gap uniform in
``[0, max_delay_ms)``; event ``seq`` happens at ``start_time`` plus the
sum of gaps 1..seq.  Draws are seeded hashes of ``(seed, producer, seq)``,
so a run is repeatable whatever the partitioning or task retries.

Work is spread by sequence blocks: a producer's range is cut into blocks of
``block_size`` sequence numbers, blocks are spread over tasks, each task
expands its blocks into rows, and the running sum of gaps is computed with
block-wise prefix sums.  A producer with billions of events never lands in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from event_tally.operators.prefix import running_counts
from event_tally.plans.settings import check_producers

DEFAULT_SEED = 0
# Sequence numbers per generation block.
SEQ_BLOCK = 100_000


def _draw(seed: int, salt: int, bound: Column) -> Column:
    """Uniform integer in ``[0, bound)`` from a hash of (seed, producer, seq, salt)."""
    h = F.xxhash64(F.lit(seed), F.col("producer_id"), F.col("seq"), F.lit(salt))
    return F.pmod(h, bound.cast("bigint"))


def valid_producers(configs: DataFrame) -> DataFrame:
    """Producers that can generate, with their effective settings."""
    checked = check_producers(configs).where("valid").select(
        "producer_id", "effective_max_value", "effective_max_delay_ms", "event_count"
    )
    return configs.select("producer_id", "client_id", "start_time").join(checked, "producer_id")


def with_draws(rows: DataFrame, seed: int) -> DataFrame:
    """Add the value and the gap before event ``seq`` of each producer row."""
    return (
        rows.withColumn("value", _draw(seed, 1, F.col("effective_max_value")).cast("int"))
        .withColumn("gap", _draw(seed, 2, F.col("effective_max_delay_ms")))
    )


def event_columns(df: DataFrame) -> DataFrame:
    """Output columns of generated events from rows carrying ``elapsed`` ms since start."""
    return df.select(
        "producer_id",
        "seq",
        F.col("client_id").alias("name"),
        "value",
        F.timestamp_micros(F.unix_micros("start_time") + F.col("elapsed") * 1000).alias("event_time"),
    )


def synthetic_events(configs: DataFrame, seed: int = DEFAULT_SEED, block_size: int = SEQ_BLOCK,
                     num_partitions: int | None = None) -> DataFrame:
    """Generated events: producer_id, seq, name, value, event_time."""
    producers = valid_producers(configs)
    blocks = (
        producers.where(F.col("event_count") > 0)
        .withColumn("block", F.explode(F.sequence(
            F.lit(0).cast("bigint"), F.floor((F.col("event_count") - 1) / F.lit(block_size)).cast("bigint"))))
    )
    blocks = blocks.repartition(num_partitions, "producer_id", "block") if num_partitions else \
        blocks.repartition("producer_id", "block")
    rows = blocks.withColumn(
        "seq",
        F.explode(F.sequence(
            F.col("block") * block_size + 1,
            F.least((F.col("block") + 1) * block_size, F.col("event_count")),
        )),
    )
    timed = running_counts(with_draws(rows, seed), ["producer_id"], ["seq"], F.col("block"),
                           {"elapsed": F.col("gap")})
    return event_columns(timed)
