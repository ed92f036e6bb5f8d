"""Jobs over generated events: the generator table, its wire records, a load test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from event_tally.functions.records import avro_string, framed, varint
from event_tally.operators import items as it
from event_tally.operators.windows import windowed_counts
from event_tally.plans.batch_counts import TUMBLING_20S
from event_tally.session import run_dir
from event_tally.sources.codec import INPUT_KEY_SCHEMA_ID, INPUT_VALUE_SCHEMA_ID
from event_tally.sources.generator import DEFAULT_SEED, synthetic_events as generate
from event_tally.sources.tables import read_table


def synthetic_events(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Stand-in events drawn from every valid producer setting."""
    return generate(read_table(spark, tables_dir, "producer_configs"), seed)


def encode_generated(events: DataFrame, *kept: str) -> DataFrame:
    """Generated events framed as ``keyed-events`` records, with the ``kept`` columns before them."""
    ms = events.withColumn("_event_ms", F.unix_millis("event_time"))
    return ms.select(
        *(kept or ("producer_id", "seq")),
        framed(INPUT_KEY_SCHEMA_ID, [avro_string("name")]).alias("key"),
        framed(INPUT_VALUE_SCHEMA_ID, [varint("value"), varint("_event_ms")]).alias("value"),
    )


def event_generator_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        seed: int = DEFAULT_SEED) -> DataFrame:
    """Draw every producer's events and write them as framed ``keyed-events`` records.

    Writes to ``<out_dir>/keyed-events`` (a fresh folder under the shared
    checkpoint folder by default) and returns the written records.
    """
    out = out_dir or run_dir(spark, "generator")
    encode_generated(synthetic_events(spark, tables_dir, seed)).write.mode("overwrite").parquet(f"{out}/keyed-events")
    return spark.read.parquet(f"{out}/keyed-events")


def synthetic_class_counts(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Load test: 20 s class totals over the generated events."""
    items = it.counted_items(synthetic_events(spark, tables_dir, seed))
    return windowed_counts(items, TUMBLING_20S)
