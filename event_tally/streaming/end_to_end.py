"""The deployed system end to end: generator stream -> raw topic -> streaming counter.

The time-sliced generator stream writes framed ``keyed-events`` records into
a topic folder, one sub-folder per micro-batch, in event-time order as
concurrently running producers would; the counter reads that folder as a
stream, decodes the records with the registered schemas, counts them per
20 s window and writes encoded updates.  Both
sides run in several legs, each resuming from its own checkpoint, the way
the two services restart independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from event_tally.session import run_dir
from event_tally.sources.generator import DEFAULT_SEED
from event_tally.sources.registry import Registry
from event_tally.sources.tables import read_table
from event_tally.streaming.generator import TimeSliceGeneratorStream
from event_tally.streaming.topics import run_topic_counts

# Event time covered by one generator micro-batch, and generator batches per leg.
SLICE_MS = 4 * 86_400_000
BATCHES_PER_LEG = 2


def end_to_end_generated_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                seed: int = DEFAULT_SEED, slice_ms: int = SLICE_MS,
                                batches_per_leg: int = BATCHES_PER_LEG) -> DataFrame:
    """Final window totals after generating, encoding, decoding and counting every producer's events."""
    out = out_dir or run_dir(spark, "end_to_end")
    topic = f"{out}/topic/keyed-events"
    registry = Registry.load(spark, tables_dir)
    generator = TimeSliceGeneratorStream(spark, read_table(spark, tables_dir, "producer_configs"),
                                         f"{out}/generator", seed, slice_ms, topic_dir=topic)
    while True:
        generator.run(max_batches=batches_per_leg)
        totals = run_topic_counts(spark, f"{topic}/batch_id=*", registry, f"{out}/counter")
        if generator.finished():
            return totals
