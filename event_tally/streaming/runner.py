"""Start, run, stop and read back streaming jobs whose sink is one folder per batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from event_tally.sources import fs

Handler = Callable[[DataFrame, int], None]

#: With several stateful operators allowed, Spark drops late rows by the watermark of the batch
#: before; with one, by the current watermark, which follows all earlier batches.
ONE_STATEFUL_OPERATOR = "spark.sql.streaming.statefulOperator.allowMultiple"


class Interrupted(RuntimeError):
    """A run was told to stop in the middle of a micro-batch."""


def per_batch_writer(path: str) -> Handler:
    """A foreachBatch function writing each micro-batch to ``path/batch_id=<id>``.

    Overwriting the batch's own folder makes a replayed batch idempotent.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def interrupted_after(handler: Handler, batches: int) -> Handler:
    """``handler`` that ends its run within the batch of that number.

    The batch is written but not committed, as when the driver is lost there;
    the next run on the same checkpoint repeats it.
    """
    left = batches

    def handle(batch: DataFrame, batch_id: int) -> None:
        nonlocal left
        handler(batch, batch_id)
        left -= 1
        if left <= 0:
            raise Interrupted(f"stopped within batch {batch_id}")
    return handle


def start(stream: DataFrame, handler: Handler, checkpoint: str, output_mode: str = "update",
          query_name: str | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Start a streaming query with a foreachBatch handler; several can run side by side.

    It ends when its input is drained, or, with ``processing_time``, runs on.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    conf = stream.sparkSession.conf
    before = conf.get(ONE_STATEFUL_OPERATOR)
    conf.set(ONE_STATEFUL_OPERATOR, "false")  # the query takes a copy of the settings as it starts
    try:
        return writer.start()
    finally:
        conf.set(ONE_STATEFUL_OPERATOR, before)


def finish(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait until the query ends, at most ``timeout_s``, and raise what made it fail."""
    try:
        if (query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()) is False:
            query.stop()
    except Exception as error:
        if Interrupted.__name__ not in str(error):
            raise


def run(stream: DataFrame, handler: Handler, checkpoint: str, output_mode: str = "update",
        query_name: str | None = None, processing_time: str | None = None, timeout_s: float | None = None) -> None:
    """Run a streaming query with a foreachBatch handler until its input is drained.

    With ``processing_time`` the query keeps running until ``timeout_s``.
    """
    finish(start(stream, handler, checkpoint, output_mode, query_name, processing_time), timeout_s)


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """All per-batch outputs under ``path`` with their ``batch_id``, or None when empty."""
    if not any(c.startswith("batch_id=") for c in fs.list_children(spark, path)):
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)


def latest_by_batch(changes: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """Collapse per-batch changes to the values of each key's latest batch."""
    packed = F.struct(*[F.col(v) for v in values])
    return changes.groupBy(*key).agg(F.max_by(packed, F.col("batch_id")).alias("_v")).select(
        *key, *[F.col(f"_v.{v}").alias(v) for v in values]
    )
