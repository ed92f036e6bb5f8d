"""An append-only landing table keyed by ``(topic, partition, offset)``.

Each merge adds the batch's records whose key is not landed yet, as a new
batch folder; a folder counts once Spark's job-commit marker (``_SUCCESS``)
is in it.  Re-running a batch, or a batch that repeats earlier records,
lands nothing twice, so the table is the same whatever the batches, stops
and re-deliveries.

Batch folders are partitioned by ``topic``, ``partition`` and an offset
block, which every landed key carries.  A batch is compared with the landed
keys of its own blocks only, found by a join, however many blocks it has.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from event_tally.sources import fs

KEY = ["topic", "partition", "offset"]
# Offsets per landing block (a directory level of every batch folder).
OFFSET_BLOCK = 1 << 20
_BATCH = re.compile(r"^batch=(\d+)$")


class KeyedAppendTable:
    """Rows keyed by ``(topic, partition, offset)``; each key stored once, the first time it arrives."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.stored = T.StructType([
            *schema.fields, T.StructField("batch", T.LongType()), T.StructField("offset_block", T.LongType()),
        ])

    def _committed(self) -> list[int]:
        found = []
        for entry in fs.list_children(self.spark, self.path):
            m = _BATCH.match(entry)
            if m and fs.exists(self.spark, f"{self.path}/{entry}/_SUCCESS"):
                found.append(int(m.group(1)))
        return sorted(found)

    def _read(self, batches: list[int]) -> DataFrame:
        table = self.spark.read.schema(self.stored).parquet(self.path)
        return table.where(F.col("batch").isin(*batches))

    def read(self) -> DataFrame | None:
        """The landed rows (key columns first), or None when nothing is landed yet."""
        batches = self._committed()
        if not batches:
            return None
        return self._read(batches).select(*self.schema.names)

    def merge(self, batch: DataFrame, batch_id: int | None = None) -> None:
        """Land the batch's new keys (each once) as batch ``batch_id``.

        A batch id that is already committed is skipped, which makes a
        replayed micro-batch a no-op.
        """
        done = self._committed()
        if batch_id is None:
            batch_id = (done[-1] + 1) if done else 0
        if batch_id in done:
            return
        new = batch.select(*self.schema.names).dropDuplicates(KEY).withColumn(
            "offset_block", F.expr(f"`offset` div {OFFSET_BLOCK}"))
        if done:
            block = ["topic", "partition", "offset_block"]
            landed = self._read(done).select(*KEY, "offset_block").join(new.select(*block).distinct(), block, "left_semi")
            new = new.join(landed.drop("offset_block"), KEY, "left_anti")
        new.write.mode("overwrite").partitionBy("topic", "partition", "offset_block").parquet(
            f"{self.path}/batch={batch_id:012d}")
