"""A keyed current-totals table maintained by idempotent upserts.

A row replaces its key's stored row only with a greater offset.  That rule
is idempotent and does not depend on batch order, so the table is kept as
merge-on-read deltas: each upsert appends the batch's greatest-offset row
per key as a new delta folder (work proportional to the batch, not the
table), and reading takes the greatest-offset row per key over all
committed deltas (a grouped ``max_by`` with map-side combining).  A delta
counts once Spark's job-commit marker (``_SUCCESS``) exists in it, so a job
killed mid-write leaves the table as it was and a retried batch simply
writes again.  :meth:`CurrentTotalsTable.compact` folds the deltas into one
new delta that later reads start from.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from event_tally.operators.updates import latest_per_key
from event_tally.sources import fs

COMMIT_MARKER = "_SUCCESS"
_DELTA = re.compile(r"^v(\d{10})$")
_BASE = "base"


class CurrentTotalsTable:
    """Latest totals per window key, stored as committed parquet deltas."""

    def __init__(self, spark: SparkSession, path: str, extra: list[str] = ("record_time",)):
        self.spark = spark
        self.path = path.rstrip("/")
        self.extra = list(extra)

    def _versions(self) -> list[int]:
        found = []
        for entry in fs.list_children(self.spark, self.path):
            m = _DELTA.match(entry)
            if m and fs.exists(self.spark, f"{self.path}/{entry}/{COMMIT_MARKER}"):
                found.append(int(m.group(1)))
        return sorted(found)

    def _live(self) -> list[int]:
        """Deltas a read needs: from the latest compacted one onwards."""
        versions = self._versions()
        bases = [v for v in versions
                 if fs.exists(self.spark, f"{self.path}/{_BASE}-v{v:010d}/{COMMIT_MARKER}")]
        return [v for v in versions if v >= bases[-1]] if bases else versions

    def version(self) -> int | None:
        """Latest committed delta number, or None for an empty table."""
        v = self._versions()
        return v[-1] if v else None

    def read(self) -> DataFrame | None:
        """The current table, or None before the first upsert."""
        live = self._live()
        if not live:
            return None
        deltas = self.spark.read.parquet(*[f"{self.path}/v{v:010d}" for v in live])
        return latest_per_key(deltas, self.extra)

    def upsert(self, batch: DataFrame) -> int:
        """Append the batch's greatest-offset row per key as a new committed delta."""
        current = self.version()
        nxt = 0 if current is None else current + 1
        latest_per_key(batch, self.extra).write.mode("overwrite").parquet(f"{self.path}/v{nxt:010d}")
        return nxt

    def compact(self) -> int | None:
        """Write the current table as one delta that later reads start from."""
        current = self.read()
        if current is None:
            return None
        nxt = self.version() + 1
        target = f"{self.path}/v{nxt:010d}"
        current.write.mode("overwrite").parquet(target)
        marker = f"{self.path}/{_BASE}-v{nxt:010d}"
        self.spark.createDataFrame([(nxt,)], "version bigint").write.mode("overwrite").parquet(marker)
        return nxt
