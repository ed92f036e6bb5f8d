"""Write built rows as a folder of parquet files, one file per micro-batch."""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame


def write_batches(folder: str, batches: list[DataFrame], start: int = 0) -> None:
    """Write each DataFrame as one parquet file, in order, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    for i, df in enumerate(batches, start):
        staging = f"{folder}/_staging_{i}"
        df.coalesce(1).write.mode("overwrite").parquet(staging)
        part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
        os.rename(f"{staging}/{part}", f"{folder}/batch-{i:05d}.parquet")
        stamp = 1_700_000_000 + i
        os.utime(f"{folder}/batch-{i:05d}.parquet", (stamp, stamp))
        time.sleep(0.01)
