"""Where jobs keep checkpoints, sinks and intermediate tables.

Jobs never pick a machine-local scratch folder on their own: durable state
lives under the shared folder the cluster names in ``spark.checkpoint.dir``.
Only a local-mode session without that setting gets a private folder, which
is what tests and single-machine runs use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from event_tally.sources.fs import make_dir


#: Most bytes of a batch of rows for Python workers: these and Spark each hold several batches at once.
BATCH_LIMIT, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    When neither is set and the master is local, a private folder is created
    and registered; on a cluster the setting is required.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="event-tally-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    path = f"{shared_dir(spark).rstrip('/')}/{job}/{uuid.uuid4().hex}"
    make_dir(spark, path)
    return path


def written(df: DataFrame, job: str, rows_per_file: int = 0) -> DataFrame:
    """``df`` written once as a table in the shared folder and read back.

    Later steps start from the files, so a lost executor costs only the tasks
    it was running, and no step is computed twice.

    Both the writer and the reader of a file hold many of its rows at once.
    Rows of many megabytes need a small ``rows_per_file`` (0: no limit).
    """
    path = f"{run_dir(df.sparkSession, job)}/table"
    conf = df.sparkSession.conf
    before = conf.get(BATCH_LIMIT)
    conf.set(BATCH_LIMIT, min(int(before), BATCH_BYTES) if before.isdecimal() else BATCH_BYTES)
    try:
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    finally:
        conf.set(BATCH_LIMIT, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
