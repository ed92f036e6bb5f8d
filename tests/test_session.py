"""Where jobs keep their state, and when small scans are spread over cores."""

from __future__ import annotations

from pyspark.sql import functions as F

from event_tally import session
from event_tally.session import run_dir, shared_dir
from event_tally.sources.tables import read_table, spread_for_cpu


def test_jobs_use_the_session_checkpoint_folder(spark):
    base = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark) == base
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(f"{base}/job/") and b.startswith(f"{base}/job/")


def test_small_scans_are_spread_and_large_ones_kept(spark, small_tables):
    cores = spark.sparkContext.defaultParallelism
    small = read_table(spark, small_tables, "topic_records")
    assert spread_for_cpu(small).rdd.getNumPartitions() >= cores
    many = spark.range(0, 1000, numPartitions=cores * 2)
    assert spread_for_cpu(many).rdd.getNumPartitions() == cores * 2


def test_written_rows_reach_python_in_small_batches(spark):
    before = spark.conf.get(session.BATCH_LIMIT)
    wide = spark.range(0, 2000, 1, 1).select("id", F.repeat(F.lit("x"), 10_000).alias("text"))
    sizes = session.written(wide.mapInArrow(lambda batches: (b.select(["id"]).slice(0, 1) for b in batches), "id long"), "test")
    assert sizes.count() >= 4
    assert spark.conf.get(session.BATCH_LIMIT) == before
