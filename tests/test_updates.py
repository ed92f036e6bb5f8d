"""Update-stream consumers on built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from event_tally.operators import updates as up
from event_tally.plans.update_stream import upsert_batches
from event_tally.schemas import WINDOW_UPDATES

W0, W1 = "2025-06-02T14:26:00Z", "2025-06-02T14:26:20Z"
T = dt.datetime(2025, 6, 2, 14, 26, 5, tzinfo=dt.timezone.utc)


def updates(spark, rows):
    return spark.createDataFrame(
        [(p, o, n, ws, we, f, b, fb, rt or T) for p, o, n, ws, we, f, b, fb, *rest in rows for rt in [rest[0] if rest else None]],
        WINDOW_UPDATES,
    )


def test_latest_per_key_keeps_the_greatest_offset_per_partition(spark):
    df = updates(spark, [
        (0, 1, "a", W0, W1, 1, 0, 0), (0, 3, "a", W0, W1, 1, 1, 0), (0, 2, "a", W0, W1, 9, 9, 9),
        (1, 1, "a", W0, W1, 0, 0, 1), (0, 3, "a", W0, W1, 1, 1, 0),
    ])
    got = sorted(tuple(r) for r in up.latest_per_key(df).collect())
    assert got == [(0, "a", W0, W1, 1, 1, 0, 3), (1, "a", W0, W1, 0, 0, 1, 1)]


def test_increments_and_violations(spark):
    df = updates(spark, [
        (0, 1, "a", W0, W1, 1, 0, 0), (0, 2, "a", W0, W1, 1, 1, 0), (0, 2, "a", W0, W1, 1, 1, 0),
        (0, 3, "a", W0, W1, 1, 1, 2), (0, 4, "a", W0, W1, 1, 1, 2), (0, 5, "a", W0, W1, 0, 1, 2),
    ])
    inc = {r["offset"]: (r["d_fizz"], r["d_buzz"], r["d_fizz_buzz"], r["class"]) for r in up.increments(df).collect()}
    assert inc == {1: (1, 0, 0, "Fizz"), 2: (0, 1, 0, "Buzz"), 3: (0, 0, 2, None), 4: (0, 0, 0, None), 5: (-1, 0, 0, None)}
    bad = {r["offset"]: r["prev_offset"] for r in up.sequence_violations(df).collect()}
    assert bad == {3: 2, 4: 3, 5: 4}


def test_bounds_check_names_the_first_problem(spark):
    late = dt.datetime(2025, 6, 2, 14, 27, 0, tzinfo=dt.timezone.utc)
    df = updates(spark, [
        (0, 1, "a", W0, W1, 1, 0, 0),
        (0, 2, "a", "2025-06-02 14:26:00Z", W1, 1, 0, 0),
        (0, 3, "a", W0, "2025-06-02T14:26:20.000Z", 1, 0, 0),
        (0, 4, "a", "2025-06-02T14:26:10Z", "2025-06-02T14:26:30Z", 1, 0, 0),
        (0, 5, "a", W0, "2025-06-02T14:26:40Z", 1, 0, 0),
        (0, 6, "a", W0, W1, 1, 0, 0, late),
        (0, 7, "a", "2025-02-30T00:00:00Z", W1, 1, 0, 0),
    ])
    got = {r["offset"]: r["problem"] for r in up.bounds_violations(df).collect()}
    assert got == {2: "bad_start", 3: "bad_stop", 4: "misaligned", 5: "bad_length", 6: "late_record_time",
                   7: "bad_start"}


def test_upsert_does_not_depend_on_batches_order_or_repeats(spark, tmp_path):
    rows = [(p, o, "a", W0, W1, o, 0, 0) for p in (0, 1) for o in range(1, 7)]
    full = updates(spark, rows)
    one = upsert_batches(spark, [full], str(tmp_path / "one"))
    parts = [updates(spark, rows[i::3]) for i in range(3)]
    many = upsert_batches(spark, [parts[2], parts[0], parts[2], parts[1], parts[0]], str(tmp_path / "many"))
    cols = ["partition", "name", "window_start", "window_stop", "fizz", "buzz", "fizz_buzz", "offset", "record_time"]
    assert sorted(tuple(r) for r in one.select(cols).collect()) == sorted(tuple(r) for r in many.select(cols).collect())
    assert sorted((r["partition"], r["offset"]) for r in many.collect()) == [(0, 6), (1, 6)]
    assert many.where(F.col("fizz") != F.col("offset")).count() == 0


def test_compaction_keeps_the_table(spark, tmp_path):
    from event_tally.sources.current_table import CurrentTotalsTable
    rows = [(p, o, "a", W0, W1, o, 0, 0) for p in (0, 1) for o in range(1, 7)]
    table = CurrentTotalsTable(spark, str(tmp_path / "t"))
    table.upsert(updates(spark, rows[:5]))
    table.upsert(updates(spark, rows[5:]))
    before = sorted(map(tuple, table.read().collect()))
    table.compact()
    table.upsert(updates(spark, rows[:3]))
    assert sorted(map(tuple, table.read().collect())) == before
