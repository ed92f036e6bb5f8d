"""Late-data replay and running totals, checked on built rows and against brute force."""

from __future__ import annotations

import random

from builders import BASE_MS, at, events
from pyspark.sql import functions as F

from event_tally.operators import items as it
from event_tally.operators.late import expired, with_stream_time
from event_tally.operators.prefix import previous_in_group, running_counts, running_max
from event_tally.operators.windows import WindowSpec, assign_windows
from event_tally.plans.late_replay import replay_counts
from event_tally.plans.running import arrival_block, running_window_totals


def test_default_grace_drops_only_the_pair_behind_by_a_day(spark):
    df = events(spark, [
        (0, 1, "a", 3, 0), (0, 2, "b", 3, 86_399_999), (0, 3, "a", 5, 1_000),
        (0, 4, "b", 3, 86_400_000), (0, 5, "a", 15, 2_000), (0, 6, "a", 3, 20_000),
    ])
    timed = with_stream_time(it.counted_items(df))
    pairs = assign_windows(timed, WindowSpec())
    dropped = [r["offset"] for r in pairs.where(expired(grace=WindowSpec().default_grace_ms())).collect()]
    assert dropped == [5]
    totals = {(r["name"], r["window_start"]): (r["fizz"], r["buzz"], r["fizz_buzz"])
              for r in replay_counts(timed, WindowSpec()).collect()}
    assert totals[("a", "1970-01-01T00:00:00Z")] == (1, 1, 0)
    assert totals[("a", "1970-01-01T00:00:20Z")] == (1, 0, 0)


def test_zero_grace_drops_an_event_behind_the_current_window(spark):
    df = events(spark, [(0, 1, "a", 3, at(25)), (0, 2, "a", 3, at(5)), (0, 3, "a", 3, at(21))])
    timed = with_stream_time(it.counted_items(df))
    kept = {r["window_start"]: r["fizz"] for r in replay_counts(timed, WindowSpec(), grace_ms=0).collect()}
    assert kept == {"2020-02-14T14:26:20Z": 2}


def test_stream_time_is_per_partition_and_copies_share_their_original(spark):
    df = events(spark, [
        (0, 1, "a", 3, at(100)), (1, 1, "a", 3, at(5)), (0, 2, "a", 3, at(10)),
        (1, 2, "a", 3, at(7)), (0, 2, "a", 3, at(10)),
    ])
    got = sorted((r["partition"], r["offset"], r["stream_ms"]) for r in with_stream_time(it.counted_items(df)).collect())
    assert got == [(0, 1, at(100)), (0, 2, at(100)), (0, 2, at(100)), (1, 1, at(5)), (1, 2, at(7))]


def test_block_wise_running_max_equals_a_plain_running_max(spark):
    rnd = random.Random(7)
    data = [(g, o, rnd.randint(0, 1000)) for g in range(3) for o in range(200) for _ in range(rnd.choice([1, 1, 2]))]
    df = spark.createDataFrame(data, "g int, o long, v long")
    got = running_max(df, ["g"], "o", F.floor(F.col("o") / 7), "v", "m")
    expected = {}
    for g in range(3):
        best = None
        for o in range(200):
            vals = [v for gg, oo, v in data if gg == g and oo == o]
            if vals:
                best = max([best, *vals]) if best is not None else max(vals)
                expected[(g, o)] = best
    assert {(r["g"], r["o"]): r["m"] for r in got.collect()} == expected


def test_block_wise_running_counts_equal_counting_in_order(spark):
    rnd = random.Random(11)
    data = [(rnd.choice("xy"), t, rnd.random() < 0.5) for t in range(500)]
    df = spark.createDataFrame(data, "k string, t long, hit boolean")
    got = running_counts(df, ["k"], ["t"], F.floor(F.col("t") / 13), {"n": F.col("hit")})
    expected, seen = {}, {"x": 0, "y": 0}
    for k, t, hit in data:
        seen[k] += int(hit)
        expected[(k, t)] = seen[k]
    assert {(r["k"], r["t"]): r["n"] for r in got.collect()} == expected


def test_block_wise_previous_row_equals_a_plain_lag(spark):
    rnd = random.Random(3)
    data = [(rnd.choice("pq"), o, rnd.randint(0, 9)) for o in range(300)]
    df = spark.createDataFrame(data, "k string, o long, v int")
    got = previous_in_group(df, ["k"], "o", F.floor(F.col("o") / 17), ["v"])
    expected, last = {}, {}
    for k, o, v in data:
        expected[(k, o)] = last.get(k, (None, None))
        last[k] = (o, v)
    assert {(r["k"], r["o"]): (r["prev_o"], r["prev_v"]) for r in got.collect()} == expected


def test_running_totals_after_each_item(spark):
    df = events(spark, [(0, i, "client-1", v, BASE_MS) for i, v in enumerate([3, 5, 15])])
    pairs = assign_windows(it.counted_items(df), WindowSpec())
    out = running_window_totals(pairs, ["ingest_time", "partition", "offset"], arrival_block())
    assert [(r["fizz"], r["buzz"], r["fizz_buzz"]) for r in out.orderBy("offset").collect()] == [
        (1, 0, 0), (1, 1, 0), (1, 1, 1)]


def test_running_totals_restart_in_each_window(spark):
    base = 1_561_399_800_000  # 2019-06-24T18:10:00Z
    secs = [0, 5, 15, 30, 40, 115]
    df = events(spark, [(0, i, "client", 15, base + s * 1000, base + s * 1000) for i, s in enumerate(secs)])
    pairs = assign_windows(it.counted_items(df), WindowSpec())
    out = running_window_totals(pairs, ["ingest_time", "partition", "offset"], arrival_block())
    assert [r["fizz_buzz"] for r in out.orderBy("offset").collect()] == [1, 2, 3, 1, 1, 1]


def test_running_totals_span_arrival_blocks(spark):
    df = events(spark, [(i % 2, i, "c", 3, at(1), at(i * 0.4)) for i in range(12)])
    pairs = assign_windows(it.counted_items(df), WindowSpec())
    out = running_window_totals(pairs, ["ingest_time", "partition", "offset"], arrival_block())
    assert [r["fizz"] for r in out.orderBy("ingest_time").collect()] == list(range(1, 13))
