"""Counting rules on small hand-built inputs: classes, keys, windows, formatting."""

from __future__ import annotations

from builders import BASE_MS, at, events
from pyspark.sql import functions as F

from event_tally.functions.classes import classify
from event_tally.functions.timecols import iso_utc, parse_iso_utc_ms
from event_tally.operators import items as it
from event_tally.operators.windows import WindowSpec, count_classes, windowed_counts


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_classes_of_the_basic_values(spark):
    df = spark.createDataFrame([(v,) for v in (1, 3, 5, 15)], "v int")
    assert [r[0] for r in df.select(classify("v")).collect()] == ["None", "Fizz", "Buzz", "FizzBuzz"]


def test_classes_ignore_sign_and_zero_is_fizzbuzz(spark):
    values = [0, -3, -5, -15, -7, -2147483648, 2147483647, None]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = [r[0] for r in df.select(classify("v")).collect()]
    assert got == ["FizzBuzz", "Fizz", "Buzz", "FizzBuzz", "None", "None", "None", None]


def test_missing_keys_are_dropped_but_look_alikes_are_clients(spark):
    df = events(spark, [
        (0, 1, None, 3, BASE_MS), (0, 2, "None", 3, BASE_MS), (0, 3, "client-1", 5, BASE_MS),
        (0, 4, "none", 3, BASE_MS), (0, 5, " None", 3, BASE_MS), (0, 6, "", 3, BASE_MS),
        (0, 7, "None ", 3, BASE_MS), (0, 8, "NONE", 3, BASE_MS), (0, 9, "null", 3, BASE_MS),
    ])
    kept = [r["name"] for r in it.drop_missing_keys(df).orderBy("offset").collect()]
    assert kept == ["client-1", "none", " None", "", "None ", "NONE", "null"]


def test_unclassified_items_are_dropped(spark):
    df = events(spark, [(0, i, None, v, BASE_MS) for i, v in enumerate([3, 5, 15, 7, None])])
    got = [r["class"] for r in it.drop_unclassified(df).orderBy("offset").collect()]
    assert got == ["Fizz", "Buzz", "FizzBuzz"]


def test_six_events_in_one_window(spark):
    df = events(spark, [(0, i, "client-1", v, at(s)) for i, (v, s) in enumerate(
        [(3, 0), (5, 1), (15, 2), (3, 3), (5, 4), (15, 5)])])
    out = windowed_counts(it.counted_items(df))
    assert rows(out, "name", "window_start", "window_stop", "fizz", "buzz", "fizz_buzz") == [
        ("client-1", "2020-02-14T14:26:00Z", "2020-02-14T14:26:20Z", 2, 2, 2)]


def test_two_clients_with_repeats_and_an_unclassified_value(spark):
    df = events(spark, [(0, i, n, v, at(5)) for i, (n, v) in enumerate(
        [("client-1", 3), ("client-1", 3), ("client-2", 5), ("client-2", 5), ("client-2", 8)])])
    out = windowed_counts(it.counted_items(df))
    assert rows(out, "name", "fizz", "buzz", "fizz_buzz") == [("client-1", 2, 0, 0), ("client-2", 0, 2, 0)]


def test_three_events_in_three_windows(spark):
    df = events(spark, [(0, i, "client-1", v, at(s)) for i, (v, s) in enumerate([(3, 5), (5, 25), (15, 45)])])
    out = windowed_counts(it.counted_items(df))
    assert rows(out, "window_start", "window_stop", "fizz", "buzz", "fizz_buzz") == [
        ("2020-02-14T14:26:00Z", "2020-02-14T14:26:20Z", 1, 0, 0),
        ("2020-02-14T14:26:20Z", "2020-02-14T14:26:40Z", 0, 1, 0),
        ("2020-02-14T14:26:40Z", "2020-02-14T14:27:00Z", 0, 0, 1),
    ]


def test_odd_names_are_counted_and_a_client_with_only_sevens_is_absent(spark):
    df = events(spark, [
        (0, 1, "none", 3, at(1)), (0, 2, " None", 3, at(1)), (0, 3, "", 3, at(1)),
        (0, 4, "sevens", 7, at(1)), (0, 5, "empty", None, None),
    ])
    out = windowed_counts(it.counted_items(df))
    assert rows(out, "name") == [("",), (" None",), ("none",)]
    assert rows(it.invalid_events(df), "offset", "reason") == [(5, "null_payload")]


def test_hopping_windows_count_each_event_in_every_window_holding_it(spark):
    df = events(spark, [(0, i, "a", v, at(s)) for i, (v, s) in enumerate([(3, 5), (5, 15), (15, 25)])])
    out = windowed_counts(it.counted_items(df), WindowSpec(20_000, 10_000))
    got = rows(out, "window_start", "fizz", "buzz", "fizz_buzz")
    assert got == [
        ("2020-02-14T14:25:50Z", 1, 0, 0),
        ("2020-02-14T14:26:00Z", 1, 1, 0),
        ("2020-02-14T14:26:10Z", 0, 1, 1),
        ("2020-02-14T14:26:20Z", 0, 0, 1),
    ]


def test_no_window_starts_before_the_epoch_and_pre_epoch_events_are_skipped(spark):
    df = events(spark, [(0, 1, "a", 3, 5000), (0, 2, "a", 3, -1)])
    out = windowed_counts(it.counted_items(df), WindowSpec(20_000, 10_000))
    assert rows(out, "window_start", "window_stop", "fizz") == [("1970-01-01T00:00:00Z", "1970-01-01T00:00:20Z", 1)]
    assert rows(it.invalid_events(df), "offset", "reason") == [(2, "before_epoch")]


def test_bounds_print_in_utc_whatever_the_session_zone(spark):
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"
    df = spark.createDataFrame([(1581690360500,), (1583634600000,), (1604212200000,), (0,), (-1,)], "ms long")
    got = [r[0] for r in df.select(iso_utc("ms")).collect()]
    assert got == ["2020-02-14T14:26:00.500Z", "2020-03-08T02:30:00Z", "2020-11-01T06:30:00Z",
                   "1970-01-01T00:00:00Z", "1969-12-31T23:59:59.999Z"]


def test_iso_parsing_accepts_only_canonical_bounds(spark):
    texts = ["2020-02-14T14:26:00Z", "2020-02-14T14:26:00.500Z", "2020-02-14T14:26:00.000Z",
             "2020-02-30T00:00:00Z", "2020-02-14 14:26:00Z", "2020-02-14T24:00:00Z", "2020-02-14T14:26:00+00:00",
             "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_iso_utc_ms("t")).collect()]
    assert got == [1581690360000, 1581690360500, None, None, None, None, None, None, None]


def test_half_open_windows_put_a_boundary_event_in_the_next_window(spark):
    df = events(spark, [(0, 1, "a", 3, at(20) - 1), (0, 2, "a", 3, at(20))])
    out = windowed_counts(it.counted_items(df))
    assert rows(out, "window_start", "fizz") == [("2020-02-14T14:26:00Z", 1), ("2020-02-14T14:26:20Z", 1)]


def test_drop_summary_accounts_for_every_row(spark):
    df = events(spark, [
        (0, 1, None, 3, BASE_MS), (0, 2, "None", 3, BASE_MS), (0, 3, "a", None, BASE_MS),
        (0, 4, "a", 3, -5), (0, 5, "a", 7, BASE_MS), (0, 6, "a", 3, BASE_MS), (0, 6, "a", 3, BASE_MS),
    ])
    got = dict(rows(it.drop_summary(df), "reason", "events"))
    assert got == {"null_key": 1, "none_key": 1, "null_payload": 1, "before_epoch": 1, "unclassified": 1, "counted": 2}


def test_all_time_totals_never_hold_a_client_with_three_zeros(spark):
    df = events(spark, [(0, 1, "a", 7, BASE_MS), (0, 2, "b", 30, BASE_MS)])
    out = count_classes(it.counted_items(df), ["name"])
    assert rows(out, "name", "fizz", "buzz", "fizz_buzz") == [("b", 0, 0, 1)]
    assert out.where((F.col("fizz") + F.col("buzz") + F.col("fizz_buzz")) == 0).count() == 0
