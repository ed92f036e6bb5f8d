"""Continuous jobs over several micro-batches equal their batch definitions."""

from __future__ import annotations

import random
from collections import defaultdict

import pyarrow.parquet as pq
from builders import events
from pyspark.sql import functions as F
from stream_inputs import write_batches
from test_streaming_counts import DAY, iso, label, random_batches

from event_tally.operators.windows import WindowSpec
from event_tally.plans import records, running, update_stream
from event_tally.schemas import TOPIC_RECORDS, WINDOW_UPDATES
from event_tally.sources.registry import Registry
from event_tally.streaming.generator import GeneratorStream
from event_tally.streaming.inputs import counted_event_stream
from event_tally.streaming.items import dropped_pairs, run_item_outputs, running_updates
from event_tally.streaming.topics import run_landing, run_latest_per_key, run_topic_counts
from event_tally.sources.tables import read_table

IDX = {"Fizz": 0, "Buzz": 1, "FizzBuzz": 2}


def brute_force_running(batches, grace=86_380_000):
    """Running rows and dropped pairs under the per-batch rule, in batch then arrival order."""
    totals, rows, dropped, seen = defaultdict(lambda: [0, 0, 0]), [], [], None
    for batch in batches:
        wm = None if seen is None else seen - grace
        counted = [r for r in batch if r[2] not in (None, "None") and r[3] is not None and r[4] is not None
                   and r[4] >= 0 and label(r[3]) != "None"]
        for part, off, name, value, ms, ingest in sorted(counted, key=lambda r: (r[5], r[0], r[1])):
            start = ms - ms % 20_000
            key = (name, iso(start), iso(start + 20_000))
            if wm is not None and start + 20_000 <= wm:
                dropped.append((part, off, name, label(value), *key[1:]))
                continue
            totals[key][IDX[label(value)]] += 1
            rows.append((part, off, *key, *totals[key]))
        ms_values = [r[4] for r in counted]
        if ms_values:
            seen = max(ms_values) if seen is None else max(seen, max(ms_values))
    return sorted(rows), sorted(dropped)


def with_ingest(batches):
    out, clock = [], 10 * DAY
    for batch in batches:
        rows = []
        for r in batch:
            clock += 7
            rows.append((*r, clock))
        out.append(rows)
    return out


def test_running_counts_and_dropped_pairs_over_batches(spark, tmp_path):
    batches = with_ingest(random_batches(seed=5, n_batches=5, per_batch=40))
    write_batches(str(tmp_path / "in"), [events(spark, b) for b in batches])
    out = str(tmp_path / "out")
    run_item_outputs(spark, counted_event_stream(spark, str(tmp_path / "in"), 1), out)
    got_rows = sorted(tuple(r) for r in running_updates(spark, out).collect())
    got_dropped = sorted((r["partition"], r["offset"], r["name"], r["class"], r["window_start"], r["window_stop"])
                         for r in dropped_pairs(spark, out).collect())
    want_rows, want_dropped = brute_force_running(batches)
    assert got_dropped == want_dropped and want_dropped
    assert got_rows == want_rows


def test_running_counts_in_one_batch_equal_the_batch_job(spark, small_tables, tmp_path):
    out = str(tmp_path / "out")
    run_item_outputs(spark, counted_event_stream(spark, f"{small_tables}/input_events.parquet"), out)
    got = sorted(tuple(r) for r in running_updates(spark, out).collect())
    want = sorted(tuple(r) for r in running.per_record_running_counts(spark, small_tables).collect())
    assert got == want
    assert dropped_pairs(spark, out).count() == 0


def _topic_batches(spark, tables_dir, n):
    rows = pq.read_table(f"{tables_dir}/topic_records.parquet").to_pylist()
    rnd = random.Random(4)
    rnd.shuffle(rows)
    chunks = [rows[i::n] for i in range(n)]
    chunks[-1] += chunks[0][:25]
    return [spark.createDataFrame([tuple(r[c] for c in TOPIC_RECORDS.names) for r in c], TOPIC_RECORDS)
            for c in chunks]


def test_landing_over_batches_with_repeats_equals_the_batch_landing(spark, small_tables, tmp_path):
    write_batches(str(tmp_path / "in"), _topic_batches(spark, small_tables, 3))
    registry = Registry.load(spark, small_tables)
    run_landing(spark, str(tmp_path / "in"), registry, str(tmp_path / "out"), max_files_per_trigger=1)
    write_batches(str(tmp_path / "in"), _topic_batches(spark, small_tables, 2), start=3)
    landed = run_landing(spark, str(tmp_path / "in"), registry, str(tmp_path / "out"), max_files_per_trigger=1)
    want = records.raw_to_landing_ingest(spark, small_tables, str(tmp_path / "batch"))
    assert sorted(map(tuple, landed.collect())) == sorted(map(tuple, want.select(landed.columns).collect()))
    assert landed.count() == landed.dropDuplicates(["topic", "partition", "offset"]).count()


def test_latest_per_key_over_shuffled_batches(spark, small_tables, tmp_path):
    rows = pq.read_table(f"{small_tables}/window_updates.parquet").to_pylist()
    rnd = random.Random(8)
    rnd.shuffle(rows)
    parts = [rows[i::4] + rows[: 30] for i in range(4)]
    frames = [spark.createDataFrame([tuple(r[c] for c in WINDOW_UPDATES.names) for r in p], WINDOW_UPDATES)
              for p in parts]
    write_batches(str(tmp_path / "in"), frames)
    from event_tally.sources.tables import stream_table
    got = run_latest_per_key(spark, stream_table(spark, str(tmp_path / "in"), WINDOW_UPDATES, 1), str(tmp_path / "o"))
    want = update_stream.latest_update_per_key(spark, small_tables)
    assert sorted(map(tuple, got.select(want.columns).collect())) == sorted(map(tuple, want.collect()))


def test_topic_counts_in_one_batch_have_no_expiry(spark, small_tables, tmp_path):
    registry = Registry.load(spark, small_tables)
    got = sorted(map(tuple, run_topic_counts(spark, f"{small_tables}/topic_records.parquet", registry, str(tmp_path / "out")).collect()))
    decoded = records.decoded_input(spark, small_tables)
    pairs = records.surviving_pairs(decoded, WindowSpec(), grace_ms=10**15)
    from event_tally.operators.windows import count_classes, format_bounds
    want = format_bounds(count_classes(pairs, ["name", "window_start_ms", "window_stop_ms"])).select(
        "name", "window_start", "window_stop", "fizz", "buzz", "fizz_buzz")
    assert got == sorted(map(tuple, want.collect()))
    assert spark.read.parquet(str(tmp_path / "out/changes")).count() == len(got)


def test_generator_stream_resumes_without_gaps_or_repeats(spark, small_tables, tmp_path):
    from event_tally.plans.generated import synthetic_events
    cfg = read_table(spark, small_tables, "producer_configs")
    GeneratorStream(spark, cfg, str(tmp_path / "g"), events_per_batch=50).run(max_batches=2)
    gen = GeneratorStream(spark, cfg, str(tmp_path / "g"), events_per_batch=50)
    gen.run()
    got = gen.events()
    want = synthetic_events(spark, small_tables)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.groupBy("producer_id", "seq").count().where(F.col("count") > 1).count() == 0


def test_time_sliced_generator_equals_the_batch_generator(spark, small_tables, tmp_path):
    from event_tally.plans.generated import synthetic_events
    from event_tally.streaming.generator import TimeSliceGeneratorStream
    cfg = read_table(spark, small_tables, "producer_configs")
    first = TimeSliceGeneratorStream(spark, cfg, str(tmp_path / "g"), slice_ms=3 * DAY)
    first.run(max_batches=2)
    assert not first.finished()
    gen = TimeSliceGeneratorStream(spark, cfg, str(tmp_path / "g"), slice_ms=3 * DAY)
    gen.run()
    assert gen.finished()
    got, want = gen.events(), synthetic_events(spark, small_tables)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    per_batch = spark.read.parquet(str(tmp_path / "g/events")).groupBy("batch_id").agg(
        F.min("event_time").alias("lo"), F.max("event_time").alias("hi")).orderBy("batch_id").collect()
    assert all(a["hi"] < b["lo"] for a, b in zip(per_batch, per_batch[1:]))


def test_end_to_end_equals_the_batch_load_test(spark, small_tables, tmp_path):
    from event_tally.plans.generated import synthetic_class_counts
    from event_tally.streaming.end_to_end import end_to_end_generated_counts
    got = end_to_end_generated_counts(spark, small_tables, str(tmp_path / "e2e"), slice_ms=4 * DAY, batches_per_leg=2)
    want = synthetic_class_counts(spark, small_tables)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_running_counts_resume_from_the_checkpoint(spark, tmp_path):
    batches = with_ingest(random_batches(seed=9, n_batches=6, per_batch=30))
    frames = [events(spark, b) for b in batches]
    for first, last in ((0, 3), (3, 6)):
        write_batches(str(tmp_path / "in"), frames[first:last], start=first)
        run_item_outputs(spark, counted_event_stream(spark, str(tmp_path / "in"), 1), str(tmp_path / "out"))
    assert sorted(tuple(r) for r in running_updates(spark, str(tmp_path / "out")).collect()) == brute_force_running(batches)[0]


def test_bounds_check_over_batches_reports_each_record_once(spark, tmp_path):
    import datetime as dt
    from event_tally.operators.updates import bounds_violations
    from event_tally.sources.tables import stream_table
    from event_tally.streaming.topics import run_bounds_check
    t = dt.datetime(2025, 6, 2, 14, 26, 5, tzinfo=dt.timezone.utc)
    # Made-up update rows with good and broken window bounds.
    rows = [(0, 1, "a", "2025-06-02T14:26:00Z", "2025-06-02T14:26:20Z", 1, 0, 0, t),
            (0, 2, "a", "2025-06-02 14:26:00Z", "2025-06-02T14:26:20Z", 1, 0, 0, t),
            (0, 3, "a", "2025-06-02T14:26:10Z", "2025-06-02T14:26:30Z", 1, 0, 0, t),
            (1, 1, "b", "2025-06-02T14:26:00Z", "2025-06-02T14:26:40Z", 1, 0, 0, t)]
    frames = [spark.createDataFrame(rows[:2], WINDOW_UPDATES), spark.createDataFrame(rows[1:], WINDOW_UPDATES)]
    write_batches(str(tmp_path / "in"), frames)
    got = run_bounds_check(spark, stream_table(spark, str(tmp_path / "in"), WINDOW_UPDATES, 1), str(tmp_path / "o"))
    want = bounds_violations(spark.createDataFrame(rows, WINDOW_UPDATES))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert got.count() == 3
