"""The counting job of several profiles over several micro-batches, with a restart between them."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from builders import at, ts
from stream_inputs import write_batches
from test_raw_topic_jobs import IDX, iso, label
import wire_bytes as W

from event_tally.schemas import TABLES, TOPIC_RECORDS
from event_tally.sources.registry import Registry
from event_tally.streaming.jobs import run_profile_jobs

START = at(5000)
PROFILES = [  # profile, application, size, step, grace, reset, input, output
    ("all/20s", "app-1", 20_000, 20_000, None, "earliest", "keyed-events", "totals-1"),
    ("new", "app-2", 20_000, 15_000, 60_000, "latest", "keyed-events", "totals-2"),
    ("strict", "app-3", 10_000, 10_000, 0, "earliest", "keyed-events", "totals-3"),
    ("broken", "app-4", 10_000, 20_000, 0, "earliest", "keyed-events", "totals-4"),
]


def expected(batches):
    totals = defaultdict(lambda: [0, 0, 0])
    for profile, application, size, step, grace, reset, _, output in PROFILES[:3]:
        grace, seen = max(86_400_000, size) - size if grace is None else grace, None
        for batch in batches:
            limit = None if seen is None else seen - grace
            for name, value, ms, broker in batch:
                if label(value) == "None" or (reset == "latest" and broker < START):
                    continue
                seen = ms if seen is None else max(seen, ms)
                for k in range(-(-size // step)):
                    start = ms - ms % step - k * step
                    if start <= ms < start + size and (limit is None or start + size > limit):
                        totals[profile, application, output, name, iso(start), iso(start + size)][IDX[label(value)]] += 1
    return sorted((*k, *v) for k, v in totals.items())


def test_profiles_count_side_by_side_and_resume(spark, small_tables, tmp_path):
    # Made-up events: every batch has some that are an hour or two days late.
    batches = [[(f"c{i % 3}", 3 * i, at(2000 * b + 7 * i - (3600 if i % 9 == 4 else 172_800 if i % 9 == 7 else 0)), at(2000 * b + 40 * i)) for i in range(60)] for b in range(4)]
    frames, offset = [], 0
    for batch in batches:
        rows = []
        for name, value, ms, broker in batch:
            offset += 1
            record = W.frame(101, W.encode_string(name)), W.frame(102, W.encode_varint(value, 32) + W.encode_varint(ms, 64))
            rows.append(("keyed-events", 0, offset, *record, ts(broker), 0))
        frames.append(spark.createDataFrame([*rows, ("keyed-events", 0, -offset, b"x", b"y", ts(at(0)), 0)], TOPIC_RECORDS))
    profiles = spark.createDataFrame(PROFILES, TABLES["job_profiles"])
    reg, first = Registry.load(spark, small_tables), dt.datetime.fromtimestamp(START / 1000, dt.timezone.utc)
    write_batches(str(tmp_path / "in"), frames[:2])
    run_profile_jobs(spark, profiles, reg, str(tmp_path / "in"), str(tmp_path / "out"), first, 1)
    write_batches(str(tmp_path / "in"), frames[2:], start=2)
    # The later start must not matter: a restarted job goes on where it stopped.
    got = run_profile_jobs(spark, profiles, reg, str(tmp_path / "in"), str(tmp_path / "out"), first + dt.timedelta(days=9), 1)
    assert sorted(tuple(r) for r in got.collect()) == expected(batches)
    published = spark.read.parquet(str(tmp_path / "out/strict/changes"))
    assert published.where("key IS NULL OR value IS NULL").count() == 0
