"""Jobs over raw topic records against a byte-by-byte, row-by-row Python reading."""

from __future__ import annotations

from collections import defaultdict

import pyarrow.parquet as pq
import pytest
import wire_bytes as W
from pyspark.sql import functions as F

from event_tally.plans import generated, records

GRACE = 86_380_000
IDX = {"Fizz": 0, "Buzz": 1, "FizzBuzz": 2}


def label(v: int) -> str:
    return "FizzBuzz" if v % 15 == 0 else "Buzz" if v % 5 == 0 else "Fizz" if v % 3 == 0 else "None"


def iso(ms: int) -> str:
    import datetime as dt
    t = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=ms)
    return t.strftime("%Y-%m-%dT%H:%M:%S") + (f".{ms % 1000:03d}" if ms % 1000 else "") + "Z"


def registry(tables_dir):
    reg = pq.read_table(f"{tables_dir}/schema_registry.parquet").to_pylist()
    return {r["schema_id"]: (r["subject"], r["schema_text"]) for r in reg}


def decoded_inputs(tables_dir):
    reg = registry(tables_dir)
    out = []
    for r in pq.read_table(f"{tables_dir}/topic_records.parquet").to_pylist():
        if r["topic"] != "keyed-events":
            continue
        kr, _, kb = W.check_field(r["key"], "keyed-events-key", reg)
        vr, _, vb = W.check_field(r["value"], "keyed-events-value", reg)
        if (r["key"] is not None and kr) or r["value"] is None or vr:
            continue
        out.append((r, kb["name"] if r["key"] is not None else None, vb["value"], vb["timestamp"]))
    return out


def brute_force_updates(tables_dir):
    rows = decoded_inputs(tables_dir)
    counted = [(r, n, v, ms) for r, n, v, ms in rows
               if n is not None and n != "None" and ms >= 0 and label(v) != "None"]
    stream = {}
    by_partition = defaultdict(list)
    for item in counted:
        by_partition[item[0]["partition"]].append(item)
    for part, items in by_partition.items():
        best = None
        offsets = sorted({i[0]["offset"] for i in items})
        max_at = defaultdict(lambda: None)
        for i in items:
            o = i[0]["offset"]
            max_at[o] = i[3] if max_at[o] is None else max(max_at[o], i[3])
        for o in offsets:
            best = max_at[o] if best is None else max(best, max_at[o])
            stream[(part, o)] = best
    kept = []
    for r, n, v, ms in counted:
        start = ms - ms % 20_000
        if start + 20_000 <= stream[(r["partition"], r["offset"])] - GRACE:
            continue
        kept.append((r["broker_time"], r["partition"], r["offset"], n, start, label(v)))
    kept.sort(key=lambda k: (k[0], k[1], k[2]))
    totals, updates = defaultdict(lambda: [0, 0, 0]), []
    for bt, part, off, n, start, cls in kept:
        key = (n, iso(start), iso(start + 20_000))
        totals[key][IDX[cls]] += 1
        updates.append((part, off, *key, *totals[key]))
    return sorted(updates), sorted((*k, *v) for k, v in totals.items())


@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
def test_update_stream_and_final_totals(spark, request, which, tmp_path):
    tables_dir = request.getfixturevalue(which)
    want_updates, want_totals = brute_force_updates(tables_dir)
    got = records.raw_topic_update_stream(spark, tables_dir, str(tmp_path / "u"))
    got_updates = sorted(tuple(r) for r in got.select(
        "in_partition", "in_offset", "name", "window_start", "window_stop", "fizz", "buzz", "fizz_buzz").collect())
    assert got_updates == want_updates
    for r in got.limit(50).collect():
        key = W.frame(103, b"".join(W.encode_string(r[c]) for c in ("name", "window_start", "window_stop")))
        value = W.frame(104, b"".join(W.encode_varint(r[c], 32) for c in ("fizz", "buzz", "fizz_buzz")))
        assert bytes(r["out_key"]) == key and bytes(r["out_value"]) == value
    totals = records.raw_topic_class_counts(spark, tables_dir, str(tmp_path / "t"))
    assert sorted(map(tuple, totals.collect())) == want_totals


def test_output_topic_consumer_keeps_the_greatest_offset(spark, odd_tables):
    reg = registry(odd_tables)
    latest = {}
    for r in pq.read_table(f"{odd_tables}/topic_records.parquet").to_pylist():
        if r["topic"] != "class-totals" or r["key"] is None or r["value"] is None:
            continue
        kr, _, kb = W.check_field(r["key"], "class-totals-key", reg)
        vr, _, vb = W.check_field(r["value"], "class-totals-value", reg)
        if kr or vr:
            continue
        key = (r["partition"], kb["name"], kb["window_start"], kb["window_stop"])
        if key not in latest or latest[key][-1] < r["offset"]:
            latest[key] = (vb["fizz"], vb["buzz"], vb["fizz_buzz"], r["offset"])
    got = records.update_stream_consumer(spark, odd_tables).collect()
    assert sorted(tuple(r) for r in got) == sorted((*k, *v) for k, v in latest.items())


def test_landing_keeps_each_record_once(spark, odd_tables, tmp_path):
    want = {}
    reg = registry(odd_tables)
    for r in pq.read_table(f"{odd_tables}/topic_records.parquet").to_pylist():
        if r["topic"] != "keyed-events":
            continue
        kr, _, kb = W.check_field(r["key"], "keyed-events-key", reg)
        vr, _, vb = W.check_field(r["value"], "keyed-events-value", reg)
        if r["key"] is not None and kr or (r["value"] is not None and vr):
            continue
        ok = r["value"] is not None
        want[(r["topic"], r["partition"], r["offset"])] = (
            kb["name"] if r["key"] is not None else None, vb["value"] if ok else None,
            vb["timestamp"] if ok else None)
    got = records.raw_to_landing_ingest(spark, odd_tables, str(tmp_path / "l"))
    rows = got.select("topic", "partition", "offset", "name", "value", F.unix_millis("event_time").alias("ms")).collect()
    assert len(rows) == len(want)
    assert {(r["topic"], r["partition"], r["offset"]): (r["name"], r["value"], r["ms"]) for r in rows} == want


def test_generator_records_decode_to_the_generated_events(spark, small_tables, tmp_path):
    recs = generated.event_generator_job(spark, small_tables, str(tmp_path / "g")).collect()
    events = {(r["producer_id"], r["seq"]): r for r in generated.synthetic_events(spark, small_tables)
              .withColumn("ms", F.unix_millis("event_time")).collect()}
    assert len(recs) == len(events)
    reg = registry(small_tables)
    for r in recs:
        e = events[(r["producer_id"], r["seq"])]
        _, _, kb = W.check_field(bytes(r["key"]), "keyed-events-key", reg)
        vr, _, vb = W.check_field(bytes(r["value"]), "keyed-events-value", reg)
        assert vr is None and kb["name"] == e["name"] and vb["value"] == e["value"]
        assert vb["timestamp"] == e["ms"]
