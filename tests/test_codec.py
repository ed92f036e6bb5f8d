"""Framed record codec: known bytes, round trips and a brute-force reading of the tables."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
import wire_bytes as W
from builders import BASE_MS, events
from pyspark.sql import functions as F

from event_tally.functions.records import layout_from_schema
from event_tally.plans import records
from event_tally.schemas import TOPIC_RECORDS, WINDOW_UPDATES
from event_tally.sources import codec
from event_tally.sources.registry import Registry
from event_tally.sources.tables import read_table


def body_hex(b: bytes) -> str:
    return bytes(b)[5:].hex().upper()


def test_known_record_bodies(spark):
    df = events(spark, [(0, i, "client-1", v, BASE_MS) for i, v in enumerate([3, 300, -15, -2147483648])])
    enc = codec.encode_input_events(df).orderBy("offset").collect()
    assert body_hex(enc[0]["key"]) == "10636C69656E742D31"
    assert bytes(enc[0]["key"])[:5].hex() == "0000000065"
    assert [body_hex(r["value"]) for r in enc] == [
        "0680C3BCC1885C", "D80480C3BCC1885C", "1D80C3BCC1885C", "FFFFFFFF0F80C3BCC1885C"]
    upd = spark.createDataFrame(
        [(0, 1, "client-1", "2020-02-14T14:26:00Z", "2020-02-14T14:26:20Z", 2, 2, 2, None)], WINDOW_UPDATES)
    out = codec.encode_window_totals(upd).collect()[0]
    assert body_hex(out["out_value"]) == "040404"
    assert body_hex(out["out_key"]) == (
        "10636C69656E742D3128323032302D30322D31345431343A32363A30305A28323032302D30322D31345431343A32363A32305A")


def _registry(spark, tables_dir):
    reg = read_table(spark, tables_dir, "schema_registry")
    return Registry.from_table(reg), {r["schema_id"]: (r["subject"], r["schema_text"]) for r in reg.collect()}


def test_encoded_events_decode_back(spark, small_tables):
    reg, _ = _registry(spark, small_tables)
    landed = read_table(spark, small_tables, "input_events")
    enc = codec.encode_input_events(landed)
    raw = enc.select("topic", "partition", "offset", "key", "value",
                     F.current_timestamp().alias("broker_time"), F.lit(0).alias("timestamp_type"))
    dec = codec.decode_input_records(raw, reg)
    back = dec.select("partition", "offset", "status", "name", "value_int", "event_time")
    joined = back.join(landed.select("partition", "offset", F.col("name").alias("n0"), F.col("value").alias("v0"),
                                     F.col("event_time").alias("t0")).dropDuplicates(["partition", "offset"]),
                       ["partition", "offset"])
    bad = joined.where(
        ~((F.col("status") == "ok") & F.col("name").eqNullSafe(F.col("n0")) & (F.col("value_int") == F.col("v0"))
          & (F.col("event_time") == F.col("t0")))
        & ~((F.col("status") == "tombstone") & (F.col("v0").isNull() | F.col("t0").isNull()))
    )
    assert bad.count() == 0


def test_encoded_totals_decode_back(spark, small_tables):
    reg, _ = _registry(spark, small_tables)
    upd = read_table(spark, small_tables, "window_updates")
    enc = codec.encode_window_totals(upd).select(
        F.lit("class-totals").alias("topic"), "partition", "offset", F.col("out_key").alias("key"),
        F.col("out_value").alias("value"), "record_time", F.lit(0).alias("timestamp_type"),
    ).withColumnRenamed("record_time", "broker_time")
    dec = codec.decode_output_records(enc, reg)
    cols = ["partition", "offset", "name", "window_start", "window_stop", "fizz", "buzz", "fizz_buzz"]
    assert dec.where(F.col("status") != "ok").count() == 0
    assert sorted(map(tuple, dec.select(cols).collect())) == sorted(map(tuple, upd.select(cols).collect()))


def test_key_and_value_are_each_decoded_once_for_whole_batches(spark, small_tables):
    reg, _ = _registry(spark, small_tables)
    decoded = codec.decode_input_records(read_table(spark, small_tables, "topic_records"), reg)
    plan = decoded.where("status = 'ok' AND name <> 'None' AND value_int > 3")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 2


def test_odd_names_keep_their_exact_bytes(spark, small_tables):
    reg, _ = _registry(spark, small_tables)
    names = ["", " None", "é", "é", "\U0001f600", "x" * 5000, "tab\tname"]
    df = events(spark, [(0, i, n, 3, BASE_MS) for i, n in enumerate(names)])
    enc = codec.encode_input_events(df)
    raw = enc.select("topic", "partition", "offset", "key", "value", F.current_timestamp().alias("broker_time"),
                     F.lit(0).alias("timestamp_type"))
    got = [r["name"] for r in codec.decode_input_records(raw, reg).orderBy("offset").collect()]
    assert got == names


@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
def test_decoding_equals_a_byte_by_byte_reading(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    _, reg = _registry(spark, tables_dir)
    tr = pq.read_table(f"{tables_dir}/topic_records.parquet").to_pylist()
    expected = []
    for r in tr:
        if r["topic"] != "keyed-events":
            continue
        kr, _, kb = W.check_field(r["key"], "keyed-events-key", reg)
        vr, _, vb = W.check_field(r["value"], "keyed-events-value", reg)
        status = ("bad_key" if r["key"] is not None and kr else "tombstone" if r["value"] is None
                  else "bad_value" if vr else "ok")
        ok = status == "ok"
        header_id = (int.from_bytes(r["value"][1:5], "big", signed=True)
                     if r["value"] is not None and len(r["value"]) >= 5 else None)
        expected.append((r["partition"], r["offset"], status,
                         kb["name"] if r["key"] is not None and not kr else None,
                         vb["value"] if ok else None, vb["timestamp"] if ok else None, vb.get("origin") if ok else None,
                         header_id))
    got = records.decode_input_records(spark, tables_dir).select(
        "partition", "offset", "status", "name", "value", F.unix_millis("event_time").alias("ms"), "origin",
        "value_schema_id")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
def test_quarantine_equals_a_byte_by_byte_reading(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    _, reg = _registry(spark, tables_dir)
    expected = []
    for r in pq.read_table(f"{tables_dir}/topic_records.parquet").to_pylist():
        key = (r["topic"], r["partition"], r["offset"])
        if r["topic"] not in ("keyed-events", "class-totals"):
            expected.append((*key, None, "unknown_topic"))
            continue
        if r["key"] is None and r["topic"] == "class-totals":
            expected.append((*key, "key", "missing_key"))
            continue
        kr, _, _ = W.check_field(r["key"], f"{r['topic']}-key", reg)
        vr, _, _ = W.check_field(r["value"], f"{r['topic']}-value", reg)
        if kr:
            expected.append((*key, "key", kr))
        elif vr:
            expected.append((*key, "value", vr))
    got = records.undecodable_record_quarantine(spark, tables_dir).select(
        "topic", "partition", "offset", "field", "reason")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)


def test_each_failure_reason_on_made_up_records(spark, small_tables):
    reg, _ = _registry(spark, small_tables)
    good_key = W.frame(101, W.encode_string("c"))
    good_value = W.frame(102, W.encode_varint(3, 32) + W.encode_varint(5, 64))
    with_origin = W.frame(108, W.encode_varint(3, 32) + W.encode_varint(5, 64) + W.encode_varint(1, 64)
                          + W.encode_string("batch"))
    cases = [
        (good_key, good_value, None), (good_key, with_origin, None), (None, good_value, None),
        (good_key, None, None), (b"\x00\x00", good_value, "too_short"), (b"\x01" + good_key[1:], good_value, "bad_magic"),
        (W.frame(999, b"\x02c"), good_value, "unknown_schema"), (good_key, W.frame(101, b"\x02c"), "wrong_subject"),
        (good_key, good_value[:-1], "bad_body"), (good_key, good_value + b"\x00", "bad_body"),
        (good_key, b'{"value": 3}', "bad_magic"), (good_key, b"", "too_short"),
    ]
    rows = [("keyed-events", 0, i, k, v, None, 0) for i, (k, v, _) in enumerate(cases)]
    df = spark.createDataFrame(rows, TOPIC_RECORDS)
    got = {r["offset"]: r["reason"] for r in codec.undecodable_records(df, reg).collect()}
    assert got == {i: reason for i, (_, _, reason) in enumerate(cases) if reason}
    dec = {r["offset"]: (r["status"], r["origin"]) for r in codec.decode_input_records(df, reg).collect()}
    assert dec[1] == ("ok", "batch") and dec[2] == ("ok", None) and dec[3] == ("tombstone", None)


def test_hostile_lengths_and_far_times_neither_stop_the_job_nor_vanish(spark, small_tables):
    """Made-up records: string lengths near 2^62 and 2^63, and a time in microseconds instead of milliseconds."""
    reg, _ = _registry(spark, small_tables)
    df = events(spark, [(0, i, "client-1", 3, BASE_MS) for i in range(3)])
    good = codec.encode_input_events(df).select("topic", "partition", "offset", "key", "value", F.current_timestamp().alias("broker_time"))
    header = bytes(good.first()["key"])[:5].hex().upper()
    key = F.when(F.col("offset") == 0, F.unhex(F.lit(header + "80808080808080808001" + "61"))).when(
        F.col("offset") == 1, F.unhex(F.lit(header + "FEFFFFFFFFFFFFFFFF0161"))).otherwise(F.col("key"))
    rows = codec.decode_input_records(good.withColumn("key", key), reg).select("offset", "status", "reason").orderBy("offset").collect()
    assert [(r.status, r.reason) for r in rows] == [("bad_key", "bad_body")] * 2 + [("ok", None)]
    far = F.timestamp_millis(F.lit(1_750_000_000_000_000))
    back = codec.decode_input_records(codec.encode_input_events(df.withColumn("event_time", far)).withColumn("broker_time", F.current_timestamp()), reg)
    assert back.where(F.unix_millis("event_time") == 1_750_000_000_000_000).count() == 3


def test_a_union_with_an_annotated_string_is_a_nullable_string():
    schema = '{"type": "record", "name": "R", "fields": [{"name": "a", "type": ["null", {"type": "string", "avro.java.string": "String"}]}]}'
    assert layout_from_schema(schema).fields[0].kind == "nullable_string"
