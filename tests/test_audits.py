"""Audits against brute force, and the laws that tie corrections to the counts."""

from __future__ import annotations

import random
from collections import defaultdict

import pandas as pd
import pyarrow.parquet as pq
import wire_bytes as W
from builders import at, events, ts
from conftest import assert_same_rows
from pyspark.sql import functions as F
from test_raw_topic_jobs import brute_force_updates, registry

from event_tally.plans import audits, batch_counts, late_replay
from event_tally.schemas import TABLES, TOPIC_RECORDS
from event_tally.sources.registry import Registry


def test_gaps_over_several_blocks_with_copies(spark, monkeypatch):
    monkeypatch.setattr(audits, "BITMAP", 10)
    rng = random.Random(6)
    offsets = {(t, p): sorted(rng.sample(range(5, 200), 90 + 40 * p)) for t in ("a", "b") for p in (0, 1)}
    rows = [(t, p, o, None, None, ts(at(o)), 0) for (t, p), found in offsets.items() for o in found]
    rows += rng.sample(rows, 80) + [("full", 0, o, None, None, ts(at(o)), 0) for o in range(30)]
    rng.shuffle(rows)
    got = audits.offset_gaps(spark.createDataFrame(rows, TOPIC_RECORDS)).select("topic", "partition", "first_offset", "last_offset", "records", F.unix_millis("time_before"), F.unix_millis("time_after")).collect()
    want = [(t, p, a + 1, b - 1, b - a - 1, at(a), at(b)) for (t, p), found in offsets.items() for a, b in zip(found, found[1:], strict=False) if b > a + 1]
    assert sorted(map(tuple, got)) == sorted(want)


def test_delivery_of_clients_with_many_producers(spark):
    rng = random.Random(3)
    producers = [(i, rng.choice(["a", "b", None]), "t", rng.choice([None, 0, 5, 50, 200]), rng.choice([None, 0, 9]), at(rng.randrange(0, 20_000)), rng.choice([0, 3])) for i in range(60)]
    landed = [(0, i, rng.choice(["a", "b", "c", "None", None]), rng.choice([-1, 3, 7, 60, 250, 400, None]), at(rng.randrange(-99, 20_000))) for i in range(400)]
    configs = spark.createDataFrame([(*p[:5], ts(p[5]), p[6]) for p in producers], TABLES["producer_configs"])
    want = defaultdict(lambda: [0] * 5)
    usable = [(c, 300 if m is None else m, s, n) for _, c, _, m, d, s, n in producers if c and (m is None or m > 0) and d != 0 and n]
    for c, _, _, n in usable:
        want[c][0] += 1
        want[c][1] += n
    for _, _, name, value, ms in landed:
        if name is not None and value is not None:
            want[name][2] += 1
            want[name][4] += not any(c == name and ms >= s and 0 <= value < m for c, m, s, _ in usable)
    for w in want.values():
        w[3] = max(0, w[1] - w[2])
    got = audits.delivery(configs, events(spark, landed + landed[:50], topic="t"))
    assert sorted(tuple(r) for r in got.collect()) == sorted(("t", n, *w) for n, w in want.items())


def test_published_totals(spark, odd_tables, tmp_path):
    reg, rows = registry(odd_tables), {}
    for r in pq.read_table(f"{odd_tables}/topic_records.parquet").to_pylist():
        rows[r["topic"], r["partition"], r["offset"]] = r
    # One published total repeats what was counted, one contradicts it; both records are made up for the test.
    table = pd.DataFrame([*rows.values()])
    (tmp_path / "once").mkdir()
    table.to_parquet(tmp_path / "once/topic_records.parquet", coerce_timestamps="us")
    pq.write_table(pq.read_table(f"{odd_tables}/schema_registry.parquet"), tmp_path / "once/schema_registry.parquet")
    counted = {r[:3]: r[3:] for r in brute_force_updates(str(tmp_path / "once"))[1]}
    made_up = []
    for i, (key, totals) in enumerate(sorted(counted.items())[:2]):
        value = W.frame(104, b"".join(W.encode_varint(t + i, 32) for t in totals))
        made_up.append(("class-totals", 99, i, W.frame(103, b"".join(map(W.encode_string, key))), value, ts(at(0)), 0))
    published = defaultdict(dict)
    for r in [*rows.values(), *(dict(zip(TOPIC_RECORDS.names, m, strict=True)) for m in made_up)]:
        if r["topic"] != "class-totals" or r["key"] is None or r["value"] is None:
            continue
        (key_problem, _, k), (value_problem, _, v) = W.check_field(r["key"], "class-totals-key", reg), W.check_field(r["value"], "class-totals-value", reg)
        if not key_problem and not value_problem:
            latest = published[k["name"], k["window_start"], k["window_stop"]]
            latest[r["partition"]] = max(latest.get(r["partition"], (-1,)), (r["offset"], v["fizz"], v["buzz"], v["fizz_buzz"]))
    said = {k: tuple(sum(t[i] for t in v.values()) for i in (1, 2, 3)) for k, v in published.items()}
    none = (None,) * 3
    want = [(*k, *counted.get(k, none), *said.get(k, none), "unpublished" if k not in said else "unexplained" if k not in counted else "equal" if said[k] == counted[k] else "different") for k in {*said, *counted}]
    records = spark.read.schema(TOPIC_RECORDS).parquet(f"{odd_tables}/topic_records.parquet").unionByName(spark.createDataFrame(made_up, TOPIC_RECORDS))
    got = [tuple(r) for r in audits.audited_totals(records, Registry.load(spark, odd_tables)).collect()]
    assert {r[-1] for r in got} == {"equal", "different", "unpublished", "unexplained"}
    assert sorted(got, key=str) == sorted(want, key=str)


def test_corrections_complete_the_replayed_totals(spark, tables):
    key, totals = ["name", "window_start", "window_stop"], ["fizz", "buzz", "fizz_buzz"]
    fixed = audits.late_totals_correction(spark, tables).toPandas()
    kept = late_replay.late_event_replay_counts(spark, tables).toPandas()
    full = batch_counts.class_counts(spark, tables).toPandas()
    assert len(fixed) and (fixed[[f"late_{t}" for t in totals]].sum(axis=1) > 0).all()
    merged = pd.concat([kept.merge(fixed[key], how="left", indicator=True).query("_merge == 'left_only'")[key + totals], fixed[key + totals]])
    assert_same_rows(merged, full)
    left = fixed[key].assign(**{t: fixed[t] - fixed[f"late_{t}"] for t in totals})
    assert_same_rows(left[left[totals].sum(axis=1) > 0], kept.merge(fixed[key]))
    for r in fixed.head(20).itertuples():
        assert bytes(r.key) == W.frame(103, b"".join(W.encode_string(getattr(r, c)) for c in key))
        assert bytes(r.value) == W.frame(104, b"".join(W.encode_varint(getattr(r, t), 32) for t in totals))


def test_spellings_of_one_client(spark, tables):
    totals = {r["name"]: tuple(r)[1:] for r in batch_counts.client_class_totals(spark, tables).collect()}
    spellings = defaultdict(list)
    for name in totals:
        spellings[audits.client_of(name)].append(name)
    want = [(c, n, *totals[n]) for c, names in spellings.items() if len(names) > 1 for n in names]
    assert want and sorted(tuple(r) for r in audits.split_client_names(spark, tables).collect()) == sorted(want)
    assert {audits.client_of(n) for n in ("Straße", " STRASSE\n", "strasse")} == {"strasse"}
    assert len({audits.client_of(n) for n in ("a b", "a  b", "é", "e", "\x1ca", "a")}) == 6
    assert audits.client_of("É") == "é"
