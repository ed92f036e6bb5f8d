"""Lateness summary and hot-client report against a brute-force reading of the table."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq

from event_tally.plans.diagnostics import client_lateness_summary


def _counted(tables_dir):
    df = pq.read_table(f"{tables_dir}/input_events.parquet").to_pandas()
    ms = df["event_time"].astype("int64") // 1_000
    df = df.assign(ms=ms)
    keep = df["name"].notna() & (df["name"] != "None") & df["value"].notna() & df["event_time"].notna() & (df["ms"] >= 0)
    df = df[keep]
    v = df["value"].astype("int64")
    return df[(v % 3 == 0) | (v % 5 == 0)]


def test_lateness_summary_equals_brute_force(spark, small_tables):
    items = _counted(small_tables)
    max_by_offset = items.groupby(["topic", "partition", "offset"])["ms"].max().reset_index()
    max_by_offset = max_by_offset.sort_values(["topic", "partition", "offset"])
    max_by_offset["stream"] = max_by_offset.groupby(["topic", "partition"])["ms"].cummax()
    items = items.merge(max_by_offset[["topic", "partition", "offset", "stream"]], on=["topic", "partition", "offset"])
    items["late"] = items["stream"] - items["ms"]
    stop = items["ms"] - items["ms"] % 20_000 + 20_000
    items["dropped"] = stop <= items["stream"] - 86_380_000
    got = {r["name"]: r for r in client_lateness_summary(spark, small_tables).collect()}
    assert set(got) == set(items["name"])
    for name, g in items.groupby("name"):
        r = got[name]
        assert r["events"] == len(g)
        assert r["late_events"] == int((g["late"] > 0).sum())
        assert r["max_lateness_ms"] == int(g["late"].max())
        assert r["dropped_events"] == int(g["dropped"].sum())
        values = np.sort(g["late"].to_numpy())
        for q, col in ((0.5, "p50_lateness_ms"), (0.99, "p99_lateness_ms")):
            assert r[col] in values
            rank = np.searchsorted(values, r[col], side="right") / len(values)
            assert rank >= q - 1e-3
