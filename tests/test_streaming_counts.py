"""Continuous counts over several micro-batches, expiry and restarts."""

from __future__ import annotations

import random
from collections import defaultdict

from builders import events
from stream_inputs import write_batches

from event_tally.functions.classes import CLASS_RULES
from event_tally.operators.windows import WindowSpec, default_grace_ms
from event_tally.streaming.counts import run_stream_counts

DAY = 86_400_000


def iso(ms: int) -> str:
    import datetime as dt
    t = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=ms)
    frac = f".{ms % 1000:03d}" if ms % 1000 else ""
    return t.strftime("%Y-%m-%dT%H:%M:%S") + frac + "Z"


def label(v: int) -> str:
    for d, lab in CLASS_RULES:
        if v % d == 0:
            return lab
    return "None"


def brute_force(batches, spec: WindowSpec, grace: int):
    """Totals per (name, window) after the per-batch watermark rule."""
    totals = defaultdict(lambda: [0, 0, 0])
    seen_max = None
    idx = {"Fizz": 0, "Buzz": 1, "FizzBuzz": 2}
    for batch in batches:
        watermark = (seen_max - grace) if seen_max is not None else 0
        batch_max = seen_max
        for _, _, name, value, ms in batch:
            if name is None or name == "None" or value is None or ms is None or ms < 0 or label(value) == "None":
                continue
            batch_max = ms if batch_max is None else max(batch_max, ms)
            base = ms - ms % spec.step_ms
            for k in range(spec.windows_per_event):
                start = base - k * spec.step_ms
                if start < 0 or not (start <= ms < start + spec.size_ms):
                    continue
                if start + spec.size_ms <= watermark:
                    continue
                totals[(name, iso(start), iso(start + spec.size_ms))][idx[label(value)]] += 1
        seen_max = batch_max
    return sorted((*k, *v) for k, v in totals.items())


def random_batches(seed: int, n_batches: int = 5, per_batch: int = 30):
    rnd = random.Random(seed)
    clock, out, offset = 2 * DAY, [], 0
    for _ in range(n_batches):
        rows = []
        for _ in range(per_batch):
            offset += 1
            clock += rnd.randint(0, 4000)
            late = rnd.choice([0, 0, 0, 5_000, 3_600_000, DAY, DAY + 60_000, 2 * DAY])
            rows.append((0, offset, rnd.choice(["a", "b", "None", None]), rnd.choice([3, 5, 15, 7, None]),
                         clock - late))
        clock += rnd.choice([0, DAY // 2, DAY])
        out.append(rows)
    return out


def _collect(df):
    return sorted(tuple(r) for r in df.select("name", "window_start", "window_stop", "fizz", "buzz", "fizz_buzz").collect())


def test_a_pair_behind_the_earlier_batches_by_the_grace_is_dropped(spark, tmp_path):
    batches = [[(0, 1, "a", 3, 0)], [(0, 2, "b", 3, DAY)], [(0, 3, "a", 5, 1000)], [(0, 4, "a", 15, 2000), (0, 5, "a", 3, 20_000)]]
    write_batches(str(tmp_path / "in"), [events(spark, b) for b in batches])
    got = _collect(run_stream_counts(spark, str(tmp_path / "in"), str(tmp_path / "out"), max_files_per_trigger=1))
    assert got == [("a", "1970-01-01T00:00:00Z", "1970-01-01T00:00:20Z", 1, 0, 0),
                   ("a", "1970-01-01T00:00:20Z", "1970-01-01T00:00:40Z", 1, 0, 0),
                   ("b", "1970-01-02T00:00:00Z", "1970-01-02T00:00:20Z", 1, 0, 0)]


def test_many_batches_equal_the_per_batch_rule(spark, tmp_path):
    spec = WindowSpec(20_000, 15_000)
    batches = random_batches(seed=1)
    write_batches(str(tmp_path / "in"), [events(spark, b) for b in batches])
    want = brute_force(batches, spec, default_grace_ms(spec.size_ms))
    assert _collect(run_stream_counts(spark, str(tmp_path / "in"), str(tmp_path / "out"), spec, max_files_per_trigger=1)) == want


def test_every_batch_may_be_interrupted(spark, tmp_path):
    batches = random_batches(seed=7, n_batches=4)
    write_batches(str(tmp_path / "in"), [events(spark, b) for b in batches])
    for after in (1, 2, 1):
        run_stream_counts(spark, str(tmp_path / "in"), str(tmp_path / "out"), max_files_per_trigger=1, interrupt_after=after)
    got = run_stream_counts(spark, str(tmp_path / "in"), str(tmp_path / "out"), max_files_per_trigger=1)
    assert _collect(got) == brute_force(batches, WindowSpec(), default_grace_ms(20_000))


def test_stop_and_resume_equals_an_uninterrupted_run(spark, tmp_path):
    spec = WindowSpec()
    batches = random_batches(seed=2, n_batches=6)
    frames = [events(spark, b) for b in batches]
    write_batches(str(tmp_path / "all"), frames)
    whole = _collect(run_stream_counts(spark, str(tmp_path / "all"), str(tmp_path / "o1"), max_files_per_trigger=1))
    write_batches(str(tmp_path / "grow"), frames[:2])
    run_stream_counts(spark, str(tmp_path / "grow"), str(tmp_path / "o2"), max_files_per_trigger=1)
    write_batches(str(tmp_path / "grow"), frames[2:4], start=2)
    run_stream_counts(spark, str(tmp_path / "grow"), str(tmp_path / "o2"), max_files_per_trigger=1)
    write_batches(str(tmp_path / "grow"), frames[4:], start=4)
    resumed = _collect(run_stream_counts(spark, str(tmp_path / "grow"), str(tmp_path / "o2"), max_files_per_trigger=1))
    assert resumed == whole == brute_force(batches, spec, default_grace_ms(spec.size_ms))
