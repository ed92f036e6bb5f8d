"""Event-time windows and per-window class totals.

Windows are epoch-aligned and half-open: a window of ``size_ms`` starting at
``s`` (a multiple of ``step_ms``) holds events with ``s <= t < s + size_ms``.
``step_ms == size_ms`` gives tumbling windows; a smaller step gives hopping
windows, and an event then lies in up to ``ceil(size/step)`` windows.  No
window starts before the epoch.

Window assignment is arithmetic on epoch milliseconds: tumbling windows are a
projection, hopping windows expand each row by a fixed small factor.  The
totals aggregate uses partial (map-side) aggregation, so a hot client is
reduced to one row per task before the shuffle on ``(name, window)``.

Totals of hopping windows are counted once per slice, the longest stretch that
no window's edge cuts, and each window then adds up its slices: what is copied
into several windows is a client's totals of a slice, not its events.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from event_tally.functions.classes import COUNTED_CLASSES
from event_tally.functions.timecols import iso_utc

# The counting job's default window: 20 s tumbling.
DEFAULT_SIZE_MS = 20_000
DEFAULT_STEP_MS = 20_000
# Default grace: max(24 h, size) - size, as the streaming counter applies it.
DAY_MS = 86_400_000


@dataclass(frozen=True)
class WindowSpec:
    """Window size and step in milliseconds (``0 < step <= size``)."""

    size_ms: int = DEFAULT_SIZE_MS
    step_ms: int = DEFAULT_STEP_MS

    def __post_init__(self) -> None:
        if self.size_ms <= 0 or self.step_ms <= 0 or self.step_ms > self.size_ms:
            raise ValueError(f"need 0 < step <= size, got size={self.size_ms} step={self.step_ms}")

    @property
    def hopping(self) -> bool:
        return self.step_ms < self.size_ms

    @property
    def windows_per_event(self) -> int:
        return -(-self.size_ms // self.step_ms)

    def default_grace_ms(self) -> int:
        return default_grace_ms(self.size_ms)


def default_grace_ms(size_ms: int) -> int:
    """Grace period when none is configured: max(24 h, size) - size."""
    return max(DAY_MS, size_ms) - size_ms


def default_grace_col(size_ms: Column) -> Column:
    """Column form of :func:`default_grace_ms`."""
    return F.greatest(F.lit(DAY_MS).cast("bigint"), size_ms) - size_ms


def assign_windows(df: DataFrame, spec: WindowSpec = WindowSpec(), ms_col: str = "event_ms",
                   start_col: str = "window_start_ms", stop_col: str = "window_stop_ms") -> DataFrame:
    """One row per (row, window containing it), with window bounds in epoch ms.

    Rows with a negative time get no window.
    """
    t = F.col(ms_col)
    size, step = F.lit(spec.size_ms).cast("bigint"), F.lit(spec.step_ms).cast("bigint")
    base = t - F.pmod(t, step)
    if not spec.hopping:
        out = df.where(t >= 0).withColumn(start_col, base)
    else:
        candidates = F.array(*[base - F.lit(i * spec.step_ms) for i in range(spec.windows_per_event)])
        out = (
            df.where(t >= 0)
            .withColumn(start_col, F.explode(candidates))
            .where((F.col(start_col) >= 0) & (t < F.col(start_col) + size))
        )
    return out.withColumn(stop_col, F.col(start_col) + size)


def assign_windows_by_column(df: DataFrame, size_col: str, step_col: str, ms_col: str = "event_ms",
                             start_col: str = "window_start_ms",
                             stop_col: str = "window_stop_ms") -> DataFrame:
    """Like :func:`assign_windows`, with size and step taken from each row.

    Used when rows carry their own settings (one job profile per row).
    """
    t, size, step = F.col(ms_col), F.col(size_col), F.col(step_col)
    base = t - F.pmod(t, step)
    n = F.ceil(size / step).cast("int")
    return (
        df.where(t >= 0)
        .withColumn("_k", F.explode(F.sequence(F.lit(0), n - 1)))
        .withColumn(start_col, base - F.col("_k").cast("bigint") * step)
        .where((F.col(start_col) >= 0) & (t < F.col(start_col) + size))
        .drop("_k")
        .withColumn(stop_col, F.col(start_col) + size)
    )


def class_totals(class_col: str = "class") -> list[Column]:
    """Aggregate expressions counting each class: fizz, buzz, fizz_buzz (bigint)."""
    return [F.count_if(F.col(class_col) == F.lit(label)).alias(col) for label, col in COUNTED_CLASSES]


def count_classes(df: DataFrame, keys: Sequence[str], class_col: str = "class") -> DataFrame:
    """Totals per key of the counted classes (one shuffle, map-side combine)."""
    return df.groupBy(*keys).agg(*class_totals(class_col))


def count_slices(items: DataFrame, keys: Sequence[str], specs: Sequence[WindowSpec]) -> DataFrame:
    """Class totals per key and slice; ``event_ms`` is the slice's start.

    A slice is as long as the greatest common divisor of all sizes and steps in
    ``specs``, so each of their windows holds whole slices only.
    """
    length = F.lit(gcd(*(ms for s in specs for ms in (s.size_ms, s.step_ms)))).cast("bigint")
    start = F.col("event_ms") - F.pmod("event_ms", length)
    return count_classes(items.where("event_ms >= 0").withColumn("event_ms", start), [*keys, "event_ms"])


def add_slices(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Class totals per key from the totals of slices."""
    return pairs.groupBy(*keys).agg(*(F.sum(col).alias(col) for _, col in COUNTED_CLASSES))


def format_bounds(df: DataFrame, start_col: str = "window_start_ms",
                  stop_col: str = "window_stop_ms") -> DataFrame:
    """Add ``window_start`` / ``window_stop`` as UTC ISO text."""
    return df.withColumn("window_start", iso_utc(start_col)).withColumn("window_stop", iso_utc(stop_col))


def windowed_counts(items: DataFrame, spec: WindowSpec = WindowSpec(),
                    extra_keys: Sequence[str] = ()) -> DataFrame:
    """Final class totals per (extra keys, name, window) over counted items.

    ``items`` must carry ``name``, ``event_ms`` and ``class`` (see
    :func:`event_tally.operators.items.counted_items`).
    """
    keys = [*extra_keys, "name", "window_start_ms", "window_stop_ms"]
    items = items.select(*extra_keys, "name", "event_ms", "class")
    if spec.hopping:
        counted = add_slices(assign_windows(count_slices(items, [*extra_keys, "name"], [spec]), spec), keys)
    else:
        counted = count_classes(assign_windows(items, spec), keys)
    return format_bounds(counted).select(
        *extra_keys, "name", "window_start", "window_stop", "fizz", "buzz", "fizz_buzz"
    )
