"""Time columns that do not depend on the session time zone.

Window arithmetic runs on epoch milliseconds (``bigint``).  Bounds print as
UTC ISO-8601 strings such as ``2020-02-14T14:26:00Z``: seconds always print,
``.SSS`` only when the milliseconds are non-zero.  The formatting is pure
integer arithmetic plus ``date_from_unix_date``, so it gives the same text in
every session time zone, DST gaps included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_MS_DAY = 86_400_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_ms(ts: Column | str) -> Column:
    """Milliseconds since 1970-01-01T00:00:00Z of a timestamp (floor division)."""
    return F.unix_millis(_c(ts))


def from_epoch_ms(ms: Column | str) -> Column:
    """Timestamp of an epoch-millisecond count."""
    return F.timestamp_millis(_c(ms))


def _pad(n: Column, width: int) -> Column:
    return F.lpad(n.cast("string"), width, "0")


def iso_utc(ms: Column | str) -> Column:
    """UTC ISO-8601 text of an epoch-millisecond count."""
    m = _c(ms).cast("bigint")
    day = F.floor(m / F.lit(EPOCH_MS_DAY)).cast("int")
    of_day = F.pmod(m, F.lit(EPOCH_MS_DAY))
    hh = (of_day / F.lit(3_600_000)).cast("bigint")
    mm = F.pmod((of_day / F.lit(60_000)).cast("bigint"), F.lit(60))
    ss = F.pmod((of_day / F.lit(1_000)).cast("bigint"), F.lit(60))
    frac = F.pmod(of_day, F.lit(1_000))
    return F.concat(
        F.date_from_unix_date(day).cast("string"),
        F.lit("T"),
        _pad(hh, 2),
        F.lit(":"),
        _pad(mm, 2),
        F.lit(":"),
        _pad(ss, 2),
        F.when(frac != 0, F.concat(F.lit("."), _pad(frac, 3))).otherwise(F.lit("")),
        F.lit("Z"),
    )


# Canonical bound text: date, time, optional non-zero millis, then Z.
ISO_UTC_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.(\d{3}))?Z\z"


def parse_iso_utc_ms(text: Column | str) -> Column:
    """Epoch ms of canonical UTC ISO text; null when not canonical or not a valid instant.

    Canonical means ``YYYY-MM-DDTHH:MM:SS[.SSS]Z`` with ``.SSS`` present only
    when non-zero, and the fields naming a real calendar instant (so
    ``2025-02-30`` or hour 24 are rejected).  The shape is checked once with
    a regular expression; fields are then read at fixed positions, which
    keeps the generated code small.
    """
    t = _c(text)

    def field(pos: int, width: int) -> Column:
        return F.substring(t, pos, width).cast("int")

    date = F.try_make_timestamp_ntz(field(1, 4), field(6, 2), field(9, 2), F.lit(0), F.lit(0), F.lit(0))
    has_frac = F.length(t) == 24
    frac = F.when(has_frac, field(21, 3)).otherwise(F.lit(0))
    ms = (
        F.unix_date(date.cast("date")).cast("bigint") * F.lit(EPOCH_MS_DAY)
        + field(12, 2).cast("bigint") * 3_600_000
        + field(15, 2).cast("bigint") * 60_000
        + field(18, 2).cast("bigint") * 1_000
        + frac.cast("bigint")
    )
    canonical = (
        t.rlike(ISO_UTC_PATTERN) & date.isNotNull()
        & (field(12, 2) < 24) & (field(15, 2) < 60) & (field(18, 2) < 60)
        & ~(has_frac & (frac == 0))
    )
    return F.when(canonical, ms)
