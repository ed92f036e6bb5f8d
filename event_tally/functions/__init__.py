"""Column expressions shared by the jobs: classes, time, record codec."""

from event_tally.functions.classes import (
    CLASS_RULES,
    COUNTED_CLASSES,
    UNCLASSIFIED,
    classify,
)
from event_tally.functions.timecols import (
    EPOCH_MS_DAY,
    epoch_ms,
    from_epoch_ms,
    iso_utc,
    parse_iso_utc_ms,
)

__all__ = [
    "CLASS_RULES",
    "COUNTED_CLASSES",
    "UNCLASSIFIED",
    "classify",
    "EPOCH_MS_DAY",
    "epoch_ms",
    "from_epoch_ms",
    "iso_utc",
    "parse_iso_utc_ms",
]
