"""Row-level steps: drop missing keys, assign event time, classify, filter.

These are narrow transformations (no shuffle).  Filters on plain columns
reach the parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from event_tally.functions.classes import UNCLASSIFIED, classify
from event_tally.functions.timecols import epoch_ms

# Key value that producers use to say "no client".  Compared exactly: case,
# spaces and Unicode form all matter.
MISSING_KEY_SENTINEL = "None"


def has_client(name: Column | str = "name", sentinel: str = MISSING_KEY_SENTINEL) -> Column:
    """True when the name is a real client: non-null and not exactly the sentinel."""
    n = F.col(name) if isinstance(name, str) else name
    return n.isNotNull() & (n != F.lit(sentinel))


def has_usable_time(ts: Column | str = "event_time") -> Column:
    """True when the event time is present and not before the epoch."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return t.isNotNull() & (F.unix_micros(t) >= 0)


def drop_missing_keys(df: DataFrame, name_col: str = "name",
                      sentinel: str = MISSING_KEY_SENTINEL) -> DataFrame:
    """Remove events without a client (null name or exactly the sentinel)."""
    return df.where(has_client(name_col, sentinel))


def with_class(df: DataFrame, value_col: str = "value", out_col: str = "class") -> DataFrame:
    """Add the divisibility class of ``value_col`` (null for a null value)."""
    return df.withColumn(out_col, classify(value_col))


def drop_unclassified(df: DataFrame, value_col: str = "value", class_col: str = "class") -> DataFrame:
    """Keep rows whose value falls into a counted class, adding the class column."""
    classified = df if class_col in df.columns else with_class(df, value_col, class_col)
    return classified.where(F.col(value_col).isNotNull() & (F.col(class_col) != F.lit(UNCLASSIFIED)))


def assign_event_time(df: DataFrame, ts_col: str = "event_time", ms_col: str = "event_ms") -> DataFrame:
    """Keep rows with a usable event time and add it as epoch milliseconds."""
    return df.where(has_usable_time(ts_col)).withColumn(ms_col, epoch_ms(ts_col))


def counted_condition(name_col: str = "name", value_col: str = "value",
                      ts_col: str = "event_time") -> Column:
    """Condition of an event the counter aggregates (before the class test)."""
    return has_client(name_col) & F.col(value_col).isNotNull() & has_usable_time(ts_col)


def counted_items(df: DataFrame, name_col: str = "name", value_col: str = "value",
                  ts_col: str = "event_time") -> DataFrame:
    """The item stream the counter aggregates.

    Keeps events with a real client, a value and a usable event time whose
    class is counted; adds ``event_ms`` and ``class``.  Repeated rows stay:
    every delivered copy counts.
    """
    return (
        df.where(counted_condition(name_col, value_col, ts_col))
        .withColumn("class", classify(value_col))
        .where(F.col("class") != F.lit(UNCLASSIFIED))
        .withColumn("event_ms", epoch_ms(ts_col))
    )


def quarantine_reason(value_col: str = "value", ts_col: str = "event_time") -> Column:
    """Why the counter cannot process an event: 'null_payload', 'before_epoch' or null."""
    v, t = F.col(value_col), F.col(ts_col)
    return (
        F.when(v.isNull() | t.isNull(), F.lit("null_payload"))
        .when(F.unix_micros(t) < 0, F.lit("before_epoch"))
    )


def invalid_events(df: DataFrame) -> DataFrame:
    """Events set aside because their payload is empty or their time is before 1970."""
    return df.withColumn("reason", quarantine_reason()).where(F.col("reason").isNotNull())


def drop_reason(name_col: str = "name", value_col: str = "value", ts_col: str = "event_time") -> Column:
    """First reason an event is not counted, or 'counted'."""
    n, v, t = F.col(name_col), F.col(value_col), F.col(ts_col)
    return (
        F.when(n.isNull(), F.lit("null_key"))
        .when(n == F.lit(MISSING_KEY_SENTINEL), F.lit("none_key"))
        .when(v.isNull() | t.isNull(), F.lit("null_payload"))
        .when(F.unix_micros(t) < 0, F.lit("before_epoch"))
        .when(classify(v) == F.lit(UNCLASSIFIED), F.lit("unclassified"))
        .otherwise(F.lit("counted"))
    )


def drop_summary(df: DataFrame) -> DataFrame:
    """Number of events per first drop reason ('counted' for counted ones)."""
    return df.groupBy(drop_reason().alias("reason")).agg(F.count(F.lit(1)).alias("events"))
