"""Read and validate the small settings tables (job profiles, producers).

Settings tables are tiny and change by hand, but their size is still checked
before any of them is brought to the driver or embedded in a plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from event_tally.operators.windows import default_grace_col
from event_tally.sources.tables import read_table

# Most settings rows a job will embed in a query plan.
MAX_EMBEDDED_SETTINGS = 10_000

# Offset reset policies a counting job accepts.
RESET_POLICIES = ("latest", "earliest")

# Generator defaults when a producer leaves a setting unset.
DEFAULT_MAX_VALUE = 300
DEFAULT_MAX_DELAY_MS = 3000


def profile_problem() -> Column:
    """First problem of a job profile, or null."""
    size, step, grace = F.col("window_size_ms"), F.col("window_step_ms"), F.col("grace_ms")
    return (
        F.when(size <= 0, F.lit("bad_size"))
        .when(step <= 0, F.lit("bad_step"))
        .when(step > size, F.lit("step_above_size"))
        .when(grace < 0, F.lit("bad_grace"))
        .when(~F.col("reset_offset").isin(*RESET_POLICIES), F.lit("bad_reset"))
    )


def check_profiles(profiles: DataFrame) -> DataFrame:
    """Validity, problem, hopping flag and effective grace of each profile."""
    return profiles.select(
        "profile",
        profile_problem().isNull().alias("valid"),
        profile_problem().alias("problem"),
        (F.col("window_step_ms") < F.col("window_size_ms")).alias("hopping"),
        F.coalesce(F.col("grace_ms"), default_grace_col(F.col("window_size_ms"))).alias("effective_grace_ms"),
    )


def profile_settings_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate counting job profiles and resolve their effective grace."""
    return check_profiles(read_table(spark, tables_dir, "job_profiles"))


def valid_profiles(profiles: DataFrame) -> list[Row]:
    """All settings and the effective grace of the valid profiles, in order of their names."""
    grace = F.coalesce(F.col("grace_ms"), default_grace_col(F.col("window_size_ms"))).alias("effective_grace_ms")
    rows = profiles.where(profile_problem().isNull()).select("*", grace).limit(MAX_EMBEDDED_SETTINGS + 1).collect()
    if len(rows) > MAX_EMBEDDED_SETTINGS:
        raise ValueError(f"more than {MAX_EMBEDDED_SETTINGS} job profiles")
    return sorted(rows, key=lambda r: r.profile)


def window_profiles(profiles: DataFrame, require_grace: bool) -> list[tuple[str, int, int, int]]:
    """(profile, size, step, grace) of the profiles usable for windowing.

    A windowing profile needs ``size > 0`` and ``0 < step <= size``; replay
    with expiry also needs a non-negative grace.  The list is brought to the
    driver to be embedded in the plan, so its size is checked first.
    """
    size, step, grace = F.col("window_size_ms"), F.col("window_step_ms"), F.col("grace_ms")
    ok = (size > 0) & (step > 0) & (step <= size)
    if require_grace:
        ok = ok & (grace.isNull() | (grace >= 0))
    rows = (
        profiles.where(ok)
        .select("profile", size, step, F.coalesce(grace, default_grace_col(size)).alias("grace"))
        .limit(MAX_EMBEDDED_SETTINGS + 1)
        .collect()
    )
    if len(rows) > MAX_EMBEDDED_SETTINGS:
        raise ValueError(f"more than {MAX_EMBEDDED_SETTINGS} job profiles")
    return sorted((r["profile"], int(r["window_size_ms"]), int(r["window_step_ms"]), int(r["grace"])) for r in rows)


def check_producers(configs: DataFrame) -> DataFrame:
    """Resolve generator defaults and flag producers that cannot generate."""
    mv = F.coalesce(F.col("max_value"), F.lit(DEFAULT_MAX_VALUE))
    md = F.coalesce(F.col("max_delay_ms"), F.lit(DEFAULT_MAX_DELAY_MS))
    problem = (
        F.when(F.col("client_id").isNull(), F.lit("no_client"))
        .when(mv < 1, F.lit("bad_max_value"))
        .when(md < 1, F.lit("bad_max_delay"))
    )
    return configs.select(
        "producer_id",
        problem.isNull().alias("valid"),
        problem.alias("problem"),
        mv.cast("int").alias("effective_max_value"),
        md.cast("int").alias("effective_max_delay_ms"),
        "event_count",
    )


def producer_config_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate event generator settings and resolve their defaults."""
    return check_producers(read_table(spark, tables_dir, "producer_configs"))
