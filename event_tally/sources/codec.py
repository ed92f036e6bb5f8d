"""Decode and encode framed topic records with the registered schemas.

Decoding checks, per framed field: length, magic byte, that the schema id is
registered, that it is registered under the subject the field belongs to
(``<topic>-key`` or ``<topic>-value``), and that the body decodes to exactly
its length.  The first failing check names the reason.  Decoding is a narrow
step over the record table, with no shuffle
(see :mod:`event_tally.functions.records`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from event_tally.functions.records import (
    HEADER_BYTES,
    Layout,
    avro_string,
    body_reader,
    framed,
    framed_schema_id,
    timestamp_from_ms,
    varint,
)
from event_tally.functions.timecols import epoch_ms
from event_tally.sources.registry import Registry

INPUT_TOPIC = "keyed-events"
OUTPUT_TOPIC = "class-totals"
# Topics whose records this project reads, and those whose records need a key.
KNOWN_TOPICS = (INPUT_TOPIC, OUTPUT_TOPIC)
KEYED_TOPICS = (OUTPUT_TOPIC,)

# Schema ids the producers and the counting job write with.
INPUT_KEY_SCHEMA_ID = 101
INPUT_VALUE_SCHEMA_ID = 102
OUTPUT_KEY_SCHEMA_ID = 103
OUTPUT_VALUE_SCHEMA_ID = 104


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _subject_sql(registry: Registry, id_sql: str) -> str:
    if not registry.by_id:
        return "CAST(NULL AS STRING)"
    branches = " ".join(f"WHEN {i} THEN {_sql_text(s.subject)}" for i, s in sorted(registry.by_id.items()))
    return f"CASE {id_sql} {branches} END"


def decode_field(df: DataFrame, field_col: str, expected_subject: Column, registry: Registry,
                 candidate_subjects: Sequence[str], prefix: str) -> DataFrame:
    """Check and decode one framed field.

    Adds ``{prefix}id`` (header schema id), ``{prefix}reason`` (null when the
    field decodes or is null; else 'too_short', 'bad_magic',
    'unknown_schema', 'wrong_subject' or 'bad_body') and ``{prefix}<name>``
    for every field name of the schemas registered under
    ``candidate_subjects`` (null unless the field decodes).
    """
    b = f"`{field_col}`"
    ids = sorted({i for s in candidate_subjects for i in registry.ids_for(s)})
    sid = f"`{prefix}id`"
    layouts = {i: registry.by_id[i].layout for i in ids if registry.by_id[i].layout is not None}
    names = list(dict.fromkeys(n for layout in layouts.values() for n in layout.names))
    df = df.withColumn(f"{prefix}id", framed_schema_id(F.col(field_col)))
    df = df.withColumn(f"{prefix}expected", expected_subject)
    df = df.withColumn(f"{prefix}body", body_reader(layouts)(F.col(field_col), F.col(f"{prefix}id")))
    registered = ", ".join(str(i) for i in sorted(registry.by_id)) or "NULL"
    reason = (
        f"CASE WHEN {b} IS NULL THEN NULL"
        f" WHEN length({b}) < {HEADER_BYTES} THEN 'too_short'"
        f" WHEN hex(substring({b}, 1, 1)) != '00' THEN 'bad_magic'"
        f" WHEN NOT coalesce({sid} IN ({registered}), false) THEN 'unknown_schema'"
        f" WHEN {_subject_sql(registry, sid)} != `{prefix}expected` THEN 'wrong_subject'"
        f" WHEN NOT `{prefix}body`.ok THEN 'bad_body' END"
    )
    df = df.withColumn(f"{prefix}reason", F.expr(reason))
    decoded = f"(`{prefix}reason` IS NULL AND {b} IS NOT NULL)"
    fields = [f"{sid} AS id", f"`{prefix}reason` AS reason"]
    for n in names:
        cases = " ".join(
            f"WHEN {i} THEN {_value_sql(f'`{prefix}body`.`{i}_{n}`', layout, n)}" for i, layout in layouts.items() if n in layout.names
        )
        fields.append(f"IF({decoded}, CASE {sid} {cases} END, NULL) AS `{n}`")
    keep = [c for c in df.columns if not c.startswith(prefix)]
    out = f"{prefix}out"
    # The decoded fields come out of a one-row generator.  Filters on them
    # then stay above it instead of being pushed down, where the body would be
    # decoded once more for them.
    generated = F.expr(f"explode(array(named_struct({', '.join(_named(f) for f in fields)})))")
    return df.select(*keep, generated.alias(out)).select(
        *keep, *[F.col(f"{out}.{c}").alias(f"{prefix}{c}") for c in ["id", "reason", *names]]
    )


def _value_sql(value: str, layout: Layout, name: str) -> str:
    """SQL for a decoded field; strings come as bytes."""
    kind = next(f.kind for f in layout.fields if f.name == name)
    return value if kind in ("int", "long") else f"make_valid_utf8(CAST({value} AS STRING))"


def _named(field_sql: str) -> str:
    expr, name = field_sql.rsplit(" AS ", 1)
    return f"'{name.strip('`')}', {expr}"


def _decoded(df: DataFrame, registry: Registry, topic: str) -> DataFrame:
    """Records of one topic with key and value checked and decoded (``k_*``, ``v_*``)."""
    df = decode_field(df, "key", F.lit(f"{topic}-key"), registry, [f"{topic}-key"], "k_")
    return decode_field(df, "value", F.lit(f"{topic}-value"), registry, [f"{topic}-value"], "v_")


def _col_or_null(df: DataFrame, name: str, dtype: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype)


def decode_input_records(records: DataFrame, registry: Registry, topic: str = INPUT_TOPIC) -> DataFrame:
    """Decode the records of the input topic: status, name, value, event time, origin.

    status is 'bad_key' when a present key fails, else 'tombstone' for a
    null value, else 'bad_value' when the value fails, else 'ok'.
    """
    d = _decoded(records.where(F.col("topic") == topic), registry, topic)
    key_ok = F.col("key").isNotNull() & F.col("k_reason").isNull()
    status = (
        F.when(F.col("key").isNotNull() & F.col("k_reason").isNotNull(), F.lit("bad_key"))
        .when(F.col("value").isNull(), F.lit("tombstone"))
        .when(F.col("v_reason").isNotNull(), F.lit("bad_value"))
        .otherwise(F.lit("ok"))
    )
    d = d.withColumn("status", status)
    ok = F.col("status") == "ok"
    ts = _col_or_null(d, "v_timestamp", "bigint")
    return d.select(
        "topic", "partition", "offset", "key", "value", "broker_time", "status",
        F.when(key_ok, _col_or_null(d, "k_name", "string")).alias("name"),
        F.when(ok, _col_or_null(d, "v_value", "int")).cast("int").alias("value_int"),
        F.when(ok, timestamp_from_ms(ts)).alias("event_time"),
        F.when(ok, _col_or_null(d, "v_origin", "string")).alias("origin"),
        framed_schema_id(F.col("value"), require_magic=False).alias("value_schema_id"),
        F.coalesce(
            F.when(F.col("key").isNotNull(), F.col("k_reason")), F.col("v_reason")
        ).alias("reason"),
    )


def decode_output_records(records: DataFrame, registry: Registry) -> DataFrame:
    """Decode ``class-totals`` records: status, window key and totals.

    A null key fails ('bad_key'): every output record carries its window key.
    """
    d = _decoded(records.where(F.col("topic") == OUTPUT_TOPIC), registry, OUTPUT_TOPIC)
    key_ok = F.col("key").isNotNull() & F.col("k_reason").isNull()
    status = (
        F.when(~key_ok, F.lit("bad_key"))
        .when(F.col("value").isNull(), F.lit("tombstone"))
        .when(F.col("v_reason").isNotNull(), F.lit("bad_value"))
        .otherwise(F.lit("ok"))
    )
    d = d.withColumn("status", status)
    ok = F.col("status") == "ok"
    return d.select(
        "partition", "offset", "status",
        *[F.when(key_ok, _col_or_null(d, f"k_{c}", "string")).alias(c) for c in ("name", "window_start", "window_stop")],
        *[F.when(ok, _col_or_null(d, f"v_{c}", "int")).cast("int").alias(c) for c in ("fizz", "buzz", "fizz_buzz")],
        "broker_time",
    )


def undecodable_records(records: DataFrame, registry: Registry,
                        known_topics: Sequence[str] = KNOWN_TOPICS,
                        keyed_topics: Sequence[str] = KEYED_TOPICS) -> DataFrame:
    """Every record whose key or value cannot be decoded, with the first reason.

    Key checks come before value checks.  A null key fails only on topics
    that require keys ('missing_key'); a null value is a tombstone.  Records
    of other topics fail with 'unknown_topic'.
    """
    key_subjects = [f"{t}-key" for t in known_topics]
    value_subjects = [f"{t}-value" for t in known_topics]
    d = decode_field(records, "key", F.concat(F.col("topic"), F.lit("-key")), registry, key_subjects, "k_")
    d = decode_field(d, "value", F.concat(F.col("topic"), F.lit("-value")), registry, value_subjects, "v_")
    known = F.col("topic").isin(*known_topics)
    missing_key = F.col("key").isNull() & F.col("topic").isin(*keyed_topics)
    field = (
        F.when(~known, F.lit(None).cast("string"))
        .when(missing_key | F.col("k_reason").isNotNull(), F.lit("key"))
        .when(F.col("v_reason").isNotNull(), F.lit("value"))
    )
    reason = (
        F.when(~known, F.lit("unknown_topic"))
        .when(missing_key, F.lit("missing_key"))
        .when(F.col("k_reason").isNotNull(), F.col("k_reason"))
        .when(F.col("v_reason").isNotNull(), F.col("v_reason"))
    )
    return (
        d.withColumn("field", field)
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("topic", "partition", "offset", "key", "value", "field", "reason")
    )


def encode_input_events(events: DataFrame, key_id: int = INPUT_KEY_SCHEMA_ID,
                        value_id: int = INPUT_VALUE_SCHEMA_ID) -> DataFrame:
    """Framed ``keyed-events`` records of landed events (null key / value where absent)."""
    ms = events.withColumn("_event_ms", epoch_ms("event_time"))
    key = F.when(F.col("name").isNotNull(), framed(key_id, [avro_string("name")]))
    value = F.when(
        F.col("value").isNotNull() & F.col("event_time").isNotNull(),
        framed(value_id, [varint("value"), varint("_event_ms")]),
    )
    return ms.select("topic", "partition", "offset", key.alias("key"), value.alias("value"))


def encode_window_totals(updates: DataFrame, key_id: int = OUTPUT_KEY_SCHEMA_ID,
                         value_id: int = OUTPUT_VALUE_SCHEMA_ID) -> DataFrame:
    """Framed ``class-totals`` records of window totals: the other columns pass through."""
    key = framed(key_id, [avro_string(c) for c in ("name", "window_start", "window_stop")])
    value = framed(value_id, [varint(c) for c in ("fizz", "buzz", "fizz_buzz")])
    return updates.withColumn("out_key", key).withColumn("out_value", value)


def schema_usage(records: DataFrame, registry_table: DataFrame) -> DataFrame:
    """Framed fields per (topic, field, schema id) with the id's registered subject and version.

    Aggregates first, then joins the few resulting rows with the registry.
    """
    fields = records.select(
        "topic",
        F.explode(F.array(
            F.struct(F.lit("key").alias("field"), F.col("key").alias("bytes")),
            F.struct(F.lit("value").alias("field"), F.col("value").alias("bytes")),
        )).alias("f"),
    ).where(F.col("f.bytes").isNotNull())
    counted = fields.groupBy(
        "topic", F.col("f.field").alias("field"), framed_schema_id(F.col("f.bytes")).alias("schema_id")
    ).agg(F.count(F.lit(1)).alias("records"))
    reg = registry_table.select("schema_id", "subject", "version")
    return counted.join(reg, "schema_id", "left").select(
        "topic", "field", "schema_id", "subject", "version", "records"
    )
