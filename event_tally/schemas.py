"""Declared schemas of the tables the jobs read and write.

Nothing is inferred: every reader passes one of these, so a file with a
drifted schema fails at read time instead of producing wrong counts.
"""

from pyspark.sql import types as T

INPUT_EVENTS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("ingest_time", T.TimestampType()),
])

TOPIC_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

WINDOW_UPDATES = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("window_start", T.StringType()),
    T.StructField("window_stop", T.StringType()),
    T.StructField("fizz", T.IntegerType()),
    T.StructField("buzz", T.IntegerType()),
    T.StructField("fizz_buzz", T.IntegerType()),
    T.StructField("record_time", T.TimestampType()),
])

PRODUCER_CONFIGS = T.StructType([
    T.StructField("producer_id", T.LongType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("max_value", T.IntegerType()),
    T.StructField("max_delay_ms", T.IntegerType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("event_count", T.LongType()),
])

JOB_PROFILES = T.StructType([
    T.StructField("profile", T.StringType()),
    T.StructField("application_id", T.StringType()),
    T.StructField("window_size_ms", T.LongType()),
    T.StructField("window_step_ms", T.LongType()),
    T.StructField("grace_ms", T.LongType()),
    T.StructField("reset_offset", T.StringType()),
    T.StructField("input_topic", T.StringType()),
    T.StructField("output_topic", T.StringType()),
])

SCHEMA_REGISTRY = T.StructType([
    T.StructField("schema_id", T.IntegerType()),
    T.StructField("subject", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("schema_type", T.StringType()),
    T.StructField("schema_text", T.StringType()),
])

TABLES = {
    "input_events": INPUT_EVENTS,
    "topic_records": TOPIC_RECORDS,
    "window_updates": WINDOW_UPDATES,
    "producer_configs": PRODUCER_CONFIGS,
    "job_profiles": JOB_PROFILES,
    "schema_registry": SCHEMA_REGISTRY,
}

# Final class totals per client and window.
CLASS_COUNTS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("window_start", T.StringType()),
    T.StructField("window_stop", T.StringType()),
    T.StructField("fizz", T.LongType()),
    T.StructField("buzz", T.LongType()),
    T.StructField("fizz_buzz", T.LongType()),
])

# Landed input records and the quarantine of undecodable ones.
LANDED_EVENTS = INPUT_EVENTS

RECORD_QUARANTINE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("status", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("broker_time", T.TimestampType()),
])
