"""Kafka source rows map onto the topic-record layout; a missing connector is reported."""

from __future__ import annotations

import datetime as dt

import pytest

from event_tally.schemas import TOPIC_RECORDS
from event_tally.sources.kafka import KafkaUnavailable, as_topic_records, read_topic


def test_kafka_rows_become_topic_records(spark):
    t = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)
    kafka = spark.createDataFrame(
        [(bytearray(b"\x00k"), bytearray(b"\x00v"), "keyed-events", 3, 17, t, 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    out = as_topic_records(kafka)
    assert [f.name for f in out.schema.fields] == TOPIC_RECORDS.names
    row = out.collect()[0]
    assert (row["topic"], row["partition"], row["offset"], row["timestamp_type"]) == ("keyed-events", 3, 17, 0)


def test_missing_connector_is_reported(spark):
    try:
        spark.read.format("kafka").option("subscribe", "t").option("kafka.bootstrap.servers", "localhost:1").load()
    except Exception as exc:
        if "failed to find data source" not in str(exc).lower():
            pytest.skip("the Kafka connector is installed")
    with pytest.raises(KafkaUnavailable):
        read_topic(spark, "localhost:1", "keyed-events")
