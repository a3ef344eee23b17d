"""Topic records: decoding raw records and carrying event time in headers.

Rows are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from flowlens.sinks.topic import record_event_time, topic_records, write_topic
from flowlens.sources.topic import decode_records, read_topic


def test_decode_keeps_null_keys_and_values(spark):
    raw = spark.createDataFrame(
        [("t", 0, 1, bytearray(b"42"), "v1"), ("t", 0, 2, None, None), ("t", 1, 1, bytearray("é".encode()), "")],
        "topic string, kafka_partition int, kafka_offset long, msg_key binary, payload string",
    )
    got = sorted(tuple(r) for r in decode_records(raw).collect())
    assert got == [("t", 0, 1, "42", "v1"), ("t", 0, 2, None, None), ("t", 1, 1, "é", "")]


def test_event_time_round_trip_through_headers(spark):
    rows = spark.createDataFrame([('{"a":1}', 1_700_000_000_123), ('{"b":2}', None)], "value string, ts long")
    records = topic_records(rows, F.col("value"), F.col("ts"))
    back = records.select(F.decode("value", "UTF-8").alias("value"), record_event_time(F.col("headers")).alias("event_ts"))
    got = {r["value"]: r["event_ts"] for r in back.collect()}
    assert got['{"b":2}'] is None
    assert got['{"a":1}'].replace(tzinfo=None) == dt.datetime(2023, 11, 14, 22, 13, 20, 123000)


class Recorder:
    """Stands in for a stream reader or writer of a connector that is not installed, and notes its settings."""

    def __init__(self, rows=None):
        self.rows, self.kind, self.settings = rows, None, {}
        self.readStream = self.writeStream = self

    def format(self, kind):
        self.kind = kind
        return self

    def options(self, **settings):
        self.settings |= settings
        return self

    def load(self):
        return self.rows


def test_topic_source_starts_at_the_earliest_offset_of_its_group(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    record = (bytearray(b"7"), None, "clicks", 3, 5, None, 0)
    session = Recorder(spark.createDataFrame([record], schema))
    rows = read_topic(session, "broker:9092", "clicks", "pvuv", extra_options={"maxOffsetsPerTrigger": "1000"}).collect()
    assert [tuple(r) for r in rows] == [("clicks", 3, 5, "7", None)]
    assert session.kind == "kafka" and session.settings == {
        "kafka.bootstrap.servers": "broker:9092", "subscribe": "clicks", "startingOffsets": "earliest",
        "kafka.group.id": "pvuv", "maxOffsetsPerTrigger": "1000",
    }


def test_topic_sink_sends_headers_and_keeps_a_checkpoint():
    records = Recorder()
    write_topic(records, "broker:9092", "clean", "/shared/ck")
    assert records.kind == "kafka" and records.settings == {
        "kafka.bootstrap.servers": "broker:9092", "topic": "clean", "includeHeaders": "true", "checkpointLocation": "/shared/ck",
    }
