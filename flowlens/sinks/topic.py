"""Topic records: building Kafka-shaped rows and writing them to a topic.

The event time travels in a record header (``event_ts_ms``, decimal text), since the
Kafka sink takes key, value, headers, topic and partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

EVENT_TIME_HEADER = "event_ts_ms"


def topic_records(df: DataFrame, value: Column, event_ms: Column, key: Column | None = None) -> DataFrame:
    """``key``, ``value`` and a header carrying the event time (absent when it is null)."""
    header = F.when(
        event_ms.isNotNull(),
        F.array(F.struct(F.lit(EVENT_TIME_HEADER).alias("key"), F.encode(event_ms.cast("string"), "UTF-8").alias("value"))),
    ).otherwise(F.array().cast("array<struct<key:string,value:binary>>"))
    return df.select(
        (key.cast("binary") if key is not None else F.lit(None).cast("binary")).alias("key"),
        F.encode(value, "UTF-8").alias("value"),
        header.alias("headers"),
    )


def record_event_time(headers: Column) -> Column:
    """The event time carried in a record's headers, as a timestamp."""
    found = F.filter(headers, lambda h: h["key"] == EVENT_TIME_HEADER)
    text = F.decode(F.element_at(found, 1)["value"], "UTF-8")
    return F.when(F.size(found) > 0, F.timestamp_millis(text.cast("long")))


def write_topic(records: DataFrame, servers: str, topic: str, checkpoint: str) -> DataStreamWriter:
    """Stream records to a Kafka topic (at least once; replays may repeat records)."""
    return records.writeStream.format("kafka").options(**topic_sink_options(servers, topic, checkpoint))


def topic_sink_options(servers: str, topic: str, checkpoint: str) -> dict[str, str]:
    """Options of the Kafka sink; records carry their headers."""
    return {
        "kafka.bootstrap.servers": servers,
        "topic": topic,
        "includeHeaders": "true",
        "checkpointLocation": checkpoint,
    }
