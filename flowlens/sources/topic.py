"""Topic records: reading a Kafka topic and decoding raw records.

Raw records carry ``topic``, a partition, an offset, a binary key and a payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def utf8(col: Column | str) -> Column:
    """Binary to text as UTF-8; null stays null."""
    return F.decode(F.col(col) if isinstance(col, str) else col, "UTF-8")


def decode_records(
    df: DataFrame,
    key: str = "msg_key",
    value: str = "payload",
    partition: str = "kafka_partition",
    offset: str = "kafka_offset",
) -> DataFrame:
    """Topic, partition, offset, key text and value text; null keys and values pass."""
    value_col = F.col(value)
    if dict(df.dtypes)[value] == "binary":
        value_col = utf8(value_col)
    return df.select(
        F.col("topic"),
        F.col(partition).alias("kafka_partition"),
        F.col(offset).alias("kafka_offset"),
        utf8(key).alias("key_text"),
        value_col.alias("value_text"),
    )


def dedupe_records(df: DataFrame, identity: list[str]) -> DataFrame:
    """One row per record identity; redelivered copies are equal in every column.

    ``dropDuplicates`` on the identity columns is a hash aggregation with a map-side
    partial step, so a record delivered many times never reaches one task whole.
    """
    return df.dropDuplicates(identity)


def topic_source_options(servers: str, topic: str, group: str, starting: str = "earliest") -> dict[str, str]:
    """Options of the Kafka source for one topic under a named consumer group."""
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting,
        "kafka.group.id": group,
    }


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    group: str,
    starting: str = "earliest",
    extra_options: dict[str, str] | None = None,
) -> DataFrame:
    """Stream a Kafka topic from the earliest offset under a named consumer group.

    New partitions are discovered by the source.  Offsets are tracked in the query's
    checkpoint, so a restarted query resumes where the last committed batch ended; it fails if
    the topic no longer holds those offsets.
    Columns follow ``decode_records``.  Needs the spark-sql-kafka package on the classpath.
    """
    options = topic_source_options(servers, topic, group, starting) | (extra_options or {})
    raw = spark.readStream.format("kafka").options(**options).load()
    return decode_records(raw, key="key", value="value", partition="partition", offset="offset")
