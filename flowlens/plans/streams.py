"""Jobs that run as Structured Streaming queries over a finite input and stop at its end.

Each job streams a table of the data folder (available-now trigger), writes through a
replay-safe sink into a fresh folder under the shared ``spark.checkpoint.dir``, and
returns the written result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.config import run_dir
from flowlens.operators.enrich import KeyedLookup, SnapshotLookup
from flowlens.plans.cities import city_dimension, parse_city_orders, reject_city_orders
from flowlens.plans.clicks import pv_uv_daily
from flowlens.plans.items import item_name_join_within_stream
from flowlens.sinks.table import write_result
from flowlens.sources.tables import read_table, stream_table
from flowlens.streaming.run import overwrite_batch, run_to_end
from flowlens.streaming.traffic import start_daily_traffic, to_table

SNAPSHOT_REFRESH_S = 300.0
CACHE_SIZE = 10_000
CACHE_TTL_S = 60.0


def scan_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The login log read as a stream that stops by itself at the end of its input."""
    base = run_dir(spark, "scan_bounded")
    stream = stream_table(spark, data_dir, "login_events")
    run_to_end(
        stream.writeStream.format("parquet")
        .option("checkpointLocation", f"{base}/checkpoint")
        .option("path", f"{base}/rows")
    )
    return spark.read.parquet(f"{base}/rows").select("log_offset", "user_id", "status", "ts_ms")


def scan_bounded_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same rows read as a table."""
    return read_table(spark, data_dir, "login_events")


def sink_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily PV/UV written to a Parquet result table, and the table read back."""
    path = run_dir(spark, "sink_table") + "/pv_uv_daily"
    write_result(pv_uv_daily(spark, data_dir), path)
    return spark.read.parquet(path).select("day", "pv", "uv")


def sink_table_stream(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Daily PV/UV from the raw click stream, kept current in a Parquet table."""
    base = base or run_dir(spark, "sink_table_stream")
    raw = stream_table(spark, data_dir, "action_log")
    run_to_end(start_daily_traffic(raw, to_table(f"{base}/pv_uv_daily"), f"{base}/checkpoint", "complete"))
    return spark.read.parquet(f"{base}/pv_uv_daily")


def item_name_join_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Even and odd items of equal name emitted less than 24 hours apart, joined as a stream."""
    base = run_dir(spark, "item_name_join_within")
    pairs = item_name_join_within_stream(stream_table(spark, data_dir, "item_feed"))
    run_to_end(
        pairs.writeStream.format("parquet").option("checkpointLocation", f"{base}/checkpoint").option("path", f"{base}/pairs")
    )
    return spark.read.schema(pairs.schema).parquet(f"{base}/pairs")


def _city_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_city_orders(stream_table(spark, data_dir, "city_orders"))


LOOKUP_COLUMNS = ["kafka_offset", "city_id", "user_name", "items", "city_name"]


def city_order_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """City orders enriched per micro-batch from a dimension snapshot reloaded every 5 minutes."""
    base = run_dir(spark, "city_order_snapshot")
    snapshot = SnapshotLookup(lambda: city_dimension(spark, data_dir), "city_id", SNAPSHOT_REFRESH_S)
    write = overwrite_batch(f"{base}/rows")
    try:
        run_to_end(
            _city_stream(spark, data_dir)
            .writeStream.option("checkpointLocation", f"{base}/checkpoint")
            .foreachBatch(snapshot.batch_writer(lambda df, bid: write(df.select(*LOOKUP_COLUMNS), bid)))
        )
    finally:
        snapshot.close()
    return spark.read.parquet(f"{base}/rows").select(*LOOKUP_COLUMNS)


def city_order_keyed_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """City orders enriched by fetching only each batch's city ids, behind a 10,000-id, 60 s cache."""
    base = run_dir(spark, "city_order_keyed_lookup")
    lookup = KeyedLookup(lambda: city_dimension(spark, data_dir), "city_id", CACHE_SIZE, CACHE_TTL_S)
    write = overwrite_batch(f"{base}/rows")
    run_to_end(
        _city_stream(spark, data_dir)
        .writeStream.option("checkpointLocation", f"{base}/checkpoint")
        .foreachBatch(lookup.batch_writer(lambda df, bid: write(df.select(*LOOKUP_COLUMNS), bid)))
    )
    return spark.read.parquet(f"{base}/rows").select(*LOOKUP_COLUMNS)


def city_order_stream_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject output of the enrichment streams: payloads that are not JSON objects."""
    return reject_city_orders(read_table(spark, data_dir, "city_orders"))


SCAN_BOUNDED_SQL = "SELECT log_offset, user_id, status, ts_ms FROM login_events"
