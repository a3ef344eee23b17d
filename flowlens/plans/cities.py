"""City-order enrichment from the city dimension: lookup, per-day counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.json import integer_text
from flowlens.functions.time import local_day_from_ts
from flowlens.operators.cleaning import is_object, parse_object
from flowlens.operators.enrich import current_dimension, lookup
from flowlens.sources.tables import read_table

CITY_ORDER_FIELDS = ["city_id", "user_name", "items"]


def parse_city_orders(raw: DataFrame) -> DataFrame:
    """City-order payloads as typed rows (``broker_ts`` kept); non-objects are left out."""
    parsed = parse_object(raw, "payload", CITY_ORDER_FIELDS)
    return parsed.where(is_object("payload")).select(
        "kafka_offset",
        integer_text(F.col("_obj.city_id"), "int").alias("city_id"),
        F.col("_obj.user_name").alias("user_name"),
        F.col("_obj.items").alias("items"),
        "broker_ts",
    )


def reject_city_orders(raw: DataFrame) -> DataFrame:
    """Payloads that do not parse as JSON objects, null payloads included."""
    parsed = parse_object(raw, "payload", CITY_ORDER_FIELDS)
    return parsed.where(~is_object("payload")).select("kafka_offset", "payload")


def city_order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject output of the city-order enrichment jobs."""
    return reject_city_orders(read_table(spark, data_dir, "city_orders"))


def city_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per city id: the version with the latest ``updated_at``."""
    return current_dimension(read_table(spark, data_dir, "city_info"), "city_id", "city_name", "updated_at")


def enriched_city_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = parse_city_orders(read_table(spark, data_dir, "city_orders"))
    return lookup(orders, city_dimension(spark, data_dir), "city_id")


def city_order_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed city order with its current city name (null when unknown)."""
    return enriched_city_orders(spark, data_dir).select(
        "kafka_offset", "city_id", "user_name", "items", "city_name"
    )


def city_orders_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and distinct customers per arrival day at UTC+8 and current city name."""
    rows = enriched_city_orders(spark, data_dir)
    return rows.groupBy(local_day_from_ts(F.col("broker_ts")).alias("day"), "city_name").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("user_name").alias("customers")
    )


# --- DuckDB reference SQL -------------------------------------------------------------

CITY_ORDERS_CTE = """
dim AS (SELECT city_id, arg_max_null(city_name, updated_at) AS city_name FROM city_info GROUP BY city_id),
co AS (
  SELECT kafka_offset,
         CASE WHEN regexp_full_match(json_extract_string(payload, '$.city_id'), '-?[0-9]+')
              THEN try_cast(json_extract_string(payload, '$.city_id') AS INTEGER) END AS city_id,
         json_extract_string(payload, '$.user_name') AS user_name,
         json_extract_string(payload, '$.items') AS items, broker_ts
  FROM city_orders WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
),
enriched AS (SELECT co.*, dim.city_name FROM co LEFT JOIN dim USING (city_id))
"""

CITY_ORDER_LOOKUP_SQL = (
    "WITH " + CITY_ORDERS_CTE + "SELECT kafka_offset, city_id, user_name, items, city_name FROM enriched"
)

CITY_ORDERS_PER_DAY_SQL = (
    "WITH "
    + CITY_ORDERS_CTE
    + """
SELECT strftime(broker_ts AT TIME ZONE 'UTC' + INTERVAL 8 HOUR, '%Y-%m-%d') AS day, city_name,
       count(*) AS orders, count(DISTINCT user_name) AS customers
FROM enriched GROUP BY 1, 2
"""
)

CITY_ORDER_REJECTS_SQL = """
SELECT kafka_offset, payload FROM city_orders
WHERE payload IS NULL OR NOT CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
"""
