"""Jobs over the item feed: tag-and-select routing, an even/odd name join, SQL over a view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.operators.routing import route_first
from flowlens.sources.tables import read_table

ITEM_GROUPS_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("items", T.LongType()),
        T.StructField("min_id", T.IntegerType()),
    ]
)


def item_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "item_feed")


def parity_routes() -> dict:
    """Even when id % 2 = 0, odd when the remainder is non-zero (-1 for negative odd ids)."""
    return {"even": F.col("id") % 2 == 0, "odd": F.col("id") % 2 != 0}


def route_split_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items tagged even or odd by id; untagged (null id) items are dropped."""
    items = item_feed(spark, data_dir).select("seq", "name", "id")
    return route_first(items, parity_routes()).select("seq", "route", "name", "id")


def join_even_odd(items: DataFrame) -> DataFrame:
    """Inner join of even-id items with odd-id items on exact name, as add-only changelog rows.

    Works on tables and on streams (append mode: both inputs only append, so the join
    never retracts).  Without a time bound a stream keeps every row in state; pass
    inputs with watermarks and a time condition to bound it.
    """
    even = items.where(F.col("id") % 2 == 0).select(
        F.col("seq").alias("a_seq"), F.col("name").alias("aname"), F.col("id").alias("aid")
    )
    odd = items.where(F.col("id") % 2 != 0).select(
        F.col("seq").alias("b_seq"), F.col("name").alias("bname"), F.col("id").alias("bid")
    )
    joined = even.join(odd, F.col("aname") == F.col("bname"), "inner")
    return joined.select("a_seq", "aname", "aid", "b_seq", "bname", "bid", F.lit(True).alias("is_add"))


def item_name_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (even item, odd item) pair with equal names."""
    return join_even_odd(item_feed(spark, data_dir))


ITEM_GROUPS_QUERY = """
SELECT name, count(*) AS items, min(id) AS min_id
FROM items
GROUP BY name
"""


def sql_over_view(spark: SparkSession, data_dir: str, show_schema: bool = True) -> DataFrame:
    """Register the item feed as view ``items``, group it in SQL and return typed rows."""
    item_feed(spark, data_dir).createOrReplaceTempView("items")
    result = spark.sql(ITEM_GROUPS_QUERY)
    if show_schema:
        result.printSchema()
    return result.to(ITEM_GROUPS_SCHEMA)


# --- DuckDB reference SQL -------------------------------------------------------------

ROUTE_SPLIT_SELECT_SQL = """
SELECT seq, CASE WHEN id % 2 = 0 THEN 'even' ELSE 'odd' END AS route, name, id FROM item_feed WHERE id IS NOT NULL
"""

ITEM_NAME_JOIN_SQL = """
SELECT a.seq AS a_seq, a.name AS aname, a.id AS aid, b.seq AS b_seq, b.name AS bname, b.id AS bid, true AS is_add
FROM item_feed a JOIN item_feed b ON a.name = b.name
WHERE a.id % 2 = 0 AND b.id % 2 <> 0
"""

SQL_OVER_VIEW_SQL = "SELECT name, count(*) AS items, min(id) AS min_id FROM item_feed GROUP BY name"


STREAM_JOIN_QUERY = """
SELECT a.seq AS a_seq, a.name AS aname, a.id AS aid, b.seq AS b_seq, b.name AS bname, b.id AS bid,
       true AS is_add
FROM even_items a JOIN odd_items b ON a.name = b.name
"""


STREAM_JOIN_WITHIN_QUERY = STREAM_JOIN_QUERY + """
  AND a.emitted_at > b.emitted_at - INTERVAL 24 HOURS AND a.emitted_at < b.emitted_at + INTERVAL 24 HOURS
"""

ITEM_NAME_JOIN_WITHIN_SQL = (
    ITEM_NAME_JOIN_SQL
    + "  AND a.emitted_at > b.emitted_at - INTERVAL 24 HOURS AND a.emitted_at < b.emitted_at + INTERVAL 24 HOURS"
)


def item_name_join_within_stream(items: DataFrame, disorder: str = "0 seconds") -> DataFrame:
    """The even/odd name join for items emitted less than 24 hours apart.

    With the time bound, an item is forgotten once the watermark, ``disorder`` behind the newest
    item, is a day past it.  Items that come later than that behind others are dropped.
    """
    items = items.withWatermark("emitted_at", disorder)
    items.where(F.col("id") % 2 == 0).createOrReplaceTempView("even_items")
    items.where(F.col("id") % 2 != 0).createOrReplaceTempView("odd_items")
    return items.sparkSession.sql(STREAM_JOIN_WITHIN_QUERY)


def item_name_join_stream(items: DataFrame) -> DataFrame:
    """The even/odd name join as a streaming SQL query over two registered stream views.

    Both inputs only append, so the inner join's changelog only adds rows (``is_add``).
    Without a time bound both sides stay in state for the life of the query.
    """
    items.where(F.col("id") % 2 == 0).createOrReplaceTempView("even_items")
    items.where(F.col("id") % 2 != 0).createOrReplaceTempView("odd_items")
    return items.sparkSession.sql(STREAM_JOIN_QUERY)
