"""Jobs over the order topic: typed records, sliding-window spend, top-N and distinct buyers."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.json import integer_text, number_text
from flowlens.functions.time import MOST_MS, bucket_start, local_day_from_ms
from flowlens.operators.cleaning import is_object, parse_object
from flowlens.operators.distinct import hll_merge_estimate, hll_sketches
from flowlens.operators.sequence import prefix_agg, row_index
from flowlens.operators.windows import expand_panes, money, ms_pane_start_us, pane_start_us, top_n, window_runs
from flowlens.sources.tables import read_table, spread, stored_table

ORDER_FIELDS = ["userId", "itemId", "citeName", "price", "timeStamp"]
WINDOW_US = 600 * 1_000_000
SLIDE_US = 20 * 1_000_000
TOP_N = 10
CHAIN_BUCKET_MS = 20_000


def parsed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = spread(read_table(spark, data_dir, "order_feed"))
    return parse_object(raw, "payload", ORDER_FIELDS)


def _typed(df: DataFrame) -> DataFrame:
    return df.where(is_object("payload")).select(
        "kafka_partition",
        "kafka_offset",
        integer_text(F.col("_obj.userId")).alias("user_id"),
        integer_text(F.col("_obj.itemId")).alias("item_id"),
        F.col("_obj.citeName").alias("city"),
        number_text(F.col("_obj.price")).alias("price"),
        integer_text(F.col("_obj.timeStamp")).alias("ts_ms"),
        "broker_ts",
    )


def typed_orders(raw: DataFrame) -> DataFrame:
    """Raw order-topic rows (table or stream) as typed order records with arrival time."""
    return _typed(parse_object(raw, "payload", ORDER_FIELDS))


def order_records_with_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    return _typed(parsed_orders(spark, data_dir))


def order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order JSON bound to typed records; unknown fields are ignored."""
    return order_records_with_arrival(spark, data_dir).drop("broker_ts")


def order_records_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null payloads and payloads that are not JSON objects, with their position."""
    return parsed_orders(spark, data_dir).where(~is_object("payload")).select(
        "kafka_partition", "kafka_offset", "payload"
    )


def order_price_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose price is too large, or no finite number, to be an amount of money."""
    orders = order_records(spark, data_dir)
    return orders.where(F.col("price").isNotNull() & money(F.col("price")).isNull())


def user_window_spend(orders: DataFrame, time_pane_us) -> DataFrame:
    """Spend, order count and first order per user and sliding window.

    Orders are reduced to one row per user and 20 s pane, and these are aggregated per run of
    equal windows before fanning out to the windows.  The first order is the minimum of a
    struct led by the ordering fields, which merges like any other aggregate.
    """
    first = F.struct("ts_ms", "kafka_partition", "kafka_offset", "item_id", "city")
    panes = orders.groupBy("user_id", time_pane_us.alias("_pane")).agg(
        F.sum(money(F.col("price"))).alias("_spend"),
        F.count(F.lit(1)).alias("_orders"),
        F.min(first).alias("_first"),
    )
    totals = {"_spend": F.sum("_spend"), "orders": F.sum("_orders"), "_first": F.min("_first")}
    runs = window_runs(panes, ["user_id"], "_pane", WINDOW_US, SLIDE_US, totals)
    runs = runs.withColumn("spend", F.col("_spend").try_cast("decimal(18,2)"))
    windows = expand_panes(runs, "last_us", WINDOW_US, SLIDE_US, "first_us")
    return windows.select("window_start", "window_end", "user_id", "spend", "orders", "_first")


def spend_per_pane(orders: DataFrame, slide_us: int = SLIDE_US, more: Sequence[Column] = ()) -> DataFrame:
    """What each user spent in each interval of arrival time, and ``more`` aggregates; parts of a log add up."""
    paid = orders.where(F.col("user_id").isNotNull() & money(F.col("price")).isNotNull())
    return paid.groupBy("user_id", pane_start_us(F.col("broker_ts"), slide_us).alias("pane")).agg(
        F.sum(money(F.col("price"))).alias("spend"), *more
    )


def spender_boards(panes: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` users who spent most in each sliding window, from one or more rows a user and pane.

    Of the users whose spend holds for the same run of windows, only the first ``n`` can be on a
    board, so only they fan out to the windows.
    """
    sums = panes.groupBy("user_id", "pane").agg(F.sum("spend").alias("spend"))
    runs = window_runs(sums, ["user_id"], "pane", WINDOW_US, SLIDE_US, {"spend": F.sum("spend")})
    runs = runs.withColumn("spend", F.col("spend").try_cast("decimal(18,2)"))
    order = [F.col("spend").desc(), F.col("user_id").asc()]
    first = top_n(runs, ["first_us", "last_us"], order, n, rank="_run_rank")
    windows = expand_panes(first, "last_us", WINDOW_US, SLIDE_US, "first_us")
    ranked = top_n(windows, ["window_start"], order, n)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int"), "user_id", "spend")


def top_spenders_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 600 s window sliding by 20 s of arrival time, the ten users who spent most.

    Prices too large for an amount of money count nowhere; see ``order_price_rejects``.
    """
    return spender_boards(spend_per_pane(order_records_with_arrival(spark, data_dir)))


def top_orders_per_window(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Per 600 s window sliding by 20 s of arrival time, the ``n`` highest-priced orders.

    Each pane keeps only its own top ``n`` before fanning out: a window's top ``n`` is
    always among the top ``n`` of its panes.
    """
    orders = order_records_with_arrival(spark, data_dir).where(F.col("price").isNotNull())
    order = [F.col("price").desc(), F.col("kafka_partition").asc(), F.col("kafka_offset").asc()]
    panes = orders.withColumn("_pane", pane_start_us(F.col("broker_ts"), SLIDE_US))
    pane_top = top_n(panes, ["_pane"], order, n, rank="_pane_rank")
    windows = expand_panes(pane_top, "_pane", WINDOW_US, SLIDE_US)
    ranked = top_n(windows, ["window_start"], order, n)
    return ranked.select(
        "window_start", "window_end", F.col("rank").cast("int"), "price", "user_id", "item_id",
        "kafka_partition", "kafka_offset",
    )


def sliding_spend_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per user over 600 s event-time windows sliding by 20 s; nothing is late.

    Times that no timestamp can hold are in no window, and prices too large for an amount of
    money count nowhere; see ``order_price_rejects``.
    """
    pane = ms_pane_start_us(F.col("ts_ms"), SLIDE_US)
    orders = order_records_with_arrival(spark, data_dir).where(
        F.col("user_id").isNotNull() & money(F.col("price")).isNotNull() & pane.isNotNull()
    )
    spend = user_window_spend(orders, pane)
    return spend.select(
        "window_start", "window_end", "user_id", "spend", "orders",
        F.col("_first.item_id").alias("first_item_id"), F.col("_first.city").alias("first_city"),
    )


def chained_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user window spends fed into a 20 s tumbling window keyed by window end - 1 ms."""
    spend = sliding_spend_per_user(spark, data_dir)
    at = F.timestamp_micros(F.unix_micros("window_end") - F.lit(1000))
    bucket = bucket_start(at, CHAIN_BUCKET_MS)
    return spend.groupBy(bucket.alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum("spend").try_cast("decimal(18,2)").alias("total_spend"),
        F.max("spend").cast("decimal(18,2)").alias("top_spend"),
    ).select(
        "bucket_start",
        F.timestamp_micros(F.unix_micros("bucket_start") + F.lit(CHAIN_BUCKET_MS * 1000)).alias("bucket_end"),
        "pairs", "total_spend", "top_spend",
    )


def distinct_buyers_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct buyers and orders per item.

    An item has few buyers among all ids, so (item, buyer) pairs are much smaller than a
    bitmap for each item; both levels of the count are combined before the shuffle.
    """
    orders = order_records(spark, data_dir).where(F.col("item_id").isNotNull())
    per_buyer = orders.groupBy("item_id", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_buyer.groupBy("item_id").agg(F.count("user_id").alias("buyers"), F.sum("_n").alias("orders"))


def distinct_buyers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog distinct buyers per item (2^14 registers), merged from per-day sketches."""
    orders = order_records(spark, data_dir).where(F.col("item_id").isNotNull())
    day = F.coalesce(local_day_from_ms(F.col("ts_ms")), F.lit(""))
    sketches = hll_sketches(orders, ["item_id", day.alias("_day")], F.col("user_id"))
    return hll_merge_estimate(sketches, ["item_id"], "buyers_est")


def bloom_shape(capacity: int, false_positive_rate: float) -> tuple[int, int]:
    """Bits and hash count of a Bloom filter sized for ``capacity`` values."""
    bits = int(-capacity * math.log(false_positive_rate) / (math.log(2) ** 2))
    hashes = max(1, round(bits / capacity * math.log(2)))
    return bits, hashes


def bloom_positions(value, capacity: int = 10_000_000, fpp: float = 0.03):
    """The distinct bit positions of ``value`` in a filter of the given shape."""
    bits, hashes = bloom_shape(capacity, fpp)
    return F.array_distinct(F.array(*[F.pmod(F.xxhash64(F.lit(j), value), F.lit(bits)) for j in range(hashes)]))


def first_seen_items_bloom(
    spark: SparkSession, data_dir: str, capacity: int = 10_000_000, fpp: float = 0.03
) -> DataFrame:
    """Per user, the running count of items a Bloom filter judged new.

    A row is judged new exactly when it is the first of its user's rows to touch at
    least one of its item's bit positions.  That turns the sequential filter into
    aggregations: only each (user, item)'s first row can be new; it is exploded into
    its bit positions, the earliest row per (user, bit) wins, and a running count of
    winners gives the output.  State is sparse: one row per touched bit.
    """
    orders = order_records(spark, data_dir).where(
        F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    )
    order = ["ts_ms", "kafka_partition", "kafka_offset"]
    # The narrow parsed rows are kept so the hot-key statistics pass does not re-parse JSON.
    orders = stored_table(orders.select("user_id", "item_id", *order), "first_seen_items")
    numbered = row_index(orders, ["user_id"], order, "_idx")
    firsts = numbered.groupBy("user_id", "item_id").agg(F.min("_idx").alias("_idx"))
    touched = firsts.select("user_id", "_idx", F.explode(bloom_positions(F.col("item_id"), capacity, fpp)).alias("_bit"))
    winners = touched.groupBy("user_id", "_bit").agg(F.min("_idx").alias("_idx")).select(
        "user_id", "_idx"
    ).distinct().withColumn("_new", F.lit(1))
    flagged = numbered.join(winners, ["user_id", "_idx"], "left")
    counted = prefix_agg(
        flagged, ["user_id"], order + ["_idx"], {"seen_count": ("sum", F.coalesce(F.col("_new"), F.lit(0)))}
    )
    return counted.select(
        "kafka_partition", "kafka_offset", "user_id", "item_id", F.col("seen_count").cast("long")
    )


def daily_top_items(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Per day at UTC+8, the ``n`` items with the most distinct buyers."""
    orders = order_records(spark, data_dir).where(
        F.col("item_id").isNotNull() & F.col("user_id").isNotNull() & F.col("ts_ms").isNotNull()
    )
    per_item = orders.groupBy(local_day_from_ms(F.col("ts_ms")).alias("day"), "item_id").agg(
        F.count_distinct("user_id").alias("buyers")
    )
    ranked = top_n(per_item, ["day"], [F.col("buyers").desc(), F.col("item_id").asc()], n)
    return ranked.select("day", F.col("rank").cast("int"), "item_id", "buyers")


# --- DuckDB reference SQL -------------------------------------------------------------

ORDERS_CTE = """
orders AS (
  SELECT kafka_partition, kafka_offset,
         CASE WHEN regexp_full_match(json_extract_string(payload, '$.userId'), '-?[0-9]+')
              THEN try_cast(json_extract_string(payload, '$.userId') AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(json_extract_string(payload, '$.itemId'), '-?[0-9]+')
              THEN try_cast(json_extract_string(payload, '$.itemId') AS BIGINT) END AS item_id,
         json_extract_string(payload, '$.citeName') AS city,
         try_cast(json_extract_string(payload, '$.price') AS DOUBLE) AS price,
         CASE WHEN regexp_full_match(json_extract_string(payload, '$.timeStamp'), '-?[0-9]+')
              THEN try_cast(json_extract_string(payload, '$.timeStamp') AS BIGINT) END AS ts_ms,
         broker_ts
  FROM order_feed
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
)
"""

ORDER_RECORDS_SQL = (
    "WITH " + ORDERS_CTE + "SELECT kafka_partition, kafka_offset, user_id, item_id, city, price, ts_ms FROM orders"
)

ORDER_PRICE_REJECTS_SQL = (
    "SELECT * FROM (" + ORDER_RECORDS_SQL + ") WHERE price IS NOT NULL AND try_cast(price AS DECIMAL(18,2)) IS NULL"
)

_WINDOWS = f"""
  CROSS JOIN range(0, {WINDOW_US // SLIDE_US}) AS k(k)
"""

TOP_SPENDERS_LIVE_SQL = (
    "WITH "
    + ORDERS_CTE
    + f""",
w AS (
  SELECT epoch_us(broker_ts) // {SLIDE_US} * {SLIDE_US} - k * {SLIDE_US} AS ws, user_id, price
  FROM orders {_WINDOWS} WHERE user_id IS NOT NULL AND try_cast(price AS DECIMAL(18,2)) IS NOT NULL
),
s AS (SELECT ws, user_id, sum(price::DECIMAL(18,2))::DECIMAL(18,2) AS spend FROM w GROUP BY ws, user_id),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY spend DESC, user_id) AS rank FROM s)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + {WINDOW_US}) AS window_end, rank, user_id, spend
FROM r WHERE rank <= {TOP_N}
"""
)

TOP_ORDERS_PER_WINDOW_SQL = (
    "WITH "
    + ORDERS_CTE
    + f""",
w AS (
  SELECT epoch_us(broker_ts) // {SLIDE_US} * {SLIDE_US} - k * {SLIDE_US} AS ws, *
  FROM orders {_WINDOWS} WHERE price IS NOT NULL
),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY price DESC, kafka_partition, kafka_offset) AS rank FROM w)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + {WINDOW_US}) AS window_end, rank, price,
       user_id, item_id, kafka_partition, kafka_offset
FROM r WHERE rank <= {TOP_N}
"""
)

SLIDING_SPEND_PER_USER_SQL = (
    "WITH "
    + ORDERS_CTE
    + f""",
w AS (
  SELECT (ts_ms * 1000) // {SLIDE_US} * {SLIDE_US} - k * {SLIDE_US} AS ws, *
  FROM orders {_WINDOWS} WHERE user_id IS NOT NULL AND try_cast(price AS DECIMAL(18,2)) IS NOT NULL AND ts_ms BETWEEN -{MOST_MS} AND {MOST_MS}
)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + {WINDOW_US}) AS window_end, user_id,
       sum(price::DECIMAL(18,2))::DECIMAL(18,2) AS spend, count(*) AS orders,
       arg_min_null(item_id, (ts_ms, kafka_partition, kafka_offset)) AS first_item_id,
       arg_min_null(city, (ts_ms, kafka_partition, kafka_offset)) AS first_city
FROM w GROUP BY ws, user_id
"""
)

CHAINED_WINDOW_TOTALS_SQL = (
    "WITH s AS ("
    + SLIDING_SPEND_PER_USER_SQL
    + """),
b AS (SELECT (epoch_us(window_end) - 1000) // 20000000 * 20000000 AS bs, spend FROM s)
SELECT make_timestamp(bs) AS bucket_start, make_timestamp(bs + 20000000) AS bucket_end, count(*) AS pairs,
       sum(spend)::DECIMAL(18,2) AS total_spend, max(spend)::DECIMAL(18,2) AS top_spend
FROM b GROUP BY bs
"""
)

DISTINCT_BUYERS_EXACT_SQL = (
    "WITH "
    + ORDERS_CTE
    + "SELECT item_id, count(DISTINCT user_id) AS buyers, count(*) AS orders FROM orders "
    + "WHERE item_id IS NOT NULL GROUP BY item_id"
)

DAILY_TOP_ITEMS_SQL = (
    "WITH "
    + ORDERS_CTE
    + f""",
b AS (
  SELECT strftime(epoch_ms(ts_ms + 8 * 3600000), '%Y-%m-%d') AS day, item_id, count(DISTINCT user_id) AS buyers
  FROM orders WHERE item_id IS NOT NULL AND user_id IS NOT NULL AND ts_ms IS NOT NULL GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY buyers DESC, item_id) AS rank FROM b)
SELECT day, rank, item_id, buyers FROM r WHERE rank <= {TOP_N}
"""
)

# Exact running distinct count of items per user: the upper bound the Bloom count meets
# unless a false positive occurs.
EXACT_FIRST_SEEN_SQL = (
    "WITH "
    + ORDERS_CTE
    + """,
n AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts_ms NULLS LAST, kafka_partition, kafka_offset) AS k
  FROM orders WHERE user_id IS NOT NULL AND item_id IS NOT NULL
)
SELECT kafka_partition, kafka_offset, user_id, item_id,
       sum(CASE WHEN k = 1 THEN 1 ELSE 0 END) OVER (PARTITION BY user_id
         ORDER BY ts_ms NULLS LAST, kafka_partition, kafka_offset, k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seen_count
FROM n
"""
)

ORDER_RECORDS_REJECTS_SQL = """
SELECT kafka_partition, kafka_offset, payload FROM order_feed
WHERE payload IS NULL OR NOT CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
"""
