"""Reports that put several logs side by side: days, cities, customers, items and the health of the click topic."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.json import integer_text
from flowlens.functions.time import local_day_from_ms, local_day_from_ts
from flowlens.operators.cleaning import CLICK_FIELDS, click_prefilter, is_object, non_empty, parse_object
from flowlens.operators.joins import broadcast_if_small
from flowlens.operators.sequence import with_neighbors
from flowlens.operators.windows import top_n
from flowlens.plans.cities import city_dimension
from flowlens.plans.clicks import CLEAN_CLICKS_CTE, PV_UV_DAILY_SQL, cleaned_clicks, pv_uv_daily
from flowlens.plans.events import DAILY_PAYMENT_OUTCOMES_SQL, daily_payment_outcomes
from flowlens.plans.orders import ORDERS_CTE, order_records
from flowlens.sources.tables import read_table, spread, stored_table

RECORD = ["kafka_partition", "kafka_offset"]
LATE_US = 30_000_000
SUGGESTIONS = 10


def single_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order records, each delivered record once."""
    return order_records(spark, data_dir).dropDuplicates(RECORD)


def merge_counts(parts: list[DataFrame], key: str, counts: list[str]) -> DataFrame:
    """Rows of several sources brought together by ``key``; what a source lacks counts as 0."""
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return merged.groupBy(key).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])


def daily_shop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic, orders, revenue and payments of each day at UTC+8.

    Each source is reduced to its days first, so only a row for each day is brought together.
    """
    orders = single_orders(spark, data_dir).where("ts_ms IS NOT NULL")
    sales = orders.groupBy(local_day_from_ms(F.col("ts_ms")).alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("user_id").alias("buyers"), F.sum("price").alias("revenue")
    )
    payments = daily_payment_outcomes(spark, data_dir).select("day", "created", F.col("matched").alias("paid"))
    columns = ["pv", "uv", "orders", "buyers", "revenue", "created", "paid"]
    return merge_counts([pv_uv_daily(spark, data_dir), sales, payments], "day", columns)


def city_sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, buyers and revenue of each city and day; city names match whatever their case and outer spaces.

    Orders of unknown cities form a group without a city.
    """
    spelled = lambda name: F.lower(F.trim(name))
    cities = city_dimension(spark, data_dir).where("city_name IS NOT NULL").groupBy(spelled("city_name").alias("_name")).agg(
        F.min(F.struct("city_id", "city_name")).alias("_city")
    )
    orders = single_orders(spark, data_dir).where("ts_ms IS NOT NULL").withColumn("_name", spelled("city"))
    found = orders.join(broadcast_if_small(cities), "_name", "left")
    return found.groupBy(local_day_from_ms(F.col("ts_ms")).alias("day"), "_city.city_id", "_city.city_name").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("user_id").alias("buyers"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"),
    )


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each user of any log: clicks, orders, spend, payments, failed logins, latest city, top item.

    Every log is reduced to its users before they are brought together, so no user's rows ever meet in one task.
    """
    clicks = cleaned_clicks(spark, data_dir).rows.select(*RECORD, integer_text(F.col("user_id")).alias("user_id"))
    orders = stored_table(single_orders(spark, data_dir).where("user_id IS NOT NULL"), "customer_profiles")
    latest = F.when(F.col("ts_ms").isNotNull() & F.col("city").isNotNull(), F.struct("ts_ms", *RECORD))
    items = orders.where("item_id IS NOT NULL").groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("_n"))
    count = lambda rows, name, what=F.lit(1): rows.where("user_id IS NOT NULL").groupBy("user_id").agg(F.count(what).alias(name))
    pays = read_table(spark, data_dir, "pay_events").dropDuplicates(["log_offset"])
    logins = read_table(spark, data_dir, "login_events").dropDuplicates(["log_offset"])
    parts = [
        count(clicks.dropDuplicates(RECORD), "clicks"),
        orders.groupBy("user_id").agg(
            F.count(F.lit(1)).alias("orders"), F.sum("price").alias("spend"), F.max_by("city", latest).alias("last_city")
        ),
        items.groupBy("user_id").agg(F.min_by("item_id", F.struct(-F.col("_n"), "item_id")).alias("top_item_id")),
        count(pays, "payments", F.when(F.col("action") == "pay", 1)),
        count(logins, "failed_logins", F.when(F.col("status") == "fail", 1)),
    ]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    zero = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    return merged.groupBy("user_id").agg(
        zero("clicks"), zero("orders"), zero("spend"), zero("payments"), zero("failed_logins"),
        F.max("last_city").alias("last_city"), F.max("top_item_id").alias("top_item_id"),
    )


def bought_next_items(spark: SparkSession, data_dir: str, n: int = SUGGESTIONS) -> DataFrame:
    """For each item, the ``n`` items that most users order directly after it."""
    orders = single_orders(spark, data_dir).where("user_id IS NOT NULL AND item_id IS NOT NULL AND ts_ms IS NOT NULL")
    orders = stored_table(orders.select("user_id", "item_id", "ts_ms", *RECORD), "bought_next_items")
    steps = with_neighbors(orders, ["user_id"], ["ts_ms", *RECORD], {"next_item_id": ("item_id", 1)}).where("next_item_id IS NOT NULL")
    per_buyer = steps.groupBy("item_id", "next_item_id", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    pairs = per_buyer.groupBy("item_id", "next_item_id").agg(F.count(F.lit(1)).alias("buyers"), F.sum("_n").alias("times"))
    ranked = top_n(pairs, ["item_id"], [F.desc("buyers"), F.desc("times"), F.asc("next_item_id")], n)
    return ranked.select("item_id", "rank", "next_item_id", "buyers", "times")


def click_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """What arrived on the raw click topic each day: repeats, and what the cleaner drops, rejects and keeps.

    Lines are judged before repeats are merged, so only flags and positions are shuffled.
    """
    raw = spread(read_table(spark, data_dir, "action_log"))
    passes = F.coalesce(click_prefilter(F.col("payload")), F.lit(False))
    parsed = parse_object(raw.withColumn("payload", F.when(passes, F.col("payload"))), "payload", CLICK_FIELDS)
    user, action, ts_ms = F.col("_obj.user_id"), F.col("_obj.action"), integer_text(F.col("_obj.timestamp"))
    named = F.coalesce(non_empty(user) | non_empty(action), F.lit(False))
    fate = (
        F.when(F.col("payload").isNull(), "filtered")
        .when(~is_object("payload"), "rejected")
        .when(~named, "anonymous")
        .otherwise("kept")
    )
    late = ts_ms.cast("decimal(20,0)") * 1000 < F.unix_micros("broker_ts") - LATE_US
    judged = parsed.select(
        local_day_from_ts(F.col("broker_ts")).alias("day"), "topic", *RECORD, fate.alias("fate"),
        (~F.coalesce(non_empty(user), F.lit(False))).alias("no_user"), ts_ms.isNull().alias("no_time"), F.coalesce(late, F.lit(False)).alias("late"),
    )
    records = judged.groupBy(*judged.columns).agg(F.count(F.lit(1)).alias("_copies"))
    kept = F.col("fate") == "kept"
    return records.groupBy("day").agg(
        F.sum("_copies").alias("records"),
        F.sum(F.col("_copies") - 1).alias("redelivered"),
        *[F.count(F.when(F.col("fate") == f, 1)).alias(f) for f in ("filtered", "rejected", "anonymous", "kept")],
        *[F.count(F.when(kept & F.col(f), 1)).alias(f) for f in ("no_user", "no_time", "late")],
    )


# --- DuckDB reference SQL -------------------------------------------------------------

_SINGLE_ORDERS_CTE = ORDERS_CTE + ", single AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM orders)"
_DAY = "strftime(epoch_ms(ts_ms + 8 * 3600000), '%Y-%m-%d')"

DAILY_SHOP_REPORT_SQL = f"""
WITH {_SINGLE_ORDERS_CTE},
s AS (SELECT {_DAY} AS day, count(*) AS orders, count(DISTINCT user_id) AS buyers, sum(price) AS revenue
      FROM single WHERE ts_ms IS NOT NULL GROUP BY 1),
t AS ({PV_UV_DAILY_SQL}),
p AS ({DAILY_PAYMENT_OUTCOMES_SQL})
SELECT day, coalesce(pv, 0), coalesce(uv, 0), coalesce(orders, 0), coalesce(buyers, 0), coalesce(revenue, 0),
       coalesce(created, 0), coalesce(matched, 0)
FROM t FULL JOIN s USING (day) FULL JOIN p USING (day)
"""

CITY_SALES_DAILY_SQL = f"""
WITH {_SINGLE_ORDERS_CTE},
latest AS (SELECT city_id, arg_max_null(city_name, updated_at) AS city_name FROM city_info GROUP BY city_id),
c AS (SELECT DISTINCT ON (name) lower(trim(city_name, ' ')) AS name, city_id, city_name FROM latest
      WHERE city_name IS NOT NULL ORDER BY name, city_id)
SELECT {_DAY} AS day, city_id, city_name, count(*) AS orders, count(DISTINCT user_id) AS buyers, coalesce(sum(price), 0) AS revenue
FROM single LEFT JOIN c ON c.name = lower(trim(single.city, ' ')) WHERE ts_ms IS NOT NULL GROUP BY 1, 2, 3
"""

CUSTOMER_PROFILES_SQL = f"""
WITH {CLEAN_CLICKS_CTE}, {_SINGLE_ORDERS_CTE},
c AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) try_cast(user_id AS BIGINT) AS user_id FROM clicks
      WHERE regexp_full_match(user_id, '-?[0-9]+')),
p AS (SELECT DISTINCT ON (log_offset) * FROM pay_events),
l AS (SELECT DISTINCT ON (log_offset) * FROM login_events),
u AS (SELECT user_id FROM c UNION SELECT user_id FROM single UNION SELECT user_id FROM p UNION SELECT user_id FROM l),
i AS (SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, item_id) AS place
      FROM single WHERE item_id IS NOT NULL GROUP BY user_id, item_id),
o AS (SELECT user_id, count(*) AS orders, sum(price) AS spend,
             arg_max(city, (ts_ms, kafka_partition, kafka_offset)) FILTER (WHERE ts_ms IS NOT NULL AND city IS NOT NULL) AS last_city
      FROM single GROUP BY user_id),
cc AS (SELECT user_id, count(*) AS clicks FROM c GROUP BY user_id),
pp AS (SELECT user_id, count(*) FILTER (WHERE action = 'pay') AS payments FROM p GROUP BY user_id),
ll AS (SELECT user_id, count(*) FILTER (WHERE status = 'fail') AS failed_logins FROM l GROUP BY user_id)
SELECT u.user_id, coalesce(clicks, 0), coalesce(orders, 0), coalesce(spend, 0), coalesce(payments, 0), coalesce(failed_logins, 0),
       last_city, i.item_id
FROM u LEFT JOIN cc USING (user_id) LEFT JOIN o USING (user_id) LEFT JOIN pp USING (user_id) LEFT JOIN ll USING (user_id)
LEFT JOIN i ON i.user_id = u.user_id AND i.place = 1 WHERE u.user_id IS NOT NULL
"""

BOUGHT_NEXT_ITEMS_SQL = f"""
WITH {_SINGLE_ORDERS_CTE},
n AS (SELECT user_id, item_id, lead(item_id) OVER (PARTITION BY user_id ORDER BY ts_ms, kafka_partition, kafka_offset) AS next_item_id
      FROM single WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts_ms IS NOT NULL),
p AS (SELECT item_id, next_item_id, count(DISTINCT user_id) AS buyers, count(*) AS times FROM n WHERE next_item_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY buyers DESC, times DESC, next_item_id) AS rank FROM p)
SELECT item_id, rank, next_item_id, buyers, times FROM r WHERE rank <= {SUGGESTIONS}
"""

CLICK_TOPIC_HEALTH_SQL = f"""
WITH r AS (SELECT strftime(broker_ts + INTERVAL 8 HOURS, '%Y-%m-%d') AS day, * FROM action_log),
d AS (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) day, broker_ts,
         coalesce(contains(payload, 'CLICK') AND starts_with(payload, '{{') AND ends_with(payload, '}}'), false) AS passes,
         CASE WHEN json_valid(payload) THEN payload END AS valid
  FROM r
),
f AS (
  SELECT *, passes AND coalesce(json_type(valid) = 'OBJECT', false) AS object,
         coalesce(json_extract_string(valid, '$.user_id'), '') AS user_id,
         coalesce(json_extract_string(valid, '$.action'), '') AS action,
         json_extract_string(valid, '$.timestamp') AS ts_text
  FROM d
),
k AS (
  SELECT *, object AND (user_id <> '' OR action <> '') AS kept,
         CASE WHEN regexp_full_match(ts_text, '-?[0-9]+') THEN try_cast(ts_text AS BIGINT) END AS ts_ms
  FROM f
),
a AS (SELECT day, count(*) AS records FROM r GROUP BY day)
SELECT day, any_value(records) AS records, any_value(records) - count(*) AS redelivered, count(*) FILTER (WHERE NOT passes) AS filtered,
       count(*) FILTER (WHERE passes AND NOT object) AS rejected, count(*) FILTER (WHERE object AND NOT kept) AS anonymous,
       count(*) FILTER (WHERE kept) AS kept, count(*) FILTER (WHERE kept AND user_id = '') AS no_user,
       count(*) FILTER (WHERE kept AND ts_ms IS NULL) AS no_time,
       count(*) FILTER (WHERE kept AND ts_ms::HUGEINT * 1000 < epoch_us(broker_ts) - {LATE_US}) AS late
FROM k JOIN a USING (day) GROUP BY day
"""
