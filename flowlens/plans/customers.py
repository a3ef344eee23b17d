"""Jobs that follow users through several logs: visits with their orders, fraud after failed logins, retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.json import integer_text
from flowlens.functions.time import MS_PER_DAY, floor_div, timestamp_from_ms
from flowlens.operators.cleaning import non_empty
from flowlens.operators.intervals import events_before
from flowlens.operators.sequence import scan_runs, split_runs
from flowlens.plans.clicks import CLEAN_CLICKS_CTE, cleaned_clicks
from flowlens.plans.events import LOGIN_FAIL_ALERTS_SQL, PAY_ORDER_STATUS_SQL, login_fail_alerts, pay_order_status
from flowlens.plans.orders import ORDERS_CTE, order_records
from flowlens.sources.tables import stored_table

VISIT_GAP_MS = 1_800_000
ALERT_WITHIN_MS = 86_400_000
UTC_OFFSET_MS = 8 * 3_600_000
RECORD = ["kafka_partition", "kafka_offset"]


def user_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned clicks with a time and a numeric user, each record once."""
    rows = cleaned_clicks(spark, data_dir).rows.withColumn("user_id", integer_text(F.col("user_id")))
    return rows.where("user_id IS NOT NULL AND ts_ms IS NOT NULL").select("user_id", "ts_ms", *RECORD).dropDuplicates(RECORD)


def user_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with a time and a user, each record once."""
    rows = order_records(spark, data_dir).where("user_id IS NOT NULL AND ts_ms IS NOT NULL")
    return rows.select("user_id", "ts_ms", "price", *RECORD).dropDuplicates(RECORD)


def shopping_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's clicks cut into visits by pauses of half an hour, with the orders placed during them.

    Clicks and orders are merged into one order per user.  An order belongs to the visit of the
    last click before it, unless that click is half an hour old, so two scans over the merged rows
    replace a join of orders with visits.  Orders outside all visits are left out.
    """
    clicks = user_clicks(spark, data_dir).withColumn("_order", F.lit(0))
    orders = user_orders(spark, data_dir).withColumn("_order", F.lit(1))
    merged = stored_table(clicks.unionByName(orders, allowMissingColumns=True), "shopping_visits")
    is_click, ts = F.col("_order") == 0, F.col("ts_ms")
    runs = split_runs(merged, ["user_id"], ["ts_ms", "_order", *RECORD])
    runs = scan_runs(runs, {"_last": ("max", F.when(is_click, ts))}, inclusive=False)
    # Without a click before it, or with one too long ago to tell, a row follows a pause.
    pause = F.coalesce(F.try_subtract(ts, F.col("_last")) >= VISIT_GAP_MS, F.lit(True))
    visits = scan_runs(runs, {"visit_start_ms": ("max", F.when(is_click & pause, ts))}).df
    return visits.where(is_click | ~pause).groupBy("user_id", "visit_start_ms").agg(
        F.max(F.when(is_click, ts)).alias("visit_end_ms"),
        F.count(F.when(is_click, 1)).alias("clicks"),
        F.count(F.when(~is_click, 1)).alias("orders"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("spend"),
    )


def paid_after_failed_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid orders whose user had failed-login alerts in the 24 hours before creating them."""
    alerts = login_fail_alerts(spark, data_dir).select("user_id", "second_ts_ms")
    orders = pay_order_status(spark, data_dir).where("status = 'matched'")
    orders = orders.select("create_offset", "user_id", "create_ts_ms", "pay_ts_ms")
    found = events_before(
        alerts, "user_id", F.col("second_ts_ms"), orders, "create_offset", F.col("create_ts_ms"), ALERT_WITHIN_MS
    )
    return found.withColumnsRenamed({"events": "alerts", "last_event_ts": "last_alert_ts_ms"})


def active_days(clicks: DataFrame) -> DataFrame:
    """Each visitor's set of active days, counted from 1970 at UTC+8.

    Sets of several parts of a log merge with ``flatten`` and ``array_distinct``.
    """
    day = floor_div(F.col("ts_ms") + UTC_OFFSET_MS, MS_PER_DAY).cast("int")
    return clicks.groupBy("user_id").agg(F.collect_set(day).alias("days"))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the visitors first seen on a day were active so many days later.

    One pass over the log: a visitor is a small set of days, whatever the number of clicks.
    Clicks whose time lies more than 7 days from their arrival are left out.
    """
    week = F.expr("INTERVAL 168 HOURS")
    time = timestamp_from_ms(F.col("ts_ms"))
    clicks = cleaned_clicks(spark, data_dir).rows.where(
        non_empty(F.col("user_id")) & time.between(F.col("broker_ts") - week, F.col("broker_ts") + week)
    )
    seen = active_days(clicks).select(F.array_min("days").alias("_first"), F.explode("days").alias("_day"))
    counts = seen.groupBy("_first", (F.col("_day") - F.col("_first")).alias("days_later")).agg(F.count(F.lit(1)).alias("visitors"))
    newcomers = F.max("visitors").over(Window.partitionBy("_first"))  # everyone is active on the first day
    return counts.select(
        F.date_from_unix_date("_first").cast("string").alias("first_day"), "days_later", "visitors", newcomers.alias("newcomers")
    )


# --- DuckDB reference SQL -------------------------------------------------------------

SHOPPING_VISITS_SQL = (
    "WITH "
    + CLEAN_CLICKS_CTE
    + ","
    + ORDERS_CTE
    + f""",
c AS (
  SELECT DISTINCT try_cast(user_id AS BIGINT) AS user_id, ts_ms, kafka_partition, kafka_offset
  FROM clicks WHERE regexp_full_match(user_id, '-?[0-9]+') AND try_cast(user_id AS BIGINT) IS NOT NULL AND ts_ms IS NOT NULL
),
o AS (
  SELECT DISTINCT user_id, ts_ms, price, kafka_partition, kafka_offset FROM orders
  WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL
),
s AS (SELECT *, coalesce(ts_ms - lag(ts_ms) OVER w >= {VISIT_GAP_MS}, true)::INT AS opens FROM c
      WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, kafka_partition, kafka_offset)),
n AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts_ms, kafka_partition, kafka_offset) AS visit FROM s),
v AS (SELECT user_id, min(ts_ms) AS visit_start_ms, max(ts_ms) AS visit_end_ms, count(*) AS clicks
      FROM n GROUP BY user_id, visit)
SELECT v.*, count(o.ts_ms) AS orders, coalesce(sum(o.price), 0) AS spend
FROM v LEFT JOIN o ON o.user_id = v.user_id AND o.ts_ms >= visit_start_ms AND o.ts_ms < visit_end_ms + {VISIT_GAP_MS}
GROUP BY ALL
"""
)

PAID_AFTER_FAILED_LOGINS_SQL = f"""
SELECT o.create_offset, o.user_id, o.create_ts_ms, o.pay_ts_ms, count(*) AS alerts, max(a.second_ts_ms) AS last_alert_ts_ms
FROM ({PAY_ORDER_STATUS_SQL}) o JOIN ({LOGIN_FAIL_ALERTS_SQL}) a
  ON a.user_id = o.user_id AND a.second_ts_ms <= o.create_ts_ms AND o.create_ts_ms - a.second_ts_ms < {ALERT_WITHIN_MS}
WHERE o.status = 'matched' GROUP BY ALL
"""

VISITOR_RETENTION_SQL = (
    "WITH "
    + CLEAN_CLICKS_CTE
    + """,
d AS (
  SELECT DISTINCT user_id, epoch_ms(ts_ms + 8 * 3600000)::DATE AS day FROM clicks
  WHERE user_id <> '' AND ts_ms BETWEEN -9000000000000000 AND 9000000000000000
    AND abs(ts_ms * 1000 - epoch_us(broker_ts)) <= 7 * 86400000000
),
f AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS first FROM d),
n AS (SELECT first, count(DISTINCT user_id) AS newcomers FROM f GROUP BY first)
SELECT strftime(f.first, '%Y-%m-%d') AS first_day, (day - f.first)::INT AS days_later, count(*) AS visitors, newcomers
FROM f JOIN n ON f.first = n.first GROUP BY ALL
"""
)
