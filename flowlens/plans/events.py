"""Pattern jobs over login, payment and card-transaction logs.

All three logs carry ``log_offset`` (arrival order) and ``ts_ms`` (event time).  Event
time tolerates 5 s of disorder: a row more than 5 s behind the largest event time seen
earlier in the log is late and ignored, as a bounded-disorder watermark would do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.time import local_day_from_ms
from flowlens.operators.patterns import burst_ends, drop_late, follow_status, lookup_position, strict_pairs
from flowlens.sources.tables import read_table

DISORDER_MS = 5_000
LOGIN_WITHIN_MS = 5_000
PAY_WITHIN_MS = 600_000
BURST_WITHIN_MS = 86_400_000
BURST_AT_LEAST = 5
ORDER = ["ts_ms", "log_offset"]

# Alert texts emitted by the monitoring jobs (kept exactly as the downstream alerting
# expects them): repeated login failure, and a burst of valid transactions.
LOGIN_ALERT = "出现连续登陆失败"
BURST_ALERT = "连续有效交易！"


def on_time(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return drop_late(read_table(spark, data_dir, table), "log_offset", "ts_ms", DISORDER_MS)


def login_fail_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two directly successive failed logins of one user less than 5 s apart."""
    logins = on_time(spark, data_dir, "login_events").where(F.col("user_id").isNotNull())
    fail = F.col("status") == "fail"
    pairs = strict_pairs(
        logins, ["user_id"], ORDER, fail, fail, "ts_ms", LOGIN_WITHIN_MS, ["ts_ms", "log_offset"]
    )
    return pairs.select(
        F.col("user_id").cast("string").alias("id"),
        F.lit(LOGIN_ALERT).alias("message"),
        "user_id",
        F.col("ts_ms").alias("first_ts_ms"),
        F.col("next_ts_ms").alias("second_ts_ms"),
        F.col("log_offset").alias("first_offset"),
        F.col("next_log_offset").alias("second_offset"),
    )


def follow_payments(pays: DataFrame) -> DataFrame:
    """The creations among these payment events, each with its status and the user's next event."""
    return follow_status(
        pays.where(F.col("user_id").isNotNull()),
        ["user_id"],
        ORDER,
        F.col("action") == "create",
        F.col("action") == "pay",
        "ts_ms",
        PAY_WITHIN_MS,
        ["ts_ms", "log_offset", "action"],
    )


def order_statuses(pays: DataFrame) -> DataFrame:
    """Each order creation among these events labelled matched, timeout or broken by the user's next event."""
    return follow_payments(pays).select(
        "user_id",
        F.col("ts_ms").alias("create_ts_ms"),
        F.col("log_offset").alias("create_offset"),
        "status",
        F.when(F.col("status") == "matched", F.col("next_ts_ms")).alias("pay_ts_ms"),
    )


def pay_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status of each order creation, late events ignored."""
    return order_statuses(on_time(spark, data_dir, "pay_events"))


def unpaid_order_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main output: the pay events that completed a match; side output: timed-out creations."""
    status = follow_payments(on_time(spark, data_dir, "pay_events")).where(F.col("status") != "broken")
    matched = F.col("status") == "matched"
    return status.select(
        F.when(matched, F.lit("matched")).otherwise(F.lit("timeout")).alias("output"),
        "user_id",
        F.when(matched, F.col("next_action")).otherwise(F.col("action")).alias("action"),
        F.when(matched, F.col("next_ts_ms")).otherwise(F.col("ts_ms")).alias("ts_ms"),
        F.when(matched, F.col("next_log_offset")).otherwise(F.col("log_offset")).alias("log_offset"),
    )


def daily_payment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day at UTC+8: creations, and how many were matched, timed out or broken."""
    status = pay_order_status(spark, data_dir)
    counts = {s: F.count(F.when(F.col("status") == s, 1)).alias(s) for s in ("matched", "timeout", "broken")}
    return status.groupBy(local_day_from_ms(F.col("create_ts_ms")).alias("day")).agg(
        F.count(F.lit(1)).alias("created"), *counts.values()
    )


def _valid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    txns = on_time(spark, data_dir, "txn_events").where(F.col("account").isNotNull())
    return txns.where(F.col("amount") > 0)


def txn_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ending transaction, how many runs of five or more valid transactions within 24 h end there."""
    ends, numbered = burst_ends(
        _valid_transactions(spark, data_dir), "account", "ts_ms", "log_offset", BURST_AT_LEAST, BURST_WITHIN_MS
    )
    ends = ends.where(F.col("last_j") >= F.col("first_j"))
    ends = lookup_position(ends, numbered, "account", "first_j", {"earliest_start_ts_ms": "ts_ms"})
    ends = lookup_position(ends, numbered, "account", "last_j", {"latest_start_ts_ms": "ts_ms"})
    return ends.select(
        "account",
        F.col("ts_ms").alias("end_ts_ms"),
        F.col("log_offset").alias("end_offset"),
        (F.col("last_j") - F.col("first_j") + 1).cast("long").alias("match_count"),
        "earliest_start_ts_ms",
        "latest_start_ts_ms",
        F.lit(BURST_ALERT).alias("message"),
    )


def txn_burst_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every individual burst match (j, i); output grows with the square of a burst's length."""
    valid = _valid_transactions(spark, data_dir)
    ends, numbered = burst_ends(valid, "account", "ts_ms", "log_offset", BURST_AT_LEAST, BURST_WITHIN_MS)
    pairs = ends.where(F.col("last_j") >= F.col("first_j")).withColumn(
        "_j", F.explode(F.sequence("first_j", "last_j"))
    )
    pairs = lookup_position(pairs, numbered, "account", "_j", {"start_ts_ms": "ts_ms", "start_offset": "log_offset"})
    return pairs.select(
        F.col("account").alias("id"),
        F.lit(BURST_ALERT).alias("message"),
        "start_ts_ms",
        F.col("ts_ms").alias("end_ts_ms"),
        "start_offset",
        F.col("log_offset").alias("end_offset"),
        (F.col("idx") - F.col("_j") + 1).cast("long").alias("events"),
    )


# --- DuckDB reference SQL -------------------------------------------------------------


def _on_time_cte(table: str) -> str:
    return f"""
lf AS (
  SELECT *, max(ts_ms) OVER (ORDER BY log_offset RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM {table}
),
kept AS (SELECT * FROM lf WHERE NOT coalesce(ts_ms < wm - {DISORDER_MS}, false))
"""


LOGIN_FAIL_ALERTS_SQL = (
    "WITH "
    + _on_time_cte("login_events")
    + f""",
s AS (
  SELECT *, lead(status) OVER w AS ns, lead(ts_ms) OVER w AS nt, lead(log_offset) OVER w AS noff
  FROM kept WHERE user_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, log_offset)
)
SELECT user_id::VARCHAR AS id, '{LOGIN_ALERT}' AS message, user_id, ts_ms AS first_ts_ms, nt AS second_ts_ms,
       log_offset AS first_offset, noff AS second_offset
FROM s WHERE status = 'fail' AND ns = 'fail' AND nt - ts_ms < {LOGIN_WITHIN_MS}
"""
)

PAY_STATUS_CTE = (
    _on_time_cte("pay_events")
    + f""",
s AS (
  SELECT *, lead(action) OVER w AS na, lead(ts_ms) OVER w AS nt, lead(log_offset) OVER w AS noff
  FROM kept WHERE user_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, log_offset)
),
st AS (
  SELECT *, CASE WHEN nt IS NOT NULL AND nt - ts_ms < {PAY_WITHIN_MS} AND na = 'pay' THEN 'matched'
                 WHEN nt IS NOT NULL AND nt - ts_ms < {PAY_WITHIN_MS} THEN 'broken'
                 ELSE 'timeout' END AS status
  FROM s WHERE action = 'create'
)
"""
)

PAY_ORDER_STATUS_SQL = (
    "WITH "
    + PAY_STATUS_CTE
    + """
SELECT user_id, ts_ms AS create_ts_ms, log_offset AS create_offset, status,
       CASE WHEN status = 'matched' THEN nt END AS pay_ts_ms
FROM st
"""
)

UNPAID_ORDER_TIMEOUTS_SQL = (
    "WITH "
    + PAY_STATUS_CTE
    + """
SELECT 'matched' AS output, user_id, na AS action, nt AS ts_ms, noff AS log_offset FROM st WHERE status = 'matched'
UNION ALL
SELECT 'timeout', user_id, action, ts_ms, log_offset FROM st WHERE status = 'timeout'
"""
)

DAILY_PAYMENT_OUTCOMES_SQL = (
    "WITH "
    + PAY_STATUS_CTE
    + """
SELECT strftime(epoch_ms(ts_ms + 8 * 3600000), '%Y-%m-%d') AS day, count(*) AS created,
       count(*) FILTER (WHERE status = 'matched') AS matched,
       count(*) FILTER (WHERE status = 'timeout') AS timeout,
       count(*) FILTER (WHERE status = 'broken') AS broken
FROM st GROUP BY 1
"""
)

BURST_CTE = (
    _on_time_cte("txn_events")
    + f""",
v AS (
  SELECT *, row_number() OVER (PARTITION BY account ORDER BY ts_ms, log_offset) AS idx
  FROM kept WHERE account IS NOT NULL AND amount > 0
),
m AS (
  SELECT i.account, i.ts_ms AS end_ts_ms, i.log_offset AS end_offset, i.idx AS end_idx,
         j.ts_ms AS start_ts_ms, j.log_offset AS start_offset, j.idx AS start_idx
  FROM v i JOIN v j ON i.account = j.account AND j.idx <= i.idx - {BURST_AT_LEAST - 1}
                   AND i.ts_ms - j.ts_ms < {BURST_WITHIN_MS}
)
"""
)

TXN_BURST_ALERTS_SQL = (
    "WITH "
    + BURST_CTE
    + f"""
SELECT account, end_ts_ms, end_offset, count(*) AS match_count, min(start_ts_ms) AS earliest_start_ts_ms,
       max_by(start_ts_ms, start_idx) AS latest_start_ts_ms, '{BURST_ALERT}' AS message
FROM m GROUP BY account, end_ts_ms, end_offset, end_idx
"""
)

TXN_BURST_MATCHES_SQL = (
    "WITH "
    + BURST_CTE
    + f"""
SELECT account AS id, '{BURST_ALERT}' AS message, start_ts_ms, end_ts_ms, start_offset, end_offset,
       end_idx - start_idx + 1 AS events
FROM m
"""
)
