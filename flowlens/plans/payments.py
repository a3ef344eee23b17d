"""Nightly correction of the payment watch.

The live watch ignores events that arrive late, so some of the statuses it stores are wrong.
At night the whole log is there: the late events are set aside in a table of their own, every
order is judged again with them, and the statuses that change are replaced all together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.patterns import mark_late
from flowlens.plans.events import DISORDER_MS, PAY_WITHIN_MS, order_statuses
from flowlens.sinks.sql import upsert_rows
from flowlens.sources.tables import read_table, stored_table

STATUS_TABLE, LATE_TABLE = "payment_status", "late_payments"
STATUS_COLUMNS = ["create_offset", "user_id", "create_ts_ms", "status", "pay_ts_ms"]
LATE_COLUMNS = ["log_offset", "user_id", "action", "ts_ms"]
# Both tables need their first column as primary key.
CREATE_TABLES = (
    f"CREATE TABLE {STATUS_TABLE} (create_offset BIGINT PRIMARY KEY, user_id BIGINT, create_ts_ms BIGINT, "
    "status VARCHAR(10), pay_ts_ms BIGINT)",
    f"CREATE TABLE {LATE_TABLE} (log_offset BIGINT PRIMARY KEY, user_id BIGINT, action TEXT, ts_ms BIGINT)",
)


def marked_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment log with every log offset once, and whether each event came too late for the live watch."""
    pays = read_table(spark, data_dir, "pay_events").select(*LATE_COLUMNS).dropDuplicates(["log_offset"])
    return stored_table(mark_late(pays, "log_offset", "ts_ms", DISORDER_MS), "marked_payments")


def changed_statuses(marked: DataFrame) -> DataFrame:
    """Creations that the live watch judged differently, or not at all, with their final status."""
    live = order_statuses(marked.where("NOT late")).select(
        "create_offset", F.col("status").alias("live_status"), F.col("pay_ts_ms").alias("live_pay_ts_ms")
    )
    both = order_statuses(marked).join(live, "create_offset", "left")
    same = F.col("status").eqNullSafe(F.col("live_status")) & F.col("pay_ts_ms").eqNullSafe(F.col("live_pay_ts_ms"))
    return both.where(~same).select(
        "create_offset", "user_id", "create_ts_ms", "live_status", F.col("status").alias("final_status"), "pay_ts_ms"
    )


def store_live_statuses(marked: DataFrame, connect: Callable[[], object], placeholder: str = "?") -> None:
    """Put the statuses of the live watch into the status table."""
    upsert_rows(order_statuses(marked.where("NOT late")), STATUS_TABLE, STATUS_COLUMNS, connect, placeholder)


def correct_statuses(marked: DataFrame, connect: Callable[[], object], placeholder: str = "?") -> DataFrame:
    """Store the late events and replace all wrong statuses in one statement; returns the corrections.

    Corrections depend on the log alone, not on what is stored, so a repeated run leaves the same tables.
    """
    upsert_rows(marked.where("late"), LATE_TABLE, LATE_COLUMNS, connect, placeholder)
    changed = stored_table(changed_statuses(marked), "payment_corrections")
    upsert_rows(changed.withColumnRenamed("final_status", "status"), STATUS_TABLE, STATUS_COLUMNS, connect, placeholder)
    return changed


# --- DuckDB reference SQL -------------------------------------------------------------


def _statuses(rows: str) -> str:
    return f"""
  SELECT log_offset AS create_offset, user_id, ts_ms AS create_ts_ms,
         CASE WHEN nt IS NULL OR nt - ts_ms >= {PAY_WITHIN_MS} THEN 'timeout'
              WHEN na = 'pay' THEN 'matched' ELSE 'broken' END AS status,
         CASE WHEN nt - ts_ms < {PAY_WITHIN_MS} AND na = 'pay' THEN nt END AS pay_ts_ms
  FROM (SELECT *, lead(action) OVER w AS na, lead(ts_ms) OVER w AS nt FROM {rows} AND user_id IS NOT NULL
        WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, log_offset))
  WHERE action = 'create'"""


PAYMENT_CORRECTIONS_SQL = f"""
WITH once AS (SELECT DISTINCT ON (log_offset) * FROM pay_events),
seen AS (
  SELECT *, max(ts_ms) OVER (ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM once
),
live AS ({_statuses(f"seen WHERE coalesce(ts_ms >= newest - {DISORDER_MS}, true)")}),
final AS ({_statuses("seen WHERE true")})
SELECT create_offset, f.user_id, f.create_ts_ms, l.status AS live_status, f.status AS final_status, f.pay_ts_ms
FROM final f LEFT JOIN live l USING (create_offset)
WHERE l.status IS DISTINCT FROM f.status OR l.pay_ts_ms IS DISTINCT FROM f.pay_ts_ms
"""
