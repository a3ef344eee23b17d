"""Jobs over the raw user-action topic: cleaning, de-duplication and daily traffic.

Each job is a function of ``(spark, data_dir)`` reading the ``action_log`` table.  The
``*_SQL`` constants state the same results in DuckDB SQL over the raw tables and are
used by the test suite as an independent reference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.json import integer_text
from flowlens.functions.time import local_day_from_ms, ms_bucket_start
from flowlens.operators.cleaning import Cleaned, clean_clicks
from flowlens.operators.distinct import (
    hll_merge_estimate,
    hll_sketches,
    page_views_visitors,
    visitor,
)
from flowlens.operators.sequence import with_neighbors
from flowlens.sources.tables import read_table, spread, stored_table
from flowlens.sources.topic import decode_records, dedupe_records, utf8

TICK_MS = 20_000
SALTS = 16


def cleaned_clicks(spark: SparkSession, data_dir: str, strict: bool = False) -> Cleaned:
    raw = spread(read_table(spark, data_dir, "action_log"))
    return clean_clicks(raw, strict=strict, extra=("broker_ts",))


def clean_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw click lines to click records (default rules); see ``clean_clicks``."""
    return cleaned_clicks(spark, data_dir).rows.drop("broker_ts")


def clean_click_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaner's reject output: passing lines that are not JSON objects."""
    return cleaned_clicks(spark, data_dir).rejects


def clean_click_log_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict cleaner: action exactly CLICK and a non-empty user."""
    return cleaned_clicks(spark, data_dir, strict=True).rows.drop("broker_ts")


def dedupe_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (topic, partition, offset); redelivered copies are dropped."""
    raw = read_table(spark, data_dir, "action_log")
    return dedupe_records(raw, ["topic", "kafka_partition", "kafka_offset"])


def kafka_record_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records as topic, partition, offset, key text and value text."""
    return decode_records(read_table(spark, data_dir, "action_log"))


def click_counts_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per producer key.

    The count is combined map-side before the shuffle, so the hot key (a tenth of all
    rows) reaches the final aggregation as one partial count per input partition.
    """
    decoded = decode_records(read_table(spark, data_dir, "action_log"))
    return (
        decoded.where(F.col("key_text").isNotNull())
        .groupBy("key_text")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def click_counts_per_key_salted(spark: SparkSession, data_dir: str, salts: int = SALTS) -> DataFrame:
    """Records per producer key for sinks that cannot add up partial counts: one final row for each key.

    A record's salt follows from its position, so a hot key is counted in ``salts`` places and a
    repeated run gives the same partial counts.  These are stored as a table of their own.
    """
    raw = read_table(spark, data_dir, "action_log").where(F.col("msg_key").isNotNull())
    salt = F.pmod(F.xxhash64("kafka_partition", "kafka_offset"), F.lit(salts)).cast("int").alias("salt")
    parts = raw.groupBy(utf8("msg_key").alias("key_text"), salt).agg(F.count(F.lit(1)).alias("records"))
    return stored_table(parts, "click_counts_per_key_salted").groupBy("key_text").agg(F.sum("records").alias("records"))


def _dated_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = cleaned_clicks(spark, data_dir).rows.where(F.col("ts_ms").isNotNull())
    return rows.withColumn("day", local_day_from_ms(F.col("ts_ms")))


def pv_uv_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily page views and exact unique visitors at UTC+8."""
    return page_views_visitors(_dated_clicks(spark, data_dir), ["day"], F.col("user_id"))


def pv_uv_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and exact visitors over the whole cleaned click log (one global window).

    Visitors are first de-duplicated per day, then across days: the per-day states are
    what a long-running job would keep and merge.
    """
    rows = _dated_clicks(spark, data_dir).withColumn("_v", visitor(F.col("user_id")))
    daily = rows.groupBy("day", "_v").agg(F.count(F.lit(1)).alias("_pv"))
    return daily.agg(
        F.sum("_pv").cast("long").alias("pv"), F.count_distinct("_v").alias("uv")
    )


def pv_uv_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and exact unique visitors per one-hour event-time window."""
    rows = cleaned_clicks(spark, data_dir).rows.where(F.col("ts_ms").isNotNull())
    start = ms_bucket_start(F.col("ts_ms"), 3_600_000)
    hourly = page_views_visitors(rows, [start.alias("_start")], F.col("user_id"))
    return hourly.select(
        F.timestamp_millis("_start").alias("window_start"),
        F.timestamp_millis(F.col("_start") + F.lit(3_600_000)).alias("window_end"),
        "pv",
        "uv",
    )


def pv_uv_daily_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily page views and exact visitors over 64-bit integer ids held in bitmaps.

    One pass: per (day, id bucket) a bitmap, the row count and the non-numeric count,
    then one merge per day.
    """
    rows = _dated_clicks(spark, data_dir).withColumn("_uid", integer_text(F.col("user_id")))
    rows = rows.withColumn(
        "_odd", (visitor(F.col("user_id")).isNotNull() & F.col("_uid").isNull()).cast("long")
    )
    maps = rows.groupBy("day", F.bitmap_bucket_number("_uid").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_uid")).alias("bitmap"),
        F.count(F.lit(1)).alias("pv"),
        F.sum("_odd").alias("non_numeric"),
    )
    return maps.groupBy("day").agg(
        F.sum("pv").cast("long").alias("pv"),
        F.sum(F.when(F.col("bucket").isNotNull(), F.bitmap_count("bitmap")).otherwise(0)).cast("long").alias("uv"),
        F.sum("non_numeric").cast("long").alias("non_numeric"),
    )


def daily_uv_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily exact page views and HyperLogLog unique visitors.

    Sketches are built per day and hour and merged per day, as a dashboard would
    merge stored hourly sketches.
    """
    rows = _dated_clicks(spark, data_dir).withColumn("_hour", ms_bucket_start(F.col("ts_ms"), 3_600_000))
    hourly = hll_sketches(rows, ["day", "_hour"], visitor(F.col("user_id")), [F.count(F.lit(1)).alias("pv")])
    return hll_merge_estimate(hourly, ["day"], "uv_est", [F.sum("pv").cast("long").alias("pv")]).select(
        "day", "pv", "uv_est"
    )


def pv_uv_early_firing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative daily PV/UV at each 20 s arrival tick in which the day received rows.

    One pass over the log: rows are first reduced to (day, tick, visitor) counts; each
    visitor's first tick of the day is found over those few rows, and per (day, tick)
    the job counts rows and first sightings before accumulating over the day's ticks.
    State is per day and tick, never the day's rows.
    """
    rows = _dated_clicks(spark, data_dir)
    arrival_ms = (F.unix_micros("broker_ts") - F.pmod(F.unix_micros("broker_ts"), F.lit(1000))) / 1000
    rows = rows.withColumn("_tick", ms_bucket_start(arrival_ms.cast("long"), TICK_MS) + TICK_MS)
    seen = rows.groupBy("day", "_tick", visitor(F.col("user_id")).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    first = F.min("_tick").over(Window.partitionBy("day", "_v"))
    seen = seen.withColumn("_new", F.when(F.col("_v").isNotNull() & (F.col("_tick") == first), 1).otherwise(0))
    ticks = seen.groupBy("day", "_tick").agg(F.sum("_n").alias("_pv"), F.sum("_new").alias("_new"))
    w = Window.partitionBy("day").orderBy("_tick").rowsBetween(Window.unboundedPreceding, 0)
    return ticks.select(
        "day",
        F.timestamp_millis("_tick").alias("tick_end"),
        F.sum("_pv").over(w).cast("long").alias("pv"),
        F.sum("_new").over(w).cast("long").alias("uv"),
    )


def consecutive_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of directly adjacent records of one user whose actions are both CLICK."""
    rows = cleaned_clicks(spark, data_dir).rows.where(
        F.col("user_id").isNotNull() & F.col("ts_ms").isNotNull()
    )
    order = ["ts_ms", "kafka_partition", "kafka_offset"]
    # The narrow parsed rows are kept so the hot-key statistics pass does not re-parse JSON.
    narrow = stored_table(rows.select("user_id", "action", *order), "consecutive_clicks")
    paired = with_neighbors(
        narrow,
        ["user_id"],
        order,
        {
            "_next_action": ("action", 1),
            "_next_ts": ("ts_ms", 1),
            "_next_partition": ("kafka_partition", 1),
            "_next_offset": ("kafka_offset", 1),
        },
    )
    return paired.where((F.col("action") == "CLICK") & (F.col("_next_action") == "CLICK")).select(
        "user_id",
        F.col("ts_ms").alias("first_ts_ms"),
        F.col("_next_ts").alias("second_ts_ms"),
        F.col("_next_partition").alias("second_partition"),
        F.col("_next_offset").alias("second_offset"),
    )


# --- DuckDB reference SQL -------------------------------------------------------------

CLEAN_CLICKS_CTE = """
clicks_pre AS (
  SELECT * FROM action_log
  WHERE payload IS NOT NULL AND contains(payload, 'CLICK')
    AND starts_with(payload, '{') AND ends_with(payload, '}')
),
clicks_obj AS (
  SELECT *,
         json_extract_string(payload, '$.user_id') AS user_id,
         json_extract_string(payload, '$.action') AS action,
         json_extract_string(payload, '$.timestamp') AS ts_text
  FROM clicks_pre
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
),
clicks AS (
  SELECT kafka_partition, kafka_offset, user_id, action,
         CASE WHEN regexp_full_match(ts_text, '-?[0-9]+') THEN try_cast(ts_text AS BIGINT) END AS ts_ms,
         broker_ts
  FROM clicks_obj
  WHERE coalesce(user_id, '') <> '' OR coalesce(action, '') <> ''
)
"""

CLEAN_CLICK_LOG_SQL = (
    "WITH "
    + CLEAN_CLICKS_CTE
    + """
SELECT kafka_partition, kafka_offset, user_id, action, ts_ms,
       '{' || concat_ws(',',
           CASE WHEN action IS NOT NULL THEN '"action":' || to_json(action) END,
           CASE WHEN ts_ms IS NOT NULL THEN '"timestamp":' || ts_ms::VARCHAR END,
           CASE WHEN user_id IS NOT NULL THEN '"user_id":' || to_json(user_id) END) || '}' AS clean_json
FROM clicks
"""
)

CLEAN_CLICK_LOG_STRICT_SQL = (
    "SELECT * FROM ("
    + CLEAN_CLICK_LOG_SQL
    + ") WHERE action = 'CLICK' AND coalesce(user_id, '') <> ''"
)

DEDUPE_REDELIVERED_SQL = """
SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_key, payload, broker_ts FROM action_log
"""

KAFKA_RECORD_DECODE_SQL = """
SELECT topic, kafka_partition, kafka_offset, decode(msg_key) AS key_text, payload AS value_text
FROM action_log
"""

CLICK_COUNTS_PER_KEY_SQL = """
SELECT decode(msg_key) AS key_text, count(*) AS records FROM action_log
WHERE msg_key IS NOT NULL GROUP BY 1
"""

CLICK_COUNTS_PER_KEY_SALTED_SQL = CLICK_COUNTS_PER_KEY_SQL

PV_UV_DAILY_SQL = (
    "WITH "
    + CLEAN_CLICKS_CTE
    + """
SELECT strftime(epoch_ms(ts_ms + 8 * 3600000), '%Y-%m-%d') AS day,
       count(*) AS pv,
       count(DISTINCT CASE WHEN user_id <> '' THEN user_id END) AS uv
FROM clicks WHERE ts_ms IS NOT NULL GROUP BY 1
"""
)

PV_UV_TOTAL_SQL = (
    "WITH "
    + CLEAN_CLICKS_CTE
    + """
SELECT count(*) AS pv, count(DISTINCT CASE WHEN user_id <> '' THEN user_id END) AS uv
FROM clicks WHERE ts_ms IS NOT NULL
"""
)

PV_UV_HOURLY_SQL = (
    "WITH "
    + CLEAN_CLICKS_CTE
    + """
SELECT epoch_ms(ts_ms - (ts_ms % 3600000 + 3600000) % 3600000) AS window_start,
       epoch_ms(ts_ms - (ts_ms % 3600000 + 3600000) % 3600000 + 3600000) AS window_end,
       count(*) AS pv,
       count(DISTINCT CASE WHEN user_id <> '' THEN user_id END) AS uv
FROM clicks WHERE ts_ms IS NOT NULL GROUP BY 1, 2
"""
)

PV_UV_DAILY_NUMERIC_SQL = (
    "WITH "
    + CLEAN_CLICKS_CTE
    + """,
typed AS (
  SELECT strftime(epoch_ms(ts_ms + 8 * 3600000), '%Y-%m-%d') AS day, user_id,
         CASE WHEN regexp_full_match(user_id, '-?[0-9]+') THEN try_cast(user_id AS BIGINT) END AS uid
  FROM clicks WHERE ts_ms IS NOT NULL
)
SELECT day, count(*) AS pv, count(DISTINCT uid) AS uv,
       count(*) FILTER (WHERE coalesce(user_id, '') <> '' AND uid IS NULL) AS non_numeric
FROM typed GROUP BY day
"""
)

PV_UV_EARLY_FIRING_SQL = (
    "WITH "
    + CLEAN_CLICKS_CTE
    + """,
dated AS (
  SELECT strftime(epoch_ms(ts_ms + 8 * 3600000), '%Y-%m-%d') AS day, user_id,
         (epoch_ms(broker_ts) // 20000) * 20000 + 20000 AS tick
  FROM clicks WHERE ts_ms IS NOT NULL
),
ticks AS (SELECT DISTINCT day, tick FROM dated)
SELECT t.day, epoch_ms(t.tick) AS tick_end,
       (SELECT count(*) FROM dated d WHERE d.day = t.day AND d.tick <= t.tick) AS pv,
       (SELECT count(DISTINCT CASE WHEN user_id <> '' THEN user_id END) FROM dated d
         WHERE d.day = t.day AND d.tick <= t.tick) AS uv
FROM ticks t
"""
)

CONSECUTIVE_CLICKS_SQL = (
    "WITH "
    + CLEAN_CLICKS_CTE
    + """,
ordered AS (
  SELECT user_id, action, ts_ms, kafka_partition, kafka_offset,
         lead(action) OVER w AS next_action, lead(ts_ms) OVER w AS next_ts,
         lead(kafka_partition) OVER w AS next_partition, lead(kafka_offset) OVER w AS next_offset
  FROM clicks WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, kafka_partition, kafka_offset)
)
SELECT user_id, ts_ms AS first_ts_ms, next_ts AS second_ts_ms,
       next_partition AS second_partition, next_offset AS second_offset
FROM ordered WHERE action = 'CLICK' AND next_action = 'CLICK'
"""
)

CLEAN_CLICK_LOG_REJECTS_SQL = """
SELECT kafka_partition, kafka_offset, payload FROM action_log
WHERE payload IS NOT NULL AND contains(payload, 'CLICK') AND starts_with(payload, '{') AND ends_with(payload, '}')
  AND NOT CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
"""
