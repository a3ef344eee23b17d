"""Jobs over ``key,epoch_ms`` text lines: parsing, per-window minimum with a watermark, late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.json import integer_text
from flowlens.functions.time import timestamp_from_ms
from flowlens.operators.sequence import prefix_agg
from flowlens.sources.tables import read_table

WINDOW_MS = 5_000
DELAY_MS = 5_000


def parse_ticks(lines: DataFrame, line: str = "line") -> DataFrame:
    """``key`` before the first comma, ``ms`` up to the next comma: optional minus and digits only.

    Adds ``key``, ``ms``, ``event_ts`` and ``valid``; invalid lines keep nulls.
    A number beyond the range of timestamps keeps its ``ms`` and has no ``event_ts``.
    """
    text = F.col(line)
    ms = integer_text(F.split_part(text, F.lit(","), F.lit(2)))
    valid = (F.instr(text, ",") > 0) & ms.isNotNull()
    return lines.select(
        "*",
        F.when(valid, F.substring_index(text, ",", 1)).alias("key"),
        F.when(valid, ms).alias("ms"),
        F.when(valid, timestamp_from_ms(ms)).alias("event_ts"),
        valid.alias("valid"),
    )


def parse_tick_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed key and event time per tick line, with a validity flag."""
    parsed = parse_ticks(read_table(spark, data_dir, "tick_lines"))
    return parsed.select("line_no", "key", "ms", "event_ts", "valid")


def tick_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that do not parse."""
    return parse_ticks(read_table(spark, data_dir, "tick_lines")).where(~F.col("valid")).select("line_no", "line")


def watermarked_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ticks with the watermark each one met on arrival and whether it was late.

    The watermark is the largest ``ms`` among earlier lines minus the 5 s delay; a row is
    late when its 5 s window already ended at that watermark.
    """
    valid = parse_tick_lines(spark, data_dir).where(F.col("valid"))
    marked = prefix_agg(valid, [], ["line_no"], {"_max": ("max", F.col("ms"))}, inclusive=False)
    window_start = F.try_subtract("ms", F.pmod(F.col("ms"), F.lit(WINDOW_MS)))
    return (
        marked.withColumn("watermark_ms", F.try_subtract("_max", F.lit(DELAY_MS)))
        .withColumn("_ws", window_start)
        .withColumn(
            "late", F.coalesce(F.try_add("_ws", F.lit(WINDOW_MS - 1)) <= F.col("watermark_ms"), F.lit(False))
        )
        .drop("_max")
    )


def tick_min_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and 5 s window, the earliest tick among rows that were not late.

    A window beyond the range of timestamps has no ``window_start``.
    """
    kept = watermarked_ticks(spark, data_dir).where(~F.col("late"))
    grouped = kept.groupBy("key", "_ws").agg(F.min(F.struct("ms", "line_no")).alias("_m"))
    return grouped.select(
        "key",
        timestamp_from_ms(F.col("_ws")).alias("window_start"),
        F.col("_m.ms").alias("min_ms"),
        F.col("_m.line_no").alias("min_line_no"),
    )


def late_tick_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tick rows dropped as late, with the watermark that dropped them."""
    late = watermarked_ticks(spark, data_dir).where(F.col("late"))
    return late.select("line_no", "key", "ms", "watermark_ms")


def late_row_count(spark: SparkSession, data_dir: str) -> int:
    """Number of rows dropped as late (the streaming query's ``numRowsDroppedByWatermark``)."""
    return late_tick_rows(spark, data_dir).count()


# --- DuckDB reference SQL -------------------------------------------------------------

PARSE_TICK_LINES_SQL = """
WITH p AS (
  SELECT line_no, line, strpos(line, ',') > 0 AS has_comma, split_part(line, ',', 2) AS ms_text FROM tick_lines
),
t AS (
  SELECT line_no, line, has_comma,
         CASE WHEN regexp_full_match(ms_text, '-?[0-9]+') THEN try_cast(ms_text AS BIGINT) END AS ms FROM p
)
SELECT line_no,
       CASE WHEN has_comma AND ms IS NOT NULL THEN split_part(line, ',', 1) END AS key,
       CASE WHEN has_comma AND ms IS NOT NULL THEN ms END AS ms,
       CASE WHEN has_comma AND ms IS NOT NULL THEN epoch_ms(ms) END AS event_ts,
       coalesce(has_comma AND ms IS NOT NULL, false) AS valid
FROM t
"""

_WATERMARKED = (
    "WITH parsed AS ("
    + PARSE_TICK_LINES_SQL
    + """),
v AS (
  SELECT *, max(ms) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm,
         ms - ((ms % 5000) + 5000) % 5000 AS ws
  FROM parsed WHERE valid
),
m AS (SELECT *, coalesce(ws + 4999 <= wm, false) AS late FROM v)
"""
)

TICK_MIN_PER_WINDOW_SQL = (
    _WATERMARKED
    + """
SELECT key, epoch_ms(ws) AS window_start, min(ms) AS min_ms, arg_min(line_no, (ms, line_no)) AS min_line_no
FROM m WHERE NOT late GROUP BY key, ws
"""
)

LATE_TICK_ROWS_SQL = _WATERMARKED + "SELECT line_no, key, ms, wm AS watermark_ms FROM m WHERE late"

TICK_LINE_REJECTS_SQL = """
SELECT line_no, line FROM tick_lines
WHERE NOT coalesce(strpos(line, ',') > 0 AND regexp_full_match(split_part(line, ',', 2), '-?[0-9]+')
                   AND try_cast(split_part(line, ',', 2) AS BIGINT) IS NOT NULL, false)
"""
