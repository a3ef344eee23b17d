"""The tick-window job as a stream: event time with a 5 s watermark, late rows dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.plans.ticks import parse_ticks

WATERMARK = "5 seconds"
WINDOW = "5 seconds"


def tick_minimum_stream(lines: DataFrame) -> DataFrame:
    """Per key and 5 s window, the earliest valid tick; append mode emits closed windows.

    Spark drops rows whose window is already behind the watermark (the watermark moves
    between micro-batches, one batch later than a per-row watermark would).
    """
    valid = parse_ticks(lines).where(F.col("valid"))
    grouped = valid.withWatermark("event_ts", WATERMARK).groupBy("key", F.window("event_ts", WINDOW).alias("w"))
    first = grouped.agg(F.min(F.struct("ms", "line_no")).alias("_m"))
    return first.select(
        "key",
        F.col("w.start").alias("window_start"),
        F.col("_m.ms").alias("min_ms"),
        F.col("_m.line_no").alias("min_line_no"),
    )
