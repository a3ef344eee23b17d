"""First-time buyers of each item, remembered from day to day in a saved probabilistic filter."""

from __future__ import annotations

import datetime as dt
from dataclasses import asdict, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.config import run_dir
from flowlens.functions.time import local_day_from_ts
from flowlens.operators.bloom import FILTER, Layer, add_values, mark_known, new_layer
from flowlens.plans.orders import ORDERS_CTE, typed_orders
from flowlens.sources.tables import read_table, spread

CAPACITY, FALSE_POSITIVES = 1_000_000, 0.03
LAYER = "start bigint, bits bigint, hashes bigint, capacity bigint, used bigint"


def finished_days(spark: SparkSession, state_dir: str) -> list[str]:
    """Days whose filter has been saved, in order."""
    try:
        return sorted(str(r["day"]) for r in spark.read.parquet(f"{state_dir}/layers").select("day").distinct().collect())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def day_of_orders(spark: SparkSession, data_dir: str, day: str) -> DataFrame:
    """Typed orders that arrived on one day at UTC+8; only that day is read."""
    begin = dt.datetime.fromisoformat(f"{day}T00:00:00+08:00")
    raw = read_table(spark, data_dir, "order_feed")
    return typed_orders(spread(raw.where((F.col("broker_ts") >= begin) & (F.col("broker_ts") < begin + dt.timedelta(days=1)))))


def count_buyers_of_day(
    orders: DataFrame, state_dir: str, day: str, before: str | None, capacity: int = CAPACITY, false_positives: float = FALSE_POSITIVES
) -> None:
    """Count one day's buyers and new buyers of each item, and save the filter as it is after that day.

    Reads the day's orders and the filter saved after day ``before`` (None: an empty one).  Saving
    the layers comes last and marks the day as done; a day that runs again writes the same rows.
    """
    spark = orders.sparkSession
    layers, saved = [], spark.createDataFrame([], FILTER)
    if before:
        rows = spark.read.schema(LAYER).parquet(f"{state_dir}/layers/day={before}").orderBy("start").collect()
        layers = [Layer(**r.asDict()) for r in rows]
        saved = spark.read.schema(FILTER).parquet(f"{state_dir}/filter/day={before}")
    pairs = orders.where("user_id IS NOT NULL AND item_id IS NOT NULL").select("item_id", "user_id").distinct()
    mark_known(pairs, ["item_id", "user_id"], saved, layers).write.mode("overwrite").parquet(f"{state_dir}/pairs/day={day}")
    marked = spark.read.schema("item_id bigint, user_id bigint, known boolean").parquet(f"{state_dir}/pairs/day={day}")
    new = marked.where("NOT known")
    count = new.count()
    if not layers or layers[-1].used + count > layers[-1].capacity:
        layers.append(new_layer(layers, count, capacity, false_positives))
    add_values(saved, new, ["item_id", "user_id"], layers[-1]).write.mode("overwrite").parquet(f"{state_dir}/filter/day={day}")
    layers[-1] = replace(layers[-1], used=layers[-1].used + count)
    rows = F.array(*[F.struct(*[F.lit(v).cast("bigint").alias(k) for k, v in asdict(layer).items()]) for layer in layers])
    spark.range(1).coalesce(1).select(F.inline(rows)).write.mode("overwrite").parquet(f"{state_dir}/layers/day={day}")


def continue_first_time_buyers(spark: SparkSession, data_dir: str, state_dir: str, last_day: str | None = None) -> DataFrame:
    """Count the days that are not done yet, up to ``last_day``, and return the rows of all days so far."""
    done = finished_days(spark, state_dir)
    day = local_day_from_ts(F.col("broker_ts")).alias("day")
    arrived = read_table(spark, data_dir, "order_feed").select(day).distinct()
    days = sorted(r["day"] for r in arrived.collect() if r["day"] > max(done, default="") and r["day"] <= (last_day or r["day"]))
    for before, today in zip([max(done, default=None), *days], days, strict=False):
        count_buyers_of_day(day_of_orders(spark, data_dir, today), state_dir, today, before)
    if not done and not days:
        return spark.createDataFrame([], "day string, item_id bigint, buyers bigint, new_buyers bigint")
    pairs = spark.read.parquet(f"{state_dir}/pairs").withColumn("day", F.col("day").cast("string"))
    return pairs.groupBy("day", "item_id").agg(
        F.count(F.lit(1)).alias("buyers"), F.count(F.when(~F.col("known"), 1)).alias("new_buyers")
    )


def first_time_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers and first-time buyers of each item on each arrival day."""
    return continue_first_time_buyers(spark, data_dir, run_dir(spark, "first_time_buyers"))


# --- DuckDB reference SQL -------------------------------------------------------------

# The exact number of first-time buyers, which the filter may fall short of.
EXACT_FIRST_TIME_BUYERS_SQL = (
    "WITH "
    + ORDERS_CTE
    + """,
b AS (
  SELECT DISTINCT strftime(broker_ts + INTERVAL 8 HOURS, '%Y-%m-%d') AS day, item_id, user_id
  FROM orders WHERE user_id IS NOT NULL AND item_id IS NOT NULL
),
f AS (SELECT *, day = min(day) OVER (PARTITION BY item_id, user_id) AS first FROM b)
SELECT day, item_id, count(*) AS buyers, count(*) FILTER (WHERE first) AS new_buyers FROM f GROUP BY 1, 2
"""
)
