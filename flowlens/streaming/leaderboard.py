"""The live top-spenders job: sliding 10-minute spend per user, ranked per window.

Orders are summed per user and 20 s pane of arrival time at the broker.  A window closes once an
order arrives 3 s or more after its end; its spend then comes from its panes, is ranked, and replaces
the board in a key-value hash (field = rank).  A later order still counts in the windows that are open.

The panes of open windows are kept beside the checkpoint, one row for each user and pane a batch
brings, not one for each of the 30 windows that a pane is part of.  Offsets and panes are stored at
every trigger (every 20 s live), so a restarted query resumes from its last committed batch, well
within a 60 s checkpoint period.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from flowlens.operators.windows import pane_start_us, top_n
from flowlens.plans.orders import SLIDE_US, WINDOW_US, spend_per_pane
from flowlens.sinks.kv import replace_kv_hash_in_turn

SLIDE = "20 seconds"
DISORDER_US = 3 * 1_000_000
TOP = 10
# Pane rows for one task, each in 30 windows, and parts that the users of ten minutes are dealt into.
TASK_PANES, USER_PARTS = 50_000, 8
# Spend is summed as two whole numbers: cents, and billions of cents.
BILLION = 1_000_000_000


def rank_boards(spend: DataFrame, n: int = TOP) -> DataFrame:
    """Top ``n`` users per window by spend, then user id."""
    ranked = top_n(spend, ["window_start"], [F.col("spend").desc(), F.col("user_id").asc()], n)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int"), "user_id", "spend")


def to_board(client_factory: Callable[[], object], name: str = "TOPN:", n: int = TOP) -> Callable[[DataFrame, int], None]:
    """Replace the board in hash ``name`` by that of each closed window in turn: fields 1..n, value ``user_id:spend``.

    A shorter board leaves no rank of the one before, and a replay ends with the same board.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        value = F.concat_ws(":", F.col("user_id").cast("string"), F.col("spend").cast("string"))
        rank = F.col("rank").cast("string")
        replace_kv_hash_in_turn(rank_boards(batch, n), name, F.col("window_start"), rank, value, client_factory)

    return write


def window_spend(panes: DataFrame, rows: int, after: int | None, until: int) -> DataFrame:
    """Spend per user of the sliding windows that end after ``after`` and by ``until`` (micros).

    ``panes`` has one or more rows for each user and pane, about ``rows`` in all.  They are dealt out by
    ten minutes of window starts and by user; windows are made and summed where the panes then are.
    """
    pane, block = F.col("pane"), F.col("_block")
    first = pane - (WINDOW_US - SLIDE_US)
    blocks = F.sequence(pane_start_us(F.timestamp_micros(first), WINDOW_US), pane_start_us(F.timestamp_micros(pane), WINDOW_US), F.lit(WINDOW_US))
    cents = (F.col("spend") * 100).cast("decimal(38,0)")
    dealt = panes.select(
        "user_id",
        "pane",
        ((cents - cents % BILLION) / BILLION).cast("long").alias("_billions"),
        (cents % BILLION).cast("long").alias("_cents"),
        F.explode(blocks).alias("_block"),
    ).withColumn("_part", F.xxhash64("_block", F.pmod(F.xxhash64("user_id"), F.lit(USER_PARTS))))
    starts = F.sequence(F.greatest(first, block), F.least(pane, block + (WINDOW_US - SLIDE_US)), F.lit(SLIDE_US))
    windows = dealt.repartition(rows // TASK_PANES + 1, "_part").withColumn("_start", F.explode(starts))
    end = F.col("_start") + WINDOW_US
    closed = windows.where((end <= until) & (end > after if after is not None else F.lit(True)))
    sums = closed.groupBy("_part", "_start", "user_id").agg(F.sum("_billions").alias("_billions"), F.sum("_cents").alias("_cents"))
    total = F.when(F.abs("_billions") < 4 * BILLION, F.col("_billions") * BILLION + F.col("_cents"))
    return sums.select(
        F.timestamp_micros("_start").alias("window_start"),
        F.timestamp_micros(end).alias("window_end"),
        "user_id",
        (total.try_cast("decimal(18,0)") * F.lit(Decimal("0.01"))).cast("decimal(18,2)").alias("spend"),
    )


def _closed_until(panes: DataFrame) -> tuple[int | None, int]:
    """Windows that end by this time (micros) are closed (None before the first order); and the number of rows."""
    latest, rows = panes.agg(F.max("latest"), F.count(F.lit(1))).first()
    return None if latest is None else latest - DISORDER_US, rows


def closed_windows(write: Callable[[DataFrame, int], None], folder: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that gives ``write`` the spend per user of the windows each batch of orders closes.

    Two tables in ``folder`` take turns: a batch reads the panes that the batch before it left and
    writes its own, so a batch that is replayed finds the same panes again.
    """

    def write_closed(orders: DataFrame, batch_id: int) -> None:
        panes = spend_per_pane(orders, more=[F.max(F.unix_micros("broker_ts")).alias("latest")])
        reader, before = orders.sparkSession.read.schema(panes.schema), None
        if batch_id:
            kept = reader.parquet(f"{folder}/{(batch_id - 1) % 2}")
            before, _ = _closed_until(kept)
            if before is not None:
                panes = panes.unionByName(kept.where(F.col("pane") + WINDOW_US > before))
        panes.write.mode("overwrite").parquet(f"{folder}/{batch_id % 2}")
        panes = reader.parquet(f"{folder}/{batch_id % 2}")
        now, rows = _closed_until(panes)
        if now is not None and now != before:
            write(window_spend(panes, rows, before, now), batch_id)

    return write_closed


def start_top_spenders(orders: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str) -> DataStreamWriter:
    """The job's stream writer; use ``trigger(processingTime=SLIDE)`` for the live board."""
    return orders.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        closed_windows(write, f"{checkpoint}/panes")
    )
