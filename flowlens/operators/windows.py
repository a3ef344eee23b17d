"""Time windows: panes for sliding windows, and per-window top-N.

A sliding window of ``size`` every ``slide`` puts each row in ``size / slide`` windows.
Rows are first reduced to one row per group and *pane* (a slide-long interval); only
the pane results fan out to the windows, so the fan-out multiplies pane rows, not input
rows.  Any aggregate that merges (sum, count, min/max of a struct, top-N) fits this.
``window_runs`` aggregates the panes before the fan-out, so the windows need no shuffle or sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.time import MOST_MS

# Window starts for which a key's panes are aggregated together; keys that are always busy have no larger groups.
BLOCK_STARTS = 1000


def pane_start_us(ts: Column, slide_us: int) -> Column:
    """Epoch-aligned pane (micros) holding a timestamp."""
    us = F.unix_micros(ts)
    return us - F.pmod(us, F.lit(slide_us))


def ms_pane_start_us(ms: Column, slide_us: int) -> Column:
    """The pane holding epoch milliseconds; null for times that no timestamp can hold."""
    us = F.when(ms.between(-MOST_MS, MOST_MS), ms.cast("long") * 1000)
    return us - F.pmod(us, F.lit(slide_us))


def expand_panes(df: DataFrame, pane_us: str, size_us: int, slide_us: int, first_us: str | None = None) -> DataFrame:
    """Give each pane row one row per sliding window containing it, or per window from ``first_us`` on.

    Adds ``window_start`` and ``window_end`` (timestamps, end exclusive).
    """
    if size_us % slide_us:
        raise ValueError("window size must be a multiple of the slide")
    first = F.col(first_us) if first_us else F.col(pane_us) - F.lit(size_us - slide_us)
    starts = F.sequence(first, F.col(pane_us), F.lit(slide_us).cast("long"))
    return (
        df.withColumn("_ws", F.explode(starts))
        .withColumn("window_start", F.timestamp_micros("_ws"))
        .withColumn("window_end", F.timestamp_micros(F.col("_ws") + F.lit(size_us)))
        .drop("_ws")
    )


def window_runs(
    panes: DataFrame, keys: list[str], pane_us: str, size_us: int, slide_us: int, totals: dict[str, Column]
) -> DataFrame:
    """Aggregate each key's panes over sliding windows, with one row for a run of windows that hold the same panes.

    What a window holds changes only where a pane enters or leaves, so ``totals`` are taken there, over
    the panes in order.  The run's windows start from ``first_us`` to ``last_us``; give both to ``expand_panes``.
    """
    pane, at, block, block_us = F.col(pane_us), F.col("_at"), F.col("_block"), BLOCK_STARTS * slide_us
    enters = pane - F.lit(size_us - slide_us)
    # A pane whose windows start in two blocks is part of both.
    blocks = F.sequence(enters - F.pmod(enters, F.lit(block_us)), pane, F.lit(block_us).cast("long"))
    dealt = panes.withColumn("_block", F.explode(blocks)).repartition(*keys, "_block")
    changes = dealt.withColumn("_at", F.explode(F.array(enters, pane + F.lit(slide_us)))).select(
        *keys, "_block", "_at", *[F.when(at == enters, F.col(c)).alias(c) for c in panes.columns if c not in keys]
    )
    order = Window.partitionBy(*keys, "_block").orderBy("_at")
    held = order.rangeBetween(slide_us - size_us, 0)
    return (
        changes.select(
            *keys,
            F.greatest(at, block).alias("first_us"),
            (F.least(F.lead("_at").over(order), block + F.lit(block_us)) - F.lit(slide_us)).alias("last_us"),
            F.count(pane_us).over(held).alias("_panes"),
            *[total.over(held).alias(name) for name, total in totals.items()],
        )
        .where((F.col("_panes") > 0) & (F.col("first_us") <= F.col("last_us")))
        .drop("_panes")
    )


def top_n(df: DataFrame, partition: list[str], order: list[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of each partition in ``order``, numbered 1..n.

    Filtering directly on ``row_number`` lets Spark insert a partial per-partition limit
    before the shuffle (``WindowGroupLimit``), so at most ``n`` rows per group and input
    partition cross the network.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def money(price: Column) -> Column:
    """A price in cents precision, rounded half-up; null for one of 16 digits or more before the point."""
    return price.try_cast("decimal(18,2)")
