"""Event-sequence patterns per key, as ordered scans instead of per-key automata.

Conditions are ordinary boolean columns evaluated on each row first.  Rules:

* ``next`` is strict: the pattern's second event is the key's very next event, so any
  other event in between breaks the match (never filter before pairing);
* matches overlap: three qualifying events in a row give two pairs;
* ``within`` is exclusive: ``second - first < within``;
* late rows (behind the bounded out-of-order watermark) are dropped first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.operators.sequence import prefix_agg, row_index, with_neighbors
from flowlens.sources.tables import stored_table


def mark_late(df: DataFrame, arrival: str, ts: str, bound_ms: int) -> DataFrame:
    """Add ``late``: whether a row lies more than ``bound_ms`` behind the largest event time of earlier arrivals.

    The watermark at a row is the maximum ``ts`` over rows that arrived before it (a
    smaller ``arrival``); the scan over arrival order is split into balanced runs.
    """
    marked = prefix_agg(df, [], [arrival], {"_wm": ("max", F.col(ts))}, inclusive=False)
    late = F.col("_wm").isNotNull() & (F.col(ts) < F.col("_wm") - F.lit(bound_ms))
    return marked.withColumn("late", late).drop("_wm")


def drop_late(df: DataFrame, arrival: str, ts: str, bound_ms: int) -> DataFrame:
    """Drop the rows that ``mark_late`` marks."""
    return mark_late(df, arrival, ts, bound_ms).where(~F.col("late")).drop("late")


def with_next(df: DataFrame, keys: list[str], order: list[str], cols: list[str], prefix: str = "next_") -> DataFrame:
    """Add the key's next event's columns as ``next_<col>``."""
    return with_neighbors(df, keys, order, {f"{prefix}{c}": (c, 1) for c in cols})


def strict_pairs(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    first: Column,
    second: Column,
    ts: str,
    within_ms: int | None,
    carry: list[str],
) -> DataFrame:
    """Pairs of directly successive events of a key: ``first`` then ``second`` within the limit.

    Returns the key, the first event's ``carry`` columns and ``next_<col>`` of the second.
    """
    flagged = df.withColumn("_p1", F.coalesce(first, F.lit(False))).withColumn(
        "_p2", F.coalesce(second, F.lit(False))
    )
    paired = with_next(flagged, keys, order, sorted(set(carry + [ts, "_p2"])))
    match = F.col("_p1") & F.col("next__p2")
    if within_ms is not None:
        match = match & (F.col(f"next_{ts}") - F.col(ts) < F.lit(within_ms))
    return paired.where(match)


def follow_status(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    start: Column,
    follow: Column,
    ts: str,
    within_ms: int,
    carry: list[str],
) -> DataFrame:
    """For each ``start`` event, whether the key's next event completes it in time.

    ``status`` is ``matched`` when the next event satisfies ``follow`` less than
    ``within_ms`` later, ``broken`` when some other event comes first inside the limit,
    and ``timeout`` when nothing comes inside the limit (including the end of input).
    """
    flagged = df.withColumn("_ok", F.coalesce(follow, F.lit(False)))
    paired = with_next(flagged, keys, order, sorted(set(carry + [ts, "_ok"])))
    starts = paired.where(F.coalesce(start, F.lit(False)))
    in_time = F.col(f"next_{ts}").isNotNull() & (F.col(f"next_{ts}") - F.col(ts) < F.lit(within_ms))
    status = (
        F.when(in_time & F.col("next__ok"), F.lit("matched"))
        .when(in_time, F.lit("broken"))
        .otherwise(F.lit("timeout"))
    )
    return starts.withColumn("status", status)


def burst_ends(
    events: DataFrame, key: str, ts: str, tiebreak: str, at_least: int, within_ms: int
) -> tuple[DataFrame, DataFrame]:
    """Per kept event ``i``, the starts ``j`` of runs of ``at_least`` or more events within the limit.

    Events are the already-filtered matching events (non-matching ones are skipped and
    break nothing).  Adds ``idx`` (position in the key's order), ``first_j`` (the earliest
    position inside the limit) and ``last_j = idx - at_least + 1``; ``i`` ends a match
    with every ``j`` in ``[first_j, last_j]``.

    ``first_j`` comes from probes: each event also enters the scan at time
    ``ts - within_ms``, ordered after events at that time, and counts the events at or
    before it.  Everything is a balanced scan or a join on unique ``(key, position)``.
    Returns the ends and the numbered events (for looking up events by position).
    """
    # Numbered events feed the probe scan and every position lookup: keep them.
    numbered = stored_table(row_index(events, [key], [ts, tiebreak], "idx"), "numbered_events")
    marks = numbered.select(
        key, F.col(ts).alias("_t"), F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("_probe")
    )
    probes = numbered.select(
        key, (F.col(ts) - F.lit(within_ms)).alias("_t"), F.lit(1).alias("_kind"), F.col("idx").alias("_probe")
    )
    scanned = prefix_agg(
        marks.unionByName(probes), [key], ["_t", "_kind", "_probe"], {"_before": ("sum", 1 - F.col("_kind"))}
    )
    before = scanned.where(F.col("_kind") == 1).select(
        key, F.col("_probe").alias("idx"), F.coalesce(F.col("_before"), F.lit(0)).cast("long").alias("_before")
    )
    ends = (
        numbered.join(before, [key, "idx"])
        .withColumn("first_j", F.col("_before") + 1)
        .withColumn("last_j", F.col("idx") - F.lit(at_least - 1))
        .drop("_before")
    )
    return ends, numbered


def lookup_position(df: DataFrame, numbered: DataFrame, key: str, pos: str, cols: dict[str, str]) -> DataFrame:
    """Attach columns of the event at position ``pos`` of the same key (join on unique positions)."""
    side = numbered.select(key, F.col("idx").alias(pos), *[F.col(c).alias(n) for n, c in cols.items()])
    return df.join(side, [key, pos], "left")
