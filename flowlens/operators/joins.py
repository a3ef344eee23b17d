"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side (in rows) that is broadcast to every task; beyond it the join shuffles
# both sides and adaptive execution splits skewed partitions.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(side: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mark ``side`` for broadcast when it has at most ``max_rows`` (default ``BROADCAST_MAX_ROWS``).

    A larger side is returned for a shuffle join.  Nothing stays cached, so each call sees the
    side's current rows.
    """
    limit = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    return F.broadcast(side) if side.limit(limit + 1).count() <= limit else side


def attach_per_key(df: DataFrame, per_key: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join per-key values (one row per key) onto every row of ``df``.

    Rows of a hot key stay where they are when the per-key table is broadcast; a larger
    table is shuffle-joined, and the skewed partitions of ``df`` are split by AQE.
    """
    return df.join(broadcast_if_small(per_key), keys, how)
