"""Two-phase aggregation with a hashed salt, for keys too hot for one task.

Built-in sums and counts already combine map-side, so Spark never sends a hot key's
rows to one task for them.  An aggregate that cannot combine partially (a Python
grouped aggregate, a sink that needs per-key batches) can instead run in two phases:
first per (key, salt), then per key.  The salt is a hash of row identity columns, not
a random number, so a retried task puts every row in the same salt bucket again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def salt(identity: list[str], buckets: int) -> Column:
    """A stable bucket in ``[0, buckets)`` from the row's identity columns."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in identity]), F.lit(buckets))


def salted_counts(df: DataFrame, key: str, identity: list[str], buckets: int = 64) -> DataFrame:
    """Partial counts per (key, salt), then their total per key: ``(key, records)``."""
    partial = df.groupBy(key, salt(identity, buckets).alias("_salt")).agg(F.count(F.lit(1)).alias("_n"))
    return partial.groupBy(key).agg(F.sum("_n").cast("long").alias("records"))
