"""Bounded samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 1 << 30


def bounded_sample(labelled: DataFrame, label: str, rows_per_label: int, key: str = "doc_id") -> DataFrame:
    """About ``rows_per_label`` rows of each label, chosen by a hash of ``key``.

    A label with fewer rows keeps them all; there must be few labels.  Rows with a null label are left out.
    """
    labelled = labelled.where(F.col(label).isNotNull())
    share = labelled.groupBy(F.col(label).alias("_label")).agg(
        (F.lit(rows_per_label * PARTS) / F.count(F.lit(1))).alias("_share")
    )
    chosen = F.pmod(F.xxhash64(key), F.lit(PARTS)) < F.col("_share")
    return labelled.join(F.broadcast(share), F.col(label) == F.col("_label")).where(chosen).drop("_label", "_share")


def remainder(key: Column, parts: int) -> Column:
    """The remainder of the key's CRC-32, taken of its text; a null key counts as an empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % parts
