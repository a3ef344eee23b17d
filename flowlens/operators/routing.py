"""Routing rows to named outputs in a single pass over the input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route_all(df: DataFrame, routes: dict[str, Column], name: str = "route") -> DataFrame:
    """One row per input row and satisfied route; a null predicate counts as false.

    Every route is evaluated in the same pass (no per-route re-scan); rows matching no
    route produce nothing.
    """
    tags = F.array_compact(F.array(*[F.when(pred, F.lit(tag)) for tag, pred in routes.items()]))
    return df.select(F.explode(tags).alias(name), *df.columns)


def route_first(df: DataFrame, routes: dict[str, Column], name: str = "route") -> DataFrame:
    """Each row to the first route whose predicate holds, in the given order; others go nowhere."""
    choice = None
    for tag, pred in routes.items():
        choice = F.when(pred, F.lit(tag)) if choice is None else choice.when(pred, F.lit(tag))
    return df.select(choice.alias(name), *df.columns).where(F.col(name).isNotNull())


def split_outputs(tagged: DataFrame, names: list[str], name: str = "route") -> dict[str, DataFrame]:
    """The named outputs of a tagged frame (select by tag)."""
    return {n: tagged.where(F.col(name) == n).drop(name) for n in names}


def write_routes(tagged: DataFrame, path: str, name: str = "route", mode: str = "overwrite") -> None:
    """Deliver every output in one write: one folder per route value."""
    tagged.write.mode(mode).partitionBy(name).parquet(path)
