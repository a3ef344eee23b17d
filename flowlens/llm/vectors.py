"""Columns of vectors: which rows are complete, whole-number forms, and sums over all rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Partial sums meet in so many groups before they are added up, so that no group is large.
LANES = 64


def complete_vectors(df: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has finite entries only, and the length that most of these rows have.

    Of lengths that are equally frequent the larger one stays; empty vectors go.
    """
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.where(finite & (F.size(column) > 0))
    length = rows.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size(column) == (length["length"] if length else 0))


def whole_numbers(column: str, scale: int, bound: int) -> Column:
    """The entries times ``scale``, rounded down; entries beyond ``bound`` count as ``bound``."""
    return F.transform(column, lambda x: F.floor(F.least(F.greatest(x.cast("double") * scale, F.lit(-1.0 * bound)), F.lit(1.0 * bound))))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def summed(df: DataFrame, column: str, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of ``part(matrix)`` over all batches of vectors; None without any.

    ``part`` returns a matrix of one size, of whole numbers or of doubles.  Every partition adds up
    its own, and only the total comes to the driver.
    """
    whole = "bigint" in df.schema[column].dataType.simpleString()
    kind = "bigint" if whole else "double"
    names = ["place", "lane", "numbers"]

    def table(places, lanes, rows: np.ndarray) -> pa.Table:
        return pa.table([pa.array(places, pa.int32()), pa.array(lanes, pa.int32()), pa.array(list(rows))], names)

    def partition_sum(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(matrix(batch.column(0)))
                total = found if total is None else total + found
        if total is not None:
            lane = TaskContext.get().partitionId() % LANES
            yield from table(range(len(total)), [lane] * len(total), total).to_batches()

    def add(group: pa.Table) -> pa.Table:
        rows = matrix(group["numbers"].combine_chunks())
        return table(group["place"][:1], group["lane"][:1], rows.sum(axis=0)[None])

    schema = f"place int, lane int, numbers array<{kind}>"
    sums = df.select(column).mapInArrow(partition_sum, schema)
    for keys in (["place", "lane"], ["place"]):
        sums = sums.groupBy(keys).applyInArrow(add, schema)
    rows = sorted(sums.collect(), key=lambda row: row["place"])
    return np.array([row["numbers"] for row in rows]) if rows else None
