"""Whiten vectors: independent directions of unit variance, found by shifted Cholesky QR.

Three distributed passes add up products of centred rows.  Each pass factors its sums into a
triangle, and the next one first solves its rows through the triangles found so far, which
makes the columns orthogonal to the last digit even where a single pass would lose them.  The
shift in the first factor keeps it defined for nearly dependent columns.  The product of the
triangles is as large as one vector is long, and its singular vectors are the components.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.columns import BATCH_ROWS, add_columns
from flowlens.llm.vectors import complete_vectors, matrix, summed, whole_numbers

COMPONENTS = 32
PASSES = 3
# Directions whose spread is smaller than this share of the largest are rounding errors.
LEAST_SPREAD = 1e-10
# Whole-number form of embeddings: entries times SCALE plus OFFSET.
SCALE, OFFSET, BOUND = 64, 1_000_000, 1 << 40


@dataclass(frozen=True)
class Whitening:
    """Row count, sums and mean of the fitted vectors, and components with their variances, largest first."""

    rows: int
    sums: list
    mean: np.ndarray
    components: np.ndarray  # one for each column
    variances: np.ndarray
    total_variance: float


def solved(rows: np.ndarray, triangle: np.ndarray) -> np.ndarray:
    """The matrix whose product with the upper triangle is ``rows``."""
    out = np.empty_like(rows)
    for j in range(rows.shape[1]):
        out[:, j] = (rows[:, j] - out[:, :j] @ triangle[:j, j]) / triangle[j, j]
    return out


def triangle_of(products: np.ndarray, shifted: bool) -> np.ndarray:
    """The upper triangle R with R'R = products; shifted if asked for, or where columns depend on each other."""
    size = len(products)
    shift = 11 * size * (BATCH_ROWS + size + 1) * np.finfo(float).eps * np.linalg.norm(products, 2)
    if not shifted:
        try:
            found = np.linalg.cholesky(products).T
            if np.diag(found).min() ** 2 > shift:
                return found
        except np.linalg.LinAlgError:
            pass
    return np.linalg.cholesky(products + shift * np.eye(size)).T


def fit_whitening(df: DataFrame, column: str, most: int = COMPONENTS) -> Whitening | None:
    """Fit up to ``most`` components to a column of complete vectors of one length.

    Repeated rows count each time.  Directions without variance give no component, so equal
    vectors give none at all; without vectors the result is None.
    """
    counts = summed(df, column, lambda x: np.stack([x.sum(axis=0), np.full(x.shape[1], len(x), x.dtype)]))
    if counts is None:
        return None
    sums, rows = counts[0], int(counts[1, 0])
    mean = sums / rows
    centred = df.select(F.col(column).cast("array<double>").alias("centred"))
    triangles: list[np.ndarray] = []
    total = 0.0
    for turn in range(PASSES):

        def products(x: np.ndarray, through=tuple(triangles)) -> np.ndarray:
            x = x - mean
            for triangle in through:
                x = solved(x, triangle)
            return x.T @ x

        found = summed(centred, "centred", products)
        if turn == 0:
            total = float(np.trace(found)) / rows
            if not total:
                return Whitening(rows, sums.tolist(), mean, np.empty((len(mean), 0)), np.empty(0), 0.0)
        triangles.append(triangle_of(found, shifted=turn == 0))
    combined = np.linalg.multi_dot(triangles[::-1])
    _, spreads, directions = np.linalg.svd(combined)
    kept = min(most, int((spreads > LEAST_SPREAD * spreads[0]).sum()))
    return Whitening(rows, sums.tolist(), mean, directions[:kept].T, spreads[:kept] ** 2 / rows, total)


def whiten(df: DataFrame, column: str, fitted: Whitening) -> DataFrame:
    """Add ``whitened``: each centred vector's length along every component, in standard deviations.

    Vectors must be complete and as long as the fitted ones.  An input column named whitened is replaced.
    """
    weights = fitted.components / np.sqrt(fitted.variances)

    def project(batch: pa.RecordBatch) -> list[pa.Array]:
        found = (matrix(batch[column]) - fitted.mean) @ weights
        return [pa.array(list(found), pa.list_(pa.float64()))]

    return add_columns(df, "whitened array<double>", project)


def identity_error(whitened: DataFrame) -> float:
    """How far the covariance of a ``whitened`` column is from the identity, at its worst entry."""

    def products(x: np.ndarray) -> np.ndarray:
        x = np.c_[x, np.ones(len(x))]
        return x.T @ x

    found = summed(whitened, "whitened", products)
    if found is None or len(found) == 1:
        return 0.0
    mean = found[-1, :-1] / found[-1, -1]
    covariance = found[:-1, :-1] / found[-1, -1] - np.outer(mean, mean)
    return float(np.abs(covariance - np.eye(len(mean))).max())


def _deviation(column: str, fitted: Whitening) -> Column:
    """Squared distance from the mean times the squared row count, exact; null if it exceeds 64 bits."""
    sums = F.array(*[F.lit(s) for s in fitted.sums]).cast("array<bigint>")
    away = F.zip_with(column, sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(fitted.rows).cast("bigint")), s))
    return F.aggregate(away, F.lit(0).cast("bigint"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the 32 strongest components, one row for each."""
    embeddings = complete_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "embedding")
    shifted = F.transform(whole_numbers("embedding", SCALE, BOUND), lambda x: x + OFFSET)
    vectors = embeddings.select("vec_id", shifted.alias("x"))
    fitted = fit_whitening(vectors, "x")
    if fitted is None:
        fitted = Whitening(0, [], np.empty(0), np.empty((0, 0)), np.empty(0), 0.0)
    whitened = whiten(vectors, "x", fitted)
    explained = F.array(*[F.lit(float(v / fitted.total_variance)) for v in fitted.variances]).cast("array<double>")
    return whitened.select(
        "vec_id", _deviation("x", fitted).alias("deviation"), F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.rows).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(identity_error(whitened)).alias("identity_error"),
    )
