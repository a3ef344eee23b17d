"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flowlens.config import run_dir


ROWS_PER_FILE = 200_000


def stored(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage, survives the loss of executors and gives later joins true sizes.
    ``rows``, an estimate, keeps small tables in few files.
    """
    if rows is not None:
        df = df.coalesce(1 + rows // ROWS_PER_FILE)
    path = run_dir(df.sparkSession, "llm")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
