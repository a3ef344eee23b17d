"""Result tables: a Parquet folder by default, the console as an option."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_result(df: DataFrame, path: str | None = None, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write a batch result to a table folder, or print every row with ``fmt="console"``."""
    if fmt == "console":
        df.show(n=2**31 - 1, truncate=False)
        return
    df.write.mode(mode).format(fmt).save(path)
