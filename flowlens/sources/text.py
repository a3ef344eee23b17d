"""Newline-delimited text as a stream: the socket text source re-aimed at a folder of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, folder: str, line_sep: str = "\n") -> DataFrame:
    """One row per line of every file in ``folder``, including files added while running.

    Empty lines are kept as empty strings; only ``line_sep`` separates lines.
    """
    return spark.readStream.option("lineSep", line_sep).text(folder).select(F.col("value").alias("line"))
