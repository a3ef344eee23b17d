"""Bounded tables: one Parquet dataset per table name under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.config import run_dir


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_folder(
    spark: SparkSession, path: str, file_filter: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a folder of Parquet files as a stream, with the schema taken from the files at start.

    Run it with ``trigger(availableNow=True)`` to get a stream that stops by itself at
    the end of its input; files added later are picked up by the next run.
    """
    reader = spark.readStream
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    schema = (spark.read.option("pathGlobFilter", file_filter) if file_filter else spark.read).parquet(path).schema
    reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of a data folder as a stream; the table may be one file or a folder of files.

    The path is a pattern, since Spark starts no stream on the plain path of a single file.
    """
    return stream_folder(spark, f"{table_path(data_dir, name)[:-1]}[t]", None, max_files_per_trigger)


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch input over all cores when its scan yields fewer splits than cores.

    Large inputs already arrive as many splits and pass through unchanged; a small
    file with one row group would otherwise run a CPU-heavy step (JSON parsing,
    tokenizing) in a single task.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def stored_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and read it back.

    Later steps then see the same rows however often they read them, also after the loss of an executor.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
