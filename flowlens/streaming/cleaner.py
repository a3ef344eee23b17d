"""The click cleaner as a restartable stream with a main and a reject output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from flowlens.operators.cleaning import CLICK_FIELDS, click_prefilter, is_object, parse_object, split_parsed
from flowlens.streaming.run import fan_out, overwrite_batch


def start_click_cleaner(raw_stream: DataFrame, rows_path: str, rejects_path: str, checkpoint: str) -> DataStreamWriter:
    """Clean a raw click stream into two replay-safe outputs.

    Each micro-batch is parsed once (the batch is persisted by ``fan_out``) and split
    into kept rows and rejects; both are written to a per-batch folder that a replayed
    batch overwrites.  With the checkpoint, a stopped
    query restarts after its last committed batch, so nothing is lost or written twice.
    """
    return parse_clicks(raw_stream).writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        write_parsed(rows_path, rejects_path)
    )


def parse_clicks(raw: DataFrame) -> DataFrame:
    """Parsed lines with their position.  Only rejects keep their text, so that stored batches stay small."""
    parsed = parse_object(raw.where(click_prefilter(F.col("payload"))), "payload", CLICK_FIELDS)
    rejected = F.when(~is_object("payload"), F.col("payload")).alias("payload")
    return parsed.select("kafka_partition", "kafka_offset", rejected, "_obj")


def write_parsed(rows_path: str, rejects_path: str) -> Callable[[DataFrame, int], None]:
    """Write the kept rows and the rejects of a batch of parsed lines, each to its own table."""

    def write_rows(batch: DataFrame, batch_id: int) -> None:
        overwrite_batch(rows_path)(split_parsed(batch).rows, batch_id)

    def write_rejects(batch: DataFrame, batch_id: int) -> None:
        overwrite_batch(rejects_path)(split_parsed(batch).rejects, batch_id)

    return fan_out(write_rows, write_rejects)
