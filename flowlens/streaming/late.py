"""Late rows of a stream as an output of their own."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.streaming.run import batch_folder, fan_out, overwrite_batch


def split_late(
    path: str, ts: str, bound_ms: int, write: Callable[[DataFrame, int], None], write_late: Callable[[DataFrame, int], None]
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that gives late rows to ``write_late`` and all others to ``write``.

    As for Spark's own watermark, a row is late if its time ``ts`` (epoch milliseconds) lies more
    than ``bound_ms`` behind the newest row of all earlier batches.  Spark drops such rows; here
    both outputs together are the input.  Late rows carry that watermark as ``watermark_ms``, and
    rows without a time are never late.  ``path`` keeps the newest time after every batch, so a
    replayed or resumed batch meets the same watermark.
    """

    def split(batch: DataFrame, batch_id: int) -> None:
        newest = None
        if batch_id:
            newest = batch.sparkSession.read.parquet(batch_folder(path, batch_id - 1)).first()["newest"]
        watermark = F.lit(None if newest is None else max(newest - bound_ms, -(2**63))).cast("bigint")
        late = F.coalesce(F.col(ts) < watermark, F.lit(False))
        write(batch.where(~late), batch_id)
        write_late(batch.where(late).withColumn("watermark_ms", watermark), batch_id)
        overwrite_batch(path)(batch.agg(F.greatest(F.max(ts), F.lit(newest).cast("bigint")).alias("newest")), batch_id)

    return fan_out(split)
