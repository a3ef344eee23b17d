"""Totals of streams over their whole life: rows read, rows dropped as late, and observed metrics."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from flowlens.streaming.run import batch_folder

COUNTS = "input_rows bigint, late_rows bigint, metrics map<string, bigint>"


class StreamTotals(StreamingQueryListener):
    """Stores the counts of every micro-batch under ``path``, from the moment it is added:

        totals = StreamTotals(spark, "/shared/totals")
        spark.streams.addListener(totals)

    A query keeps only its latest progress reports, and a restarted one begins without any; the
    stored counts cover all batches.  A replayed batch replaces its counts.  Metrics are those of
    ``df.observe(name, ...)``, called ``name.metric``.  The counts of a batch whose report was lost
    because the driver died are missing; ``streaming.run.counted`` counts rows before that.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.stored: dict[str, int] = {}

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        report = event.progress
        late = sum(op.numRowsDroppedByWatermark for op in report.stateOperators)
        metrics = {
            f"{name}.{metric}": int(value)
            for name, row in report.observedMetrics.items()
            for metric, value in row.asDict().items()
            if isinstance(value, int)
        }
        counts = self.spark.createDataFrame([(report.numInputRows, late, metrics)], COUNTS)
        counts.coalesce(1).write.mode("overwrite").parquet(batch_folder(self._folder(report.id), report.batchId))
        self.stored[str(report.id)] = report.batchId

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass

    def _folder(self, query_id) -> str:
        return f"{self.path}/{query_id}"

    def batches(self, query: StreamingQuery, patience_s: float = 30) -> DataFrame:
        """The counts of each batch, once that of the latest one has been stored."""
        last, until = query.lastProgress, time.monotonic() + patience_s
        while last and self.stored.get(str(query.id), -1) < last["batchId"] and time.monotonic() < until:
            time.sleep(0.05)
        return self.spark.read.parquet(self._folder(query.id))

    def of(self, query: StreamingQuery, metric: str | None = None) -> Row:
        """Total ``input_rows`` and ``late_rows``, and ``observed``, the total of one metric."""
        observed = F.element_at("metrics", metric or "")
        return self.batches(query).agg(
            F.sum("input_rows").alias("input_rows"),
            F.sum("late_rows").alias("late_rows"),
            F.coalesce(F.sum(observed), F.lit(0)).alias("observed"),
        ).first()
