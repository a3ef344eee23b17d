"""Add columns that a Python function computes from Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# A batch holds at most this many rows, so that long texts stay small in memory.
BATCH_ROWS = 2000


def add_columns(df: DataFrame, columns: str, compute: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """Append the columns of a DDL string; ``compute`` returns one array for each.

    An input column with the name of a new one is replaced.
    """
    added = StructType.fromDDL(columns)
    kept = df.drop(*added.fieldNames())
    schema = StructType(kept.schema.fields + added.fields)
    names = schema.fieldNames()

    def run(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(at, BATCH_ROWS)
                yield pa.RecordBatch.from_arrays(batch.columns + compute(batch), names)

    return kept.mapInArrow(run, schema)
