"""Dimension enrichment: current versions, size-checked lookups and a refreshed snapshot."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowlens.operators.joins import broadcast_if_small


def current_dimension(dim: DataFrame, key: str, value: str, version: str) -> DataFrame:
    """One row per key: ``value`` of the row with the largest ``version``."""
    return dim.groupBy(key).agg(F.max_by(value, version).alias(value))


def lookup(rows: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Left lookup: every row kept, dimension columns null on a miss or a null key.

    The dimension is broadcast when its checked size allows, so the (possibly skewed)
    fact rows never shuffle; a larger dimension is shuffle-joined.
    """
    return rows.join(broadcast_if_small(dim), key, "left")


# A side file is shipped to every task inside the plan, so it must stay small.
MAX_SIDE_FILE_CHARS = 1_000_000


def side_file_listing(spark: SparkSession, path: str) -> str:
    """The lines of a small side file, in file order, as ``[l1, l2, ...]``.

    The file is read once per run; its size is checked before it is shipped to tasks.
    """
    whole = spark.read.text(path, wholetext=True).select(F.input_file_name().alias("f"), "value")
    lines = whole.select(
        "f", F.split(F.regexp_replace("value", "\\r?\\n$", ""), "\\r?\\n").alias("lines")
    )
    listing = lines.agg(
        F.array_join(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("f", "lines"))), lambda s: s["lines"])), ", ").alias("text")
    ).first()["text"]
    text = "[" + (listing or "") + "]"
    if len(text) > MAX_SIDE_FILE_CHARS:
        raise ValueError(f"side file {path} has {len(text)} characters; the limit is {MAX_SIDE_FILE_CHARS}")
    return text


def attach_side_file(rows: DataFrame, listing: str, line: str, out: str, separator: str = "：") -> DataFrame:
    """Prefix every row's ``line`` with the side file's listing and a separator (full-width colon)."""
    return rows.withColumn(out, F.concat(F.lit(listing), F.lit(separator), F.col(line)))


class SnapshotLookup:
    """Enrich each micro-batch from a full copy of a dimension, replaced every ``refresh_s``.

    The copy is loaded before the first batch and stays in memory until a newer one is
    complete; a reload that fails keeps it.  Use as
    ``foreachBatch(snapshot.batch_writer(write))`` and call ``close`` when the stream has ended.
    """

    def __init__(self, load: Callable[[], DataFrame], key: str, refresh_s: float = 300.0):
        self.load = load
        self.key = key
        self.refresh_s = refresh_s
        self.copy: DataFrame | None = None
        self.snapshot: DataFrame | None = None
        self.loads = 0
        self.loaded_at = 0.0
        self.reload()

    def reload(self) -> None:
        self.loads += 1
        fresh = None
        try:
            # Spark finds cached data by its plan; the number keeps a new copy from matching the old one.
            fresh = self.load().withColumn("_load", F.lit(self.loads)).persist()
            fresh.count()
            snapshot = broadcast_if_small(fresh.drop("_load"))
        except Exception:
            if fresh is not None:
                fresh.unpersist()
            if self.snapshot is None:
                raise
            return
        self.close()
        self.copy, self.snapshot, self.loaded_at = fresh, snapshot, time.monotonic()

    def close(self) -> None:
        """Release the copy."""
        if self.copy is not None:
            self.copy.unpersist()
            self.copy = None

    def enrich(self, batch: DataFrame) -> DataFrame:
        if time.monotonic() - self.loaded_at >= self.refresh_s:
            self.reload()
        return batch.join(self.snapshot, self.key, "left")

    def batch_writer(self, write: Callable[[DataFrame, int], None]):
        def run(batch: DataFrame, batch_id: int) -> None:
            write(self.enrich(batch), batch_id)

        return run


def point_lookup(keys: DataFrame, key: str, schema: str, client_factory: Callable[[], object], batch_size: int = 1000) -> DataFrame:
    """Fetch rows for distinct ``keys`` from a point-lookup store with batched multi-gets.

    Each task opens one client and asks for its keys ``batch_size`` at a time;
    ``client.multi_get(keys)`` returns one dict per found key (missing keys are absent).
    ``schema`` is the DDL of the returned rows, key column included.
    """
    names = [c.strip().split(" ")[0] for c in schema.split(",")]

    def fetch(batches):
        import pandas as pd

        client = client_factory()
        for pdf in batches:
            values = [v for v in pdf[key].tolist() if v is not None]
            for i in range(0, len(values), batch_size):
                found = client.multi_get(values[i : i + batch_size])
                yield pd.DataFrame([{n: r.get(n) for n in names} for r in found], columns=names)
        getattr(client, "close", lambda: None)()

    return keys.mapInPandas(fetch, schema)


class KeyedLookup:
    """Enrich each micro-batch by fetching only the keys it contains, behind a small cache.

    The cache holds plain rows of at most ``cache_size`` keys, each for ``ttl_s`` seconds, so
    a batch never builds on the plans of earlier ones.  Keys that are not cached are fetched
    from the store, which has one row per key: a table store (``store`` returns a DataFrame)
    is filtered by them; a point-lookup store (``store`` is ``(schema, client_factory)``)
    gets batched multi-gets.  A batch with more new keys than the cache can hold is joined
    with the store's rows of its keys instead and leaves the cache as it is.  A missing key
    gives nulls and never holds up its row.
    """

    def __init__(self, store, key: str, cache_size: int = 10_000, ttl_s: float = 60.0):
        self.store = store
        self.key = key
        self.cache_size = cache_size
        self.ttl_s = ttl_s
        self.cache: dict[object, tuple[float, Row]] = {}  # oldest first
        self.schema: StructType | None = None

    def _fetch(self, keys: DataFrame, listed: list | None = None) -> DataFrame:
        if isinstance(self.store, tuple):
            schema, client_factory = self.store
            return point_lookup(keys, self.key, schema, client_factory)
        if listed is not None:
            return self.store().where(F.col(self.key).isin(listed))
        return self.store().join(keys, self.key, "left_semi")

    def enrich(self, batch: DataFrame) -> DataFrame:
        now = time.time()
        self.cache = {k: entry for k, entry in self.cache.items() if entry[0] > now - self.ttl_s}
        keys = batch.select(self.key).where(F.col(self.key).isNotNull()).distinct()
        unknown = keys.where(~F.col(self.key).isin(list(self.cache))) if self.cache else keys
        asked = unknown.limit(self.cache_size + 1).collect()
        if len(asked) > self.cache_size:
            return batch.join(broadcast_if_small(self._fetch(keys)), self.key, "left")
        known = [row for _, row in self.cache.values()]
        if asked or self.schema is None:
            fetched = self._fetch(batch.sparkSession.createDataFrame(asked, keys.schema), [r[0] for r in asked])
            self.schema = fetched.schema
            new = fetched.collect()
            known += new
            self.cache |= {row[self.key]: (now, row) for row in new}
            for key in list(self.cache)[: -self.cache_size]:
                del self.cache[key]
        return batch.join(F.broadcast(batch.sparkSession.createDataFrame(known, self.schema)), self.key, "left")

    def batch_writer(self, write: Callable[[DataFrame, int], None]):
        def run(batch: DataFrame, batch_id: int) -> None:
            write(self.enrich(batch), batch_id)

        return run
