"""Estimated corpus-wide counts of hashed keys, delivered to the documents that hold them.

Documents are dealt into blocks.  Each block sketches its keys: a 64-bit key falls into one
of 2^32 counters of one of many shards, and only counters that are not zero are sent.  A
shard adds up the sketches of all blocks and returns to each block the totals of the
block's own counters.  Keys that share a counter add up, so a total may be too high but
never too low.  Traffic grows with the number of keys, and no task holds all counters.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A block's count is one byte: itself below 128, else 128 plus the power of two that reaches it.
COUNT_OF_CODE = np.r_[np.arange(128), 1 << np.minimum(np.arange(128), 48)]
BLOCK_CHARS, SHARD_CHARS, LEAST_PARTS = 16 << 20, 32 << 20, 64
ANSWER = "_block int, _shard int, totals binary"


@dataclass(frozen=True)
class Blocks:
    """Documents (doc_id, text) with their ``_block``, and the number of counter shards."""

    docs: DataFrame
    shards: int


def deal_blocks(docs: DataFrame) -> Blocks:
    """Deal documents into blocks by their ids; rows without an id are dealt by their text."""
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    count = max(LEAST_PARTS, chars // BLOCK_CHARS)
    key = F.coalesce(F.xxhash64("doc_id"), F.lit(0)) + F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(0)
    block = F.pmod(F.hash(key), F.lit(count)).cast("int")
    return Blocks(docs.select("doc_id", "text", block.alias("_block")), max(LEAST_PARTS, chars // SHARD_CHARS))


def packed(ascending: np.ndarray) -> bytes:
    """Ascending numbers as differences, byte plane by byte plane, which compresses well."""
    steps = np.diff(ascending, prepend=ascending.dtype.type(0))
    return steps.view(np.uint8).reshape(-1, steps.itemsize).T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(data, np.uint8).reshape(size, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(kind).ravel(), dtype=kind)


def _counters(keys: np.ndarray, shards: int) -> np.ndarray:
    return (keys % np.uint64(shards)) << np.uint64(32) | keys >> np.uint64(32)


def count_keys(blocks: Blocks, keys_of: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Totals for the keys of every block, as rows (_block, _shard, totals)."""
    shards = blocks.shards

    def sketch(table: pa.Table) -> pa.Table:
        counters, counts = np.unique(_counters(keys_of(table), shards), return_counts=True)
        cuts = np.searchsorted(counters, np.arange(shards + 1, dtype=np.uint64) << np.uint64(32))
        counts = np.where(counts < 128, counts, 128 + np.ceil(np.log2(counts))).astype(np.uint8)
        rows = [
            (packed(counters[a:b].astype(np.uint32)), counts[a:b].tobytes()) for a, b in zip(cuts, cuts[1:], strict=False)
        ]
        block = table["_block"][0].as_py()
        return pa.table(
            {
                "_block": pa.array([block] * shards, pa.int32()),
                "_shard": pa.array(range(shards), pa.int32()),
                "counters": pa.array([r[0] for r in rows], pa.binary()),
                "counts": pa.array([r[1] for r in rows], pa.binary()),
            }
        )

    def merge(table: pa.Table) -> pa.Table:
        parts = [unpacked(c.as_buffer().to_pybytes(), np.uint32) for c in table["counters"]]
        counters = np.concatenate(parts)
        counts = np.concatenate([np.frombuffer(c.as_buffer(), np.uint8) for c in table["counts"]])
        order = np.argsort(counters)
        first = np.r_[True, np.diff(counters[order]) > 0][: len(order)]
        totals = np.add.reduceat(COUNT_OF_CODE[counts[order]], np.flatnonzero(first)) if len(order) else counts
        out = np.empty(len(order), np.uint8)
        out[order] = (np.log2(totals).astype(np.uint8) + 1)[np.cumsum(first) - 1] if len(order) else 0
        cuts = np.cumsum([0, *map(len, parts)])
        answers = [out[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]
        return pa.table([table["_block"], table["_shard"], pa.array(answers, pa.binary())], ["_block", "_shard", "totals"])

    sketches = blocks.docs.groupBy("_block").applyInArrow(sketch, "_block int, _shard int, counters binary, counts binary")
    return sketches.groupBy("_shard").applyInArrow(merge, ANSWER)


def totals_of(keys: np.ndarray, answers: pa.Table, shards: int) -> np.ndarray:
    """The total of each key of a block as its number of binary digits: 1 for 1, 2 for 2 or 3, ..."""
    counters = _counters(keys, shards)
    order = np.argsort(answers["_shard"].to_numpy())
    found = [answers["totals"][int(i)].as_buffer() for i in order]
    totals = np.frombuffer(b"".join(found), np.uint8)
    return totals[np.searchsorted(np.unique(counters), counters)] if len(keys) else totals[:0]
