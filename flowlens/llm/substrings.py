"""Remove passages that repeat anywhere in a corpus.

A count-min sketch estimates how often each window of words occurs.  Only windows that may
repeat are grouped exactly; since the sketch never estimates too low, none is lost.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.sketches import Blocks, count_keys, deal_blocks, packed, totals_of, unpacked
from flowlens.llm.words import covered, sorted_unique, text_chunks, whole_windows, window_hashes, word_hashes

WINDOW_WORDS = 35


def _windows(table: pa.Table, size: int, seed: int = 0) -> np.ndarray:
    """Hashes of all windows of a block, document by document."""
    parts = [np.empty(0, np.uint64)]
    for _, texts in text_chunks(table):
        words, bounds = word_hashes(texts)
        if len(words) >= size:
            parts.append(window_hashes(words, size, seed)[whole_windows(bounds, size)])
    return np.concatenate(parts)


def repeated_windows(blocks: Blocks, size: int) -> DataFrame:
    """For every block, the hashes of its windows that occur more than once in the corpus."""
    shards = blocks.shards

    def candidates(docs: pa.Table, answers: pa.Table) -> pa.Table:
        keys = _windows(docs, size)
        chosen = totals_of(keys, answers, shards) > 1
        pairs = np.stack([keys[chosen], _windows(docs, size, 1)[chosen]], 1)
        pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0], pairs[:, 0] % np.uint64(shards)))]
        new = np.r_[True, (pairs[1:] != pairs[:-1]).any(axis=1)][: len(pairs)]
        at = np.flatnonzero(new)
        twice = np.diff(np.r_[at, len(pairs)]) > 1
        pairs = pairs[at]
        cuts = np.searchsorted(pairs[:, 0] % np.uint64(shards), np.arange(shards + 1, dtype=np.uint64))
        rows = [
            (i, packed(pairs[a:b, 0].copy()), pairs[a:b, 1].tobytes(), twice[a:b].tobytes())
            for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))
            if b > a
        ]
        names = ["_shard", "first", "second", "twice"]
        kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
        block = pa.array([docs["_block"][0].as_py()] * len(rows) if len(rows) else [], pa.int32())
        return pa.table([block, *columns], ["_block", *names])

    def group(table: pa.Table) -> pa.Table:
        firsts = [unpacked(x.as_buffer().to_pybytes(), np.uint64) for x in table["first"]]
        first = np.concatenate(firsts)
        second = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in table["second"]])
        twice = np.concatenate([np.frombuffer(x.as_buffer(), bool) for x in table["twice"]])
        order = np.lexsort((second, first))
        same = (np.diff(first[order]) == 0) & (np.diff(second[order]) == 0)
        repeated = twice.copy()
        repeated[order[1:][same]] = True
        repeated[order[:-1][same]] = True
        cuts = np.cumsum([0, *map(len, firsts)])
        keys = [packed(first[a:b][repeated[a:b]]) for a, b in zip(cuts, cuts[1:], strict=False)]
        return pa.table([table["_block"], pa.array(keys, pa.binary())], ["_block", "repeated"])

    totals = count_keys(blocks, lambda table: _windows(table, size))
    asked = blocks.docs.groupBy("_block").cogroup(totals.groupBy("_block")).applyInArrow(
        candidates, "_block int, _shard int, first binary, second binary, twice binary"
    )
    return asked.groupBy("_shard").applyInArrow(group, "_block int, repeated binary")


def remove_repeats(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Drop every word in a run of ``size`` words that also starts anywhere else.

    Takes columns doc_id and text and returns, for each row, doc_id, ``n_words``,
    ``n_removed`` and ``kept``, the other words joined by spaces.  Words are separated by white
    space.  Null, empty and short texts lose nothing; repeated rows lose all windows.
    """
    blocks = deal_blocks(docs)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table([pa.array([], t) for t in kinds], names)
        known = [unpacked(x.as_buffer().to_pybytes(), np.uint64) for x in answers["repeated"]]
        repeated = sorted_unique(np.concatenate([np.empty(0, np.uint64), *known]))
        rows = []
        for _, texts in text_chunks(table):
            words, bounds = word_hashes(texts)
            gone = np.zeros(len(words), bool)
            starts = whole_windows(bounds, size)
            if len(repeated) and len(starts):
                keys = window_hashes(words, size)[starts]
                near = np.minimum(np.searchsorted(repeated, keys), len(repeated) - 1)
                gone = covered(starts[repeated[near] == keys], size, len(words))
            for text, a, b in zip(texts, bounds, bounds[1:], strict=False):
                kept = b" ".join(compress(text.split(), ~gone[a:b]) if gone[a:b].any() else text.split())
                rows.append((int(b - a), int(gone[a:b].sum()), kept.decode()))
        return pa.table([table["doc_id"], *[pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds[1:], strict=True)]], names)

    names = ["doc_id", "n_words", "n_removed", "kept"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    found = repeated_windows(blocks, size)
    return blocks.docs.groupBy("_block").cogroup(found.groupBy("_block")).applyInArrow(
        cut, "doc_id bigint, n_words bigint, n_removed bigint, kept string"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that repeat in the corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
