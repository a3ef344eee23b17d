"""Find benchmark passages in training documents with suffix arrays over the training words.

Documents are cut into shards.  Each shard's suffixes are sorted by their first words, and
every benchmark suffix is looked up by binary search, which gives all places of its window.
Matches on neighbouring places join into the longest verbatim passages.  Only suffixes that
begin with benchmark words are kept in a shard's array, since no other can match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.columns import add_columns
from flowlens.llm.words import ALPHANUMERIC, LOWER_ASCII, covered, text_chunks, word_hashes

WINDOW_WORDS = 13
SHARD_BYTES = 16 << 20
# Benchmark words sent to every worker at once; a larger benchmark takes one pass for each part.
PART_WORDS = 8_000_000
SEARCH_BLOCK = 100_000
# A document is contaminated when one word in so many lies in a benchmark passage.
ONE_WORD_IN = 20


def suffix_keys(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int, fill: int) -> np.ndarray:
    """The first ``size`` words from each start as byte strings that sort like the words.

    Places at or after a suffix's end hold ``fill``.
    """
    places = starts[:, None] + np.arange(size)
    keys = np.where(places < ends[:, None], words[np.minimum(places, len(words) - 1)], np.uint64(fill))
    return keys.astype(">u8").view(f"S{8 * size}").ravel()


class Benchmark:
    """Words of benchmark items and the windows to look up."""

    def __init__(self, item_ids: list, texts: list[str | None], window: int):
        self.window = window
        self.words, bounds = word_hashes(
            [(t or "").encode().translate(LOWER_ASCII) for t in texts], ALPHANUMERIC
        )
        sizes = np.diff(bounds)
        counts = np.where(sizes > 0, np.maximum(sizes - window, 0) + 1, 0)
        self.items = np.repeat(np.arange(len(sizes)), counts)
        first = np.repeat(bounds[:-1] - (np.cumsum(counts) - counts), counts)
        self.starts = first + np.arange(len(first))
        self.lengths = np.minimum(sizes, window)[self.items]
        self.item_ids = np.array([str(i) for i in item_ids], object)
        self.vocabulary = np.unique(self.words)
        self.shortest = int(self.lengths.min()) if len(self.lengths) else 0

    def lookups(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Blocks of windows with the lowest and the highest key that begins with each."""
        for at in range(0, len(self.starts), SEARCH_BLOCK):
            block = slice(at, at + SEARCH_BLOCK)
            starts, ends = self.starts[block], self.starts[block] + self.lengths[block]
            low = suffix_keys(self.words, starts, ends, self.window, 0)
            yield block, low, suffix_keys(self.words, starts, ends, self.window, 2**64 - 1)

    def find(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (window, place) pairs at which a window occurs in a shard's documents."""
        none = np.empty(0, np.int64)
        if not len(self.starts) or len(words) < self.shortest:
            return none, none
        near = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = np.r_[0, np.cumsum(self.vocabulary[near] == words)]
        starts = np.flatnonzero(known[self.shortest :] - known[: -self.shortest] == self.shortest)
        ends = bounds[np.searchsorted(bounds, starts, side="right")]
        if not len(starts):
            return none, none
        keys = suffix_keys(words, starts, ends, self.window, 0)
        order = np.argsort(keys, kind="stable")  # the shard's suffix array
        keys, starts = keys[order], starts[order]
        windows, places = [none], [none]
        for block, low, high in self.lookups():
            first = np.searchsorted(keys, low, side="left")
            counts = np.searchsorted(keys, high, side="right") - first
            found = np.repeat(np.arange(len(low)), counts)
            windows.append(found + block.start)
            places.append(starts[np.arange(len(found)) + np.repeat(first - (np.cumsum(counts) - counts), counts)])
        return np.concatenate(windows), np.concatenate(places)


def _longest(starts: np.ndarray, places: np.ndarray, lengths: np.ndarray) -> int:
    """Words of the longest passage: windows that follow each other in the item and the text."""
    shift = places - starts
    order = np.lexsort((places, shift))
    shift, places, lengths = shift[order], places[order], lengths[order]
    breaks = np.flatnonzero(np.r_[True, (np.diff(shift) != 0) | (np.diff(places) > 1)])
    lasts = np.r_[breaks[1:], len(places)] - 1
    return int((places[lasts] - places[breaks] + lengths[lasts]).max())


def benchmark_parts(benchmark: DataFrame, window: int, part_words: int) -> Iterator[Benchmark]:
    """Read the benchmark (item_id, text) in parts of bounded size."""
    ids, texts, held = [], [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        held += len(row["text"] or "") // 4
        if held >= part_words:
            yield Benchmark(ids, texts, window)
            ids, texts, held = [], [], 0
    yield Benchmark(ids, texts, window)


def match_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, part_words: int = PART_WORDS
) -> DataFrame:
    """Add to each document what it shares with the benchmark.

    ``n_words``; ``passages``, the word offsets (start, end, start, end, ...) of its parts
    that lie in a benchmark window; ``n_hit``, their words; ``items``, the ids of those
    windows' items; ``longest_match`` in words.  An item with fewer words than a window is one
    window.  Texts that are null or have no word match nothing; repeated rows match alike.
    """
    found = docs
    for number, part in enumerate(benchmark_parts(benchmark, window, part_words)):
        if number:
            found = found.checkpoint()  # so that one part at a time is in memory
        shared = docs.sparkSession.sparkContext.broadcast(part)
        found = add_columns(
            found.withColumns(
                {"_passages": F.col("passages"), "_items": F.col("items"), "_longest": F.col("longest_match")}
                if number
                else {"_passages": F.array().cast("array<bigint>"), "_items": F.array().cast("array<string>"), "_longest": F.lit(0)}
            ),
            "n_words bigint, n_hit bigint, passages array<bigint>, items array<string>, longest_match bigint",
            lambda batch, shared=shared: _match(batch, shared.value),
        ).drop("_passages", "_items", "_longest")
    return found


def _match(batch: pa.RecordBatch, tests: Benchmark) -> list[pa.Array]:
    out = []
    earlier = zip(*(batch[c].to_pylist() for c in ("_passages", "_items", "_longest")), strict=True)
    for _, texts in text_chunks(batch, lower=True, size=SHARD_BYTES):
        words, bounds = word_hashes(texts, ALPHANUMERIC)
        windows, places = tests.find(words, bounds)
        order = np.argsort(places, kind="stable")
        windows, places = windows[order], places[order]
        cuts = np.searchsorted(places, bounds)
        for i in range(len(texts)):
            passages, items, longest = next(earlier)
            mine, at = windows[cuts[i] : cuts[i + 1]], places[cuts[i] : cuts[i + 1]] - bounds[i]
            total = int(bounds[i + 1] - bounds[i])
            if len(mine) or passages:
                old = np.array(passages, np.int64).reshape(-1, 2)
                hit = covered(np.r_[at, old[:, 0]], np.r_[tests.lengths[mine], old[:, 1] - old[:, 0]], total)
                passages = np.flatnonzero(np.diff(np.r_[False, hit, False])).tolist()
                items = sorted({*items, *tests.item_ids[np.unique(tests.items[mine])]})
            if len(mine):
                longest = max(longest, _longest(tests.starts[mine], at, tests.lengths[mine]))
            out.append((total, sum(passages[1::2]) - sum(passages[::2]), passages, items, longest))
    types = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.int64())
    return [pa.array(c, t) for c, t in zip(zip(*out, strict=True) if out else [()] * 5, types, strict=True)]


def is_contaminated(one_word_in: int = ONE_WORD_IN) -> Column:
    return (F.col("n_hit") > 0) & (F.col("n_hit") * one_word_in >= F.col("n_words"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document shares with the benchmark, and whether it should go."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return match_benchmark(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        "longest_match",
    )
