"""Find passages that documents share, with sparse suffix arrays.

Of each text only the suffixes at minimisers are kept: places whose short run of words has
the smallest hash among its neighbours.  Every long passage holds one, at the same words in
all of its copies.  Kept suffixes are sorted and compared with their neighbours, and matches
are extended to the right and to the left.  Copies that are neighbours in neither order, as
others share more on one side, are found by hashes of the windows around a minimiser.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.sketches import count_keys, deal_blocks, totals_of
from flowlens.llm.tables import stored
from flowlens.llm.words import mix, sorted_unique, text_chunks, whole_windows, window_hashes, word_hashes

# A passage of LEAST_WORDS holds a minimiser, since RUN_WORDS + NEIGHBOURS - 1 is not more.
LEAST_WORDS, RUN_WORDS, NEIGHBOURS = 50, 12, 24
# A place that occurs more than 2^PIECE_DIGITS times is compared in pieces of about that size, and then
# one window of each kind from every piece with those of the other pieces.
PIECE_DIGITS = 16


def minimisers(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first words of the runs chosen in the texts.

    Only neighbours within one text are compared, so the choice does not depend on the order of texts.
    """
    runs, first = window_hashes(words, RUN_WORDS), whole_windows(bounds, RUN_WORDS + NEIGHBOURS - 1)
    if not len(first):
        return runs[:0], np.empty(0, np.int64)
    near = np.lib.stride_tricks.sliding_window_view(runs, NEIGHBOURS)
    at = sorted_unique(near.argmin(axis=1)[first] + first)
    return runs[at], at


def _common(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many leading words two rows of contexts share; 0 marks the end of a text."""
    same = (one == other) & (one != 0)
    return np.where(same.all(axis=1), same.shape[1], (~same).argmax(axis=1))


def _windows(keys: np.ndarray, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The windows of words around each row's minimiser: words on the left, rows and hashes, by hash.

    A window is as long as a context and holds the minimiser's whole run.
    """
    size = right.shape[1]
    places = np.arange(2 * size, dtype=np.uint64)
    factors = mix(places, places) | np.uint64(1)
    after, before = factors[:size], factors[size:]
    sums = mix(keys.view(np.uint64), keys.view(np.uint64))
    for i in range(size):
        sums += right[:, i] * after[i]
    for n in range(size - RUN_WORDS + 1):
        whole = right[:, size - n - 1] != 0
        if n:
            sums += left[:, n - 1] * before[n - 1] - right[:, size - n] * after[size - n]
            whole &= left[:, n - 1] != 0
        rows = np.flatnonzero(whole)
        rows = rows[np.argsort(sums[rows])]
        yield n, rows, sums[rows]


def shared_passages(docs: DataFrame, least: int = LEAST_WORDS, piece_digits: int = PIECE_DIGITS) -> DataFrame:
    """Passages of ``least`` or more words that also stand elsewhere: (doc_id, start, end) in words.

    A find can join overlapping passages that stand in different places; not all are merged here.  Null and shorter texts share nothing; repeated
    rows share everything.
    """
    blocks = deal_blocks(docs)
    shards = blocks.shards
    sides = f"S{4 * least}"

    def keys_of(table: pa.Table) -> np.ndarray:
        found = [minimisers(*word_hashes(texts))[0] for _, texts in text_chunks(table)]
        return np.concatenate([np.empty(0, np.uint64), *found])

    def suffixes(table: pa.Table, answers: pa.Table) -> pa.Table:
        totals, done, out = totals_of(keys_of(table), answers, shards), 0, []
        ids = table["doc_id"].combine_chunks()
        first_row = 0
        for _, texts in text_chunks(table):
            words, bounds = word_hashes(texts)
            keys, at = minimisers(words, bounds)
            counts, done = totals[done : done + len(keys)], done + len(keys)
            keys, at, counts = keys[counts > 1], at[counts > 1], counts[counts > 1]
            text = np.searchsorted(bounds, at, side="right") - 1
            short = np.r_[(words >> np.uint64(32)).astype(np.uint32) | 1, np.uint32(0)]
            right, left = at[:, None] + np.arange(least), at[:, None] - 1 - np.arange(least)
            right = short[np.where(right < bounds[text + 1][:, None], right, len(words))]
            left = short[np.where(left >= bounds[text][:, None], left, len(words))]
            pieces = np.uint64(1) << np.maximum(counts.astype(np.int64) - piece_digits, 0).astype(np.uint64)
            piece = (keys + (at.astype(np.uint64) * np.uint64(2654435761) >> np.uint64(16)) % pieces) % np.uint64(shards)
            columns = [
                pa.array(piece.astype(np.int32)), pa.array(keys.view(np.int64)), ids.take(pa.array(text + first_row)),
                pa.array(at - bounds[text]), pa.array(pieces > 1),
            ]
            contexts = [pa.array([row.tobytes() for row in side], pa.binary()) for side in (left, right)]
            out.append(pa.table([*columns, *contexts], ["piece", "key", "doc_id", "at", "split", "left", "right"]))
            first_row += len(texts)
        return pa.concat_tables(out) if out else None

    def compare(table: pa.Table) -> pa.Table:
        keys, at = table["key"].to_numpy(), table["at"].to_numpy()
        left, right = (
            np.frombuffer(b"".join(table[c].to_pylist()), np.uint32).reshape(-1, least) for c in ("left", "right")
        )
        split = table["split"].to_numpy()
        fewest, most = np.full(len(keys), least), np.full(len(keys), -1)
        kinds, kind_rows, kind_starts = [], [], []
        for n, held, hashes in _windows(keys, left, right):
            same = np.flatnonzero(hashes[1:] == hashes[:-1])
            first = np.setdiff1d(np.flatnonzero(split[held]), same + 1, assume_unique=True)
            kinds.append(hashes[first])
            kind_rows.append(held[first])
            kind_starts.append(at[held[first]] - n)
            held = held[np.concatenate([same, same + 1])]
            fewest[held], most[held] = np.minimum(fewest[held], n), n
        repeated = np.flatnonzero(most >= 0)
        rows, starts = [repeated], [at[repeated] - most[repeated]]
        ends = [at[repeated] - fewest[repeated] + least]
        for side in (right, left):
            order = np.lexsort((np.ascontiguousarray(side.astype(">u4")).view(sides).ravel(), keys))
            one, two = order[:-1], order[1:]
            one, two = one[keys[one] == keys[two]], two[keys[one] == keys[two]]
            before, after = _common(left[one], left[two]), _common(right[one], right[two])
            long = before + after >= least
            for place in (one[long], two[long]):
                rows.append(place)
                starts.append(at[place] - before[long])
                ends.append(at[place] + after[long])
        kinds, kind_starts = np.concatenate(kinds), np.concatenate(kind_starts)
        ids = table["doc_id"].combine_chunks().take(pa.array(np.concatenate(rows + kind_rows)))
        starts, ends = np.concatenate([*starts, kind_starts]), np.concatenate([*ends, kind_starts + least])
        windows = pa.concat_arrays([pa.nulls(len(starts) - len(kinds), pa.int64()), pa.array(kinds.view(np.int64))])
        return pa.table([ids, pa.array(starts), pa.array(ends), windows], ["doc_id", "start", "end", "window"])

    totals = count_keys(blocks, keys_of)
    kept = blocks.docs.groupBy("_block").cogroup(totals.groupBy("_block")).applyInArrow(
        suffixes, "piece int, key bigint, doc_id bigint, at bigint, split boolean, left binary, right binary"
    )
    found = stored(kept.groupBy("piece").applyInArrow(compare, "doc_id bigint, start bigint, end bigint, window bigint"))
    # A window comes at most once from each piece, so these groups stay small.
    across = found.where("window IS NOT NULL").groupBy("window").agg(F.collect_list(F.struct("doc_id", "start", "end")).alias("held"))
    across = across.where(F.size("held") > 1).select(F.inline("held"))
    return found.where("window IS NULL").select("doc_id", "start", "end").union(across)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share passages of 50 or more words, with the merged passages in word offsets."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = shared_passages(docs).groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("found"))
    merged = F.expr(
        "aggregate(found, cast(array() as array<struct<start: bigint, end: bigint>>), (done, s) -> "
        "if(size(done) > 0 and s.start <= element_at(done, -1).end, "
        "concat(slice(done, 1, size(done) - 1), array(struct(element_at(done, -1).start as start, "
        "greatest(element_at(done, -1).end, s.end) as end))), concat(done, array(s))))"
    )
    return found.select("doc_id", merged.alias("passages")).withColumn(
        "n_shared", F.aggregate("passages", F.lit(0).cast("bigint"), lambda t, s: t + s["end"] - s["start"])
    )
