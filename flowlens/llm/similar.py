"""Group documents whose sets of word shingles are alike, with a size-aware join.

Shingles are ordered from rare to frequent by estimated counts, so two alike sets must
share shingles near the front of that order.  Small sets are met through the fixed-size
subsets (pairs) of their front shingles; large sets, for which that would be too many,
through inverted lists of single front shingles.  The size that divides them is the one
with the least estimated work.  Shingles of one document only can match nothing and are left out.

Groups are found without comparing all of their members: everyone on a list is first
compared with one member, then with a few more; afterwards only members of different groups are.  A short
bitmap of each set bounds from below in how many shingles two sets differ, so almost all
pairs that cannot link are told apart on their list, and none that can is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.graphs import components
from flowlens.llm.sketches import count_keys, deal_blocks, totals_of
from flowlens.llm.tables import stored
from flowlens.llm.words import mix, sorted_unique, text_chunks, whole_windows, window_hashes, word_hashes

SHINGLE_WORDS, PERCENT = 5, 80
# Bitmaps have 64 bits in each word; they tell sets of up to about a thousand shingles apart.
BITMAP_WORDS = 8
MEMBER = ("node", "label", "n", "place", "alone", "bits")
# Sizes considered as the boundary between small and large sets.
BOUNDARIES = (0, 5, 10, 20, 40, 80, 160)
# With so many members of a list everyone on it is compared, turn by turn, before the rest.
CENTRES = (1, 8, 64)
# Comparing two whole sets takes about as long as writing so many rows.
PAIR_COST = 20
SETS = (
    "doc_id bigint, n_shingles bigint, node bigint, front array<bigint>, places array<int>, shingles array<bigint>, "
    "bits array<bigint>, subset_cost double, list_cost double"
)


def shingle_sets(table: pa.Table, size: int) -> list[np.ndarray]:
    """Distinct shingle hashes of each text, lower-cased; a shorter text is one shingle."""
    out = []
    for _, texts in text_chunks(table, lower=True):
        words, bounds = word_hashes(texts)
        hashes = window_hashes(words, size)
        for a, b in zip(bounds, bounds[1:], strict=False):
            short = 0 < b - a < size
            out.append(window_hashes(words[a:b], int(b - a)) if short else sorted_unique(hashes[a : max(a, b - size + 1)]))
    return out


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """For each of the bitmap's places, whether an odd number of shingles falls there."""
    places = shingles % np.uint64(64 * BITMAP_WORDS)
    return np.packbits(np.bincount(places.astype(np.int64), minlength=64 * BITMAP_WORDS) & 1).view(np.int64)


def _describe(sets: list[np.ndarray], totals: np.ndarray, percent: int) -> list[tuple]:
    """Size, identity and front shingles of each set."""
    rows, at = [], 0
    for shingles in sets:
        n = len(shingles)
        counts, at = totals[at : at + n], at + n
        if not n:
            rows.append((0, None, [], [], None, [], 0.0, 0.0))
            continue
        node = int(np.bitwise_xor.reduce(mix(shingles, shingles)) ^ np.uint64(n))
        reach = n + percent * -n // 100 + 2  # n - ceil(n * percent / 100) + 2
        front = np.lexsort((shingles, counts))[:reach]
        places = np.flatnonzero(counts[front] > 1)
        k, lists = len(places), 2.0 ** counts[front[places]]  # the shorter list bounds a pair's
        keep = k > 0 and n > 1
        rows.append(
            (
                n,
                node - (1 << 64) if node >> 63 else node,
                shingles[front[places]].view(np.int64) if keep else [],
                places if keep else [],
                shingles.view(np.int64) if keep else None,
                parity_bits(shingles) if keep else [],
                float((lists * np.arange(k - 1, -1, -1)).sum()),
                float(lists.sum()),
            )
        )
    return rows


def document_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    blocks = deal_blocks(docs)
    shards = blocks.shards
    names = [f.split()[0] for f in SETS.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int64())]
    kinds += [pa.list_(pa.int64()), pa.float64(), pa.float64()]

    def keys_of(table: pa.Table) -> np.ndarray:
        return np.concatenate([np.empty(0, np.uint64), *shingle_sets(table, size)])

    def describe(table: pa.Table, answers: pa.Table) -> pa.Table:
        sets = shingle_sets(table, size)
        totals = totals_of(np.concatenate([np.empty(0, np.uint64), *sets]), answers, shards)
        columns = zip(*_describe(sets, totals, percent), strict=True)
        return pa.table([table["doc_id"], *[pa.array(list(c), t) for c, t in zip(columns, kinds, strict=True)]], names)

    totals = count_keys(blocks, keys_of)
    return blocks.docs.groupBy("_block").cogroup(totals.groupBy("_block")).applyInArrow(describe, SETS)


def _boundary(sets: DataFrame) -> int:
    """The set size up to which pairs of front shingles are the cheaper way."""
    costs = sets.agg(
        *[
            (
                F.sum(F.when(F.col("n_shingles") <= b, F.col("subset_cost")).otherwise(0))
                + F.sum(F.when(F.col("n_shingles") * 100 > b * PERCENT, F.col("list_cost")).otherwise(0))
            ).alias(str(b))
            for b in BOUNDARIES
        ]
    ).first()
    return min(BOUNDARIES, key=lambda b: (costs[str(b)] or 0, b))


def _signatures(sets: DataFrame, boundary: int, percent: int) -> DataFrame:
    """Where sets can meet: rows (meet, node, n, place, alone, bits), with the number of unshared shingles."""
    small = F.expr(
        "flatten(transform(front, (t, i) -> transform(slice(front, i + 2, size(front)), "
        "(u, j) -> struct(xxhash64(t, u) as meet, places[i] as place))))"
    )
    reach = F.expr(f"n_shingles - ceil(n_shingles * {percent} / 100) + 1")
    large = F.filter(
        F.transform("front", lambda t, i: F.struct(t.alias("meet"), F.col("places")[i].alias("place"))),
        lambda s: s["place"] < reach,
    )
    nothing = F.array().cast("array<struct<meet: bigint, place: int>>")
    met = F.concat(
        F.when(F.col("n_shingles") <= boundary, small).otherwise(nothing),
        F.when(F.col("n_shingles") * 100 > boundary * percent, large).otherwise(nothing),
    )
    alone = F.col("places")[0].alias("alone")
    return sets.select("node", F.col("n_shingles").alias("n"), alone, "bits", F.explode(met).alias("m")).select(
        "m.meet", "node", "n", "m.place", "alone", "bits"
    )


def _can_link(percent: int) -> Column:
    """Whether sizes, places and bitmaps still allow enough common shingles.

    Shingles of one document only come first and are never shared.  Every place in which two
    bitmaps differ stands for at least one shingle that only one of the sets has.
    """
    before = F.least(F.col("place") - F.col("alone"), F.col("place2") - F.col("alone2"))
    most = before + F.least(F.col("n") - F.col("place"), F.col("n2") - F.col("place2"))
    sizes = F.col("n") + F.col("n2")
    apart = sum(F.bit_count(F.col("bits")[i].bitwiseXOR(F.col("bits2")[i])) for i in range(BITMAP_WORDS))
    return (most * (100 + percent) >= sizes * percent) & (apart * (100 + percent) <= sizes * (100 - percent))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose sets are alike enough."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    two = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    near = 100 * both >= percent * (F.size("x") + F.size("y") - both)
    return pairs.join(one, "a").join(two, "b").where(near).select("a", "b")


def _centres(here: DataFrame, number: int) -> DataFrame:
    """Up to ``number`` members of each list, the same ones on as many lists as possible."""
    order = F.xxhash64(F.lit(number), "node")
    part = F.pmod(F.xxhash64("node", F.lit(number)), F.lit(number))
    chosen = here.groupBy("meet", part.alias("part")).agg(F.min_by(F.struct(*MEMBER), order).alias("c"))
    return chosen.select("meet", "c.*")


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Labels after further links (a, b).  Only groups are joined up, however many links hold two together."""
    a, b = labels.toDF("a", "label_a"), labels.toDF("b", "label_b")
    named = links.join(a, "a", "left").join(b, "b", "left").select(F.coalesce("label_a", "a").alias("a"), F.coalesce("label_b", "b").alias("b"))
    joined = components(named.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    onward = joined.select(F.col("node").alias("label"), F.col("label").alias("onward"))
    moved = labels.join(onward, "label", "left").select("node", F.coalesce("onward", "label").alias("label"))
    return stored(moved.union(joined.join(labels, "node", "left_anti").select("node", "label")))


def link_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Groups of linked sets as (node, label); sets without links are left out."""
    met = _signatures(sets, _boundary(sets), percent)
    shared = met.groupBy("meet").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    rows = 20 * sets.count()  # about as many meetings as the sets have front shingles
    met = stored(met.join(shared, "meet", "left_semi"), rows)
    labels = sets.sparkSession.createDataFrame([], "node bigint, label bigint")
    for centres in (*CENTRES, None):
        here = met.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
        others = here if centres is None else _centres(here, centres)
        others = others.select("meet", *[F.col(c).alias(f"{c}2") for c in MEMBER])
        # Among all members each pair comes up twice; a centre has to meet both sides.
        apart = F.col("label") < F.col("label2") if centres is None else F.col("label") != F.col("label2")
        pairs = here.join(others, "meet").where(apart & _can_link(percent))
        pairs = stored(pairs.select(F.least("node", "node2").alias("a"), F.greatest("node", "node2").alias("b")).distinct(), rows)
        new = stored(_linked(pairs, sets, percent), PAIR_COST * pairs.count())
        if new.limit(1).count():
            labels = _merged(labels, new)
    return labels


def similar_groups(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """For each document (doc_id, text): ``n_shingles`` and ``component_id``.

    Two documents link when their common shingles are at least ``percent`` of all their
    shingles; component_id is the smallest doc_id reachable by links.  Documents without words
    link with nothing; repeated rows link like any equal texts.
    """
    found = stored(document_sets(docs, size, percent))
    sets = stored(
        found.where(F.size("front") > 0)
        .groupBy("node")
        .agg(*[F.first(c).alias(c) for c in ("n_shingles", "front", "places", "shingles", "bits", "subset_cost", "list_cost")])
    )
    labels = link_groups(sets, percent)
    firsts = found.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first"))
    named = firsts.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = named.groupBy("label").agg(F.min("first").alias("component_id"))
    groups = named.join(smallest, "label").select("node", "component_id")
    return found.join(groups, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
