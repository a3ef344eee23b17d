"""Compress vectors into short codes: each part of a vector becomes the number of its nearest entry.

The codebooks are fitted like cluster centres, in rounds of assigning and averaging, and the
result is exactly that of comparing every part with every entry.  The comparisons are saved by
trees of balls over the parts.  Each ball keeps the count and the sum of its points.  On the
way down a ball inherits the entries that can still be nearest to one of its points; once a
single one is left, the ball belongs to it as a whole and no point is looked at.

The trees are built once, from the middle: a few anchors far from each other gather the points
nearest to them, each such group is split in the same way, and the groups are joined pairwise
into larger balls.  Blocks of vectors have trees of their own, so the work is spread and a lost
block can be built again.
"""

from __future__ import annotations

import hashlib
import math
import pickle
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowlens.llm.tables import stored
from flowlens.llm.vectors import complete_vectors, matrix, whole_numbers
from flowlens.operators.joins import broadcast_if_small

PARTS, ENTRIES, ROUNDS = 8, 16, 6
# Vectors that share trees, and points that a ball keeps without being split.
BLOCK_ROWS, LEAF_POINTS = 4096, 48
# Whole-number form of embeddings.  Within the bound, squared distances fit 64 bits.
SCALE, BOUND = 4096, 1 << 28
# Centres and radii are doubles, so balls are taken to be larger by this share.
ROUNDING = 1e-9


def split_parts(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Vectors cut into consecutive parts: an array (part, vector, place).

    Where the length is no multiple of ``parts``, the last places of some parts are zero.
    """
    cuts = part_cuts(vectors.shape[1], parts)
    out = np.zeros((parts, len(vectors), max(1, int(np.diff(cuts).max()))), np.int64)
    for part, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
        out[part, :, : b - a] = vectors[:, a:b]
    return out


def part_cuts(length: int, parts: int) -> np.ndarray:
    return np.arange(parts + 1) * length // parts


@dataclass
class Ball:
    """Points (by number) around their mean; a ball that was split has two children."""

    members: np.ndarray
    centre: np.ndarray
    radius: float
    children: tuple[Ball, ...] = ()


def ball(points: np.ndarray, members: np.ndarray, children: tuple[Ball, ...] = ()) -> Ball:
    own = points[members]
    centre = own.mean(axis=0)
    return Ball(members, centre, math.sqrt(((own - centre) ** 2).sum(axis=1).max()), children)


def anchored_groups(points: np.ndarray, members: np.ndarray, count: int) -> list[np.ndarray]:
    """Deal points to at most ``count`` anchors, each the point that was farthest from all before it.

    A point can only prefer a new anchor that is less than twice as far from its old anchor as
    the point itself, so most distances are never computed.
    """
    own = points[members].astype(float)
    anchors = [own[0]]
    owner = np.zeros(len(own), int)
    distance = np.sqrt(((own - own[0]) ** 2).sum(axis=1))
    while len(anchors) < count and distance.max() > 0:
        new = own[distance.argmax()]
        gaps = np.sqrt(((np.array(anchors) - new) ** 2).sum(axis=1))
        asked = np.flatnonzero(2 * distance > gaps[owner])
        found = np.sqrt(((own[asked] - new) ** 2).sum(axis=1))
        closer = found < distance[asked]
        owner[asked[closer]], distance[asked[closer]] = len(anchors), found[closer]
        anchors.append(new)
    order = np.argsort(owner, kind="stable")
    return [g for g in np.split(members[order], np.cumsum(np.bincount(owner))[:-1]) if len(g)]


def joined(points: np.ndarray, balls: list[Ball]) -> Ball:
    """Join balls pairwise, always the two that fit into the smallest common ball."""
    balls = list(balls)
    while len(balls) > 1:
        centres, radii = np.array([b.centre for b in balls]), np.array([b.radius for b in balls])
        apart = np.sqrt(((centres[:, None] - centres) ** 2).sum(axis=2))
        common = np.maximum((apart + radii[:, None] + radii) / 2, np.maximum(radii[:, None], radii))
        np.fill_diagonal(common, np.inf)
        i, j = sorted(divmod(int(common.argmin()), len(balls)))
        right, left = balls.pop(j), balls.pop(i)
        balls.append(ball(points, np.concatenate([left.members, right.members]), (left, right)))
    return balls[0]


def grow(points: np.ndarray, members: np.ndarray) -> Ball:
    """The tree over some points, built from the middle outwards."""
    whole = ball(points, members)
    if len(members) <= LEAF_POINTS or not whole.radius:
        return whole
    groups = anchored_groups(points, members, math.ceil(math.sqrt(len(members))))
    return joined(points, [grow(points, g) for g in groups]) if len(groups) > 1 else whole


@dataclass
class Forest:
    """The trees of one block, one for each part, as arrays over all balls."""

    points: np.ndarray  # (part, point, place), in the order of the leaves
    rows: np.ndarray  # (part, point): the vector that a point comes from
    part: list = field(default_factory=list)
    first: list = field(default_factory=list)  # a ball's points are first:last of its part
    last: list = field(default_factory=list)
    left: list = field(default_factory=list)  # children, -1 without
    right: list = field(default_factory=list)
    radius: list = field(default_factory=list)
    centre: list = field(default_factory=list)
    total: list = field(default_factory=list)  # sums of a ball's points

    def add(self, part: int, ball: Ball, first: int) -> int:
        at = len(self.part)
        last = first + len(ball.members)
        fields = (self.part, self.first, self.last, self.left, self.right, self.radius, self.centre, self.total)
        values = (part, first, last, -1, -1, ball.radius, ball.centre, self.points[part, first:last].sum(axis=0))
        for column, value in zip(fields, values, strict=True):
            column.append(value)
        if ball.children:
            left, right = ball.children
            self.left[at] = self.add(part, left, first)
            self.right[at] = self.add(part, right, first + len(left.members))
        return at


def plant(parts: np.ndarray) -> Forest:
    """Build the trees over the parts of a block of vectors."""
    trees = [grow(points, np.arange(len(points))) for points in parts]
    rows = np.array([tree.members for tree in trees])
    forest = Forest(np.take_along_axis(parts, rows[:, :, None], axis=1).astype(np.int32), rows.astype(np.int32))
    for part, tree in enumerate(trees):
        forest.add(part, tree, 0)
    for name, column in vars(forest).items():
        setattr(forest, name, np.asarray(column))
    return forest


def assign(forest: Forest, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find every point's nearest entry, the lower number on ties.

    Returns the balls with one owner and their entries, and an array (part, point) with the
    entries of all other points and -1 for the points of those balls.
    """
    apart = np.ones(book.shape[:2], bool)  # equal entries: only the first can own anything
    for part, entries in enumerate(book):
        apart[part] = np.isin(np.arange(len(entries)), np.unique(entries, axis=0, return_index=True)[1])
    balls = np.flatnonzero(forest.first == 0)
    balls = balls[np.unique(forest.part[balls], return_index=True)[1]]
    able = apart[forest.part[balls]]
    owned, owners = [np.empty(0, int)], [np.empty(0, int)]
    nearest = np.full(forest.rows.shape, -1)
    while len(balls):
        away = np.sqrt(((forest.centre[balls][:, None] - book[forest.part[balls]]) ** 2).sum(axis=2))
        least = np.where(able, away, np.inf).min(axis=1)
        reach = least + 2 * forest.radius[balls]
        able &= away <= (reach + ROUNDING * (reach + 1))[:, None]
        single = able.sum(axis=1) == 1
        owned.append(balls[single])
        owners.append(able[single].argmax(axis=1))
        balls, able = balls[~single], able[~single]
        leaf = forest.left[balls] < 0
        _compare_points(forest, book, balls[leaf], able[leaf], nearest)
        balls, able = balls[~leaf], able[~leaf]
        balls, able = np.concatenate([forest.left[balls], forest.right[balls]]), np.concatenate([able, able])
    return np.concatenate(owned), np.concatenate(owners), nearest


def _compare_points(forest: Forest, book: np.ndarray, balls: np.ndarray, able: np.ndarray, nearest: np.ndarray) -> None:
    """Set ``nearest`` for the points of some balls, out of the entries that each ball still has."""
    if not len(balls):
        return
    sizes = forest.last[balls] - forest.first[balls]
    ball_of = np.repeat(np.arange(len(balls)), sizes)
    point = np.arange(len(ball_of)) - np.repeat(np.cumsum(sizes) - sizes - forest.first[balls], sizes)
    part = forest.part[balls][ball_of]
    which, entry = np.nonzero(able[ball_of])
    distance = ((forest.points[part[which], point[which]] - book[part[which], entry]) ** 2).sum(axis=1)
    begins = np.flatnonzero(np.diff(which, prepend=-1))
    least = np.repeat(np.minimum.reduceat(distance, begins), np.diff(begins, append=len(which)))
    hits = np.flatnonzero(distance == least)
    hits = hits[np.diff(which[hits], prepend=-1) > 0]
    nearest[part, point] = entry[hits]


def entry_sums(forest: Forest, book: np.ndarray) -> np.ndarray:
    """For each part and entry, the sum of the points it owns and, in the last place, their number."""
    parts, entries, width = book.shape
    out = np.zeros((parts * entries, width + 1), np.int64)
    balls, owners, nearest = assign(forest, book)
    counts = forest.last[balls] - forest.first[balls]
    np.add.at(out, forest.part[balls] * entries + owners, np.c_[forest.total[balls], counts])
    part, point = np.nonzero(nearest >= 0)
    np.add.at(out, part * entries + nearest[part, point], np.c_[forest.points[part, point], np.ones(len(part), int)])
    return out


def encode(forest: Forest, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's entries (vector, part), and its squared distance from them."""
    balls, owners, nearest = assign(forest, book)
    for ball, owner in zip(balls, owners, strict=True):
        nearest[forest.part[ball], forest.first[ball] : forest.last[ball]] = owner
    part = np.arange(len(book))[:, None]
    errors = ((forest.points - book[part, nearest]) ** 2).sum(axis=2)
    codes, error = np.empty(forest.rows.shape[::-1], np.uint8), np.zeros(forest.rows.shape[1], np.int64)
    codes[forest.rows, part] = nearest
    for rows, errors_of_part in zip(forest.rows, errors, strict=True):
        error[rows] += errors_of_part
    return codes, error


def planted(df: DataFrame, column: str, parts: int) -> DataFrame:
    """Blocks of rows with the trees over their vectors: columns rows and forest."""
    others = df.drop(column)
    schema = f"rows array<{others.schema.simpleString()}>, forest binary"

    def blocks(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(at, BLOCK_ROWS)
                forest = pickle.dumps(plant(split_parts(matrix(batch[column]), parts)))
                kept = pa.Table.from_batches([batch]).drop_columns(column).combine_chunks().to_struct_array().combine_chunks()
                rows = pa.ListArray.from_arrays(pa.array([0, len(kept)], pa.int32()), kept)
                yield pa.RecordBatch.from_arrays([rows, pa.array([forest], pa.binary())], ["rows", "forest"])

    return df.mapInArrow(blocks, schema)


def fit_books(blocks: DataFrame, book: np.ndarray, rounds: int) -> np.ndarray:
    """Move the entries (part, entry, place) to the means of their points, rounded down, again and again.

    An entry without points stays where it is.
    """
    for _ in range(rounds):

        def sums(batches, book=book):
            total = np.zeros((book.shape[0] * book.shape[1], book.shape[2] + 1), np.int64)
            for batch in batches:
                for forest in batch["forest"]:
                    total += entry_sums(pickle.loads(forest.as_py()), book)
            yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size, dtype=np.int32), "total": total.ravel()})

        found = blocks.select("forest").mapInArrow(sums, "cell int, total bigint").groupBy("cell").agg(F.sum("total").alias("total"))
        totals = np.zeros(book[:, :, 0].size * (book.shape[2] + 1), np.int64)
        for cell, total in found.collect():
            totals[cell] = total
        totals = totals.reshape(*book.shape[:2], -1)
        counts = totals[:, :, -1:]
        book = np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), book)
    return book


def compress(
    df: DataFrame, column: str, key: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, list[np.ndarray]]:
    """Replace a column of whole-number vectors by ``code`` and ``error``; also returns each part's codebook.

    Vectors must be complete and of one length, and their entries below 2**28.  A code has one
    byte for each part, so there can be at most 256 entries.  The first codebooks are the vectors
    with the smallest ``key`` (nulls last, ties by vector); fewer vectors make fewer entries.
    Repeated rows count each time.  Input columns named code or error are replaced.
    """
    df = df.drop("code", "error")
    first = df.orderBy(F.asc_nulls_last(key), column).select(column).limit(entries).collect()
    kept = df.drop(column)
    schema = StructType([*kept.schema.fields, *StructType.fromDDL("code binary, error bigint").fields])
    if not first:
        return df.sparkSession.createDataFrame([], schema), []
    vectors = np.array([row[0] for row in first], np.int64)
    blocks = stored(planted(df, column, parts))
    book = fit_books(blocks, split_parts(vectors, parts), rounds)

    def codes(batches):
        for batch in batches:
            for rows, forest in zip(batch["rows"], batch["forest"], strict=True):
                found, error = encode(pickle.loads(forest.as_py()), book)
                columns = [*rows.values.flatten(), pa.array([row.tobytes() for row in found], pa.binary()), pa.array(error)]
                yield pa.RecordBatch.from_arrays(columns, schema.fieldNames())

    sizes = np.diff(part_cuts(vectors.shape[1], parts))
    return blocks.mapInArrow(codes, schema), [own[:, :size] for own, size in zip(book, sizes, strict=True)]


def coded_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as eight entry numbers, with its error and the error of its whole label."""
    embeddings = complete_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "embedding")
    coded, books = compress(embeddings.select("vec_id", "label", whole_numbers("embedding", SCALE, BOUND).alias("x")), "x", "vec_id")
    coded = stored(coded)
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    errors = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(broadcast_if_small(errors), F.col("label").eqNullSafe(F.col("same")), "left").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
