"""Character spans of pattern matches, found with SQL functions only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start: bigint, end: bigint, match: string>>"


def no_spans() -> Column:
    return F.array().cast(SPAN)


def match_spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as (start, end, match), in code points, end exclusive.

    The text between the matches gives their positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(
        F.split(text, pattern, -1),
        found,
        lambda gap, match: F.struct(F.length(gap).cast("bigint").alias("gap"), match.alias("match")),
    )
    start = F.struct(F.lit(0).cast("bigint").alias("at"), no_spans().alias("spans"))

    def step(done: Column, piece: Column) -> Column:
        first = done["at"] + piece["gap"]
        last = first + F.length(piece["match"])
        span = F.struct(first.alias("start"), last.alias("end"), piece["match"].alias("match"))
        return F.struct(last.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    walk = F.aggregate(F.filter(pieces, lambda p: p["match"].isNotNull()), start, step, lambda d: d["spans"])
    return F.when(text.rlike(pattern), walk).otherwise(no_spans())


def ordered_spans(kinds: dict[str, Column], by_start: bool) -> Column:
    """Spans of several kinds as (kind, start, end) structs in one order.

    ``by_start`` orders by start, then kind as listed; else by kind as listed, then start.
    """
    def tagged(rank: int, kind: str, spans: Column) -> Column:
        def tag(s: Column) -> Column:
            key = [s["start"], F.lit(rank)] if by_start else [F.lit(rank).cast("bigint"), s["start"]]
            return F.struct(
                key[0].cast("bigint").alias("first"), key[1].cast("bigint").alias("second"),
                F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
            )
        return F.transform(spans, tag)

    return F.array_sort(reduce(F.concat, [tagged(i, k, s) for i, (k, s) in enumerate(kinds.items())]))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` for each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
