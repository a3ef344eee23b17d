"""Find secrets in texts by rules, checking only documents that a trigram index lets through.

Each rule's regular expression gives a Boolean query over trigrams: every match of one of
its branches must hold all trigrams of that branch.  The inverted index keeps, for each
segment of document slots, one bitmap of documents per trigram.  Bitmaps are intersected
within a branch and united over branches; only documents left in are searched with the
expression.  A rule without mandatory trigrams searches every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.spans import match_spans, no_spans, ordered_spans, spans_text


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and a length that a group of the match must have."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # Runs of 24 or more: shorter runs cannot hold a match, so they need no span of their own.
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
# Formats that services publish for their keys.
EXTRA_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("code_host", r"ghp_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
# More trigrams than this narrow a branch no further in practice.
TRIGRAMS_PER_BRANCH = 4
SEGMENT = 32_768  # documents in one bitmap, fixed by Spark's bitmap functions
BITMAP_BYTES = SEGMENT // 8
BROADCAST_BYTES = 64 << 20


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Branches of lower-case trigrams, one of which every match holds in full.

    None means that some match may hold no trigram, so that every text has to be searched.
    """
    repeats = {"MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"}

    def walk(items, branches: list[tuple[str, ...]]) -> list[tuple[str, ...]]:
        # A branch is the literal runs that a match must hold; the last one may still grow.
        for op, arg in items:
            name = str(op)
            if name == "LITERAL":
                branches = [(*b[:-1], b[-1] + chr(arg).lower()) for b in branches]
            elif name == "SUBPATTERN":
                branches = walk(arg[3], branches)
            elif name == "BRANCH":
                branches = [b for option in arg[1] for b in walk(option, branches)]
            elif name in repeats and arg[0] > 0:
                branches = [(*b, "") for b in walk(arg[2], branches)]
            else:
                branches = [(*b, "") for b in branches]
        return branches

    out = []
    for runs in walk(re._parser.parse(pattern), [("",)]):
        grams = sorted({run[i : i + 3] for run in runs for i in range(len(run) - 2)})
        if not grams:
            return None
        out.append(frozenset(grams[:TRIGRAMS_PER_BRANCH]))
    return sorted(set(out), key=sorted)


def _slot(column: str, slots: int) -> Column:
    """A document's place in the bitmaps; documents that share one only cause extra searches."""
    return F.pmod(F.xxhash64(column), F.lit(slots))


def candidate_bitmaps(docs: DataFrame, rules: tuple[Rule, ...], slots: int) -> DataFrame:
    """One row per segment: for each rule, a bitmap of the documents that may match it."""
    spark = docs.sparkSession
    terms = [
        (rule.kind, branch, gram, len(grams))
        for rule in rules
        for branch, grams in enumerate(trigram_query(rule.pattern) or [])
        for gram in grams
    ]
    needed = spark.createDataFrame(terms, "kind string, branch int, gram string, needed int")
    grams = sorted({t[2] for t in terms})
    slot = _slot("doc_id", slots)
    seen = docs.select(slot.alias("slot"), F.lower("text").alias("low")).select(
        "slot", F.explode(F.array_compact(F.array(*[F.when(F.contains("low", F.lit(g)), F.lit(g)) for g in grams]))).alias("gram")
    )
    postings = seen.groupBy(F.floor(F.col("slot") / SEGMENT).alias("segment"), "gram").agg(
        F.bitmap_construct_agg(F.col("slot") % SEGMENT).alias("docs")
    )
    branches = (
        postings.join(F.broadcast(needed), "gram")
        .groupBy("segment", "kind", "branch", "needed")
        .agg(F.bitmap_and_agg("docs").alias("docs"), F.count(F.lit(1)).alias("held"))
        .where("held = needed")
    )
    return (
        branches.groupBy("segment", "kind")
        .agg(F.bitmap_or_agg("docs").alias("docs"))
        .groupBy("segment")
        .agg(F.map_from_entries(F.collect_list(F.struct("kind", "docs"))).alias("candidates"))
    )


def _in_bitmap(bitmap: Column, place: Column) -> Column:
    byte = F.hex(F.substring(bitmap, F.floor(place / 8).cast("int") + 1, F.lit(1)))
    bit = F.floor(F.conv(byte, 16, 10).cast("int") / F.pow(F.lit(2), place % 8)) % 2
    return F.coalesce(bit == 1, F.lit(False))


def _long_enough(spans: Column, rule: Rule) -> Column:
    return F.filter(spans, lambda s: F.length(F.regexp_extract(s["match"], rule.pattern, rule.group)) >= rule.least)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + EXTRA_RULES) -> DataFrame:
    """Add one column per rule, ``found_<kind>``: an array of (start, end, match) spans.

    Needs columns doc_id and text; other columns stay.  A null or empty text has no spans;
    null or repeated ids and repeated rows are searched like any others.
    """
    slots = max(1, docs.count())
    places = docs.withColumn("_slot", _slot("doc_id", slots))
    found = candidate_bitmaps(docs, rules, slots).withColumnRenamed("segment", "_segment").withColumnRenamed("candidates", "_candidates")
    if (slots // SEGMENT + 1) * BITMAP_BYTES * len(rules) <= BROADCAST_BYTES:
        found = F.broadcast(found)
    places = places.withColumn("_segment", F.floor(F.col("_slot") / SEGMENT)).join(found, "_segment", "left")
    text = F.coalesce(F.col("text"), F.lit(""))
    columns = {}
    for rule in rules:
        spans = match_spans(text, rule.pattern)
        if trigram_query(rule.pattern) is not None:
            held = _in_bitmap(F.col("_candidates")[rule.kind], F.col("_slot") % SEGMENT)
            spans = F.when(held, spans).otherwise(no_spans())
        columns[f"found_{rule.kind}"] = _long_enough(spans, rule) if rule.least else spans
    return places.withColumns(columns).drop("_slot", "_segment", "_candidates")


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + EXTRA_RULES) -> DataFrame:
    """Replace every secret in ``text`` by ``[kind]``; overlapping secrets go as one.

    The columns and rows of ``docs`` stay, and a null text stays null.
    """
    found = find_secrets(docs, rules)
    spans = ordered_spans({r.kind: F.col(f"found_{r.kind}") for r in rules}, by_start=True)
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("done"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        new = F.concat(state["done"], gap, F.lit("["), span["kind"], F.lit("]"))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] >= state["at"], new).otherwise(state["done"]).alias("done"),
        )

    rest = lambda state: F.concat(state["done"], F.substring(F.col("text"), (state["at"] + 1).cast("int"), F.length("text")))
    clean = F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(F.col("text"))
    return found.withColumn("text", clean).select(docs.columns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the base spans, and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs)
    base = {r.kind: F.col(f"found_{r.kind}") for r in BASE_RULES}
    every = base | {r.kind: F.col(f"found_{r.kind}") for r in EXTRA_RULES}
    return found.select(
        "doc_id",
        *[F.size(spans).cast("bigint").alias(f"n_{kind}") for kind, spans in base.items()],
        F.sha2(spans_text(ordered_spans(base, by_start=True)), 256).alias("base_sha256"),
        spans_text(ordered_spans(every, by_start=True)).alias("spans"),
    )
