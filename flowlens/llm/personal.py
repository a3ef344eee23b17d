"""Find personal data in texts: fixed formats, and what boosted trees judge to be alike.

Generators propose every span that could be a number or address of a person.  Gradient
boosted trees, trained on proposals of which the fixed formats confirm some, score each one
by its format and the words around it.  A calibrated threshold decides which are added.
Everything runs as SQL functions; the trees become one expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.spans import match_spans, no_spans, ordered_spans, spans_text
from flowlens.sources.tables import stored_table

# \G lets a match begin where the last one ended; otherwise it begins with its first character.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"
IP = r"(?:\G|(?<![0-9]))[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"
CARD = r"[0-9](?:[\x20-]?[0-9]){15,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
NUMBER = r"[+(]?[0-9][0-9\x20().:/-]{5,40}[0-9]"
ADDRESS = r"(?<![^\s<>])[^\s@<>]{1,64}(?:@|\(at\))[^\s@<>]{1,255}"
CONTEXT_CHARS = 24
CONTEXT = r"(?i)phone|tel|call|fax|mobile|card|visa|iban|account|mail|contact|passport|ssn|server"
PRECISION = 0.95


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a digit string passes the Luhn check."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.coalesce(d.try_cast("int"), F.lit(0)) * (1 + i % 2))
    return F.aggregate(places, F.lit(0), lambda t, d: t + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def _small_parts(address: Column) -> Column:
    return F.forall(F.split(address, r"\."), lambda p: F.coalesce(p.try_cast("decimal(38,0)") <= 255, F.lit(False)))


def base_spans(text: Column) -> dict[str, Column]:
    """Spans of the fixed formats by kind."""
    cards = F.filter(match_spans(text, CARD), lambda s: (F.length(_digits(s["match"])) <= 19) & _luhn(_digits(s["match"])))
    phones = F.filter(match_spans(text, PHONE), lambda s: F.length(_digits(s["match"])).between(8, 15))
    return {
        "email": match_spans(text, EMAIL),
        "ip": F.filter(match_spans(text, IP), lambda s: _small_parts(s["match"])),
        "card": cards,
        "phone": phones,
    }


def _features(text: Column, span: Column) -> Column:
    """Format and context of a proposed span as numbers."""
    match = span["match"]
    before = F.substring(text, F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)).cast("int") + 1, F.lit(CONTEXT_CHARS))
    count = lambda pattern: F.length(match) - F.length(F.regexp_replace(match, pattern, ""))
    values = [
        F.length(match), count("[0-9]"), count(r"\."), count("[ -]"), count("[()]"), count("@"), count("[:/]"),
        match.startswith("+").cast("int"), before.rlike(CONTEXT).cast("int"),
    ]
    return F.array(*[v.cast("double") for v in values])


def _tree_value(node, features: Column) -> Column:
    if node.subtreeDepth() == 0:
        return F.lit(node.prediction())
    split = node.split()
    left, right = _tree_value(node.leftChild(), features), _tree_value(node.rightChild(), features)
    return F.when(features[split.featureIndex()] <= split.threshold(), left).otherwise(right)


def proposals(text: Column) -> Column:
    return F.concat(match_spans(text, NUMBER), match_spans(text, ADDRESS))


def labelled_proposals(docs: DataFrame) -> DataFrame:
    """How many proposals of all documents have the same features and label (1: a fixed format confirms them)."""
    seen = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    known = reduce(F.concat, base_spans(F.col("text")).values())
    rows = seen.select("text", known.alias("known"), F.explode(proposals(F.col("text"))).alias("s")).select(
        _features(F.col("text"), F.col("s")).alias("features"),
        F.exists("known", lambda k: (k["start"] == F.col("s.start")) & (k["end"] == F.col("s.end"))).cast("double").alias("label"),
    )
    return rows.groupBy("features", "label").agg(F.count(F.lit(1)).alias("n"))


def fit_scores(docs: DataFrame):
    """A function from a proposal's features to whether it is personal, or None.

    Learns from the proposals of all documents; equal ones are one row with a weight.  The
    threshold is the lowest score from which on the fixed formats confirm ``PRECISION`` of the
    proposals.  There is no function when they confirm all proposals or none.
    """
    rows = stored_table(labelled_proposals(docs), "proposals").withColumn("features", array_to_vector("features"))
    if rows.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=1, weightCol="n").fit(rows)
    trees = [(w, t._call_java("rootNode")) for w, t in zip(model.treeWeights, model.trees, strict=True)]

    def score(features: Column) -> Column:
        return reduce(lambda a, b: a + b, [_tree_value(root, features) * weight for weight, root in trees])

    scored = rows.select(F.round(score(vector_to_array("features")), 2).alias("score"), "label", "n")
    steps = scored.groupBy("score").agg(F.sum("n").alias("n"), F.sum(F.col("label") * F.col("n")).alias("hits")).orderBy(F.desc("score")).collect()
    threshold, total, hits = None, 0, 0
    for step in steps:
        total, hits = total + step["n"], hits + step["hits"]
        if hits >= PRECISION * total:
            threshold = step["score"]
    return None if threshold is None else lambda features: score(features) >= threshold - 0.005


def find_personal(docs: DataFrame) -> DataFrame:
    """Add ``found_<kind>`` for email, ip, card and phone, and ``found_other`` for what the trees add.

    Each is an array of (start, end, match) in code points.  Null and empty texts have none;
    repeated rows are searched alike.
    """
    personal = fit_scores(docs.select("text"))
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.withColumns({f"found_{kind}": spans for kind, spans in base_spans(text).items()})
    if not personal:
        return found.withColumn("found_other", no_spans())
    known = reduce(F.concat, [F.col(f"found_{k}") for k in ("email", "ip", "card", "phone")])
    overlaps = lambda s: F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    return found.withColumn(
        "found_other", F.filter(proposals(text), lambda s: ~overlaps(s) & personal(_features(text, s)))
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the base spans, and all spans."""
    found = find_personal(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    base = {k: F.col(f"found_{k}") for k in ("email", "ip", "card", "phone")}
    return found.select(
        "doc_id",
        *[F.size(spans).cast("bigint").alias(f"n_{kind}") for kind, spans in base.items()],
        F.sha2(spans_text(ordered_spans(base, by_start=False)), 256).alias("base_sha256"),
        spans_text(ordered_spans(base | {"other": F.col("found_other")}, by_start=False)).alias("spans"),
    )
