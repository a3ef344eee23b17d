"""Merkle-tree fingerprints of documents, built with SQL functions only.

The leaves are pieces of clauses, cut where the words themselves say so, so that an edit
changes only the pieces near it, also in text without punctuation or spaces.  Clauses make
up paragraphs (lines), paragraphs make up sections, which end at blank lines, and sections
make up the root.  Equal roots mean equal texts; where roots differ, the differing branches
show the edited sections, paragraphs, clauses and pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Every split keeps or implies its separator, so that no two texts give one tree.
SECTION_END, PARAGRAPH_END, CLAUSE_END = r"(?<=\n\n)", r"(?<=\n)", r"(?<=[.,;:!?]) "
# A piece has LEAST to MOST characters, if its clause has as many, and ends before a marked token.
# A token ends after any character but a-z: after a space, or after each character of scripts without spaces.
LEAST, MOST, TOKEN_END = 16, 96, r"(?s)(?<=[^a-z])(?=.)"
PIECE = rf"(?s).{{{LEAST},{MOST}}}?(?=\n.{{{LEAST}}}|\z)|.{{1,{MOST}}}"
SHORT = 8  # hexadecimal digits of a leaf in a fingerprint
# Documents are put in order in runs of about this many, of which there are no more than MOST_RUNS.
RUN_ROWS, MOST_RUNS = 2000, 1023


def _joined(children: Column) -> Column:
    return F.sha2(F.array_join(children, ","), 256)


def _pieces(clause: Column) -> Column:
    """Cut a clause before about every fourth token, chosen by hash.

    Line feeds mark the tokens.  A clause has one at most, at its end, where no mark can stand.
    """
    marked = F.transform(
        F.split(clause, TOKEN_END),
        lambda token: F.when(F.hash(token).bitwiseAND(3) == 0, F.concat(F.lit("\n"), token)).otherwise(token),
    )
    pieces = F.regexp_extract_all(F.array_join(marked, ""), F.lit(PIECE), F.lit(0))
    return F.when(F.length(clause) > LEAST, pieces).otherwise(F.array(clause))


def merkle_tree(text: Column) -> Column:
    """Leaf hashes as sections of paragraphs of clauses of pieces."""
    return F.transform(
        F.split(text, SECTION_END),
        lambda section: F.transform(
            F.split(section, PARAGRAPH_END),
            lambda paragraph: F.transform(F.split(paragraph, CLAUSE_END), lambda c: F.transform(_pieces(c), F.md5)),
        ),
    )


def _shortened(pieces: Column) -> Column:
    return F.array_join(F.transform(pieces, lambda piece: F.substring(piece, 1, SHORT)), ".")


def fingerprint(text: Column) -> Column:
    """The root's hash, then the shortened hash of every piece: ``root:leaf.leaf,leaf|leaf;leaf``.

    ``,`` separates clauses, ``|`` paragraphs and ``;`` sections.  A null text counts as empty.
    """
    tree = merkle_tree(F.coalesce(text, F.lit("")))
    parts = F.transform(
        tree,
        lambda section: F.struct(
            _joined(F.transform(section, lambda p: _joined(F.transform(p, _joined)))).alias("hash"),
            F.array_join(F.transform(section, lambda p: F.array_join(F.transform(p, _shortened), ",")), "|").alias("leaves"),
        ),
    )
    return F.concat_ws(":", _joined(parts["hash"]), F.array_join(parts["leaves"], ";"))


def likeness(one: Column, other: Column) -> Column:
    """Share of pieces that two fingerprints have in common, from 0 to 1; 1 for equal roots."""
    leaves = [F.array_distinct(F.split(F.substring_index(f, ":", -1), "[.,|;]")) for f in (one, other)]
    both = F.size(F.array_intersect(*leaves))
    return F.when(one == other, F.lit(1.0)).otherwise(2.0 * both / (F.size(leaves[0]) + F.size(leaves[1])))


def _run(key: Column, bounds: list[float]) -> Column:
    """How many bounds lie below the key, by binary search; 0 for a null key."""
    steps = [1 << i for i in range(len(bounds).bit_length() - 1, -1, -1)]
    table = F.array(*[F.lit(float(b)) for b in bounds + [float("inf")] * (2 * steps[0] - len(bounds))])
    return F.aggregate(
        F.array(*[F.lit(s) for s in steps]),
        F.lit(0),
        lambda at, step: F.when(F.element_at(table, at + step) < key, at + step).otherwise(at),
    )


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add ``next_text``, the text of the next lower doc_id; after the last comes the first.

    Rows with one id follow each other by text, in descending order; null ids come last.
    The order is cut into runs by quantiles of the ids, so no task sees it whole.
    """
    docs = docs.withColumn("text", F.coalesce("text", F.lit("")))
    runs = min(MOST_RUNS, docs.count() // RUN_ROWS)
    shares = [i / (runs + 1) for i in range(1, runs + 1)]
    bounds = sorted(set(docs.approxQuantile("doc_id", shares, 1 / (4 * (runs + 1))))) if runs else [0.0]
    placed = docs.withColumn("_run", _run(F.col("doc_id").cast("double"), bounds))
    # Each run also gets the first row of the run after it, so that its last row finds its next.
    heads = sorted(placed.groupBy("_run").agg(F.max("doc_id").alias("head")).collect(), reverse=True)
    follows = [(heads[i]["head"], heads[i - 1]["_run"]) for i in range(len(heads))]
    spark = docs.sparkSession
    wanted = F.broadcast(spark.createDataFrame(follows, "_head bigint, _before int"))
    first_rows = (
        docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("_head")))
        .groupBy(F.col("_before").alias("_run"))
        .agg(F.max("text").alias("text"))
    )
    order = Window.partitionBy("_run").orderBy("_borrowed", F.desc_nulls_last("doc_id"), F.desc("text"))
    return (
        placed.withColumn("_borrowed", F.lit(False))
        .unionByName(first_rows.withColumn("_borrowed", F.lit(True)), allowMissingColumns=True)
        .withColumn("next_text", F.lead("text").over(order))
        .where(~F.col("_borrowed"))
        .drop("_run", "_borrowed")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The edited copy ends with the beginning of the next document instead of its last third.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    size = F.length("text")
    third = F.floor(size / 3).cast("int")
    edited = F.concat(
        F.substring(F.col("text"), F.lit(1), size - third), F.substring(F.col("next_text"), F.lit(1), third)
    )
    return (
        with_next_text(docs)
        .select("doc_id", size.cast("bigint").alias("n_chars"), "text", "next_text", edited.alias("edited"))
        .select(
            "doc_id",
            "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            fingerprint(F.col("text")).alias("fingerprint"),
            fingerprint(F.col("edited")).alias("edited_fingerprint"),
            fingerprint(F.col("next_text")).alias("next_fingerprint"),
        )
        .withColumn("near_edited", likeness(F.col("fingerprint"), F.col("edited_fingerprint")))
        .withColumn("near_next", likeness(F.col("fingerprint"), F.col("next_fingerprint")))
        .drop("next_fingerprint")
    )
