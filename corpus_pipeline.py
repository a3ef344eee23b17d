"""A corpus from raw documents to packed training sequences, one stored table after another."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm import decontamination, language, packing, secrets, similar
from flowlens.llm.tables import stored


def on_text(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a step that works on doc_id and text; what it adds never meets the other columns and goes."""
    others = {c: f"_other_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    done = step(docs.withColumnsRenamed(others))
    return done.select([F.col(others.get(c, c)).alias(c) for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told; the model learns from all labelled documents."""
    model = language.fit_languages(docs.select("doc_id", "text", "lang"))
    known = F.col("lang_pred") != language.UNDETERMINED
    return on_text(docs, lambda rows: language.identify_languages(rows, model).where(known))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = similar.similar_groups(docs.select("doc_id", "text"))
    chosen = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("doc_id").count()
    chosen = stored(chosen)
    kept = docs.join(chosen.select("doc_id"), docs["doc_id"].eqNullSafe(chosen["doc_id"]), "left_semi")
    # Only repeated rows can share an id here; without any, the texts need no second shuffle.
    return kept.dropDuplicates(["doc_id", "text"]) if chosen.where("count > 1").limit(1).count() else kept


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents of which a twentieth or more are benchmark passages."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    clean = ~decontamination.is_contaminated()
    return on_text(docs, lambda rows: decontamination.match_benchmark(rows, benchmark).where(clean))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts by its kind in brackets; all documents stay."""
    return on_text(docs, secrets.redact_secrets)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining texts into training sequences."""
    return packing.pack_documents(docs, packing.read_tokenizer())


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
