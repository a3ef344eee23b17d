"""Score texts for toxicity with weak supervision.

Many simple voters look at each text: one for every insulting word of a learned lexicon,
and a few patterns.  A generative label model estimates how accurate each voter is and
which voters repeat each other.  Its posterior labels train a linear
classifier over words, which scores every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.columns import add_columns
from flowlens.llm.sample import bounded_sample, remainder

WORD = re.compile(r"[^\W\d_]+")
# Bounds of the labelled rows for each label, of the lexicon, and of the classifier's words.
ROWS_PER_LABEL, VOTERS, TERMS = 4000, 100, 2000
PATTERNS = (
    re.compile(r"\b(?:you|this|that|the|is)\s+(?:are\s+)?(?:an?\s+)?(?:idiot|moron|loser|clown)\b", re.IGNORECASE),
    re.compile(r"\b(?:shut up|go to hell|hate you|kill yourself)\b", re.IGNORECASE),
    re.compile(r"\b[a-z]*(?:f+u+c+k+|sh[i1]t+|b[i1]tch)[a-z]*\b", re.IGNORECASE),
)
THRESHOLD = 0.3


# Word beginnings of these lengths stand for a stem with all its endings.
STEMS = (4, 5, 6, 7)


def words_of(text: str | None) -> set[str]:
    """Lower-case words, and the stems of longer words, marked by a hyphen."""
    words = set(WORD.findall((text or "").lower()))
    return words.union(*({w[:n] + "-" for w in words if len(w) > n} for n in STEMS))


def _word_counts(labelled: DataFrame) -> DataFrame:
    def count(batches):
        for batch in batches:
            found: dict[str, list[int]] = {}
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                for word in words_of(text):
                    found.setdefault(word, [0, 0])[int(toxic)] += 1
            yield pa.RecordBatch.from_pydict(
                {
                    "word": pa.array(list(found), pa.string()),
                    "clean": pa.array([c[0] for c in found.values()], pa.int64()),
                    "toxic": pa.array([c[1] for c in found.values()], pa.int64()),
                }
            )

    counts = labelled.select("text", "toxic").mapInArrow(count, "word string, clean bigint, toxic bigint")
    return counts.groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def label_model(votes: np.ndarray, labels: np.ndarray, counts_for: np.ndarray) -> np.ndarray:
    """Posterior probability of the positive label from 0/1 votes (rows by voters).

    Each row counts for as many as it was sampled from, so the prior is that of all rows.

    The model says how often each voter fires for either label.  Voters that agree beyond
    what the labels explain count for less, by their excess correlation.  A voter that does
    not fire abstains: insults of one language say nothing about another.
    """
    hit = (labels @ votes + 0.5) / (labels.sum() + 1)
    miss = ((1 - labels) @ votes + 0.5) / ((1 - labels).sum() + 1)
    rest = votes - np.outer(labels, hit) - np.outer(1 - labels, miss)
    spread = np.sqrt(np.average(rest**2, axis=0, weights=counts_for)) + 1e-9
    excess = np.clip((rest.T * counts_for @ rest) / counts_for.sum() / np.outer(spread, spread), 0, 1)
    weight = 1 / np.where(excess > 0.3, excess, 0).sum(axis=0).clip(1)
    prior = np.average(labels, weights=counts_for)
    odds = votes @ (weight * np.log(hit / miss)) + np.log(prior / (1 - prior))
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_linear(
    rows: list[np.ndarray], labels: np.ndarray, counts_for: np.ndarray, size: int, rounds: int = 300
) -> np.ndarray:
    """Logistic regression on which words a row holds; the last weight is the constant."""
    share = counts_for / counts_for.sum()
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    terms = np.concatenate([*rows, np.empty(0, np.int64)]).astype(np.int64)
    weights, speed = np.zeros(size + 1), np.zeros(size + 1)
    for _ in range(rounds):
        odds = np.bincount(owner, weights[terms], len(rows)) + weights[-1]
        error = share * (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels)
        slope = np.r_[np.bincount(terms, error[owner], size), error.sum()] + 1e-5 * weights
        speed += slope**2
        weights -= 0.5 * slope / np.sqrt(speed + 1e-12)
    return weights


@dataclass
class ToxicityModel:
    terms: dict[str, int]
    weights: np.ndarray

    def score(self, text: str | None) -> float:
        found = [i for w in words_of(text) if (i := self.terms.get(w)) is not None]
        return float(1 / (1 + np.exp(-np.clip(self.weights[found].sum() + self.weights[-1], -30, 30))))


def label_counts(labelled: DataFrame) -> dict[int, int]:
    return {int(r["toxic"]): r["count"] for r in labelled.where("toxic is not null").groupBy("toxic").count().collect()}


def fit_toxicity(
    labelled: DataFrame, rows_per_label: int = ROWS_PER_LABEL, totals: dict[int, int] | None = None
) -> ToxicityModel:
    """Learn from columns doc_id, text and toxic (0 or 1), at most about ``rows_per_label`` of each.

    Labels choose the lexicon and give the share of toxic rows; the classifier's labels
    come from the votes.  Without rows of both labels every text scores near 0.
    ``totals`` has the number of rows of each label if ``labelled`` is a sample itself.
    """
    totals = totals or label_counts(labelled)
    sample = bounded_sample(labelled, "toxic", rows_per_label).select("text", "toxic").persist()
    sizes = label_counts(sample)
    if len(sizes) < 2:
        sample.unpersist()
        return ToxicityModel({}, np.array([-10.0]))
    odds = F.log((F.col("toxic") + 0.1) / sizes[1]) - F.log((F.col("clean") + 0.1) / sizes[0])
    counts = _word_counts(sample).withColumn("odds", odds).persist()
    common = counts.where(F.col("toxic") + F.col("clean") >= 3)
    telling = common.where("odds > 2 and toxic >= 5").orderBy(F.desc(F.col("toxic") * F.col("odds")), "word")
    lexicon = [r["word"] for r in telling.limit(VOTERS).collect()]
    strong = common.orderBy(F.desc(F.abs("odds") * F.sqrt(F.col("toxic") + F.col("clean"))), "word").limit(TERMS)
    terms = {w: i for i, w in enumerate(dict.fromkeys([*lexicon, *(r["word"] for r in strong.collect())]))}
    counts.unpersist()

    def look(batches):
        for batch in batches:
            rows = [(t or "", words_of(t)) for t in batch["text"].to_pylist()]
            held = [[i for w in words if (i := terms.get(w)) is not None] for _, words in rows]
            votes = [[w in words for w in lexicon] + [bool(p.search(text)) for p in PATTERNS] for text, words in rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array(held, pa.list_(pa.int32())), pa.array(votes, pa.list_(pa.bool_())), batch["toxic"].cast(pa.float64())], ["held", "votes", "toxic"]
            )

    seen = sample.mapInArrow(look, "held array<int>, votes array<boolean>, toxic double").collect()
    sample.unpersist()
    labels = np.array([r["toxic"] for r in seen])
    counts_for = np.where(labels == 1, totals[1] / sizes[1], totals[0] / sizes[0])
    posterior = label_model(np.array([r["votes"] for r in seen], float), labels, counts_for)
    held = [np.array(r["held"], np.int64) for r in seen]
    return ToxicityModel(terms, fit_linear(held, posterior, counts_for, len(terms)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, from 0 to 1; a null or empty text gets the score of a text without known words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns(
        docs, "score double", lambda batch: [pa.array([shared.value.score(t.as_py()) for t in batch["text"]], pa.float64())]
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of them is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    held_out = remainder(F.col("doc_id"), 4) == 2
    labelled = labels.where(~held_out & F.col("toxic").isNotNull())
    wanted = bounded_sample(labelled, "toxic", ROWS_PER_LABEL)
    totals = label_counts(docs.select("doc_id").join(labelled, "doc_id"))
    model = fit_toxicity(docs.join(F.broadcast(wanted), "doc_id"), totals=totals)
    found = score_toxicity(docs.withColumn("held_out", held_out), model)
    return found.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")).select(
        "doc_id", "held_out", "score", "predicted"
    )
