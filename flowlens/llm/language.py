"""Tell the language of a text by its words, backing off to character n-grams.

A known word adds its log frequency in each language.  An unseen word is scored by the
longest of its character n-grams that the model knows, then by shorter ones.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.columns import add_columns
from flowlens.llm.sample import bounded_sample, remainder
from flowlens.operators.windows import top_n

UNDETERMINED = "und"
WORD = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 4
# Bounds for each language: labelled rows used, and terms kept of each length.
ROWS_PER_LANGUAGE = 500
TERMS_PER_LANGUAGE = 20_000
# Scores of this many words are remembered by each worker.
REMEMBERED_WORDS = 150_000


def words_of(text: str | None) -> Counter:
    """Lower-case runs of letters with their counts; signs such as ½ and ² alone are no words."""
    found = Counter(WORD.findall((text or "").lower()))
    for word in [w for w in found if not w.isalpha()]:
        if not any(map(str.isalpha, word)):
            del found[word]
    return found


def grams_of(word: str, size: int) -> list[str]:
    marked = f" {word} "
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


def count_terms(labelled: DataFrame) -> DataFrame:
    """Counts of words (order 0) and character n-grams (their length) for each ``lang``."""

    def count(batches):
        for batch in batches:
            found: Counter = Counter()
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                for word, n in words_of(text).items():
                    found[lang, 0, word] += n
            for (lang, _, word), n in list(found.items()):
                for size in range(1, LONGEST_GRAM + 1):
                    for gram in grams_of(word, size):
                        found[lang, size, gram] += n
            langs, orders, terms = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": pa.array(langs, pa.string()),
                    "size": pa.array(orders, pa.int32()),
                    "term": pa.array(terms, pa.string()),
                    "n": pa.array(list(found.values()), pa.int64()),
                }
            )

    counted = labelled.select("lang", "text").mapInArrow(count, "lang string, size int, term string, n bigint")
    return counted.groupBy("lang", "size", "term").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Log frequencies of terms in each language."""

    def __init__(self, rows: list[tuple[str, int, str, int]], totals: dict[tuple[str, int], int]):
        self.languages = sorted({lang for lang, _ in totals})
        place = {lang: i for i, lang in enumerate(self.languages)}
        size = np.ones((LONGEST_GRAM + 1, len(place)))
        for (lang, order), n in totals.items():
            size[order, place[lang]] += n
        counts: dict[tuple[int, str], np.ndarray] = {}
        for lang, order, term, n in rows:
            counts.setdefault((order, term), np.full(len(place), 0.5))[place[lang]] += n
        self.terms = {key: np.log(n / size[key[0]]).astype(np.float32) for key, n in counts.items()}
        self.nothing = np.zeros(len(place), np.float32)

    def score(self, word: str) -> np.ndarray:
        known = self.terms.get((0, word))
        if known is not None:
            return known
        for size in range(LONGEST_GRAM, 0, -1):
            found = [row for g in grams_of(word, size) if (row := self.terms.get((size, g))) is not None]
            if found:
                return sum(found) / np.float32(len(found))
        return self.nothing


class _Remembered(dict):
    """Row numbers of word scores, computed on first use."""

    def __init__(self, model: LanguageModel):
        self.model, self.rows = model, np.empty((REMEMBERED_WORDS, len(model.languages)), np.float32)

    def __missing__(self, word: str) -> int:
        self.rows[len(self)] = self.model.score(word)
        self[word] = len(self)
        return self[word]

    def total(self, counts: Counter) -> np.ndarray:
        if len(self) + len(counts) > len(self.rows):
            self.clear()
        if len(counts) > len(self.rows):
            return sum(self.model.score(w) * n for w, n in counts.items())
        return np.array(list(counts.values())) @ self.rows[[self[w] for w in counts]]


def fit_languages(
    labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE, terms_per_language: int = TERMS_PER_LANGUAGE
) -> LanguageModel:
    """Learn from columns text and lang of at most about ``rows_per_language`` rows each.

    The terms that reach the driver are the most frequent ``terms_per_language`` of each language
    and length, ties by term; a word beyond them is scored by its n-grams.  Without labelled rows
    the model knows no language.
    """
    counts = count_terms(bounded_sample(labelled, "lang", rows_per_language)).persist()
    totals = {(r["lang"], r["size"]): r["n"] for r in counts.groupBy("lang", "size").agg(F.sum("n").alias("n")).collect()}
    kept = top_n(counts, ["lang", "size"], [F.desc("n"), F.asc("term")], terms_per_language)
    rows = [tuple(r) for r in kept.select("lang", "size", "term", "n").collect()]
    counts.unpersist()
    return LanguageModel(rows, totals)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the prediction's share of the evidence, from 0 to 1.

    A text that is null or has no letter gets ``und`` and 0, as does every text when the model
    knows no language.  Of languages that score alike, the first by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    state: dict[str, _Remembered] = {}

    def predict(batch: pa.RecordBatch) -> list[pa.Array]:
        model = shared.value
        memory = state.setdefault("memory", _Remembered(model))
        names, scores = [], []
        for text in batch["text"]:
            counts = words_of(text.as_py())
            if not counts or not model.languages:
                names.append(UNDETERMINED)
                scores.append(0.0)
                continue
            evidence = memory.total(counts)
            best = int(np.argmax(evidence))
            names.append(model.languages[best])
            scores.append(float(1 / np.exp(evidence - evidence[best]).sum()))
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

    return add_columns(docs, "lang_pred string, score double", predict)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = remainder(F.col("doc_id"), 3) == 1
    model = fit_languages(docs.where(~held_out).select("doc_id", "text", "lang"))
    found = identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")
