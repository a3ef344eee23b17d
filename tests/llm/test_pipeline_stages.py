"""Texts that a shortcut could misread, and pipeline stages on tables with columns of their own."""

import numpy as np
import pytest

from flowlens.llm import language, packing

SCHEMA = "doc_id bigint, text string, lang string"


def test_signs_without_letters_have_no_language(spark):
    # Made-up training texts.
    learned = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de")], SCHEMA)
    model = language.fit_languages(learned)
    texts = ["½", "² ① 12 _", None, "", "the ½ dog", "x²"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(docs, model).collect()}
    assert [found[i] for i in range(4)] == ["und"] * 4 and found[4] == "en" and found[5] != "und"


def test_a_language_keeps_its_words_beside_a_larger_one(spark):
    rows = [(1, " ".join(f"{a}{b}{a}" for a in "bcdfg" for b in "aeiou") * 3, "large"), (2, "zuz wuw", "small")]
    model = language.fit_languages(spark.createDataFrame(rows, SCHEMA), terms_per_language=2)
    assert (0, "zuz") in model.terms and (0, "wuw") in model.terms


@pytest.mark.parametrize("text", ["<|ENDOFTEXT|>", "<|endoftext|>.", "a<|EndOfText|>b <|endoftext|>", "İ.", "İstanbul. DIYARBAKIRİ!", "ǅ?", "A.B. ..."])
def test_token_ids_equal_those_of_the_tokenizer(text):
    from tokenizers import Tokenizer

    definition = packing.read_tokenizer()
    wanted = Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(packing.WordIds(definition).ids(text), "<u4").tolist() == wanted


def test_stages_keep_columns_named_like_their_own(spark, tmp_path):
    pipeline = pytest.importorskip("corpus_pipeline")
    spark.createDataFrame([("i", "w " * 20)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    # A made-up password.
    rows = [(1, "the plain text password=abcdef123", "en", 0.5, "mine", "x"), (2, "12 34", "en", 0.7, "mine", "y")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score double, n_words string, found_assign string")
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    (left,) = docs.collect()
    assert (left["doc_id"], left["lang"], left["score"], left["n_words"], left["found_assign"]) == (1, "en", 0.5, "mine", "x")
    assert "abcdef123" not in left["text"]
