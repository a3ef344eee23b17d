"""The piece codec against the library that defines it, on made-up texts."""

import hashlib
import random

import pytest
from sentencepiece import SentencePieceProcessor

from flowlens.llm import pieces

PARTS = ["▁", " ", "  ", "a", "e", "in", "er", "\n", "é", "世", "😀", "\0", "the", "0", "<s>", "<0x41>", "ing", "½", "²", ".", "A", "\t"]


@pytest.fixture(scope="module")
def model():
    return pieces.read_model()


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


def test_ids_equal_those_of_the_library(model, library):
    rng = random.Random(1)
    codec = pieces.PieceCodec(model)
    for turn in range(20_000):
        text = " " * rng.randint(0, 70) * (turn % 3 == 0) + "".join(rng.choices(PARTS, k=rng.randint(0, 14)))
        assert list(memoryview(codec.encode(text)).cast("i")) == library.encode(text)


def test_any_ids_decode_as_the_library_does(model, library):
    rng = random.Random(2)
    codec = pieces.PieceCodec(model)
    kinds = [lambda: rng.choice([0, 1, 2, 259]), lambda: rng.randrange(3, 259), lambda: rng.randrange(codec.library.get_piece_size())]
    for _ in range(20_000):
        ids = [rng.choice(kinds)() for _ in range(rng.randint(0, 6))]
        assert codec.decode(ids) == library.decode(ids)


def test_a_small_memory_changes_nothing(model, library, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 1)
    codec = pieces.PieceCodec(model)
    for text in ["one two one", "two one", "one"]:
        assert list(memoryview(codec.encode(text)).cast("i")) == library.encode(text)


def test_odd_rows_keep_their_place(spark, model, library):
    texts = [None, "", " ", "x" * 20_000, "same text", "same text", "word " * 5000]
    docs = spark.createDataFrame([(i, t, "own", "own") for i, t in enumerate(texts)], "doc_id bigint, text string, token_ids string, decoded string")
    rows = pieces.decode_ids(pieces.encode_texts(docs, model), model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row["token_ids"] == library.encode(texts[row["doc_id"]] or "")
        assert row["decoded"] == (texts[row["doc_id"]] or "")
    assert not pieces.encode_texts(docs.limit(0), model).collect()


def test_digests_of_a_table(spark, tmp_path, library):
    texts = [None, "", "A line.\nAnother  line", "\ttab"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in pieces.document_pieces(spark, str(tmp_path)).collect():
        text = texts[row["doc_id"]] or ""
        ids = library.encode(text)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()
