"""Encode texts into the ids of a SentencePiece BPE model, and decode ids into texts.

Merging adjacent pieces by score gives every prefix of a text one encoding, and the encoding
of a longer prefix extends that of a shorter one by its last piece.  So it is enough to store
each prefix's last piece: of the vocabulary's pieces that end there, found with an automaton,
it is the one that stays apart from the piece before it when both are merged as one text.
Walking back from the end of the text over these last pieces gives its ids.

Where no piece of the vocabulary spans two words, or a word and the punctuation after it,
texts are encoded word by word, and each word only once.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from functools import lru_cache
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.columns import add_columns

SPACE, LETTERS = "▁", "A-Za-zÀ-ɏ"
# No piece goes on past such a place, unless the model proves otherwise.
APART = re.compile(f"[{LETTERS}][^{LETTERS}]|[^{SPACE}]{SPACE}")
WORDS = re.compile(f"{SPACE}*[^{SPACE}{LETTERS}]*[{LETTERS}]+|{SPACE}*[^{SPACE}{LETTERS}]+|{SPACE}+")
# Words, and pairs of pieces, that a worker remembers.
REMEMBERED = 500_000
# A longer word is unlikely to come again.
LONGEST_REMEMBERED = 64
EACH_BYTE = "replace_each_byte"
codecs.register_error(EACH_BYTE, lambda e: ("\ufffd" * (e.end - e.start), e.end))


class Boundaries(dict):
    """Whether two pieces (the first may be None) stay as they are when their texts are merged together."""

    def __init__(self, pieces: list[str], scores: dict[str, float]):
        self.pieces, self.scores = pieces, scores

    def merged(self, text: str) -> list[str]:
        """Merge the adjacent parts that form the piece with the highest score, the leftmost first."""
        parts, scores = list(text), self.scores
        while True:
            best, at = None, None
            for i, (a, b) in enumerate(pairwise(parts)):
                score = scores.get(a + b)
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if at is None:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def __missing__(self, pair: tuple[int | None, int]) -> bool:
        parts = [self.pieces[i] for i in pair if i is not None]
        self[pair] = found = self.merged("".join(parts)) == parts
        return found


class PieceCodec:
    """Encoder and decoder of one BPE model with byte fallback."""

    def __init__(self, model: bytes):
        from ahocorasick import Automaton
        from sentencepiece import SentencePieceProcessor

        self.library = library = SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        self.pieces = [library.id_to_piece(i) for i in ids]
        self.byte_ids = [i for i in ids if library.is_byte(i)]
        self.control = {i for i in ids if library.is_control(i)}
        plain = {self.pieces[i]: i for i in ids if i not in {*self.byte_ids, *self.control, library.unk_id()}}
        if len(self.byte_ids) != 256 or not all(c in plain for c in {SPACE, *"".join(plain)}):
            raise ValueError("only BPE models with byte fallback whose pieces are made of known characters are supported")
        if library.normalize(" a  ").count(SPACE) < 3:
            raise ValueError("models that remove spaces are not supported")
        self.automaton = Automaton()
        for piece, i in plain.items():
            self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        self.boundaries = Boundaries(self.pieces, {p: library.get_score(i) for p, i in plain.items()})
        self.words = re.compile("(?s:.+)") if any(map(APART.search, plain)) else WORDS
        self.known: dict[str, bytes] = {}
        self.added_space = library.decode([plain[SPACE]]) == ""
        self.surfaces = [piece.replace(SPACE, " ").encode() for piece in self.pieces]
        self.surfaces[library.unk_id()] = library.decode([library.unk_id()]).encode()
        for byte, i in enumerate(self.byte_ids):
            self.surfaces[i] = bytes([byte])

    def last_pieces(self, word: str) -> list[int | None]:
        """The last piece of each prefix; None after a character that is in no piece."""
        last: list[int | None] = [None] * (len(word) + 1)
        boundaries = self.boundaries
        for end, (size, piece) in self.automaton.iter(word):
            if last[end + 1] is None and boundaries[last[end + 1 - size], piece]:
                last[end + 1] = piece
        return last

    def encode_word(self, word: str) -> bytes:
        last, at, ids = self.last_pieces(word), len(word), []
        while at:
            piece = last[at]
            if piece is None:
                at -= 1
                ids += [self.byte_ids[b] for b in reversed(word[at].encode())]
            else:
                at -= len(self.pieces[piece])
                ids.append(piece)
        found = array("i", reversed(ids)).tobytes()
        if len(word) <= LONGEST_REMEMBERED:
            self.known[word] = found
        return found

    def encode(self, text: str | None) -> bytes:
        """The text's ids as 4-byte integers."""
        known, encode_word = self.known, self.encode_word
        if len(known) > REMEMBERED:
            known.clear()
        if len(self.boundaries) > REMEMBERED:
            self.boundaries.clear()
        words = self.words.findall(self.library.normalize(text or ""))
        return b"".join([known.get(word) or encode_word(word) for word in words])

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; bytes that are no UTF-8 read as replacement characters."""
        runs = [ids]
        if not self.control.isdisjoint(ids):  # bytes on both sides of a control id are no character
            runs = [list(run) for control, run in groupby(ids, self.control.__contains__) if not control]
        text = "".join([b"".join([self.surfaces[i] for i in run]).decode(errors=EACH_BYTE) for run in runs])
        starts_with_space = runs and runs[0] and self.pieces[runs[0][0]].startswith(SPACE)
        return text[1:] if self.added_space and starts_with_space else text


@lru_cache(maxsize=1)
def codec(model: bytes) -> PieceCodec:
    """A worker's codec; it keeps what it remembers from one task to the next."""
    return PieceCodec(model)


def _ids(texts: pa.Array, model: bytes) -> pa.Array:
    encode = codec(model).encode
    found = [encode(text) for text in texts.to_pylist()]
    ends = np.cumsum([0, *map(len, found)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))


def _texts(ids: pa.Array, model: bytes) -> pa.Array:
    decode = codec(model).decode
    return pa.array([decode(one.values.tolist() if one.is_valid else []) for one in ids], pa.string())


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Add ``token_ids``, the ids of ``text`` without marks for its begin and end.

    Null and empty texts have none.  Repeated rows are encoded alike, and an input column
    named token_ids is replaced.
    """
    return add_columns(docs, "token_ids array<int>", lambda batch: [_ids(batch["text"], model)])


def decode_ids(df: DataFrame, model: bytes) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids``; null lists give empty texts.

    An input column named decoded is replaced.  Ids that the model lacks fail the job.
    """
    return add_columns(df, "decoded string", lambda batch: [_texts(batch["token_ids"], model)])


def encode_and_decode(docs: DataFrame, model: bytes) -> DataFrame:
    """Both columns of ``encode_texts`` and ``decode_ids`` in one pass."""

    def both(batch: pa.RecordBatch) -> list[pa.Array]:
        ids = _ids(batch["text"], model)
        return [ids, _texts(ids, model)]

    return add_columns(docs, "token_ids array<int>, decoded string", both)


def read_model(name: str = "piece_bpe_32k.model", folder: str | None = None) -> bytes:
    """A model file; the folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's ids, and a digest of the text decoded from them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode_and_decode(docs, read_model()).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
