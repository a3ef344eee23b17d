"""Pack tokenized documents into training sequences, keeping their order.

Within each partition, a dynamic program places the ends of sequences at document or
sentence ends so that padding plus a penalty for every cut text is least.  The best start
for each end is the front of a monotone queue, so the work grows with the tokens only.
"""

from __future__ import annotations

import zlib
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
# What a cut costs, in tokens of padding: after a sentence, or anywhere else.
SENTENCE_CUT, WORD_CUT = 8, 64
# Where no sentence ends, a cut is possible after so many tokens.
FREE_CUT_EVERY = 512
# Cuts are chosen for about this many tokens at a time.
BLOCK_TOKENS = 1 << 19
REMEMBERED_WORDS = 1_500_000
PIECES = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
)


class WordIds(dict):
    """Token ids of white-space separated words, each encoded once.

    The tokenizer drops white space before it splits a text, so words can be encoded alone;
    closing punctuation after a letter or digit always starts a token of its own, unless the letter
    leaves an accent behind when it is lower-cased.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model

    def encode(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():  # one token run that no earlier step changes
            ids = [token.id for token in self.model.tokenize(word)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(".,;:!?")
        if "<|" in word:  # may hold a special token, which must be written exactly so
            ids = self.encode(word)
        elif core != word and core[-1:].lower()[-1:].isalnum():
            ids = self[core] + self[word[len(core) :]]
        elif word.isascii() and word != word.lower():
            ids = self[word.lower()]
        else:
            ids = self.encode(word)
        self[word] = ids
        return ids

    def ids(self, text: str | None) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))

    def sentence_ends(self) -> np.ndarray:
        """For each token id, whether it closes a sentence."""
        out = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        for token, i in self.tokenizer.get_vocab().items():
            out[i] = token.removesuffix("</w>").endswith((".", "!", "?"))
        return out


def choose_cuts(places: np.ndarray, costs: np.ndarray, length: int) -> list[int]:
    """Ends of sequences, out of ``places``, with the least padding plus cutting costs.

    ``places`` ascend, start after 0 and lie at most ``length`` apart.  Every sequence holds at
    most ``length`` tokens; the last chosen end is less than ``length`` before the last place,
    and what follows it costs nothing here.
    """
    ends, costs = [0, *places.tolist()], [0, *costs.tolist()]
    best, came_from = [0] * len(ends), [0] * len(ends)
    queue = deque([(0, 0)])  # (cost + end, index) of possible starts, cheapest first
    for j in range(1, len(ends)):
        end = ends[j]
        while ends[queue[0][1]] < end - length:
            queue.popleft()
        value, came_from[j] = queue[0]
        best[j] = value + length - end + costs[j]
        value = best[j] + end
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    last = min((j for j in range(len(ends)) if ends[j] > ends[-1] - length), key=lambda j: (best[j], -j))
    cuts = []
    while last:
        cuts.append(ends[last])
        last = came_from[last]
    return cuts[::-1]


def powers_of_two(total: int) -> list[int]:
    """Ends of pieces whose lengths are powers of two, largest first, up to ``total``."""
    ends, at = [], 0
    for bit in range(total.bit_length() - 1, -1, -1):
        if total >> bit & 1:
            at += 1 << bit
            ends.append(at)
    return ends


class Packer:
    """Sequences of one partition."""

    def __init__(self, first_sequence: int, length: int, sentence_ends: np.ndarray):
        self.sequence, self.length, self.sentence_ends = first_sequence, length, sentence_ends
        self.docs: list[tuple[int | None, int, np.ndarray, int]] = []  # (id, start, ids, tokens of the document)
        self.held = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append((doc_id, 0, ids, len(ids)))
        self.held += len(ids)

    def cuts(self) -> list[int]:
        sizes = np.array([len(ids) for _, _, ids, _ in self.docs])
        document_ends = np.cumsum(sizes)
        costs = np.full(self.held + 1, -1)
        costs[FREE_CUT_EVERY :: FREE_CUT_EVERY] = WORD_CUT
        costs[np.flatnonzero(self.sentence_ends[np.concatenate([ids for _, _, ids, _ in self.docs])]) + 1] = SENTENCE_CUT
        costs[document_ends] = 0
        costs[0] = -1
        places = np.flatnonzero(costs >= 0)
        return choose_cuts(places, costs[places], self.length)

    def flush(self, final: bool) -> list[tuple]:
        """Pieces of the sequences whose ends are settled; the rest waits for more documents."""
        if not self.held:
            return []
        ends = self.cuts()
        if final:
            done = ends[-1] if ends else 0
            ends += [done + e for e in powers_of_two(self.held - done)]
        rows, waiting, at, cut = [], [], 0, 0
        begin = 0
        for doc_id, start, ids, total in self.docs:
            used = 0
            while used < len(ids) and cut < len(ends):
                take = min(len(ids) - used, ends[cut] - at)
                part = ids[used : used + take]
                rows.append((doc_id, start + used, take, zlib.crc32(part.tobytes()), total, self.sequence, at - begin))
                used, at = used + take, at + take
                if at == ends[cut]:
                    cut, begin, self.sequence = cut + 1, at, self.sequence + 1
            if used < len(ids):
                waiting.append((doc_id, start + used, ids[used:], total))
        self.docs, self.held = waiting, sum(len(ids) for _, _, ids, _ in waiting)
        return rows


def pack_documents(
    docs: DataFrame, tokenizer_json: str, length: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT
) -> DataFrame:
    """Cut documents (doc_id, text) into pieces that fill sequences of at most ``length`` tokens.

    A document is its token ids and ``end_id``; a null text is empty.  Sequences that end a
    partition have a power of two as length, so they need no padding.  Repeated rows and
    null ids are packed like any others.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    schema = [f.split() for f in PIECES.split(", ")]

    def pack(batches):
        words = WordIds(shared.value)
        end = np.array([end_id], "<u4").tobytes()
        packer = Packer(TaskContext.get().partitionId() << 33, length, words.sentence_ends())

        def table(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [()] * len(schema)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [n for n, _ in schema])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                packer.add(doc_id.as_py(), np.frombuffer(words.ids(text.as_py()) + end, "<u4"))
                if packer.held >= BLOCK_TOKENS:
                    yield table(packer.flush(final=False))
        yield table(packer.flush(final=True))

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)


def read_tokenizer(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A tokenizer's definition; the folder defaults to the environment's TOKENIZER_DIR."""
    import os

    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into training sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), read_tokenizer())
