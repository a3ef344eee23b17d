"""Words of a text and hashes of word runs, computed with numpy on the UTF-8 bytes.

Every separator used here is an ASCII character, so words can be cut on bytes.  Hashes
are 64 bits wide; where equality of word runs decides a result, two of them are compared.
"""

from __future__ import annotations

import hashlib

import numpy as np

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
LOWER_ASCII = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
# Texts are hashed together in runs of about this many bytes.
CHUNK_BYTES = 4 << 20
# A word of more bytes than this is hashed on its own instead of in 8-byte steps.
LONG_WORD = 512
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_FIRST, _SECOND, _SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(31)


def separators(chars: bytes) -> np.ndarray:
    """A table that says of each byte value whether it can stand in a word."""
    table = np.ones(256, bool)
    table[list(chars)] = False
    return table


NON_SPACE = separators(WHITE_SPACE)
# After lower-casing: digits, a-z and everything outside ASCII.
ALPHANUMERIC = separators(bytes(b for b in range(128) if not (0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A)))


def text_chunks(batch, column: str = "text", lower: bool = False, size: int = CHUNK_BYTES):
    """Cut an Arrow batch into runs of rows with about ``size`` bytes of text.

    Yields the first row's index and the texts as bytes; null reads as empty.
    """
    first, texts, total = 0, [], 0
    for i, value in enumerate(batch.column(column)):
        data = value.as_buffer().to_pybytes() if value.is_valid else b""
        texts.append(data.translate(LOWER_ASCII) if lower else data)
        total += len(data)
        if total >= size:
            yield first, texts
            first, texts, total = i + 1, [], 0
    if texts:
        yield first, texts


def word_spans(data: bytes, table: np.ndarray = NON_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which each word starts and ends."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = table[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash pairs of 64-bit values; the order within a pair matters."""
    out = left * _FIRST
    out ^= out >> _SHIFT
    out += right
    out *= _SECOND
    out ^= out >> _SHIFT
    return out


def word_hashes(texts: list[bytes], table: np.ndarray = NON_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """One 64-bit hash for each word of the texts, and where each text's words begin.

    The second array has one entry more than ``texts``: text i has words bounds[i]:bounds[i + 1].
    """
    data = b" ".join(texts)
    starts, ends = word_spans(data, table)
    sizes = ends - starts
    begins = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=begins[1:])
    eights = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    out = mix(eights[starts] & _LOW_BYTES[np.minimum(sizes, 8)], sizes.astype(np.uint64))
    rest = np.flatnonzero((sizes > 8) & (sizes <= LONG_WORD))
    done = 8
    while len(rest):
        left = np.minimum(sizes[rest] - done, 8)
        out[rest] = mix(out[rest], eights[starts[rest] + done] & _LOW_BYTES[left])
        done += 8
        rest = rest[sizes[rest] > done]
    for i in np.flatnonzero(sizes > LONG_WORD):
        out[i] = int.from_bytes(hashlib.blake2b(data[starts[i] : ends[i]], digest_size=8).digest(), "little")
    return out, np.searchsorted(starts, begins)


def window_hashes(words: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words, by the run's first word."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out, part, width, done = np.full(count, seed, np.uint64), words, 1, 0
    while True:
        if size & width:
            out = mix(out, part[done : done + count])
            done += width
        if done == size:
            return out
        part = mix(part[:-width], part[width:])
        width *= 2


def whole_windows(bounds: np.ndarray, size: int) -> np.ndarray:
    """First words of the runs of ``size`` words that stay within one text."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    first = np.repeat(bounds[:-1] - (np.cumsum(counts) - counts), counts)
    return first + np.arange(len(first))


def sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


def covered(starts: np.ndarray, lengths, total: int) -> np.ndarray:
    """Which of ``total`` positions lie in any of the given runs."""
    change = np.bincount(starts, minlength=total + 1)[: total + 1]
    change = change - np.bincount(starts + lengths, minlength=total + 1)[: total + 1]
    return np.cumsum(change[:-1]) > 0
