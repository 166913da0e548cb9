"""Words of whole texts as flat numpy arrays.

An Arrow string column already holds its texts as one run of UTF-8 bytes, so
word boundaries and word hashes of thousands of documents come from a few
array operations instead of a loop over words.  All separators are single
ASCII bytes, which never occur inside a multi-byte character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Arrays over a chunk take up to about a hundred times its size.
CHUNK_BYTES = 1 << 20
_BLOCK = 1 << 18


def byte_class(separators: bytes) -> np.ndarray:
    """Table over all bytes: True for those that belong to a word."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


#: Words are runs of anything but a blank or the controls from tab to carriage return.
BLANK_SEPARATED = byte_class(b"\x20\x09\x0a\x0b\x0c\x0d")


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over all output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_FOLDED = _VALUES.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


@dataclass
class Words:
    """Words of a run of documents: byte bounds, 64-bit hashes, and the first word of each document."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def count(self) -> np.ndarray:
        """Words per document."""
        return np.diff(self.first)

    def of(self, doc: int) -> slice:
        """Positions of one document's words."""
        return slice(self.first[doc], self.first[doc + 1])

    def per_document(self, of_byte: np.ndarray) -> np.ndarray:
        """Sum a per-byte value over each document."""
        total = np.concatenate(([0], np.cumsum(of_byte, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def _hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Polynomial hashes modulo 2**64, from prefix sums over blocks of whole words."""
    out = np.empty(len(start), dtype=np.uint64)
    up, down = _powers(_MULTIPLIER, min(len(data), _BLOCK)), _powers(_INVERSE, min(len(data), _BLOCK))
    i = 0
    while i < len(start):
        base = start[i]
        j = max(i + 1, int(np.searchsorted(start, base + _BLOCK // 2)))
        seg = data[base : end[j - 1]]
        if len(seg) > len(up):
            up, down = _powers(_MULTIPLIER, len(seg)), _powers(_INVERSE, len(seg))
        sums = np.zeros(len(seg) + 1, dtype=np.uint64)
        np.cumsum(values[seg] * up[: len(seg)], out=sums[1:])
        s = start[i:j] - base
        out[i:j] = (sums[end[i:j] - base] - sums[s]) * down[s]
        i = j
    return mix(out)


def split_words(texts: pa.Array, is_word: np.ndarray = BLANK_SEPARATED, fold_case: bool = True) -> Words:
    """All words of an Arrow array of texts; a null text has none.  Equal words have equal hashes."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = is_word[data]
    starts = inside[:-1].copy()
    starts[1:] &= ~inside[:-2]
    ends = inside[:-1] & ~inside[1:]
    edges = offsets[:-1][np.diff(offsets) > 0]
    starts[edges] = inside[edges]
    ends[edges[1:] - 1] = inside[edges[1:] - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hashes = _hash_words(data, start, end, _FOLDED if fold_case else _VALUES)
    return Words(data, offsets, start, end, hashes, np.searchsorted(start, offsets))


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Slices of whole documents with at most `limit` bytes, or one longer document."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    begin, total = 0, 0
    for i, size in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        if i > begin and total + size > limit:
            yield texts.slice(begin, i - begin)
            begin, total = i, 0
        total += size
    if begin < len(texts):
        yield texts.slice(begin)


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash for every run of n consecutive word hashes."""
    count = len(words) - n + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.zeros(count, dtype=np.uint64)
    for k, factor in enumerate(mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)):
        out += words[k : k + count] * factor
    return mix(out)


def running_hashes(words: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One hash for each run of word hashes from start to end."""
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * _powers(_MULTIPLIER, len(words)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers(_INVERSE, len(words))[start])
