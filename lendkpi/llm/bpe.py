"""BPE encoding and decoding with a public vocabulary file, in batched numpy merge rounds.

A vocabulary file (JSON with `vocab`, `merges` and `added_tokens`) describes a
lower-casing BPE whose words end in a marker.  Blanks separate text into
chunks that encode independently, so each task encodes a chunk once and looks
it up afterwards.  New chunks are encoded together: the symbols of all their
words lie in one flat array, and every round finds each word's lowest-ranked
pair by binary search over sorted pair keys and merges it everywhere at once.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from lendkpi.llm.words import chunks

WORD = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
#: White space by Unicode's definition; str.split() also splits at the four controls in NOT_BLANK.
BLANK = "\t-\r " + "".join(map(chr, (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
NOT_BLANK = "\x1c\x1d\x1e\x1f"
#: Bytes of chunks and their ids, and what Python adds to each, that a task remembers before it starts afresh.
CACHE_BYTES = 48 << 20
ENTRY_BYTES = 200
NO_RANK = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Vocabulary:
    """Tokens and merge rules of a vocabulary file's JSON text."""

    def __init__(self, text: str) -> None:
        spec = json.loads(text)
        ids, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        left, right, made = (np.array([ids[x] for x in side], np.int64) for side in _columns(pairs))
        keys = (left << 32) | right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order.astype(np.int64), made[order]
        symbols = byte_symbols()
        self.inner = np.array([ids[s] for s in symbols], np.int64)
        self.final = np.array([ids[s + end] for s in symbols], np.int64)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in [*ids.items(), *self.special.items()]:
            self.tokens[i] = token

    def _lookup(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair; NO_RANK for pairs without a rule."""
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK), self.made[at]

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words (UTF-8, not empty) in one array, and the offsets of each word's ids."""
        sizes = np.array([len(w) for w in words], np.int64)
        data = np.frombuffer(b"".join(words), np.uint8)
        symbols = self.inner[data]
        ends = np.cumsum(sizes)
        symbols[ends - 1] = self.final[data[ends - 1]]
        owner = np.repeat(np.arange(len(words)), sizes)
        # rank[i] and made[i] describe the pair of symbols i and i + 1; a word's last symbol starts no pair.
        rank, made = self._lookup(symbols, np.append(symbols[1:], 0))
        rank[ends - 1] = NO_RANK
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            length = np.diff(np.append(first, len(symbols)))
            best = np.repeat(np.minimum.reduceat(rank, first), length)
            live = best != NO_RANK
            if not live.all():
                done.append((owner[~live], symbols[~live]))
            hit = np.flatnonzero(_without_overlaps((rank == best) & live))
            symbols[hit] = made[hit]
            stays = live.copy()
            stays[hit + 1] = False
            changed = np.zeros(len(symbols), dtype=bool)
            changed[hit] = True
            changed[hit[hit > 0] - 1] = True
            last = np.append(owner[1:] != owner[:-1], True)
            last[hit] = last[hit + 1]
            symbols, owner, rank, made, changed, last = (x[stays] for x in (symbols, owner, rank, made, changed, last))
            renew = np.flatnonzero(changed & ~last)
            if len(renew):
                rank[renew], made[renew] = self._lookup(symbols[renew], symbols[renew + 1])
            rank[last] = NO_RANK
        owner, ids = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(owner, kind="stable")
        return ids[order].astype(np.int32), np.searchsorted(owner[order], np.arange(len(words) + 1))


def _columns(pairs: list[list[str]]) -> tuple[list[str], list[str], list[str]]:
    return [a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs]


def _without_overlaps(merge: np.ndarray) -> np.ndarray:
    """In each run of adjacent pairs of equal symbols, keep the first, third and so on."""
    if not (merge[1:] & merge[:-1]).any():
        return merge
    place = np.arange(len(merge))
    starts = merge & ~np.concatenate(([False], merge[:-1]))
    return merge & ((place - np.maximum.accumulate(np.where(starts, place, 0))) % 2 == 0)


class Encoder:
    """Encodes texts, remembering the ids of the chunks it has met as packed 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}
        self.remembered = 0
        self.chunk = regex.compile(f"[^{BLANK}]+")
        self.word = regex.compile(WORD)
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")")

    def _split(self, text: str | None) -> list[str]:
        if not text:
            return []
        return self.chunk.findall(text) if any(c in text for c in NOT_BLANK) else text.split()

    def _words(self, chunk: str) -> list[str | int]:
        """Normalised words and special token ids of one chunk."""
        if chunk.isascii() and "<|" not in chunk:
            chunk = chunk.lower()
            return [chunk] if chunk.isalpha() else self.word.findall(chunk)
        out: list[str | int] = []
        for i, part in enumerate(self.special.split(chunk) if self.vocabulary.special else [chunk]):
            if i % 2:
                out.append(self.vocabulary.special[part])
            else:
                # One character at a time, a capital sigma has one lower case; str.lower() looks at its place.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                out += [part] if part.isalpha() else self.word.findall(part)
        return out

    def _learn(self, chunks: list[str]) -> None:
        split = [self._words(c) for c in chunks]
        words = list({w for parts in split for w in parts if isinstance(w, str)})
        packed: dict[str | int, bytes] = {i: np.int32(i).tobytes() for i in self.vocabulary.special.values()}
        if words:
            ids, offsets = self.vocabulary.encode_words([w.encode() for w in words])
            data, cuts = ids.tobytes(), (offsets * 4).tolist()
            packed.update((w, data[a:b]) for w, a, b in zip(words, cuts[:-1], cuts[1:], strict=True))
        for chunk, parts in zip(chunks, split, strict=True):
            ids = packed[parts[0]] if len(parts) == 1 else b"".join(map(packed.__getitem__, parts))
            self.known[chunk] = ids
            self.remembered += ENTRY_BYTES + len(chunk) + len(ids)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text, packed as 32-bit integers; none for a null text."""
        split = [self._split(t) for t in texts]
        if self.remembered > CACHE_BYTES:
            self.known, self.remembered = {}, 0
        new = set().union(*split).difference(self.known)
        if new:
            self._learn(list(new))
        return [b"".join(map(self.known.__getitem__, parts)) for parts in split]


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """The vocabulary file's text, read by Spark from any file system."""
    return spark.read.text(path, wholetext=True).first()[0]


def encode(documents: DataFrame, vocabulary_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add column `ids`, the token ids of column `text` (an empty array for null), replacing one of that name."""
    shared = documents.sparkSession.sparkContext.broadcast(read_vocabulary(documents.sparkSession, vocabulary_path))

    @arrow_udf("array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(Vocabulary(shared.value))
        for batch in batches:
            yield pa.concat_arrays([_id_lists(encoder.encode(part.to_pylist())) for part in chunks(batch)])

    return documents.withColumn(ids, encode_texts(text))


def _id_lists(packed: list[bytes]) -> pa.Array:
    offsets = np.cumsum([0, *(len(x) // 4 for x in packed)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def round_trip(documents: DataFrame, vocabulary_path: str, text: str = "text") -> DataFrame:
    """Add struct `encoded`: the token ids of column `text`, and the text that they decode to.

    Gives what `encode` and then `decode` give, from one pass with one
    vocabulary in memory.  A column named encoded is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(read_vocabulary(documents.sparkSession, vocabulary_path))

    @arrow_udf("token_ids array<int>, decoded string")
    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(shared.value)
        encoder = Encoder(vocabulary)
        for batch in batches:
            parts = []
            for part in chunks(batch):
                ids = _id_lists(encoder.encode(part.to_pylist()))
                parts.append(pa.StructArray.from_arrays([ids, _decoded(ids, vocabulary)], ["token_ids", "decoded"]))
            yield pa.concat_arrays(parts)

    return documents.withColumn("encoded", there_and_back(text))


def _decoded(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    token = vocabulary.tokens.__getitem__
    return pa.array([None if x is None else " ".join(map(token, x)) for x in _lists(ids)], pa.string())


def decode(encoded: DataFrame, vocabulary_path: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add column `text`, the tokens of column `ids` joined by blanks (null for null), replacing one of that name."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(encoded.sparkSession, vocabulary_path))

    @arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(shared.value)
        for batch in batches:
            yield _decoded(batch, vocabulary)

    return encoded.withColumn(text, decode_ids(ids))


def _lists(batch: pa.ListArray) -> Iterator[list[int] | None]:
    for x in batch:
        yield None if not x.is_valid else x.values.to_numpy(zero_copy_only=False).tolist()
