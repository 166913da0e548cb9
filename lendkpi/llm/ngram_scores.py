"""Stupid-backoff language-model scores of documents, from counts that blocks of documents share.

The corpus itself is the model: the counts of its word pairs and words.  A
document's own pairs and words are taken off them before it is scored, so no
document vouches for itself.  A pair that other documents hold scores its share
of the first word's count there; any other pair scores the second word's share
of all their words, times the backoff factor.  A word that no other document
holds counts as one.

Documents are dealt into blocks of a fixed size.  A block asks once for each
different pair and word in it, however many of its documents hold them, and the
questions are summed in ranges of hashes.  So what is moved and what a task
holds depend neither on how often a word occurs nor on the size of the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from lendkpi.llm.words import Words, chunks, shingle_hashes, split_words

BACKOFF = 0.4
#: Text per block.  Larger blocks repeat fewer questions, but a task holds some twenty times this.
BLOCK_BYTES = 16 << 20

# Counted like words: the start mark before each document's first word, and all words together.
_START, _ALL = np.uint64(0), np.uint64(1)


def _pairs(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each word, the hash of the word before it, or the start mark, and of the two together."""
    before = np.concatenate((np.array([_START]), w.hash))[:-1]
    before[w.first[:-1][w.count() > 0]] = _START
    return before, shingle_hashes(np.stack((before, w.hash), 1).ravel(), 2)[::2]


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and the sum of each one's counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts, first)


def _counted(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Everything that the texts hold or ask for, in order, with its count in them."""
    keys, counts = [np.array([_START, _ALL])], [np.zeros(2, np.int64)]
    for part in chunks(texts):
        w = split_words(part)
        found, n = np.unique(np.concatenate((w.hash, _pairs(w)[1])), return_counts=True)
        keys += [found, np.array([_START, _ALL])]
        counts += [n, np.array([np.count_nonzero(w.count()), len(w.hash)])]
    return _summed(np.concatenate(keys), np.concatenate(counts))


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Values cut into lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)), pa.array(values))


def _flat(lists: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([part.flatten().to_numpy(zero_copy_only=False) for part in lists.chunks])


def _questions(n_ranges: int):
    """A block's keys and counts, one row for each range of hashes."""

    def ask(block: pa.Table) -> pa.Table:
        keys, counts = _counted(block["text"])
        place = ((keys >> np.uint64(32)) * np.uint64(n_ranges)) >> np.uint64(32)
        ranges, sizes = np.unique(place.astype(np.int64), return_counts=True)
        same = np.full(len(ranges), block["block"][0].as_py(), np.int64)
        columns = [pa.array(ranges), pa.array(same), _lists(keys.view(np.int64), sizes), _lists(counts, sizes)]
        return pa.table(columns, ["range", "block", "keys", "counts"])

    return ask


def _answers(asked: pa.Table) -> pa.Table:
    """The counts in all blocks, for each block in the order of its keys."""
    keys = _flat(asked["keys"])
    different, total = _summed(keys, _flat(asked["counts"]))
    sizes = np.concatenate([part.value_lengths().to_numpy() for part in asked["keys"].chunks])
    totals = _lists(total[np.searchsorted(different, keys)], sizes)
    return pa.table([asked["block"], asked["range"], totals], ["block", "range", "totals"])


def _own(w: Words, values: np.ndarray) -> np.ndarray:
    """For each word, how often its value occurs in its document."""
    text = np.repeat(np.arange(len(w)), w.count())
    order = np.lexsort((values, text))
    text, ordered = text[order], values[order]
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = (text[1:] != text[:-1]) | (ordered[1:] != ordered[:-1])
    group = np.cumsum(fresh) - 1
    out = np.empty(len(order), np.int64)
    out[order] = np.bincount(group)[group]
    return out


def _scored(texts: pa.Array, keys: np.ndarray, totals: np.ndarray, backoff: float) -> list[np.ndarray]:
    """Words, pairs that other documents hold, and sum of log scores, of each text."""
    w = split_words(texts)
    before, pair = _pairs(w)
    count = lambda key: totals[np.searchsorted(keys, key)]
    log = lambda n: np.log(np.maximum(n, 1))
    own, first = _own(w, w.hash), before == _START
    own_before = np.where(first, 1, np.concatenate(([1], own))[:-1])
    others = count(pair) - _own(w, pair)
    elsewhere = count(_ALL) - np.repeat(w.count(), w.count())
    known = log(others) - log(count(before) - own_before)
    fallback = np.log(backoff) + log(count(w.hash) - own) - log(elsewhere)
    text = np.repeat(np.arange(len(w)), w.count())
    seen = np.bincount(text[others > 0], minlength=len(w))
    return [w.count(), seen, np.bincount(text, np.where(others > 0, known, fallback), len(w))]


def _scores(backoff: float):
    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        keys, _ = _counted(block["text"])
        totals = _flat(answers.sort_by("range")["totals"])
        parts = [_scored(part, keys, totals, backoff) for part in chunks(block["text"])]
        n_words, n_seen, total = (np.concatenate(column) for column in zip(*parts, strict=True))
        columns = [block["doc_id"], pa.array(n_words.astype(np.int64)), pa.array(n_seen.astype(np.int64)), pa.array(total.astype(float))]
        return pa.table(columns, ["doc_id", "n_words", "n_seen", "total"])

    return score


def score_documents(documents: DataFrame, backoff: float = BACKOFF, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document: doc_id, n_words, n_seen (pairs that other documents hold) and score, the mean log score of a word.

    Null and wordless texts have no words and a null score.  doc_id must be unique.
    """
    size = documents.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    n = size // block_bytes + 1
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).alias("block")
    # Both uses read the same shuffled texts.
    blocks = documents.select(block, "doc_id", "text").repartition("block").groupBy("block")
    asked = blocks.applyInArrow(_questions(n), "range bigint, block bigint, keys array<bigint>, counts array<bigint>")
    answers = asked.groupBy("range").applyInArrow(_answers, "block bigint, range bigint, totals array<bigint>")
    schema = StructType([documents.schema["doc_id"]]).add("n_words", LongType()).add("n_seen", LongType()).add("total", DoubleType())
    scored = blocks.cogroup(answers.groupBy("block")).applyInArrow(_scores(backoff), schema).where("n_words > 0")
    summed = scored.groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in ("n_words", "n_seen", "total")])
    return documents.select("doc_id").join(summed, "doc_id", "left").select(
        "doc_id",
        F.coalesce("n_words", F.lit(0)).alias("n_words"),
        F.coalesce("n_seen", F.lit(0)).alias("n_seen"),
        (F.col("total") / F.col("n_words")).alias("score"),
    )
