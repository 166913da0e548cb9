"""Removing passages that earlier documents, or earlier parts of the same text, already hold.

A passage is any run of enough words, wherever in a line it starts or ends.
A whole line counts with far fewer words, whatever its neighbours are; only
the shortest lines, such as headings and greetings, may stand in many texts.
Words are compared in lower case with white space ignored.  The occurrence
with the smallest doc_id and position stays, and of each later one every word
goes, from the first shared word to the last.

Comparing the run that starts at every word of the corpus would take one row
per word.  So each text is first thinned to marks: short runs of words picked
by their hashes so that every passage holds one, at the same place in all its
occurrences.  Full runs are compared only where their mark occurs again.  Short lines are
marks of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from lendkpi.llm.secret_scan import masked
from lendkpi.llm.tables import sized, small_side, stored
from lendkpi.llm.words import Words, chunks, running_hashes, shingle_hashes, split_words

MIN_WORDS = 25
MIN_LINE_WORDS = 5
MARK_WORDS = 8

_LAST = np.uint64(0xFFFFFFFFFFFFFFFF)


def _extreme(values: np.ndarray, n: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of each value and the n - 1 after it."""
    out, reach = values.copy(), 1
    while reach < n:
        step = min(reach, n - reach)
        out[:-step] = pick(out[:-step], out[step:])
        reach += step
    return out


def _runs(w: Words, n: int) -> np.ndarray:
    """Whether n words of one text start at each word."""
    return np.arange(len(w.hash)) + n <= np.repeat(w.first[1:], w.count())


def _short_lines(w: Words, least: int, below: int) -> tuple[np.ndarray, np.ndarray]:
    """First word, and word after the last, of the lines with at least `least` and fewer than `below` words."""
    newlines = np.concatenate(([0], np.cumsum(w.data == 10)))
    last = np.zeros(len(w.hash), dtype=bool)
    last[:-1] = newlines[w.start[1:]] > newlines[w.end[:-1]]
    last[w.first[1:][w.count() > 0] - 1] = True
    end = np.flatnonzero(last) + 1
    start = np.concatenate(([0], end))[:-1]
    wanted = (end - start >= least) & (end - start < below)
    return start[wanted], end[wanted]


def _lists(w: Words, at: np.ndarray, columns: dict[str, np.ndarray]) -> pa.Array:
    """Per text, the rows whose words `at` (in order) are its own."""
    rows = pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], list(columns))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(at, w.first).astype(np.int32)), rows)


def _places(w: Words, at: np.ndarray) -> np.ndarray:
    """Places of words within their own texts."""
    return (at - np.repeat(w.first[:-1], w.count())[at]).astype(np.int32)


def _values(w: Words, min_words: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes of the short runs at each word, the least of those within each passage, and how many a passage has."""
    n = min(MARK_WORDS, min_words)
    value = np.full(len(w.hash), _LAST)
    found = shingle_hashes(w.hash, n)
    value[: len(found)] = np.minimum(found, _LAST - np.uint64(1))
    value[~_runs(w, n)] = _LAST
    return value, _extreme(value, min_words - n + 1, np.minimum), min_words - n + 1


def _marks(w: Words, min_words: int, min_line: int) -> pa.Array:
    """Marks and short lines of each text; `words` is 0 for marks."""
    value, least, within = _values(w, min_words)
    # A passage's mark is the least value in it.
    picked = _extreme(least[::-1], within, np.maximum)[::-1] == value
    marks = np.flatnonzero(picked & (value < _LAST))
    start, end = _short_lines(w, min_line, min_words)
    at = np.concatenate((marks, start))
    digest = np.concatenate((value[marks], running_hashes(w.hash, start, end)))
    words = np.concatenate((np.zeros_like(marks), end - start)).astype(np.int32)
    order = np.argsort(at, kind="stable")
    at = at[order]
    return _lists(w, at, {"digest": digest[order].view(np.int64), "place": _places(w, at), "words": words[order]})


def _passages(w: Words, marks: pa.Array, min_words: int) -> pa.Array:
    """The short lines among the marks, and all runs of `min_words` words whose own mark is given."""
    place, words = (marks.flatten().field(k).to_numpy() for k in (0, 1))
    at = place + np.repeat(w.first[:-1], marks.value_lengths().to_numpy())
    lines, line_words, at = at[words > 0], words[words > 0], at[words == 0]
    value, least, within = _values(w, min_words)
    held = np.full_like(value, _LAST)
    held[at] = value[at]
    runs = np.flatnonzero((_extreme(held, within, np.minimum) == least) & _runs(w, min_words))
    start = np.concatenate((runs, lines))
    words = np.concatenate((np.full(len(runs), min_words), line_words)).astype(np.int32)
    order = np.argsort(start, kind="stable")
    start, words = start[order], words[order]
    digest = running_hashes(w.hash, start, start + words)
    place, text = _places(w, start), np.searchsorted(w.first, start, side="right")
    order = np.lexsort((start, digest, text))
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = (digest[order][1:] != digest[order][:-1]) | (text[order][1:] != text[order][:-1])
    first = np.empty_like(place)
    first[order] = place[order][np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
    return _lists(w, start, {"digest": digest.view(np.int64), "place": place, "back": place - first, "words": words})


def _mark_reader(min_words: int, min_line: int):
    @arrow_udf("array<struct<digest: bigint, place: int, words: int>>")
    def marks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_marks(split_words(part), min_words, min_line) for part in chunks(texts)])

    return marks


def _passage_reader(min_words: int):
    @arrow_udf("array<struct<digest: bigint, place: int, back: int, words: int>>")
    def passages(texts: pa.Array, marks: pa.Array) -> pa.Array:
        out, done = [], 0
        for part in chunks(texts):
            out.append(_passages(split_words(part), marks.slice(done, len(part)), min_words))
            done += len(part)
        return pa.concat_arrays(out)

    return passages


_RANGES = ArrayType(StructType([StructField(name, IntegerType()) for name in ("start", "end")]))
_REMOVED = ArrayType(StructType([*_RANGES.elementType.fields, StructField("words", LongType())]))


@arrow_udf(_RANGES)
def _united(ranges: pa.Array) -> pa.Array:
    """Each list of word ranges in order, with overlapping and touching ones made one."""
    out = []
    for found in ranges:
        rows = found.values
        start, end = (rows.field(k).to_numpy() for k in (0, 1))
        order = np.argsort(start, kind="stable")
        start, end = start[order], np.maximum.accumulate(end[order])
        cut = np.flatnonzero(start[1:] > end[:-1])
        first, last = start[np.concatenate(([0], cut + 1))], end[np.concatenate((cut, [len(end) - 1]))]
        out.append([{"start": a, "end": b} for a, b in zip(first.tolist(), last.tolist(), strict=True)])
    return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))


@arrow_udf(_REMOVED)
def _in_characters(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """Word ranges of each text as the characters from the first word's start to the last one's end."""
    out, done = [], 0
    for part in chunks(texts):
        w, found = split_words(part), ranges.slice(done, len(part))
        done += len(part)
        counts = found.value_lengths().fill_null(0).to_numpy()
        text = np.repeat(np.arange(len(part)), counts)
        start, end = (found.flatten().field(k).to_numpy() for k in (0, 1))
        character = np.concatenate(([0], np.cumsum((w.data & 0xC0) != 0x80)))
        base = character[w.offsets[text]]
        columns = [
            (character[w.start[w.first[text] + start]] - base).astype(np.int32),
            (character[w.end[w.first[text] + end - 1]] - base).astype(np.int32),
            (end - start).astype(np.int64),
        ]
        rows = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "end", "words"])
        out.append(pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32)), rows))
    return pa.concat_arrays(out)


def repeated_passages(documents: DataFrame, min_words: int = MIN_WORDS, min_line: int = MIN_LINE_WORDS) -> DataFrame:
    """Passages to remove, as (doc_id, passages): per document an array of the first word and the word after the last."""
    marks = documents.select("doc_id", F.explode(_mark_reader(min_words, min_line)("text")).alias("m")).select("doc_id", "m.*")
    again = marks.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest")
    held = marks.join(small_side(again), "digest", "left_semi").groupBy("doc_id").agg(F.collect_set(F.struct("place", "words")).alias("marks"))
    near = documents.select("doc_id", "text").join(sized(held), "doc_id")
    runs = near.select("doc_id", F.explode(_passage_reader(min_words)("text", "marks")).alias("p")).select("doc_id", "p.*")
    # How far back a text first held a passage is nearly always 0, which takes no room in the stored table.
    with stored(runs, "passages") as kept:
        # The first place within each text is known, so that the earliest document is all there is to find.
        known = kept.groupBy("digest").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("n")).where("n > 1")
        # Stored first, so that the join can split a passage that very many documents hold.
        later = kept.join(small_side(known.drop("n")), "digest").where("doc_id <> first_doc OR back > 0")
        # Where a text repeats itself without a break, the words of the first occurrence stay.
        start = F.when(F.col("doc_id") == F.col("first_doc"), F.greatest(F.col("place"), F.col("place") - F.col("back") + F.col("words"))).otherwise(F.col("place"))
        ranges = later.select("doc_id", F.struct(start.alias("start"), (F.col("place") + F.col("words")).alias("end")).alias("r"))
        return sized(ranges.groupBy("doc_id").agg(F.collect_list("r").alias("r")).select("doc_id", _united("r").alias("passages")))


def remove_repeats(documents: DataFrame, min_words: int = MIN_WORDS, min_line: int = MIN_LINE_WORDS) -> DataFrame:
    """The documents with repeated passages cut from `text`, and their places in the original text in `removed`.

    Passages have at least `min_words` words, or `min_line` where they are whole lines.
    A column named removed is replaced.  Documents without repeats, and null
    texts, stay as they are with an empty array.
    """
    found = repeated_passages(documents, min_words, min_line).withColumnRenamed("passages", "removed")
    out = documents.drop("removed").join(found, "doc_id", "left")
    out = out.withColumn("removed", _in_characters("text", F.coalesce("removed", F.array().cast(_RANGES))))
    return out.withColumn("text", masked(F.col("text"), F.col("removed"), ""))
