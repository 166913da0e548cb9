"""Passages that repeat themselves over and over: periodic runs of words within a document.

A run is a stretch of words that equal the words `period` further on, at least
three periods and 24 words long.  Its words therefore match those one period
on over at least 16 words, and over at least two periods.  Equal word sequences
of that guaranteed length seed the search: every sequence is paired with its
next occurrence in the document, and pairs at one distance (one diagonal) that
start word after word extend each other.  Sequences double in length to reach
longer periods; one at least as long as the period never recurs sooner than a
period later, so next occurrences alone find every run, and their number stays
linear in the text however repetitive it is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from lendkpi.llm.words import Words, chunks, mix, running_hashes, split_words

MIN_WORDS = 24
MIN_PERIODS = 3
#: Words over which the shortest run surely matches itself one period on.
SEED_WORDS = min(max(MIN_WORDS, MIN_PERIODS * q) - q for q in range(1, MIN_WORDS))

RUN_FIELDS = ("start", "length", "period")
RUNS = ArrayType(StructType([StructField(name, LongType()) for name in RUN_FIELDS]))


def _next_occurrences(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of equal keys that follow each other, as (earlier, later)."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    return order[:-1][same], order[1:][same]


def _diagonals(start: np.ndarray, lag: np.ndarray, reach: int) -> np.ndarray:
    """Matching stretches (start, length, lag) from seeds of `reach` words.

    Going through the seeds of each lag in order, a seed that starts where the
    last one stood is already covered up to its last word and only moves the
    furthest covered word on by one; any other seed opens a new stretch.
    """
    order = np.lexsort((start, lag))
    start, lag = start[order], lag[order]
    opens = np.ones(len(start), dtype=bool)
    opens[1:] = (lag[1:] != lag[:-1]) | (start[1:] != start[:-1] + 1)
    first, last = np.flatnonzero(opens), np.flatnonzero(np.roll(opens, -1))
    return np.stack([start[first], start[last] + reach - start[first], lag[first]], axis=1)


def find_runs(w: Words) -> np.ndarray:
    """All runs of a batch of documents as rows (start, length, period), ordered by start and period."""
    document = np.repeat(np.arange(len(w), dtype=np.uint64), w.count())
    end = w.first[1:][document.astype(np.int64)]
    salt = mix(document + np.uint64(1))
    at = np.arange(len(w.hash))
    found, size, shortest = [np.empty((0, 3), dtype=np.int64)], SEED_WORDS, 1
    while True:
        at = at[at + size <= end[at]]
        if not len(at):
            break
        earlier, later = _next_occurrences(running_hashes(w.hash, at, at + size) ^ salt[at])
        lag = at[later] - at[earlier]
        near = (lag >= shortest) & (lag <= size)
        matches = _diagonals(at[earlier[near]], lag[near], size)
        matches[:, 1] += matches[:, 2]
        found.append(matches[matches[:, 1] >= np.maximum(MIN_WORDS, MIN_PERIODS * matches[:, 2])])
        # A longer sequence can only recur where its first half does.
        at = np.union1d(at[earlier], at[later])
        shortest, size = size + 1, 2 * size
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(w: Words, runs: np.ndarray) -> pa.Array:
    """Every document's words joined by blanks, without those that repeat a run's first period."""
    edge = np.zeros(len(w.hash) + 1, dtype=np.int64)
    np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
    keep = np.flatnonzero(np.cumsum(edge[:-1]) == 0)
    size = w.end[keep] - w.start[keep] + 1
    stop = np.cumsum(size)
    source = np.arange(stop[-1] if len(stop) else 0) + np.repeat(w.start[keep] - (stop - size), size)
    text = np.append(w.data, np.uint8(32))[source]
    text[stop - 1] = 32
    bounds = np.append(0, stop)[np.searchsorted(keep, w.first)]
    # The blank after a document's last word belongs to no text.
    texts = [text[a : max(a, b - 1)].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return pa.array(texts, pa.binary()).cast(pa.string())


def _scan(texts: pa.Array) -> pa.Array:
    w = split_words(texts, fold_case=False)
    runs = find_runs(w)
    bounds = np.searchsorted(runs[:, 0], w.first)
    own = np.repeat(w.first[:-1], np.diff(bounds))
    items = pa.StructArray.from_arrays([pa.array(c) for c in (runs[:, 0] - own, runs[:, 1], runs[:, 2])], RUN_FIELDS)
    lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), items)
    return pa.StructArray.from_arrays([lists, _collapsed(w, runs)], ["runs", "collapsed"])


@arrow_udf(StructType([StructField("runs", RUNS), StructField("collapsed", StringType())]))
def scan_runs(texts: pa.Array) -> pa.Array:
    """Runs and collapsed text of whole texts."""
    return pa.concat_arrays([_scan(part) for part in chunks(texts)])


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, its periodic runs, and its text with each run cut to one period.

    A run is given by its first word (counted from 0), its length in words and
    its period; runs can overlap.  Null and empty texts have no runs and an
    empty collapsed text.  Every row is judged by itself, so repeated rows give
    repeated results; other columns are left out.
    """
    return documents.select("doc_id", F.inline(F.array(scan_runs("text"))))
