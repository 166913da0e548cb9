"""Finding benchmark passages in documents with one Aho-Corasick automaton.

Benchmark items and documents are reduced to lower-case words of letters and
digits.  Every run of ten item words (or a whole shorter item) is a pattern;
one scan of a document finds the patterns of all items, whatever their
number, and maps each hit back to character offsets of the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lendkpi.llm.tables import free_name, sized

WINDOW = 10
#: Benchmark text that one automaton holds; larger benchmarks get one automaton, and one scan, per part.
#: As patterns overlap, an automaton has about ten nodes for each character.
MAX_PATTERN_CHARS = 500_000

HITS = "items array<string>, spans array<struct<first_word: int, last_word: int, start: int, end: int>>, n_words bigint"

_FOLD = bytes(
    b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)
)


def normalised_words(text: str | None) -> list[bytes]:
    """Lower-case words: runs of ASCII letters and digits and of all characters beyond ASCII."""
    return (text or "").encode().translate(_FOLD).split()


def patterns(text: str | None, window: int = WINDOW) -> set[bytes]:
    """All runs of `window` words, or the whole of a shorter text; none without words."""
    words = normalised_words(text)
    return {b" ".join(words[i : i + window]) for i in range(max(1, len(words) - window + 1))} if words else set()


def _automaton(items: list[tuple[str, str]], window: int) -> ahocorasick.Automaton | None:
    owners: dict[bytes, set[str]] = {}
    for item, text in items:
        for pattern in patterns(text, window):
            owners.setdefault(pattern, set()).add(item)
    if not owners:
        return None
    automaton = ahocorasick.Automaton()
    for pattern, found in owners.items():
        automaton.add_word(f" {pattern.decode()} ", (pattern.count(b" ") + 1, sorted(found)))
    automaton.make_automaton()
    return automaton


def _word_bounds(text: str) -> np.ndarray:
    """Start and end character of each normalised word of the original text."""
    raw = text.encode()
    data = np.frombuffer(raw, np.uint8)
    inside = np.concatenate(([False], np.frombuffer(raw.translate(_FOLD), np.uint8) != 32, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    character = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return character[edges].reshape(-1, 2)


def _scan(text: str | None, automaton: ahocorasick.Automaton | None) -> dict:
    words = normalised_words(text)
    items: set[str] = set()
    hits: set[tuple[int, int]] = set()
    if automaton is not None and words:
        joined = f" {b' '.join(words).decode()} "
        found = list(automaton.iter(joined))
        if found:
            blanks = np.flatnonzero(np.frombuffer(joined.encode("utf-32-le"), np.uint32) == 32)
            for end, (length, owners) in found:
                last = int(np.searchsorted(blanks, end)) - 1
                hits.add((last - length + 1, last))
                items.update(owners)
    merged: list[list[int]] = []
    for first, last in sorted(hits):
        if merged and first <= merged[-1][1] + 1:
            merged[-1][1] = max(last, merged[-1][1])
        else:
            merged.append([first, last])
    bounds = _word_bounds(text or "") if merged else None
    spans = [
        {"first_word": a, "last_word": b, "start": int(bounds[a][0]), "end": int(bounds[b][1])} for a, b in merged
    ]
    return {"items": sorted(items), "spans": spans, "n_words": len(words)}


def _scanner(items: list[tuple[str, str]], window: int):
    @arrow_udf(HITS)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _automaton(items, window)
        kind = pa.struct(
            [
                ("items", pa.list_(pa.string())),
                ("spans", pa.list_(pa.struct([(n, pa.int32()) for n in ("first_word", "last_word", "start", "end")]))),
                ("n_words", pa.int64()),
            ]
        )
        for texts in batches:
            yield pa.array([_scan(text.as_py(), automaton) for text in texts], kind)

    return scan


def _united(spans: Column) -> Column:
    """Merge overlapping and touching word ranges, in order."""

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(
            last["first_word"].alias("first_word"),
            F.greatest(last["last_word"], span["last_word"]).alias("last_word"),
            last["start"].alias("start"),
            F.greatest(last["end"], span["end"]).alias("end"),
        )
        touches = (F.size(done) > 0) & (span["first_word"] <= F.try_element_at(done, F.lit(-1))["last_word"] + 1)
        return F.when(
            touches, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))
        ).otherwise(F.concat(done, F.array(span)))

    empty = F.array().cast("array<struct<first_word: int, last_word: int, start: int, end: int>>")
    return F.aggregate(F.array_sort(spans), empty, add)


def _both(a: Column, b: Column) -> Column:
    """The hits of two parts of the benchmark in the same text."""
    return F.struct(
        F.array_sort(F.array_union(a["items"], b["items"])).alias("items"),
        _united(F.concat(a["spans"], b["spans"])).alias("spans"),
        a["n_words"].alias("n_words"),
    )


def find_benchmark(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    max_chars: int = MAX_PATTERN_CHARS,
    into: str = "benchmark_hits",
) -> DataFrame:
    """Add a struct `into` to documents: n_words, n_hit, items and spans.

    `spans` are ranges of hit words with the character offsets of the original
    text; `items` are the ids, as strings in order, of the benchmark items with
    a hit.  Null or wordless texts have no hits, and null or wordless items no
    patterns; a repeated item counts once.  A column with the name of `into` is
    replaced.  The benchmark is read in parts of about `max_chars` characters,
    each of which makes one automaton.  The documents with the hits so far are
    stored before the next part is read, so that only one part is in memory.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("item IS NOT NULL AND text IS NOT NULL")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = total // max_chars + 1
    scanned, fresh = documents, free_name(documents, "fresh_hits")
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        scan = _scanner([(r.item, r.text) for r in rows], window)("text")
        if part == 0:
            scanned = scanned.withColumn(into, scan)
        else:
            scanned = sized(scanned).withColumn(fresh, scan).withColumn(into, _both(F.col(into), F.col(fresh))).drop(fresh)
    hit_words = F.aggregate(
        F.col(into)["spans"], F.lit(0).cast("bigint"), lambda n, s: n + s["last_word"] - s["first_word"] + 1
    )
    return scanned.withColumn(into, F.col(into).withField("n_hit", hit_words))


def remove_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with their columns unchanged."""
    hits = free_name(documents, "benchmark_hits")
    found = find_benchmark(documents, benchmark, into=hits)
    return found.where(f"{hits}.n_hit = 0").select(*[F.col(f"`{c}`") for c in documents.columns])
