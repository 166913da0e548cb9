"""Resampling, periodic runs and near vectors against plain recomputation, on rows made up for these tests."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from lendkpi.llm import near_vectors, periodic, resample
from lendkpi.llm.words import split_words

CYCLE = "one two three four five"
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    " ".join(["la"] * 24),
    " ".join(["la"] * 23),
    f"before {' '.join([CYCLE] * 6)} four after {' '.join(['é', 'Ü'] * 15)} x",
    "\n".join(["A long refrain of exactly eleven words is sung here again, friends."] * 4),
    " ".join(f"w{i % 70}" for i in range(300)) + " " + " ".join(f"w{i % 70}" for i in range(100)),
    " ".join(f"Rare{i} words-{i}" for i in range(40)),
    " ".join(f"common text {i % 7} 漢字" for i in range(30)),
    "a" * 30_000 + " B" * 40,
    " ".join("ab"[i.bit_count() % 2] for i in range(2000)),
]


@pytest.fixture(scope="module")
def documents(spark):
    # The other columns clash with names that the operators use themselves.
    rows = [(i, t, "x", "y", 1.5) for i, t in enumerate(TEXTS)] + [(10, TEXTS[10], "x", "y", 1.5)]
    return spark.createDataFrame(rows, "doc_id long, text string, runs string, weight string, score double").repartition(3)


def _runs(words):
    """All periodic runs as (start, length, period), one diagonal after the other."""
    found = []
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            smaller = any(all(words[x] == words[x + d] for x in range(i, i + length - d)) for d in range(1, q))
            if j > i and length >= max(24, 3 * q) and not smaller:
                found.append((i, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_periodic_runs_match_a_search_of_every_diagonal(documents):
    rows = periodic.collapse_runs(documents).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", TEXTS[r.doc_id] or "")
        want = _runs(words)
        assert [tuple(run) for run in r.runs] == want, r.doc_id
        dropped = {i for start, length, q in want for i in range(start + q, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert periodic.collapse_runs(documents.limit(0)).collect() == []


def test_every_sequence_crc_equals_the_librarys():
    import pyarrow as pa

    texts = ["Die   Straße, ABC 12", None, "x" * 700 + " y z", *map(str, range(300))]
    w = split_words(pa.array(texts), resample.LETTERS_AND_DIGITS)
    owner, crc = resample.sequence_crcs(w, 1, 3)
    want = []
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        want += [(i, zlib.crc32(" ".join(words[j : j + n]).encode())) for n in (1, 2, 3) for j in range(len(words) - n + 1)]
    assert sorted(zip(owner.tolist(), crc.tolist())) == sorted(want)


def _features(text, buckets):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(w.encode()) % buckets for w in words]


@pytest.mark.parametrize("targets", [["common text and more of it", None], []])
def test_ranks_match_plain_python(spark, documents, targets):
    target = spark.createDataFrame([(t,) for t in targets], "text string")
    buckets, percent = 50, 40
    corpus = [(r.doc_id, _features(r.text, buckets)) for r in documents.collect()]
    s, t = Counter(b for _, f in corpus for b in f), Counter(b for x in targets for b in _features(x, buckets))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    rows = []
    for i, f in corpus:
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        rows.append((i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    drawn = len(able) * percent // 100
    want = [(*r, n if n <= drawn else None) for n, r in enumerate(able, 1)] + [(*r, None) for r in rows if r[1] < 20]
    got = resample.rank_by_resemblance(documents, target, percent=percent, buckets=buckets)
    order = lambda r: (r[0], r[4] or 99)
    assert sorted(map(tuple, got.collect()), key=order) == sorted(want, key=order)
    kept = resample.draw_documents(documents, target, percent=percent, buckets=buckets)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in able[:drawn]}


def test_nothing_is_drawn_from_an_empty_corpus(documents):
    assert resample.rank_by_resemblance(documents.limit(0), documents).collect() == []


def _links(vectors, least):
    """Links, smallest reachable id and whether it is kept, for every id, by comparing all pairs."""
    usable = {i: np.array(v, float) for i, v in vectors if v and len(v) == 8 and None not in v and np.isfinite(v).all() and any(v)}
    near = lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= least
    links = {i: {j for j in usable if i in usable and i != j and near(usable[i], usable[j])} for i, _ in vectors}
    least_id = {i: i for i in links}
    for _ in links:
        least_id = {i: min([least_id[i], *(least_id[j] for j in links[i])]) for i in links}
    return {i: (len(links[i]), least_id[i], least_id[i] == i) for i in links}


def test_vector_groups_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    vectors = [None, [], [0.0] * 8, [1.0, None] * 4, [1.0, float("nan")] * 4, [float("inf")] + [1.0] * 7, [1.0, 2.0], [1e-30] * 8, [1e30] * 8]
    # A fan of vectors eight degrees apart: neighbours link, both ends of a group do not.
    vectors += [[math.cos(a), math.sin(a), *[0.0] * 6] for a in np.radians(np.arange(0, 120, 8))]
    middle = rng.standard_normal(8)
    vectors += [(middle * s + 0.02 * rng.standard_normal(8)).tolist() for s in rng.uniform(0.5, 5, 60)]
    vectors += [middle.tolist()] * 20 + rng.standard_normal((100, 8)).tolist()
    rows = [(100 - i if i % 2 else 1000 + i, v) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame([(*r, "x", "y") for r in rows], "vec_id long, embedding array<double>, id string, unit string")
    got = near_vectors.group_near_vectors(frame.repartition(5)).collect()
    assert {r.vec_id: tuple(r)[1:] for r in got} == _links(rows, 0.9) and len(got) == len(rows)
    assert near_vectors.group_near_vectors(frame.limit(0)).collect() == []


def test_repeated_and_unnamed_vectors(spark):
    v = [1.0, 2.0]
    frame = spark.createDataFrame([(1, v), (1, v), (2, v), (None, v)], "vec_id long, embedding array<float>")
    got = sorted((tuple(r) for r in near_vectors.group_near_vectors(frame).collect()), key=str)
    assert got == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (None, 0, None, True)]
