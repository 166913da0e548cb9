"""Drawing documents that resemble a target text, by importance weights over hashed word sequences.

Each document's word sequences fall into buckets by their CRC-32.  A bucket is
worth more the more common it is in the target than in the corpus, and a
document weighs as much as its sequences together.  Documents are drawn without
replacement by adding reproducible Gumbel noise and keeping the highest sums.

A text's words, joined by single blanks, are scanned once, and the running CRC
is stored.  The CRC of any sequence follows from two of these values: moving
the earlier one over the sequence's length is a linear map over GF(2), and
cancelling it leaves the sequence's own CRC, whatever its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StructField, StructType

from lendkpi.llm.words import Words, byte_class, chunks, split_words
from lendkpi.session import checkpointed

BUCKETS = 10_000
NGRAMS = (1, 1)
MIN_WORDS = 20
PERCENT = 10
SEED = 2024

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
LETTERS_AND_DIGITS = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_CRC_POLYNOMIAL = 0xEDB88320
_SLICE = 256


def _byte_steps() -> np.ndarray:
    """The change that each value of its low byte makes to a CRC register moved on by one byte."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ (table & np.uint32(1)) * np.uint32(_CRC_POLYNOMIAL)
    return table


_STEP = _byte_steps()


def running_crcs(data: np.ndarray) -> np.ndarray:
    """CRC-32 of data[:i] for every i.

    The value at the start of every slice comes from one pass of the library's
    own CRC; from there all slices are stepped through side by side.
    """
    slices = -(-len(data) // _SLICE)
    padded = np.zeros((slices, _SLICE), dtype=np.uint8)
    padded.ravel()[: len(data)] = data
    starts = list(accumulate((row.data for row in padded), lambda crc, row: zlib.crc32(row, crc), initial=0))
    register = ~np.array(starts[:slices], dtype=np.uint32)
    out = np.empty((_SLICE, slices), dtype=np.uint32)
    for i, column in enumerate(np.ascontiguousarray(padded.T)):
        register = _STEP[(register ^ column) & np.uint32(255)] ^ (register >> np.uint32(8))
        out[i] = register
    return np.append(np.uint32(0), ~out.T.ravel()[: len(data)])


def _apply(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """A linear map over GF(2), given by its values for each byte of the register."""
    b = crc.view(np.uint8).reshape(-1, 4)
    return tables[0][b[:, 0]] ^ tables[1][b[:, 1]] ^ tables[2][b[:, 2]] ^ tables[3][b[:, 3]]


def moved_on(crc: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Each CRC register moved on over its own number of zero bytes, by repeated squaring of the one-byte map."""
    single = (np.arange(256, dtype="<u4") << (np.arange(4, dtype="<u4") * 8)[:, None]).astype("<u4")
    tables = np.stack([_STEP[row & 255] ^ (row >> np.uint32(8)) for row in single])
    crc = crc.astype("<u4")
    for bit in range(int(by.max(initial=0)).bit_length()):
        odd = np.flatnonzero((by >> bit) & 1)
        crc[odd] = _apply(tables, crc[odd])
        tables = np.stack([_apply(tables, row) for row in tables])
    return crc


def _joined(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words in lower case with a blank after each, and where each word starts and ends."""
    size = w.end - w.start + 1
    stop = np.cumsum(size)
    source = np.arange(stop[-1] if len(stop) else 0) + np.repeat(w.start - (stop - size), size)
    text = _LOWER[np.append(w.data, np.uint8(32))[source]]
    text[stop - 1] = 32
    return text, stop - size, stop - 1


def sequence_crcs(w: Words, shortest: int, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Document number and CRC-32 of every run of `shortest` to `longest` words."""
    text, start, end = _joined(w)
    crc = running_crcs(text)
    document = np.repeat(np.arange(len(w)), w.count())
    last = w.first[1:][document]
    owners, found = [], []
    for n in range(shortest, longest + 1):
        first = np.flatnonzero(np.arange(len(start)) + n <= last)
        a, b = start[first], end[first + n - 1]
        owners.append(document[first])
        found.append(crc[b] ^ moved_on(crc[a], b - a))
    return np.concatenate(owners), np.concatenate(found)


def _bucketed(texts: pa.Array, ngrams: tuple[int, int], buckets: int) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
    for part in chunks(texts):
        w = split_words(part, LETTERS_AND_DIGITS)
        owner, crc = sequence_crcs(w, *ngrams)
        yield w, owner, crc % buckets


def bucket_counts(texts: DataFrame, ngrams: tuple[int, int] = NGRAMS, buckets: int = BUCKETS) -> DataFrame:
    """How many word sequences of all texts fall into each bucket that has any, as (bucket, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, _, bucket in _bucketed(batch.column(0), ngrams, buckets):
                total += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    return texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Thousandths of the log ratio between target and corpus share of each bucket, rounded down.

    Each bucket counts one sequence more than it has, so none is empty.  The
    counts have one row per bucket, which bounds what is gathered here.
    """
    spark = corpus.sparkSession
    s, t = F.coalesce("s", F.lit(0)), F.coalesce("t", F.lit(0))
    joined = (
        spark.range(buckets)
        .withColumnRenamed("id", "bucket")
        .join(corpus.withColumnRenamed("n", "s"), "bucket", "left")
        .join(target.withColumnRenamed("n", "t"), "bucket", "left")
        .select("bucket", s.cast("double").alias("s"), t.cast("double").alias("t"))
    )
    all_s, all_t = (F.sum(c).over(Window.partitionBy(F.lit(0))) for c in ("s", "t"))
    ratio = (F.col("t") + 1) * (all_s + buckets) / ((F.col("s") + 1) * (all_t + buckets))
    rows = joined.select("bucket", F.floor(1000 * F.log(ratio)).alias("gain")).collect()
    gains = np.zeros(buckets, dtype=np.int64)
    gains[[r.bucket for r in rows]] = [r.gain for r in rows]
    return gains


def _weigher(gains: np.ndarray, ngrams: tuple[int, int]):
    fields = ("n_words", "n_features", "weight")

    @arrow_udf(StructType([StructField(name, LongType()) for name in fields]))
    def weigh(texts: pa.Array) -> pa.Array:
        out = []
        for w, owner, bucket in _bucketed(texts, ngrams, len(gains)):
            total = np.append(0, np.cumsum(gains[bucket][np.argsort(owner, kind="stable")]))
            n = np.bincount(owner, minlength=len(w))
            stop = np.cumsum(n)
            columns = (w.count(), n, total[stop] - total[stop - n])
            out.append(pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], fields))
        return pa.concat_arrays(out)

    return weigh


def gumbel_noise(key: Column, seed: int = SEED) -> Column:
    """Thousandths of a Gumbel-distributed number that depends on the seed and the key alone, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(share)))


def rank_by_resemblance(
    documents: DataFrame,
    target: DataFrame,
    *,
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    ngrams: tuple[int, int] = NGRAMS,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """Per document: doc_id, n_features, weight, score, and its rank among those drawn.

    `percent` of the documents of at least `min_words` words are drawn, highest
    score first, ties by doc_id; all others have no rank.  Null and empty texts
    weigh nothing.  Repeated rows count and compete one by one; a row without
    doc_id has no score and comes last.  An empty corpus or target is allowed:
    every bucket then counts as equally rare there.

    Ranks come from one distributed sort: each row knows its place within its
    part, and the sizes of the earlier parts are added.
    """
    gains = bucket_gains(bucket_counts(documents, ngrams, buckets), bucket_counts(target, ngrams, buckets), buckets)
    weighed = documents.select("doc_id", F.inline(F.array(_weigher(gains, ngrams)("text"))))
    scored = weighed.withColumns(
        {"score": F.col("weight") + gumbel_noise(F.col("doc_id")), "open": F.col("n_words") >= min_words}
    )
    place = F.monotonically_increasing_id()
    # Stored first, as sorting reads its input twice.
    ordered = checkpointed(scored).orderBy(F.col("open").desc(), F.col("score").desc_nulls_last(), "doc_id")
    ordered = checkpointed(ordered.select("doc_id", "n_features", "weight", "score", "open", place.alias("place")))
    part, row = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    sizes = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.count_if("open").alias("n_open"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    drawn = F.floor(F.sum("n_open").over(Window.partitionBy(F.lit(0))) * percent / 100)
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), drawn.alias("drawn"))
    rank = F.col("before") + row + 1
    return ordered.join(F.broadcast(offsets), part == F.col("part")).select(
        "doc_id", "n_features", "weight", "score", F.when(rank <= F.col("drawn"), rank).alias("rank")
    )


def draw_documents(documents: DataFrame, target: DataFrame, **params) -> DataFrame:
    """The drawn documents with their columns unchanged; repeated rows of a drawn document all come along."""
    drawn = rank_by_resemblance(documents, target, **params).where("rank IS NOT NULL").select("doc_id").distinct()
    return documents.join(drawn, "doc_id", "left_semi")
