"""Quality rules for documents, with thresholds that follow each language and source.

Two fixed rules reject texts that are too short or mostly repeat themselves.
All other limits adapt: every (language, source) group keeps one mergeable
quantile sketch per measure, and a document is rejected where a measure lies
far above its group's upper quartile, measured in the group's own spread.  Groups with few documents use the merged
sketches of their language, or of the whole table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StructField, StructType

from lendkpi.llm.tables import bound_batches, free_name
from lendkpi.llm.words import Words, chunks, shingle_hashes, split_words
from lendkpi.session import checkpointed

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

#: Measures with adaptive upper limits, and the least distance from the group's upper quartile to its limit.
#: It matters where most documents measure the same, such as no symbols at all, and the spread is none.
MEASURES = {"word_length": 0.5, "symbol_share": 0.1, "dup_line_share": 0.5}
#: Interquartile ranges between the upper quartile and the limit.
SPREADS = 6
MIN_GROUP = 100
SKETCH_SIZE = 400
BROADCAST_GROUPS = 50_000

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(SYMBOLS)] = True


def _repeat_words(windows: np.ndarray, n_words: int) -> int:
    """Words covered by windows that occur at least twice."""
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    repeated = np.isin(windows, again)
    edge = np.zeros(n_words + 1, dtype=np.int64)
    edge[: len(windows)] += repeated
    edge[WINDOW : WINDOW + len(windows)] -= repeated
    return int(np.count_nonzero(np.cumsum(edge)))


def _lines(text: bytes) -> tuple[int, int]:
    """Lines with a word, and how many of them equal an earlier one."""
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(lines), len(lines) - len(set(lines))


def _measure(w: Words) -> pa.StructArray:
    n = w.count()
    characters = w.per_document((w.data & 0xC0) != 0x80)
    blanks = np.diff(w.offsets) - _word_bytes(w)
    lines = [_lines(w.data[a:b].tobytes()) for a, b in zip(w.offsets[:-1], w.offsets[1:], strict=True)]
    windows = shingle_hashes(w.hash, WINDOW)
    repeats = [
        _repeat_words(windows[a : b - WINDOW + 1], b - a) if b - a > WINDOW else 0
        for a, b in zip(w.first[:-1].tolist(), w.first[1:].tolist(), strict=True)
    ]
    columns = [n, characters - blanks, w.per_document(_SYMBOL[w.data]), *zip(*lines, strict=True), repeats]
    return pa.StructArray.from_arrays([pa.array(np.asarray(c, dtype=np.int64)) for c in columns], COUNTS)


def _word_bytes(w: Words) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(w.end - w.start)))
    return total[w.first[1:]] - total[w.first[:-1]]


@arrow_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def text_counts(texts: pa.Array) -> pa.Array:
    """Word, symbol, line and repetition counts of whole texts; all 0 for a null text."""
    return pa.concat_arrays([_measure(split_words(part, fold_case=False)) for part in chunks(texts)])


def _measures(counts: str) -> dict[str, Column]:
    n = F.greatest(F.col(f"{counts}.n_words"), F.lit(1))
    return {
        "word_length": F.col(f"{counts}.word_chars") / n,
        "symbol_share": F.col(f"{counts}.n_symbols") / n,
        "dup_line_share": F.col(f"{counts}.n_dup_lines") / F.greatest(F.col(f"{counts}.n_lines"), F.lit(1)),
    }


def fails_fixed_rules(counts: str) -> Column:
    """Fewer than 20 words, or over 30 % of the words in windows that the text repeats."""
    n, repeats = F.col(f"{counts}.n_words"), F.col(f"{counts}.n_repeat_words")
    return (n < 20) | (100 * repeats > 30 * n)


def _limit(sketch: str, least: float) -> Column:
    """SPREADS interquartile ranges above the upper quartile, and at least `least` above it."""
    high, low = (F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(q)) for q in (0.75, 0.25))
    return (high + F.greatest(SPREADS * (high - low), F.lit(least))).alias(sketch)


def adaptive_limits(counted: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """One row per (_lang, _source) with a struct _limits: the upper limit of each measure.

    `counted` has _lang, _source and _counts.  Documents that fail the fixed
    rules do not shape the limits.  One pass builds a sketch per group and
    measure; merging those sketches gives the limits of a language, which
    stand in for groups of fewer than `min_group` documents.  Those of the whole
    table stand in for languages with fewer.
    """
    measures = [c.alias(m) for m, c in _measures("_counts").items()]
    sketches = checkpointed(
        counted.where(~fails_fixed_rules("_counts"))
        .select("_lang", "_source", *measures)
        .groupBy("_lang", "_source")
        .agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(m, F.lit(SKETCH_SIZE)).alias(m) for m in MEASURES])
    )
    limits = F.struct(*[_limit(m, least) for m, least in MEASURES.items()])
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES]]
    languages = checkpointed(sketches.groupBy("_lang").agg(*merged))
    # Grouped by a constant, as an empty table has no sketch to read limits from.
    table = languages.groupBy(F.lit(0).alias("_all")).agg(*merged).select(limits.alias("_widest"))
    by_lang = languages.select(F.col("_lang").alias("_of"), F.when(F.col("n") >= min_group, limits).alias("_wide"))
    by_lang = by_lang.crossJoin(F.broadcast(table))
    own = sketches.select("_lang", "_source", F.when(F.col("n") >= min_group, limits).alias("_own"))
    return own.join(by_lang, F.col("_lang").eqNullSafe(F.col("_of"))).select(
        "_lang", "_source", F.coalesce("_own", "_wide", "_widest").alias("_limits")
    )


def judge_quality(documents: DataFrame, min_group: int = MIN_GROUP, into: str = "quality") -> DataFrame:
    """Add a struct `into`: the counts of each text, base_failed and kept.

    Needs text, lang and source; a column with the name of `into` is replaced.  A null
    text counts as empty and fails.  Null languages and sources form groups of
    their own.  Equal texts of one group get equal verdicts.  An empty table
    stays empty.
    """
    bound_batches(documents.sparkSession)
    counted = documents.withColumn(into, text_counts("text"))
    limits = checkpointed(
        adaptive_limits(
            counted.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.col(into).alias("_counts")),
            min_group,
        )
    )
    few = limits.count() <= BROADCAST_GROUPS
    group = free_name(counted, "group")
    limits = limits.select(F.struct("*").alias(group))
    same = F.col("lang").eqNullSafe(F.col(f"{group}._lang")) & F.col("source").eqNullSafe(F.col(f"{group}._source"))
    judged = counted.join(F.broadcast(limits) if few else limits, same, "left")
    outlier = F.lit(False)
    for name, value in _measures(into).items():
        outlier |= F.coalesce(value > F.col(f"{group}._limits.{name}"), F.lit(False))
    base_failed = fails_fixed_rules(into)
    verdict = F.col(into).withField("base_failed", base_failed).withField("kept", ~base_failed & ~outlier)
    return judged.withColumn(into, verdict).drop(group)


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that pass all quality rules, with their columns unchanged."""
    verdict = free_name(documents, "quality")
    return judge_quality(documents, into=verdict).where(f"{verdict}.kept").select(*[F.col(f"`{c}`") for c in documents.columns])
