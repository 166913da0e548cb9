"""Finding personal data: fixed patterns, and a character tagger for what they miss.

Patterns for e-mail addresses, IP addresses, payment cards and phone numbers
find the regular cases.  Their spans in a bounded sample of documents label
windows of characters, from which a small bidirectional LSTM with CRF
transitions learns how such data look in their surroundings.  It then reads
every window that holds a digit or an @, without which none of these kinds
exists; scores of overlapping windows are added up, and one best path over
each stretch settles where a span starts and ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from lendkpi.llm.secret_scan import SPANS
from lendkpi.llm.tagger import Tagger, codes

KINDS = ("email", "ip", "card", "phone")
#: Spans that only the tagger finds are listed after those of the patterns, under names of their own.
LIKELY = tuple(f"likely_{kind}" for kind in KINDS)

# Runs are taken whole and entered at their start only, or long ones would be tried from every place.
EMAIL = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+"
)
IP = regex.compile(r"(?:\G|(?<![0-9]))[0-9]++(\.[0-9]++){3}")
CARD = regex.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NUMBER_END = regex.compile(r"[0-9]++|.", regex.DOTALL)

WINDOW = 48
#: Labelled windows that the tagger learns from, at most.
TRAINING_WINDOWS = 4000
#: Windows whose scores are computed together.
SCORED_AT_ONCE = 4096
#: Digits that a likely phone number has at least; the pattern's own have more.
MIN_DIGITS = 7


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans of the fixed patterns as (kind number, start, end), by kind and start."""
    spans = [(0, *m.span()) for m in EMAIL.finditer(text)] if "@" in text else []
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            spans.append((1, *m.span()))
    for m in CARD.finditer(text):
        digits = _digits(m[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((2, *m.span()))
    if "+" in text:
        spans += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return spans


def _marks(text: str) -> np.ndarray:
    """Places of digits and @, one of which every span holds."""
    chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.flatnonzero(((chars >= 48) & (chars <= 57)) | (chars == 64))


def _starts(text: str) -> np.ndarray:
    """Starts of the windows, half a window apart, that hold a digit or an @."""
    half = WINDOW // 2
    block = _marks(text) // half
    return np.unique(np.concatenate((block - 1, block))) * half


def _windows(text: str, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    padded = np.pad(values, (WINDOW, WINDOW))
    return padded[starts[:, None] + np.arange(WINDOW) + WINDOW]


def labelled_windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Character codes and tags of the windows of one text; tag 0 is outside any span."""
    tags = np.zeros(len(text), dtype=np.int64)
    for kind, start, end in pattern_spans(text):
        tags[start:end] = kind + 1
    starts = _starts(text)
    return _windows(text, starts, codes(text)), _windows(text, starts, tags)


@arrow_udf(ArrayType(StructType([StructField("label", IntegerType()), StructField("row", BinaryType())])))
def _training_rows(texts: pa.Array) -> pa.Array:
    """The windows of each text with their tags, labelled with the greatest tag in them."""
    rows = []
    for text in texts:
        x, y = labelled_windows(text.as_py() or "")
        rows.append([{"label": int(t.max()), "row": np.stack((c, t)).astype(np.uint8).tobytes()} for c, t in zip(x, y, strict=True)])
    return pa.array(rows, pa.list_(pa.struct([("label", pa.int32()), ("row", pa.binary())])))


def with_bare_phones(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add a copy of each window with a phone number whose + is a blank, so that the rest of the number is learnt."""
    plus, blank = codes("+ ")
    lead = (x == plus) & (y == KINDS.index("phone") + 1)
    some = lead.any(axis=1)
    bare_x, bare_y = np.where(lead, blank, x)[some], np.where(lead, 0, y)[some]
    return np.concatenate((x, bare_x)), np.concatenate((y, bare_y))


def train_tagger(documents: DataFrame, windows: int = TRAINING_WINDOWS, steps: int = 250) -> Tagger | None:
    """A tagger fitted to at most `windows` distinct windows, chosen by hash; None if there are none.

    Each kind, and the windows without a span, have an equal share, so that rare
    kinds are learnt too.  What a kind leaves of its share goes to windows
    without a span first.
    """
    rows = documents.where(F.col("text").rlike("[0-9@]")).select(F.inline(_training_rows("text"))).distinct()
    rank = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("row"), "row"))
    ranked = rows.withColumn("rank", rank).where(F.col("rank") <= windows)
    share = windows // (len(KINDS) + 1)
    sample = ranked.orderBy(F.col("rank") > share, "label", "rank").limit(windows).select("row").collect()
    if not sample:
        return None
    data = np.frombuffer(b"".join(bytes(r.row) for r in sample), np.uint8).reshape(-1, 2, WINDOW).astype(np.int64)
    tagger = Tagger(len(KINDS) + 1)
    tagger.fit(*with_bare_phones(data[:, 0], data[:, 1]), steps)
    return tagger


def tagged_spans(text: str, tagger: Tagger) -> list[tuple[int, int, int]]:
    """Spans by the tagger alone, as (kind number, start, end)."""
    starts = _starts(text)
    if not len(starts):
        return []
    values, spans = codes(text), []
    near_middle = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1))[:, None] / (WINDOW / 2)
    for stretch in np.split(starts, np.flatnonzero(np.diff(starts) > WINDOW // 2) + 1):
        begin = stretch[0]
        sums = np.zeros((stretch[-1] - begin + WINDOW, len(KINDS) + 1), dtype=np.float32)
        for first in range(0, len(stretch), SCORED_AT_ONCE):
            part = stretch[first : first + SCORED_AT_ONCE]
            for at, scores in zip(part - begin, tagger.scores(_windows(text, part, values)), strict=True):
                sums[at : at + WINDOW] += scores * near_middle
        tags = tagger.best_path(sums)
        edges = np.flatnonzero(np.diff(np.concatenate(([0], tags, [0]))))
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if tags[a]:
                spans.append((int(tags[a]) - 1, max(0, int(a + begin)), min(len(text), int(b + begin))))
    return spans


def is_plausible(kind: int, found: str) -> bool:
    """Whether a span of the tagger can be what it says; numbers that break the rules of their kind are not."""
    digits = _digits(found)
    if kind == 0:
        return "@" in found.strip("@")
    if kind == 1:
        parts = regex.findall("[0-9]+", found)
        return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    if kind == 2:
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return MIN_DIGITS <= len(digits) <= 15


def find_spans(text: str | None, tagger: Tagger | None) -> list[tuple[str, int, int]]:
    """All spans of one text: those of the patterns, then those that the tagger adds beside them."""
    if not text or not len(_marks(text)):
        return []
    fixed = pattern_spans(text)
    added = []
    for kind, start, end in tagged_spans(text, tagger) if tagger else []:
        found = text[start:end]
        start, end = start + len(found) - len(found.lstrip()), end - len(found) + len(found.rstrip())
        # A number that the tagger cuts is taken to its last digit.
        end = NUMBER_END.match(text, end - 1).end() if kind else end
        if is_plausible(kind, text[start:end]) and not any(a < end and start < b for _, a, b in fixed):
            added.append((kind, start, end))
    return [(KINDS[k], a, b) for k, a, b in fixed] + [(LIKELY[k], a, b) for k, a, b in sorted(added)]


def find_personal_data(documents: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Add column `personal`, the spans of personal data in `text`, replacing a column of that name.

    Spans are ordered by kind and start; offsets count characters and ends are
    exclusive.  A null text has none.  Without a tagger, one is trained on a
    sample of the documents themselves.
    """
    tagger = tagger or train_tagger(documents)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @arrow_udf(SPANS)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = ([{"kind": k, "start": a, "end": b} for k, a, b in find_spans(t.as_py(), tagger)] for t in texts)
            yield pa.array(list(found), kind)

    return documents.withColumn("personal", spans("text"))
