"""Finding credentials in texts: known shapes, and strings too random to be words.

Three fixed patterns find assigned passwords and tokens, access keys and long
hex strings.  Beyond them, every long unbroken string that mixes letters and
digits is read through a sliding window whose Shannon entropy is kept up to
date by adding and removing one character count at a time; where it stays
above the limit of the string's character class, the string is reported,
unless the allow-list knows it as harmless.
"""

from __future__ import annotations

import re
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from lendkpi.llm.tables import free_name

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "entropy")
SPANS = ArrayType(
    StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])
)

KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

WINDOW = 20
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
#: Character classes from narrow to wide, with the entropy in bits per character that a random window exceeds.
CLASSES = (
    (re.compile(r"[0-9a-f]+|[0-9A-F]+"), 3.0),
    (re.compile(r"[0-9a-z_-]+|[0-9A-Z_-]+"), 3.6),
    (re.compile(r".+"), 3.8),
)
#: Identifiers that look random but give no access.
UUID = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.IGNORECASE)
#: What placeholders are made of; a string is harmless only if next to nothing else is left of it.
PLACEHOLDER = re.compile(
    r"example|placeholder|changeme|sample|dummy|your|test|access|secret|password|token|api|key|here|x{4,}|0{7,}|1234567(?:890?)?",
    re.IGNORECASE,
)

#: Words and numbers inside names such as report_2024-final or OverviewPage2; those of random strings are far shorter.
PIECE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
READABLE_PIECE = 3.5

_DIGITS = b"0123456789"
# A window holds one character more while it moves.
_GAIN = [0.0] + [n * log2(n) for n in range(1, WINDOW + 2)]


def random_part(text: str, limit: float, window: int = WINDOW) -> tuple[int, int] | None:
    """First and last character of the windows whose entropy reaches `limit`, or None."""
    counts: dict[str, int] = {}
    total, begin, end = 0.0, None, 0
    for i, char in enumerate(text):
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += _GAIN[n + 1] - _GAIN[n]
        if i >= window:
            old = text[i - window]
            n = counts[old]
            counts[old] = n - 1
            total += _GAIN[n - 1] - _GAIN[n]
        if i >= window - 1 and log2(window) - total / window >= limit:
            begin, end = (i - window + 1 if begin is None else begin), i + 1
    return None if begin is None else (begin, end)


def is_harmless(string: str) -> bool:
    """Whether the whole string is an identifier, a readable name, or a placeholder with up to three other letters or digits."""
    if UUID.fullmatch(string) or sum(c.isalnum() for c in PLACEHOLDER.sub("", string)) <= 3:
        return True
    pieces = PIECE.findall(string)
    return sum(map(len, pieces)) >= READABLE_PIECE * len(pieces)


def _by_entropy(text: str) -> list[tuple[int, int]]:
    found = []
    for match in CANDIDATE.finditer(text):
        string = match[0]
        letters = string.strip("0123456789+/_=-")
        if not letters or letters == string and not any(c.isdigit() for c in string) or is_harmless(string):
            continue
        limit = next(bits for kind, bits in CLASSES if kind.fullmatch(string))
        part = random_part(string, limit)
        if part:
            found.append((match.start() + part[0], match.start() + part[1]))
    return found


def find_spans(text: str | None) -> list[tuple[int, int, int]]:
    """Spans of one text as (start, kind number, end), in order."""
    if not text:
        return []
    spans = [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    lower = text.lower()
    if any(word in lower for word in KEYWORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    raw = text.encode()
    if len(raw.translate(None, _DIGITS)) < len(raw):
        spans += [
            (start, 3, end)
            for start, end in _by_entropy(text)
            if not any(a <= start and end <= b for a, _, b in spans)
        ]
    return sorted(spans)


@arrow_udf(SPANS)
def secret_spans(texts: pa.Array) -> pa.Array:
    """Spans of credentials, by start and kind; none for a null text.  Offsets count characters, ends are exclusive."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    found = ([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_spans(t.as_py())] for t in texts)
    return pa.array(found, kind)


def spans_text(spans: Column) -> Column:
    """Spans written as kind:start:end, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def masked(text: Column, spans: Column, mask: str) -> Column:
    """The text with each span, or run of overlapping spans, replaced by `mask`."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def cut(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]
        kept = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.struct(
            F.when(fresh, F.concat(done["out"], kept, F.lit(mask))).otherwise(done["out"]).alias("out"),
            F.greatest(done["at"], span["end"]).alias("at"),
        )

    rest = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, cut, rest)).otherwise(text)


def find_secrets(documents: DataFrame, into: str = "secrets") -> DataFrame:
    """Add column `into`, the credential spans of `text`, replacing a column of that name."""
    return documents.withColumn(into, secret_spans("text"))


def mask_secrets(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The documents with every credential masked and n_chars, where there is one, brought up to date."""
    spans = free_name(documents, "secrets")
    out = find_secrets(documents, spans).withColumn("text", masked(F.col("text"), F.col(spans), mask))
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        out = out.withColumn("n_chars", F.when(F.size(spans) > 0, length).otherwise(F.col("n_chars")))
    return out.select(*[F.col(f"`{c}`") for c in documents.columns])
