"""Parsing raw loan feed files delivered as text lines.

The feed arrives as rows (file_name, line_no, line): one row per text line of
a CSV file.  Parsing is a handful of built-in string expressions per line, so
it runs inside generated code on every executor; the only shuffle joins each
line to its file's header check (one row per file, broadcast by adaptive
execution when small, a skew-split shuffle join otherwise).

Rules:
- a leading byte-order mark (first line) and a trailing carriage return are removed;
- a file whose first line is not exactly the header is rejected whole;
- blank lines and lines starting with '#' are skipped;
- fields follow CSV quoting (double quotes, "" inside a quoted field);
  an unquoted empty field or NA is null, a quoted empty field is empty text;
- a line with other than 12 fields, or a value not of its column's type
  (plain digits, optional sign, '.' decimals within the column's precision),
  is quarantined with its file_name, line_no and reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType

from lendkpi.schemas import LOAN_FEED

FEED_HEADER = ",".join(f.name for f in LOAN_FEED.fields)

_FIELD_END = "\u0001,\u0001"
_BOM = "\ufeff"


def _pattern(dtype) -> str:
    if isinstance(dtype, (IntegerType, LongType)):
        return r"^[+-]?[0-9]+$"
    if isinstance(dtype, DecimalType):
        whole = dtype.precision - dtype.scale
        return rf"^[+-]?[0-9]{{1,{whole}}}(\.[0-9]{{1,{dtype.scale}}})?$"
    return ""


def _unquoted(raw: Column) -> Column:
    """Field text without CSV quoting, or null for an unquoted empty field or NA."""
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    inner = F.regexp_replace(F.substring(raw, 2, F.length(raw) - 2), '""', '"')
    return F.when(quoted, inner).when((raw != "") & (raw != "NA"), raw)


def _fields(parts: str) -> Column:
    """Raw fields of a line, given cut at its quotes: split at the commas that an even number of quotes follows."""
    outside = lambda i: (F.size(parts) - 1 - i) % 2 == 0
    marked = F.transform(parts, lambda part, i: F.when(outside(i), F.replace(part, F.lit(","), F.lit(_FIELD_END))).otherwise(part))
    return F.split(F.array_join(marked, '"'), _FIELD_END, -1)


def _stage(df: DataFrame, keep: list[str], exprs: list[Column]) -> DataFrame:
    """Add `exprs` as columns through a one-row generator.

    Filters above a generator are not rewritten in terms of its inputs, so
    each parsing step is evaluated once per line instead of being copied
    into every later predicate that reads it.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*exprs))))


def _clean_lines(lines: DataFrame) -> DataFrame:
    line = F.regexp_replace(F.col("line"), "\r$", "")
    line = F.when(F.col("line_no") == 1, F.regexp_replace(line, f"^{_BOM}", "")).otherwise(line)
    return lines.select("file_name", "line_no", line.alias("text"))


def parse_feed_lines(lines: DataFrame, header: str = FEED_HEADER, schema=LOAN_FEED) -> DataFrame:
    """Every data line with its typed columns and, where it cannot be taken, the reason.

    Lines of a file without the right header all carry the reason
    'header_mismatch' and are not parsed.  Headers are checked by a scan of
    first lines alone.
    """
    clean = _clean_lines(lines)
    headers = clean.where(F.col("line_no") == 1).groupBy("file_name").agg(F.min(F.col("text") == header).alias("_ok"))
    known = F.coalesce("_ok", F.lit(False))
    is_data = (F.col("line_no") > 1) & (F.trim("text") != "") & ~F.col("text").startswith("#")
    data = clean.join(headers, "file_name", "left").withColumn("_ok", known).where(~F.col("_ok") | is_data)
    n = len(schema.fields)
    kept = ["file_name", "line_no", "text", "_ok"]
    cut = _stage(data, kept, [F.when(F.col("_ok"), F.split("text", '"', -1)).alias("_q")])
    split = cut.select(*kept, _fields("_q").alias("_f"))
    texts = _stage(
        split, kept, [F.size("_f").alias("_n"), *[_unquoted(F.get(F.col("_f"), i)).alias(f"_t{i}") for i in range(n)]]
    )
    values = []
    for i, f in enumerate(schema.fields):
        t = F.col(f"_t{i}")
        if isinstance(f.dataType, StringType):
            values.append(t.alias(f.name))
        else:
            values.append(F.when(t.rlike(_pattern(f.dataType)), t.try_cast(f.dataType)).alias(f.name))
    typed = _stage(texts, [*kept, "_n", *[f"_t{i}" for i in range(n)]], values)
    bad = [
        F.when(F.col(f"_t{i}").isNotNull() & F.col(f.name).isNull(), F.lit(f.name))
        for i, f in enumerate(schema.fields)
        if not isinstance(f.dataType, StringType)
    ]
    bad_list = F.concat_ws(",", *bad)
    reason = (
        F.when(~F.col("_ok"), F.lit("header_mismatch"))
        .when(F.col("_n") != n, F.lit("field_count"))
        .when(bad_list != "", F.concat(F.lit("bad_value:"), bad_list))
    )
    return typed.select("file_name", "line_no", *schema.fieldNames(), reason.alias("reason"), F.col("text").alias("line"))


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """The lines that were taken, typed."""
    return parsed.where("reason IS NULL").drop("reason", "line")


def refused_lines(parsed: DataFrame) -> DataFrame:
    """The lines that were not, with the reason; a rejected file stands once, with its first line."""
    refused = parsed.where("reason IS NOT NULL").select("file_name", "line_no", "reason", "line")
    whole_file = F.col("reason") == "header_mismatch"
    files = refused.where(whole_file).groupBy("file_name", "reason").agg(
        F.min("line_no").alias("line_no"), F.min_by("line", "line_no").alias("line")
    )
    return refused.where(~whole_file).unionByName(files)


def scan_feed_lines(lines: DataFrame, header: str = FEED_HEADER, schema=LOAN_FEED) -> tuple[DataFrame, DataFrame]:
    """Parse feed lines into (accepted, quarantine).

    accepted: file_name, line_no and the typed feed columns, one row per
    accepted data line.  quarantine: file_name, line_no, reason, line; a
    rejected file appears once with its first line number and reason
    'header_mismatch'.
    """
    parsed = parse_feed_lines(lines, header, schema)
    return accepted_rows(parsed), refused_lines(parsed)


def csv_scan(lines: DataFrame) -> DataFrame:
    """Accepted feed lines under the fixed loan feed schema, in file order."""
    accepted, _ = scan_feed_lines(lines)
    return accepted
