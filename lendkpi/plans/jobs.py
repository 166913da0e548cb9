"""Batch jobs that write tables: ingest, build, merge and export.

The build and ingest jobs replace their output and return the written table
read back, so callers see exactly what landed; the merge only adds files.  Tables are Parquet partitioned by year and month;
each task sorts its rows by partition before writing, which keeps the number
of open files per task at one without an extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendkpi import schemas
from lendkpi.functions.texts import LISTED, listed_value
from lendkpi.operators import profitability, repayments, timeseries
from lendkpi.operators.validation import LOAN_RULES, broken_rules
from lendkpi.operators.versions import LOAN_KEY, current_loans, distinct_rows
from lendkpi.sources import csv_files
from lendkpi.sources.feed import accepted_rows, parse_feed_lines, refused_lines
from lendkpi.sources.tables import path_exists

PARTITIONS = ("year", "month")
MAX_RECORDS_PER_FILE = 5_000_000


def write_partitioned(df: DataFrame, path: str, *, dynamic: bool = False, mode: str = "overwrite") -> None:
    """Write df as Parquet partitioned by year and month.

    With `dynamic`, only the partitions present in df are replaced; otherwise
    the whole table at `path` is replaced, unless `mode` says otherwise.  Rows are gathered by month first,
    in parts of Spark's advisory size, so the number of files follows the data
    and not the number of tasks.
    """
    w = (
        df.hint("rebalance", *[F.col(c) for c in PARTITIONS])
        .sortWithinPartitions(*PARTITIONS)
        .write.mode(mode)
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*PARTITIONS)
    )
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a year/month-partitioned table back with its columns in schema order."""
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(*schema.fieldNames())


# --- raw loan feed -------------------------------------------------------


def validate_feed_rows(accepted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with the rule they break) of parsed feed rows."""
    null_key = F.col("loan_id").isNull() | F.col("month").isNull() | F.col("year").isNull()
    rules = F.when(null_key, F.array(F.lit("null_key"))).otherwise(broken_rules(accepted, LOAN_RULES))
    tagged = accepted.withColumn("_rules", rules)
    valid = tagged.where(F.size("_rules") == 0).drop("_rules")
    bad = tagged.where(F.size("_rules") > 0).select(
        "file_name", "line_no", F.explode("_rules").alias("reason")
    )
    return valid, bad


def ingest_loan_feed(
    spark: SparkSession, lines: DataFrame, out_path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Parse, validate and deduplicate raw feed lines into a loan table.

    Rejected files, bad lines and rows breaking a loan rule go to the
    quarantine (file_name, line_no, reason).  Of the rest, one row per loan
    key survives: the one from the greatest file name, then line number.
    """
    parsed = parse_feed_lines(lines).persist()
    try:
        valid, bad_rows = validate_feed_rows(accepted_rows(parsed))
        w = Window.partitionBy(*LOAN_KEY).orderBy(F.col("file_name").desc(), F.col("line_no").desc())
        kept = valid.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
        write_partitioned(kept.select(*schemas.LOAN_FEED.fieldNames()), out_path)
        if quarantine_path:
            q = refused_lines(parsed).select("file_name", "line_no", "reason").unionByName(bad_rows)
            q.write.mode("overwrite").parquet(quarantine_path)
    finally:
        parsed.unpersist()
    return read_partitioned(spark, out_path, schemas.LOAN_FEED)


# --- collections ---------------------------------------------------------


def ingest_collections(
    spark: SparkSession,
    collections: DataFrame,
    loans: DataFrame,
    out_path: str,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Drop exact repeats, set aside rows for unknown loan-months with the reason, write the rest."""
    keys = loans.select(*LOAN_KEY).distinct().withColumn("_known", F.lit(True))
    rows = distinct_rows(collections).join(keys, list(LOAN_KEY), "left").persist()
    try:
        write_partitioned(rows.where("_known").select(*collections.columns), out_path)
        if quarantine_path:
            unknown = rows.where("_known IS NULL").select(*collections.columns, F.lit("unknown_loan").alias("reason"))
            unknown.write.mode("overwrite").parquet(quarantine_path)
    finally:
        rows.unpersist()
    return read_partitioned(spark, out_path, schemas.COLLECTIONS)


def dedupe_collections(spark: SparkSession, collections: DataFrame, out_path: str) -> DataFrame:
    """Write one row per distinct collections row; receipts that differ in any column stay."""
    write_partitioned(distinct_rows(collections), out_path)
    return read_partitioned(spark, out_path, schemas.COLLECTIONS)


BUILT_COLLECTIONS = StructType([f for f in schemas.COLLECTIONS.fields if f.name != "extracted_at"])


def build_collections(spark: SparkSession, loans: DataFrame, out_path: str, **params) -> DataFrame:
    """Write the expected collections of current live loans as a collections table."""
    built = repayments.build_expected_collections(loans, **params)
    write_partitioned(built, out_path)
    return read_partitioned(spark, out_path, BUILT_COLLECTIONS)


# --- company tables ------------------------------------------------------


def build_pnl(spark: SparkSession, pnl: DataFrame, out_path: str, ratio_by_year=None, tax_rate=None) -> DataFrame:
    """Rebuild the P&L (provisions from ratios, then the waterfall) and write it."""
    kwargs = {"ratio_by_year": ratio_by_year}
    if tax_rate is not None:
        kwargs["tax_rate"] = tax_rate
    profitability.rebuild_pnl(pnl, **kwargs).write.mode("overwrite").parquet(out_path)
    return spark.read.schema(schemas.PROFIT_LOSS).parquet(out_path)


RISK_SERIES = ("gnpa_pct", "cost_of_funds", "car_pct", "pcr_pct")


def fill_risk_series(
    spark: SparkSession,
    anchors: DataFrame,
    out_path: str,
    start: tuple[int, int] = (2022, 1),
    end: tuple[int, int] = (2024, 12),
    series=RISK_SERIES,
) -> DataFrame:
    """One row per month from start to end, one 2-place column per anchored series."""
    filled = timeseries.interpolate_monthly_rounded(anchors, start, end)
    months = timeseries.month_spine(anchors, start, end).select("year", "month")
    wide = filled.where(F.col("series").isin(*series)).groupBy("year", "month").agg(
        *[F.max(F.when(F.col("series") == s, F.col("value"))).alias(s) for s in series]
    )
    table = months.join(wide, ["year", "month"], "left").select(
        "year", "month", *[F.col(s).cast("decimal(9,2)").alias(s) for s in series]
    )
    table.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path).select("year", "month", *series)


# --- misspelt categories ---------------------------------------------------


def standardise_loans(spark: SparkSession, loans: DataFrame, out_path: str, unmatched_path: str) -> DataFrame:
    """Write the current loans with misspelt categories brought back to the listed values.

    Texts that stand for no listed value stay as they are; they are listed in
    the table at `unmatched_path` with their column and number of rows.
    """
    listed = {c: listed_value(c, values) for c, values in LISTED.items()}
    write_partitioned(current_loans(loans).withColumns(listed), out_path)
    table = read_partitioned(spark, out_path, schemas.LOAN_PORTFOLIO)
    texts = F.array(*[F.struct(F.lit(c).alias("column"), F.when(~F.col(c).isin(*values), F.col(c)).alias("text")) for c, values in LISTED.items()])
    unmatched = table.select(F.inline(texts)).where("text IS NOT NULL").groupBy("column", "text")
    unmatched.agg(F.count("*").alias("row_count")).write.mode("overwrite").parquet(unmatched_path)
    return table


# --- loan table merge and export -----------------------------------------


def upsert_latest(target_path: str, batch: DataFrame) -> None:
    """Merge a batch of loan deliveries into a keyed table where the latest extract wins.

    The batch's rows are added to the table's files and nothing is replaced, so
    the cost follows the batch, and a run that stops half-way loses nothing:
    applying the batch again repeats rows at worst.  `read_latest` settles which
    row of a key counts, whatever the order of arrival.
    """
    rows = current_loans(batch.select(*schemas.LOAN_PORTFOLIO.fieldNames()))
    write_partitioned(rows, target_path, mode="append")


def read_latest(spark: SparkSession, target_path: str) -> DataFrame:
    """The table that `upsert_latest` keeps: one row per loan key, the latest extract."""
    return current_loans(read_partitioned(spark, target_path, schemas.LOAN_PORTFOLIO))


def compact_latest(spark: SparkSession, target_path: str, new_path: str) -> None:
    """Write the latest rows of a merged table to a new folder, which can take the table's place from then on."""
    write_partitioned(read_latest(spark, target_path), new_path, mode="errorifexists")


def table_exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


def export_current_loans_csv(spark: SparkSession, loans: DataFrame, out_path: str) -> DataFrame:
    """Write the current loan rows as headed CSV and return them read back."""
    table = current_loans(loans).select(*schemas.LOAN_FEED.fieldNames())
    csv_files.write_csv(table, out_path)
    return csv_files.read_csv(spark, out_path, schemas.LOAN_FEED)
