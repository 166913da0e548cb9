"""The KPI report from other sources than the four stored tables: from CSV files, and from raw deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendkpi import schemas
from lendkpi.operators.versions import current_loans, distinct_rows
from lendkpi.plans import jobs, report
from lendkpi.sources import csv_files
from lendkpi.sources.tables import SchemaMismatchError, check_schema, path_exists

# CSV files state the tables as they count, so none says when a row was extracted.
CSV_TABLES = {
    name: StructType([f for f in schemas.TABLES[name].fields if f.name != "extracted_at"]) for name in schemas.REPORT_TABLES
}


def csv_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.csv"


def publish_csv_tables(tables: dict[str, DataFrame], folder: str) -> None:
    """Write the four report tables as headed CSV: current loans, and every other distinct row."""
    for name, schema in CSV_TABLES.items():
        counted = current_loans(tables[name]) if name == "loan_portfolio" else distinct_rows(tables[name])
        csv_files.write_csv(counted.select(*schema.fieldNames()), csv_path(folder, name))


def read_csv_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four report tables from CSV files with exactly the published columns.

    A missing file or a differing header fails, naming the table and column,
    before any row is read.
    """
    out = {}
    for name, schema in CSV_TABLES.items():
        path = csv_path(folder, name)
        if not path_exists(spark, path):
            raise FileNotFoundError(f"{name}: no file {path!r}")
        header = spark.read.option("header", True).csv(path).columns
        for found, expected in zip([*header, None], [*schema.fieldNames(), None]):
            if found != expected:
                raise SchemaMismatchError(f"{name}: column {found!r} where {expected!r} was expected")
        out[name] = check_schema(name, csv_files.read_csv(spark, path, schema))
    return out


def csv_report_job(
    spark: SparkSession, tables: dict[str, DataFrame], folder: str, path: str, *, generated: str, **params
) -> DataFrame:
    """Publish the report tables as CSV files and write the KPI report from those files alone.

    Every loan line is a current loan.  Receipts of one loan and month can look
    alike once their extraction time is gone, so every collections line counts.
    """
    publish_csv_tables(tables, folder)
    published = read_csv_tables(spark, folder)
    report.log_row_counts(spark, "read", published)
    return report.report_json(spark, published, path, generated=generated, dedupe=False, count_rows=True, **params)


def feed_to_report_job(
    spark: SparkSession,
    lines: DataFrame,
    collections: DataFrame,
    pnl: DataFrame,
    risk: DataFrame,
    folder: str,
    path: str,
    *,
    generated: str,
    **params,
) -> DataFrame:
    """Ingest raw loan files and collections, and write the KPI report from the tables written.

    Under `folder` go the tables loans and collections, and quarantine, which
    holds everything set aside by either step (see `read_quarantine`).  A
    rerun replaces all of it with the same content.
    """
    folder = folder.rstrip("/")
    aside = f"{folder}/quarantine/source="
    loans = jobs.ingest_loan_feed(spark, lines, f"{folder}/loans", f"{aside}loan_feed")
    receipts = jobs.ingest_collections(spark, collections, loans, f"{folder}/collections", f"{aside}collections")
    tables = {
        "loan_portfolio": check_schema("loan_portfolio", loans),
        "collections": receipts,
        "profit_loss": pnl,
        "risk_metrics": risk,
    }
    report.log_row_counts(spark, "ingested", tables)
    return report.report_json(spark, tables, path, generated=generated, count_rows=True, **params)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """What `feed_to_report_job` set aside: source, reason, and the file line or the collections row."""
    aside = spark.read.option("mergeSchema", True).parquet(f"{folder.rstrip('/')}/quarantine")
    return aside.select("source", "reason", *[c for c in aside.columns if c not in ("source", "reason")])
