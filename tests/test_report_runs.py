"""Reports from CSV files and raw deliveries, the risk report, and standardised categories."""

import json
import os
import tempfile

import pytest

import edge_tables
from lendkpi import schemas
from lendkpi.plans import jobs, report, report_runs, runs
from lendkpi.sources.feed import FEED_HEADER
from lendkpi.sources.tables import SchemaMismatchError

GENERATED = "2025-01-01T00:00:00"
VALID_LOANS = edge_tables.LOANS[:5]


def _tmp():
    return tempfile.mkdtemp(prefix="lendkpi-test-")


def _document(df):
    return json.loads(df.collect()[0].document)


def test_report_from_csv_equals_the_report_from_tables(spark):
    tables = edge_tables.tables(spark)
    # Made-up receipts that differ in extraction time alone.
    later = tables["collections"].selectExpr("* EXCEPT (extracted_at)", "extracted_at + INTERVAL 1 DAY AS extracted_at")
    tables["collections"] = tables["collections"].unionByName(later)
    out = _tmp()
    report_runs.publish_csv_tables(edge_tables.tables(spark, loans=VALID_LOANS), out + "/csv")
    got = report_runs.csv_report_job(spark, tables, out + "/csv", out + "/a.json", generated=GENERATED)
    assert _document(got) == _document(report.report_json(spark, tables, out + "/b.json", generated=GENERATED))


def test_csv_report_names_a_missing_file_and_a_differing_column(spark):
    out = _tmp()
    tables = edge_tables.tables(spark)
    with pytest.raises(FileNotFoundError, match="loan_portfolio"):
        report_runs.read_csv_tables(spark, out)
    report_runs.publish_csv_tables(tables, out)
    renamed = tables["profit_loss"].withColumnRenamed("opex", "costs")
    renamed.write.mode("overwrite").option("header", True).csv(report_runs.csv_path(out, "profit_loss"))
    with pytest.raises(SchemaMismatchError, match="profit_loss.*costs"):
        report_runs.read_csv_tables(spark, out)


def _lines(spark, *extra):
    """A made-up feed file of the small book's valid loans, with further lines."""
    text = [FEED_HEADER] + [",".join("" if v is None else str(v) for v in row) for row in VALID_LOANS] + list(extra)
    return spark.createDataFrame([("a.csv", i, line) for i, line in enumerate(text, 1)], schemas.FEED_LINES)


def test_feed_report_ignores_what_it_quarantines(spark):
    tables = edge_tables.tables(spark, loans=VALID_LOANS)
    rest = (tables["collections"], tables["profit_loss"], tables["risk_metrics"])
    out = _tmp()
    want = _document(report.report_json(spark, tables, out + "/tables.json", generated=GENERATED))
    bad = ("1,2", "7,13,2024,Home,1.00,1.00,Active,Retail,Metro,12.00,0.10,0")
    lines = _lines(spark, *bad).unionByName(spark.createDataFrame([("b.csv", 1, "not the header"), ("b.csv", 2, "x")], schemas.FEED_LINES))
    for _ in range(2):
        got = report_runs.feed_to_report_job(spark, lines, *rest, out + "/t", out + "/r.json", generated=GENERATED)
        assert _document(got) == want
        aside = report_runs.read_quarantine(spark, out + "/t").collect()
        aside = sorted(aside, key=lambda r: (r.source, r.loan_id or 0))
        reasons = [(r.source, r.reason.split(":")[0], r.file_name, r.line_no, r.loan_id) for r in aside]
        assert [r for r in reasons if r[0] == "collections"] == [("collections", "unknown_loan", None, None, i) for i in (6, 9)]
        assert {r[1:4] for r in reasons if r[0] == "loan_feed"} >= {("field_count", "a.csv", 7), ("header_mismatch", "b.csv", 1)}
        assert {r[3] for r in reasons if r[2] == "a.csv"} == {7, 8}
        assert jobs.read_partitioned(spark, out + "/t/loans", schemas.LOAN_FEED).count() == len(VALID_LOANS)


def test_misspelt_categories_return_to_the_list(spark):
    # Made-up spellings: accents, a combining mark, odd spaces, other letters that merely look alike.
    texts = {"Métro": "Metro", "M étro ": "Metro", "TIER 1": "Tier1", "Åall": "Åall", "Мetro": "Мetro", "": "", None: None}
    base = edge_tables._row(edge_tables.LOANS[0], schemas.LOAN_PORTFOLIO)
    rows = [(i, *base[1:8], text, *base[9:], edge_tables.T0) for i, text in enumerate(texts)]
    loans = spark.createDataFrame(rows, schemas.LOAN_PORTFOLIO)
    out = _tmp()
    got = jobs.standardise_loans(spark, loans, out + "/a", out + "/unmatched")
    assert {r.loan_id: r.geography for r in got.collect()} == dict(enumerate(texts.values()))
    unmatched = spark.read.parquet(out + "/unmatched").collect()
    assert sorted((r.column, r.text, r.row_count) for r in unmatched) == [("geography", t, 1) for t in sorted(t for t in texts if t == texts[t] and t is not None)]
    again = jobs.standardise_loans(spark, got, out + "/b", out + "/unmatched_b")
    assert sorted(again.collect(), key=lambda r: r.loan_id) == sorted(got.collect(), key=lambda r: r.loan_id)
