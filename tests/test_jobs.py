"""Jobs that write: round trips, reruns, merges, the report and failure handling."""

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

import edge_tables
import oracle
from lendkpi import schemas
from lendkpi.plans import jobs, kpis, report, runs
from lendkpi.sources.tables import SchemaMismatchError, load_tables


def _tmp():
    return tempfile.mkdtemp(prefix="lendkpi-test-")


def test_csv_export_round_trips_odd_text(spark):
    # Made-up rows with commas, quotes, spaces, empty text and nulls.
    rows = [
        (1, 1, 2024, "Home", D("1.50"), D("0.00"), "Active ", "", "Tier 1, North", D("12.00"), None, None),
        (2, 1, 2024, 'Ho"me', D("-2.05"), D("1.10"), "NPA", None, " Metro", None, D("0.10"), 30),
    ]
    ts = dt.datetime(2024, 2, 1)
    df = spark.createDataFrame([r + (ts,) for r in rows], schemas.LOAN_PORTFOLIO)
    back = jobs.export_current_loans_csv(spark, df, _tmp() + "/csv")
    assert sorted(back.collect()) == sorted(rows)


def test_loan_ingest_rerun_writes_the_same_table(spark, data_dir):
    lines = spark.read.parquet(os.path.join(data_dir, "odd", "portfolio_csv_lines.parquet"))
    out = _tmp()
    first = sorted(jobs.ingest_loan_feed(spark, lines, out + "/t", out + "/q").collect())
    second = sorted(jobs.ingest_loan_feed(spark, lines, out + "/t", out + "/q").collect())
    assert first == second and first
    keys = [(r.loan_id, r.year, r.month) for r in first]
    assert len(keys) == len(set(keys))
    q = spark.read.parquet(out + "/q")
    assert q.where(F.col("reason") == "header_mismatch").count() >= 1


def test_upsert_keeps_latest_and_is_idempotent(spark):
    t0, t1 = dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    base = edge_tables.LOANS[0]

    def row(status, bal, ts):
        r = list(base)
        r[6], r[5] = status, bal
        return edge_tables._row(tuple(r), schemas.LOAN_PORTFOLIO) + (ts,)

    new = spark.createDataFrame([row("NPA", "700.00", t1)], schemas.LOAN_PORTFOLIO)
    old = spark.createDataFrame([row("Active", "800.00", t0)], schemas.LOAN_PORTFOLIO)
    target = _tmp() + "/loans"
    jobs.upsert_latest(target, new)
    jobs.upsert_latest(target, old)
    jobs.upsert_latest(target, new)
    jobs.compact_latest(spark, target, f"{target}-compacted")
    stored = jobs.read_partitioned(spark, f"{target}-compacted", schemas.LOAN_PORTFOLIO)
    for table in (jobs.read_latest(spark, target), stored):
        got = table.collect()
        assert len(got) == 1 and got[0].status == "NPA" and got[0].extracted_at == t1


def test_report_document_matches_kpi_results(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    doc = runs.run_report_json(spark, base).collect()
    assert len(doc) == 1
    d = json.loads(doc[0].document)
    assert set(d) == {"meta", "summaries", "timeseries"}
    assert list(d["timeseries"]) == list(kpis.KPI_NAMES)
    tables = load_tables(spark, base, register=False)
    for name, df in kpis.kpi_results(tables).items():
        want = [r.asDict() for r in df.collect()]
        assert d["timeseries"][name] == want, name
        for row in d["timeseries"][name]:
            assert list(row) == df.columns
    year = max(r["year"] for r in d["timeseries"]["collection_efficiency"])
    assert f"col_by_product_{year}" in d["summaries"] and f"col_by_geo_{year}" in d["summaries"]
    assert len(d["summaries"]["kpi_cards"]) == 11
    assert d["summaries"]["top5_geo_npa"] == d["timeseries"]["top5_geo_npa"]
    bundle = runs.run_summary_bundle(spark, base).collect()[0]
    assert bundle.summary_year == year
    assert json.loads(bundle.kpi_cards) == d["summaries"]["kpi_cards"]
    assert json.loads(bundle.col_by_geo) == d["summaries"][f"col_by_geo_{year}"]
    assert json.loads(bundle.par_buckets_latest) == d["summaries"]["par_buckets_latest"]


def test_report_on_empty_tables_keeps_keys(spark):
    t = edge_tables.tables(spark, loans=[], collections=[], pnl=[], risk=[])
    path = _tmp() + "/r.json"
    out = report.report_json(spark, t, path, generated="2025-01-01T00:00:00")
    d = json.loads(out.collect()[0].document)
    assert d["summaries"]["par_buckets_latest"] == {}
    assert "col_by_product" in d["summaries"]
    assert all(v is None for v in d["summaries"]["kpi_cards"].values())
    assert all(v == [] for v in d["timeseries"].values())
    assert os.path.isfile(path)


def test_report_replaces_an_earlier_file(spark):
    t = edge_tables.tables(spark)
    path = _tmp() + "/r.json"
    report.report_json(spark, t, path, generated="first")
    report.report_json(spark, t, path, generated="second")
    with open(path) as f:
        assert json.loads(f.read())["meta"]["generated"] == "second"


def test_batch_isolates_a_failing_kpi_when_tolerant(spark):
    t = edge_tables.tables(spark)
    builders = kpis.kpi_builders(t)
    builders["nim"] = lambda: t["profit_loss"].select(F.raise_error(F.lit("made-up failure")))
    summary, results = kpis.kpi_batch(spark, t, on_error="empty", builders=builders)
    status = {r.kpi: (r.row_count, r.status) for r in summary.collect()}
    assert status["nim"] == (0, "failed")
    assert status["aum_trend"] == (2, "ok")
    stored = results["aum_trend"]._jdf.queryExecution().optimizedPlan().toString()
    assert stored.startswith("LogicalRDD"), "the delivered rows are computed again on each read"
    with pytest.raises(Exception):
        kpis.kpi_batch(spark, t, builders=builders)


def test_load_fails_naming_missing_table_or_column(spark, data_dir):
    with pytest.raises(FileNotFoundError, match="loan_portfolio"):
        load_tables(spark, _tmp())
    d = _tmp()
    for name in ("loan_portfolio", "collections", "profit_loss"):
        os.symlink(os.path.join(data_dir, "sf0.001", f"{name}.parquet"), os.path.join(d, f"{name}.parquet"))
    # A risk table whose columns are in the wrong order.
    risk = spark.read.parquet(os.path.join(data_dir, "sf0.001", "risk_metrics.parquet"))
    risk.select("year", "month", *risk.columns[2:]).write.parquet(os.path.join(d, "risk_metrics.parquet"))
    with pytest.raises(SchemaMismatchError, match="risk_metrics"):
        load_tables(spark, d)


def test_load_reports_row_counts(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    got = oracle.rows_of_spark(runs.run_load_tables(spark, base))
    con = oracle.duck(base)
    want = [(t, con.execute(f"select count(*) from {t}").fetchall()[0][0]) for t in schemas.REPORT_TABLES]
    assert sorted(got) == sorted(want)


def test_books_rolled_up_from_geographies_equal_direct_ones(spark, data_dir):
    from lendkpi.operators import portfolio
    from lendkpi.sources.tables import read_table

    loans = read_table(spark, os.path.join(data_dir, "odd"), "loan_portfolio")
    geo = portfolio.monthly_book(loans, by=("geography",))
    direct = portfolio.monthly_book(loans)
    rolled = portfolio.rollup_book(geo).select(*direct.columns)
    assert sorted(rolled.collect()) == sorted(direct.collect())
    a = portfolio.top_geographies_from_book(geo).collect()
    b = portfolio.top_geographies_by_npa(loans).collect()
    assert a == b


def test_report_job_fails_before_writing_when_a_table_is_missing(spark, data_dir):
    d = _tmp()
    for name in ("loan_portfolio", "collections", "risk_metrics"):
        os.symlink(os.path.join(data_dir, "sf0.001", f"{name}.parquet"), os.path.join(d, f"{name}.parquet"))
    out = _tmp() + "/r.json"
    with pytest.raises(FileNotFoundError, match="profit_loss"):
        report.kpi_report_job(spark, d, out, generated="g")
    assert not os.path.exists(out)


def test_csv_tables_are_read_under_the_fixed_schema(spark, data_dir):
    from lendkpi.sources.tables import read_table

    d = _tmp()
    pnl = spark.read.parquet(os.path.join(data_dir, "sf0.001", "profit_loss.parquet"))
    pnl.write.option("header", True).csv(os.path.join(d, "profit_loss.csv"))
    back = read_table(spark, d, "profit_loss")
    assert back.schema == schemas.PROFIT_LOSS
    assert sorted(back.collect()) == sorted(pnl.collect())
    bad = _tmp()
    pnl.select("year", "month", *pnl.columns[2:]).write.option("header", True).csv(os.path.join(bad, "profit_loss.csv"))
    with pytest.raises(Exception):
        read_table(spark, bad, "profit_loss").collect()
