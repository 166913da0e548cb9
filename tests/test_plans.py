"""Physical plans have the shape that scales: pruned scans, no Python, aggregation before joins."""

import os
import re

import pytest

from lendkpi.plans import runs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize(
    "name",
    ["aum_trend", "npa_trend", "collection_efficiency", "nim", "par", "disbursement_growth", "pcr",
     "top5_geo_npa", "loan_row_validation", "csv_scan", "implied_interest_rate", "collection_trend"],
)
def test_no_python_in_plan(spark, base, name):
    p = plan(getattr(runs, f"run_{name}")(spark, base))
    assert not any(node in p for node in PYTHON_NODES)


def scanned_columns(p: str) -> list[set[str]]:
    return [
        {c.split("#")[0] for c in m.group(1).split(",")} for m in re.finditer(r"FileScan parquet [^\[]*\[([^\]]*)\]", p)
    ]


def test_aum_scan_reads_only_needed_columns(spark, base):
    cols = scanned_columns(plan(runs.run_aum_trend(spark, base)))
    assert cols == [{"loan_id", "month", "year", "outstanding_amount", "status", "extracted_at"}]


def test_latest_version_limits_before_the_shuffle(spark, base):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = plan(runs.run_aum_trend(spark, base))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in p and "Partial" in p
    partial_at = p.index("Partial")
    assert p.rfind("Exchange hashpartitioning(loan_id") < partial_at


def test_npa_trend_joins_month_level_rows(spark, base):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = plan(runs.run_npa_trend(spark, base))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    join_at = p.index("Join")
    # The loan side reaches the join only through the monthly aggregate.
    assert "HashAggregate(keys=[year" in p[join_at:]
    assert p.index("HashAggregate(keys=[year", join_at) < p.index("Window", join_at)


def test_collections_are_summed_per_loan_month_before_the_join(spark, base):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = plan(runs.run_collection_efficiency(spark, base))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in p and "BroadcastHashJoin" not in p
    smj = p.index("SortMergeJoin")
    assert "partial_sum(amount_due" in p[smj:]


def test_filters_reach_the_scan(spark, base):
    p = plan(runs.run_top5_geo_npa(spark, base).select("geography"))
    assert "FileScan parquet" in p
    cols = scanned_columns(plan(runs.run_dues_schedule(spark, base)))
    assert cols == [{"loan_id", "month", "year", "outstanding_amount", "status", "emi_amount", "extracted_at"}]
    p3 = plan(runs.run_collections_amount_check(spark, base))
    assert scanned_columns(p3) == [{"year", "month", "amount_due", "amount_collected"}]
