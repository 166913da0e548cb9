"""Hand-worked answers on the tiny edge-case book."""

import pytest

import edge_tables
from lendkpi.operators import portfolio, profitability, repayments
from lendkpi.plans import kpis, summaries


@pytest.fixture(scope="module")
def t(spark):
    return edge_tables.tables(spark)


@pytest.fixture(scope="module")
def book(t):
    return portfolio.monthly_book(t["loan_portfolio"])


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_aum_skips_month_without_live_loans_and_rounds_tie_up(book):
    assert rows(portfolio.aum_trend(book), "month", "aum_crores") == [(1, 10.0), (4, 8.13)]


def test_npa_trend_keeps_every_risk_month(t, book):
    got = rows(portfolio.npa_trend(t["risk_metrics"], book), "month", "portfolio_gnpa_pct", "gnpa_pct")
    assert got == [(1, 20.0, 4.0), (2, None, 5.0), (4, 24.62, 5.5), (5, None, None)]


def test_collection_efficiency_counts_distinct_and_drops_orphans(t):
    got = rows(
        repayments.collection_efficiency(t["collections"], t["loan_portfolio"]),
        "product_type", "geography", "loan_count", "total_due", "total_collected", "collection_efficiency_pct",
    )
    assert got == [
        ("Home", "Metro", 2, 40.0, 28.32, 70.8),
        ("Home", "Rural", 1, 6.64, 3.32, 50.0),
        ("Vehicle", "Metro", 1, 0.0, 0.0, None),
    ]


def test_nim_divides_by_unrounded_aum(t, book):
    got = rows(profitability.nim(t["profit_loss"], book), "month", "nim_monthly_pct", "nim_annualised_pct")
    assert got == [(1, 10.0, 120.0), (4, 24.6154, 295.38)]


def test_cost_to_income_zero_income_is_null(t):
    got = rows(profitability.cost_to_income(t["profit_loss"]), "cost_to_income_pct")
    assert got == [(40.0,), (None,), (90.0,), (40.0,)]


def test_par_off_grid_dpd_counts_in_par_only(book):
    got = rows(portfolio.par(book), "month", "par_30_pct", "par_60_pct", "par_90_pct", "dpd_0_cr", "dpd_90_cr")
    assert got == [(1, 20.0, 20.0, 20.0, 8.0, 2.0), (4, 75.38, 0.0, 0.0, 2.0, 0.0)]


def test_disbursement_growth_counts_rows_not_months(book):
    got = rows(portfolio.disbursement_growth(book), "disbursement_crores", "mom_growth_pct", "yoy_growth_pct")
    assert got == [(20.0, None, None), (5.0, -75.0, None), (10.0, 100.0, None)]


def test_disbursement_growth_calendar_compares_calendar_months(book):
    got = rows(portfolio.disbursement_growth(book, calendar=True), "month", "prev_month_dis", "mom_growth_pct")
    assert got == [(1, None, None), (2, 20.0, -75.0), (4, None, None)]


def test_pcr_running_total_counts_months_missing_from_risk(t):
    got = rows(profitability.pcr(t["risk_metrics"], t["profit_loss"]), "month", "cumulative_provisions_cr")
    assert got == [(1, 0.2), (2, 0.3), (4, 1.0)]


def test_top_geographies_tie_shares_rank(t):
    got = rows(
        portfolio.top_geographies_by_npa(t["loan_portfolio"]),
        "geography", "npa_outstanding_crores", "npa_loan_count", "npa_contribution_pct", "npa_rank",
    )
    assert got == [("Metro", 2.0, 1, 50.0, 1), ("Rural", 2.0, 1, 50.0, 1)]


def test_cards_take_each_latest_value(t):
    cards = summaries.kpi_cards(kpis.kpi_results(t)).collect()[0]
    assert cards["gnpa_latest_pct"] == 5.5
    assert cards["nnpa_latest_pct"] == 3.0
    assert cards["pcr_latest_pct"] == 62.0
    assert cards["collection_eff_avg_pct"] == 60.4
    assert cards["yoy_disbursement_pct"] is None
    assert cards["aum_latest_crores"] == 8.13


def test_unweighted_means_per_product_and_geography(t):
    cells = repayments.collection_efficiency(t["collections"], t["loan_portfolio"])
    assert rows(summaries.col_by_product(cells), "product_type", "collection_efficiency_pct") == [
        ("Home", 60.4),
        ("Vehicle", None),
    ]
    assert rows(summaries.col_by_geo(cells), "geography", "collection_efficiency_pct") == [
        ("Metro", 70.8),
        ("Rural", 50.0),
    ]


def test_emi_reproduces_stored_instalments(t):
    got = rows(repayments.loan_emi(t["loan_portfolio"]).orderBy("loan_id"), "emi_amount")
    stored = [float(r[10]) for r in edge_tables.LOANS]
    assert [g[0] for g in got] == stored


def test_dues_fall_back_to_share_of_balance(spark):
    loans = [list(r) for r in edge_tables.LOANS]
    loans[0][10] = "0.00"
    t = edge_tables.tables(spark, loans=[tuple(r) for r in loans])
    got = dict(rows(repayments.dues_schedule(t["loan_portfolio"]), "loan_id", "amount_due"))
    assert got[1] == 28.0
    assert got[2] == 6.64


def test_waterfall_reproduces_stored_pat_and_margin(t):
    got = rows(profitability.pnl_waterfall(t["profit_loss"]), "pat", "net_margin")
    assert got == [(float(r[5]), float(r[6])) for r in edge_tables.PNL]


def test_empty_tables(spark):
    t = edge_tables.tables(spark, loans=[], collections=[], pnl=[], risk=[])
    results = kpis.kpi_results(t)
    assert all(df.count() == 0 for df in results.values())
    cards = summaries.kpi_cards(results).collect()
    assert len(cards) == 1 and all(v is None for v in cards[0])
    assert summaries.par_buckets_latest(results["par"]).count() == 0
