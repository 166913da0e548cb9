"""Queries whose results are estimates or solutions, checked against exact answers."""

import os

import pytest
from pyspark.sql import functions as F

from lendkpi.operators import model, portfolio, repayments
from lendkpi.plans import runs
from lendkpi.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(data_dir, request):
    return os.path.join(data_dir, request.param)


def test_approx_counts_are_close_and_exact_when_small(spark, base):
    approx = {(r[0], r[1], r[2]): r[3] for r in runs.run_approx_loan_count_by_cell(spark, base).collect()}
    exact = {(r[0], r[1], r[2]): r[3] for r in runs.run_collection_efficiency(spark, base).collect()}
    assert approx.keys() == exact.keys()
    within5 = 0
    for k, n in exact.items():
        a = approx[k]
        if n < 100:
            assert a == n
        assert abs(a - n) <= 0.10 * n
        within5 += abs(a - n) <= 0.05 * n
    assert within5 >= 0.95 * len(exact)


def test_approx_total_due_is_exact(spark, base):
    approx = {(r[0], r[1], r[2]): r[4] for r in runs.run_approx_loan_count_by_cell(spark, base).collect()}
    exact = {(r[0], r[1], r[2]): r[4] for r in runs.run_collection_efficiency(spark, base).collect()}
    assert approx == exact


def test_quantiles_are_present_values_with_close_ranks(spark, base):
    q = runs.run_ticket_size_quantiles(spark, base).collect()
    loans = runs.run_csv_sink(spark, base).select("product_type", F.col("disbursed_amount").cast("double").alias("v"))
    by_product = {}
    for r in loans.collect():
        by_product.setdefault(r.product_type, []).append(r.v)
    for r in q:
        vals = sorted(by_product[r.product_type])
        n = len(vals)
        assert r.n_loans == n
        assert r.p50 <= r.p90 <= r.p99
        for p, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert x in vals
            lo = sum(v < x for v in vals)
            hi = sum(v <= x for v in vals)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_implied_rate_reproduces_instalment(spark, base):
    rates = runs.run_implied_interest_rate(spark, base)
    loans = read_table(spark, base, "loan_portfolio")
    cur = repayments.current_loans(loans).select(
        "loan_id", "year", "month", F.col("outstanding_amount").cast("double").alias("p"),
        F.col("emi_amount").cast("double").alias("e"),
    )
    rows = rates.join(cur, ["loan_id", "year", "month"]).collect()
    assert rows
    for r in rows:
        if r.implied_rate is None:
            assert r.e < r.p / 36 or r.e > r.p * (100 / 1200) / (1 - (1 + 100 / 1200) ** -36)
            continue
        i = r.implied_rate / 1200
        inst = r.p / 36 if i == 0 else r.p * i / (1 - (1 + i) ** -36)
        assert 0 <= r.implied_rate <= 100
        assert abs(inst - r.e) <= 1e-6 * max(1.0, r.e)


def test_stressed_base_scenario_is_the_plain_nim(spark, base):
    stressed = runs.run_stressed_nim(spark, base).where(F.col("scenario") == "base")
    plain = {(r.year, r.month): r.nim_monthly_pct for r in runs.run_nim(spark, base).collect()}
    got = {(r.year, r.month): r.stressed_nim_monthly_pct for r in stressed.collect()}
    assert got == plain
    severe = runs.run_stressed_nim(spark, base).where(F.col("scenario") == "severe").collect()
    assert all(r.stressed_nim_monthly_pct <= plain[(r.year, r.month)] for r in severe)


def test_roll_rates_sum_to_one_hundred_per_bucket(spark):
    from decimal import Decimal as D

    import edge_tables

    # Made-up loans present in consecutive months, moving between DPD buckets.
    loans = [
        (1, 1, 2024, "Home", "100.00", "100.00", "Active", "Retail", "Metro", "12.00", "3.00", 0),
        (1, 2, 2024, "Home", "100.00", "90.00", "Active", "Retail", "Metro", "12.00", "3.00", 30),
        (2, 1, 2024, "Home", "100.00", "50.00", "Active", "Retail", "Metro", "12.00", "3.00", 0),
        (2, 2, 2024, "Home", "100.00", "45.00", "NPA", "Retail", "Metro", "12.00", "3.00", 0),
        (3, 1, 2024, "Home", "100.00", "60.00", "Active", "Retail", "Metro", "12.00", "3.00", 0),
    ]
    t = edge_tables.tables(spark, loans=loans)
    got = {(r.from_bucket, r.to_bucket): (r.n_moves, r.balance_crores, r.roll_rate_pct)
           for r in portfolio.roll_rate_matrix(t["loan_portfolio"]).collect()}
    assert got == {(0, 30): (1, 1.0, 66.67), (0, 0): (1, 0.5, 33.33)}
    assert D("66.67") + D("33.33") == 100


def test_propensity_model_learns_a_real_signal(spark):
    import random

    import edge_tables

    # Made-up book where NPA loans sit mostly in high DPD buckets.
    rnd = random.Random(7)
    loans = []
    for i in range(4000):
        npa = rnd.random() < 0.3
        dpd = rnd.choice([90, 180, 360]) if (npa and rnd.random() < 0.85) else rnd.choice([0, 0, 0, 30, 60])
        loans.append((i, 1 + i % 12, 2024, "Home", "100.00", "80.00", "NPA" if npa else "Active",
                      "Retail", "Metro", "12.00", "2.66", dpd))
    t = edge_tables.tables(spark, loans=loans)
    scored = model.npa_propensity(t["loan_portfolio"])
    assert scored.count() == 4000
    assert model.held_out_auc(scored) > 0.8


def test_stressed_nii_matches_hand_computation(spark, data_dir):
    from decimal import Decimal, getcontext

    import oracle

    getcontext().prec = 50
    base = os.path.join(data_dir, "sf0.01")
    con = oracle.duck(base)
    rows = con.execute(
        """
        WITH cur AS (SELECT * FROM loan_portfolio
                     QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY extracted_at DESC) = 1),
        b AS (SELECT year, month, SUM(outstanding_amount) AS bal,
                     SUM(outstanding_amount * interest_rate) AS w,
                     SUM(outstanding_amount) FILTER (WHERE interest_rate IS NOT NULL) AS wb
              FROM cur WHERE status IN ('Active', 'NPA') GROUP BY year, month),
        p AS (SELECT DISTINCT year, month, net_interest_income FROM profit_loss)
        SELECT year, month, net_interest_income, bal, w, wb FROM p JOIN b USING (year, month)
        """
    ).fetchall()
    want = {}
    for y, m, nii, bal, w, wb in rows:
        a = Decimal(bal) / 100
        rate = Decimal(w) / Decimal(wb)
        stressed = Decimal(nii) - a * 100 / 10000 / 12 - a * 1 / 100 * rate / 100 / 12
        want[(y, m)] = float(stressed.quantize(Decimal("0.01"), rounding="ROUND_HALF_UP"))
    got = {
        (r.year, r.month): r.stressed_nii_crores
        for r in runs.run_stressed_nim(spark, base).where(F.col("scenario") == "moderate").collect()
    }
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 0.011 for k in want)
