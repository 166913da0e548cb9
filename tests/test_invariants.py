"""Laws the results obey, and exact rounding checked against rational arithmetic."""

import os
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendkpi.functions.exprs import pct, rounded_ratio
from lendkpi.operators import portfolio, profitability, repayments
from lendkpi.sources.tables import read_table


@pytest.fixture(scope="module")
def loans(spark, data_dir):
    return read_table(spark, os.path.join(data_dir, "sf0.01"), "loan_portfolio")


def test_par_thresholds_are_ordered_for_non_negative_books(loans):
    non_negative = loans.where(F.col("outstanding_amount") >= 0)
    for r in portfolio.par(portfolio.monthly_book(non_negative)).collect():
        assert r.par_30_pct >= r.par_60_pct >= r.par_90_pct


def test_aum_agrees_across_kpis(spark, data_dir, loans):
    book = portfolio.monthly_book(loans)
    pnl = read_table(spark, os.path.join(data_dir, "sf0.01"), "profit_loss")
    aum = {(r.year, r.month): r.aum_crores for r in portfolio.aum_trend(book).collect()}
    par = {(r.year, r.month): r.total_aum_crores for r in portfolio.par(book).collect()}
    nim = {(r.year, r.month): r.aum_crores for r in profitability.nim(pnl, book).collect()}
    assert aum == par
    assert all(aum[k] == v for k, v in nim.items())


def test_on_grid_buckets_sum_to_aum(loans):
    on_grid = loans.where(F.col("dpd_bucket").isin(0, 30, 60, 90, 180, 360))
    for r in portfolio.par(portfolio.monthly_book(on_grid)).collect():
        buckets = r.dpd_0_cr + r.dpd_30_cr + r.dpd_60_cr + r.dpd_90_cr + r.dpd_180_cr + r.dpd_360_cr
        assert abs(buckets - r.total_aum_crores) <= 0.035


def test_results_do_not_depend_on_partitioning(spark, data_dir, loans):
    coll = read_table(spark, os.path.join(data_dir, "sf0.01"), "collections")
    a = repayments.collection_efficiency(coll, loans).collect()
    b = repayments.collection_efficiency(coll.repartition(13), loans.repartition(7, "status")).collect()
    assert a == b


_ints = st.integers(min_value=-(10**15), max_value=10**15)


def _exact(n: int, d: int, mult: int, places: int):
    if d == 0:
        return None
    q = Fraction(n * mult, d) * 10**places
    r = abs(q)
    whole = r.numerator // r.denominator
    if r - whole >= Fraction(1, 2):
        whole += 1
    return Decimal(-whole if q < 0 else whole).scaleb(-places)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(_ints, _ints), min_size=200, max_size=200))
def test_rounded_ratio_matches_rational_rounding(spark, pairs):
    pairs = pairs + [(1, 8), (-1, 8), (5, 1000), (-5, 1000), (1, 3), (2, 3), (7, 0), (0, 5), (-49996, 10**7)]
    df = spark.createDataFrame(
        [(Decimal(n).scaleb(-2), Decimal(d).scaleb(-2)) for n, d in pairs], "n decimal(18,2), d decimal(18,2)"
    )
    got = df.select(
        pct("n", "d").alias("p2"),
        rounded_ratio("n", "d", places=4).alias("r4"),
        rounded_ratio("n", "d", multiplier=1200, places=2).alias("a2"),
    ).collect()
    for (n, d), row in zip(pairs, got):
        assert row.p2 == _exact(n, d, 100, 2)
        assert row.r4 == _exact(n, d, 1, 4)
        assert row.a2 == _exact(n, d, 1200, 2)
