"""Loans followed through time: forecast, NPA statement, closes and history, on small books and against plain Python."""

import datetime as dt
import os
import random
import tempfile
from collections import defaultdict
from decimal import Decimal as D

import pytest

from lendkpi import schemas
from lendkpi.operators import cashflows, profitability
from lendkpi.plans import closes, history
from lendkpi.plans.jobs import read_latest, upsert_latest


def _tmp():
    return tempfile.mkdtemp(prefix="lendkpi-test-")


def _positions(spark, rows):
    """Made-up positions from (loan, year, month, balance, status, dpd)."""
    at = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(i, m, y, D(bal), s, d, at) for i, y, m, bal, s, d in rows], schemas.LOAN_POSITIONS)


def _loan(i, year, month, status, bal, at, **other):
    row = dict(
        loan_id=i, month=month, year=year, product_type="Home", disbursed_amount=D("100.00"), outstanding_amount=D(bal),
        status=status, customer_segment="Retail", geography="Metro", interest_rate=D("12.00"), emi_amount=None, dpd_bucket=0,
        extracted_at=at,
    )
    return tuple((row | other).values())


def _state(dpd):
    return "unknown" if dpd is None or dpd < 0 else str(max(b for b in (0, 30, 60, 90, 180, 360) if b <= dpd))


def _forecast(rows):
    """par_forecast in plain Python over (loan_id, t, outstanding, status, dpd, extracted_at)."""
    latest = {}
    for r in rows:
        if (r[0], r[1]) not in latest or latest[r[0], r[1]][5] < r[5]:
            latest[r[0], r[1]] = r
    last = max(t for _, t in latest)
    live = {k: r for k, r in latest.items() if r[3] in ("Active", "NPA")}
    book, moved = defaultdict(float), defaultdict(lambda: defaultdict(float))
    for (loan, t), r in live.items():
        if t == last:
            book[_state(r[4])] += float(r[2]) / 100
        after = latest.get((loan, t + 1))
        if after and t + 1 > last - 12:
            moved[_state(r[4])][_state(after[4]) if after[3] in ("Active", "NPA") else "gone"] += float(r[2])
    out = []
    for _ in range(12):
        new = defaultdict(float)
        for s, bal in book.items():
            total = sum(moved[s].values())
            for to, x in moved[s].items() if total else [(s, 1.0)]:
                new[to] += bal * x / (total or 1)
        new.pop("gone", None)
        book = new
        out.append((sum(book.values()), sum(book[s] for s in ("90", "180", "360"))))
    return out


def test_projected_principal_repays_the_balance(spark):
    at = dt.datetime(2025, 1, 1)
    book = [_loan(1, 2024, 5, "Active", "90.00", at), _loan(2, 2024, 6, "Active", "9.00", at, interest_rate=None), _loan(3, 2024, 6, "NPA", "7.00", at)]
    rows = cashflows.repayment_cashflows(spark.createDataFrame(book, schemas.LOAN_PORTFOLIO)).collect()
    assert len(rows) == 36 and (rows[0].year, rows[0].month) == (2024, 7)
    assert sum(r.principal_crores for r in rows) == pytest.approx(0.99)
    assert rows[0].interest_crores == pytest.approx(0.009)


def test_a_month_without_rates_has_a_base_margin(spark):
    month = "month int, year int"
    pnl = spark.createDataFrame([(1, 2024, D("2.00"))], f"{month}, net_interest_income decimal(18,2)")
    risk = spark.createDataFrame([(1, 2024, D("8.00"), D("4.00"))], f"{month}, cost_of_funds decimal(9,2), gnpa_pct decimal(9,2)")
    book = spark.createDataFrame([(1, 2024, D("10000.00"), None)], f"{month}, live_bal decimal(28,2), avg_rate decimal(18,6)")
    margins = {r.scenario: r.stressed_nim_monthly_pct for r in profitability.stressed_nim(pnl, risk, book).collect()}
    assert margins["base"] == 2.0 and margins["severe"] is None


@pytest.fixture
def restated_loans(spark):
    """Made-up deliveries: January is corrected after its close, February arrives late."""
    rows = [
        _loan(1, 2024, 1, "Active", "1000.00", dt.datetime(2024, 2, 1)),
        _loan(1, 2024, 1, "NPA", "900.00", dt.datetime(2024, 2, 6)),
        _loan(2, 2024, 2, "Active", "500.00", dt.datetime(2024, 5, 5, 23, 59, 59)),
        _loan(3, 2024, 4, "Closed", "0.00", dt.datetime(2024, 5, 1)),
    ]
    return spark.createDataFrame(rows, schemas.LOAN_PORTFOLIO)


def test_closes_show_what_was_known_and_restated(spark, restated_loans):
    path = _tmp() + "/closes"
    closes.record_closes(restated_loans, path)
    want = [
        (2024, 1, 2024, 1, 10.0, 0.0, None),
        (2024, 2, 2024, 1, 9.0, 100.0, -1.0),
        (2024, 4, 2024, 1, 9.0, 100.0, 0.0),
        (2024, 4, 2024, 2, 5.0, 0.0, None),
    ]
    assert [tuple(r) for r in closes.read_closes(spark, path).collect()] == want


def test_a_close_run_again_replaces_only_its_own_rows(spark, restated_loans):
    path = _tmp() + "/closes"
    closes.record_closes(restated_loans, path)
    before = [tuple(r) for r in closes.read_closes(spark, path).collect()]
    closes.record_closes(restated_loans, path, close=(2024, 2))
    assert [tuple(r) for r in closes.read_closes(spark, path).collect()] == before
    # Without loan 1, the close run again has nothing to show; the others stay as recorded.
    closes.record_closes(restated_loans.where("loan_id <> 1"), path, close=(2024, 2))
    after = [tuple(r) for r in closes.read_closes(spark, path).collect()]
    assert [r[:5] for r in after] == [r[:5] for r in before if r[:2] != (2024, 2)]


def test_history_is_the_same_in_any_order_and_batching(spark):
    t = [dt.datetime(2024, 2, d) for d in range(1, 7)]
    # Made-up versions: unchanged on day 2, changed on day 3, back again on day 4.
    rows = [_loan(1, 2024, 1, s, "10.00", at) for s, at in zip(("Active", "Active", "NPA", "Active"), t)]
    rows += [_loan(2, 2024, 1, None, "10.00", t[0]), _loan(2, 2024, 1, None, "10.00", t[3])]
    seen = []
    for seed in range(3):
        random.Random(seed).shuffle(rows)
        path, latest = _tmp() + "/history", _tmp() + "/latest"
        for batch in (rows[: seed + 1], rows[seed + 1 :], rows[:2]):
            frame = spark.createDataFrame(batch, schemas.LOAN_PORTFOLIO)
            history.add_deliveries(path, frame)
            upsert_latest(latest, frame)
        versions = history.read_history(spark, path)
        seen.append(sorted((r.loan_id, r.valid_from, r.valid_to, r.status, r.is_current) for r in versions.collect()))
        current = versions.where("is_current").select(*schemas.LOAN_FEED.fieldNames()).collect()
        assert sorted(current) == sorted(read_latest(spark, latest).drop("extracted_at").collect())
    assert seen[0] == seen[1] == seen[2] == [
        (1, t[0], t[2], "Active", False), (1, t[2], t[3], "NPA", False), (1, t[3], None, "Active", True), (2, t[0], None, None, True)
    ]
    assert [r.status for r in history.book_at(versions.where("loan_id = 1"), t[2]).collect()] == ["NPA"]
