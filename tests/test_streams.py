"""Streams stopped and restarted between arrivals give the same result as one pass."""

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.errors import StreamingQueryException

from lendkpi import schemas
from lendkpi.streaming import collections as coll_stream
from lendkpi.streaming import loans as loan_stream


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def _dir():
    return tempfile.mkdtemp(prefix="lendkpi-stream-")


def test_collections_stream_counts_late_rows_and_repeats_once(spark):
    ts = dt.datetime
    # Made-up collection rows; the last is extracted more than 60 days after January ends.
    rows = [
        (1, 1, 2024, D("10.00"), D("9.00"), D("0.9000"), ts(2024, 2, 2)),
        (1, 1, 2024, D("10.00"), D("9.00"), D("0.9000"), ts(2024, 2, 2)),
        (2, 1, 2024, D("5.00"), None, None, ts(2024, 2, 3)),
        (3, 2, 2024, D("4.00"), D("4.00"), D("1.0000"), ts(2024, 3, 5)),
        (4, 1, 2024, D("7.00"), D("7.00"), D("1.0000"), ts(2024, 4, 2)),
    ]
    d = _dir()
    for batch in (rows[:2], rows[2:4], rows[4:], rows[1:2]):
        spark.createDataFrame(batch, schemas.COLLECTIONS).write.mode("append").parquet(f"{d}/in")
        _run(coll_stream.start_collections_monthly(spark, f"{d}/in", f"{d}/p", f"{d}/c", max_files_per_trigger=None))
    got = {(r.year, r.month): tuple(r)[3:] for r in coll_stream.monthly_totals(spark, f"{d}/p").collect()}
    assert got == {(2024, 1): (15.0, 9.0, 60.0, 1), (2024, 2): (4.0, 4.0, 100.0, 0)}


def _loan(loan_id, month, status, bal, ts):
    return (loan_id, month, 2024, "Home", D("100.00"), D(bal), status, "Retail", "Metro", D("12.00"), D("1.00"), 0, ts)


def test_portfolio_refresh_ignores_older_versions_arriving_late(spark):
    t0, t1 = dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    batches = [
        [_loan(1, 1, "NPA", "50.00", t1), _loan(2, 1, "Active", "30.00", t0)],
        [_loan(1, 1, "Active", "80.00", t0), _loan(3, 2, "Closed", "0.00", t0)],
        [_loan(2, 1, "Closed", "0.00", t1)],
    ]
    d = _dir()
    for b in batches:
        spark.createDataFrame(b, schemas.LOAN_PORTFOLIO).write.mode("append").parquet(f"{d}/in")
        _run(loan_stream.start_portfolio_refresh(
            spark, f"{d}/in", f"{d}/state", f"{d}/monthly", f"{d}/c", max_files_per_trigger=None
        ))
    monthly = {(r.year, r.month): (r.live_rows, r.aum_crores, r.disbursement_crores)
               for r in loan_stream.read_monthly_portfolio(spark, f"{d}/monthly").collect()}
    assert monthly == {(2024, 1): (1, 0.5, 2.0), (2024, 2): (0, None, 1.0)}
    aum = [tuple(r) for r in loan_stream.read_aum_trend(spark, f"{d}/monthly").collect()]
    assert aum == [(2024, 1, 0.5, "2024-01")]


def test_portfolio_refresh_recovers_from_a_stop_within_a_batch(spark, monkeypatch):
    t0, t1 = dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    first = [_loan(1, 1, "Active", "80.00", t0), _loan(2, 1, "Active", "30.00", t0)]
    d = _dir()

    def refresh():
        _run(loan_stream.start_portfolio_refresh(spark, f"{d}/in", f"{d}/state", f"{d}/monthly", f"{d}/c"))

    def stop(*args, **kwargs):
        raise RuntimeError("stopped between the two tables")

    spark.createDataFrame(first, schemas.LOAN_PORTFOLIO).coalesce(1).write.parquet(f"{d}/in")
    refresh()
    correction = spark.createDataFrame([_loan(1, 1, "NPA", "50.00", t1)], schemas.LOAN_PORTFOLIO)
    correction.coalesce(1).write.mode("append").parquet(f"{d}/in")
    with monkeypatch.context() as m:
        m.setattr(loan_stream, "write_partitioned", stop)
        with pytest.raises(StreamingQueryException):
            refresh()
    refresh()
    assert [tuple(r) for r in loan_stream.read_monthly_portfolio(spark, f"{d}/monthly").collect()] == [(2024, 1, 2, 0.8, 2.0)]
    latest = loan_stream.read_latest(spark, f"{d}/state").collect()
    assert sorted((r.loan_id, r.status) for r in latest) == [(1, "NPA"), (2, "Active")]


def test_loan_dedupe_appends_each_row_once_across_replays(spark):
    t0, t1 = dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    a = [_loan(1, 1, "NPA", "50.00", t1), _loan(1, 1, "NPA", "50.00", t1), _loan(2, 1, "Active", "30.00", t0)]
    b = [_loan(1, 1, "Active", "80.00", t0), _loan(2, 1, "Active", "30.00", t0)]
    d = _dir()
    for batch in (a, b, a):
        spark.createDataFrame(batch, schemas.LOAN_PORTFOLIO).write.mode("append").parquet(f"{d}/in")
        _run(loan_stream.start_loan_dedupe(spark, f"{d}/in", f"{d}/sink", f"{d}/c", max_files_per_trigger=None))
    got = sorted((r.loan_id, r.extracted_at) for r in loan_stream.read_sink(spark, f"{d}/sink").collect())
    assert got == [(1, t0), (1, t1), (2, t0)]


def test_unsorted_collections_lose_no_rows_with_default_settings(spark):
    # Made-up rows over two years, landed one file at a time with the newest first.
    rows = [
        (i, 1 + i % 12, 2022 + i % 2, D("10.00"), D("9.00"), D("0.9000"), dt.datetime(2022 + i % 2, 1 + i % 12, 28))
        for i in range(48)
    ]
    d = _dir()
    for part in (rows[1::2], rows[0::2], rows[5:20]):
        spark.createDataFrame(part, schemas.COLLECTIONS).coalesce(1).write.mode("append").parquet(f"{d}/in")
    _run(coll_stream.start_collections_monthly(spark, f"{d}/in", f"{d}/p", f"{d}/c"))
    got = coll_stream.monthly_totals(spark, f"{d}/p").collect()
    assert sum(r.total_due for r in got) == 480.0
    assert sum(r.late_rows for r in got) == 0
