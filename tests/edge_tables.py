"""A tiny hand-made lending book with month gaps, zero denominators, off-grid
DPD, an orphan collection, tied ranks and a rounding tie.  Made up for the
tests; the expected answers were worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from lendkpi import schemas

T0 = dt.datetime(2024, 6, 1)

LOANS = [
    (1, 1, 2024, "Home", "1000.00", "800.00", "Active", "Retail", "Metro", "12.00", "26.57", 0),
    (2, 1, 2024, "Home", "250.00", "200.00", "NPA", "Retail", "Rural", "12.00", "6.64", 90),
    (3, 1, 2024, "Personal", "750.00", "0.00", "Closed", "MSME", "Metro", "12.00", "0.00", 30),
    (4, 2, 2024, "Home", "500.00", "0.00", "Written-off", "Retail", "Tier1", "12.00", "0.00", 360),
    (5, 4, 2024, "Home", "300.00", "200.00", "NPA", "Corporate", "Metro", "12.00", "6.64", 0),
    (6, 4, 2024, "Vehicle", "700.00", "612.50", "Active", "Retail", "Metro", "12.00", "20.34", 45),
]

COLLECTIONS = [
    (1, 1, 2024, "26.57", "25.00", "0.9409"),
    (2, 1, 2024, "6.64", "3.32", "0.5000"),
    (5, 4, 2024, "6.64", "3.32", "0.5000"),
    (5, 4, 2024, "6.79", "0.00", "0.0000"),
    (6, 4, 2024, "0.00", "0.00", "0.0000"),
    (9, 1, 2024, "10.00", "10.00", "1.0000"),
]

PNL = [
    (1, 2024, "1.00", "0.40", "0.20", "0.30", "30.00"),
    (2, 2024, "0.00", "0.10", "0.10", "-0.20", "0.00"),
    (3, 2024, "1.00", "0.90", "0.30", "-0.20", "-20.00"),
    (4, 2024, "2.00", "0.80", "0.40", "0.60", "30.00"),
]

RISK = [
    (1, 2024, "4.00", "2.00", "60.00", "18.00", "8.00"),
    (2, 2024, "5.00", "2.50", "61.00", "15.00", "8.10"),
    (4, 2024, "5.50", "2.75", "62.00", "14.00", "8.20"),
    (5, 2024, None, "3.00", "63.00", "17.00", "8.30"),
]


def _row(values, schema):
    out = []
    for v, f in zip(values, schema.fields):
        if v is not None and f.dataType.typeName() == "decimal":
            v = D(v)
        out.append(v)
    return tuple(out)


def tables(spark, loans=LOANS, collections=COLLECTIONS, pnl=PNL, risk=RISK):
    lp = [_row(r, schemas.LOAN_PORTFOLIO) + (T0,) for r in loans]
    co = [_row(r, schemas.COLLECTIONS) + (T0,) for r in collections]
    return {
        "loan_portfolio": spark.createDataFrame(lp, schemas.LOAN_PORTFOLIO),
        "collections": spark.createDataFrame(co, schemas.COLLECTIONS),
        "profit_loss": spark.createDataFrame([_row(r, schemas.PROFIT_LOSS) for r in pnl], schemas.PROFIT_LOSS),
        "risk_metrics": spark.createDataFrame([_row(r, schemas.RISK_METRICS) for r in risk], schemas.RISK_METRICS),
    }
