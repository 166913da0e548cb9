"""Fixed schemas of the lending tables, columns in file order.

`month` precedes `year` in every loan and company table.  Money in loan
tables is in lakhs, in the P&L in crores.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
RATE = DecimalType(9, 2)


def _f(name, dtype):
    return StructField(name, dtype, True)


LOAN_FEED_COLUMNS = [
    _f("loan_id", LongType()),
    _f("month", IntegerType()),
    _f("year", IntegerType()),
    _f("product_type", StringType()),
    _f("disbursed_amount", MONEY),
    _f("outstanding_amount", MONEY),
    _f("status", StringType()),
    _f("customer_segment", StringType()),
    _f("geography", StringType()),
    _f("interest_rate", RATE),
    _f("emi_amount", MONEY),
    _f("dpd_bucket", IntegerType()),
]

# The raw feed carries the twelve columns above; delivered tables add extracted_at.
LOAN_FEED = StructType(LOAN_FEED_COLUMNS)
LOAN_PORTFOLIO = StructType(LOAN_FEED_COLUMNS + [_f("extracted_at", TimestampType())])

# Month-end positions from the servicing system; status and days past due are its own.
LOAN_POSITIONS = StructType(
    [
        _f("loan_id", LongType()),
        _f("month", IntegerType()),
        _f("year", IntegerType()),
        _f("outstanding_amount", MONEY),
        _f("status", StringType()),
        _f("dpd_bucket", IntegerType()),
        _f("extracted_at", TimestampType()),
    ]
)

COLLECTIONS = StructType(
    [
        _f("loan_id", LongType()),
        _f("month", IntegerType()),
        _f("year", IntegerType()),
        _f("amount_due", MONEY),
        _f("amount_collected", MONEY),
        _f("collection_efficiency", DecimalType(5, 4)),
        _f("extracted_at", TimestampType()),
    ]
)

PROFIT_LOSS = StructType(
    [
        _f("month", IntegerType()),
        _f("year", IntegerType()),
        _f("net_interest_income", MONEY),
        _f("opex", MONEY),
        _f("provisions", MONEY),
        _f("pat", MONEY),
        _f("net_margin", RATE),
    ]
)

RISK_METRICS = StructType(
    [
        _f("month", IntegerType()),
        _f("year", IntegerType()),
        _f("gnpa_pct", RATE),
        _f("nnpa_pct", RATE),
        _f("pcr_pct", RATE),
        _f("car_pct", RATE),
        _f("cost_of_funds", RATE),
    ]
)

RATE_ANCHORS = StructType(
    [
        _f("series", StringType()),
        _f("year", IntegerType()),
        _f("month", IntegerType()),
        _f("value", RATE),
    ]
)

FEED_LINES = StructType(
    [
        _f("file_name", StringType()),
        _f("line_no", LongType()),
        _f("line", StringType()),
    ]
)

TABLES = {
    "loan_portfolio": LOAN_PORTFOLIO,
    "loan_positions": LOAN_POSITIONS,
    "collections": COLLECTIONS,
    "profit_loss": PROFIT_LOSS,
    "risk_metrics": RISK_METRICS,
    "rate_anchors": RATE_ANCHORS,
    "portfolio_csv_lines": FEED_LINES,
}

# The four tables a reporting run reads.
REPORT_TABLES = ("loan_portfolio", "collections", "profit_loss", "risk_metrics")
