"""Data-quality checks on delivered tables.

Each check is a single pass: rules become boolean columns, broken rules are
emitted as rows by a generator, and counts are ordinary aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendkpi.functions.exprs import ordinal
from lendkpi.operators.versions import LOAN_KEY

# Allowed values of the loan table's categorical columns, compared exactly.
STATUSES = ("Active", "Closed", "NPA", "Written-off")
PRODUCTS = ("Personal", "Business", "Home", "Vehicle")
GEOGRAPHIES = ("Metro", "Tier1", "Tier2", "Rural")
DPD_GRID = (0, 30, 60, 90, 180, 360)
CLOSED_STATUSES = ("Closed", "Written-off")

LOAN_RULES = (
    "status_domain",
    "product_domain",
    "geography_domain",
    "month_range",
    "negative_amount",
    "dpd_grid",
    "closed_balance",
)


def _not_in(c: str, values) -> Column:
    return F.col(c).isNull() | ~F.col(c).isin(*values)


def loan_rule_tests() -> dict[str, Column]:
    """Rule name → column that is true when the row breaks the rule."""
    out = F.col("outstanding_amount")
    return {
        "status_domain": _not_in("status", STATUSES),
        "product_domain": _not_in("product_type", PRODUCTS),
        "geography_domain": _not_in("geography", GEOGRAPHIES),
        "month_range": F.col("month").isNull() | (F.col("month") < 1) | (F.col("month") > 12),
        "negative_amount": (F.col("disbursed_amount") < 0) | (out < 0),
        "dpd_grid": _not_in("dpd_bucket", DPD_GRID),
        "closed_balance": F.col("status").isin(*CLOSED_STATUSES) & (out != 0),
    }


def broken_rules(df: DataFrame, rules=LOAN_RULES) -> Column:
    """Array of the names of the rules a row breaks (empty when it is clean)."""
    tests = loan_rule_tests()
    return F.array_compact(F.array(*[F.when(F.coalesce(tests[r], F.lit(False)), F.lit(r)) for r in rules]))


def loan_row_validation(loans: DataFrame) -> DataFrame:
    """One row per (loan row, broken rule); exact repeats report once."""
    keyed = loans.select(*LOAN_KEY, "extracted_at", F.explode(broken_rules(loans)).alias("rule"))
    return keyed.dropDuplicates().select("loan_id", "year", "month", "extracted_at", "rule")


def duplicate_loan_keys(loans: DataFrame) -> DataFrame:
    """Loan keys delivered more than once, with their row and version counts.

    Rows are first counted per (key, version) with map-side combining, then
    versions per key, which avoids the row expansion of a distinct count.
    """
    versions = loans.groupBy(*LOAN_KEY, "extracted_at").agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy(*LOAN_KEY)
        .agg(
            F.sum("_n").alias("n_rows"),
            F.count("extracted_at").alias("n_versions"),
            F.min("extracted_at").alias("first_extracted_at"),
            F.max("extracted_at").alias("last_extracted_at"),
        )
        .where(F.col("n_rows") > 1)
    )


def monthly_table_issues(df: DataFrame, table_name: str) -> DataFrame:
    """Missing, repeated and out-of-range months of one month-level table."""
    per_month = df.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n_rows"))
    valid = F.col("month").between(1, 12)
    repeated = per_month.where(F.col("n_rows") > 1).select("year", "month", F.lit("repeated").alias("issue"), "n_rows")
    out_of_range = per_month.where(~valid | F.col("month").isNull()).select(
        "year", "month", F.lit("month_range").alias("issue"), "n_rows"
    )
    present = per_month.where(valid).select(ordinal().alias("t"))
    bounds = present.agg(F.min("t").alias("lo"), F.max("t").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi")).alias("t")).where(F.col("t").isNotNull())
    missing = spine.join(present, "t", "left_anti").select(
        F.floor((F.col("t") - 1) / 12).cast("int").alias("year"),
        ((F.col("t") - 1) % 12 + 1).cast("int").alias("month"),
        F.lit("missing").alias("issue"),
        F.lit(0).cast("long").alias("n_rows"),
    )
    return (
        repeated.unionByName(out_of_range)
        .unionByName(missing)
        .select(F.lit(table_name).alias("table_name"), "year", "month", "issue", "n_rows")
    )


def monthly_table_validation(pnl: DataFrame, risk: DataFrame) -> DataFrame:
    """Missing, repeated and out-of-range months in the P&L and risk tables."""
    return (
        monthly_table_issues(pnl, "profit_loss")
        .unionByName(monthly_table_issues(risk, "risk_metrics"))
        .orderBy("table_name", "year", "month", "issue")
    )
