"""What the current book will pay in, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendkpi.functions.exprs import LAKHS_PER_CRORE, as_double, ordinal
from lendkpi.operators.versions import current_loans

REPAYING_STATUS = "Active"


def repayment_cashflows(loans: DataFrame, term: int = 36) -> DataFrame:
    """Principal and interest that active loans repay in each of the next `term` months, per product.

    All loans repay their balance in level instalments that start in the month
    after the latest booking month.  Loans at one rate share one schedule per
    unit lent, so balances are summed per product and rate first, and the
    schedule is applied to these few sums instead of to every loan.
    """
    latest = loans.agg(F.max(ordinal())).scalar()
    balances = (
        current_loans(loans)
        .where(F.col("status") == REPAYING_STATUS)
        .groupBy("product_type", F.coalesce("interest_rate", F.lit(0)).alias("rate"))
        .agg(as_double(F.sum("outstanding_amount")).alias("bal"))
    )
    due = balances.select(
        "*", (as_double("rate") / 1200).alias("i"), F.explode(F.sequence(F.lit(1), F.lit(term))).alias("k")
    )
    grown = F.pow(1 + F.col("i"), F.lit(float(term))) - 1
    first = F.when(F.col("i") == 0, F.lit(1.0) / term).otherwise(F.col("i") / grown)
    principal = F.col("bal") * first * F.pow(1 + F.col("i"), as_double(F.col("k") - 1))
    instalment = F.col("bal") * (first + F.col("i"))
    interest = F.when(F.col("i") == 0, F.lit(0.0)).otherwise(instalment - principal)
    t = latest + F.col("k") - 1
    return (
        due.groupBy(
            "product_type", F.floor(t / 12).cast("int").alias("year"), (t % 12 + 1).cast("int").alias("month")
        )
        .agg(
            (F.sum(principal) / LAKHS_PER_CRORE).alias("principal_crores"),
            (F.sum(interest) / LAKHS_PER_CRORE).alias("interest_crores"),
        )
        .orderBy(F.col("product_type").asc_nulls_last(), "year", "month")
    )
