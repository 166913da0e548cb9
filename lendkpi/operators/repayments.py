"""Collections, instalments and dues.

Collection rows are deduplicated on all columns (exact repeats count once)
and then summed per loan key before they meet the loan table.  That
pre-aggregation matters for scale: a pooled account can hold a large share
of all collection rows, and summing map-side first turns it into one row per
loan-month before the join shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lendkpi.functions.exprs import (
    as_double,
    dec,
    emi,
    is_live,
    is_npa,
    pct,
    period,
    r2,
    r4,
    rounded_ratio,
)
from lendkpi.operators.versions import LOAN_KEY, current_loans, distinct_rows

KEY = list(LOAN_KEY)


def collections_by_loan_month(collections: DataFrame, *, dedupe: bool = True) -> DataFrame:
    """Σ due and Σ collected per (loan_id, year, month); repeats optionally removed first."""
    rows = distinct_rows(collections) if dedupe else collections
    return rows.groupBy(*KEY).agg(
        F.sum("amount_due").alias("due"),
        F.sum("amount_collected").alias("collected"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def _joined(collections: DataFrame, loans: DataFrame, dims: tuple[str, ...], dedupe: bool = True) -> DataFrame:
    per_key = collections_by_loan_month(collections, dedupe=dedupe)
    cur = current_loans(loans).select(*KEY, *dims)
    return per_key.join(cur, KEY)


def collection_cells(
    collections: DataFrame,
    loans: DataFrame,
    dims=("product_type", "geography"),
    *,
    ordered: bool = True,
    dedupe: bool = True,
) -> DataFrame:
    """Collected over due by loan year and `dims`, joined to current loans on loan and month.

    Unmatched collection rows are dropped and any status counts.  Without
    `dedupe` every row counts, also ones that look alike.  The exact
    distinct loan count is two plain aggregations (per loan, then per cell),
    which avoids the row expansion of a mixed distinct aggregate.
    """
    joined = _joined(collections, loans, dims, dedupe)
    per_loan = joined.groupBy("year", *dims, "loan_id").agg(
        F.sum("due").alias("due"), F.sum("collected").alias("collected")
    )
    cells = per_loan.groupBy("year", *dims).agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum("due").alias("due"),
        F.sum("collected").alias("collected"),
    )
    out = cells.select(
        "year",
        *dims,
        "loan_count",
        as_double(r2("due")).alias("total_due"),
        as_double(r2("collected")).alias("total_collected"),
        as_double(pct("collected", "due")).alias("collection_efficiency_pct"),
    )
    if not ordered:
        return out
    return out.orderBy(
        "year",
        F.col("collection_efficiency_pct").desc_nulls_last(),
        *[F.col(d).asc_nulls_last() for d in dims],
    )


def collection_efficiency(
    collections: DataFrame, loans: DataFrame, *, ordered: bool = True, dedupe: bool = True
) -> DataFrame:
    """Collected over due by year, product and geography."""
    return collection_cells(collections, loans, ("product_type", "geography"), ordered=ordered, dedupe=dedupe)


def collection_efficiency_by_segment(collections: DataFrame, loans: DataFrame) -> DataFrame:
    """Collected over due by year and customer segment, on the same join."""
    return collection_cells(collections, loans, ("customer_segment",))


def approx_loan_count_by_cell(collections: DataFrame, loans: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct loans per (year, product, geography) cell, exact due totals.

    Uses a mergeable HLL sketch per cell (partial sketches are built before
    the shuffle), so no per-loan aggregation is needed.  Small cells stay in
    the sketch's exact coupon mode; large cells have about 1% error at lgK 14.
    """
    joined = _joined(collections, loans, ("product_type", "geography"))
    cells = joined.groupBy("year", "product_type", "geography").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("loan_id", lg_config_k)).alias("approx_loan_count"),
        F.sum("due").alias("due"),
    )
    return cells.select(
        "year",
        "product_type",
        "geography",
        F.col("approx_loan_count").cast("long").alias("approx_loan_count"),
        as_double(r2("due")).alias("total_due"),
    ).orderBy("year", F.col("product_type").asc_nulls_last(), F.col("geography").asc_nulls_last())


def collection_trend(collections: DataFrame) -> DataFrame:
    """Company-wide collected over due per month, across all collection rows."""
    m = distinct_rows(collections).groupBy("year", "month").agg(
        F.sum("amount_due").alias("due"), F.sum("amount_collected").alias("collected")
    )
    return m.select(
        "year",
        "month",
        period().alias("period"),
        as_double(r2("due")).alias("total_due"),
        as_double(r2("collected")).alias("total_collected"),
        as_double(pct("collected", "due")).alias("collection_efficiency_pct"),
    ).orderBy("year", "month")


def loan_emi(loans: DataFrame, term: int = 36) -> DataFrame:
    """Level instalment of every current loan row on its outstanding balance."""
    return current_loans(loans).select(
        *KEY, as_double(emi("outstanding_amount", "interest_rate", term)).alias("emi_amount")
    )


def _due(emi_col, balance, fallback_rate) -> F.Column:
    fallback = r2(F.col(balance) * dec(fallback_rate))
    return F.when(emi_col > 0, emi_col).otherwise(fallback)


def dues_schedule(loans: DataFrame, fallback_rate: float | str = "0.035") -> DataFrame:
    """One amount due per live current loan: the stored EMI if positive, else a share of the balance."""
    cur = current_loans(loans).where(is_live("status"))
    return cur.select(
        "loan_id",
        "month",
        "year",
        as_double(_due(F.col("emi_amount"), "outstanding_amount", fallback_rate)).alias("amount_due"),
    )


def apply_collection_rate(collections: DataFrame, loans: DataFrame, npa_cap: float | str = "0.70") -> DataFrame:
    """Recompute collected amounts from the stored rate, clamped to [0, 1] and capped for NPA loans.

    Only the NPA keys of the current book are needed, so the loan side of the
    join is projected to the key and a flag before the shuffle.  A null rate
    stays null.
    """
    npa_keys = current_loans(loans).where(is_npa("status")).select(*KEY, F.lit(True).alias("_npa"))
    rows = distinct_rows(collections).join(npa_keys, KEY, "left")
    raw = F.col("collection_efficiency")
    clamped = F.when(raw.isNull(), F.lit(None)).otherwise(F.least(F.greatest(raw, dec("0")), dec("1")))
    cap = dec(npa_cap)
    rate = F.when(F.col("_npa") & (clamped > cap), cap).otherwise(clamped)
    return rows.withColumn("_rate", rate.cast(DecimalType(10, 6))).select(
        "loan_id",
        "month",
        "year",
        as_double("amount_due").alias("amount_due"),
        as_double(r2(F.col("amount_due") * F.col("_rate"))).alias("amount_collected"),
        as_double(r4("_rate")).alias("collection_efficiency"),
    )


def collections_orphans(collections: DataFrame, loans: DataFrame) -> DataFrame:
    """Collection rows whose (loan_id, month, year) matches no loan row of any version."""
    per_key = collections_by_loan_month(collections, dedupe=False)
    loan_keys = loans.select(*KEY)
    return (
        per_key.join(loan_keys, KEY, "left_anti")
        .select(*KEY, "n_rows", as_double(r2("due")).alias("total_due"))
        .orderBy(*KEY)
    )


# Amount rules checked on every collection row.
AMOUNT_RULES = ("collected_above_due", "negative_amount", "pending")


def collections_amount_check(collections: DataFrame) -> DataFrame:
    """Rows per month that collect more than is due, carry negative amounts or are pending."""
    due, got = F.col("amount_due"), F.col("amount_collected")
    tests = {
        "collected_above_due": got > due,
        "negative_amount": (due < 0) | (got < 0),
        "pending": got.isNull(),
    }
    counts = collections.groupBy("year", "month").agg(
        *[F.count(F.when(tests[r], 1)).alias(r) for r in AMOUNT_RULES]
    )
    pairs = ", ".join(f"'{r}', {r}" for r in AMOUNT_RULES)
    return (
        counts.select("year", "month", F.expr(f"stack({len(AMOUNT_RULES)}, {pairs}) AS (rule, n_rows)"))
        .where(F.col("n_rows") > 0)
        .orderBy("year", "month", "rule")
    )


def stored_efficiency_check(collections: DataFrame) -> DataFrame:
    """Stored ratio against r4(collected / due), counted per month (repeats included)."""
    checked = collections.where(
        (F.col("amount_due") > 0)
        & F.col("amount_collected").isNotNull()
        & F.col("collection_efficiency").isNotNull()
    )
    expected = rounded_ratio("amount_collected", "amount_due", places=4, scale=2)
    return (
        checked.groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("n_checked"),
            F.count(F.when(F.col("collection_efficiency") != expected, 1)).alias("n_mismatch"),
        )
        .orderBy("year", "month")
    )


def emi_consistency_check(loans: DataFrame, term: int = 36, tolerance: str = "0.01") -> DataFrame:
    """Current loan rows whose stored EMI differs from the computed one by more than the tolerance."""
    cur = current_loans(loans).withColumn("_exp", emi("outstanding_amount", "interest_rate", term))
    return cur.where(
        F.col("emi_amount").isNotNull()
        & F.col("_exp").isNotNull()
        & (F.abs(F.col("emi_amount") - F.col("_exp")) > dec(tolerance))
    ).select(
        *KEY, as_double("emi_amount").alias("stored_emi"), as_double("_exp").alias("expected_emi")
    )


def _instalment(p, rate_pct, term):
    i = rate_pct / 1200.0
    return F.when(rate_pct == 0, p / term).otherwise(p * i / (1.0 - F.pow(1.0 + i, float(-term))))


def implied_interest_rate(loans: DataFrame, term: int = 36, iterations: int = 8, max_rate: float = 100.0) -> DataFrame:
    """Solve each live loan's yearly rate from its stored EMI and balance.

    The instalment rises with the rate and is convex in it, so Newton steps
    from the small-rate approximation, kept inside [1e-6, max_rate], reach
    the root to about 1e-6 of a percentage point in a handful of steps.
    Whether instalments repay less than, exactly or more than the balance is
    decided in decimals: exactly means a rate of 0.  Rows whose EMI lies
    outside the instalments at 0% and at max_rate get null.  Every step is a built-in expression in generated code.
    """
    cur = current_loans(loans).where(
        is_live("status") & (F.col("outstanding_amount") > 0) & (F.col("emi_amount") > 0)
    )
    p, e = F.col("_p"), F.col("_e")
    df = cur.select(
        *KEY,
        F.col("outstanding_amount").cast("double").alias("_p"),
        F.col("emi_amount").cast("double").alias("_e"),
        F.col("interest_rate").cast("double").alias("stored_rate"),
        F.signum(F.col("emi_amount") * term - F.col("outstanding_amount")).alias("_over"),
    )
    first = (F.col("_e") - F.col("_p") / term) * (2.0 * term) / (F.col("_p") * (term + 1)) * 1200.0
    df = df.withColumn("_r", F.least(F.greatest(first, F.lit(1e-6)), F.lit(max_rate)))
    for _ in range(iterations):
        i = F.col("_r") / 1200.0
        g = F.pow(1.0 + i, float(-term))
        d = 1.0 - g
        f = p * i / d - e
        slope = p * (d - i * term * g / (1.0 + i)) / (d * d) / 1200.0
        step = F.least(F.greatest(F.col("_r") - f / slope, F.lit(1e-6)), F.lit(max_rate))
        df = df.select(*KEY, "_p", "_e", "stored_rate", "_over", step.alias("_r"))
    solvable = (F.col("_over") > 0) & (e <= _instalment(p, F.lit(max_rate), term))
    rate = F.when(F.col("_over") == 0, F.lit(0.0)).when(solvable, F.col("_r"))
    return df.select(*KEY, rate.alias("implied_rate"), "stored_rate")


def build_expected_collections(
    loans: DataFrame,
    rate_by_year: dict[int, str | float] | None = None,
    npa_cap: str | float = "0.70",
    fallback_rate: str | float = "0.035",
    term: int = 36,
) -> DataFrame:
    """Expected collections from current live loans: instalment, due and collection at yearly rates.

    Decimal output, ready to be written as a collections table.
    """
    rates = rate_by_year if rate_by_year is not None else DEFAULT_COLLECTION_RATES
    cur = current_loans(loans).where(is_live("status"))
    year_rate = F.lit(None).cast(DecimalType(10, 6))
    for y, r in sorted(rates.items()):
        year_rate = F.when(F.col("year") == y, dec(r)).otherwise(year_rate)
    cap = dec(npa_cap)
    rate = F.when(is_npa("status") & (year_rate > cap), cap).otherwise(year_rate)
    due = _due(emi("outstanding_amount", "interest_rate", term), "outstanding_amount", fallback_rate)
    return cur.select(
        "loan_id",
        "month",
        "year",
        due.cast(DecimalType(18, 2)).alias("amount_due"),
        rate.cast(DecimalType(10, 6)).alias("_rate"),
    ).select(
        "loan_id",
        "month",
        "year",
        "amount_due",
        r2(F.col("amount_due") * F.col("_rate")).cast(DecimalType(18, 2)).alias("amount_collected"),
        r4("_rate").cast(DecimalType(5, 4)).alias("collection_efficiency"),
    )


# Default yearly collection rates for the expected-collections build.
DEFAULT_COLLECTION_RATES = {2022: Decimal("0.938"), 2023: Decimal("0.905"), 2024: Decimal("0.942")}


def collection_shortfall_top_loans(collections: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the k loans with the largest unpaid amount (due minus collected, pending as unpaid).

    Shortfalls are summed per loan-month on distinct collection rows; the
    per-month top k is a `row_number() <= k` filter, which Spark plans with a
    partial group limit before the shuffle, so no month's loans are gathered
    into one task.
    """
    per_key = distinct_rows(collections).groupBy(*KEY).agg(
        F.sum("amount_due").alias("due"),
        F.sum(F.coalesce(F.col("amount_collected"), dec("0.00"))).alias("got"),
    )
    short = per_key.withColumn("_short", F.col("due") - F.col("got"))
    w = Window.partitionBy("year", "month").orderBy(F.col("_short").desc(), F.col("loan_id").asc())
    top = short.withColumn("shortfall_rank", F.row_number().over(w)).where(F.col("shortfall_rank") <= k)
    return top.select(
        "year",
        "month",
        "shortfall_rank",
        "loan_id",
        as_double(r2("due")).alias("total_due"),
        as_double(r2("got")).alias("total_collected"),
        as_double(r2("_short")).alias("shortfall"),
    ).orderBy("year", "month", "shortfall_rank")
