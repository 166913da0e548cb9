"""Portfolio KPIs over the current loan book.

Everything month-level reads one aggregate, `monthly_book`: a single
`groupBy(year, month)` over the current loan rows that carries every
unrounded measure (disbursement, live balance, NPA balance, PAR balances and
DPD bucket balances).  The loan table is scanned once per result; all later
steps work on a table with one row per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendkpi.functions.exprs import (
    LIVE_STATUSES,
    as_double,
    dec,
    is_live,
    is_npa,
    ordinal,
    pct,
    period,
    r2,
    to_crores,
)
from lendkpi.operators.versions import current_loans

# Days-past-due thresholds for portfolio at risk, and the DPD grid of buckets.
PAR_THRESHOLDS = (30, 60, 90)
DPD_BUCKETS = (0, 30, 60, 90, 180, 360)

MONTH = ("year", "month")


def monthly_book(
    loans: DataFrame,
    *,
    by: tuple[str, ...] = (),
    live=LIVE_STATUSES,
    par=PAR_THRESHOLDS,
    buckets=DPD_BUCKETS,
    current: bool = True,
) -> DataFrame:
    """One row per (year, month, *by) with any current loan row.

    Columns: n_rows, disbursed (all statuses), live_rows, live_bal (null when
    no live row), npa_bal, npa_rows, par_<N>_bal and dpd_<N>_bal (0 when
    empty), all unrounded lakhs.  `current=False` skips the latest-version step for input
    that already holds one row per loan key.
    """
    book = current_loans(loans) if current else loans
    bal = F.col("outstanding_amount")
    dpd = F.col("dpd_bucket")
    live_c = is_live("status", live)
    zero = dec("0.00")
    aggs = [
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("disbursed_amount").alias("disbursed"),
        F.count(F.when(live_c, 1)).alias("live_rows"),
        F.sum(F.when(live_c, bal)).alias("live_bal"),
        F.sum(F.when(live_c & is_npa("status"), bal).otherwise(zero)).alias("npa_bal"),
        F.count(F.when(is_npa("status"), 1)).alias("npa_rows"),
    ]
    aggs += [
        F.sum(F.when(live_c & (dpd >= n), bal).otherwise(zero)).alias(f"par_{n}_bal") for n in par
    ]
    aggs += [
        F.sum(F.when(live_c & (dpd == b), bal).otherwise(zero)).alias(f"dpd_{b}_bal")
        for b in buckets
    ]
    return book.groupBy(*MONTH, *by).agg(*aggs)


# Columns of a book that are counts or sums (the rest are grouping keys).
BOOK_MEASURES = ("n_rows", "disbursed", "live_rows", "live_bal", "npa_bal", "npa_rows")


def _is_measure(c: str) -> bool:
    return c in BOOK_MEASURES or c.startswith(("par_", "dpd_"))


def rollup_book(book: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Re-aggregate a finer book (e.g. by geography) to (year, month, *by).

    Every measure is a count or an exact decimal sum, so the result equals
    the book computed directly at the coarser grain.
    """
    measures = [c for c in book.columns if _is_measure(c)]
    return book.groupBy(*MONTH, *by).agg(*[F.sum(c).alias(c) for c in measures])


def _by_month(df: DataFrame, ordered: bool) -> DataFrame:
    """Sort month-level output by (year, month) unless the caller orders it itself."""
    return df.orderBy(*MONTH) if ordered else df


def _live_months(book: DataFrame) -> DataFrame:
    return book.where(F.col("live_rows") > 0)


def aum_trend(book: DataFrame, *, ordered: bool = True) -> DataFrame:
    """Live outstanding balance per month in crores; months with no live row drop out."""
    return _by_month(
        _live_months(book)
        .select(
            "year",
            "month",
            as_double(r2(to_crores("live_bal"))).alias("aum_crores"),
            period().alias("period"),
        ),
        ordered,
    )


def npa_trend(risk: DataFrame, book: DataFrame, *, ordered: bool = True) -> DataFrame:
    """Reported NPA ratios per risk month beside the NPA share of live balance.

    Every distinct risk month is kept; loan-only months drop out.  The book
    is aggregated before the join, so the join reads one row per month.
    """
    derived = _live_months(book).select(
        *MONTH, pct("npa_bal", "live_bal").alias("portfolio_gnpa_pct")
    )
    return _by_month(
        risk.dropDuplicates()
        .join(derived, list(MONTH), "left")
        .select(
            "year",
            "month",
            period().alias("period"),
            as_double("gnpa_pct").alias("gnpa_pct"),
            as_double("nnpa_pct").alias("nnpa_pct"),
            as_double("pcr_pct").alias("pcr_pct"),
            as_double("portfolio_gnpa_pct").alias("portfolio_gnpa_pct"),
        ),
        ordered,
    )


def par(book: DataFrame, *, thresholds=PAR_THRESHOLDS, buckets=DPD_BUCKETS, ordered: bool = True) -> DataFrame:
    """PAR at each threshold and the live balance in each DPD bucket, per month.

    An off-grid DPD counts toward PAR but in no bucket; a null DPD counts
    only in the total.
    """
    cols = [
        "year",
        "month",
        period().alias("period"),
        as_double(r2(to_crores("live_bal"))).alias("total_aum_crores"),
    ]
    cols += [as_double(pct(f"par_{n}_bal", "live_bal")).alias(f"par_{n}_pct") for n in thresholds]
    cols += [as_double(r2(to_crores(f"dpd_{b}_bal"))).alias(f"dpd_{b}_cr") for b in buckets]
    return _by_month(_live_months(book).select(*cols), ordered)


def _growth(cur: str, prev: str):
    return as_double(pct(F.col(cur) - F.col(prev), prev))


def disbursement_growth(book: DataFrame, *, calendar: bool = False, ordered: bool = True) -> DataFrame:
    """Monthly disbursement (all statuses) with month-on-month and year-on-year growth.

    By default the comparison is one and twelve rows back in (year, month)
    order, so a missing month shifts it.  With `calendar=True` it is the
    calendar month exactly one and twelve months earlier, null when that
    month has no loan row.  Growth is computed on the rounded crores.
    """
    months = book.select(*MONTH, r2(to_crores("disbursed")).alias("dis"), ordinal().alias("_t"))
    if calendar:
        w = Window.orderBy("_t")
        prev_m = F.max("dis").over(w.rangeBetween(-1, -1))
        prev_y = F.max("dis").over(w.rangeBetween(-12, -12))
    else:
        w = Window.orderBy(*MONTH)
        prev_m = F.lag("dis", 1).over(w)
        prev_y = F.lag("dis", 12).over(w)
    return _by_month(
        months.withColumns({"prev_m": prev_m, "prev_y": prev_y})
        .select(
            "year",
            "month",
            period().alias("period"),
            as_double("dis").alias("disbursement_crores"),
            as_double("prev_m").alias("prev_month_dis"),
            as_double("prev_y").alias("prev_year_dis"),
            _growth("dis", "prev_m").alias("mom_growth_pct"),
            _growth("dis", "prev_y").alias("yoy_growth_pct"),
        ),
        ordered,
    )


def top_geographies_from_book(geo_book: DataFrame, k: int = 5) -> DataFrame:
    """top_geographies_by_npa computed from a (year, month, geography) book."""
    groups = (
        geo_book.where(F.col("npa_rows") > 0)
        .groupBy("geography")
        .agg(r2(to_crores(F.sum("npa_bal"))).alias("amt"), F.sum("npa_rows").alias("npa_loan_count"))
    )
    return _rank_top_geographies(groups, k)


def top_geographies_by_npa(loans: DataFrame, k: int = 5, *, current: bool = True) -> DataFrame:
    """The k geographies with the most NPA balance over all months.

    The share's denominator is the sum of every group's rounded amount,
    taken before the limit, as a scalar subquery over the grouped rows, and
    the rank counts all groups with a larger rounded amount.
    """
    book = current_loans(loans) if current else loans
    groups = (
        book.where(is_npa("status"))
        .groupBy("geography")
        .agg(
            r2(to_crores(F.sum("outstanding_amount"))).alias("amt"),
            F.count(F.lit(1)).alias("npa_loan_count"),
        )
    )
    return _rank_top_geographies(groups, k)


def _rank_top_geographies(groups: DataFrame, k: int) -> DataFrame:
    total = groups.agg(F.sum("amt")).scalar()
    rank = F.rank().over(Window.orderBy(F.col("amt").desc())).cast("int")
    ranked = groups.withColumn("share", pct("amt", total)).withColumn("npa_rank", rank)
    order = [F.col("share").desc_nulls_last(), F.col("amt").desc(), F.col("geography").asc_nulls_last()]
    top = ranked.orderBy(*order).limit(k)
    return top.select(
        "geography",
        as_double("amt").alias("npa_outstanding_crores"),
        "npa_loan_count",
        as_double("share").alias("npa_contribution_pct"),
        "npa_rank",
    ).orderBy(
        F.col("npa_contribution_pct").desc_nulls_last(),
        F.col("npa_outstanding_crores").desc(),
        F.col("geography").asc_nulls_last(),
    )


def portfolio_mix(loans: DataFrame, dimensions=("customer_segment", "geography"), *, current=True) -> DataFrame:
    """Live balance and its share of the whole live book by each dimension's values.

    Each live row is emitted once per dimension by a generator inside the
    scan stage, so both breakdowns come from one pass and one shuffle.
    """
    book = current_loans(loans) if current else loans
    pairs = ", ".join(f"'{d}', CAST({d} AS STRING)" for d in dimensions)
    long = book.where(is_live("status")).select(
        F.expr(f"stack({len(dimensions)}, {pairs}) AS (dimension, value)"), "outstanding_amount"
    )
    grouped = long.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("loan_rows"), F.sum("outstanding_amount").alias("bal")
    )
    totals = grouped.groupBy("dimension").agg(F.sum("bal").alias("_all"))
    return (
        grouped.join(totals, "dimension")
        .select(
            "dimension",
            "value",
            "loan_rows",
            as_double(r2(to_crores("bal"))).alias("balance_crores"),
            as_double(pct("bal", "_all")).alias("share_pct"),
        )
        .orderBy("dimension", F.col("value").asc_nulls_last())
    )


def par_by_product_geo(loans: DataFrame, *, thresholds=PAR_THRESHOLDS) -> DataFrame:
    """PAR per month, product and geography over live current rows."""
    book = monthly_book(loans, by=("product_type", "geography"), par=thresholds, buckets=())
    cols = [
        "year",
        "month",
        "product_type",
        "geography",
        as_double(r2(to_crores("live_bal"))).alias("total_aum_crores"),
    ]
    cols += [as_double(pct(f"par_{n}_bal", "live_bal")).alias(f"par_{n}_pct") for n in thresholds]
    return (
        _live_months(book)
        .select(*cols)
        .orderBy(*MONTH, F.col("product_type").asc_nulls_last(), F.col("geography").asc_nulls_last())
    )


def npa_by_geo_month(loans: DataFrame) -> DataFrame:
    """NPA balance, gross NPA ratio and share of the month's NPA, per month and geography."""
    book = _live_months(monthly_book(loans, by=("geography",), par=(), buckets=()))
    month_npa = F.sum("npa_bal").over(Window.partitionBy(*MONTH))
    return (
        book.withColumn("_month_npa", month_npa)
        .select(
            "year",
            "month",
            "geography",
            as_double(r2(to_crores("npa_bal"))).alias("npa_crores"),
            as_double(pct("npa_bal", "live_bal")).alias("gnpa_pct"),
            as_double(pct("npa_bal", "_month_npa")).alias("npa_share_pct"),
        )
        .orderBy(*MONTH, F.col("geography").asc_nulls_last())
    )


def vintage_npa(loans: DataFrame) -> DataFrame:
    """Loans grouped by booking quarter: disbursement, live balance, NPA share, write-offs."""
    book = current_loans(loans)
    live_c = is_live("status")
    bal = F.col("outstanding_amount")
    zero = dec("0.00")
    per_loan = book.groupBy("year", ((F.col("month") + 2) / 3).cast("int").alias("quarter"), "loan_id").agg(
        F.sum("disbursed_amount").alias("dis"),
        F.sum(F.when(live_c, bal).otherwise(zero)).alias("live"),
        F.sum(F.when(is_npa("status"), bal).otherwise(zero)).alias("npa"),
        F.sum(F.when(F.col("status") == "Written-off", F.col("disbursed_amount")).otherwise(zero)).alias("wo"),
    )
    v = per_loan.groupBy("year", "quarter").agg(
        F.count(F.lit(1)).alias("n_loans"),
        F.sum("dis").alias("dis"),
        F.sum("live").alias("live"),
        F.sum("npa").alias("npa"),
        F.sum("wo").alias("wo"),
    )
    return v.select(
        "year",
        "quarter",
        "n_loans",
        as_double(r2(to_crores("dis"))).alias("disbursed_crores"),
        as_double(r2(to_crores("live"))).alias("live_crores"),
        as_double(pct("npa", "live")).alias("npa_pct"),
        as_double(r2(to_crores("wo"))).alias("written_off_crores"),
    ).orderBy("year", "quarter")


def status_dpd_crosstab(loans: DataFrame) -> DataFrame:
    """Rows and balance of current loans by stored status and DPD bucket."""
    return (
        current_loans(loans)
        .groupBy("status", "dpd_bucket")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("outstanding_amount").alias("bal"))
        .select("status", "dpd_bucket", "n_rows", as_double(r2(to_crores("bal"))).alias("balance_crores"))
        .orderBy(F.col("status").asc_nulls_last(), F.col("dpd_bucket").asc_nulls_last())
    )


def ticket_size_quantiles(loans: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of disbursed amount per product (mergeable sketch, one pass)."""
    q = F.percentile_approx(F.col("disbursed_amount").cast("double"), list(quantiles), accuracy)
    names = [f"p{round(x * 100):d}" for x in quantiles]
    out = current_loans(loans).groupBy("product_type").agg(
        F.count(F.lit(1)).alias("n_loans"), q.alias("_q")
    )
    return out.select(
        "product_type", "n_loans", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    ).orderBy(F.col("product_type").asc_nulls_last())


def roll_rate_matrix(loans: DataFrame) -> DataFrame:
    """Month-to-month migration of live balance between DPD buckets.

    A loan present in consecutive months contributes its balance in the
    earlier month to (from_bucket, to_bucket).  Off-grid and null DPD values
    are kept as their own buckets.  roll_rate_pct is the share of the
    from-bucket's migrating balance that moved to the to-bucket.
    """
    cur = current_loans(loans).where(is_live("status"))
    following = Window.partitionBy("loan_id").orderBy("_t")
    positions = cur.select(
        "loan_id",
        ordinal().alias("_t"),
        F.col("dpd_bucket").alias("from_bucket"),
        F.col("outstanding_amount").alias("bal"),
    ).select(
        "*",
        F.lead("_t").over(following).alias("_next"),
        F.lead("from_bucket").over(following).alias("to_bucket"),
    )
    moves = positions.where(F.col("_next") == F.col("_t") + 1).groupBy("from_bucket", "to_bucket").agg(
        F.count(F.lit(1)).alias("n_moves"), F.sum("bal").alias("bal")
    )
    from_total = F.sum("bal").over(Window.partitionBy("from_bucket"))
    return (
        moves.withColumn("_from", from_total)
        .select(
            "from_bucket",
            "to_bucket",
            "n_moves",
            as_double(r2(to_crores("bal"))).alias("balance_crores"),
            as_double(pct("bal", "_from")).alias("roll_rate_pct"),
        )
        .orderBy(F.col("from_bucket").asc_nulls_last(), F.col("to_bucket").asc_nulls_last())
    )


def live_rate_book(loans: DataFrame) -> DataFrame:
    """Per month: live balance (lakhs) and its balance-weighted yearly interest rate."""
    live = current_loans(loans).where(is_live("status"))
    bal = F.col("outstanding_amount")
    m = live.groupBy(*MONTH).agg(
        F.sum(bal).alias("live_bal"),
        F.sum(bal * F.col("interest_rate")).alias("_w"),
        F.sum(F.when(F.col("interest_rate").isNotNull(), bal)).alias("_wb"),
    )
    return m.select(
        *MONTH, "live_bal", F.when(F.col("_wb") != 0, F.col("_w") / F.col("_wb")).alias("avg_rate")
    )


def aum_by_segment_month(loans: DataFrame) -> DataFrame:
    """Live balance per month and customer segment, with its share of the month's AUM."""
    book = _live_months(monthly_book(loans, by=("customer_segment",), par=(), buckets=()))
    month_total = F.sum("live_bal").over(Window.partitionBy(*MONTH))
    return (
        book.withColumn("_month", month_total)
        .select(
            "year",
            "month",
            "customer_segment",
            "live_rows",
            as_double(r2(to_crores("live_bal"))).alias("aum_crores"),
            as_double(pct("live_bal", "_month")).alias("share_pct"),
        )
        .orderBy(*MONTH, F.col("customer_segment").asc_nulls_last())
    )


def gnpa_change_drivers(loans: DataFrame) -> DataFrame:
    """Each year's change in the gross NPA ratio, split per product and geography.

    The rate effect is what a cell's worse or better loans did at its new
    share of the book; the mix effect is what its changed share did.  A cell
    without balance in one of the two years takes the other year's ratio.  Every
    cell's sums are read once as this year's and once as next year's "before",
    so no year is joined to another.
    """
    cell = ("product_type", "geography")
    book = _live_months(monthly_book(loans, by=cell, par=(), buckets=()))
    cells = book.groupBy("year", *cell).agg(F.sum("live_bal").alias("bal"), F.sum("npa_bal").alias("npa"))
    none = F.lit(None).cast("decimal(38,2)")
    view = lambda year, bal, npa, bal0, npa0: F.struct(
        year.alias("year"), bal.alias("bal"), npa.alias("npa"), bal0.alias("bal0"), npa0.alias("npa0")
    )
    year, bal, npa = F.col("year"), F.col("bal").cast("decimal(38,2)"), F.col("npa").cast("decimal(38,2)")
    views = cells.select(*cell, F.inline(F.array(view(year, bal, npa, none, none), view(year + 1, none, none, bal, npa))))
    sums = ("bal", "npa", "bal0", "npa0")
    pairs = views.groupBy("year", *cell).agg(*[as_double(F.coalesce(F.sum(c), F.lit(0))).alias(c) for c in sums])
    whole = {f"all_{c}": F.sum(c).over(Window.partitionBy("year")) for c in sums}
    ratio, ratio0 = F.when(F.col("bal") != 0, F.col("npa") / F.col("bal")), F.when(F.col("bal0") != 0, F.col("npa0") / F.col("bal0"))
    share, share0 = F.col("bal") / F.col("all_bal"), F.col("bal0") / F.col("all_bal0")
    r, r0 = F.coalesce(ratio, ratio0), F.coalesce(ratio0, ratio)
    return (
        pairs.withColumns(whole)
        .where("all_bal <> 0 AND all_bal0 <> 0 AND (bal <> 0 OR bal0 <> 0)")
        .select(
            "year",
            *cell,
            (100 * share * (r - r0)).alias("rate_effect_pp"),
            (100 * (share - share0) * (r0 - F.col("all_npa0") / F.col("all_bal0"))).alias("mix_effect_pp"),
        )
        .orderBy("year", *[F.col(c).asc_nulls_last() for c in cell])
    )
