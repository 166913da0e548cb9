"""Profitability, provisioning and capital KPIs.

The company tables (P&L and risk ratios) hold one row per month; exact
repeats count once.  Loan-derived figures come from the month-level book, so
every join here is between month-level tables.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lendkpi.functions.exprs import as_double, dec, pct, period, r2, rounded_ratio, to_crores

MONTH = ["year", "month"]

# Yearly provision ratios of net interest income.
DEFAULT_PROVISION_RATIOS = {2022: Decimal("0.12"), 2023: Decimal("0.19"), 2024: Decimal("0.13")}
DEFAULT_TAX_RATE = Decimal("0.25")


def _by_month(df: DataFrame, ordered: bool) -> DataFrame:
    """Sort month-level output by (year, month) unless the caller orders it itself."""
    return df.orderBy(*MONTH) if ordered else df


def nim(pnl: DataFrame, book: DataFrame, *, ordered: bool = True) -> DataFrame:
    """Monthly and annualised NIM: NII over the same month's unrounded live balance in crores."""
    live = book.where(F.col("live_rows") > 0).select(*MONTH, to_crores("live_bal").alias("_a"))
    return _by_month(
        pnl.dropDuplicates()
        .join(live, MONTH)
        .select(
            "year",
            "month",
            period().alias("period"),
            as_double("net_interest_income").alias("nii_crores"),
            as_double(r2("_a")).alias("aum_crores"),
            as_double(pct("net_interest_income", "_a", places=4, scale=4)).alias("nim_monthly_pct"),
            as_double(
                rounded_ratio("net_interest_income", "_a", multiplier=1200, places=2, scale=4)
            ).alias("nim_annualised_pct"),
        ),
        ordered,
    )


def cost_to_income(pnl: DataFrame, *, ordered: bool = True) -> DataFrame:
    """P&L lines per month with opex as a share of net interest income."""
    return _by_month(
        pnl.dropDuplicates()
        .select(
            "year",
            "month",
            period().alias("period"),
            as_double("net_interest_income").alias("nii_crores"),
            as_double("opex").alias("opex_crores"),
            as_double("provisions").alias("provisions_crores"),
            as_double("pat").alias("pat_crores"),
            as_double("net_margin").alias("net_margin_pct"),
            as_double(pct("opex", "net_interest_income")).alias("cost_to_income_pct"),
        ),
        ordered,
    )


def cumulative_provisions(pnl: DataFrame) -> DataFrame:
    """Running total of provisions over every distinct P&L month, never reset.

    The window has no partition key; it runs on the month-level P&L only.
    """
    w = Window.orderBy(*MONTH).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return pnl.dropDuplicates().withColumn("cum_provisions", F.sum("provisions").over(w))


def pcr(risk: DataFrame, pnl: DataFrame, *, ordered: bool = True) -> DataFrame:
    """Reported coverage beside monthly and cumulative provisions.

    The running total is taken before the join, so a P&L month missing from
    the risk table still counts toward later totals.
    """
    cum = cumulative_provisions(pnl).select(*MONTH, "provisions", "cum_provisions")
    return _by_month(
        risk.dropDuplicates()
        .join(cum, MONTH)
        .select(
            "year",
            "month",
            period().alias("period"),
            as_double("gnpa_pct").alias("gnpa_pct"),
            as_double("nnpa_pct").alias("nnpa_pct"),
            as_double("pcr_pct").alias("pcr_from_metrics"),
            as_double("provisions").alias("monthly_provisions_cr"),
            as_double(r2("cum_provisions")).alias("cumulative_provisions_cr"),
        ),
        ordered,
    )


def _year_lookup(ratio_by_year: dict) -> F.Column:
    out = F.lit(None).cast(DecimalType(10, 6))
    for y, r in sorted(ratio_by_year.items()):
        out = F.when(F.col("year") == y, dec(r)).otherwise(out)
    return out


def provision_charge(pnl: DataFrame, ratio_by_year: dict | None = None) -> DataFrame:
    """Provisions as r2(NII × the year's ratio); null for a year without a ratio."""
    ratios = DEFAULT_PROVISION_RATIOS if ratio_by_year is None else ratio_by_year
    return (
        pnl.dropDuplicates()
        .select(
            "year",
            "month",
            as_double(r2(F.col("net_interest_income") * _year_lookup(ratios))).alias("provisions"),
        )
        .orderBy(*MONTH)
    )


def waterfall_columns(nii="net_interest_income", opex="opex", provisions="provisions", tax_rate=DEFAULT_TAX_RATE):
    """pbt, tax, pat and net_margin as exact decimal expressions.

    tax = r2(max(0, tax_rate · pbt)), so a loss pays none; net margin is
    r2(100 · pat / NII), or 0 when NII is 0.
    """
    pbt = F.col(nii) - F.col(opex) - F.col(provisions)
    tax = r2(F.greatest(pbt * dec(tax_rate), dec("0")))
    pat = r2(pbt - tax)
    margin = F.when(pat.isNull(), F.lit(None)).when(F.col(nii) == 0, dec("0.00")).otherwise(pct(pat, nii))
    return {"pbt": pbt, "tax": tax, "pat": pat, "net_margin": margin}


def pnl_waterfall(pnl: DataFrame, tax_rate=DEFAULT_TAX_RATE) -> DataFrame:
    """Profit before tax, tax, profit after tax and net margin from the stored P&L lines."""
    cols = waterfall_columns(tax_rate=tax_rate)
    return (
        pnl.dropDuplicates()
        .select("year", "month", *[as_double(c).alias(n) for n, c in cols.items()])
        .orderBy(*MONTH)
    )


def rebuild_pnl(pnl: DataFrame, ratio_by_year: dict | None = None, tax_rate=DEFAULT_TAX_RATE) -> DataFrame:
    """P&L with provisions from yearly ratios and the waterfall recomputed; decimals, file order."""
    ratios = DEFAULT_PROVISION_RATIOS if ratio_by_year is None else ratio_by_year
    base = pnl.dropDuplicates().withColumn(
        "provisions", r2(F.col("net_interest_income") * _year_lookup(ratios)).cast(DecimalType(18, 2))
    )
    cols = waterfall_columns(tax_rate=tax_rate)
    return base.select(
        "month",
        "year",
        "net_interest_income",
        "opex",
        "provisions",
        cols["pat"].cast(DecimalType(18, 2)).alias("pat"),
        cols["net_margin"].cast(DecimalType(9, 2)).alias("net_margin"),
    )


def pnl_consistency_check(pnl: DataFrame, tax_rate=DEFAULT_TAX_RATE) -> DataFrame:
    """Stored PAT and net margin against the waterfall recomputed from the same row."""
    cols = waterfall_columns(tax_rate=tax_rate)
    rows = pnl.dropDuplicates().withColumns({"_pat": cols["pat"], "_margin": cols["net_margin"]})
    return rows.select(
        "year",
        "month",
        as_double("pat").alias("stored_pat"),
        as_double("_pat").alias("expected_pat"),
        (F.col("pat") == F.col("_pat")).alias("pat_matches"),
        as_double("net_margin").alias("stored_net_margin"),
        as_double("_margin").alias("expected_net_margin"),
        (F.col("net_margin") == F.col("_margin")).alias("margin_matches"),
    ).orderBy(*MONTH)


def _npa_with_provisions(book: DataFrame, pnl: DataFrame) -> DataFrame:
    live = book.where(F.col("live_rows") > 0).select(
        *MONTH, to_crores("npa_bal").alias("_n"), to_crores("live_bal").alias("_l")
    )
    cum = cumulative_provisions(pnl).select(*MONTH, F.col("cum_provisions").alias("_p"))
    return live.join(cum, MONTH)


def net_npa_derived(book: DataFrame, pnl: DataFrame) -> DataFrame:
    """Net NPA ratio of current loans after cumulative P&L provisions, per month."""
    j = _npa_with_provisions(book, pnl)
    return j.select(
        "year",
        "month",
        period().alias("period"),
        as_double(r2("_n")).alias("npa_crores"),
        as_double(r2("_p")).alias("cumulative_provisions_cr"),
        as_double(pct(F.col("_n") - F.col("_p"), F.col("_l") - F.col("_p"), scale=4)).alias("net_npa_pct"),
    ).orderBy(*MONTH)


def pcr_derived(book: DataFrame, pnl: DataFrame) -> DataFrame:
    """Coverage of the NPA balance by cumulative P&L provisions, per month."""
    j = _npa_with_provisions(book, pnl)
    return j.select(
        "year",
        "month",
        period().alias("period"),
        as_double(r2("_n")).alias("npa_crores"),
        as_double(r2("_p")).alias("cumulative_provisions_cr"),
        as_double(pct("_p", "_n", scale=4)).alias("pcr_derived_pct"),
    ).orderBy(*MONTH)


def capital_and_funding(risk: DataFrame, min_car=15) -> DataFrame:
    """Capital adequacy per month, whether it meets the minimum, and cost of funds."""
    return (
        risk.dropDuplicates()
        .select(
            "year",
            "month",
            period().alias("period"),
            as_double("car_pct").alias("car_pct"),
            (F.col("car_pct") >= dec(min_car)).alias("meets_min_car"),
            as_double("cost_of_funds").alias("cost_of_funds"),
        )
        .orderBy(*MONTH)
    )


def threshold_flags(
    risk: DataFrame,
    pnl: DataFrame,
    gnpa_max=5,
    cti_range=(35, 45),
    pcr_range=(55, 70),
) -> DataFrame:
    """Flags per month: gross NPA above its limit, CTI or coverage outside their bands.

    Months in either table appear; a flag is null when its input is missing.
    """
    r = risk.dropDuplicates().select(*MONTH, "gnpa_pct", "pcr_pct")
    c = pnl.dropDuplicates().select(*MONTH, pct("opex", "net_interest_income").alias("cti"))
    j = r.join(c, MONTH, "full_outer")
    lo, hi = cti_range
    plo, phi = pcr_range
    return j.select(
        "year",
        "month",
        period().alias("period"),
        as_double("gnpa_pct").alias("gnpa_pct"),
        as_double("cti").alias("cost_to_income_pct"),
        as_double("pcr_pct").alias("pcr_pct"),
        (F.col("gnpa_pct") > dec(gnpa_max)).alias("gnpa_stress"),
        ((F.col("cti") < dec(lo)) | (F.col("cti") > dec(hi))).alias("cti_outside"),
        ((F.col("pcr_pct") < dec(plo)) | (F.col("pcr_pct") > dec(phi))).alias("pcr_outside"),
    ).orderBy(*MONTH)


# Stress scenarios: name, funding-cost shock in basis points, extra NPA in percentage points.
DEFAULT_SCENARIOS = (("base", 0, "0"), ("moderate", 100, "1"), ("severe", 200, "3"))


def stressed_nim(pnl: DataFrame, risk: DataFrame, book_rates: DataFrame, scenarios=DEFAULT_SCENARIOS) -> DataFrame:
    """NIM per month under funding-cost and NPA shocks.

    book_rates holds per month the unrounded live balance (lakhs) and the
    balance-weighted yearly rate, as from `live_rate_book`.  A funding shock
    of s bps costs A · s / 10000 / 12 a month on the live book A (crores); an
    NPA shock of n points stops interest on n% of the book at the average
    rate.  Scenarios are expanded per month by a generator, not a join.
    """
    scen = F.array(
        *[
            F.struct(F.lit(n).alias("scenario"), dec(bps).alias("bps"), dec(npa).alias("npa_pp"))
            for n, bps, npa in scenarios
        ]
    )
    base = (
        pnl.dropDuplicates()
        .join(book_rates, MONTH)
        .join(risk.dropDuplicates().select(*MONTH, "cost_of_funds", "gnpa_pct"), MONTH, "left")
        .select(
            *MONTH,
            "net_interest_income",
            "cost_of_funds",
            "gnpa_pct",
            to_crores("live_bal").alias("_a"),
            "avg_rate",
            F.explode(scen).alias("_s"),
        )
    )
    a = F.col("_a")
    funding_cost = a * F.col("_s.bps") / dec(10000) / dec(12)
    lost_interest = F.when(
        F.col("_s.npa_pp") != 0, a * F.col("_s.npa_pp") / dec(100) * F.col("avg_rate") / dec(100) / dec(12)
    ).otherwise(dec(0))
    stressed = (F.col("net_interest_income") - funding_cost - lost_interest).cast(DecimalType(30, 6))
    return base.select(
        "year",
        "month",
        period().alias("period"),
        F.col("_s.scenario").alias("scenario"),
        as_double(F.col("_s.bps")).alias("funding_shock_bps"),
        as_double(F.col("_s.npa_pp")).alias("npa_shock_pp"),
        as_double("cost_of_funds").alias("cost_of_funds"),
        as_double(F.col("cost_of_funds") + F.col("_s.bps") / dec(100)).alias("stressed_cost_of_funds"),
        as_double("gnpa_pct").alias("gnpa_pct"),
        as_double(F.col("gnpa_pct") + F.col("_s.npa_pp")).alias("stressed_gnpa_pct"),
        as_double("net_interest_income").alias("nii_crores"),
        as_double(r2(stressed)).alias("stressed_nii_crores"),
        as_double(pct("net_interest_income", a, places=4, scale=4)).alias("nim_monthly_pct"),
        as_double(pct(stressed, a, places=4, scale=6)).alias("stressed_nim_monthly_pct"),
        as_double(rounded_ratio(stressed, a, multiplier=1200, places=2, scale=6)).alias(
            "stressed_nim_annualised_pct"
        ),
    ).orderBy(*MONTH, "funding_shock_bps")


def yearly_pnl_summary(pnl: DataFrame) -> DataFrame:
    """Per year: summed P&L lines over its distinct months, cost to income and net margin."""
    y = pnl.dropDuplicates().groupBy("year").agg(
        F.count(F.lit(1)).alias("months"),
        F.sum("net_interest_income").alias("nii"),
        F.sum("opex").alias("opex"),
        F.sum("provisions").alias("prov"),
        F.sum("pat").alias("pat"),
    )
    return y.select(
        "year",
        "months",
        as_double("nii").alias("nii_crores"),
        as_double("opex").alias("opex_crores"),
        as_double("prov").alias("provisions_crores"),
        as_double("pat").alias("pat_crores"),
        as_double(pct("opex", "nii")).alias("cost_to_income_pct"),
        as_double(pct("pat", "nii")).alias("net_margin_pct"),
    ).orderBy("year")
