"""Headline figures and summary tables derived from the KPI results.

Every summary is an aggregate over month-level or cell-level KPI rows, so
nothing here grows with the loan table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lendkpi.functions.exprs import as_double, exact_mean
from lendkpi.operators import timeseries

# Card name → (KPI, column) whose latest non-null value the card shows.
LATEST_CARDS = {
    "aum_latest_crores": ("aum_trend", "aum_crores"),
    "gnpa_latest_pct": ("npa_trend", "gnpa_pct"),
    "nnpa_latest_pct": ("npa_trend", "nnpa_pct"),
    "nim_annualised_pct": ("nim", "nim_annualised_pct"),
    "cti_latest_pct": ("cost_to_income", "cost_to_income_pct"),
    "par30_latest_pct": ("par", "par_30_pct"),
    "par60_latest_pct": ("par", "par_60_pct"),
    "par90_latest_pct": ("par", "par_90_pct"),
    "yoy_disbursement_pct": ("disbursement_growth", "yoy_growth_pct"),
    "pcr_latest_pct": ("pcr", "pcr_from_metrics"),
}
CARD_ORDER = (
    "aum_latest_crores",
    "gnpa_latest_pct",
    "nnpa_latest_pct",
    "collection_eff_avg_pct",
    "nim_annualised_pct",
    "cti_latest_pct",
    "par30_latest_pct",
    "par60_latest_pct",
    "par90_latest_pct",
    "yoy_disbursement_pct",
    "pcr_latest_pct",
)
MEAN_CARD = ("collection_eff_avg_pct", "collection_efficiency", "collection_efficiency_pct")

# The KPI results the cards read.
CARD_KPIS = tuple(sorted({k for k, _ in LATEST_CARDS.values()} | {MEAN_CARD[1]}))

BUCKET_COLUMNS = ("dpd_0_cr", "dpd_30_cr", "dpd_60_cr", "dpd_90_cr", "dpd_180_cr", "dpd_360_cr")


def _is_card(name: str):
    return (F.col("card") == name) & F.col("v").isNotNull()


def kpi_cards(results: dict[str, DataFrame]) -> DataFrame:
    """Eleven headline figures in one row; each card finds its own latest month.

    The month-level KPI rows are stacked into (card, t, value) and reduced by
    a single global aggregate, so the cards need no joins between results.
    """
    parts = []
    for card, (kpi, column) in LATEST_CARDS.items():
        df = results[kpi]
        parts.append(
            df.select(
                F.lit(card).alias("card"),
                (F.col("year") * 12 + F.col("month")).alias("t"),
                F.col(column).cast(DecimalType(38, 4)).alias("v"),
            )
        )
    card, kpi, column = MEAN_CARD
    parts.append(
        results[kpi].select(
            F.lit(card).alias("card"), F.lit(None).cast("int").alias("t"), F.col(column).cast(DecimalType(38, 4)).alias("v")
        )
    )
    stacked = reduce(DataFrame.unionByName, parts)
    aggs = [F.max_by("v", F.when(_is_card(c), F.col("t"))).alias(c) for c in LATEST_CARDS]
    aggs += [
        F.sum(F.when(_is_card(card), F.col("v").cast(DecimalType(20, 2)))).alias("_ms"),
        F.count(F.when(_is_card(card), 1)).alias("_mn"),
    ]
    out = stacked.agg(*aggs).withColumn(card, exact_mean("_ms", "_mn"))
    return out.select(*[as_double(c).alias(c) for c in CARD_ORDER])


def par_buckets_latest(par_rows: DataFrame) -> DataFrame:
    """The six bucket balances of the latest PAR month; no row when PAR is empty."""
    return (
        par_rows.orderBy(F.col("year").desc(), F.col("month").desc())
        .limit(1)
        .select("year", "month", *BUCKET_COLUMNS)
    )


def col_by_product(cells: DataFrame, year: int | None = None) -> DataFrame:
    return timeseries.grouped_mean(cells, "product_type", year)


def col_by_geo(cells: DataFrame, year: int | None = None) -> DataFrame:
    return timeseries.grouped_mean(cells, "geography", year)
