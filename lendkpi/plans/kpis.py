"""The nine headline KPIs, evaluated by name over one set of input tables.

`kpi_results` builds every KPI from a shared month-level book, so the loan
table is aggregated once for the five month-level loan KPIs.  `kpi_batch`
runs them one by one and reports row counts; with `on_error="empty"` a KPI
that raises is reported as failed with no rows while the others still run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lendkpi.operators import portfolio, profitability, repayments
from lendkpi.session import checkpointed

log = logging.getLogger(__name__)

KPI_NAMES = (
    "aum_trend",
    "npa_trend",
    "collection_efficiency",
    "nim",
    "cost_to_income",
    "par",
    "disbursement_growth",
    "pcr",
    "top5_geo_npa",
)


def kpi_builders(
    tables: dict[str, DataFrame],
    book: DataFrame | None = None,
    *,
    ordered: bool = True,
    geo_book: DataFrame | None = None,
    dedupe: bool = True,
) -> dict[str, Callable[[], DataFrame]]:
    """KPI name → zero-argument builder over `tables` (the four report tables).

    With `ordered=False` the month-level results skip their final sort, for
    callers that aggregate them or impose their own order.  Given a
    (year, month, geography) book, the month-level book and the top
    geographies are derived from it instead of from the loan rows.  Without
    `dedupe` every collections row is a receipt of its own.
    """
    o = ordered
    loans = tables["loan_portfolio"]
    coll = tables["collections"]
    pnl = tables["profit_loss"]
    risk = tables["risk_metrics"]
    if book is None and geo_book is not None:
        book = portfolio.rollup_book(geo_book)
    shared = book if book is not None else portfolio.monthly_book(loans)
    return {
        "aum_trend": lambda: portfolio.aum_trend(shared, ordered=o),
        "npa_trend": lambda: portfolio.npa_trend(risk, shared, ordered=o),
        "collection_efficiency": lambda: repayments.collection_efficiency(coll, loans, ordered=o, dedupe=dedupe),
        "nim": lambda: profitability.nim(pnl, shared, ordered=o),
        "cost_to_income": lambda: profitability.cost_to_income(pnl, ordered=o),
        "par": lambda: portfolio.par(shared, ordered=o),
        "disbursement_growth": lambda: portfolio.disbursement_growth(shared, ordered=o),
        "pcr": lambda: profitability.pcr(risk, pnl, ordered=o),
        "top5_geo_npa": (
            (lambda: portfolio.top_geographies_from_book(geo_book, 5))
            if geo_book is not None
            else (lambda: portfolio.top_geographies_by_npa(loans, 5))
        ),
    }


def kpi_results(
    tables: dict[str, DataFrame],
    book: DataFrame | None = None,
    *,
    materialize: bool = False,
    names=KPI_NAMES,
    ordered: bool = True,
    checkpoint_cells: bool = True,
    dedupe: bool = True,
) -> dict[str, DataFrame]:
    """All nine KPI DataFrames in registry order.

    Lazy by default.  With `materialize`, a (year, month, geography) book
    and the collection cells are checkpointed to the session's checkpoint
    folder; the month-level book and the top geographies are exact
    re-aggregations of the geography book.  Later steps that read several
    results (cards, report) then sort the loan table twice (book and
    collection join) instead of once per result, and survive the loss of
    executors without recomputing them.  Both checkpointed tables are
    month- or cell-level; `checkpoint_cells=False` leaves the cells lazy for
    callers that read them once.
    """
    if not materialize:
        builders = kpi_builders(tables, book, ordered=ordered, dedupe=dedupe)
        return {name: build() for name, build in builders.items() if name in names}
    geo_book = None
    if book is None:
        geo_book = checkpointed(portfolio.monthly_book(tables["loan_portfolio"], by=("geography",)))
    out = {}
    for name, build in kpi_builders(tables, book, ordered=ordered, geo_book=geo_book, dedupe=dedupe).items():
        if name not in names:
            continue
        df = build()
        out[name] = checkpointed(df) if (name in LOAN_SCANS and checkpoint_cells) else df
    return out


# KPIs that scan loan- or collection-level rows rather than the book.
LOAN_SCANS = ("collection_efficiency",)


BATCH_SCHEMA = StructType(
    [
        StructField("kpi", StringType(), False),
        StructField("row_count", LongType(), False),
        StructField("status", StringType(), False),
    ]
)


def kpi_batch(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    *,
    on_error: str = "raise",
    register: bool = True,
    builders: dict[str, Callable[[], DataFrame]] | None = None,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Compute each KPI once, store its rows, and report row counts.

    Returns (summary, results): summary has one row per KPI with row_count
    and status 'ok' or 'failed'; results maps each KPI name to its stored rows, also
    registered as a temporary view under that name.  Spark is lazy, so the
    error handler wraps the action that evaluates the KPI.  A month and
    geography book is checkpointed first, so the month-level loan KPIs and
    the top geographies read it instead of the loan table.
    """
    if on_error not in ("raise", "empty"):
        raise ValueError("on_error must be 'raise' or 'empty'")
    if builders is None:
        geo_book = portfolio.monthly_book(tables["loan_portfolio"], by=("geography",))
        try:
            geo_book = checkpointed(geo_book)
        except Exception as exc:
            if on_error == "raise":
                raise
            log.warning("monthly book failed: %s", exc)
        builders = kpi_builders(tables, geo_book=geo_book)
    status_rows, results = [], {}
    for name, build in builders.items():
        try:
            df = checkpointed(build())
            n = df.count()
            status_rows.append((name, n, "ok"))
        except Exception as exc:
            if on_error == "raise":
                raise
            log.warning("KPI %s failed: %s", name, exc)
            df = None
            status_rows.append((name, 0, "failed"))
        if df is None:
            schema = StructType([])
            df = spark.createDataFrame([], schema)
        results[name] = df
        if register:
            df.createOrReplaceTempView(name)
    summary = spark.createDataFrame(status_rows, BATCH_SCHEMA)
    return summary, results
