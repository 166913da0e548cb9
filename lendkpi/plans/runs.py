"""Ready-to-run queries: each takes (spark, base) and returns a DataFrame.

`base` is a folder holding the lending tables (see `lendkpi.sources.tables`).
These are the entry points a scheduler or notebook calls; the operators they
compose take DataFrames and can be reused on any source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendkpi.operators import cashflows, portfolio, positions, profitability, repayments, timeseries, validation
from lendkpi.plans import kpis
from lendkpi.sources.tables import load_tables, read_table, table_row_counts


def _t(spark, base, name):
    return read_table(spark, base, name)


def _loans(spark, base):
    return _t(spark, base, "loan_portfolio")


def _book(spark, base):
    return portfolio.monthly_book(_loans(spark, base))


# --- the nine KPIs -------------------------------------------------------


def run_aum_trend(spark: SparkSession, base: str) -> DataFrame:
    return portfolio.aum_trend(_book(spark, base))


def run_npa_trend(spark: SparkSession, base: str) -> DataFrame:
    return portfolio.npa_trend(_t(spark, base, "risk_metrics"), _book(spark, base))


def run_collection_efficiency(spark: SparkSession, base: str) -> DataFrame:
    return repayments.collection_efficiency(_t(spark, base, "collections"), _loans(spark, base))


def run_nim(spark: SparkSession, base: str) -> DataFrame:
    return profitability.nim(_t(spark, base, "profit_loss"), _book(spark, base))


def run_cost_to_income(spark: SparkSession, base: str) -> DataFrame:
    return profitability.cost_to_income(_t(spark, base, "profit_loss"))


def run_par(spark: SparkSession, base: str) -> DataFrame:
    return portfolio.par(_book(spark, base))


def run_disbursement_growth(spark: SparkSession, base: str) -> DataFrame:
    return portfolio.disbursement_growth(_book(spark, base))


def run_pcr(spark: SparkSession, base: str) -> DataFrame:
    return profitability.pcr(_t(spark, base, "risk_metrics"), _t(spark, base, "profit_loss"))


def run_top5_geo_npa(spark: SparkSession, base: str) -> DataFrame:
    return portfolio.top_geographies_by_npa(_loans(spark, base), 5)


def run_kpi_batch(spark: SparkSession, base: str) -> DataFrame:
    summary, _ = kpis.kpi_batch(spark, load_tables(spark, base), on_error="empty")
    return summary


def run_load_tables(spark: SparkSession, base: str) -> DataFrame:
    return table_row_counts(spark, load_tables(spark, base))


# --- derivations ---------------------------------------------------------


def run_loan_emi(spark: SparkSession, base: str) -> DataFrame:
    return repayments.loan_emi(_loans(spark, base))


def run_dues_schedule(spark: SparkSession, base: str) -> DataFrame:
    return repayments.dues_schedule(_loans(spark, base))


def run_apply_collection_rate(spark: SparkSession, base: str) -> DataFrame:
    return repayments.apply_collection_rate(_t(spark, base, "collections"), _loans(spark, base))


def run_provision_charge(spark: SparkSession, base: str) -> DataFrame:
    return profitability.provision_charge(_t(spark, base, "profit_loss"))


def run_pnl_waterfall(spark: SparkSession, base: str) -> DataFrame:
    return profitability.pnl_waterfall(_t(spark, base, "profit_loss"))


def run_month_spine(spark: SparkSession, base: str) -> DataFrame:
    return timeseries.month_spine(_loans(spark, base))


def run_interpolate_monthly(spark: SparkSession, base: str) -> DataFrame:
    return timeseries.interpolate_monthly(_t(spark, base, "rate_anchors"))


# --- series documented beside the KPIs -----------------------------------


def run_portfolio_mix(spark: SparkSession, base: str) -> DataFrame:
    return portfolio.portfolio_mix(_loans(spark, base))


def run_collection_trend(spark: SparkSession, base: str) -> DataFrame:
    return repayments.collection_trend(_t(spark, base, "collections"))


def run_net_npa_derived(spark: SparkSession, base: str) -> DataFrame:
    return profitability.net_npa_derived(_book(spark, base), _t(spark, base, "profit_loss"))


def run_pcr_derived(spark: SparkSession, base: str) -> DataFrame:
    return profitability.pcr_derived(_book(spark, base), _t(spark, base, "profit_loss"))


def run_capital_and_funding(spark: SparkSession, base: str) -> DataFrame:
    return profitability.capital_and_funding(_t(spark, base, "risk_metrics"))


def run_threshold_flags(spark: SparkSession, base: str) -> DataFrame:
    return profitability.threshold_flags(_t(spark, base, "risk_metrics"), _t(spark, base, "profit_loss"))


# --- data-quality checks -------------------------------------------------


def run_loan_row_validation(spark: SparkSession, base: str) -> DataFrame:
    return validation.loan_row_validation(_loans(spark, base))


def run_duplicate_loan_keys(spark: SparkSession, base: str) -> DataFrame:
    return validation.duplicate_loan_keys(_loans(spark, base))


def run_collections_orphans(spark: SparkSession, base: str) -> DataFrame:
    return repayments.collections_orphans(_t(spark, base, "collections"), _loans(spark, base))


def run_collections_amount_check(spark: SparkSession, base: str) -> DataFrame:
    return repayments.collections_amount_check(_t(spark, base, "collections"))


def run_stored_efficiency_check(spark: SparkSession, base: str) -> DataFrame:
    return repayments.stored_efficiency_check(_t(spark, base, "collections"))


def run_monthly_table_validation(spark: SparkSession, base: str) -> DataFrame:
    return validation.monthly_table_validation(_t(spark, base, "profit_loss"), _t(spark, base, "risk_metrics"))


def run_pnl_consistency_check(spark: SparkSession, base: str) -> DataFrame:
    return profitability.pnl_consistency_check(_t(spark, base, "profit_loss"))


def run_emi_consistency_check(spark: SparkSession, base: str) -> DataFrame:
    return repayments.emi_consistency_check(_loans(spark, base))


# --- breakdowns ----------------------------------------------------------


def run_disbursement_growth_calendar(spark: SparkSession, base: str) -> DataFrame:
    return portfolio.disbursement_growth(_book(spark, base), calendar=True)


def run_par_by_product_geo(spark: SparkSession, base: str) -> DataFrame:
    return portfolio.par_by_product_geo(_loans(spark, base))


def run_npa_by_geo_month(spark: SparkSession, base: str) -> DataFrame:
    return portfolio.npa_by_geo_month(_loans(spark, base))


def run_collection_efficiency_by_segment(spark: SparkSession, base: str) -> DataFrame:
    return repayments.collection_efficiency_by_segment(_t(spark, base, "collections"), _loans(spark, base))


def run_vintage_npa(spark: SparkSession, base: str) -> DataFrame:
    return portfolio.vintage_npa(_loans(spark, base))


def run_roll_rate_matrix(spark: SparkSession, base: str) -> DataFrame:
    return portfolio.roll_rate_matrix(_loans(spark, base))


def run_stressed_nim(spark: SparkSession, base: str) -> DataFrame:
    return profitability.stressed_nim(
        _t(spark, base, "profit_loss"), _t(spark, base, "risk_metrics"), portfolio.live_rate_book(_loans(spark, base))
    )


def run_status_dpd_crosstab(spark: SparkSession, base: str) -> DataFrame:
    return portfolio.status_dpd_crosstab(_loans(spark, base))


def run_approx_loan_count_by_cell(spark: SparkSession, base: str) -> DataFrame:
    return repayments.approx_loan_count_by_cell(_t(spark, base, "collections"), _loans(spark, base))


def run_ticket_size_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return portfolio.ticket_size_quantiles(_loans(spark, base))


def run_implied_interest_rate(spark: SparkSession, base: str) -> DataFrame:
    return repayments.implied_interest_rate(_loans(spark, base))


# --- summaries -----------------------------------------------------------


def run_latest_value(spark: SparkSession, base: str) -> DataFrame:
    return timeseries.latest_value(_t(spark, base, "risk_metrics"))


def run_series_mean(spark: SparkSession, base: str) -> DataFrame:
    return timeseries.series_mean(run_collection_efficiency(spark, base))


def run_col_by_product(spark: SparkSession, base: str) -> DataFrame:
    return timeseries.grouped_mean(run_collection_efficiency(spark, base), "product_type")


def run_col_by_geo(spark: SparkSession, base: str) -> DataFrame:
    return timeseries.grouped_mean(run_collection_efficiency(spark, base), "geography")


def run_par_buckets_latest(spark: SparkSession, base: str) -> DataFrame:
    from lendkpi.plans import summaries

    return summaries.par_buckets_latest(run_par(spark, base))


def run_kpi_cards(spark: SparkSession, base: str) -> DataFrame:
    from lendkpi.plans import summaries

    tables = load_tables(spark, base, register=False)
    results = kpis.kpi_results(
        tables, materialize=True, names=summaries.CARD_KPIS, ordered=False, checkpoint_cells=False
    )
    return summaries.kpi_cards(results)


# --- jobs that write tables ----------------------------------------------


def _out(spark, name):
    from lendkpi.session import scratch_dir

    return scratch_dir(spark, name)


def run_csv_scan(spark: SparkSession, base: str) -> DataFrame:
    from lendkpi.sources.feed import csv_scan

    return csv_scan(_t(spark, base, "portfolio_csv_lines"))


def run_loan_ingest_job(spark: SparkSession, base: str) -> DataFrame:
    from lendkpi.plans import jobs

    out = _out(spark, "loan_ingest")
    return jobs.ingest_loan_feed(spark, _t(spark, base, "portfolio_csv_lines"), f"{out}/loans", f"{out}/quarantine")


def run_collections_ingest_job(spark: SparkSession, base: str) -> DataFrame:
    from lendkpi.plans import jobs

    out = _out(spark, "collections_ingest")
    return jobs.ingest_collections(
        spark, _t(spark, base, "collections"), _loans(spark, base), f"{out}/collections", f"{out}/orphans"
    )


def run_collections_build_job(spark: SparkSession, base: str) -> DataFrame:
    from lendkpi.plans import jobs

    built = jobs.build_collections(spark, _loans(spark, base), _out(spark, "collections_build"))
    return built.select(*[built[c].cast("double").alias(c) if c.startswith(("amount", "collection")) else c for c in built.columns])


def run_pnl_build_job(spark: SparkSession, base: str) -> DataFrame:
    from lendkpi.plans import jobs

    pnl = jobs.build_pnl(spark, _t(spark, base, "profit_loss"), _out(spark, "pnl_build"))
    return pnl.select(*[pnl[c].cast("double").alias(c) if c not in ("year", "month") else c for c in pnl.columns])


def run_risk_series_fill_job(spark: SparkSession, base: str) -> DataFrame:
    from lendkpi.plans import jobs

    risk = jobs.fill_risk_series(spark, _t(spark, base, "rate_anchors"), _out(spark, "risk_fill"))
    return risk.select(*[risk[c].cast("double").alias(c) if c not in ("year", "month") else c for c in risk.columns])


def run_collections_exact_dedupe(spark: SparkSession, base: str) -> DataFrame:
    from lendkpi.plans import jobs

    return jobs.dedupe_collections(spark, _t(spark, base, "collections"), _out(spark, "collections_dedupe"))


def run_csv_sink(spark: SparkSession, base: str) -> DataFrame:
    from lendkpi.plans import jobs

    return jobs.export_current_loans_csv(spark, _loans(spark, base), _out(spark, "loans_csv"))


# --- the report ----------------------------------------------------------

# A fixed generation stamp keeps registered report runs reproducible.
REPORT_GENERATED = "2025-01-01T00:00:00"


def run_report_json(spark: SparkSession, base: str) -> DataFrame:
    from lendkpi.plans import report

    tables = load_tables(spark, base, register=False)
    path = f"{_out(spark, 'report')}/kpis.json"
    return report.report_json(spark, tables, path, generated=REPORT_GENERATED, data_range="2022-01 to 2024-12")


def run_kpi_report_job(spark: SparkSession, base: str) -> DataFrame:
    from lendkpi.plans import report

    path = f"{_out(spark, 'report_job')}/kpis.json"
    return report.kpi_report_job(spark, base, path, generated=REPORT_GENERATED, data_range="2022-01 to 2024-12")


def run_npa_propensity_model(spark: SparkSession, base: str) -> DataFrame:
    from lendkpi.operators import model

    return model.npa_propensity(_loans(spark, base))


# --- further breakdowns --------------------------------------------------


def run_aum_by_segment_month(spark: SparkSession, base: str) -> DataFrame:
    return portfolio.aum_by_segment_month(_loans(spark, base))


def run_yearly_pnl_summary(spark: SparkSession, base: str) -> DataFrame:
    return profitability.yearly_pnl_summary(_t(spark, base, "profit_loss"))


def run_collection_shortfall_top_loans(spark: SparkSession, base: str) -> DataFrame:
    return repayments.collection_shortfall_top_loans(_t(spark, base, "collections"))


def run_summary_bundle(spark: SparkSession, base: str) -> DataFrame:
    from lendkpi.plans import report

    tables = load_tables(spark, base, register=False)
    return report.summary_bundle(kpis.kpi_results(tables, materialize=True, ordered=False))


# --- loans through time --------------------------------------------------


def run_vintage_curves(spark: SparkSession, base: str) -> DataFrame:
    return positions.vintage_curves(_loans(spark, base), _t(spark, base, "loan_positions"))


def run_par_forecast(spark: SparkSession, base: str) -> DataFrame:
    return positions.par_forecast(_t(spark, base, "loan_positions"))


def run_npa_movement(spark: SparkSession, base: str) -> DataFrame:
    return positions.npa_movement(_t(spark, base, "loan_positions"))


def run_expected_loss_job(spark: SparkSession, base: str) -> DataFrame:
    from lendkpi.plans import risk_report

    tables = [_t(spark, base, name) for name in ("loan_positions", "loan_portfolio", "risk_metrics")]
    return risk_report.provision_latest_book(spark, *tables, _out(spark, "provisions"))


def run_repayment_cashflows(spark: SparkSession, base: str) -> DataFrame:
    return cashflows.repayment_cashflows(_loans(spark, base))


def run_gnpa_change_drivers(spark: SparkSession, base: str) -> DataFrame:
    return portfolio.gnpa_change_drivers(_loans(spark, base))


def run_month_close_history(spark: SparkSession, base: str) -> DataFrame:
    from lendkpi.plans import closes

    path = _out(spark, "month_closes")
    closes.record_closes(_loans(spark, base), path)
    return closes.read_closes(spark, path)


def run_loan_standardise_job(spark: SparkSession, base: str) -> DataFrame:
    from lendkpi.plans import jobs

    out = _out(spark, "loans_standardised")
    return jobs.standardise_loans(spark, _loans(spark, base), f"{out}/loans", f"{out}/unmatched")


def run_loan_history_job(spark: SparkSession, base: str) -> DataFrame:
    from lendkpi.plans import history

    path = _out(spark, "loan_history")
    history.add_deliveries(path, _loans(spark, base))
    return history.read_history(spark, path)


# --- reports from other sources, and the risk report ---------------------


def run_csv_report_job(spark: SparkSession, base: str) -> DataFrame:
    from lendkpi.plans import report_runs

    out = _out(spark, "csv_report")
    tables = load_tables(spark, base, register=False)
    return report_runs.csv_report_job(
        spark, tables, f"{out}/tables", f"{out}/kpis.json", generated=REPORT_GENERATED, data_range="2022-01 to 2024-12"
    )


def run_feed_to_report_job(spark: SparkSession, base: str) -> DataFrame:
    from lendkpi.plans import report_runs

    out = _out(spark, "feed_report")
    sources = [_t(spark, base, name) for name in ("portfolio_csv_lines", "collections", "profit_loss", "risk_metrics")]
    return report_runs.feed_to_report_job(
        spark, *sources, f"{out}/tables", f"{out}/kpis.json", generated=REPORT_GENERATED, data_range="2022-01 to 2024-12"
    )


def run_risk_report_job(spark: SparkSession, base: str) -> DataFrame:
    from lendkpi.plans import risk_report

    return risk_report.risk_report_job(spark, base, f"{_out(spark, 'risk_report')}/risk.json")
