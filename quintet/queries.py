"""Runnable jobs: one function per query, each taking a SparkSession and the
folder holding the landed tables, and returning a lazy DataFrame. The README's
query catalogue says what each one returns; the functions they call in
``quintet.plans`` document how.

Jobs that write tables put them in a :class:`quintet.sources.TableStore` rooted
at the session's shared checkpoint folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quintet.contracts import SALES_CONTRACT, SALES_COUNTRY_CURRENCY
from quintet.operators import calendar, columns
from quintet.plans import (
    approx, customers, dashboard, decisions, fx, geo, indicators, invoices, labels, loads, metrics, models, quality, recovery, row_ids,
)
from quintet.plans.sales import clean_sales_job, cleaned_sales, dedup_sales
from quintet.plans.sales import sales_for_period as _sales_for_period
from quintet.sources.store import TableStore
from quintet.sources.tables import read_raw
from quintet.streaming import fx_stream, sales_stream


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned_sales(spark, folder)


# --- business questions -------------------------------------------------------------


def profit_or_loss(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.profit_or_loss(_sales(spark, folder))


def top_country_by_margin(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.top_country_by_margin(_sales(spark, folder))


def avg_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.avg_monthly_revenue(_sales(spark, folder))


def top_country_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.top_country_by_revenue(_sales(spark, folder))


def peak_revenue_month(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.peak_revenue_month(_sales(spark, folder))


def top_segment_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.top_segment_by_revenue(_sales(spark, folder))


def total_discounts(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.total_discounts(_sales(spark, folder))


def top_segment_by_margin(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.top_segment_by_margin(_sales(spark, folder))


def loss_making_products(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.loss_making_products(_sales(spark, folder))


def product_revenue_margin(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.product_revenue_margin(_sales(spark, folder))


def country_exit_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.country_exit_scorecard(_sales(spark, folder))


def product_retire_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.product_retire_scorecard(_sales(spark, folder))


def segment_focus_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.segment_focus_scorecard(_sales(spark, folder))


# --- dashboard series and breakdowns -------------------------------------------


def monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.monthly_kpis(_sales(spark, folder))


def monthly_revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.monthly_revenue_by_country(_sales(spark, folder))


def country_product_margin(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.country_product_margin(_sales(spark, folder))


def segment_country_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.segment_country_matrix(_sales(spark, folder))


def sales_summary_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.sales_summary_rollup(_sales(spark, folder))


def revenue_mom_growth_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.revenue_mom_growth_by_country(_sales(spark, folder))


def cumulative_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.cumulative_revenue_by_month(_sales(spark, folder))


def top_three_products_per_country(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.top_three_products_per_country(_sales(spark, folder))


def same_month_yoy_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.same_month_yoy_by_country(_sales(spark, folder))


def discount_rate_by_product_segment(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.discount_rate_by_product_segment(_sales(spark, folder))


def revenue_share_by_country_month(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.revenue_share_by_country_month(_sales(spark, folder))


def refund_summary(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.refund_summary(_sales(spark, folder))


def product_monthly_profit(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.product_monthly_profit(_sales(spark, folder))


def customer_revenue_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.customer_revenue_ranking(_sales(spark, folder))


def customer_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.customer_concentration(_sales(spark, folder))


def customer_pareto_set(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.customer_pareto_set(_sales(spark, folder))


def revenue_trend_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.revenue_trend_by_country(_sales(spark, folder))


def monthly_revenue_as_known(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.monthly_revenue_as_known(_sales(spark, folder))


def revenue_basis_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.revenue_basis_comparison(_sales(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.cohort_retention(_sales(spark, folder))


def unify_sales_labels(spark: SparkSession, folder: str) -> DataFrame:
    return labels.unify_labels(_sales(spark, folder))


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labels as a stored table: its size is known before it is joined, so that Spark
    can send it to the sales instead of shuffling them."""
    return _store(spark).replace(unify_sales_labels(spark, folder), "sales_labels")


def withdrawal_customer_impact(spark: SparkSession, folder: str) -> DataFrame:
    return customers.withdrawal_impact(_sales(spark, folder), _labels(spark, folder))


def real_revenue_growth_by_country(spark: SparkSession, folder: str) -> DataFrame:
    inflation = dashboard.yearly_inflation(_clean_indicators(spark, folder).table)
    return dashboard.real_growth_by_country(spark, _sales(spark, folder), _labels(spark, folder), inflation)


def _sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's fact table, not yet written; its lookups are."""
    store = _store(spark)
    rates = store.replace(_current_rates(spark, folder), "dashboard_rates")
    inflation = store.replace(dashboard.yearly_inflation(_clean_indicators(spark, folder).table), "dashboard_inflation")
    return dashboard.sales_fact(_raw_sales(spark, folder), _labels(spark, folder), rates, inflation)


def dashboard_sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dashboard's fact table, replacing the earlier one; returns it as written."""
    return _store(spark).replace(_sales_fact(spark, folder), "dashboard_sales")


def withdrawal_plans(spark: SparkSession, folder: str) -> DataFrame:
    return decisions.withdrawal_plans(_sales_fact(spark, folder))


def profit_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return decisions.profit_change_drivers(_sales_fact(spark, folder))


# --- invoices -----------------------------------------------------------------------


def refund_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return invoices.reconcile_refunds(read_raw(spark, folder, "invoice_lines"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return invoices.products_bought_together(read_raw(spark, folder, "invoice_lines"))


# --- cleaning and data quality ------------------------------------------------------


def recover_sales_values(spark: SparkSession, folder: str) -> DataFrame:
    return recovery.recover_sales(_raw_sales(spark, folder))



def _raw_sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "billing_raw")


def sales_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.sales_null_profile(_raw_sales(spark, folder))


def cast_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.cast_loss_report(_raw_sales(spark, folder))


def negative_value_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.negative_value_report(_sales(spark, folder))


def violation_sample(spark: SparkSession, folder: str) -> DataFrame:
    return quality.violation_sample(_sales(spark, folder))


def amount_identity_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.amount_identity_check(_sales(spark, folder))


def date_label_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.date_label_mismatch(_sales(spark, folder))


def out_of_period_sales(spark: SparkSession, folder: str) -> DataFrame:
    return quality.out_of_period_sales(_sales(spark, folder))


def duplicate_sales_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_sales_rows(_raw_sales(spark, folder))


def label_variant_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.label_variant_report(_raw_sales(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrival_report(_sales(spark, folder))


def batch_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.batch_load_audit(_sales(spark, folder))


def sales_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    return row_ids.with_row_ids(_raw_sales(spark, folder))


def sales_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return dedup_sales(_raw_sales(spark, folder))


def sales_for_period(spark: SparkSession, folder: str) -> DataFrame:
    return _sales_for_period(_sales(spark, folder))


# --- exchange rates -------------------------------------------------------------------


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "fx_responses")


def _current_rates(spark: SparkSession, folder: str) -> DataFrame:
    return fx.fx_rates_upsert(_responses(spark, folder))


def fx_response_triage(spark: SparkSession, folder: str) -> DataFrame:
    """Triage every response, writing the rejects and accepted quotes tables."""
    return loads.triage_job(spark, folder, _store(spark))


def build_fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The quote table; rejected responses and uncovered months are written and
    logged on the way."""
    return loads.build_fx_rates_job(spark, folder, _store(spark))


def clean_fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the quote table and write it as the fx_rates table; returns the
    written table."""
    return loads.clean_fx_rates_job(spark, folder, _store(spark))[0]


def fx_month_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return fx.month_coverage(spark, _responses(spark, folder))


def fx_rates_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the landed responses into the folder's stored rate table; returns the table."""
    table = f"fx_rates_current/{_folder_key(folder)}"
    return loads.RateTable(_store(spark), table).upsert(_responses(spark, folder))


def fx_monthly_rates_wide(spark: SparkSession, folder: str) -> DataFrame:
    return fx.monthly_rates_wide(_current_rates(spark, folder))


def fx_month_over_month_change(spark: SparkSession, folder: str) -> DataFrame:
    return fx.month_over_month_change(_current_rates(spark, folder))


def fx_cross_rates(spark: SparkSession, folder: str) -> DataFrame:
    return fx.cross_rates(_current_rates(spark, folder))


def fx_rate_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return fx.rate_revisions(_responses(spark, folder))


def fx_rate_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    return fx.rate_gap_fill(spark, _current_rates(spark, folder))


def sales_in_usd(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.sales_in_usd(_sales(spark, folder), _current_rates(spark, folder))


def sales_in_usd_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.sales_in_usd_by_segment(_sales(spark, folder), _current_rates(spark, folder))


# --- countries, currencies and indicators --------------------------------------


def _catalog(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_raw(spark, folder, name)


def _dimension(spark: SparkSession, folder: str) -> DataFrame:
    return geo.build_country_currency(
        _catalog(spark, folder, "country_catalog"),
        _catalog(spark, folder, "currency_catalog"),
        _catalog(spark, folder, "currency_lists"),
    )


def build_country_currency(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder)


def clean_country_currency(spark: SparkSession, folder: str) -> DataFrame:
    return geo.clean_country_currency(_dimension(spark, folder), _catalog(spark, folder, "territory_names")).table


def sales_country_currency_check(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = geo.clean_country_currency(_dimension(spark, folder), _catalog(spark, folder, "territory_names")).table
    return geo.sales_country_currency_check(
        _sales(spark, folder), cleaned, SALES_COUNTRY_CURRENCY, indicators.SALES_COUNTRY_ALIASES
    )


def countries_without_currency(spark: SparkSession, folder: str) -> DataFrame:
    return geo.countries_without_currency(_dimension(spark, folder))


def currency_shared_by_countries(spark: SparkSession, folder: str) -> DataFrame:
    return geo.currency_shared_by_countries(_dimension(spark, folder))


def _obs(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "indicator_obs")


def build_indicator_panel(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.build_indicator_panel(_obs(spark, folder))


def _clean_indicators(spark: SparkSession, folder: str):
    return indicators.clean_indicators(
        indicators.build_indicator_panel(_obs(spark, folder)),
        _catalog(spark, folder, "country_catalog"),
        _catalog(spark, folder, "territory_names"),
    )


def clean_indicators(spark: SparkSession, folder: str) -> DataFrame:
    return _clean_indicators(spark, folder).table


def indicator_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.indicator_coverage(_obs(spark, folder))


def indicator_yoy_change(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.indicator_yoy_change(_clean_indicators(spark, folder).table)


def indicator_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.indicator_conflicts(_obs(spark, folder))


def country_year_context(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.country_year_context(_sales(spark, folder), _clean_indicators(spark, folder).table)


def unresolved_indicator_countries(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.unresolved_countries(
        _obs(spark, folder), _catalog(spark, folder, "country_catalog"), _catalog(spark, folder, "territory_names")
    )


# --- writing jobs -------------------------------------------------------------------


def _store(spark: SparkSession) -> TableStore:
    return TableStore(spark)


def _folder_key(folder: str) -> str:
    return hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]


def _state_dir(spark: SparkSession, job: str, folder: str) -> str:
    """Where a job keeps its progress over one input folder: the same for each call,
    so that the next one resumes there."""
    return _store(spark).path(f"{job}/{_folder_key(folder)}")


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the export and write the sales table partitioned by ano; returns the
    written table."""
    return clean_sales_job(spark, folder, _store(spark))[0]


def sales_validation_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return loads.sales_validation_quarantine(_sales(spark, folder), _store(spark))


def export_sales_partitions(spark: SparkSession, folder: str) -> DataFrame:
    return loads.export_sales_partitions(_sales(spark, folder), _store(spark))


def incremental_sales_load(spark: SparkSession, folder: str) -> DataFrame:
    return loads.incremental_sales_load(spark, _raw_sales(spark, folder), _state_dir(spark, "sales_table", folder))


def shared_sales_table(spark: SparkSession, folder: str) -> DataFrame:
    return loads.shared_sales_load(spark, folder, _state_dir(spark, "shared_sales_table", folder))


def refresh_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    return loads.refresh_all_tables(spark, folder, _store(spark))[0]


def cleaned_tables_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return loads.cleaned_tables_null_profile(spark, folder)


# --- approximate answers, samples and models --------------------------------------


def approx_distinct_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_customers_by_country(_sales(spark, folder))


def approx_net_amount_quantiles_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_net_amount_quantiles_by_product(_sales(spark, folder))


def approx_heavy_customers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_heavy_customers(_sales(spark, folder))


def stratified_sales_sample(spark: SparkSession, folder: str) -> DataFrame:
    return approx.stratified_sales_sample(_raw_sales(spark, folder))


def monthly_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return models.monthly_revenue_forecast(_sales(spark, folder))


def final_revenue_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return models.final_revenue_estimate(_sales(spark, folder))


def customer_value_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return models.customer_value_clusters(_sales(spark, folder))


# --- streaming ------------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, job: str, folder: str) -> tuple[str, str]:
    base = _state_dir(spark, job, folder)
    return f"{base}/output", f"{base}/checkpoint"


def stream_clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Append what the batch load hasn't brought to the same sales table; returns the table."""
    sink = _state_dir(spark, "sales_table", folder)
    checkpoint = f"{sink}/stream-progress"
    sales_stream.run_clean_sales(spark, folder, sink, checkpoint)
    return sales_stream.read_clean_sales_sink(spark, sink)


def stream_monthly_revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    results, checkpoint = _stream_dirs(spark, "stream_monthly_revenue_by_country", folder)
    sales_stream.run_monthly_revenue_by_country(spark, folder, results, checkpoint)
    return sales_stream.read_monthly_results(spark, results)


def stream_negative_alerts(spark: SparkSession, folder: str) -> DataFrame:
    sink, checkpoint = _stream_dirs(spark, "stream_negative_alerts", folder)
    sales_stream.run_negative_alerts(spark, folder, sink, checkpoint)
    return sales_stream.read_alerts_sink(spark, sink)


def stream_fx_latest_rates(spark: SparkSession, folder: str) -> DataFrame:
    rates, checkpoint = _stream_dirs(spark, "stream_fx_latest_rates", folder)
    rejects = f"{rates}-rejects"
    fx_stream.run_fx_latest_rates(spark, folder, rates, rejects, checkpoint)
    return fx_stream.read_rates(spark, rates)


# --- single pipeline steps, each run over the landed tables ----------------------


def month_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Month starts spanning the dated sales of the export."""
    return calendar.months_covering(_sales(spark, folder), "data")


def fx_response_scan(spark: SparkSession, folder: str) -> DataFrame:
    return fx.scan_responses(spark, _responses(spark, folder))


def indicator_scan(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.label_observations(_obs(spark, folder))


def catalog_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Countries (alpha-2, name) and currencies (code, name) as one table."""
    countries = _catalog(spark, folder, "country_catalog").select(
        F.lit("country").alias("kind"), F.col("alpha_2").alias("code"), "name", F.lit(None).cast("int").alias("ordinal")
    )
    currencies = _catalog(spark, folder, "currency_catalog").select(F.lit("currency").alias("kind"), "code", "name", "ordinal")
    return countries.unionByName(currencies)


def sales_scan(spark: SparkSession, folder: str) -> DataFrame:
    return _sales_for_period(_sales(spark, folder))


def table_export(spark: SparkSession, folder: str) -> DataFrame:
    return loads.export_sales_partitions(_sales(spark, folder), _store(spark))


def normalize_columns(spark: SparkSession, folder: str) -> DataFrame:
    return columns.normalize_columns(_raw_sales(spark, folder))


def cast_columns(spark: SparkSession, folder: str) -> DataFrame:
    return columns.cast_columns(columns.normalize_columns(_raw_sales(spark, folder)), SALES_CONTRACT)


def normalize_strings(spark: SparkSession, folder: str) -> DataFrame:
    return columns.tidy_strings(_raw_sales(spark, folder))


def negative_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.negative_value_report(_sales(spark, folder))


def filter_year(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.observations_in_years(_obs(spark, folder))


def drop_missing(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.drop_missing(indicators.observations_in_years(_obs(spark, folder)))


def indicator_outer_merge(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.panel_by_joins(_obs(spark, folder))


def stack_years(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.panel_by_joins(_obs(spark, folder))


def country_first_currency(spark: SparkSession, folder: str) -> DataFrame:
    return geo.first_currency_by_country(_catalog(spark, folder, "currency_catalog"))


def currency_fallback(spark: SparkSession, folder: str) -> DataFrame:
    return geo.listed_currency_by_country(_catalog(spark, folder, "country_catalog"), _catalog(spark, folder, "currency_lists"))


def currency_name_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return geo.currency_names(_catalog(spark, folder, "currency_catalog"))


def localize_by_iso(spark: SparkSession, folder: str) -> DataFrame:
    countries = _catalog(spark, folder, "country_catalog").select("alpha_2", "name")
    return geo.localize_by_iso(countries, "alpha_2", _catalog(spark, folder, "territory_names"))


def localize_by_name(spark: SparkSession, folder: str) -> DataFrame:
    names = _obs(spark, folder).select("country").distinct()
    return geo.localize_by_name(
        names, "country", _catalog(spark, folder, "country_catalog"), _catalog(spark, folder, "territory_names")
    )


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.sales_null_profile(_raw_sales(spark, folder))


def fx_parse_envelope(spark: SparkSession, folder: str) -> DataFrame:
    return fx.parse_envelope(_responses(spark, folder))


def fx_explode_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return fx.explode_quotes(_responses(spark, folder))


def fx_quote_currency(spark: SparkSession, folder: str) -> DataFrame:
    return fx.quote_currencies(_responses(spark, folder))


def parse_date_lenient(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.with_parsed_date(_obs(spark, folder).select("obs_date").distinct())
