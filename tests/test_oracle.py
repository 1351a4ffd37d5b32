"""Every query with one exact answer against its DuckDB statement, over the
sf0.01 tables and over the small odd copy (nulls, repeats, repeated keys)."""

from __future__ import annotations

import os

import pytest
from helpers import assert_same_rows, duck_for

from quintet import queries as q
from quintet.plans import dashboard_sql, decisions_sql, fx_sql, geo_sql, invoices_sql, loads_sql, quality_sql, sales_sql

PAIRS = {
    "refund_reconciliation": (q.refund_reconciliation, invoices_sql.REFUND_RECONCILIATION_SQL),
    "products_bought_together": (q.products_bought_together, invoices_sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "withdrawal_plans": (q.withdrawal_plans, decisions_sql.WITHDRAWAL_PLANS_SQL),
    "profit_change_drivers": (q.profit_change_drivers, decisions_sql.PROFIT_CHANGE_DRIVERS_SQL),
    "final_revenue_estimate": (q.final_revenue_estimate, dashboard_sql.FINAL_REVENUE_ESTIMATE_SQL),
    "unify_sales_labels": (q.unify_sales_labels, dashboard_sql.UNIFY_SALES_LABELS_SQL),
    "recover_sales_values": (q.recover_sales_values, dashboard_sql.RECOVER_SALES_VALUES_SQL),
    "dashboard_sales_fact": (q.dashboard_sales_fact, dashboard_sql.DASHBOARD_SALES_FACT_SQL),
    "real_revenue_growth_by_country": (q.real_revenue_growth_by_country, dashboard_sql.REAL_REVENUE_GROWTH_SQL),
    "withdrawal_customer_impact": (q.withdrawal_customer_impact, dashboard_sql.WITHDRAWAL_CUSTOMER_IMPACT_SQL),
    "monthly_revenue_as_known": (q.monthly_revenue_as_known, dashboard_sql.MONTHLY_REVENUE_AS_KNOWN_SQL),
    "customer_cohort_retention": (q.customer_cohort_retention, dashboard_sql.CUSTOMER_COHORT_RETENTION_SQL),
    "revenue_basis_comparison": (q.revenue_basis_comparison, dashboard_sql.REVENUE_BASIS_COMPARISON_SQL),
    "clean_sales": (q.clean_sales, sales_sql.CLEAN_SALES_SQL),
    "clean_fx_rates": (q.clean_fx_rates, fx_sql.CLEAN_FX_RATES_SQL),
    "clean_indicators": (q.clean_indicators, geo_sql.CLEAN_INDICATORS_SQL),
    "clean_country_currency": (q.clean_country_currency, geo_sql.CLEAN_COUNTRY_CURRENCY_SQL),
    "build_fx_rates": (q.build_fx_rates, fx_sql.BUILD_FX_RATES_SQL),
    "build_indicator_panel": (q.build_indicator_panel, geo_sql.BUILD_INDICATOR_PANEL_SQL),
    "build_country_currency": (q.build_country_currency, geo_sql.BUILD_COUNTRY_CURRENCY_SQL),
    "sales_dedup": (q.sales_dedup, quality_sql.SALES_DEDUP_SQL),
    "sales_for_period": (q.sales_for_period, quality_sql.SALES_FOR_PERIOD_SQL),
    "profit_or_loss": (q.profit_or_loss, sales_sql.PROFIT_OR_LOSS_SQL),
    "top_country_by_margin": (q.top_country_by_margin, sales_sql.TOP_COUNTRY_BY_MARGIN_SQL),
    "avg_monthly_revenue": (q.avg_monthly_revenue, sales_sql.AVG_MONTHLY_REVENUE_SQL),
    "top_country_by_revenue": (q.top_country_by_revenue, sales_sql.TOP_COUNTRY_BY_REVENUE_SQL),
    "peak_revenue_month": (q.peak_revenue_month, sales_sql.PEAK_REVENUE_MONTH_SQL),
    "top_segment_by_revenue": (q.top_segment_by_revenue, sales_sql.TOP_SEGMENT_BY_REVENUE_SQL),
    "total_discounts": (q.total_discounts, sales_sql.TOTAL_DISCOUNTS_SQL),
    "top_segment_by_margin": (q.top_segment_by_margin, sales_sql.TOP_SEGMENT_BY_MARGIN_SQL),
    "loss_making_products": (q.loss_making_products, sales_sql.LOSS_MAKING_PRODUCTS_SQL),
    "product_revenue_margin": (q.product_revenue_margin, sales_sql.PRODUCT_REVENUE_MARGIN_SQL),
    "country_exit_scorecard": (q.country_exit_scorecard, sales_sql.COUNTRY_EXIT_SCORECARD_SQL),
    "product_retire_scorecard": (q.product_retire_scorecard, sales_sql.PRODUCT_RETIRE_SCORECARD_SQL),
    "segment_focus_scorecard": (q.segment_focus_scorecard, sales_sql.SEGMENT_FOCUS_SCORECARD_SQL),
    "monthly_kpis": (q.monthly_kpis, sales_sql.MONTHLY_KPIS_SQL),
    "monthly_revenue_by_country": (q.monthly_revenue_by_country, sales_sql.MONTHLY_REVENUE_BY_COUNTRY_SQL),
    "country_product_margin": (q.country_product_margin, sales_sql.COUNTRY_PRODUCT_MARGIN_SQL),
    "segment_country_matrix": (q.segment_country_matrix, sales_sql.SEGMENT_COUNTRY_MATRIX_SQL),
    "sales_summary_rollup": (q.sales_summary_rollup, sales_sql.SALES_SUMMARY_ROLLUP_SQL),
    "revenue_mom_growth_by_country": (q.revenue_mom_growth_by_country, sales_sql.REVENUE_MOM_GROWTH_BY_COUNTRY_SQL),
    "cumulative_revenue_by_month": (q.cumulative_revenue_by_month, sales_sql.CUMULATIVE_REVENUE_BY_MONTH_SQL),
    "top_three_products_per_country": (q.top_three_products_per_country, sales_sql.TOP_THREE_PRODUCTS_PER_COUNTRY_SQL),
    "same_month_yoy_by_country": (q.same_month_yoy_by_country, sales_sql.SAME_MONTH_YOY_BY_COUNTRY_SQL),
    "discount_rate_by_product_segment": (
        q.discount_rate_by_product_segment, sales_sql.DISCOUNT_RATE_BY_PRODUCT_SEGMENT_SQL),
    "sales_in_usd": (q.sales_in_usd, fx_sql.SALES_IN_USD_SQL),
    "sales_in_usd_by_segment": (q.sales_in_usd_by_segment, fx_sql.SALES_IN_USD_BY_SEGMENT_SQL),
    "revenue_share_by_country_month": (q.revenue_share_by_country_month, sales_sql.REVENUE_SHARE_BY_COUNTRY_MONTH_SQL),
    "refund_summary": (q.refund_summary, sales_sql.REFUND_SUMMARY_SQL),
    "product_monthly_profit": (q.product_monthly_profit, sales_sql.PRODUCT_MONTHLY_PROFIT_SQL),
    "customer_revenue_ranking": (q.customer_revenue_ranking, sales_sql.CUSTOMER_REVENUE_RANKING_SQL),
    "customer_concentration": (q.customer_concentration, sales_sql.CUSTOMER_CONCENTRATION_SQL),
    "customer_pareto_set": (q.customer_pareto_set, sales_sql.CUSTOMER_PARETO_SET_SQL),
    "revenue_trend_by_country": (q.revenue_trend_by_country, sales_sql.REVENUE_TREND_BY_COUNTRY_SQL),
    "sales_null_profile": (q.sales_null_profile, quality_sql.SALES_NULL_PROFILE_SQL),
    "cast_loss_report": (q.cast_loss_report, quality_sql.CAST_LOSS_REPORT_SQL),
    "negative_value_report": (q.negative_value_report, quality_sql.NEGATIVE_VALUE_REPORT_SQL),
    "sales_validation_quarantine": (q.sales_validation_quarantine, quality_sql.SALES_VALIDATION_QUARANTINE_SQL),
    "amount_identity_check": (q.amount_identity_check, quality_sql.AMOUNT_IDENTITY_CHECK_SQL),
    "date_label_mismatch": (q.date_label_mismatch, quality_sql.DATE_LABEL_MISMATCH_SQL),
    "out_of_period_sales": (q.out_of_period_sales, quality_sql.OUT_OF_PERIOD_SALES_SQL),
    "duplicate_sales_rows": (q.duplicate_sales_rows, quality_sql.DUPLICATE_SALES_ROWS_SQL),
    "label_variant_report": (q.label_variant_report, quality_sql.LABEL_VARIANT_REPORT_SQL),
    "late_arrival_report": (q.late_arrival_report, quality_sql.LATE_ARRIVAL_REPORT_SQL),
    "batch_load_audit": (q.batch_load_audit, quality_sql.BATCH_LOAD_AUDIT_SQL),
    "cleaned_tables_null_profile": (q.cleaned_tables_null_profile, loads_sql.CLEANED_TABLES_NULL_PROFILE_SQL),
    "fx_response_triage": (q.fx_response_triage, fx_sql.FX_RESPONSE_TRIAGE_SQL),
    "fx_month_coverage": (q.fx_month_coverage, fx_sql.FX_MONTH_COVERAGE_SQL),
    "fx_rates_upsert": (q.fx_rates_upsert, fx_sql.FX_RATES_UPSERT_SQL),
    "fx_monthly_rates_wide": (q.fx_monthly_rates_wide, fx_sql.FX_MONTHLY_RATES_WIDE_SQL),
    "fx_month_over_month_change": (q.fx_month_over_month_change, fx_sql.FX_MONTH_OVER_MONTH_CHANGE_SQL),
    "fx_cross_rates": (q.fx_cross_rates, fx_sql.FX_CROSS_RATES_SQL),
    "fx_rate_revisions": (q.fx_rate_revisions, fx_sql.FX_RATE_REVISIONS_SQL),
    "fx_rate_gap_fill": (q.fx_rate_gap_fill, fx_sql.FX_RATE_GAP_FILL_SQL),
    "countries_without_currency": (q.countries_without_currency, geo_sql.COUNTRIES_WITHOUT_CURRENCY_SQL),
    "currency_shared_by_countries": (q.currency_shared_by_countries, geo_sql.CURRENCY_SHARED_BY_COUNTRIES_SQL),
    "indicator_coverage": (q.indicator_coverage, geo_sql.INDICATOR_COVERAGE_SQL),
    "indicator_yoy_change": (q.indicator_yoy_change, geo_sql.INDICATOR_YOY_CHANGE_SQL),
    "indicator_conflicts": (q.indicator_conflicts, geo_sql.INDICATOR_CONFLICTS_SQL),
    "unresolved_indicator_countries": (q.unresolved_indicator_countries, geo_sql.UNRESOLVED_INDICATOR_COUNTRIES_SQL),
    "country_year_context": (q.country_year_context, loads_sql.COUNTRY_YEAR_CONTEXT_SQL),
    "sales_country_currency_check": (q.sales_country_currency_check, loads_sql.SALES_COUNTRY_CURRENCY_CHECK_SQL),
    "incremental_sales_load": (q.incremental_sales_load, loads_sql.INCREMENTAL_SALES_LOAD_SQL),
    "refresh_all_tables": (q.refresh_all_tables, loads_sql.REFRESH_ALL_TABLES_SQL),
    "export_sales_partitions": (q.export_sales_partitions, loads_sql.EXPORT_SALES_PARTITIONS_SQL),
    "stream_clean_sales": (q.stream_clean_sales, loads_sql.STREAM_CLEAN_SALES_SQL),
    "stream_monthly_revenue_by_country": (
        q.stream_monthly_revenue_by_country, loads_sql.STREAM_MONTHLY_REVENUE_BY_COUNTRY_SQL),
    "stream_fx_latest_rates": (q.stream_fx_latest_rates, loads_sql.STREAM_FX_LATEST_RATES_SQL),
    "stream_negative_alerts": (q.stream_negative_alerts, loads_sql.STREAM_NEGATIVE_ALERTS_SQL),
    "month_spine": (q.month_spine, quality_sql.MONTH_SPINE_SQL),
    "catalog_scan": (q.catalog_scan, geo_sql.CATALOG_SCAN_SQL),
    "fx_response_scan": (q.fx_response_scan, fx_sql.FX_RESPONSE_SCAN_SQL),
    "fx_explode_quotes": (q.fx_explode_quotes, fx_sql.FX_EXPLODE_QUOTES_SQL),
    "fx_quote_currency": (q.fx_quote_currency, fx_sql.FX_QUOTE_CURRENCY_SQL),
    "indicator_outer_merge": (q.indicator_outer_merge, geo_sql.BUILD_INDICATOR_PANEL_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_sql(spark, sf001, duck, name):
    job, sql = PAIRS[name]
    assert_same_rows(job(spark, sf001), duck.sql(sql).df())


ODD_CHECKS = ("refund_reconciliation", "products_bought_together", "withdrawal_plans", "profit_change_drivers", "final_revenue_estimate",
              "unify_sales_labels", "recover_sales_values", "dashboard_sales_fact", "real_revenue_growth_by_country",
              "withdrawal_customer_impact", "monthly_revenue_as_known", "customer_cohort_retention", "revenue_basis_comparison",
              "clean_sales", "monthly_kpis", "customer_concentration", "customer_pareto_set", "fx_rates_upsert",
              "build_country_currency", "clean_indicators", "duplicate_sales_rows", "segment_focus_scorecard",
              "fx_cross_rates", "indicator_coverage", "sales_summary_rollup", "cast_loss_report",
              "sales_validation_quarantine", "fx_response_triage", "fx_rate_gap_fill", "indicator_conflicts",
              "label_variant_report", "late_arrival_report", "countries_without_currency", "product_retire_scorecard",
              "top_three_products_per_country", "customer_revenue_ranking", "unresolved_indicator_countries",
              "cleaned_tables_null_profile", "country_year_context", "sales_in_usd", "incremental_sales_load",
              "stream_monthly_revenue_by_country", "export_sales_partitions", "refresh_all_tables",
              "sales_country_currency_check", "sales_in_usd_by_segment", "month_spine", "catalog_scan",
              "fx_response_scan", "fx_explode_quotes", "fx_quote_currency")


@pytest.mark.parametrize("name", ODD_CHECKS)
def test_query_matches_sql_on_odd_rows(spark, name):
    folder = f"{os.environ['TEST_DATA_DIR']}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the test data")
    job, sql = PAIRS[name]
    assert_same_rows(job(spark, folder), duck_for(folder).sql(sql).df())
