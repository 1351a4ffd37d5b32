r"""DuckDB SQL stating what the writing jobs and streaming jobs return."""

from __future__ import annotations

from quintet.plans.fx_sql import BUILD_FX_RATES_SQL, CLEAN_FX_RATES_SQL, FX_RATES_UPSERT_SQL
from quintet.plans.geo_sql import (
    BUILD_INDICATOR_PANEL_SQL,
    CLEAN_COUNTRY_CURRENCY_SQL,
    CLEAN_INDICATORS_SQL,
    COUNTRY_YEAR_CONTEXT_TEMPLATE,
    SALES_COUNTRY_CURRENCY_CHECK_TEMPLATE,
)
from quintet.plans.quality_sql import NEGATIVE_VALUE_REPORT_SQL, SALES_VALIDATION_QUARANTINE_SQL
from quintet.plans.sales_sql import CLEAN_SALES_SQL, MONTHLY_REVENUE_BY_COUNTRY_SQL, over_sales

EXPORT_SALES_PARTITIONS_SQL = over_sales("SELECT ano, count(*) AS rows FROM s GROUP BY 1")

INCREMENTAL_SALES_LOAD_SQL = "SELECT batch_id, max(loaded_at) AS loaded_at, count(*) AS rows FROM billing_raw GROUP BY 1"

REFRESH_ALL_TABLES_SQL = f"""SELECT 'sales' AS table_name, count(*) AS rows FROM billing_raw
UNION ALL SELECT 'fx_rates', count(*) FROM ({BUILD_FX_RATES_SQL})
UNION ALL SELECT 'indicators', count(*) FROM ({BUILD_INDICATOR_PANEL_SQL})
UNION ALL SELECT 'country_currency', count(*) FROM country_catalog"""

_PROFILED = {
    "sales": (CLEAN_SALES_SQL, [
        ("tipos_de_clientes", False), ("pais", False), ("produto", False), ("valor_total", True), ("desconto", True),
        ("valor_total_c_desconto", True), ("custo_total", True), ("lucro", True), ("data", False), ("mes", False),
        ("ano", False), ("cliente", False), ("observacoes", False), ("batch_id", False), ("loaded_at", False)]),
    "fx_rates": (CLEAN_FX_RATES_SQL, [
        ("request_id", False), ("data", False), ("base", False), ("moeda", False), ("taxa", True)]),
    "indicators": (CLEAN_INDICATORS_SQL, [
        ("country", False), ("pib_per_capita_usd", True), ("inflação_média_%", True), ("crescimento_do_pib_%", True),
        ("taxa_de_desemprego_%", True), ("banda_larga_fixa_por_100_hab", True), ("ano", False), ("pais_ptbr", False)]),
    "country_currency": (CLEAN_COUNTRY_CURRENCY_SQL, [
        ("país_en", False), ("código_iso", False), ("moeda", False), ("código_moeda", False), ("pais_ptbr", False)]),
}


def _profile(table: str, sql: str, columns) -> str:
    parts = []
    for name, is_double in columns:
        missing = f'"{name}" IS NULL' + (f' OR isnan("{name}")' if is_double else "")
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) FILTER (WHERE {missing}) AS missing, "
            f"count(*) AS rows FROM ({sql})"
        )
    return "\nUNION ALL\n".join(parts)


CLEANED_TABLES_NULL_PROFILE_SQL = "\nUNION ALL\n".join(_profile(t, sql, cols) for t, (sql, cols) in _PROFILED.items())

STREAM_CLEAN_SALES_SQL = CLEAN_SALES_SQL
STREAM_MONTHLY_REVENUE_BY_COUNTRY_SQL = MONTHLY_REVENUE_BY_COUNTRY_SQL
STREAM_NEGATIVE_ALERTS_SQL = NEGATIVE_VALUE_REPORT_SQL
STREAM_FX_LATEST_RATES_SQL = FX_RATES_UPSERT_SQL
SALES_VALIDATION_QUARANTINE_SQL = SALES_VALIDATION_QUARANTINE_SQL

COUNTRY_YEAR_CONTEXT_SQL = over_sales(COUNTRY_YEAR_CONTEXT_TEMPLATE.format(clean_indicators=CLEAN_INDICATORS_SQL))

SALES_COUNTRY_CURRENCY_CHECK_SQL = over_sales(
    SALES_COUNTRY_CURRENCY_CHECK_TEMPLATE.format(clean_country_currency=CLEAN_COUNTRY_CURRENCY_SQL)
)
