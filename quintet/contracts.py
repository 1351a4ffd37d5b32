"""Table contracts and fixed domain values shared by the jobs.

A contract maps a column name to the Spark type it should have after cleaning.
Listed columns that exist are cast; missing ones are skipped; unlisted columns
pass through unchanged, in their original position.
"""

from __future__ import annotations

# Sales export, after header normalization.
SALES_CONTRACT: dict[str, str] = {
    "tipos_de_clientes": "string",
    "pais": "string",
    "produto": "string",
    "valor_total": "double",
    "desconto": "double",
    "valor_total_c_desconto": "double",
    "custo_total": "double",
    "lucro": "double",
    "data": "timestamp",
    "mes": "string",
    "ano": "int",
}

# Other spellings of sales headers, after header normalization.
SALES_HEADER_FORMS: dict[str, str] = {
    "país": "pais",
    "mês": "mes",
    "valor_total_c/_desconto": "valor_total_c_desconto",
}

# The five money columns of a sale line.
SALES_AMOUNTS = ("valor_total", "desconto", "valor_total_c_desconto", "custo_total", "lucro")

# Monthly exchange-rate quotes.
FX_CONTRACT: dict[str, str] = {
    "data": "timestamp",
    "base": "string",
    "moeda": "string",
    "taxa": "double",
}

# Country-by-year indicator panel.
INDICATOR_CONTRACT: dict[str, str] = {
    "country": "string",
    "pib_per_capita_usd": "double",
    "inflação_média_%": "double",
    "crescimento_do_pib_%": "double",
    "taxa_de_desemprego_%": "double",
    "banda_larga_fixa_por_100_hab": "double",
    "ano": "int",
}

# Country to currency dimension.
COUNTRY_CURRENCY_CONTRACT: dict[str, str] = {
    "país_en": "string",
    "código_iso": "string",
    "moeda": "string",
    "código_moeda": "string",
}

# Columns checked for negative values by the cleaning audit.
AUDIT_COLUMNS = ("valor_total", "lucro")

# Indicator series: code and the panel's column label, in panel order.
INDICATORS: dict[str, str] = {
    "NY.GDP.PCAP.CD": "PIB per capita (USD)",
    "FP.CPI.TOTL.ZG": "Inflação Média (%)",
    "NY.GDP.MKTP.KD.ZG": "Crescimento do PIB (%)",
    "SL.UEM.TOTL.ZS": "Taxa de Desemprego (%)",
    "IT.NET.BBND.P2": "Banda Larga Fixa por 100 hab",
}

# Years the indicator panel covers.
PANEL_YEARS = (2022, 2023)

# Lower-case Portuguese month names, January to December.
PORTUGUESE_MONTHS = (
    "janeiro", "fevereiro", "março", "abril", "maio", "junho",
    "julho", "agosto", "setembro", "outubro", "novembro", "dezembro",
)

# Analysis period of the sales case: [start, end).
PERIOD_START = "2022-09-01 00:00:00"
PERIOD_END = "2024-01-01 00:00:00"

# Months the exchange-rate collector asks for (first day of each month).
FX_FIRST_MONTH = "2022-01-01"
FX_LAST_MONTH = "2023-12-01"

# Local currency of each sales country, keyed by the cleaned country label.
SALES_COUNTRY_CURRENCY: dict[str, str] = {
    "brasil": "BRL",
    "argentina": "ARS",
    "uruguai": "UYU",
    "chile": "CLP",
    "eua": "USD",
}

# Currencies of the five sales countries, for cross rates.
SALES_CURRENCIES = ("BRL", "ARS", "UYU", "CLP", "USD")
