r"""DuckDB SQL stating what the exchange-rate jobs return."""

from __future__ import annotations

from quintet.plans.sales_sql import MONTHLY_REVENUE_BY_COUNTRY_BODY, SALES_IN_USD_TEMPLATE, over_sales

TRIAGE_SQL = """SELECT *,
  CASE WHEN status IS NULL THEN 'missing'
       WHEN status <> 200 THEN 'http_error'
       WHEN body IS NULL THEN 'malformed'
       WHEN NOT (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END) THEN 'malformed'
       WHEN coalesce(json_type(body, '$.quotes'), 'NULL') <> 'OBJECT' THEN 'no_quotes'
       ELSE 'ok' END AS outcome
FROM fx_responses"""

QUOTES_SQL = rf"""WITH t AS ({TRIAGE_SQL}),
q AS (SELECT request_id, request_date, fetched_at, body, coalesce(json_extract_string(body, '$.source'), 'USD') AS base,
             unnest(json_keys(body, '$.quotes')) AS pair
      FROM t WHERE outcome = 'ok'),
v AS (SELECT *, json_extract_string(body, '$.quotes."' || pair || '"') AS value FROM q)
SELECT request_id, request_date AS "Data", base AS "Base", pair,
       CASE WHEN starts_with(pair, base) THEN substr(pair, length(base) + 1) ELSE pair END AS "Moeda",
       CASE WHEN regexp_full_match(value, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*')
            THEN TRY_CAST(value AS DOUBLE) END AS "Taxa",
       fetched_at
FROM v"""

FX_RESPONSE_SCAN_SQL = """SELECT request_date, request_id, status, body, fetched_at
FROM (SELECT strftime(d, '%Y-%m-%d') AS request_date
      FROM range(DATE '2022-01-01', DATE '2024-01-01', INTERVAL 1 MONTH) r(d))
LEFT JOIN fx_responses USING (request_date)"""

FX_EXPLODE_QUOTES_SQL = f"""SELECT request_id, "Data", pair, "Taxa" FROM ({QUOTES_SQL})"""

FX_QUOTE_CURRENCY_SQL = f"""SELECT DISTINCT "Base" AS base, pair, "Moeda" AS currency FROM ({QUOTES_SQL})"""

FX_RESPONSE_TRIAGE_SQL = f"""WITH t AS ({TRIAGE_SQL})
SELECT request_id, request_date, outcome,
       CAST(CASE WHEN outcome = 'ok' THEN len(json_keys(body, '$.quotes')) ELSE 0 END AS INTEGER) AS quotes
FROM t"""

BUILD_FX_RATES_SQL = f"""SELECT request_id, "Data", "Base", "Moeda", "Taxa" FROM ({QUOTES_SQL})"""

CLEAN_FX_RATES_SQL = f"""SELECT request_id, CAST(strptime("Data", '%Y-%m-%d') AS TIMESTAMP) AS data,
       lower(trim("Base", ' ')) AS base, lower(trim("Moeda", ' ')) AS moeda, "Taxa" AS taxa
FROM ({QUOTES_SQL})"""

FX_MONTH_COVERAGE_SQL = f"""WITH t AS (
  SELECT *, CAST(CASE WHEN outcome = 'ok' THEN len(json_keys(body, '$.quotes')) ELSE 0 END AS INTEGER) AS quotes
  FROM ({TRIAGE_SQL})),
spine AS (SELECT strftime(d, '%Y-%m-%d') AS month
          FROM range(DATE '2022-01-01', DATE '2024-01-01', INTERVAL 1 MONTH) r(d))
SELECT month, count(t.request_id) AS responses,
       count(t.request_id) FILTER (WHERE outcome = 'ok' AND quotes > 0) AS accepted,
       max(fetched_at) FILTER (WHERE outcome = 'ok' AND quotes > 0) AS latest_accepted_at,
       count(t.request_id) FILTER (WHERE outcome = 'ok' AND quotes > 0) > 0 AS covered
FROM spine LEFT JOIN t ON t.request_date = spine.month
GROUP BY month"""

FX_RATES_UPSERT_SQL = f"""SELECT data, base, moeda, best.taxa AS taxa, best.fetched_at AS fetched_at,
       best.request_id AS request_id
FROM (SELECT "Data" AS data, "Base" AS base, "Moeda" AS moeda,
             max({{'has': "Taxa" IS NOT NULL, 'fetched_at': fetched_at, 'request_id': request_id, 'taxa': "Taxa"}}) AS best
      FROM ({QUOTES_SQL}) GROUP BY 1, 2, 3)"""

USD_RATES = f"SELECT * FROM ({FX_RATES_UPSERT_SQL}) WHERE base = 'USD'"

FX_MONTHLY_RATES_WIDE_SQL = f"""SELECT data AS month,
  max(taxa) FILTER (WHERE moeda = 'BRL') AS brl, max(taxa) FILTER (WHERE moeda = 'ARS') AS ars,
  max(taxa) FILTER (WHERE moeda = 'UYU') AS uyu, max(taxa) FILTER (WHERE moeda = 'CLP') AS clp,
  max(taxa) FILTER (WHERE moeda = 'EUR') AS eur
FROM ({USD_RATES}) GROUP BY 1"""

FX_MONTH_OVER_MONTH_CHANGE_SQL = f"""WITH u AS (SELECT * FROM ({USD_RATES}) WHERE taxa IS NOT NULL)
SELECT cur.moeda, cur.data AS month, cur.taxa AS rate, prev.taxa AS previous_rate, cur.taxa / prev.taxa - 1 AS change
FROM u cur JOIN u prev ON cur.moeda = prev.moeda
 AND strftime(CAST(prev.data AS DATE) + INTERVAL 1 MONTH, '%Y-%m-%d') = cur.data"""

FX_CROSS_RATES_SQL = f"""WITH u AS ({USD_RATES}),
months AS (SELECT DISTINCT data AS month FROM u),
r AS (SELECT month, c.cur, CASE WHEN c.cur = 'USD' THEN 1.0 ELSE u.taxa END AS rate
      FROM months CROSS JOIN (VALUES ('BRL'), ('ARS'), ('UYU'), ('CLP'), ('USD')) c(cur)
      LEFT JOIN u ON u.data = months.month AND u.moeda = c.cur)
SELECT a.month, a.cur AS from_currency, b.cur AS to_currency, b.rate / a.rate AS rate
FROM r a JOIN r b ON a.month = b.month AND a.cur <> b.cur
WHERE a.rate IS NOT NULL AND b.rate IS NOT NULL"""

FX_RATE_REVISIONS_SQL = f"""SELECT * FROM (
  SELECT "Data" AS data, "Base" AS base, "Moeda" AS moeda, count(*) AS responses, count(DISTINCT "Taxa") AS distinct_rates,
         min("Taxa") AS min_rate, max("Taxa") AS max_rate
  FROM ({QUOTES_SQL}) WHERE "Taxa" IS NOT NULL GROUP BY 1, 2, 3)
WHERE responses >= 2 AND distinct_rates >= 2"""

FX_RATE_GAP_FILL_SQL = f"""WITH u AS (SELECT * FROM ({USD_RATES}) WHERE taxa IS NOT NULL),
g AS (SELECT strftime(d, '%Y-%m-%d') AS month, c.moeda
      FROM range(DATE '2022-01-01', DATE '2024-01-01', INTERVAL 1 MONTH) r(d)
      CROSS JOIN (VALUES ('BRL'), ('ARS'), ('UYU'), ('CLP')) c(moeda)),
j AS (SELECT g.month, g.moeda, u.taxa AS own FROM g LEFT JOIN u ON u.data = g.month AND u.moeda = g.moeda),
w AS (SELECT *, last_value(own IGNORE NULLS) OVER (PARTITION BY moeda ORDER BY month
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS carried FROM j)
SELECT month, moeda, coalesce(own, carried) AS rate, own IS NULL AND carried IS NOT NULL AS filled FROM w"""


SALES_IN_USD_SQL = over_sales(
    SALES_IN_USD_TEMPLATE.format(monthly=MONTHLY_REVENUE_BY_COUNTRY_BODY, usd_rates_sql=USD_RATES)
)

SALES_IN_USD_BY_SEGMENT_SQL = over_sales(f"""
, per AS (SELECT strftime(data, '%Y-%m') AS month, pais AS country, tipos_de_clientes AS segment,
                 sum(valor_total_c_desconto) AS revenue_local
          FROM s WHERE data IS NOT NULL GROUP BY 1, 2, 3),
c AS (SELECT * FROM (VALUES ('brasil', 'BRL'), ('argentina', 'ARS'), ('uruguai', 'UYU'), ('chile', 'CLP'), ('eua', 'USD'))
      v(country, currency)),
u AS ({USD_RATES}),
conv AS (SELECT per.month, per.segment, per.revenue_local,
                CASE WHEN (CASE WHEN c.currency = 'USD' THEN 1.0 ELSE u.taxa END) <> 0
                     THEN per.revenue_local / (CASE WHEN c.currency = 'USD' THEN 1.0 ELSE u.taxa END) END AS usd
         FROM per LEFT JOIN c ON per.country = c.country
         LEFT JOIN u ON u.data = per.month || '-01' AND u.moeda = c.currency)
SELECT month, segment, sum(usd) AS revenue_usd,
       CASE WHEN sum(revenue_local) <> 0
            THEN sum(revenue_local) FILTER (WHERE usd IS NOT NULL) / sum(revenue_local) END AS converted_share
FROM conv GROUP BY 1, 2""")
