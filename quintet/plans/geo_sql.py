r"""DuckDB SQL stating what the country/currency and indicator jobs return."""

from __future__ import annotations

CATALOG_SCAN_SQL = """SELECT 'country' AS kind, alpha_2 AS code, name, NULL AS ordinal FROM country_catalog
UNION ALL SELECT 'currency', code, name, ordinal FROM currency_catalog"""

BUILD_COUNTRY_CURRENCY_SQL = """WITH first AS (
  SELECT alpha_2, arg_min(code, ordinal) AS first_code
  FROM (SELECT ordinal, code, unnest(countries) AS alpha_2 FROM currency_catalog) GROUP BY 1),
listed AS (
  SELECT alpha_2, currencies[1] AS listed_code FROM (
    SELECT c.alpha_2, l.currencies,
           row_number() OVER (PARTITION BY c.alpha_2 ORDER BY c.name <> l.name, l.name) AS rn
    FROM country_catalog c JOIN currency_lists l ON lower(c.name) = lower(l.name))
  WHERE rn = 1),
names AS (SELECT upper(code) AS name_code, arg_min(name, ordinal) AS currency_name FROM currency_catalog GROUP BY 1),
coded AS (
  SELECT c.name, c.alpha_2, coalesce(f.first_code, l.listed_code) AS code
  FROM country_catalog c LEFT JOIN first f ON f.alpha_2 = c.alpha_2 LEFT JOIN listed l ON l.alpha_2 = c.alpha_2)
SELECT coded.name AS "País (en)", coded.alpha_2 AS "Código ISO", names.currency_name AS "Moeda", coded.code AS "Código Moeda"
FROM coded LEFT JOIN names ON upper(coded.code) = names.name_code"""

PT_NAMES = "SELECT alpha_2 AS pt_code, min(name) AS pais_ptbr FROM territory_names WHERE locale = 'pt' GROUP BY 1"

CLEAN_COUNTRY_CURRENCY_SQL = f"""WITH d AS ({BUILD_COUNTRY_CURRENCY_SQL}), pt AS ({PT_NAMES})
SELECT lower(trim("País (en)", ' ')) AS "país_en", lower(trim("Código ISO", ' ')) AS "código_iso",
       lower(trim("Moeda", ' ')) AS moeda, lower(trim("Código Moeda", ' ')) AS "código_moeda",
       lower(trim(pais_ptbr, ' ')) AS pais_ptbr
FROM d LEFT JOIN pt ON upper("Código ISO") = pt.pt_code"""

COUNTRIES_WITHOUT_CURRENCY_SQL = f"""SELECT "Código ISO" AS alpha_2, "País (en)" AS name, "Código Moeda" AS code,
       CASE WHEN "Código Moeda" IS NULL THEN 'no_currency' ELSE 'unknown_code' END AS reason
FROM ({BUILD_COUNTRY_CURRENCY_SQL}) WHERE "Código Moeda" IS NULL OR "Moeda" IS NULL"""

CURRENCY_SHARED_BY_COUNTRIES_SQL = f"""SELECT "Código Moeda" AS code, max("Moeda") AS name, count(*) AS countries,
       list_sort(list("Código ISO")) AS alpha_2_list
FROM ({BUILD_COUNTRY_CURRENCY_SQL}) WHERE "Código Moeda" IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2"""

RESOLVED_NAMES = f"""WITH aliases AS (
  SELECT lower(alias) AS alias_key, min(a2) AS alias_alpha_2 FROM (
    SELECT name AS alias, alpha_2 AS a2 FROM country_catalog
    UNION ALL SELECT official_name, alpha_2 FROM country_catalog
    UNION ALL SELECT common_name, alpha_2 FROM country_catalog
    UNION ALL SELECT alpha_2, alpha_2 FROM country_catalog
    UNION ALL SELECT alpha_3, alpha_2 FROM country_catalog)
  WHERE alias IS NOT NULL GROUP BY 1 HAVING count(DISTINCT a2) = 1),
pt AS ({PT_NAMES})
SELECT alias_key, pais_ptbr FROM aliases JOIN pt ON alias_alpha_2 = pt_code"""

OBS_YEAR = (
    "CASE WHEN regexp_full_match(obs_date, '[0-9]{4}') THEN CAST(obs_date AS INTEGER) "
    "ELSE year(TRY_CAST(obs_date AS DATE)) END"
)

FIVE_CODES = "('NY.GDP.PCAP.CD', 'FP.CPI.TOTL.ZG', 'NY.GDP.MKTP.KD.ZG', 'SL.UEM.TOTL.ZS', 'IT.NET.BBND.P2')"

USABLE_OBS = f"""SELECT * FROM (SELECT *, {OBS_YEAR} AS y FROM indicator_obs WHERE code IN {FIVE_CODES})
WHERE y IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)"""

BUILD_INDICATOR_PANEL_SQL = f"""SELECT country,
  max(value) FILTER (WHERE code = 'NY.GDP.PCAP.CD') AS "PIB per capita (USD)",
  max(value) FILTER (WHERE code = 'FP.CPI.TOTL.ZG') AS "Inflação Média (%)",
  max(value) FILTER (WHERE code = 'NY.GDP.MKTP.KD.ZG') AS "Crescimento do PIB (%)",
  max(value) FILTER (WHERE code = 'SL.UEM.TOTL.ZS') AS "Taxa de Desemprego (%)",
  max(value) FILTER (WHERE code = 'IT.NET.BBND.P2') AS "Banda Larga Fixa por 100 hab",
  CAST(y AS INTEGER) AS "Ano"
FROM ({USABLE_OBS}) WHERE y IN (2022, 2023)
GROUP BY country, y"""

CLEAN_INDICATORS_SQL = f"""WITH p AS ({BUILD_INDICATOR_PANEL_SQL}), r AS ({RESOLVED_NAMES})
SELECT lower(trim(country, ' ')) AS country, "PIB per capita (USD)" AS pib_per_capita_usd,
       "Inflação Média (%)" AS "inflação_média_%", "Crescimento do PIB (%)" AS "crescimento_do_pib_%",
       "Taxa de Desemprego (%)" AS "taxa_de_desemprego_%", "Banda Larga Fixa por 100 hab" AS banda_larga_fixa_por_100_hab,
       "Ano" AS ano, lower(trim(pais_ptbr, ' ')) AS pais_ptbr
FROM p LEFT JOIN r ON lower(p.country) = r.alias_key"""

INDICATOR_COVERAGE_SQL = f"""SELECT country, year, CAST(len(codes) AS INTEGER) AS available,
       list_sort(list_filter(['FP.CPI.TOTL.ZG', 'IT.NET.BBND.P2', 'NY.GDP.MKTP.KD.ZG', 'NY.GDP.PCAP.CD', 'SL.UEM.TOTL.ZS'],
                             lambda x: NOT list_contains(codes, x))) AS missing_codes
FROM (SELECT country, CAST(y AS INTEGER) AS year, list(DISTINCT code) AS codes FROM ({USABLE_OBS}) GROUP BY 1, 2)"""

INDICATOR_YOY_CHANGE_SQL = f"""WITH c AS ({CLEAN_INDICATORS_SQL}),
l AS (
  SELECT country, ano, 'pib_per_capita_usd' AS indicator, pib_per_capita_usd AS value FROM c
  UNION ALL SELECT country, ano, 'inflação_média_%', "inflação_média_%" FROM c
  UNION ALL SELECT country, ano, 'crescimento_do_pib_%', "crescimento_do_pib_%" FROM c
  UNION ALL SELECT country, ano, 'taxa_de_desemprego_%', "taxa_de_desemprego_%" FROM c
  UNION ALL SELECT country, ano, 'banda_larga_fixa_por_100_hab', banda_larga_fixa_por_100_hab FROM c)
SELECT *, value_2023 - value_2022 AS change FROM (
  SELECT country, indicator, max(value) FILTER (WHERE ano = 2022) AS value_2022,
         max(value) FILTER (WHERE ano = 2023) AS value_2023
  FROM l GROUP BY 1, 2)
WHERE value_2022 IS NOT NULL AND value_2023 IS NOT NULL"""

INDICATOR_CONFLICTS_SQL = """SELECT * FROM (
  SELECT country, code, obs_date, count(*) AS rows, count(DISTINCT value) AS distinct_values,
         min(value) AS min_value, max(value) AS max_value
  FROM indicator_obs WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2, 3)
WHERE distinct_values > 1"""

UNRESOLVED_INDICATOR_COUNTRIES_SQL = f"""WITH r AS ({RESOLVED_NAMES})
SELECT country, observations FROM (SELECT country, count(*) AS observations FROM indicator_obs GROUP BY 1) o
LEFT JOIN r ON lower(o.country) = r.alias_key
WHERE r.pais_ptbr IS NULL"""

COUNTRY_YEAR_CONTEXT_TEMPLATE = """
, p AS ({clean_indicators}),
ind AS (SELECT pais_ptbr AS panel_country, ano AS panel_ano, max(pib_per_capita_usd) AS pib_per_capita_usd,
               max("inflação_média_%") AS "inflação_média_%", max("crescimento_do_pib_%") AS "crescimento_do_pib_%",
               max("taxa_de_desemprego_%") AS "taxa_de_desemprego_%",
               max(banda_larga_fixa_por_100_hab) AS banda_larga_fixa_por_100_hab
        FROM p WHERE pais_ptbr IS NOT NULL GROUP BY 1, 2),
g AS (SELECT pais AS country, CAST(year(data) AS INTEGER) AS ano, sum(valor_total_c_desconto) AS revenue,
             sum(lucro) AS profit FROM s WHERE data IS NOT NULL GROUP BY 1, 2)
SELECT country, g.ano, revenue, profit, CASE WHEN revenue <> 0 THEN profit / revenue END AS margin,
       pib_per_capita_usd, "inflação_média_%", "crescimento_do_pib_%", "taxa_de_desemprego_%", banda_larga_fixa_por_100_hab
FROM g LEFT JOIN ind ON CASE WHEN country = 'eua' THEN 'estados unidos' ELSE country END = ind.panel_country
                    AND g.ano = ind.panel_ano"""

SALES_COUNTRY_CURRENCY_CHECK_TEMPLATE = """
, d AS ({clean_country_currency}),
dim AS (SELECT pais_ptbr AS dim_name, min({{'alpha_2': "código_iso", 'code': "código_moeda"}}) AS m
        FROM d WHERE pais_ptbr IS NOT NULL GROUP BY 1),
per AS (SELECT pais AS country, count(*) AS rows FROM s GROUP BY 1),
cfg AS (SELECT * FROM (VALUES ('brasil', 'BRL'), ('argentina', 'ARS'), ('uruguai', 'UYU'), ('chile', 'CLP'), ('eua', 'USD'))
        v(country, currency))
SELECT per.country, per.rows, upper(m.alpha_2) AS alpha_2, upper(m.code) AS dimension_currency,
       cfg.currency AS configured_currency, coalesce(upper(m.code) = cfg.currency, false) AS agrees
FROM per
LEFT JOIN dim ON CASE WHEN per.country = 'eua' THEN 'estados unidos' ELSE per.country END = dim.dim_name
LEFT JOIN cfg ON cfg.country = per.country"""
