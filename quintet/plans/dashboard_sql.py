r"""DuckDB SQL stating what the jobs on labels, recovered values, the dashboard's fact
table and customers return."""

from __future__ import annotations

from quintet.plans.fx_sql import FX_RATES_UPSERT_SQL
from quintet.plans.geo_sql import CLEAN_INDICATORS_SQL
from quintet.plans.sales_sql import CLEAN_SALES_SQL, over_sales

UNIFY_SALES_LABELS_SQL = over_sales(r"""
SELECT * FROM (WITH v AS (
  SELECT 'tipos_de_clientes' AS column_name, tipos_de_clientes AS clean_value FROM s
  UNION ALL SELECT 'pais', pais FROM s UNION ALL SELECT 'produto', produto FROM s),
c AS (SELECT column_name, clean_value, count(*) AS rows,
        regexp_replace(lower(strip_accents(clean_value)), '[^\pL\p{Nd}]', '', 'g') AS spelling
      FROM v WHERE clean_value IS NOT NULL GROUP BY ALL),
k AS (SELECT *, CASE WHEN column_name <> 'pais' THEN NULL WHEN spelling IN ('brasil', 'brazil') THEN 'brasil'
        WHEN spelling IN ('uruguai', 'uruguay') THEN 'uruguai' WHEN spelling IN ('eua', 'usa', 'estadosunidos') THEN 'eua' END AS fixed
      FROM c)
SELECT column_name, clean_value,
  coalesce(fixed, first_value(clean_value) OVER (PARTITION BY column_name, spelling ORDER BY rows DESC, clean_value)) AS label, rows
FROM k)""")

_READ_AMOUNT = r"""coalesce(s.{c}, CASE
  WHEN regexp_full_match(b_{c}, '-?[0-9]+(\.[0-9]+)?') THEN CAST(b_{c} AS DOUBLE)
  WHEN regexp_full_match(b_{c}, '-?([0-9]+|[0-9]{{1,3}}(\.[0-9]{{3}})+),[0-9]+')
    THEN CAST(replace(replace(b_{c}, '.', ''), ',', '.') AS DOUBLE) END)"""
_AMOUNTS = ("valor_total", "desconto", "valor_total_c_desconto", "custo_total", "lucro")
_BLANKS = r"[ \x{00A0}]*"
_BARE = ", ".join(
    f"regexp_replace(regexp_replace({c}, '^{_BLANKS}(R\\$)?{_BLANKS}', ''), '{_BLANKS}$', '') AS b_{c}" for c in _AMOUNTS
)
_STRICT = CLEAN_SALES_SQL.replace("FROM billing_raw", "FROM raw").replace("loaded_at\n", f"loaded_at, data AS b_data, {_BARE}\n")

# Over the landed rows as ``raw``.
RECOVER_FROM_RAW = rf"""s AS ({_STRICT}),
a AS (SELECT *, {', '.join(f"{_READ_AMOUNT.format(c=c)} AS r_{c}" for c in _AMOUNTS)},
        coalesce(data, CASE WHEN regexp_full_match(b_data, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime(b_data, '%d/%m/%Y') END) AS r_data
      FROM s),
n AS (SELECT *, coalesce(r_valor_total_c_desconto, round(r_valor_total - r_desconto, 2), round(r_custo_total + r_lucro, 2)) AS net FROM a),
w AS (SELECT * EXCLUDE (net), net AS f_valor_total_c_desconto, r_data AS f_data,
        coalesce(r_valor_total, round(net + r_desconto, 2)) AS f_valor_total, coalesce(r_desconto, round(r_valor_total - net, 2)) AS f_desconto,
        coalesce(r_custo_total, round(net - r_lucro, 2)) AS f_custo_total, coalesce(r_lucro, round(net - r_custo_total, 2)) AS f_lucro
      FROM n),
recovered AS (SELECT tipos_de_clientes, pais, produto, f_valor_total AS valor_total, f_desconto AS desconto,
        f_valor_total_c_desconto AS valor_total_c_desconto, f_custo_total AS custo_total, f_lucro AS lucro, f_data AS data,
        mes, ano, cliente, observacoes, batch_id, loaded_at,
        list_filter([{', '.join(f"CASE WHEN {c} IS NULL AND f_{c} IS NOT NULL THEN '{c}' END" for c in sorted((*_AMOUNTS, 'data')))}],
                    lambda x: x IS NOT NULL) AS recovered
      FROM w)"""

RECOVER_SALES_VALUES_SQL = f"WITH raw AS (SELECT * FROM billing_raw), {RECOVER_FROM_RAW} SELECT * FROM recovered"

INFLATION = f"""SELECT CASE country WHEN 'brazil' THEN 'brasil' WHEN 'argentina' THEN 'argentina' WHEN 'uruguay' THEN 'uruguai'
    WHEN 'chile' THEN 'chile' WHEN 'united states' THEN 'eua' END AS country, ano, max("inflação_média_%") AS inflation
  FROM ({CLEAN_INDICATORS_SQL}) GROUP BY 1, 2"""

DASHBOARD_SALES_FACT_SQL = f"""WITH raw AS (SELECT DISTINCT * FROM billing_raw), {RECOVER_FROM_RAW},
l AS ({UNIFY_SALES_LABELS_SQL}),
f AS (SELECT r.*, c.label AS country, g.label AS segment, p.label AS product,
        CASE c.label WHEN 'brasil' THEN 'BRL' WHEN 'argentina' THEN 'ARS' WHEN 'uruguai' THEN 'UYU' WHEN 'chile' THEN 'CLP' WHEN 'eua' THEN 'USD' END AS currency
      FROM recovered r LEFT JOIN l c ON c.column_name = 'pais' AND c.clean_value = r.pais
        LEFT JOIN l g ON g.column_name = 'tipos_de_clientes' AND g.clean_value = r.tipos_de_clientes
        LEFT JOIN l p ON p.column_name = 'produto' AND p.clean_value = r.produto),
q AS (SELECT f.*, CASE WHEN currency = 'USD' THEN 1.0 ELSE u.taxa END AS rate
      FROM f LEFT JOIN ({FX_RATES_UPSERT_SQL}) u
        ON u.base = 'USD' AND u.moeda = f.currency AND u.data = strftime(f.data, '%Y-%m-01'))
SELECT data, cliente, q.country, segment, product, valor_total AS gross, desconto AS discount, valor_total_c_desconto AS revenue,
  custo_total AS cost, lucro AS profit, currency, rate, CASE WHEN rate <> 0 THEN valor_total_c_desconto / rate END AS revenue_usd,
  CASE WHEN rate <> 0 THEN lucro / rate END AS profit_usd, inflation
FROM q LEFT JOIN ({INFLATION}) i ON i.country = q.country AND i.ano = year(q.data)"""

REAL_REVENUE_GROWTH_SQL = f"""WITH s AS ({CLEAN_SALES_SQL}), l AS ({UNIFY_SALES_LABELS_SQL}),
r AS (SELECT label AS country, sum(valor_total_c_desconto) FILTER (WHERE year(data) = 2022) AS revenue_2022,
        sum(valor_total_c_desconto) FILTER (WHERE year(data) = 2023) AS revenue_2023
      FROM s JOIN l ON column_name = 'pais' AND clean_value = pais WHERE month(data) >= 9 GROUP BY 1),
c AS (SELECT unnest(['brasil', 'argentina', 'uruguai', 'chile', 'eua']) AS country),
g AS (SELECT c.country, revenue_2022, revenue_2023, CASE WHEN revenue_2022 <> 0 THEN revenue_2023 / revenue_2022 END AS g, inflation
      FROM c LEFT JOIN r ON r.country = c.country LEFT JOIN ({INFLATION}) i ON i.country = c.country AND i.ano = 2023)
SELECT country, revenue_2022, revenue_2023, g - 1 AS nominal_growth, inflation,
  CASE WHEN inflation <> -100 THEN g / (1 + inflation / 100) - 1 END AS real_growth FROM g"""

WITHDRAWAL_CUSTOMER_IMPACT_SQL = f"""WITH s AS ({CLEAN_SALES_SQL}), l AS ({UNIFY_SALES_LABELS_SQL}),
m AS (SELECT 'country' AS dimension, label AS member, cliente, valor_total_c_desconto AS r FROM s JOIN l ON column_name = 'pais' AND clean_value = pais
      UNION ALL SELECT 'product', label, cliente, valor_total_c_desconto FROM s JOIN l ON column_name = 'produto' AND clean_value = produto),
p AS (SELECT dimension, member, cliente, coalesce(sum(r), 0) AS r FROM m WHERE cliente IS NOT NULL GROUP BY ALL),
o AS (SELECT a.dimension, a.member, a.cliente, any_value(a.r) AS r, count(b.member) AS others, coalesce(sum(b.r), 0) AS other
      FROM p a LEFT JOIN p b ON a.dimension = b.dimension AND a.cliente = b.cliente AND a.member <> b.member GROUP BY ALL),
t AS (SELECT dimension, sum(r) AS total FROM p GROUP BY 1)
SELECT dimension, member, count(*) AS customers, count(*) FILTER (WHERE others = 0) AS sole_customers, sum(r) AS revenue,
  sum(other) AS other_revenue, CASE WHEN any_value(total) <> 0 THEN (sum(r) + sum(other)) / any_value(total) END AS exposed_share
FROM o JOIN t USING (dimension) GROUP BY dimension, member"""

MONTHLY_REVENUE_AS_KNOWN_SQL = over_sales("""
SELECT a.month, a.landed_month, any_value(a.rows) AS rows, any_value(a.r) AS landed_revenue, sum(b.r) AS known_revenue,
  CASE WHEN any_value(a.total) <> 0 THEN sum(b.r) / any_value(a.total) END AS known_share
FROM (SELECT *, sum(r) OVER (PARTITION BY month) AS total FROM (
        SELECT strftime(data, '%Y-%m') AS month, strftime(loaded_at, '%Y-%m') AS landed_month, count(*) AS rows,
          coalesce(sum(valor_total_c_desconto), 0) AS r FROM s WHERE data IS NOT NULL GROUP BY 1, 2)) a
JOIN (SELECT strftime(data, '%Y-%m') AS month, strftime(loaded_at, '%Y-%m') AS landed_month, coalesce(sum(valor_total_c_desconto), 0) AS r
      FROM s WHERE data IS NOT NULL GROUP BY 1, 2) b ON a.month = b.month AND b.landed_month <= a.landed_month
GROUP BY 1, 2""")

CUSTOMER_COHORT_RETENTION_SQL = over_sales("""
SELECT cohort, months_since, customers, cohort_size, customers / cohort_size AS retention, revenue FROM (
  SELECT strftime(first, '%Y-%m') AS cohort, CAST(date_diff('month', first, data) AS INTEGER) AS months_since,
    count(DISTINCT cliente) AS customers, any_value(size) AS cohort_size, sum(valor_total_c_desconto) AS revenue
  FROM (SELECT *, min(data) OVER (PARTITION BY cliente) AS first FROM s
        WHERE cliente IS NOT NULL AND data IS NOT NULL AND coalesce(valor_total, 0) >= 0)
  JOIN (SELECT m, count(*) AS size FROM (SELECT strftime(min(data), '%Y-%m') AS m FROM s
        WHERE cliente IS NOT NULL AND data IS NOT NULL AND coalesce(valor_total, 0) >= 0 GROUP BY cliente) GROUP BY 1)
    ON m = strftime(first, '%Y-%m')
  GROUP BY 1, 2)""")

REVENUE_BASIS_COMPARISON_SQL = over_sales("""
SELECT dimension, member, gross_revenue, net_revenue, CASE WHEN gross_revenue <> 0 THEN profit / gross_revenue END AS gross_margin,
  CASE WHEN net_revenue <> 0 THEN profit / net_revenue END AS net_margin,
  CAST(CASE WHEN gross_revenue IS NOT NULL THEN rank() OVER (PARTITION BY dimension ORDER BY gross_revenue DESC NULLS LAST) END AS INTEGER) AS gross_rank,
  CAST(CASE WHEN net_revenue IS NOT NULL THEN rank() OVER (PARTITION BY dimension ORDER BY net_revenue DESC NULLS LAST) END AS INTEGER) AS net_rank
FROM (SELECT dimension, member, sum(valor_total) AS gross_revenue, sum(valor_total_c_desconto) AS net_revenue, sum(lucro) AS profit
      FROM (SELECT 'country' AS dimension, pais AS member, * FROM s UNION ALL SELECT 'segment', tipos_de_clientes, * FROM s
            UNION ALL SELECT 'product', produto, * FROM s UNION ALL SELECT 'month', strftime(data, '%Y-%m'), * FROM s WHERE data IS NOT NULL)
      GROUP BY 1, 2)""")

FINAL_REVENUE_ESTIMATE_SQL = over_sales("""
SELECT strftime(m, '%Y-%m') AS month, known, estimate, actual, CASE WHEN actual <> 0 THEN round(estimate / actual - 1, 4) END AS error
FROM (WITH r AS (SELECT date_trunc('month', data) AS m, greatest(date_diff('month', data, loaded_at), 0) AS age, valor_total_c_desconto AS v
                 FROM s WHERE data >= '2022-09-01' AND data < '2024-01-01'),
  months AS (SELECT unnest(range(TIMESTAMP '2022-09-01', TIMESTAMP '2024-01-01', INTERVAL 1 MONTH)) AS m),
  c AS (SELECT months.m, date_diff('month', months.m, DATE '2023-12-01') AS l, a, coalesce(sum(v) FILTER (WHERE age <= a), 0) AS c
        FROM months CROSS JOIN range(16) x(a) LEFT JOIN r ON r.m = months.m GROUP BY ALL),
  g AS (SELECT x.a, CASE WHEN sum(x.c) <> 0 THEN sum(y.c) / sum(x.c) ELSE 1 END AS g
        FROM c x JOIN c y ON x.m = y.m AND y.a = x.a + 1 WHERE x.l > x.a GROUP BY 1)
  SELECT c.m, c.c AS known, c.c * coalesce((SELECT product(g) FROM g WHERE g.a >= c.l), 1) AS estimate,
    coalesce((SELECT sum(v) FROM r WHERE r.m = c.m), 0) AS actual
  FROM c WHERE c.a = c.l)""")
