r"""DuckDB SQL stating what the sales cleaner and the sales metrics return.

Each constant is a complete query over the landed tables registered as views
under their own names (``billing_raw``, ``fx_responses``, ...). The test suite
runs them in DuckDB and compares the rows with the Spark jobs. DuckDB's
``trim(x)`` also strips no-break spaces, so the cleaner's U+0020-only trim is
written ``trim(x, ' ')``.
"""

from __future__ import annotations


def _amount(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}, ' '), '-?[0-9]+(\\.[0-9]+)?') "
        f"THEN CAST(trim({c}, ' ') AS DOUBLE) END AS {c}"
    )


SALE_TIMESTAMP_SQL = r"""CASE
    WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(data, '%Y-%m-%d')
    WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(data, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(data, '%Y-%m-%dT%H:%M:%S')
  END"""

# The cleaned sales table: one row per billing_raw row.
CLEAN_SALES_SQL = f"""SELECT
  lower(trim(tipos_de_clientes, ' ')) AS tipos_de_clientes,
  lower(trim(pais, ' ')) AS pais,
  lower(trim(produto, ' ')) AS produto,
  {_amount('valor_total')},
  {_amount('desconto')},
  {_amount('valor_total_c_desconto')},
  {_amount('custo_total')},
  {_amount('lucro')},
  {SALE_TIMESTAMP_SQL} AS data,
  lower(trim(mes, ' ')) AS mes,
  CASE WHEN regexp_full_match(ano, '[0-9]+') THEN TRY_CAST(ano AS INTEGER) END AS ano,
  lower(trim(cliente, ' ')) AS cliente,
  lower(trim(observacoes, ' ')) AS observacoes,
  batch_id,
  loaded_at
FROM billing_raw"""


def over_sales(body: str) -> str:
    """Wrap a query over the cleaned table ``s``."""
    return f"WITH s AS ({CLEAN_SALES_SQL})\n{body}"


MARGIN = "CASE WHEN revenue <> 0 THEN profit / revenue END"

PROFIT_OR_LOSS_SQL = over_sales("""
SELECT revenue, cost, profit,
  CASE WHEN profit > 0 THEN 'profit' WHEN profit < 0 THEN 'loss' WHEN profit = 0 THEN 'break_even' END AS outcome
FROM (SELECT sum(valor_total_c_desconto) AS revenue, sum(custo_total) AS cost, sum(lucro) AS profit FROM s)""")

TOTAL_DISCOUNTS_SQL = over_sales("SELECT sum(desconto) AS discount FROM s")

AVG_MONTHLY_REVENUE_SQL = over_sales("""
SELECT months, CASE WHEN months <> 0 THEN revenue / months END AS avg_revenue
FROM (SELECT count(DISTINCT strftime(data, '%Y-%m')) AS months, sum(valor_total_c_desconto) AS revenue
      FROM s WHERE data IS NOT NULL)""")

PRODUCT_REVENUE_MARGIN_SQL = over_sales(f"""
SELECT product, revenue, profit, {MARGIN} AS margin
FROM (SELECT produto AS product, sum(valor_total_c_desconto) AS revenue, sum(lucro) AS profit FROM s GROUP BY 1)""")

MONTHLY_KPIS_SQL = over_sales(f"""
SELECT month, rows, gross, discount, revenue, cost, profit, {MARGIN} AS margin
FROM (SELECT strftime(data, '%Y-%m') AS month, count(*) AS rows, sum(valor_total) AS gross, sum(desconto) AS discount,
             sum(valor_total_c_desconto) AS revenue, sum(custo_total) AS cost, sum(lucro) AS profit
      FROM s WHERE data IS NOT NULL GROUP BY 1)""")

MONTHLY_REVENUE_BY_COUNTRY_BODY = """SELECT strftime(data, '%Y-%m') AS month, pais AS country, count(*) AS rows,
       sum(valor_total_c_desconto) AS revenue, sum(custo_total) AS cost, sum(lucro) AS profit
FROM s WHERE data IS NOT NULL GROUP BY 1, 2"""

MONTHLY_REVENUE_BY_COUNTRY_SQL = over_sales(f"""
SELECT month, country, rows, revenue, cost, profit, {MARGIN} AS margin
FROM ({MONTHLY_REVENUE_BY_COUNTRY_BODY})""")

COUNTRY_PRODUCT_MARGIN_SQL = over_sales(f"""
SELECT country, product, rows, revenue, profit, {MARGIN} AS margin
FROM (SELECT pais AS country, produto AS product, count(*) AS rows, sum(valor_total_c_desconto) AS revenue,
             sum(lucro) AS profit FROM s GROUP BY 1, 2)""")

SEGMENT_COUNTRY_MATRIX_SQL = over_sales(f"""
SELECT segment, country, rows, revenue, profit, {MARGIN} AS margin
FROM (SELECT tipos_de_clientes AS segment, pais AS country, count(*) AS rows,
             sum(valor_total_c_desconto) AS revenue, sum(lucro) AS profit FROM s GROUP BY 1, 2)""")

DISCOUNT_RATE_BY_PRODUCT_SEGMENT_SQL = over_sales("""
SELECT product, segment, rows, gross, discount, CASE WHEN gross <> 0 THEN discount / gross END AS discount_rate
FROM (SELECT produto AS product, tipos_de_clientes AS segment, count(*) AS rows, sum(valor_total) AS gross,
             sum(desconto) AS discount FROM s GROUP BY 1, 2)""")

SALES_SUMMARY_ROLLUP_SQL = over_sales("""
SELECT CAST(3 - grouping(pais) - grouping(tipos_de_clientes) - grouping(produto) AS INTEGER) AS level,
       pais AS country, tipos_de_clientes AS segment, produto AS product, count(*) AS rows,
       sum(valor_total_c_desconto) AS revenue, sum(custo_total) AS cost, sum(lucro) AS profit
FROM s GROUP BY ROLLUP (pais, tipos_de_clientes, produto)""")

PRODUCT_MONTHLY_PROFIT_SQL = over_sales("""
SELECT product, month, revenue, profit, coalesce(profit < 0, false) AS loss
FROM (SELECT produto AS product, strftime(data, '%Y-%m') AS month, sum(valor_total_c_desconto) AS revenue,
             sum(lucro) AS profit FROM s WHERE data IS NOT NULL GROUP BY 1, 2)""")

REFUND_SUMMARY_SQL = over_sales("""
SELECT * FROM (
  SELECT pais AS country, produto AS product, count(*) FILTER (WHERE valor_total < 0) AS refunds,
         sum(valor_total_c_desconto) FILTER (WHERE valor_total < 0) AS refunded_net,
         sum(valor_total_c_desconto) AS revenue
  FROM s GROUP BY 1, 2) WHERE refunds > 0""")

SAME_MONTH_YOY_BY_COUNTRY_SQL = over_sales("""
SELECT country, month_of_year, revenue_2022, revenue_2023,
       CASE WHEN revenue_2022 <> 0 THEN revenue_2023 / revenue_2022 - 1 END AS change
FROM (SELECT pais AS country, CAST(month(data) AS INTEGER) AS month_of_year,
             sum(valor_total_c_desconto) FILTER (WHERE year(data) = 2022) AS revenue_2022,
             sum(valor_total_c_desconto) FILTER (WHERE year(data) = 2023) AS revenue_2023
      FROM s WHERE month(data) BETWEEN 9 AND 12 AND year(data) IN (2022, 2023) GROUP BY 1, 2)""")

REVENUE_MOM_GROWTH_BY_COUNTRY_SQL = over_sales(f"""
, m AS ({MONTHLY_REVENUE_BY_COUNTRY_BODY})
SELECT cur.country, cur.month, cur.revenue, prev.revenue AS previous_revenue,
       CASE WHEN prev.revenue <> 0 THEN cur.revenue / prev.revenue - 1 END AS growth
FROM m cur JOIN m prev
  ON cur.country IS NOT DISTINCT FROM prev.country
 AND strftime(CAST(prev.month || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') = cur.month""")

CUMULATIVE_REVENUE_BY_MONTH_SQL = over_sales("""
SELECT month, revenue, profit,
       sum(revenue) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue,
       sum(profit) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_profit
FROM (SELECT strftime(data, '%Y-%m') AS month, coalesce(sum(valor_total_c_desconto), 0) AS revenue,
             coalesce(sum(lucro), 0) AS profit FROM s WHERE data IS NOT NULL GROUP BY 1)""")

REVENUE_SHARE_BY_COUNTRY_MONTH_SQL = over_sales(f"""
, m AS ({MONTHLY_REVENUE_BY_COUNTRY_BODY})
SELECT month, country, revenue, month_revenue,
       CASE WHEN month_revenue <> 0 THEN revenue / month_revenue END AS share
FROM (SELECT month, country, revenue, sum(revenue) OVER (PARTITION BY month) AS month_revenue FROM m)""")

REVENUE_TREND_BY_COUNTRY_SQL = over_sales(f"""
, m AS ({MONTHLY_REVENUE_BY_COUNTRY_BODY})
SELECT country, count(*) AS months,
       CASE WHEN count(*) >= 2 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 THEN regr_intercept(y, x) END AS intercept
FROM (SELECT country, revenue AS y,
             CAST(CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER) - 24265 AS DOUBLE) AS x
      FROM m WHERE revenue IS NOT NULL)
GROUP BY country""")


def _top(select: str, measure: str) -> str:
    return over_sales(f", g AS ({select})\nSELECT * FROM g WHERE {measure} = (SELECT max({measure}) FROM g)")


TOP_COUNTRY_BY_REVENUE_SQL = _top(
    "SELECT pais AS country, sum(valor_total_c_desconto) AS revenue FROM s GROUP BY 1", "revenue"
)
TOP_COUNTRY_BY_MARGIN_SQL = _top(
    "SELECT pais AS country, CASE WHEN sum(valor_total_c_desconto) <> 0 THEN sum(lucro) / sum(valor_total_c_desconto) END "
    "AS margin FROM s GROUP BY 1",
    "margin",
)
PEAK_REVENUE_MONTH_SQL = _top(
    "SELECT strftime(data, '%Y-%m') AS month, sum(valor_total_c_desconto) AS revenue FROM s WHERE data IS NOT NULL GROUP BY 1",
    "revenue",
)
TOP_SEGMENT_BY_REVENUE_SQL = _top(
    "SELECT tipos_de_clientes AS segment, sum(valor_total_c_desconto) AS revenue FROM s GROUP BY 1", "revenue"
)
TOP_SEGMENT_BY_MARGIN_SQL = _top(
    "SELECT tipos_de_clientes AS segment, CASE WHEN sum(valor_total_c_desconto) <> 0 "
    "THEN sum(lucro) / sum(valor_total_c_desconto) END AS margin FROM s GROUP BY 1",
    "margin",
)

LOSS_MAKING_PRODUCTS_SQL = over_sales(
    "SELECT * FROM (SELECT produto AS product, sum(lucro) AS profit FROM s GROUP BY 1) WHERE profit < 0"
)

TOP_THREE_PRODUCTS_PER_COUNTRY_SQL = over_sales("""
SELECT * FROM (
  SELECT country, product, revenue, CAST(rank() OVER (PARTITION BY country ORDER BY revenue DESC) AS INTEGER) AS rank
  FROM (SELECT pais AS country, produto AS product, sum(valor_total_c_desconto) AS revenue FROM s GROUP BY 1, 2)
  WHERE revenue IS NOT NULL)
WHERE rank <= 3""")

COUNTRY_EXIT_SCORECARD_SQL = over_sales("""
, g AS (SELECT pais AS country, sum(valor_total_c_desconto) AS revenue, sum(custo_total) AS cost, sum(lucro) AS profit
        FROM s GROUP BY 1),
t AS (SELECT sum(valor_total_c_desconto) AS R, sum(custo_total) AS C, sum(lucro) AS P FROM s)
SELECT country, revenue, cost, profit,
       CASE WHEN revenue <> 0 THEN profit / revenue END AS margin,
       CASE WHEN C <> 0 THEN cost / C END AS cost_share,
       CASE WHEN R - revenue <> 0 THEN (P - profit) / (R - revenue) END AS margin_without,
       coalesce(profit < 0, false) AS exit_candidate
FROM g, t""")

PRODUCT_RETIRE_SCORECARD_SQL = over_sales("""
, g AS (SELECT produto AS product, sum(valor_total_c_desconto) AS revenue, sum(lucro) AS profit FROM s GROUP BY 1),
lm AS (SELECT product, count(*) FILTER (WHERE p < 0) AS loss_months
       FROM (SELECT produto AS product, strftime(data, '%Y-%m') AS month, sum(lucro) AS p
             FROM s WHERE data IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
t AS (SELECT sum(valor_total_c_desconto) AS R, sum(lucro) AS P FROM s)
SELECT g.product, revenue, profit,
       CASE WHEN revenue <> 0 THEN profit / revenue END AS margin,
       coalesce(loss_months, 0) AS loss_months,
       CASE WHEN R - revenue <> 0 THEN (P - profit) / (R - revenue) END AS margin_without,
       coalesce(profit < 0, false) AS retire_candidate
FROM g LEFT JOIN lm ON g.product IS NOT DISTINCT FROM lm.product, t""")

SEGMENT_FOCUS_SCORECARD_SQL = over_sales("""
, g AS (SELECT tipos_de_clientes AS segment, sum(valor_total_c_desconto) AS revenue, sum(lucro) AS profit FROM s GROUP BY 1),
r AS (SELECT segment, CAST(rank() OVER (ORDER BY profit DESC) AS INTEGER) AS profit_rank FROM g WHERE profit IS NOT NULL),
t AS (SELECT sum(valor_total_c_desconto) AS R, sum(lucro) AS P FROM s)
SELECT g.segment, revenue, profit,
       CASE WHEN revenue <> 0 THEN profit / revenue END AS margin,
       CASE WHEN R <> 0 THEN revenue / R END AS revenue_share,
       profit_rank,
       coalesce(profit_rank = 1 AND (CASE WHEN revenue <> 0 THEN profit / revenue END) > (CASE WHEN R <> 0 THEN P / R END), false)
         AS focus_candidate
FROM g LEFT JOIN r ON g.segment IS NOT DISTINCT FROM r.segment, t""")

CUSTOMER_REVENUE_RANKING_SQL = over_sales("""
SELECT * FROM (
  SELECT cliente, revenue, profit, rows, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank
  FROM (SELECT cliente, sum(valor_total_c_desconto) AS revenue, sum(lucro) AS profit, count(*) AS rows
        FROM s WHERE cliente IS NOT NULL GROUP BY 1)
  WHERE revenue IS NOT NULL)
WHERE rank <= 20""")

CUSTOMER_CONCENTRATION_SQL = over_sales("""
, c AS (SELECT pais AS country, cliente, coalesce(sum(valor_total_c_desconto), 0) AS r
        FROM s WHERE cliente IS NOT NULL GROUP BY 1, 2),
k AS (SELECT country, r, row_number() OVER (PARTITION BY country ORDER BY r DESC) AS n FROM c)
SELECT country, count(*) AS customers, sum(r) AS revenue,
       CASE WHEN sum(r) <> 0 THEN max(r) / sum(r) END AS top_customer_share,
       CASE WHEN sum(r) <> 0 THEN (SELECT sum(k.r) FROM k WHERE k.country IS NOT DISTINCT FROM c.country AND n <= 10) / sum(r) END
         AS top_ten_share,
       CASE WHEN sum(r) <> 0 THEN sum(r * r) / (sum(r) * sum(r)) END AS hhi
FROM c GROUP BY country""")

CUSTOMER_PARETO_SET_SQL = over_sales("""
, c AS (SELECT cliente, sum(valor_total_c_desconto) AS revenue FROM s WHERE cliente IS NOT NULL GROUP BY 1),
p AS (SELECT cliente, revenue,
             row_number() OVER (ORDER BY revenue DESC, cliente ASC) AS position,
             sum(revenue) OVER (ORDER BY revenue DESC, cliente ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
      FROM c WHERE revenue > 0),
t AS (SELECT sum(revenue) AS T FROM p)
SELECT cliente, revenue, position, cum / T AS cumulative_share
FROM p, t
WHERE position <= (SELECT min(position) FROM p, t WHERE cum >= 0.8 * T)""")

# Monthly revenue of the five sales countries in US dollars; the rate table is
# given by ``usd_rates_sql`` (month text, currency code, rate).
SALES_IN_USD_TEMPLATE = """
, m AS ({monthly}),
c AS (SELECT * FROM (VALUES ('brasil', 'BRL'), ('argentina', 'ARS'), ('uruguai', 'UYU'), ('chile', 'CLP'), ('eua', 'USD'))
      v(country, currency)),
u AS ({usd_rates_sql})
SELECT m.month, m.country, c.currency, m.revenue AS revenue_local,
       CASE WHEN c.currency = 'USD' THEN 1.0 ELSE u.taxa END AS rate,
       CASE WHEN (CASE WHEN c.currency = 'USD' THEN 1.0 ELSE u.taxa END) <> 0
            THEN m.revenue / (CASE WHEN c.currency = 'USD' THEN 1.0 ELSE u.taxa END) END AS revenue_usd
FROM m JOIN c ON m.country = c.country
LEFT JOIN u ON u.data = m.month || '-01' AND u.moeda = c.currency"""
