r"""DuckDB SQL stating what the jobs on the decisions return, over the dashboard's fact table."""

from quintet.plans.dashboard_sql import DASHBOARD_SALES_FACT_SQL

# Goes through the sales once for every plan.
WITHDRAWAL_PLANS_SQL = f"""
WITH f AS (SELECT country, product, segment, sum(revenue_usd) AS r, sum(profit_usd) AS p FROM ({DASHBOARD_SALES_FACT_SQL})
           WHERE revenue_usd IS NOT NULL AND profit_usd IS NOT NULL GROUP BY ALL),
plans AS (SELECT * FROM (SELECT DISTINCT country FROM f WHERE country IS NOT NULL UNION ALL SELECT NULL),
          (SELECT DISTINCT product FROM f WHERE product IS NOT NULL UNION ALL SELECT NULL),
          (SELECT DISTINCT segment FROM f WHERE segment IS NOT NULL UNION ALL SELECT NULL)),
t AS (SELECT a.country, a.product, a.segment, coalesce(sum(r), 0) AS revenue, coalesce(sum(p), 0) AS profit
      FROM plans a LEFT JOIN f ON coalesce(f.country <> a.country, true) AND coalesce(f.product <> a.product, true)
        AND coalesce(f.segment <> a.segment, true) GROUP BY ALL)
SELECT country, product, segment, round(revenue, 2) AS revenue, round(profit, 2) AS profit,
  CASE WHEN revenue <> 0 THEN round(profit / revenue, 6) END AS margin,
  round(profit - (SELECT coalesce(sum(p), 0) FROM f), 2) AS profit_gain
FROM t"""

PROFIT_CHANGE_DRIVERS_SQL = f"""
WITH y AS (SELECT country, year(data) AS y, count(*) AS n, sum(gross) AS g, sum(revenue) AS r, sum(revenue_usd) AS u, sum(profit_usd) AS p
           FROM ({DASHBOARD_SALES_FACT_SQL}) WHERE month(data) >= 9 AND year(data) IN (2022, 2023) AND country IS NOT NULL AND gross IS NOT NULL
             AND revenue IS NOT NULL AND revenue_usd IS NOT NULL AND profit_usd IS NOT NULL GROUP BY 1, 2),
j AS (SELECT a.country, a.p AS p0, b.p AS p1, a.n AS n0, b.n AS n1,
        a.g / a.n AS s0, b.g / b.n AS s1, a.r / nullif(a.g, 0) AS d0, b.r / nullif(b.g, 0) AS d1,
        a.u / nullif(a.r, 0) AS x0, b.u / nullif(b.r, 0) AS x1, a.p / nullif(a.u, 0) AS m0, b.p / nullif(b.u, 0) AS m1
      FROM y a JOIN y b ON a.country = b.country AND a.y = 2022 AND b.y = 2023),
k AS (SELECT *, d0 * d1 * x0 * x1 * m0 * m1 IS NOT NULL AS known FROM j)
SELECT country, round(p0, 2) AS profit_2022, round(p1, 2) AS profit_2023,
  CASE WHEN known THEN round((n1 - n0) * s0 * d0 * x0 * m0, 2) END AS sales_effect,
  CASE WHEN known THEN round(n1 * (s1 - s0) * d0 * x0 * m0, 2) END AS size_effect,
  CASE WHEN known THEN round(n1 * s1 * (d1 - d0) * x0 * m0, 2) END AS discount_effect,
  CASE WHEN known THEN round(n1 * s1 * d1 * (x1 - x0) * m0, 2) END AS currency_effect,
  CASE WHEN known THEN round(n1 * s1 * d1 * x1 * (m1 - m0), 2) END AS margin_effect
FROM k"""
