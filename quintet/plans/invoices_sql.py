r"""DuckDB SQL stating what the jobs on the invoice ledger return."""

REFUND_RECONCILIATION_SQL = """
WITH l AS (SELECT DISTINCT line_id, reverses_line_id, data, CASE WHEN NOT isnan(valor_total_c_desconto) THEN valor_total_c_desconto END AS amount
           FROM invoice_lines),
s AS (SELECT * FROM l WHERE reverses_line_id IS NULL AND coalesce(amount, 0) >= 0),
r AS (SELECT l.line_id, l.reverses_line_id, l.data, s.line_id AS sale_line_id, -l.amount AS refunded, s.amount AS sale_amount, s.data AS sold
      FROM l LEFT JOIN s ON s.line_id = l.reverses_line_id WHERE l.reverses_line_id IS NOT NULL OR l.amount < 0),
t AS (SELECT a.*, round(sale_amount - coalesce((SELECT sum(b.refunded) FROM r b
        WHERE b.sale_line_id = a.sale_line_id AND (b.data, b.line_id) <= (a.data, a.line_id)), 0), 2) AS remaining FROM r a)
SELECT line_id, sale_line_id, refunded, sale_amount, remaining,
  CASE WHEN reverses_line_id IS NULL THEN 'no_reference' WHEN sale_line_id IS NULL THEN 'unknown_sale'
    WHEN refunded IS NULL OR sale_amount IS NULL THEN 'missing_amount' WHEN data < sold THEN 'before_sale'
    WHEN remaining < 0 THEN 'over_refunded' ELSE 'ok' END AS outcome
FROM t"""

# Tries every set of products.
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH RECURSIVE b AS (SELECT invoice_id, list(DISTINCT lower(trim(produto, ' '))) AS items FROM invoice_lines
  WHERE produto IS NOT NULL AND reverses_line_id IS NULL AND NOT coalesce(valor_total_c_desconto < 0, false) GROUP BY 1),
p AS (SELECT DISTINCT unnest(items) AS p FROM b),
sets AS (SELECT [p] AS items, p AS last FROM p UNION ALL SELECT list_append(items, p), p FROM sets JOIN p ON p > last),
c AS (SELECT sets.items, count(*) AS n FROM sets JOIN b ON list_has_all(b.items, sets.items) GROUP BY 1),
f AS (SELECT items, n, unnest(items) AS also_bought FROM c WHERE len(items) > 1 AND n * 100 >= (SELECT count(*) FROM b)),
g AS (SELECT *, list_filter(items, lambda x: x <> also_bought) AS bought, (SELECT count(*) FROM b) AS total FROM f)
SELECT g.bought, also_bought, g.n AS invoices, g.n / total AS support, g.n / c.n AS confidence, g.n / c.n / (one.n / total) AS lift
FROM g JOIN c ON c.items = g.bought JOIN c one ON one.items = [also_bought]"""
