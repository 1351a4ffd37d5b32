r"""DuckDB SQL stating what the data-quality reports return."""

from __future__ import annotations

from quintet.plans.sales_sql import CLEAN_SALES_SQL, SALE_TIMESTAMP_SQL, over_sales

SALES_NULL_PROFILE_SQL = """SELECT
  count(*) FILTER (WHERE tipos_de_clientes IS NULL) AS tipos_de_clientes,
  count(*) FILTER (WHERE pais IS NULL) AS pais,
  count(*) FILTER (WHERE produto IS NULL) AS produto,
  count(*) FILTER (WHERE valor_total IS NULL) AS valor_total,
  count(*) FILTER (WHERE desconto IS NULL) AS desconto,
  count(*) FILTER (WHERE valor_total_c_desconto IS NULL) AS valor_total_c_desconto,
  count(*) FILTER (WHERE custo_total IS NULL) AS custo_total,
  count(*) FILTER (WHERE lucro IS NULL) AS lucro,
  count(*) FILTER (WHERE data IS NULL) AS data,
  count(*) FILTER (WHERE mes IS NULL) AS mes,
  count(*) FILTER (WHERE ano IS NULL) AS ano,
  count(*) FILTER (WHERE cliente IS NULL) AS cliente,
  count(*) FILTER (WHERE observacoes IS NULL) AS observacoes,
  count(*) FILTER (WHERE batch_id IS NULL) AS batch_id,
  count(*) FILTER (WHERE loaded_at IS NULL) AS loaded_at
FROM billing_raw"""


def _loss(c: str, cleaned: str) -> str:
    return (
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE r.{c} IS NOT NULL) AS present, "
        f"count(*) FILTER (WHERE r.{c} IS NOT NULL AND {cleaned} IS NULL) AS lost FROM billing_raw r"
    )


def _amount_expr(c: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim(r.{c}, ' '), '-?[0-9]+(\\.[0-9]+)?') THEN CAST(trim(r.{c}, ' ') AS DOUBLE) END)"


CAST_LOSS_REPORT_SQL = "\nUNION ALL\n".join(
    [_loss(c, _amount_expr(c)) for c in ("valor_total", "desconto", "valor_total_c_desconto", "custo_total", "lucro")]
    + [
        _loss("data", "(" + SALE_TIMESTAMP_SQL.replace("data", "r.data") + ")"),
        _loss("ano", "(CASE WHEN regexp_full_match(r.ano, '[0-9]+') THEN TRY_CAST(r.ano AS INTEGER) END)"),
    ]
)

NEGATIVE_VALUE_REPORT_SQL = over_sales("""
SELECT 'valor_total' AS rule, pais, produto, tipos_de_clientes, valor_total, lucro, data FROM s WHERE valor_total < 0
UNION ALL
SELECT 'lucro' AS rule, pais, produto, tipos_de_clientes, valor_total, lucro, data FROM s WHERE lucro < 0""")

SALES_VALIDATION_QUARANTINE_SQL = over_sales("""
, t AS (
  SELECT pais, produto, data, valor_total, lucro, batch_id,
    list_filter([
      CASE WHEN valor_total IS NULL OR desconto IS NULL OR valor_total_c_desconto IS NULL OR custo_total IS NULL
                OR lucro IS NULL THEN 'bad_amount' END,
      CASE WHEN data IS NULL THEN 'bad_date' END,
      CASE WHEN pais IS NULL OR pais = '' THEN 'missing_country' END,
      CASE WHEN produto IS NULL OR produto = '' THEN 'missing_product' END], lambda x: x IS NOT NULL) AS reasons
  FROM s)
SELECT * FROM t WHERE len(reasons) > 0""")

AMOUNT_IDENTITY_CHECK_SQL = over_sales("""
, c AS (SELECT * FROM s WHERE valor_total IS NOT NULL AND desconto IS NOT NULL AND valor_total_c_desconto IS NOT NULL
                            AND custo_total IS NOT NULL AND lucro IS NOT NULL)
SELECT * FROM (
  SELECT 'net' AS "check", valor_total - desconto - valor_total_c_desconto AS difference,
         valor_total, desconto, valor_total_c_desconto, custo_total, lucro, pais, produto FROM c
  UNION ALL
  SELECT 'profit' AS "check", valor_total_c_desconto - custo_total - lucro AS difference,
         valor_total, desconto, valor_total_c_desconto, custo_total, lucro, pais, produto FROM c)
WHERE abs(difference) > 0.005""")

DATE_LABEL_MISMATCH_SQL = over_sales("""
, d AS (SELECT data, mes, ano,
               ['janeiro','fevereiro','março','abril','maio','junho','julho','agosto','setembro','outubro','novembro',
                'dezembro'][month(data)] AS month_name
        FROM s WHERE data IS NOT NULL)
SELECT 'mes' AS field, data, mes, ano, month_name AS expected FROM d
WHERE mes IS NOT NULL AND mes <> '' AND mes <> month_name AND mes <> CAST(month(data) AS VARCHAR)
UNION ALL
SELECT 'ano' AS field, data, mes, ano, CAST(year(data) AS VARCHAR) AS expected FROM d
WHERE ano IS NOT NULL AND ano <> year(data)""")

OUT_OF_PERIOD_SALES_SQL = over_sales("""
SELECT strftime(data, '%Y-%m') AS month, pais, count(*) AS rows, sum(valor_total_c_desconto) AS revenue
FROM s WHERE data < TIMESTAMP '2022-09-01 00:00:00' OR data >= TIMESTAMP '2024-01-01 00:00:00'
GROUP BY 1, 2""")

DUPLICATE_SALES_ROWS_SQL = """SELECT *, count(*) AS copies FROM billing_raw
GROUP BY ALL HAVING count(*) >= 2"""

LABEL_VARIANT_REPORT_SQL = """SELECT column_name, raw_value, lower(trim(raw_value, ' ')) AS clean_value, count(*) AS rows
FROM (SELECT 'tipos_de_clientes' AS column_name, tipos_de_clientes AS raw_value FROM billing_raw
      UNION ALL SELECT 'pais', pais FROM billing_raw
      UNION ALL SELECT 'produto', produto FROM billing_raw)
WHERE raw_value IS NOT NULL
GROUP BY 1, 2"""

LATE_ARRIVAL_REPORT_SQL = over_sales("""
SELECT strftime(data, '%Y-%m') AS month, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(data) > 7 * 86400000000) AS late_rows,
       CAST(floor(max(epoch_us(loaded_at) - epoch_us(data)) / 86400000000) AS BIGINT) AS max_delay_days,
       max(loaded_at) AS landed_by
FROM s WHERE data IS NOT NULL GROUP BY 1""")

BATCH_LOAD_AUDIT_SQL = over_sales("""
SELECT batch_id, max(loaded_at) AS loaded_at, count(*) AS rows, min(data) AS min_data, max(data) AS max_data,
       count(*) FILTER (WHERE data IS NULL) AS undated,
       count(*) FILTER (WHERE valor_total IS NULL OR desconto IS NULL OR valor_total_c_desconto IS NULL
                        OR custo_total IS NULL OR lucro IS NULL) AS amount_errors
FROM s GROUP BY 1""")

VIOLATION_SAMPLE_CHECK_SQL = over_sales("""
SELECT rule, value FROM (
  SELECT rule, value, row_number() OVER (PARTITION BY rule ORDER BY value) AS n FROM (
    SELECT 'valor_total' AS rule, valor_total AS value FROM s WHERE valor_total < 0
    UNION ALL SELECT 'lucro', lucro FROM s WHERE lucro < 0))
WHERE n <= 20""")

CLEAN_SALES_SQL = CLEAN_SALES_SQL

SALES_DEDUP_SQL = CLEAN_SALES_SQL.replace("FROM billing_raw", "FROM (SELECT DISTINCT * FROM billing_raw)")

SALES_FOR_PERIOD_SQL = over_sales(
    "SELECT * FROM s WHERE data >= TIMESTAMP '2022-09-01 00:00:00' AND data < TIMESTAMP '2024-01-01 00:00:00'"
)

MONTH_SPINE_SQL = over_sales("""
SELECT strftime(d, '%Y-%m-%d') AS month
FROM (SELECT unnest(generate_series(date_trunc('month', min(data)), max(data), INTERVAL 1 MONTH)) AS d FROM s)""")
