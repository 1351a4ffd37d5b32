"""Data-quality reports over the raw and cleaned sales tables.

All reports are single-scan where possible: rules are evaluated per row and
exploded, never computed as one filtered pass per rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintet.contracts import AUDIT_COLUMNS, PERIOD_END, PERIOD_START, PORTUGUESE_MONTHS, SALES_AMOUNTS, SALES_CONTRACT
from quintet.functions.dates import month_key
from quintet.functions.text import tidy
from quintet.operators.audit import negative_rows, smallest_per_rule
from quintet.operators.columns import contract_cast, normalize_columns, quoted
from quintet.operators.profile import null_profile

CAST_COLUMNS = ("valor_total", "desconto", "valor_total_c_desconto", "custo_total", "lucro", "data", "ano")


def sales_null_profile(raw: DataFrame) -> DataFrame:
    """Missing values per column of the export as landed, before any cast."""
    return null_profile(normalize_columns(raw))


def cast_loss_report(raw: DataFrame) -> DataFrame:
    """Per cast column: present raw values and how many of them the cast loses.
    One aggregate pass computes all fourteen counts; seven rows come out."""
    df = normalize_columns(raw)
    fields = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for c in CAST_COLUMNS:
        typed = contract_cast(quoted(c), fields[c], SALES_CONTRACT[c])
        aggs.append(F.count_if(quoted(c).isNotNull()).alias(f"p_{c}"))
        aggs.append(F.count_if(quoted(c).isNotNull() & typed.isNull()).alias(f"l_{c}"))
    wide = df.agg(*aggs)
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"p_{c}").alias("present"), F.col(f"l_{c}").alias("lost")) for c in CAST_COLUMNS]
    )
    return wide.select(F.inline(pairs)).select(
        "column_name", F.col("present").cast("bigint"), F.col("lost").cast("bigint")
    )


NEGATIVE_REPORT_COLUMNS = ("pais", "produto", "tipos_de_clientes", "valor_total", "lucro", "data")


def negative_value_report(sales: DataFrame) -> DataFrame:
    """Rows with valor_total < 0 (rule 'valor_total') and rows with lucro < 0 (rule
    'lucro'); a row breaking both appears twice. Nothing is removed from sales."""
    return negative_rows(sales, AUDIT_COLUMNS, keep=NEGATIVE_REPORT_COLUMNS)


def violation_sample(sales: DataFrame, n: int = 20) -> DataFrame:
    """The n most negative rows per audit rule, for a person to inspect."""
    negatives = negative_rows(sales, AUDIT_COLUMNS, keep=list(AUDIT_COLUMNS) + ["pais", "produto", "data"])
    return smallest_per_rule(negatives, AUDIT_COLUMNS, n, keep=["pais", "produto", "data"])


def quarantine_reasons(sales: DataFrame) -> DataFrame:
    """Cleaned sales with ``reasons``: the sorted distinct rules a row breaks
    (bad_amount, bad_date, missing_country, missing_product); empty when usable."""
    bad_amount = F.lit(False)
    for c in SALES_AMOUNTS:
        bad_amount = bad_amount | F.col(c).isNull()
    rules = F.array(
        F.when(bad_amount, F.lit("bad_amount")),
        F.when(F.col("data").isNull(), F.lit("bad_date")),
        F.when(F.col("pais").isNull() | (F.col("pais") == ""), F.lit("missing_country")),
        F.when(F.col("produto").isNull() | (F.col("produto") == ""), F.lit("missing_product")),
    )
    return sales.withColumn("reasons", F.array_sort(F.array_distinct(F.array_compact(rules))))


QUARANTINE_COLUMNS = ("pais", "produto", "data", "valor_total", "lucro", "batch_id", "reasons")


def quarantined_sales(sales: DataFrame) -> DataFrame:
    return quarantine_reasons(sales).where(F.size("reasons") > 0).select(*QUARANTINE_COLUMNS)


def amount_identity_check(sales: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Rows whose amounts do not add up: 'net' = gross − discount − net and
    'profit' = net − cost − profit, failing when the difference exceeds half a
    cent."""
    complete = sales
    for c in SALES_AMOUNTS:
        complete = complete.where(F.col(c).isNotNull())
    net_diff = F.col("valor_total") - F.col("desconto") - F.col("valor_total_c_desconto")
    profit_diff = F.col("valor_total_c_desconto") - F.col("custo_total") - F.col("lucro")
    checks = F.array_compact(
        F.array(
            F.when(F.abs(net_diff) > tolerance, F.struct(F.lit("net").alias("check"), net_diff.alias("difference"))),
            F.when(F.abs(profit_diff) > tolerance, F.struct(F.lit("profit").alias("check"), profit_diff.alias("difference"))),
        )
    )
    keep = [*SALES_AMOUNTS, "pais", "produto"]
    return (
        complete.select(checks.alias("__failed"), *keep)
        .where(F.size("__failed") > 0)
        .select(F.inline("__failed"), *keep)
    )


def date_label_mismatch(sales: DataFrame) -> DataFrame:
    """Rows whose ``ano`` or ``mes`` label disagrees with ``data``. ``mes`` may be the
    Portuguese month name or the month number without a leading zero."""
    names = F.array(*[F.lit(m) for m in PORTUGUESE_MONTHS])
    dated = sales.where(F.col("data").isNotNull())
    month_name = F.element_at(names, F.month("data"))
    year = F.year("data")
    ano_bad = F.col("ano").isNotNull() & (F.col("ano") != year)
    mes_bad = (
        F.col("mes").isNotNull()
        & (F.col("mes") != "")
        & (F.col("mes") != month_name)
        & (F.col("mes") != F.month("data").cast("string"))
    )
    fields = F.array_compact(
        F.array(
            F.when(mes_bad, F.struct(F.lit("mes").alias("field"), month_name.alias("expected"))),
            F.when(ano_bad, F.struct(F.lit("ano").alias("field"), year.cast("string").alias("expected"))),
        )
    )
    return (
        dated.select(fields.alias("__f"), "data", "mes", "ano")
        .where(F.size("__f") > 0)
        .select(F.inline("__f"), "data", "mes", "ano")
        .select("field", "data", "mes", "ano", "expected")
    )


def out_of_period_sales(sales: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    outside = sales.where((F.col("data") < F.to_timestamp(F.lit(start))) | (F.col("data") >= F.to_timestamp(F.lit(end))))
    return outside.groupBy(month_key(F.col("data")).alias("month"), "pais").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("valor_total_c_desconto").alias("revenue")
    )


def duplicate_sales_rows(raw: DataFrame) -> DataFrame:
    """Raw rows occurring more than once, with their number of copies. Grouping on
    every column compares text by code points and NULL equal to NULL; partial
    aggregation folds copies that share a task before the shuffle."""
    cols = list(raw.columns)
    return raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


LABEL_COLUMNS = ("tipos_de_clientes", "pais", "produto")


def label_variant_report(raw: DataFrame) -> DataFrame:
    """Every raw spelling of segment, country and product with its cleaned form and
    row count. Labels are few, so partial aggregation shrinks the shuffle to a
    handful of rows per task."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in LABEL_COLUMNS])
    exploded = normalize_columns(raw).select(F.inline(pairs)).where(F.col("raw_value").isNotNull())
    counts = exploded.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("column_name", "raw_value", tidy(F.col("raw_value")).alias("clean_value"), "rows")


DAY_MICROS = 86_400_000_000


def late_arrival_report(sales: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per sale month: rows, rows landing more than ``late_after_days`` after the
    sale, the largest delay in whole days, and when the month was last touched.
    Both times are compared as local wall-clock times."""
    dated = sales.where(F.col("data").isNotNull())
    delay = F.timestamp_diff("MICROSECOND", F.col("data").cast("timestamp_ntz"), F.col("loaded_at"))
    return dated.groupBy(month_key(F.col("data")).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > late_after_days * DAY_MICROS).alias("late_rows"),
        F.floor(F.max(delay) / DAY_MICROS).cast("bigint").alias("max_delay_days"),
        F.max("loaded_at").alias("landed_by"),
    )


def batch_load_audit(sales: DataFrame) -> DataFrame:
    """One line per landed batch: time, size, sale-date range, undated rows and
    rows with an unreadable amount."""
    any_bad = F.lit(False)
    for c in SALES_AMOUNTS:
        any_bad = any_bad | F.col(c).isNull()
    return sales.groupBy("batch_id").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("rows"),
        F.min("data").alias("min_data"),
        F.max("data").alias("max_data"),
        F.count_if(F.col("data").isNull()).alias("undated"),
        F.count_if(any_bad).alias("amount_errors"),
    )
