"""Approximate answers that stay cheap at any scale, and sampling."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintet.plans.row_ids import uniform, with_row_ids
from quintet.plans.sales import clean_sales


def approx_distinct_customers_by_country(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per country. Each task keeps a
    fixed-size sketch per country, so memory does not grow with the customers;
    ``rsd`` 0.01 keeps the relative error well inside 5%."""
    return (
        sales.where(F.col("cliente").isNotNull())
        .groupBy(F.col("pais").alias("country"))
        .agg(F.approx_count_distinct("cliente", rsd).alias("distinct_customers"))
    )


def approx_net_amount_quantiles_by_product(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of the net amount per
    product (Greenwald–Khanna summaries merged across tasks; rank error at most
    n / accuracy)."""
    q = F.percentile_approx("valor_total_c_desconto", [0.5, 0.9], accuracy)
    agg = (
        sales.where(F.col("valor_total_c_desconto").isNotNull())
        .groupBy(F.col("produto").alias("product"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    )
    return agg.select("product", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_heavy_customers(sales: DataFrame, share: float = 0.02, capacity: int = 10_000) -> DataFrame:
    """Customers holding at least ``share`` of all rows, from one frequent-items
    sketch per task instead of an exact count per customer. With ``capacity``
    tracked customers an estimate is off by at most 3.5·N/capacity; keeping
    estimates at or above 0.75·share·N returns every customer at or above share·N
    and none below half of it (capacity must be at least 14/share)."""
    if capacity < 14 / share:
        raise ValueError("capacity must be at least 14/share for the output guarantee")
    found = sales.agg(
        F.count("*").alias("total"),
        F.expr(f"approx_top_k(cliente, {min(capacity, math.ceil(2 / share))}, {capacity})").alias("top"),
    )
    return (
        found.select("total", F.inline("top").alias("cliente", "estimated_rows"))
        .where(F.col("cliente").isNotNull() & (F.col("estimated_rows") >= F.lit(0.75 * share) * F.col("total")))
        .select("cliente", F.col("estimated_rows").cast("bigint").alias("estimated_rows"))
    )


def stratified_sales_sample(raw: DataFrame, fraction: float = 0.01, seed: int = 20220901) -> DataFrame:
    """Each landed row kept independently with probability ``fraction``, then cleaned; every
    country is sampled at the same rate. The draw depends on the row's own values and the
    seed alone, so the sample is the same however the rows are split into files."""
    kept = with_row_ids(raw).where(uniform(F.concat(F.col("row_id"), F.lit(f":{seed}"))) < fraction)
    return clean_sales(kept.select(*raw.columns)).table.select("pais", "produto", "data", "valor_total_c_desconto", "lucro")
