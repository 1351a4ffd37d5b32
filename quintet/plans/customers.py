"""How customers spread over countries, products and months.

Sales are first reduced to one row per customer and group, so that a customer with a
tenth of all rows weighs no more than any other in what follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quintet.functions.dates import month_key
from quintet.functions.numbers import safe_ratio
from quintet.plans.labels import with_label


def withdrawal_impact(sales: DataFrame, labels: DataFrame) -> DataFrame:
    """For every country and product: its customers, those without any other, its revenue,
    and the revenue that the same customers bring elsewhere in the dimension."""
    own = sales.where(F.col("cliente").isNotNull()).groupBy("cliente", "pais", "produto").agg(
        F.sum("valor_total_c_desconto").alias("r")
    )
    own = with_label(with_label(own, labels, "pais", "country"), labels, "produto", "product")
    members = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("member")) for d in ("country", "product")])
    per_customer = (
        own.select("cliente", "r", F.inline(members))
        .where(F.col("member").isNotNull())
        .groupBy("dimension", "cliente", "member")
        .agg(F.coalesce(F.sum("r"), F.lit(0.0)).alias("r"))
    )
    everywhere = Window.partitionBy("dimension", "cliente")  # a customer's countries or products
    spread = per_customer.select("*", F.count(F.lit(1)).over(everywhere).alias("members"), F.sum("r").over(everywhere).alias("all"))
    per_member = spread.groupBy("dimension", "member").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("members") == 1).alias("sole_customers"),
        F.sum("r").alias("revenue"),
        F.sum(F.when(F.col("members") > 1, F.col("all") - F.col("r")).otherwise(0.0)).alias("other_revenue"),
    )
    total = F.sum("revenue").over(Window.partitionBy("dimension"))
    return per_member.withColumn("exposed_share", safe_ratio(F.col("revenue") + F.col("other_revenue"), total))


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Customers by the month of their first purchase: how many buy again each number of
    months later, and what they bring. Refunds (a negative gross amount) are no purchases."""
    gross = F.col("valor_total")
    bought = sales.where(F.col("cliente").isNotNull() & F.col("data").isNotNull() & (gross.isNull() | (gross >= 0)))
    monthly = bought.groupBy("cliente", F.trunc("data", "month").alias("month")).agg(F.sum("valor_total_c_desconto").alias("r"))
    placed = monthly.withColumn("first", F.min("month").over(Window.partitionBy("cliente")))
    months = (F.year("month") - F.year("first")) * 12 + F.month("month") - F.month("first")
    grouped = placed.groupBy(month_key(F.col("first")).alias("cohort"), months.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("r").alias("revenue")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return grouped.select(
        "cohort", "months_since", "customers", size.alias("cohort_size"), (F.col("customers") / size).alias("retention"), "revenue"
    )
