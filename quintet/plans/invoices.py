"""What the numbered lines of the invoice ledger tell: refunds and the sales they
reverse, and products that are bought together.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quintet.functions.text import tidy

#: Share of the invoices that must hold a set of products.
MIN_SHARE = 0.01


def is_refund() -> Column:
    """Whether a line takes money back: a negative amount, or a sale that it names."""
    return F.coalesce(F.col("valor_total_c_desconto") < 0, F.lit(False)) | F.col("reverses_line_id").isNotNull()


def reconcile_refunds(lines: DataFrame) -> DataFrame:
    """Every refund with the sale that it reverses, what is left of that sale after it, and
    the first thing that is wrong with it, or 'ok'.

    Lines with one ``line_id`` are copies and count once; a NaN amount is missing. The
    refunds of a sale are added up by day first, then within each day, so that a sale with
    very many refunds is spread over tasks."""
    own = lines.select(
        "line_id", "reverses_line_id", "data", F.nanvl("valor_total_c_desconto", F.lit(None)).alias("valor_total_c_desconto")
    )
    # Copies are equal, so they can be parted into sales and refunds before they are counted once.
    sales = own.where(~is_refund()).dropDuplicates(["line_id"]).select(
        F.col("line_id").alias("sale_line_id"), F.col("valor_total_c_desconto").alias("sale_amount"), F.col("data").alias("sold")
    )
    refunds = own.where(is_refund()).dropDuplicates(["line_id"]).select(
        "line_id", "reverses_line_id", "data", F.to_date("data").alias("day"), (-F.col("valor_total_c_desconto")).alias("refunded")
    )
    tied = refunds.join(sales, F.col("reverses_line_id") == F.col("sale_line_id"), "left").checkpoint()

    days = Window.partitionBy("sale_line_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        tied.where(F.col("sale_line_id").isNotNull())
        .groupBy("sale_line_id", "day")
        .agg(F.sum("refunded").alias("of_day"))
        .select(F.col("sale_line_id").alias("__sale"), F.col("day").alias("__day"), F.sum("of_day").over(days).alias("before"))
    )
    # Refunds without a sale have nothing to add up and stay apart by their own number.
    group = Window.partitionBy("sale_line_id", "day", F.when(F.col("sale_line_id").isNull(), F.col("line_id")))
    so_far = F.sum("refunded").over(group.orderBy("data", "line_id").rowsBetween(Window.unboundedPreceding, 0))
    added = tied.withColumn("so_far", so_far).join(
        earlier, (F.col("sale_line_id") == F.col("__sale")) & (F.col("day") == F.col("__day")), "left"
    )
    taken = F.coalesce("before", F.lit(0.0)) + F.coalesce("so_far", F.lit(0.0))
    outcome = (
        F.when(F.col("reverses_line_id").isNull(), "no_reference")
        .when(F.col("sale_line_id").isNull(), "unknown_sale")
        .when(F.col("refunded").isNull() | F.col("sale_amount").isNull(), "missing_amount")
        .when(F.col("data") < F.col("sold"), "before_sale")
        .when(F.col("remaining") < 0, "over_refunded")
        .otherwise("ok")
    )
    return added.withColumn("remaining", F.round(F.col("sale_amount") - taken, 2)).select(
        "line_id", "sale_line_id", "refunded", "sale_amount", "remaining", outcome.alias("outcome")
    )


def products_bought_together(lines: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """For every set of two or more products that at least ``min_share`` of the invoices
    hold together, and each product in it: how often it is bought along with the others.

    A product counts once per invoice; refunds are left out. ``lift`` above 1 means that the
    others make the product more likely."""
    baskets = (
        lines.where(F.col("produto").isNotNull() & ~is_refund()).groupBy("invoice_id").agg(F.collect_set(tidy(F.col("produto"))).alias("items"))
    )
    # The miner rounds the least count up; the exact share is tested on its results.
    model = FPGrowth(minSupport=min_share * (1 - 1e-9), minConfidence=0.0).fit(baskets)
    counts = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("invoices"))
    rules = model.associationRules.where(F.col("support") >= min_share).withColumn(
        "items", F.array_sort(F.concat("antecedent", "consequent"))
    )
    return rules.join(counts, "items").select(
        F.array_sort("antecedent").alias("bought"), F.col("consequent")[0].alias("also_bought"), "invoices", "support", "confidence", "lift"
    )
