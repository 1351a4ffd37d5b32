"""Models over the monthly series and the customer base."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quintet.functions.numbers import safe_ratio
from quintet.contracts import PERIOD_END
from quintet.plans.metrics import monthly_revenue_by_country
from quintet.plans.sales import sales_for_period


def _month_index(month) -> Column:
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int") - 24265


def monthly_revenue_forecast(sales: DataFrame, horizon: int = 3, z: float = 1.96) -> DataFrame:
    """Revenue forecast for the ``horizon`` months after the analysis period, from each
    country's least-squares linear trend over its months in the period, with a band
    of ``z`` residual standard errors. Countries with fewer than three months have
    NULL for all of these. The fit runs as windows over each country's monthly rows (a
    calendar-bounded set), so the sales are aggregated once.

    Output: country, month, forecast_revenue, lower, upper, months_used, slope.
    """
    points = (
        monthly_revenue_by_country(sales_for_period(sales))
        .where(F.col("revenue").isNotNull())
        .select("country", _month_index(F.col("month")).cast("double").alias("x"), F.col("revenue").alias("y"))
    )
    series = Window.partitionBy("country")
    fitted = points.select(
        "country",
        "x",
        "y",
        F.count(F.lit(1)).over(series).alias("n"),
        F.regr_slope("y", "x").over(series).alias("slope"),
        F.regr_intercept("y", "x").over(series).alias("intercept"),
        F.regr_sxx("y", "x").over(series).alias("sxx"),
        F.avg("x").over(series).alias("mean_x"),
    )
    model = (
        fitted.groupBy("country", "n", "slope", "intercept", "sxx", "mean_x")
        .agg(F.sum(F.pow(F.col("y") - (F.col("intercept") + F.col("slope") * F.col("x")), 2)).alias("sse"))
    )
    enough = F.col("n") >= 3
    ahead = model.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    x = _month_index(F.lit(PERIOD_END)) - 1 + F.col("step")
    se = F.sqrt(F.col("sse") / F.greatest(F.col("n") - 2, F.lit(1)) * (1 + 1 / F.col("n") + F.pow(x - F.col("mean_x"), 2) / F.nullif("sxx", F.lit(0.0))))
    forecast = F.col("intercept") + F.col("slope") * x
    month_no = x.cast("int") + 24265 - 1
    month = F.format_string("%04d-%02d", F.floor(month_no / 12).cast("int"), (month_no % 12 + 1).cast("int"))
    return ahead.select(
        "country",
        month.alias("month"),
        F.when(enough, forecast).alias("forecast_revenue"),
        F.when(enough, forecast - F.lit(z) * se).alias("lower"),
        F.when(enough, forecast + F.lit(z) * se).alias("upper"),
        F.col("n").cast("bigint").alias("months_used"),
        F.when(enough, F.col("slope")).alias("slope"),
    )


def final_revenue_estimate(sales: DataFrame, first_month: str = "2022-09", last_month: str = "2023-12") -> DataFrame:
    """What each month's revenue will be once its late sales have landed, judged at the end
    of ``last_month``: what is known by then, times the growth that older months showed from
    the same age on. ``actual`` and ``error`` tell how good the estimate was.

    Sales are added up by month and age, in months, at which they landed. All that follows
    runs on one row per month."""
    start, end = (int(m[:4]) * 12 + int(m[5:]) - 1 for m in (first_month, last_month))
    months = end - start + 1

    def number(ts: str) -> Column:
        return F.year(ts) * 12 + F.month(ts) - 1

    age = F.least(F.greatest(number("loaded_at") - number("data"), F.lit(0)), F.lit(months))
    landed = (
        sales.where(number("data").between(start, end))
        .groupBy(number("data").alias("no"), age.alias("age"))
        .agg(F.sum("valor_total_c_desconto").alias("r"))
    )
    ages = range(months)
    by_month = landed.groupBy("no").agg(
        F.sum("r").alias("all"), *[F.sum(F.when(F.col("age") <= a, F.col("r"))).alias(f"by_{a}") for a in ages]
    )
    spine = sales.sparkSession.range(start, end + 1).select(F.col("id").cast("int").alias("no"))
    known = spine.join(by_month, "no", "left").fillna(0.0)
    reached = F.lit(end) - F.col("no")  # the age that a month has reached
    every = Window.partitionBy()  # one row per month

    def growth(a: int) -> Column:
        older = [F.sum(F.when(reached > a, F.col(f"by_{b}"))).over(every) for b in (a + 1, a)]
        return F.coalesce(safe_ratio(*older), F.lit(1.0))

    grown = known.select("*", *[growth(a).alias(f"growth_{a}") for a in ages[:-1]])
    estimate = so_far = F.array(*[F.col(f"by_{a}") for a in ages])[reached]
    for a in ages[:-1]:
        estimate = estimate * F.when(reached <= a, F.col(f"growth_{a}")).otherwise(1.0)
    month = F.format_string("%04d-%02d", F.floor(F.col("no") / 12).cast("int"), (F.col("no") % 12 + 1).cast("int"))
    return grown.select(month.alias("month"), so_far.alias("known"), estimate.alias("estimate"), F.col("all").alias("actual")).withColumn(
        "error", F.round(safe_ratio(F.col("estimate"), F.col("actual")) - 1, 4)
    )


def customer_features(sales: DataFrame) -> DataFrame:
    """Per customer: revenue, margin, rows (purchase frequency), discount_rate,
    months_active and main segment. Aggregates only; the hot customer is one row
    per task before the shuffle."""
    agg = (
        sales.where(F.col("cliente").isNotNull())
        .groupBy("cliente")
        .agg(
            F.sum("valor_total_c_desconto").alias("revenue"),
            F.sum("lucro").alias("profit"),
            F.sum("valor_total").alias("gross"),
            F.sum("desconto").alias("discount"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.date_format("data", "yyyy-MM")).alias("months_active"),
            F.mode("tipos_de_clientes").alias("segment"),
        )
    )
    return agg.select(
        "cliente",
        "segment",
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
        safe_ratio(F.col("profit"), F.col("revenue")).alias("margin"),
        F.col("rows").cast("bigint").alias("rows"),
        safe_ratio(F.col("discount"), F.col("gross")).alias("discount_rate"),
        F.col("months_active").cast("bigint").alias("months_active"),
    )


def _clip(c: Column) -> Column:
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.coalesce(c, F.lit(0.0))))


def customer_value_clusters(sales: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Group customers by buying behaviour with k-means (Spark MLlib) over
    standardized features: log revenue, margin, log purchase count and discount
    rate. Margins and rates are clipped to [-1, 1] so a tiny refund-dominated
    customer cannot become its own cluster. Output: one row per customer with its
    cluster and features; none without sales."""
    # k-means passes over the features many times; a reliable checkpoint computes
    # the customer aggregation once and cuts the lineage back to the sales scan.
    feats = customer_features(sales).checkpoint(eager=True)
    if feats.isEmpty():
        return feats.select("cliente", F.lit(0).alias("cluster"), "segment", "revenue", "margin", "rows", "discount_rate", "months_active")
    prepared = feats.select(
        "*",
        F.log1p(F.greatest(F.col("revenue"), F.lit(0.0))).alias("f_revenue"),
        _clip(F.col("margin")).alias("f_margin"),
        F.log1p(F.col("rows").cast("double")).alias("f_rows"),
        _clip(F.col("discount_rate")).alias("f_discount"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["f_revenue", "f_margin", "f_rows", "f_discount"], outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(prepared)
    return model.transform(prepared).select(
        "cliente", F.col("cluster").cast("int").alias("cluster"), "segment", "revenue", "margin", "rows",
        "discount_rate", "months_active",
    )
