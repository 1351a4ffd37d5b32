"""The fact table behind the dashboard, and growth corrected for inflation.

Lookups (labels, rates, inflation) are small tables with one row for each key, so that
a missing one never drops a sale and a repeated one never doubles it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quintet.contracts import SALES_COUNTRY_CURRENCY
from quintet.functions.numbers import safe_ratio
from quintet.plans.labels import with_label
from quintet.plans.recovery import recover_sales

#: English names of the sales countries in the indicator panel, by label.
PANEL_COUNTRIES = {
    "brasil": "brazil", "argentina": "argentina", "uruguai": "uruguay", "chile": "chile", "eua": "united states",
}


def _looked_up(mapping: dict[str, str], key: Column) -> Column:
    return F.try_element_at(F.create_map(*[F.lit(x) for pair in mapping.items() for x in pair]), key)


def yearly_inflation(indicators: DataFrame) -> DataFrame:
    """(country, year, inflation) of the sales countries from the cleaned indicator panel,
    by sales label; the largest value if there are several."""
    labels = {english: label for label, english in PANEL_COUNTRIES.items()}
    return (
        indicators.select(_looked_up(labels, F.col("country")).alias("country"), F.col("ano").alias("year"), "inflação_média_%")
        .where(F.col("country").isNotNull())
        .groupBy("country", "year")
        .agg(F.max("inflação_média_%").alias("inflation"))
    )


def sales_fact(raw: DataFrame, labels: DataFrame, rates: DataFrame, inflation: DataFrame) -> DataFrame:
    """Every distinct landed sale once, with recovered amounts, one label for each country,
    segment and product, and its amounts in local currency and US dollars.

    ``labels`` comes from :func:`quintet.plans.labels.unify_labels`, ``rates`` is the current
    rate table and ``inflation`` the result of :func:`yearly_inflation`."""
    sales = recover_sales(raw.dropDuplicates())
    for column, name in (("pais", "country"), ("tipos_de_clientes", "segment"), ("produto", "product")):
        sales = with_label(sales, labels, column, name)
    sales = sales.withColumn("currency", _looked_up(SALES_COUNTRY_CURRENCY, F.col("country")))
    quoted = rates.where(F.col("base") == "USD").select(
        F.col("data").alias("rate_month"), F.col("moeda").alias("rate_currency"), F.col("taxa").alias("quoted")
    )
    month = F.date_format("data", "yyyy-MM-01") == F.col("rate_month")
    yearly = inflation.withColumnsRenamed({"country": "inflation_country", "year": "inflation_year"})
    year = F.year("data") == F.col("inflation_year")
    joined = sales.join(quoted, month & (F.col("currency") == F.col("rate_currency")), "left").join(
        yearly, year & (F.col("country") == F.col("inflation_country")), "left"
    )
    rate = F.when(F.col("currency") == "USD", F.lit(1.0)).otherwise(F.col("quoted"))
    return joined.select(
        "data", "cliente", "country", "segment", "product", F.col("valor_total").alias("gross"), F.col("desconto").alias("discount"),
        F.col("valor_total_c_desconto").alias("revenue"), F.col("custo_total").alias("cost"), F.col("lucro").alias("profit"),
        "currency", rate.alias("rate"), safe_ratio(F.col("valor_total_c_desconto"), rate).alias("revenue_usd"),
        safe_ratio(F.col("lucro"), rate).alias("profit_usd"), "inflation",
    )


def real_growth_by_country(spark: SparkSession, sales: DataFrame, labels: DataFrame, inflation: DataFrame) -> DataFrame:
    """Revenue of September to December in 2022 and 2023 for each of the five countries,
    its growth, and what is left of it after the inflation of 2023. The months are those
    that both years have."""
    net, year = F.col("valor_total_c_desconto"), F.year("data")
    per_spelling = sales.where(F.month("data").between(9, 12) & year.isin(2022, 2023)).groupBy("pais").agg(
        *[F.sum(F.when(year == y, net)).alias(f"revenue_{y}") for y in (2022, 2023)]
    )
    revenue = with_label(per_spelling, labels, "pais", "country").groupBy("country").agg(
        F.sum("revenue_2022").alias("revenue_2022"), F.sum("revenue_2023").alias("revenue_2023")
    )
    countries = spark.range(1).select(F.explode(F.array(*map(F.lit, PANEL_COUNTRIES))).alias("country"))
    nominal = safe_ratio(F.col("revenue_2023"), F.col("revenue_2022")) - 1
    return (
        countries.join(revenue, "country", "left")
        .join(inflation.where(F.col("year") == 2023).select("country", "inflation"), "country", "left")
        .select(
            "country", "revenue_2022", "revenue_2023", nominal.alias("nominal_growth"), "inflation",
            (safe_ratio(1 + nominal, 1 + F.col("inflation") / 100) - 1).alias("real_growth"),
        )
    )
