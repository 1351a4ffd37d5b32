"""Calendar generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def month_spine(spark: SparkSession, start: str, end: str, name: str = "month") -> DataFrame:
    """Every month start in the inclusive range [start, end] as 'yyyy-MM-dd' text.
    A start in mid-month rolls forward to the next month start."""
    first = F.trunc(F.to_date(F.lit(start)), "month")
    months = F.sequence(first, F.to_date(F.lit(end)), F.expr("INTERVAL 1 MONTH"))
    return (
        spark.range(1)
        .select(F.explode(months).alias("d"))
        .where(F.col("d") >= F.to_date(F.lit(start)))
        .select(F.date_format("d", "yyyy-MM-dd").alias(name))
    )


def months_covering(df: DataFrame, ts_column: str, name: str = "month") -> DataFrame:
    """Every month start ('yyyy-MM-dd') from the month of the earliest to that of
    the latest non-NULL ``ts_column`` value. One aggregate, then a generator."""
    bounds = df.agg(F.min(ts_column).alias("lo"), F.max(ts_column).alias("hi")).where(F.col("lo").isNotNull())
    months = F.sequence(F.trunc(F.to_date("lo"), "month"), F.trunc(F.to_date("hi"), "month"), F.expr("INTERVAL 1 MONTH"))
    return bounds.select(F.explode(months).alias("d")).select(F.date_format("d", "yyyy-MM-dd").alias(name))
