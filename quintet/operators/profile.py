"""Null profiles: how many values of each column are missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quintet.operators.columns import quoted


def _missing(field: T.StructField) -> Column:
    c = quoted(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_profile_metrics(df: DataFrame) -> list[Column]:
    """One bigint aggregate per column, named after it, counting NULLs (and NaNs for
    float and double columns). Usable with ``agg`` or ``DataFrame.observe``."""
    return [F.count_if(_missing(f)).alias(f.name) for f in df.schema.fields]


def null_profile(df: DataFrame) -> DataFrame:
    """Exactly one row with a same-named bigint per column. An empty string is not
    missing. Empty input gives zeros. Partial aggregation runs per partition, so
    only one small row per task crosses the shuffle."""
    return df.agg(*null_profile_metrics(df))


def null_profile_long(df: DataFrame, table_name: str) -> DataFrame:
    """The profile as rows: table_name, column_name, missing, rows."""
    wide = df.agg(*null_profile_metrics(df), F.count(F.lit(1)).alias("__rows"))
    names = [f.name for f in df.schema.fields]
    return (
        wide.unpivot(["__rows"], [quoted(n) for n in names], "column_name", "missing")
        .select(
            F.lit(table_name).alias("table_name"),
            F.col("column_name"),
            F.col("missing").cast("bigint").alias("missing"),
            F.col("__rows").cast("bigint").alias("rows"),
        )
    )
