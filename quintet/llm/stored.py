"""Intermediate tables: results that several later steps read are written once to
the session's shared folder, so that a lost executor costs no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quintet.sources.store import TableStore


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared folder and read back."""
    spark = df.sparkSession
    path = TableStore(spark).write(df, f"llm/{name}")
    return spark.read.schema(df.schema).parquet(path)
