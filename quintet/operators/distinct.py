"""Distinct rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintet.operators.columns import quoted
from quintet.operators.ranking import top_n_per_group


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of all rows that are equal in every column, NULL equal to NULL.

    Meant for wide tables with few copies. A plain ``dropDuplicates`` first gathers the
    distinct rows of each input split in memory, which is nearly the whole split. Here rows
    are shuffled as they are read, and equal ones are brought together by sorting each
    shuffle partition. All copies of one row meet in one task.

    Rows are sorted by a hash first, so that few comparisons look at the columns."""
    values = [quoted(c) for c in df.columns]
    hashed = df.repartition(*values).withColumn("__hash", F.xxhash64(*values))
    return top_n_per_group(hashed, ["__hash", *df.columns], F.col("__hash"), 1, ties=False).drop("__hash")
