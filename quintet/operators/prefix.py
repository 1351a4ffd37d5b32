"""Distributed running totals over a global order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, order: Sequence[Column], value: str, prefix: str = "running") -> DataFrame:
    """Add ``position`` (1-based place in ``order``), ``{prefix}_{value}`` (sum of
    ``value`` over all rows up to and including this one), ``before_{value}`` (the
    same sum over the rows strictly before) and ``total_{value}`` (the sum over all
    rows) to every row.

    ``order`` must be a total order (unique keys) for the result to be
    deterministic. The work is spread out: a range-partitioned sort, one tiny
    aggregate of per-partition totals (one row per partition), a broadcast of
    their offsets, and a running sum inside each sorted partition. No task ever
    holds more than one range partition.
    """
    total_col = f"{prefix}_{value}"
    before_col = f"before_{value}"
    grand_col = f"total_{value}"
    ranked = (
        df.orderBy(*order)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__seq", F.monotonically_increasing_id())
    )
    # Partition numbers are used twice; a second sort could cut the ranges elsewhere.
    ranked = ranked.checkpoint(eager=True)
    per_part = ranked.groupBy("__part").agg(F.sum(value).alias("__psum"), F.count(F.lit(1)).alias("__pcount"))
    # Windows over the per-partition table: one row per range partition.
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "__part",
        F.coalesce(F.sum("__psum").over(before), F.lit(0)).alias("__offset_sum"),
        F.coalesce(F.sum("__pcount").over(before), F.lit(0)).alias("__offset_count"),
        F.sum("__psum").over(Window.partitionBy()).alias(grand_col),
    )
    within = Window.partitionBy("__part").orderBy("__seq").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("__part").orderBy("__seq").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range partition: a bounded broadcast.
    return (
        ranked.join(F.broadcast(offsets), "__part")
        .withColumn("position", (F.col("__offset_count") + F.row_number().over(within)).cast("bigint"))
        .withColumn(total_col, F.col("__offset_sum") + F.sum(value).over(within))
        .withColumn(before_col, F.col("__offset_sum") + F.coalesce(F.sum(value).over(earlier), F.lit(0)))
        .drop("__part", "__seq", "__offset_sum", "__offset_count")
    )
