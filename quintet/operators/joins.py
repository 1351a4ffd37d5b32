"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintet.operators.columns import quoted


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (a NULL label is an ordinary
    group), keeping one copy of each key column. Spark plans ``<=>`` as a hash or
    sort-merge join on the keys, and broadcasts a side only when its estimated
    size is under ``spark.sql.autoBroadcastJoinThreshold``."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = quoted(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "semi", "left_anti", "anti"):
        return joined
    if how in ("left", "inner", "left_outer"):
        return joined.drop(*[f"__r_{k}" for k in keys])
    out = joined
    for k in keys:
        out = out.withColumn(k, F.coalesce(quoted(k), F.col(f"__r_{k}"))).drop(f"__r_{k}")
    return out
