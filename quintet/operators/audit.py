"""Negative-value audit: report rows, remove nothing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintet.operators.columns import quoted
from quintet.operators.ranking import top_n_per_group


def negative_rows(df: DataFrame, columns: Sequence[str], keep: Sequence[str] | None = None) -> DataFrame:
    """One output row per (row, rule) where the rule's column is below zero. The rule
    is the column name. NULL and NaN never match. Columns absent from ``df`` are
    skipped, so a table without the audited columns reports nothing. One scan:
    each row explodes into the rules it breaks."""
    present = [c for c in columns if c in df.columns]
    keep = list(df.columns) if keep is None else list(keep)
    if not present:
        return df.select(F.lit(None).cast("string").alias("rule"), *[quoted(c) for c in keep]).limit(0)
    # NaN < 0 is false in Spark, so NaN never matches.
    rules = F.array_compact(F.array(*[F.when(quoted(c) < 0, F.lit(c)) for c in present]))
    return (
        df.select(rules.alias("__rules"), *[quoted(c) for c in keep])
        .where(F.size("__rules") > 0)
        .select(F.explode("__rules").alias("rule"), *[quoted(c) for c in keep])
    )


def smallest_per_rule(
    negatives: DataFrame, columns: Sequence[str], n: int = 20, keep: Sequence[str] = ()
) -> DataFrame:
    """For each rule, the n matching rows with the smallest value in the rule's
    column. Output: rule, value, then ``keep``."""
    value = None
    for c in columns:
        value = F.when(F.col("rule") == c, quoted(c)) if value is None else value.when(F.col("rule") == c, quoted(c))
    candidates = negatives.select("rule", value.alias("value"), *[quoted(k) for k in keep])
    return top_n_per_group(candidates, ["rule"], F.col("value").asc(), n, ties=False).select(
        "rule", "value", *[quoted(k) for k in keep]
    )
