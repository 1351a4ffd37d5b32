"""Top-N per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quintet.operators.columns import quoted


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Column, n: int, *, ties: bool = True, rank_name: str | None = None
) -> DataFrame:
    """Rows of each ``by`` group within the top ``n`` by ``order``.

    With ``ties=True`` the rank is 1 + the number of rows ordered strictly before
    (SQL ``rank``), and every row with rank <= n is kept, so ties can give more
    than n rows. With ``ties=False`` exactly min(n, group size) rows are kept and
    ties at the cut are broken arbitrarily.

    The filter on the rank lets Spark keep only each partition's own top ``n`` of a
    group before the shuffle, so a large group never meets in one task.
    """
    name = rank_name or "__rank"
    place = F.rank() if ties else F.row_number()
    top = df.withColumn(name, place.over(Window.partitionBy(*[quoted(b) for b in by]).orderBy(order))).where(F.col(name) <= n)
    return top if rank_name else top.drop(name)


def top_ties(df: DataFrame, measure: str) -> DataFrame:
    """Rows whose ``measure`` equals the largest non-NULL value, all ties included.

    ``df`` must be an aggregated result with a bounded number of groups (countries,
    segments, months): the maximum is a window over all of its rows, computed in
    the same pass as the aggregate instead of a second scan of the input."""
    best = F.max(quoted(measure)).over(Window.partitionBy())
    return df.withColumn("__best", best).where(quoted(measure) == F.col("__best")).drop("__best")
