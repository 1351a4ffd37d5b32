"""Lasting identities for rows that have no key.

A row is known by its values; equal rows are copies and numbered. So neither the order of
rows nor their split into files changes an identity, and rows landing later leave the
others as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quintet.operators.columns import quoted

#: Copies of one row that a task writes out in one go; more are spread over tasks.
COPIES_AT_ONCE = 65_536


def uniform(text: Column) -> Column:
    """A number from 0 (included) to 1 (excluded) that depends on ``text`` alone, with the
    52 leading bits of its digest."""
    return F.conv(F.substring(F.sha2(text, 256), 1, 13), 16, 10).cast("double") / float(1 << 52)


def with_row_ids(df: DataFrame) -> DataFrame:
    """``df`` with ``copy`` (1, 2, ... among equal rows), ``row_id`` (text that no other row
    has) and ``draw``, a random number from 0 to 1.

    Copies are counted before the shuffle and written out again after it."""
    values = [quoted(c) for c in df.columns]
    counted = df.groupBy(*values).agg(F.count(F.lit(1)).alias("__n"))
    few = counted.where(F.col("__n") <= COPIES_AT_ONCE).select(*values, F.lit(1).cast("long").alias("__from"), F.col("__n").alias("__to"))
    starts = F.sequence(F.lit(1).cast("long"), F.col("__n"), F.lit(COPIES_AT_ONCE).cast("long"))
    many = (
        counted.where(F.col("__n") > COPIES_AT_ONCE)
        .select(*values, "__n", F.explode(starts).alias("__from"))
        .select(*values, "__from", F.least("__n", F.col("__from") + COPIES_AT_ONCE - 1).alias("__to"))
        .repartition("__from")
    )
    numbered = few.unionByName(many).select(*values, F.explode(F.sequence("__from", "__to")).alias("copy"))
    # A JSON array keeps NULL and text apart, and one value from the next.
    digest = F.sha2(F.to_json(F.array(*[v.cast("string") for v in values])), 256)
    identified = numbered.withColumn("row_id", F.concat_ws("-", digest, "copy"))
    return identified.withColumn("draw", uniform(F.col("row_id")))
