"""Shards of bounded size by extendible hashing.

A directory is indexed by the leading bits of a row's hash. All rows start in one
bucket; only a bucket over the byte limit splits, on one more bit, so shards have
different depths and stay as few as the limit allows. The byte sums of all
prefixes come from one histogram over the directory's cells, so the splits need
no pass over the rows per bit.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quintet.llm.stored import stored

#: Hash bits taken from the key; the last bits tell copies of one key apart.
KEY_BITS = 40
#: Directory bits beyond those that evenly filled shards would need.
SPARE_BITS = 4
#: Directory bits a further round adds below cells that are still too large.
STEP_BITS = 8


def _code(key: Column) -> Column:
    copies = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), KEY_BITS)
    spread = F.xxhash64(key).bitwiseAND(F.lit(-1 << (64 - KEY_BITS)))
    return spread.bitwiseOR(copies)


def _top(code: Column, bits: int) -> Column:
    """The leading ``bits`` of a 64-bit code."""
    return F.lit(0).cast("long") if bits == 0 else F.shiftrightunsigned(code, 64 - bits)


def _buckets(rows: DataFrame, base: int, depth: int, limit: int) -> DataFrame:
    """Buckets (depth, prefix, bytes, rows) below ``base`` bits that fit while their parent doesn't."""
    cells = rows.groupBy(_top(F.col("code"), depth).alias("cell")).agg(
        F.sum("n_bytes").alias("bytes"), F.count("*").alias("rows")
    )
    nodes = (
        cells.select(F.explode(F.sequence(F.lit(base), F.lit(depth))).alias("depth"), "cell", "bytes", "rows")
        .groupBy("depth", F.expr(f"shiftrightunsigned(cell, {depth} - depth)").alias("prefix"))
        .agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))
        .withColumn("fits", (F.col("bytes") <= limit) | (F.col("rows") == 1))
    )
    parents = nodes.where(~F.col("fits")).select(
        (F.col("depth") + 1).alias("depth"), F.col("prefix").alias("above")
    )
    below = nodes.where("fits").withColumn("above", F.shiftrightunsigned("prefix", 1))
    split = below.join(parents, ["depth", "above"], "left_semi")
    return split.unionByName(below.where(F.col("depth") == base)).drop("above", "fits")


def assign_shards(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_bytes: int = 128 << 20
) -> DataFrame:
    """The shard of every row: doc_id, n_bytes, shard (its hash prefix in bits; one
    bucket for all is the empty string), depth, shard_bytes and shard_rows.

    No shard holds more than ``max_bytes`` of UTF-8 text unless it is a single
    longer document. Null texts count as 0 bytes, null ids hash like any key,
    and copies of one key spread over several shards once a shard is full. Rows that
    agree in all 64 bits and don't fit together get a shard each, with a row number
    as 64 further bits.
    """
    rows = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)).cast("long").alias("n_bytes"),
            _code(F.col(id_col)).alias("code"),
        ),
        "shard_sizes",
    )
    total = rows.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    base, depth = 0, min(KEY_BITS, SPARE_BITS + math.ceil(math.log2(max(1, total / max_bytes))))
    todo, done = rows, []
    while True:
        buckets = stored(_buckets(todo, base, depth, max_bytes), "shard_buckets")
        # The directory: every cell of ``depth`` bits points at its bucket.
        directory = buckets.select(
            F.explode(
                F.expr(
                    f"sequence(shiftleft(prefix, {depth} - depth), "
                    f"shiftleft(prefix, {depth} - depth) + (shiftleft(1L, {depth} - depth) - 1))"
                )
            ).alias("cell"),
            F.when(F.col("depth") == 0, "").otherwise(F.expr("lpad(bin(prefix), depth, '0')")).alias("shard"),
            "depth", F.col("bytes").alias("shard_bytes"), F.col("rows").alias("shard_rows"),
        )
        keyed = todo.withColumn("cell", _top(F.col("code"), depth))
        done.append(keyed.join(directory, "cell").select("doc_id", "n_bytes", "shard", "depth", "shard_bytes", "shard_rows"))
        settled = buckets.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
        if settled == todo.count():
            break
        todo = stored(keyed.join(directory, "cell", "left_anti").drop("cell"), "shard_sizes")
        if depth == 64:  # no bit is left to part these rows, so each has a shard of its own
            number = F.lpad(F.bin(F.monotonically_increasing_id()), 64, "0")
            done.append(
                todo.select(
                    "doc_id", "n_bytes", F.concat(F.lpad(F.bin("code"), 64, "0"), number).alias("shard"),
                    F.lit(128).alias("depth"), F.col("n_bytes").alias("shard_bytes"), F.lit(1).cast("long").alias("shard_rows"),
                )
            )
            break
        base, depth = depth + 1, min(64, depth + STEP_BITS)
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out
