"""Small result tables maintained by streaming upserts.

Each micro-batch writes a complete new snapshot to its own new folder
``<root>/v-<epoch>-<attempt>``; the newest committed snapshot (with Spark's
``_SUCCESS`` marker) is current. Replaying an epoch after a restart finds a
committed snapshot for it and does nothing, so upserts are exactly-once, and a
crashed attempt only leaves an uncommitted folder that readers skip. Only
tables whose size is bounded by their key space (months x countries, months x
currencies) are kept this way.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def committed(spark: SparkSession, root: str) -> dict[int, str]:
    """Epoch to folder of its committed snapshot."""
    fs, jvm = _fs(spark, root)
    base = jvm.org.apache.hadoop.fs.Path(root)
    if not fs.exists(base):
        return {}
    out: dict[int, str] = {}
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if name.startswith("v-") and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root}/{name}/_SUCCESS")):
            out.setdefault(int(name.split("-")[1]), f"{root}/{name}")
    return out


def snapshot_before(spark: SparkSession, root: str, schema: str, epoch: int | None = None) -> DataFrame | None:
    """The newest committed snapshot older than ``epoch`` (any, when None)."""
    done = committed(spark, root)
    keys = sorted(e for e in done if epoch is None or e < epoch)
    if not keys:
        return None
    return spark.read.schema(schema).parquet(done[keys[-1]])


def write_snapshot(spark: SparkSession, root: str, epoch: int, df: DataFrame) -> None:
    if epoch in committed(spark, root):
        return
    df.write.mode("errorifexists").parquet(f"{root}/v-{epoch:012d}-{uuid.uuid4().hex[:8]}")


def finish(query, timeout_s: float | None) -> None:
    """Wait until a query has processed what had landed. A table left partial by a
    timeout must not pass for finished, so that stops the query and raises."""
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"stream not finished after {timeout_s} s; a restart resumes from its checkpoint")
