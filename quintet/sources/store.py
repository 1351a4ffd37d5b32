"""Versioned result tables on a shared file system.

Every write goes to a new folder ``<root>/<table>/v-<time>-<id>``. Spark's commit
protocol drops a ``_SUCCESS`` marker into that folder only when the whole write
has committed, and the current version is the newest folder carrying the marker.
So a failed or interrupted write leaves the previous version readable, and a
replacement is all-or-nothing. Nothing is deleted: superseded versions stay
until an operator removes them.

The root is a shared folder every executor can reach. By default it is the
session's checkpoint folder (``spark.checkpoint.dir``), which a cluster sets to a
distributed file system.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder. Raises when none is configured."""
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder on a "
            "file system every executor can reach"
        )
    return root.rstrip("/")


class TableStore:
    """Named, versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{shared_root(spark)}/quintet").rstrip("/")
        self.run_id = uuid.uuid4().hex[:8]

    def table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm

    def new_version_dir(self, table: str) -> str:
        return f"{self.table_dir(table)}/v-{time.time_ns():020d}-{self.run_id}-{uuid.uuid4().hex[:6]}"

    def write(
        self, df: DataFrame, table: str, partition_by: Sequence[str] = (), fmt: str = "parquet", options=None
    ) -> str:
        """Write ``df`` as a new version of ``table``; it becomes current once Spark
        has committed it. Returns the version folder.

        Rows of one partition are brought together first, else every task would write a
        small file into each; Spark splits large partitions into files of even size."""
        version_dir = self.new_version_dir(table)
        if partition_by:
            df = df.hint("rebalance", *partition_by)
        writer = df.write.format(fmt).mode("errorifexists").options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(version_dir)
        return version_dir

    def current(self, table: str) -> str | None:
        """Folder of the newest committed version, or None."""
        fs, hpath, jvm = self._fs(self.table_dir(table))
        if not fs.exists(hpath):
            return None
        names = sorted(
            (s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()),
            reverse=True,
        )
        for name in names:
            if name.startswith("v-") and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.table_dir(table)}/{name}/_SUCCESS")):
                return f"{self.table_dir(table)}/{name}"
        return None

    def read(self, table: str, schema=None, fmt: str = "parquet", options=None) -> DataFrame:
        """The current version of ``table``; pass ``schema`` to pin column types
        (partition columns included) instead of inferring them."""
        path = self.current(table)
        if path is None:
            raise FileNotFoundError(f"table {table!r} has no committed version under {self.table_dir(table)}")
        reader = self.spark.read.format(fmt).option("basePath", path).options(**(options or {}))
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(path)

    def replace(self, df: DataFrame, table: str) -> DataFrame:
        """``df`` written as the new version of ``table`` and read back from just that one."""
        return self.spark.read.schema(df.schema).parquet(self.write(df, table))

    def path(self, table: str) -> str:
        """A plain folder under the store for state that manages itself (streaming
        checkpoints and sinks, commit logs)."""
        return self.table_dir(table)
