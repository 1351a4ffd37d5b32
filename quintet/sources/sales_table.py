"""One cleaned sales table that a batch load, a stream and a full refresh all write.

Rows lie in ``data/commit=<name>``; a record in ``log/<name>``, written after them, says
which landing batches they hold. Data without a finished record don't count, so each
write takes effect wholly or not at all, and nothing is overwritten or deleted.

A batch belongs to the writer that recorded it first: if two writers append the same
batch at once, readers see it once. A refresh takes the place of all records that it
found when it began, and batches that others add meanwhile stay.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quintet.operators.joins import join_on_keys

RECORD = (
    "batch_id bigint, loaded_at timestamp_ntz, rows bigint, commit string, owner string, writer string, replaced string"
)


def batch_sizes(sales: DataFrame) -> DataFrame:
    """One row per landing batch in ``sales``: batch_id, the first and the last (loaded_at)
    time its rows landed, and rows."""
    return sales.groupBy("batch_id").agg(
        F.min("loaded_at").alias("first"), F.max("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("rows")
    )


class SalesTable:
    """The table under ``root``, whose rows have ``schema`` (as in SQL) with batch_id and loaded_at."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def _committed(self) -> list[str]:
        """Names of the finished records, oldest first."""
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.root}/log")
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(folder):
            return []
        names = (s.getPath().getName() for s in fs.listStatus(folder))
        return sorted(n for n in names if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.root}/log/{n}/_SUCCESS")))

    def _records(self, names: list[str]) -> DataFrame:
        if not names:
            return self.spark.createDataFrame([], RECORD)
        return self.spark.read.schema(RECORD).parquet(*[f"{self.root}/log/{n}" for n in names])

    def _current(self) -> list[str]:
        """The last refresh and the records that it doesn't replace."""
        names = self._committed()
        refreshes = [n for n in names if n.endswith("-refresh")]
        if not refreshes:
            return names
        replaced = {r.replaced for r in self._records(refreshes[-1:]).where("replaced is not null").select("replaced").collect()}
        return [n for n in names if n == refreshes[-1] or n not in replaced | set(refreshes)]

    @staticmethod
    def _owned(records: DataFrame) -> DataFrame:
        """The records of each batch's owner: a refresh, or else whoever recorded it first."""
        batches = records.where("replaced is null")
        first = F.min(F.struct((F.col("writer") != "refresh").alias("later"), "commit", "owner"))
        owners = batches.groupBy("batch_id").agg(first["owner"].alias("owner"))
        return join_on_keys(batches, owners, ["batch_id", "owner"], "left_semi")

    def batches(self) -> DataFrame:
        """batch_id, loaded_at, rows and writer of every batch in the table."""
        return self._summary(self._current())

    def appended(self) -> DataFrame:
        """The same for all batches ever appended, whether a refresh has replaced them or not."""
        return self._summary([n for n in self._committed() if not n.endswith("-refresh")])

    def _summary(self, names: list[str]) -> DataFrame:
        return self._owned(self._records(names)).groupBy("batch_id").agg(
            F.max("loaded_at").alias("loaded_at"), F.sum("rows").alias("rows"), F.first("writer").alias("writer")
        )

    def read(self) -> DataFrame:
        """The latest complete version of the table."""
        names = self._current()
        if not names:
            return self.spark.createDataFrame([], self.schema)
        data = self.spark.read.schema(f"{self.schema}, commit string").option("basePath", f"{self.root}/data").parquet(
            *[f"{self.root}/data/commit={n}" for n in names]
        )
        if len(names) == 1:  # after a refresh, say: all batches of a lone commit are its own
            return data.drop("commit")
        valid = self._owned(self._records(names)).select("batch_id", "commit")
        return join_on_keys(data, valid, ["batch_id", "commit"], "left_semi").drop("commit")

    def _commit(self, rows: DataFrame, writer: str, owner: str | None = None, replaced: list[str] | None = None, key: str = "",
                batches: DataFrame | None = None) -> None:
        name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}{key}-{writer}"
        rows.write.mode("errorifexists").parquet(f"{self.root}/data/commit={name}")
        if batches is None:
            batches = batch_sizes(self.spark.read.schema(self.schema).parquet(f"{self.root}/data/commit={name}"))
        record = batches.select(
            "batch_id", "loaded_at", "rows", F.lit(name).alias("commit"), F.lit(owner or name).alias("owner"), F.lit(writer).alias("writer"),
            F.lit(None).cast("string").alias("replaced"),
        )
        if replaced:
            empty = [(None, None, None, name, owner or name, writer, r) for r in replaced]
            record = record.unionByName(self.spark.createDataFrame(empty, RECORD))
        record.write.mode("errorifexists").parquet(f"{self.root}/log/{name}")

    def append_batches(self, rows: DataFrame, writer: str = "batch_load", batches: DataFrame | None = None) -> None:
        """Append whole batches in one commit. ``batches`` are the :func:`batch_sizes` of
        ``rows``, if known; else the written rows are read again for them."""
        self._commit(rows, writer, batches=batches)

    def append_epoch(self, rows: DataFrame, stream: str, epoch: int, writer: str = "stream") -> None:
        """Append a stream's micro-batch without the batches that others have brought.
        ``stream`` names its saved progress; an epoch that is replayed after a stop
        changes nothing. A landing batch may come in several micro-batches."""
        key = f"-{stream}-{epoch}"
        if any(n.endswith(f"{key}-{writer}") for n in self._committed()):
            return
        others = self._owned(self._records(self._current())).where(F.col("owner") != stream).select("batch_id").distinct()
        self._commit(join_on_keys(rows, others, ["batch_id"], "left_anti"), writer, owner=stream, key=key)

    def refresh(self, rows: DataFrame, batches: DataFrame | None = None) -> None:
        """Replace the table's content by ``rows``; ``batches`` as for :meth:`append_batches`."""
        self._commit(rows, "refresh", replaced=self._committed(), batches=batches)
