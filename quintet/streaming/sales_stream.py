"""Streaming jobs over landed sales files."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quintet.contracts import AUDIT_COLUMNS
from quintet.functions.dates import month_key
from quintet.functions.numbers import safe_ratio
from quintet.operators.audit import negative_rows
from quintet.operators.joins import join_on_keys
from quintet.plans.quality import NEGATIVE_REPORT_COLUMNS
from quintet.plans.sales import SALES_COLUMNS, SALES_SCHEMA, clean_sales
from quintet.sources.sales_table import SalesTable
from quintet.sources.tables import read_raw_stream
from quintet.streaming.snapshots import finish, snapshot_before, write_snapshot

MONTHLY_SCHEMA = "month string, country string, rows bigint, revenue double, cost double, profit double"


def _run(writer, available_now: bool, timeout_s: float | None, interval: str = "1 second"):
    """Start the query: process what has landed and stop (``available_now``), or
    keep running on a processing-time trigger until stopped."""
    trigger = {"availableNow": True} if available_now else {"processingTime": interval}
    query = writer.trigger(**trigger).start()
    if available_now:
        finish(query, timeout_s)
    return query


def _cleaned_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None) -> DataFrame:
    return clean_sales(read_raw_stream(spark, landing, "billing_raw", max_files_per_trigger)).table


def run_clean_sales(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    timeout_s: float | None = None,
):
    """Clean sales files as they land and append them to the shared sales table at ``sink``.
    Each micro-batch is one commit of that table, so readers never see a part of it and a
    restart from ``checkpoint`` neither loses nor repeats rows. Batches that another writer
    has brought are left out. Returns the streaming query."""
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]

    def append(rows: DataFrame, epoch: int) -> None:
        # Cleaned here, so that only the rows that the table lacks are.
        cleaned = clean_sales(rows).table.select(*SALES_COLUMNS)
        SalesTable(rows.sparkSession, sink, SALES_SCHEMA).append_epoch(cleaned, stream, epoch)

    landed = read_raw_stream(spark, landing, "billing_raw", max_files_per_trigger)
    return _run(landed.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint), available_now, timeout_s)


def read_clean_sales_sink(spark: SparkSession, sink: str) -> DataFrame:
    return SalesTable(spark, sink, SALES_SCHEMA).read().select(*SALES_COLUMNS)


def run_negative_alerts(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    timeout_s: float | None = None,
):
    """One alert row per (landed row, broken rule) for refunds (valor_total < 0)
    and loss-making rows (lucro < 0), appended exactly once."""
    alerts = negative_rows(_cleaned_stream(spark, landing, max_files_per_trigger), AUDIT_COLUMNS, keep=NEGATIVE_REPORT_COLUMNS)
    writer = (
        alerts.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(writer, available_now, timeout_s)


def read_alerts_sink(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select("rule", *NEGATIVE_REPORT_COLUMNS)


def run_monthly_revenue_by_country(
    spark: SparkSession,
    landing: str,
    results: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    timeout_s: float | None = None,
):
    """Keep (month, country) revenue, cost and profit current as sales land.

    The running aggregate lives in the query's state store (no watermark: a
    sale landing months late still updates its month); each micro-batch's
    changed groups are upserted into a snapshot table at ``results``."""
    cleaned = _cleaned_stream(spark, landing, max_files_per_trigger).where(F.col("data").isNotNull())
    agg = cleaned.groupBy(month_key(F.col("data")).alias("month"), F.col("pais").alias("country")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("valor_total_c_desconto").alias("revenue"),
        F.sum("custo_total").alias("cost"),
        F.sum("lucro").alias("profit"),
    )

    def upsert(changed: DataFrame, epoch: int) -> None:
        session = changed.sparkSession
        previous = snapshot_before(session, results, MONTHLY_SCHEMA, epoch)
        changed = changed.select("month", "country", F.col("rows").cast("bigint"), "revenue", "cost", "profit").persist()
        if previous is None:
            merged = changed
        else:
            kept = join_on_keys(previous, changed.select("month", "country"), ["month", "country"], "left_anti")
            merged = kept.unionByName(changed)
        write_snapshot(session, results, epoch, merged.repartition(1))
        changed.unpersist()

    writer = agg.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _run(writer, available_now, timeout_s)


def read_monthly_results(spark: SparkSession, results: str) -> DataFrame:
    snap = snapshot_before(spark, results, MONTHLY_SCHEMA)
    if snap is None:
        snap = spark.createDataFrame([], MONTHLY_SCHEMA)
    return snap.withColumn("margin", safe_ratio(F.col("profit"), F.col("revenue")))
