"""Streaming merge of exchange-rate responses into the current rate table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quintet.plans import fx
from quintet.sources.tables import read_raw_stream
from quintet.streaming.snapshots import committed, finish, snapshot_before, write_snapshot

RATES_SCHEMA = "data string, base string, moeda string, taxa double, fetched_at timestamp_ntz, request_id bigint"
REJECTS_SCHEMA = (
    "request_id bigint, run_id bigint, request_date string, status int, outcome string, fetched_at timestamp_ntz"
)


def run_fx_latest_rates(
    spark: SparkSession,
    landing: str,
    rates: str,
    rejects: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    timeout_s: float | None = None,
):
    """Triage responses as they land, merge accepted quotes into the rate table
    at ``rates`` (latest fetch wins per month, base and currency, whatever the
    arrival order) and append rejected responses to ``rejects``. Both outputs
    are written once per epoch, so replays after a restart change nothing."""
    responses = read_raw_stream(spark, landing, "fx_responses", max_files_per_trigger)

    def merge(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()
        current = snapshot_before(session, rates, RATES_SCHEMA, epoch)
        incoming = fx.fx_rates_upsert(batch)
        merged = fx.merge_rates(current, incoming) if current is not None else incoming
        write_snapshot(session, rejects, epoch, fx.rejected_responses(batch))
        write_snapshot(session, rates, epoch, merged.repartition(1))
        batch.unpersist()

    writer = responses.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        finish(query, timeout_s)
    return query


def read_rates(spark: SparkSession, rates: str) -> DataFrame:
    snap = snapshot_before(spark, rates, RATES_SCHEMA)
    return snap if snap is not None else spark.createDataFrame([], RATES_SCHEMA)


def read_rejects(spark: SparkSession, rejects: str) -> DataFrame:
    """All rejected responses (each epoch's rejects are its own snapshot)."""
    folders = list(committed(spark, rejects).values())
    if not folders:
        return spark.createDataFrame([], REJECTS_SCHEMA)
    return spark.read.schema(REJECTS_SCHEMA).parquet(*folders)
