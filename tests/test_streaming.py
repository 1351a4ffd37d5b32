"""Streaming jobs fed file by file, stopped and restarted: the final results
equal the batch jobs, with no row lost or repeated."""

from __future__ import annotations

from pyspark.sql import functions as F

from quintet.plans import fx, metrics, quality
from quintet.plans.sales import clean_sales
from quintet.sources.tables import read_raw
from quintet.streaming import fx_stream, sales_stream


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def rounded(df):
    return sorted((tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def land(df, folder, parts):
    """Write ``df`` to the landing folder as ``parts`` separate drops."""
    for k in range(parts):
        df.where(F.pmod(F.col("batch_id" if "batch_id" in df.columns else "request_id"), F.lit(parts)) == k).coalesce(1) \
            .write.parquet(f"{folder}/drop-{k}")


def test_clean_sales_stream_with_restart(spark, sf0001, scratch_dir):
    raw = read_raw(spark, sf0001, "billing_raw")
    landing, sink, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/sink", f"{scratch_dir}/ckpt"
    early = raw.where(F.col("batch_id") % 2 == 0)
    land(early, landing, 2)
    sales_stream.run_clean_sales(spark, landing, sink, ckpt, max_files_per_trigger=1)
    assert sales_stream.read_clean_sales_sink(spark, sink).count() == early.count()
    late = raw.where(F.col("batch_id") % 2 == 1)
    land(late, f"{landing}/later", 3)
    sales_stream.run_clean_sales(spark, landing, sink, ckpt, max_files_per_trigger=2)
    sales_stream.run_clean_sales(spark, landing, sink, ckpt)
    got = sales_stream.read_clean_sales_sink(spark, sink)
    assert multiset(got) == multiset(clean_sales(raw).table)


def test_monthly_revenue_stream_matches_batch(spark, sf0001, scratch_dir):
    raw = read_raw(spark, sf0001, "billing_raw")
    landing, results, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/results", f"{scratch_dir}/ckpt"
    land(raw.where(F.col("batch_id") % 2 == 0), landing, 2)
    sales_stream.run_monthly_revenue_by_country(spark, landing, results, ckpt, max_files_per_trigger=1)
    land(raw.where(F.col("batch_id") % 2 == 1), f"{landing}/later", 2)
    sales_stream.run_monthly_revenue_by_country(spark, landing, results, ckpt, max_files_per_trigger=1)
    got = sales_stream.read_monthly_results(spark, results)
    want = metrics.monthly_revenue_by_country(clean_sales(raw).table).select(*got.columns)
    assert rounded(got) == rounded(want)


def test_negative_alerts_stream(spark, sf0001, scratch_dir):
    raw = read_raw(spark, sf0001, "billing_raw")
    landing, sink, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/sink", f"{scratch_dir}/ckpt"
    land(raw, landing, 3)
    sales_stream.run_negative_alerts(spark, landing, sink, ckpt, max_files_per_trigger=1)
    sales_stream.run_negative_alerts(spark, landing, sink, ckpt)
    got = sales_stream.read_alerts_sink(spark, sink)
    assert multiset(got) == multiset(quality.negative_value_report(clean_sales(raw).table))


def test_fx_stream_latest_fetch_wins_in_any_arrival_order(spark, sf001, scratch_dir):
    responses = read_raw(spark, sf001, "fx_responses")
    landing, rates, rejects, ckpt = (f"{scratch_dir}/{n}" for n in ("landing", "rates", "rejects", "ckpt"))
    newest_first = responses.where(F.col("run_id") >= 2)
    oldest_last = responses.where(F.col("run_id") < 2)
    land(newest_first, landing, 2)
    fx_stream.run_fx_latest_rates(spark, landing, rates, rejects, ckpt, max_files_per_trigger=1)
    land(oldest_last, f"{landing}/later", 2)
    fx_stream.run_fx_latest_rates(spark, landing, rates, rejects, ckpt, max_files_per_trigger=1)
    assert multiset(fx_stream.read_rates(spark, rates)) == multiset(fx.fx_rates_upsert(responses))
    assert fx_stream.read_rejects(spark, rejects).count() == fx.rejected_responses(responses).count()


def test_stream_stopped_mid_flight_resumes_exactly_once(spark, sf0001, scratch_dir):
    import time

    raw = read_raw(spark, sf0001, "billing_raw")
    landing, sink, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/sink", f"{scratch_dir}/ckpt"
    land(raw, landing, 6)
    query = sales_stream.run_clean_sales(spark, landing, sink, ckpt, available_now=False, max_files_per_trigger=1)
    deadline = time.time() + 120
    while time.time() < deadline and len([p for p in query.recentProgress if p["numInputRows"] > 0]) < 2:
        time.sleep(0.5)
    query.stop()
    partial = sales_stream.read_clean_sales_sink(spark, sink).count()
    assert 0 < partial <= raw.count()
    sales_stream.run_clean_sales(spark, landing, sink, ckpt)
    assert multiset(sales_stream.read_clean_sales_sink(spark, sink)) == multiset(clean_sales(raw).table)
