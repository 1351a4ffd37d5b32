"""Structured Streaming jobs: the cleaners and reports kept up to date as landed
files arrive.

Every job reads a landing folder with the file stream source, keeps its
progress in a checkpoint folder, and writes through an exactly-once path (the
file sink's commit log, or per-epoch idempotent upserts in ``foreachBatch``),
so it can be stopped and restarted at any point without losing or repeating
rows. No job drops late rows: sales land up to hundreds of days after their
sale date and still count.
"""

from quintet.streaming.fx_stream import run_fx_latest_rates
from quintet.streaming.sales_stream import run_clean_sales, run_monthly_revenue_by_country, run_negative_alerts

__all__ = ["run_clean_sales", "run_fx_latest_rates", "run_monthly_revenue_by_country", "run_negative_alerts"]
