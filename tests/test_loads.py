"""Writing jobs: versioned store, partitioned export round trip, validation split
and the restartable batch-by-batch load."""

from __future__ import annotations

from pyspark.sql import functions as F

from quintet.plans import loads
from quintet.plans.quality import quarantine_reasons
from quintet.plans.sales import SALES_COLUMNS, clean_sales
from quintet.sources.store import TableStore
from quintet.sources.tables import read_raw


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_store_keeps_previous_version_until_new_one_commits(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.write(spark.range(3), "t")
    first = store.current("t")
    store.write(spark.range(5), "t")
    assert store.current("t") != first
    assert store.read("t").count() == 5
    assert spark.read.parquet(first).count() == 3


def test_export_round_trip_keeps_names_types_and_rows(spark, sf0001, scratch_dir):
    sales = clean_sales(read_raw(spark, sf0001, "billing_raw")).table
    accented = sales.withColumnRenamed("valor_total_c_desconto", "valor_total_c/_desconto").withColumnRenamed("mes", "mês")
    store = TableStore(spark, scratch_dir)
    counts = loads.export_sales_partitions(accented, store, "export")
    back = store.read("export", schema=accented.schema).select(*accented.columns)
    assert back.columns == accented.columns and back.dtypes == accented.dtypes
    assert back.exceptAll(accented).count() == 0 and accented.exceptAll(back).count() == 0
    assert counts.agg(F.sum("rows")).first()[0] == accented.count()


def test_quarantine_split_covers_every_row(spark, sf0001, scratch_dir):
    sales = clean_sales(read_raw(spark, sf0001, "billing_raw")).table
    store = TableStore(spark, scratch_dir)
    quarantined = loads.sales_validation_quarantine(sales, store)
    accepted = store.read("sales_accepted")
    assert accepted.columns == sales.columns
    assert quarantined.count() + accepted.count() == sales.count()
    assert quarantined.where(F.size("reasons") == 0).count() == 0
    expected = quarantine_reasons(sales).where(F.size("reasons") > 0).count()
    assert quarantined.count() == expected


def test_incremental_load_survives_stops(spark, sf0001, scratch_dir):
    raw = read_raw(spark, sf0001, "billing_raw")
    job = loads.IncrementalSalesLoad(spark, f"{scratch_dir}/load", batches_per_commit=40)
    job.run(raw, max_commits=1)
    first = job.commits().count()
    assert first == 40
    job.run(raw, max_commits=2)
    assert job.commits().count() == 120
    done = job.run(raw)
    batches = raw.select("batch_id").distinct().count()
    assert done.count() == batches
    again = job.run(raw)
    assert again.count() == batches
    expected = clean_sales(raw).table
    loaded = job.table(expected.schema).select(*SALES_COLUMNS)
    assert loaded.count() == expected.count()
    assert loaded.exceptAll(expected).count() == 0 and expected.exceptAll(loaded).count() == 0


def test_more_batches_don_t_take_more_reads_of_the_export(spark, scratch_dir):
    columns = "tipos_de_clientes pais produto valor_total desconto valor_total_c_desconto custo_total lucro data mes ano cliente observacoes"
    raw = spark.range(3000).select(
        *[F.lit("1").alias(c) for c in columns.split()],
        F.when(F.col("id") > 0, F.col("id") % 1500).alias("batch_id"),
        F.lit("2023-01-01").cast("timestamp_ntz").alias("loaded_at"),
    )
    job = loads.IncrementalSalesLoad(spark, f"{scratch_dir}/load")
    job.run(raw, max_commits=1)
    assert 0 < job.commits().count() < 1501
    done = job.run(raw)
    assert len(job.target._committed()) <= 1 + job.COMMITS
    expected = raw.groupBy("batch_id").agg(F.max("loaded_at"), F.count("*"))
    assert multiset(done) == multiset(expected)
    assert multiset(job.table().select(*SALES_COLUMNS)) == multiset(clean_sales(raw).table.select(*SALES_COLUMNS))


def test_refresh_writes_four_tables(spark, sf0001, scratch_dir):
    store = TableStore(spark, scratch_dir)
    summary, profiles = loads.refresh_all_tables(spark, sf0001, store)
    counts = dict(summary.collect())
    assert set(counts) == {"sales", "fx_rates", "indicators", "country_currency"}
    assert counts["sales"] == read_raw(spark, sf0001, "billing_raw").count()
    assert store.read("country_currency").count() == counts["country_currency"]
    assert set(profiles["sales"]) == set(read_raw(spark, sf0001, "billing_raw").columns)


def test_csv_export_round_trip(spark, sf0001, scratch_dir):
    sales = clean_sales(read_raw(spark, sf0001, "billing_raw")).table
    store = TableStore(spark, scratch_dir)
    counts = loads.export_sales_partitions(sales, store, "export_csv", fmt="csv")
    back = store.read("export_csv", schema=sales.schema, fmt="csv", options=loads.CSV_OPTIONS).select(*sales.columns)
    assert counts.agg(F.sum("rows")).first()[0] == sales.count()
    assert back.exceptAll(sales).count() == 0 and sales.exceptAll(back).count() == 0


def test_landed_catalogues_and_responses_in_text_formats(spark, sf001, scratch_dir):
    from quintet.plans import fx, geo

    for name in ("country_catalog", "currency_catalog", "currency_lists"):
        df = read_raw(spark, sf001, name)
        arrays = [c for c, t in df.dtypes if t.startswith("array")]
        flat = df.select(*[F.array_join(c, " ").alias(c) if c in arrays else F.col(c) for c in df.columns])
        flat.coalesce(1).write.option("header", True).csv(f"{scratch_dir}/{name}.csv")
    dim_csv = geo.build_country_currency(*(read_raw(spark, scratch_dir, n, "csv") for n in ("country_catalog", "currency_catalog", "currency_lists")))
    dim = geo.build_country_currency(*(read_raw(spark, sf001, n) for n in ("country_catalog", "currency_catalog", "currency_lists")))
    assert multiset(dim_csv) == multiset(dim)
    read_raw(spark, sf001, "fx_responses").write.json(f"{scratch_dir}/fx_responses.json")
    assert multiset(fx.build_fx_rates(read_raw(spark, scratch_dir, "fx_responses", "json"))) == multiset(
        fx.build_fx_rates(read_raw(spark, sf001, "fx_responses"))
    )


def test_strict_cast_fails_on_bad_text(spark):
    from quintet.operators.columns import cast_columns

    df = spark.createDataFrame([("1.234,56",)], "valor_total string")
    assert cast_columns(df, {"valor_total": "double"}).first()[0] is None
    if spark.conf.get("spark.sql.ansi.enabled") == "true":
        import pytest
        from pyspark.errors import PySparkException

        with pytest.raises((PySparkException, Exception)):
            cast_columns(df, {"valor_total": "double"}, strict=True).collect()


def test_rate_table_upserts_runs_in_any_order(spark, sf001, scratch_dir):
    from quintet.plans import fx

    responses = read_raw(spark, sf001, "fx_responses")
    runs = sorted(r[0] for r in responses.select("run_id").distinct().collect())
    forward = loads.RateTable(TableStore(spark, f"{scratch_dir}/a"))
    for run in runs:
        forward.upsert(responses.where(F.col("run_id") == run))
    backward = loads.RateTable(TableStore(spark, f"{scratch_dir}/b"))
    for run in reversed(runs):
        backward.upsert(responses.where(F.col("run_id") == run))
    backward.upsert(responses.where(F.col("run_id") == runs[0]))
    expected = multiset(fx.fx_rates_upsert(responses))
    assert multiset(forward.current()) == expected
    assert multiset(backward.current()) == expected


def test_clean_fx_rates_job_writes_the_table(spark, sf0001, scratch_dir):
    from quintet.plans import fx

    written, profile = loads.clean_fx_rates_job(spark, sf0001, TableStore(spark, scratch_dir))
    expected = fx.clean_fx_rates(read_raw(spark, sf0001, "fx_responses")).table
    assert multiset(written) == multiset(expected)
    assert set(profile) == {"request_id", "data", "base", "moeda", "taxa"}


def test_metrics_from_the_stored_table_equal_metrics_from_the_export(spark, sf0001, scratch_dir):
    from quintet.plans import metrics
    from quintet.plans.sales import clean_sales_job, stored_sales

    store = TableStore(spark, scratch_dir)
    clean_sales_job(spark, sf0001, store)
    from_store = stored_sales(store)
    from_raw = clean_sales(read_raw(spark, sf0001, "billing_raw")).table
    for job in (metrics.monthly_kpis, metrics.country_exit_scorecard, metrics.customer_concentration):
        a = sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in job(from_store).collect()), key=str)
        b = sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in job(from_raw).collect()), key=str)
        assert a == b
    plan = from_store.where(F.col("ano") == 2023)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ano" in plan


def test_cleaning_stores_its_reports(spark, sf0001, scratch_dir):
    from quintet.plans.quality import sales_null_profile
    from quintet.plans.sales import clean_sales_job

    store = TableStore(spark, scratch_dir)
    sales, _ = clean_sales_job(spark, sf0001, store)
    missing = {r.column: r.missing for r in store.read("sales_null_profile").collect()}
    expected = sales_null_profile(read_raw(spark, sf0001, "billing_raw")).first().asDict()
    assert expected.items() <= missing.items()
    rules = {r.rule: r["count"] for r in store.read("sales_negative_rows").groupBy("rule").count().collect()}
    assert rules == {c: sales.where(F.col(c) < 0).count() for c in ("valor_total", "lucro")}


def test_rate_query_keeps_its_table(spark, sf0001):
    from quintet import queries

    first = queries.fx_rates_upsert(spark, sf0001)
    again = queries.fx_rates_upsert(spark, sf0001)
    assert first.count() > 0 and first.exceptAll(again).count() == again.exceptAll(first).count() == 0


def test_incremental_load_ignores_a_chunk_that_never_committed(spark, sf0001, scratch_dir):
    raw = read_raw(spark, sf0001, "billing_raw")
    job = loads.IncrementalSalesLoad(spark, f"{scratch_dir}/load", batches_per_commit=100)
    # A run that died after writing its data but before recording the commit.
    first_batches = raw.select("batch_id").distinct().orderBy("batch_id").limit(30)
    orphan = clean_sales(raw.join(first_batches, "batch_id", "left_semi").select(*raw.columns)).table
    orphan.write.parquet(f"{job.data_dir}/chunk=crashed-run")
    job.run(raw)
    expected = clean_sales(raw).table
    loaded = job.table(expected.schema).select(*SALES_COLUMNS)
    assert loaded.count() == expected.count()
    assert loaded.exceptAll(expected).count() == 0 and expected.exceptAll(loaded).count() == 0


def test_build_fx_rates_job_records_rejects_and_missing_months(spark, sf0001, scratch_dir):
    from quintet.plans import fx

    store = TableStore(spark, scratch_dir)
    responses = read_raw(spark, sf0001, "fx_responses")
    quotes = loads.build_fx_rates_job(spark, sf0001, store)
    assert multiset(quotes) == multiset(fx.build_fx_rates(responses))
    assert store.read("fx_rejects").count() == fx.rejected_responses(responses).count()
    accepted = {r.request_date for r in fx.triage_responses(responses).where("outcome = 'ok'").collect()}
    missing = {r.month for r in store.read("fx_missing_months").collect()}
    assert missing == {m for m in (f"{y}-{mo:02d}-01" for y in (2022, 2023) for mo in range(1, 13)) if m not in accepted}


def test_failed_write_leaves_previous_version_current(spark, scratch_dir):
    import pytest

    store = TableStore(spark, scratch_dir)
    store.write(spark.range(4), "t")
    before = store.current("t")
    failing = spark.range(1000).repartition(4).select(F.assert_true(F.col("id") < 500).alias("ok"), "id")
    with pytest.raises(Exception):
        store.write(failing, "t")
    assert store.current("t") == before
    assert store.read("t").count() == 4
