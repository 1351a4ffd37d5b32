"""Cases that once gave wrong answers: odd settings, restarts, headers and values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quintet import queries
from quintet.functions.numbers import parse_amount, parse_digits_int
from quintet.plans import fx, metrics, models
from quintet.plans.sales import clean_sales, cleaned_sales
from quintet.sources.tables import read_raw


def test_pareto_set_under_other_partition_settings(spark, sf001):
    def ranked():
        # Sums of doubles depend on the order of the rows in their last digits.
        rows = queries.customer_pareto_set(spark, sf001).collect()
        return sorted(tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in rows)

    expected = ranked()
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.exchange.reuse": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        assert ranked() == expected
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize("name", ["incremental_sales_load", "stream_monthly_revenue_by_country", "stream_fx_latest_rates"])
def test_a_second_call_resumes(spark, sf0001, name):
    first = sorted(map(str, getattr(queries, name)(spark, sf0001).collect()))
    assert first and sorted(map(str, getattr(queries, name)(spark, sf0001).collect())) == first


def test_accented_headers_give_the_same_table(spark, sf0001):
    raw = read_raw(spark, sf0001, "billing_raw")
    forms = {"pais": "País", "mes": "Mês", "valor_total_c_desconto": "Valor Total c/ Desconto"}
    accented = clean_sales(raw.withColumnsRenamed(forms)).table
    assert accented.exceptAll(clean_sales(raw).table).isEmpty() and accented.count() == raw.count()


def test_an_export_with_other_headers_reads_alike(spark, sf0001, scratch_dir):
    raw = read_raw(spark, sf0001, "billing_raw").limit(500)
    forms = {"pais": "País", "mes": " MÊS ", "valor_total_c_desconto": "Valor Total c/ Desconto", "ano": "Ano"}
    raw.withColumnsRenamed(forms).drop("observacoes").write.parquet(f"{scratch_dir}/billing_raw.parquet")
    back = read_raw(spark, scratch_dir, "billing_raw")
    assert back.schema == raw.schema
    expected = raw.withColumn("observacoes", F.lit(None).cast("string"))
    assert sorted(map(str, back.collect())) == sorted(map(str, expected.collect()))
    raw.withColumn("País", F.lit("x")).drop("lucro").write.parquet(f"{scratch_dir}/twice/billing_raw.parquet")
    with pytest.raises(ValueError, match="both name"):
        read_raw(spark, f"{scratch_dir}/twice", "billing_raw")


def test_final_line_break_is_no_number(spark):
    row = spark.createDataFrame([("12.5\n", "2023\n")], "a string, y string").select(parse_amount(F.col("a")), parse_digits_int(F.col("y")))
    assert tuple(row.first()) == (None, None)


def test_text_after_a_json_object_is_malformed(spark):
    good = ['{"source": "USD", "quotes": {"USDBRL": 5.1}}', '{"source": "EUR", "quotes": {"USDBRL": 5.0, "USDBRL": 5.1}, "source": "USD"}']
    bodies = [*good, '{"quotes": {}} x', '{"quotes": {}} {}', '{"quotes": {}}, {}', "{'quotes': {}}", "[1]", "5", "null", '"x"', "", "]["]
    rows = [(i, "2022-01-01", 200, b) for i, b in enumerate(bodies)]
    got = fx.response_triage(spark.createDataFrame(rows, "request_id long, request_date string, status int, body string"))
    assert [r.outcome for r in got.orderBy("request_id").collect()] == ["ok"] * 2 + ["malformed"] * 10


def test_zero_rate_gives_null(spark):
    rows = [("2022-01-01", "USD", "BRL", 0.0), ("2022-02-01", "USD", "BRL", 5.0), ("2022-01-01", "USD", "ARS", 2.0)]
    rates = spark.createDataFrame(rows, "data string, base string, moeda string, taxa double")
    assert [r.change for r in fx.month_over_month_change(rates).collect()] == [None]
    assert any(r.rate is None for r in fx.cross_rates(rates).collect())


def test_forecast_ignores_stray_months(spark, sf0001):
    sales = cleaned_sales(spark, sf0001)
    stray = sales.limit(5).withColumn("data", F.to_timestamp(F.lit("2024-03-05")))
    few = sales.where("data >= '2023-01-01' and data < '2023-02-01'").limit(3).withColumn("pais", F.lit("peru"))
    got = {(r.country, r.month): r for r in models.monthly_revenue_forecast(sales.union(stray).union(few)).collect()}
    for r in models.monthly_revenue_forecast(sales).collect():
        assert got[r.country, r.month].forecast_revenue == pytest.approx(r.forecast_revenue)
    assert min(m for _, m in got) == "2024-01"
    assert got["peru", "2024-01"].forecast_revenue is None


def test_converted_share_counts_every_country(spark):
    rows = [("brasil", 10.0), ("brazil", 30.0)]
    sales = spark.createDataFrame(rows, "pais string, valor_total_c_desconto double").withColumns(
        {"data": F.to_timestamp(F.lit("2023-01-05")), "tipos_de_clientes": F.lit("x")}
    )
    rates = spark.createDataFrame([("2023-01-01", "USD", "BRL", 5.0)], "data string, base string, moeda string, taxa double")
    r = metrics.sales_in_usd_by_segment(sales, rates).first()
    assert (r.revenue_usd, r.converted_share) == (2.0, 0.25)
