"""Properties: row counts kept, idempotent steps, totals that add up, results that
do not depend on partitioning, and the shape of the physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quintet.contracts import SALES_CONTRACT
from quintet.operators.columns import cast_columns, normalize_columns, tidy_strings
from quintet.plans import metrics
from quintet.plans.sales import clean_sales
from quintet.sources.tables import read_raw


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return read_raw(spark, sf001, "billing_raw")


@pytest.fixture(scope="module")
def sales(raw):
    return clean_sales(raw).table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_keeps_row_count(raw, sales):
    assert sales.count() == raw.count()


def test_normalize_and_tidy_are_idempotent(raw):
    once = tidy_strings(normalize_columns(raw))
    twice = tidy_strings(normalize_columns(once))
    assert once.columns == twice.columns
    assert once.exceptAll(twice).count() == 0


def test_normalize_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`A b` int, `a_b` int")
    with pytest.raises(ValueError):
        normalize_columns(df)


def test_cast_keeps_unlisted_columns_and_order(raw):
    typed = cast_columns(normalize_columns(raw), SALES_CONTRACT)
    assert typed.columns == raw.columns
    assert dict(typed.dtypes)["batch_id"] == "bigint"


def test_grouped_totals_add_up(sales):
    total = metrics.profit_or_loss(sales).first()
    by_country = metrics.country_exit_scorecard(sales).agg(F.sum("revenue"), F.sum("profit")).first()
    by_month = metrics.monthly_kpis(sales).agg(F.sum("revenue")).first()[0]
    undated = sales.where(F.col("data").isNull()).agg(F.sum("valor_total_c_desconto")).first()[0] or 0.0
    assert by_country[0] == pytest.approx(total.revenue)
    assert by_country[1] == pytest.approx(total.profit)
    assert by_month + undated == pytest.approx(total.revenue)


def test_results_do_not_depend_on_partitioning(raw):
    a = metrics.customer_concentration(clean_sales(raw).table)
    b = metrics.customer_concentration(clean_sales(raw.repartition(3)).table)
    norm = sorted((r.country or "", r.customers, round(r.hhi, 9)) for r in a.collect())
    assert norm == sorted((r.country or "", r.customers, round(r.hhi, 9)) for r in b.collect())


def test_cleaning_plan_has_no_shuffle_and_no_python(sales):
    plan = plan_text(sales)
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_scan_reads_only_needed_columns(sales):
    plan = plan_text(metrics.product_revenue_margin(sales))
    read_schema = plan[plan.index("ReadSchema") :].split("\n")[0]
    assert "produto" in read_schema and "lucro" in read_schema
    assert "cliente" not in read_schema and "observacoes" not in read_schema


def test_dimension_plan_has_no_nested_loop(spark, sf001):
    from quintet import queries

    plan = plan_text(queries.build_country_currency(spark, sf001))
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_metrics_plans_have_no_cross_join(sales):
    for job in (metrics.country_exit_scorecard, metrics.segment_focus_scorecard, metrics.customer_pareto_set):
        plan = plan_text(job(sales))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


SINGLE_SCAN = (
    "profit_or_loss", "monthly_kpis", "country_exit_scorecard", "product_retire_scorecard", "segment_focus_scorecard",
    "top_country_by_margin", "peak_revenue_month", "revenue_share_by_country_month", "customer_concentration",
    "customer_revenue_ranking", "top_three_products_per_country", "cast_loss_report",
    "negative_value_report", "violation_sample", "sales_summary_rollup", "revenue_mom_growth_by_country",
)


@pytest.mark.parametrize("name", SINGLE_SCAN)
def test_sales_metrics_scan_the_export_once(spark, sf001, name):
    from quintet import queries

    df = getattr(queries, name)(spark, sf001)
    df.collect()
    # The adaptive plan also prints its initial form; count the final plan only.
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    scans = [line for line in plan.split("\n") if "FileScan" in line and "billing_raw" in line]
    assert len(scans) == 1, plan
