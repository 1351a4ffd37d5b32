"""Approximate answers checked against exact ones computed by brute force."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from quintet.plans import approx, models, quality
from quintet.plans.quality_sql import VIOLATION_SAMPLE_CHECK_SQL
from quintet.plans.sales import clean_sales
from quintet.sources.tables import read_raw


@pytest.fixture(scope="module")
def sales(spark, sf001):
    return clean_sales(read_raw(spark, sf001, "billing_raw")).table


def key(v):
    return "\0" if v is None else v


def test_distinct_customers_within_five_percent(sales):
    exact = {key(r[0]): r[1] for r in sales.where("cliente IS NOT NULL").groupBy("pais").agg(F.count_distinct("cliente")).collect()}
    est = {key(r.country): r.distinct_customers for r in approx.approx_distinct_customers_by_country(sales).collect()}
    assert set(est) == set(exact)
    for c, n in exact.items():
        assert abs(est[c] - n) <= 0.05 * n


def test_quantiles_within_rank_tolerance(sales):
    got = approx.approx_net_amount_quantiles_by_product(sales).collect()
    values = {}
    for r in sales.where("valor_total_c_desconto IS NOT NULL").select("produto", "valor_total_c_desconto").collect():
        values.setdefault(key(r[0]), []).append(r[1])
    for r in got:
        xs = sorted(values[key(r.product)])
        assert r.n == len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * len(xs))
            # Ranks the value occupies among the sorted amounts.
            lo = sum(1 for x in xs if x < v) + 1
            hi = sum(1 for x in xs if x <= v)
            assert hi >= lo
            distance = 0 if lo <= target <= hi else min(abs(target - lo), abs(target - hi))
            assert distance <= 0.01 * len(xs)


def test_heavy_customers_guarantee(spark, sales):
    n = sales.count()
    exact = {r[0]: r[1] for r in sales.where("cliente IS NOT NULL").groupBy("cliente").count().collect()}
    got = {r.cliente: r.estimated_rows for r in approx.approx_heavy_customers(sales).collect()}
    for c, k in exact.items():
        if k >= 0.02 * n:
            assert c in got
        if k < 0.01 * n:
            assert c not in got
    for c, e in got.items():
        assert abs(e - exact[c]) <= 0.005 * n


def test_heavy_customers_with_a_small_summary(spark, sales):
    # A tiny capacity forces the counters to be pruned; the guarantee must still hold.
    n = sales.count()
    exact = {r[0]: r[1] for r in sales.where("cliente IS NOT NULL").groupBy("cliente").count().collect()}
    got = {r.cliente: r.estimated_rows for r in approx.approx_heavy_customers(sales.repartition(4), 0.05, 280).collect()}
    for c, k in exact.items():
        if k >= 0.05 * n:
            assert c in got
        if k < 0.025 * n:
            assert c not in got


def test_stratified_sample_bounds_and_reproducibility(spark, sf001, sales):
    f = 0.01
    raw = read_raw(spark, sf001, "billing_raw")
    sample = approx.stratified_sales_sample(raw, f, seed=11)
    assert multiset(sample) == multiset(approx.stratified_sales_sample(raw, f, seed=11))
    sizes = {key(r[0]): r[1] for r in sales.groupBy("pais").count().collect()}
    picked = {key(r[0]): r[1] for r in sample.groupBy("pais").count().collect()}
    for c, n in sizes.items():
        k = picked.get(c, 0)
        assert abs(k - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    assert sample.exceptAll(sales.select(*sample.columns)).count() == 0


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_violation_sample_values(sales, duck):
    got = sorted((r.rule, r.value) for r in quality.violation_sample(sales).collect())
    want = sorted(map(tuple, duck.sql(VIOLATION_SAMPLE_CHECK_SQL).fetchall()))
    assert got == want


def test_forecast_continues_each_series(sales):
    f = models.monthly_revenue_forecast(sales, horizon=2)
    rows = f.collect()
    assert rows and all(r.lower <= r.forecast_revenue <= r.upper for r in rows)
    per_country = {}
    for r in rows:
        per_country.setdefault(key(r.country), []).append(r.month)
    assert all(len(m) == 2 for m in per_country.values())


def test_clusters_cover_every_customer(sales):
    clusters = models.customer_value_clusters(sales, k=3)
    customers = sales.where("cliente IS NOT NULL").select("cliente").distinct().count()
    assert clusters.count() == customers
    assert {r.cluster for r in clusters.select("cluster").distinct().collect()} <= {0, 1, 2}


def test_forecast_matches_a_numpy_fit(sales):
    import numpy as np

    from quintet.plans.metrics import monthly_revenue_by_country
    from quintet.plans.sales import sales_for_period

    series = {}
    for r in monthly_revenue_by_country(sales_for_period(sales)).where("revenue IS NOT NULL").collect():
        x = int(r.month[:4]) * 12 + int(r.month[5:7]) - 24265
        series.setdefault(key(r.country), []).append((x, r.revenue))
    got = models.monthly_revenue_forecast(sales, horizon=2).collect()
    for r in got:
        pts = sorted(series[key(r.country)])
        xs, ys = np.array([p[0] for p in pts], float), np.array([p[1] for p in pts], float)
        slope, intercept = np.polyfit(xs, ys, 1)
        step_x = int(r.month[:4]) * 12 + int(r.month[5:7]) - 24265
        assert step_x > xs.max()
        assert r.slope == pytest.approx(slope, rel=1e-6, abs=1e-6)
        assert r.forecast_revenue == pytest.approx(intercept + slope * step_x, rel=1e-6, abs=1e-3)
        assert r.months_used == len(pts)


def test_clusters_are_reproducible_and_separate_revenue(sales):
    a = {r.cliente: r.cluster for r in models.customer_value_clusters(sales, k=3, seed=5).collect()}
    b = models.customer_value_clusters(sales, k=3, seed=5)
    assert a == {r.cliente: r.cluster for r in b.collect()}
    means = [r[1] for r in b.groupBy("cluster").agg(F.avg(F.log1p(F.greatest("revenue", F.lit(0.0))))).collect()]
    assert max(means) > min(means)
