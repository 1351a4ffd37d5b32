"""Refunds, products bought together, withdrawal plans and merged exports, case by case."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from quintet.plans.decisions import profit_change_drivers, withdrawal_plans
from quintet.plans.exports import header_report, merge_exports, merge_exports_job
from quintet.plans.invoices import products_bought_together, reconcile_refunds
from quintet.plans.models import final_revenue_estimate
from quintet.sources.store import TableStore
from quintet.sources.tables import RAW_TABLES


def ledger(spark, *lines):
    """Lines of (line_id, reverses_line_id, amount, day of January)."""
    rows = [(i, i, ref, None, "x", amount, dt.datetime(2023, 1, day)) for i, ref, amount, day in lines]
    return spark.createDataFrame(rows, RAW_TABLES["invoice_lines"])


def test_every_outcome_of_a_refund(spark):
    lines = ledger(
        spark, (1, None, 100.0, 5), (2, None, None, 5), (3, None, float("nan"), 5),
        (10, 1, -60.0, 6), (11, 1, -40.0, 6), (12, 1, -0.01, 7), (12, 1, -0.01, 7), (13, 1, -1.0, 4),
        (20, None, -5.0, 6), (21, 99, -5.0, 6), (22, 10, -5.0, 6), (23, 2, -5.0, 6), (24, 3, -5.0, 6), (25, 1, None, 9),
    )
    out = {r.line_id: (r.sale_line_id, r.remaining, r.outcome) for r in reconcile_refunds(lines).collect()}
    assert out == {
        13: (1, 99.0, "before_sale"), 10: (1, 39.0, "ok"), 11: (1, -1.0, "over_refunded"), 12: (1, -1.01, "over_refunded"),
        25: (1, -1.01, "missing_amount"), 20: (None, None, "no_reference"), 21: (None, None, "unknown_sale"),
        22: (None, None, "unknown_sale"), 23: (2, None, "missing_amount"), 24: (3, None, "missing_amount"),
    }


def test_sets_of_any_size_at_the_exact_share(spark):
    baskets = [("a", "b", "c")] * 7 + [("a", "d")] * 6 + [("e",)] * 687  # 7 of 700 are one in a hundred
    rows = [(0, n, None, None, f" {p.upper()}", 1.0, dt.datetime(2023, 1, 1)) for n, items in enumerate(baskets) for p in items * 2]
    out = products_bought_together(spark.createDataFrame(rows, RAW_TABLES["invoice_lines"])).collect()
    found = {(tuple(r.bought), r.also_bought): (r.invoices, round(r.confidence, 6), round(r.lift, 6)) for r in out}
    assert len(found) == 9 and found[("b", "c"), "a"] == (7, 1.0, round(700 / 13, 6)) and found[("a",), "b"] == (7, round(7 / 13, 6), round(700 / 13, 6))


def test_no_invoices(spark):
    empty = spark.createDataFrame([], RAW_TABLES["invoice_lines"])
    assert products_bought_together(empty).count() == 0 and reconcile_refunds(empty).count() == 0


FACT = "country string, product string, segment string, data timestamp, gross double, revenue double, revenue_usd double, profit_usd double"


def test_plans_against_a_pass_over_the_sales_for_each(spark):
    draw = random.Random(5)
    rows = [
        (draw.choice(["p", "q", None]), draw.choice(["x", "y", "z", None]), draw.choice(["s", None]), None, None, None, m, draw.choice([m / 4, -1.5, None]))
        for m in (draw.randint(-3, 9) / 8 for _ in range(60))
    ]
    got = {(r.country, r.product, r.segment): tuple(r)[3:] for r in withdrawal_plans(spark.createDataFrame(rows, FACT)).collect()}
    whole = [r for r in rows if r[7] is not None]
    profit = sum(r[7] for r in whole)
    assert set(got) == set(itertools.product([None, "p", "q"], [None, "x", "y", "z"], [None, "s"]))
    for plan, (revenue, left, margin, gain) in got.items():
        kept = [r for r in whole if not any(label is not None and label == own for label, own in zip(plan, r))]
        r, p = sum(k[6] for k in kept), sum(k[7] for k in kept)
        assert (revenue, left, gain) == pytest.approx((r, p, p - profit), abs=0.006)
        assert margin is None if r == 0 else margin == pytest.approx(p / r, abs=1e-6)


def test_plans_without_sales(spark):
    assert [tuple(r) for r in withdrawal_plans(spark.createDataFrame([], FACT)).collect()] == [(None, None, None, 0.0, 0.0, None, 0.0)]


def test_effects_add_up_and_need_all_factors(spark):
    def sale(country, year, *amounts):
        return (country, None, None, dt.datetime(year, 10, 1), *amounts)

    rows = [sale("a", 2022, 10.0, 8.0, 4.0, 1.0), sale("a", 2023, 20.0, 10.0, 4.0, 2.0), sale("a", 2023, 10.0, 9.0, 3.0, 1.0),
            sale("b", 2022, 1.0, 1.0, 1.0, 1.0), sale("c", 2022, 0.0, 1.0, 1.0, 1.0), sale("c", 2023, 1.0, 1.0, 1.0, 1.0)]
    out = {r.country: tuple(r)[1:] for r in profit_change_drivers(spark.createDataFrame(rows, FACT)).collect()}
    assert set(out) == {"a", "c"} and out["c"] == (1.0, 1.0, None, None, None, None, None)
    assert out["a"][:3] == (1.0, 3.0, 1.0) and sum(out["a"][2:]) == pytest.approx(2.0, abs=0.03)


def test_late_sales_are_expected_of_recent_months(spark):
    def sale(month, landed, amount):
        return (dt.datetime(2023, month, 3), dt.datetime(2023, landed, 9), amount)

    rows = [sale(1, 1, 10.0), sale(1, 2, 10.0), sale(2, 2, 30.0), sale(2, 3, 30.0), sale(3, 3, 7.0), sale(3, 4, 9.0)]
    sales = spark.createDataFrame(rows, "data timestamp, loaded_at timestamp_ntz, valor_total_c_desconto double")
    out = [tuple(r) for r in final_revenue_estimate(sales, "2022-12", "2023-03").orderBy("month").collect()]
    assert out == [("2022-12", 0.0, 0.0, 0.0, None), ("2023-01", 20.0, 20.0, 20.0, 0.0), ("2023-02", 60.0, 60.0, 60.0, 0.0), ("2023-03", 7.0, 14.0, 16.0, -0.125)]


def test_exports_with_other_headers_are_merged(spark, scratch_dir):
    exports = {
        "north": spark.createDataFrame([("Brasil", "10", " A ")], "`PAÍS ` string, `Valor Total` string, Loja string"),
        "south": spark.createDataFrame([(7, "Chile", "1.5")], "` LOJA` int, pais string, `valor-total` string"),
    }
    store = TableStore(spark, scratch_dir)
    merged = merge_exports_job(exports, store)
    assert merged.columns[-1] == "loja" and len(merged.columns) == 16
    assert sorted(tuple(r) for r in merged.select("pais", "valor_total", "loja", "mes").collect()) == [("brasil", 10.0, "a", None), ("chile", 1.5, "7", None)]
    report = {r.export: r for r in store.read("export_headers").collect()}
    assert report["north"].unknown == ["Loja"] and "mes" in report["north"].missing and "pais" not in report["north"].missing
    assert header_report({"x": merged.drop("loja")}) == [("x", [], [])]


def test_an_export_that_names_a_column_twice_is_rejected(spark):
    twice = spark.createDataFrame([("a", "b")], "`País` string, pais string")
    with pytest.raises(ValueError, match="both name"):
        merge_exports({"twice": twice})
