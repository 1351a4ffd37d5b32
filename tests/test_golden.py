"""Hand-sized cases with known answers: the sales questions, response triage,
catalogue lookups and the indicator panel. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quintet.plans import fx, geo, indicators, metrics, quality
from quintet.plans.sales import clean_sales
from quintet.sources.tables import RAW_TABLES

# Made-up sales export rows: segment, country, product, gross, discount, net, cost,
# profit, date, month label, year label. Row 7 is a refund and row 8 is junk.
SALES_ROWS = [
    [" Multinacional ", "Brasil", "Roteador", "1000", "100", "900", "600", "300", "2022-09-01", "Setembro", "2022"],
    ["multinacional", " BRASIL ", "Switch", "600", "0", "600", "450", "150", "2023-09-15", "Setembro", "2023"],
    ["Pequena Empresa", "Argentina", "Cabo", "200", "20", "180", "260", "-80", "2022-10-10", "Outubro", "2022"],
    ["Pequena Empresa", "Uruguai", "Roteador", "100", "0", "100", "40", "60", "2022-10-20", "Outubro", "2022"],
    ["Média Empresa", "EUA", "Switch", "1750", "550", "1200", "1000", "200", "2023-12-31 23:59:59", "Dezembro", "2023"],
    ["Média Empresa", "Chile", "Cabo", "300", "30", "270", "240", "30", "2023-01-05", "Janeiro", "2023"],
    ["Média Empresa", "Chile", "Cabo", "-50", "0", "-50", "-40", "-10", "2023-01-20", "Janeiro", "2023"],
    [None, "Chile", "Switch", "abc", None, "NaN", "1.234,56", None, "01/09/2022", "", "x"],
]


@pytest.fixture(scope="module")
def raw_sales(spark):
    loaded = dt.datetime(2024, 1, 2, 3, 0)
    rows = [r + [f"CL{i:010d}", None, i, loaded] for i, r in enumerate(SALES_ROWS)]
    return spark.createDataFrame(rows, RAW_TABLES["billing_raw"])


@pytest.fixture(scope="module")
def sales(raw_sales):
    return clean_sales(raw_sales).table


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_cleaning_keeps_every_row(sales):
    assert sales.count() == 8


def test_profile_counts_before_casts(raw_sales):
    row = one(clean_sales(raw_sales).null_profile).asDict()
    expected = {c: 0 for c in row}
    # observacoes is NULL on every made-up row.
    expected.update(tipos_de_clientes=1, desconto=1, lucro=1, observacoes=8)
    assert row == expected


def test_negative_report_lists_a_row_per_rule(sales):
    got = sorted((r.rule, r.valor_total, r.lucro) for r in quality.negative_value_report(sales).collect())
    assert got == [("lucro", -50.0, -10.0), ("lucro", 200.0, -80.0), ("valor_total", -50.0, -10.0)]


def test_profit_or_loss(sales):
    r = one(metrics.profit_or_loss(sales))
    assert (r.revenue, r.cost, r.profit, r.outcome) == (3200.0, 2550.0, 650.0, "profit")


def test_top_country_by_margin(sales):
    r = one(metrics.top_country_by_margin(sales))
    assert r.country == "uruguai" and r.margin == pytest.approx(0.6)


def test_avg_monthly_revenue(sales):
    r = one(metrics.avg_monthly_revenue(sales))
    assert (r.months, r.avg_revenue) == (5, 640.0)


def test_top_country_by_revenue_uses_net(sales):
    assert tuple(one(metrics.top_country_by_revenue(sales))) == ("brasil", 1500.0)


def test_peak_month_groups_by_calendar_month(sales):
    assert tuple(one(metrics.peak_revenue_month(sales))) == ("2023-12", 1200.0)


def test_top_segment_by_revenue(sales):
    assert tuple(one(metrics.top_segment_by_revenue(sales))) == ("multinacional", 1500.0)


def test_total_discount_is_an_amount(sales):
    assert one(metrics.total_discounts(sales)).discount == 700.0


def test_top_segment_by_margin(sales):
    r = one(metrics.top_segment_by_margin(sales))
    assert r.segment == "multinacional" and r.margin == pytest.approx(0.3)


def test_loss_making_products_test_totals(sales):
    assert tuple(one(metrics.loss_making_products(sales))) == ("cabo", -60.0)


def test_product_revenue_margin(sales):
    got = {r.product: (r.revenue, round(r.margin, 6)) for r in metrics.product_revenue_margin(sales).collect()}
    assert got == {"cabo": (400.0, -0.15), "roteador": (1000.0, 0.36), "switch": (1800.0, 0.194444)}


def test_country_exit_scorecard(sales):
    rows = {r.country: r for r in metrics.country_exit_scorecard(sales).collect()}
    assert [c for c, r in rows.items() if r.exit_candidate] == ["argentina"]
    assert rows["argentina"].margin_without == pytest.approx(0.241722, abs=1e-6)


def test_product_retire_scorecard(sales):
    rows = {r.product: r for r in metrics.product_retire_scorecard(sales).collect()}
    assert [p for p, r in rows.items() if r.retire_candidate] == ["cabo"]
    assert rows["cabo"].loss_months == 1
    assert rows["cabo"].margin_without == pytest.approx(0.253571, abs=1e-6)


def test_segment_focus_scorecard(sales):
    rows = {r.segment: r for r in metrics.segment_focus_scorecard(sales).collect()}
    assert [s for s, r in rows.items() if r.focus_candidate] == ["multinacional"]
    assert rows["multinacional"].revenue_share == pytest.approx(0.46875)
    assert rows[None].profit_rank is None


# Made-up API responses: status, body, expected outcome and (base, currency, rate) rows.
RESPONSES = [
    (200, '{"source":"USD","quotes":{"USDBRL":5.25,"USDUSD":1}}', "ok", [("USD", "BRL", 5.25), ("USD", "USD", 1.0)]),
    (200, '{"source":"EUR","quotes":{"EURUSD":1.1}}', "ok", [("EUR", "USD", 1.1)]),
    (200, '{"quotes":{"USDBRL":null}}', "ok", [("USD", "BRL", None)]),
    (200, '{"quotes":{"USDBRL":"x","USDARS":150}}', "ok", [("USD", "BRL", None), ("USD", "ARS", 150.0)]),
    (200, '{"success":false}', "no_quotes", []),
    (200, '{"quotes":', "malformed", []),
    (429, '{"quotes":{"USDBRL":5}}', "http_error", []),
    (None, None, "missing", []),
]


@pytest.fixture(scope="module")
def responses(spark):
    rows = [(i, 0, "2022-01-01", s, b, dt.datetime(2024, 1, 1, 0, 0, i)) for i, (s, b, _, _) in enumerate(RESPONSES)]
    return spark.createDataFrame(rows, RAW_TABLES["fx_responses"])


def test_every_response_is_classified(responses):
    got = {r.request_id: r.outcome for r in fx.response_triage(responses).collect()}
    assert got == {i: case[2] for i, case in enumerate(RESPONSES)}


def test_quotes_of_accepted_responses(responses):
    got = sorted((r.request_id, r.Base, r.Moeda, r.Taxa) for r in fx.build_fx_rates(responses).collect())
    want = sorted((i, b, m, t) for i, case in enumerate(RESPONSES) for (b, m, t) in case[3])
    assert got == want


def test_rate_upsert_is_order_free_and_idempotent(spark, responses):
    quotes = fx._as_rate_candidates(fx.quote_rows(responses))
    first, second = quotes.where("request_id < 3"), quotes.where("request_id >= 3")
    a = fx.merge_rates(fx.merge_rates(None, first), second)
    b = fx.merge_rates(fx.merge_rates(None, second), first)
    c = fx.merge_rates(a, quotes)
    assert sorted_rows(a) == sorted_rows(b) == sorted_rows(c) == sorted_rows(fx.fx_rates_upsert(responses))


# Made-up catalogue rows for the lookups.
@pytest.fixture(scope="module")
def catalogs(spark):
    countries = spark.createDataFrame(
        [
            ("BR", "BRA", "076", "Brazil", "Federative Republic of Brazil", None),
            ("US", "USA", "840", "United States", "United States of America", None),
            ("BO", "BOL", "068", "Bolivia, Plurinational State of", None, "Bolivia"),
            ("UY", "URY", "858", "Uruguay", None, None),
            ("AQ", "ATA", "010", "Antarctica", None, None),
            ("KR", "KOR", "410", "Korea, Republic of", None, "South Korea"),
        ],
        RAW_TABLES["country_catalog"],
    )
    currencies = spark.createDataFrame(
        [(1, "USD", "US Dollar", ["US"]), (2, "USN", "US Dollar (Next day)", ["US"]), (3, "BRL", "Brazilian Real", ["BR"]),
         (4, "UYU", "Peso Uruguayo", None), (5, "XXX", "No currency", [])],
        RAW_TABLES["currency_catalog"],
    )
    lists = spark.createDataFrame(
        [("Uruguay", ["UYU", "UYI"]), ("Brazil", ["XXX"]), ("Antarctica", []), ("brazil", ["ZZZ"])],
        RAW_TABLES["currency_lists"],
    )
    territory = spark.createDataFrame(
        [("pt", "BR", "Brasil"), ("pt", "US", "Estados Unidos"), ("pt", "BO", "Bolívia"), ("en", "KR", "South Korea")],
        RAW_TABLES["territory_names"],
    )
    return countries, currencies, lists, territory


def test_country_currency_dimension(catalogs):
    countries, currencies, lists, _ = catalogs
    rows = {r["Código ISO"]: (r["Código Moeda"], r["Moeda"]) for r in geo.build_country_currency(countries, currencies, lists).collect()}
    assert rows["US"] == ("USD", "US Dollar")  # first in catalogue order
    assert rows["BR"] == ("BRL", "Brazilian Real")  # the list is only a fallback
    assert rows["UY"] == ("UYU", "Peso Uruguayo")  # fallback: first listed
    assert rows["AQ"] == (None, None)  # empty list
    assert rows["KR"] == (None, None)
    assert len(rows) == countries.count()


def test_localize_by_iso(spark, catalogs):
    territory = catalogs[3]
    codes = spark.createDataFrame([("br",), ("US",), (" BR",), (None,)], "code string")
    got = [r.pais_ptbr for r in geo.localize_by_iso(codes, "code", territory).orderBy(F.col("code").asc_nulls_last()).collect()]
    assert sorted(got, key=str) == sorted(["Brasil", "Estados Unidos", None, None], key=str)


def test_localize_by_name(spark, catalogs):
    countries, _, _, territory = catalogs
    names = spark.createDataFrame([("BRAZIL",), ("USA",), ("Bolivia",), ("World",), ("Korea, Rep.",)], "country string")
    got = {r.country: r.pais_ptbr for r in geo.localize_by_name(names, "country", countries, territory).collect()}
    assert got == {"BRAZIL": "Brasil", "USA": "Estados Unidos", "Bolivia": "Bolívia", "World": None, "Korea, Rep.": None}


@pytest.fixture(scope="module")
def observations(spark):
    # Made-up indicator observations.
    rows = []
    for year in ("2022", "2023"):
        for code in indicators.INDICATORS:
            rows.append(("Brazil", code, year, 1.0))
    rows += [("Argentina", c, "2022", 2.0) for c in indicators.INDICATORS if c != "FP.CPI.TOTL.ZG"]
    rows += [("Chile", "NY.GDP.PCAP.CD", "2023", None), ("Chile", "FP.CPI.TOTL.ZG", "2023", float("nan"))]
    rows += [("Chile", "NY.GDP.PCAP.CD", "2021", 5.0), ("Chile", "NY.GDP.PCAP.CD", "n/a", 5.0)]
    return spark.createDataFrame(rows, RAW_TABLES["indicator_obs"])


def test_indicator_panel(observations):
    panel = indicators.build_indicator_panel(observations)
    got = {(r.country, r.Ano): r for r in panel.collect()}
    assert set(got) == {("Brazil", 2022), ("Brazil", 2023), ("Argentina", 2022)}
    assert got[("Argentina", 2022)]["Inflação Média (%)"] is None
    assert panel.columns == ["country", *indicators.INDICATORS.values(), "Ano"]


def test_indicator_panel_of_nothing_keeps_its_schema(spark):
    empty = spark.createDataFrame([], RAW_TABLES["indicator_obs"])
    panel = indicators.build_indicator_panel(empty)
    assert panel.count() == 0 and len(panel.columns) == 7


def test_join_form_of_panel_equals_aggregate_form(observations):
    agg = indicators.build_indicator_panel(observations)
    joined = indicators.panel_by_joins(observations).select(*agg.columns)
    assert sorted(map(tuple, agg.collect())) == sorted(map(tuple, joined.collect()))


def test_month_spine(spark):
    from quintet.operators.calendar import month_spine

    assert [r.month for r in month_spine(spark, "2022-01-15", "2022-04-01").collect()] == [
        "2022-02-01", "2022-03-01", "2022-04-01"]
    assert month_spine(spark, "2022-01-01", "2023-12-01").count() == 24


def test_envelopes_of_odd_bodies(spark):
    # Made-up response bodies.
    bodies = ['{"source": "EUR", "quotes": {"EURBRL": 5.5, "EURUSD": "1.1"}}', '{"quotes": {}}', "[1]", None]
    rows = [(i, 1, "2022-01-01", 200, body, dt.datetime(2024, 1, 1)) for i, body in enumerate(bodies)]
    responses = spark.createDataFrame(
        rows, "request_id long, run_id long, request_date string, status int, body string, fetched_at timestamp"
    )
    got = {r.request_id: (r.source, r.quotes) for r in fx.parse_envelope(responses).collect()}
    assert got == {0: ("EUR", {"EURBRL": "5.5", "EURUSD": "1.1"}), 1: ("USD", {}), 2: ("USD", {}), 3: ("USD", {})}


def test_command_line_lists_every_query():
    from quintet.__main__ import available

    names = available()
    assert "monthly_kpis" in names and "refresh_all_tables" in names and "_sales" not in names


def test_localize_by_name_accepts_extra_aliases(spark, catalogs):
    countries, _, _, territory = catalogs
    names = spark.createDataFrame([("EUA",), ("Estados Unidos",)], "country string")
    extra = spark.createDataFrame([("EUA", "US")], "alias string, alpha_2 string")
    got = {r.country: r.pais_ptbr for r in geo.localize_by_name(names, "country", countries, territory, extra).collect()}
    assert got == {"EUA": "Estados Unidos", "Estados Unidos": None}
