"""Recovered values and unified labels, case by case."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quintet.plans.labels import label_key, unify_labels
from quintet.plans.recovery import parse_brazilian_amount, recover_sales
from quintet.sources.tables import RAW_TABLES


@pytest.mark.parametrize(("text", "value"), [
    ("1.234,56", 1234.56), ("R$ 123.45", 123.45), ("  R$ -1.000.000,5  ", -1000000.5), ("7,5", 7.5), ("12345,6", 12345.6),
    ("1.23,4", None), ("1.234", 1.234), ("1,234.5", None), ("R$", None), ("NaN", None), ("", None), (None, None), ("R$ R$ 5", None),
])
def test_brazilian_amounts(spark, text, value):
    row = spark.createDataFrame([(text,)], "t string").select(parse_brazilian_amount(F.col("t"))).first()
    assert row[0] == value


def sale(**values):
    names = [c.split()[0] for c in RAW_TABLES["billing_raw"].split(", ")]
    filled = {"batch_id": 1, "loaded_at": dt.datetime(2023, 1, 1)} | values
    return tuple(filled.get(n) for n in names)


def test_amounts_are_solved_from_each_other(spark):
    rows = [
        sale(valor_total="10", desconto="1", custo_total="4"),  # net, then profit
        sale(custo_total="4", lucro="5", desconto="1"),  # net from the other side, then gross
        sale(valor_total="10", lucro="5"),  # nothing follows
        sale(valor_total="10", desconto="1", valor_total_c_desconto="3", custo_total="1", lucro="1", data="31/12/2022"),  # left as it is
    ]
    out = recover_sales(spark.createDataFrame(rows, RAW_TABLES["billing_raw"])).collect()
    amounts = [(r.valor_total, r.desconto, r.valor_total_c_desconto, r.custo_total, r.lucro) for r in out]
    assert amounts == [(10, 1, 9, 4, 5), (10, 1, 9, 4, 5), (10, None, None, None, 5), (10, 1, 3, 1, 1)]
    assert [r.recovered for r in out] == [["lucro", "valor_total_c_desconto"], ["valor_total", "valor_total_c_desconto"], [], ["data"]]
    assert out[3].data == dt.datetime(2022, 12, 31)


def test_label_keys_ignore_accents_case_and_marks(spark):
    texts = ["Ponto de Acesso Wi-Fi", "ponto de acesso wifi", "Média Empresa", "média empresa", "ÉÇão 5!"]
    keys = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(label_key(F.col("t"))).collect()]
    assert keys == ["pontodeacessowifi", "pontodeacessowifi", "mediaempresa", "mediaempresa", "ecao5"]


def test_groups_elect_their_most_used_spelling(spark):
    rows = [("a", p, "x") for p in ["usa"] * 3 + ["eua"]] + [(s, None, "x-y") for s in ("b-c", "bc", "b c", "b c")]
    out = unify_labels(spark.createDataFrame(rows, "tipos_de_clientes string, pais string, produto string")).collect()
    labels = {(r.column_name, r.clean_value): (r.label, r.rows) for r in out}
    assert labels[("pais", "usa")] == ("eua", 3)
    assert {labels[("tipos_de_clientes", s)][0] for s in ("b-c", "bc", "b c")} == {"b c"}
    assert labels[("produto", "x")] == ("x", 4) and labels[("produto", "x-y")] == ("x-y", 4)
