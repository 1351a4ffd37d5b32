"""The strict parsers against a plain-Python statement of the same rules, over
generated messy text (made up for the test)."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quintet.functions.dates import parse_sale_timestamp
from quintet.functions.numbers import parse_amount, parse_digits_int
from quintet.functions.text import tidy

PIECES = ["1", "23", "0", "-", ".", ",", " ", " ", "R$ ", "NaN", "e", "+", "2023", "-0", "12.50", "1.234,56"]
DATE_PIECES = ["2023", "-", "01", "12", "31", "02", "30", " ", "T", ":", "23", "59", "/", "9"]

amount_text = st.lists(st.sampled_from(PIECES), max_size=5).map("".join)
date_text = st.lists(st.sampled_from(DATE_PIECES), max_size=9).map("".join)


def expected_amount(text):
    if text is None:
        return None
    s = text.strip(" ")
    return float(s) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", s) else None


def expected_timestamp(text):
    if text is None:
        return None
    for pattern, fmt in (
        (r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
        (r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%d %H:%M:%S"),
        (r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%dT%H:%M:%S"),
    ):
        if re.fullmatch(pattern, text):
            try:
                return dt.datetime.strptime(text, fmt)
            except ValueError:
                return None
    return None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), amount_text), min_size=1, max_size=300))
def test_amount_parser_follows_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_amount(F.col("t"))).collect()]
    assert got == [expected_amount(t) for t in texts]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), date_text, st.sampled_from(["2023-01-05", "2023-01-05 10:11:12", "2023-02-30"])),
                min_size=1, max_size=300))
def test_date_parser_follows_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_sale_timestamp(F.col("t"))).collect()]
    assert got == [expected_timestamp(t) for t in texts]


def test_year_parser_takes_plain_digits_only(spark):
    texts = ["2023", "2023.0", " 2023", "", None, "99999999999"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_digits_int(F.col("t"))).collect()]
    assert got == [2023, None, None, None, None, None]


def test_tidy_trims_plain_spaces_only(spark):
    texts = [" BRASIL ", "Brasil ", "Média  Empresa", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(tidy(F.col("t"))).collect()]
    assert got == ["brasil", "brasil ", "média  empresa", None]
