"""Generic operators against brute-force versions over generated rows, with a
hot group holding a third of the rows and a NULL group."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quintet.operators.distinct import distinct_rows
from quintet.operators.prefix import running_totals
from quintet.operators.ranking import top_n_per_group
from quintet.plans import fx


def grouped_rows(seed: int, n: int = 600):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        group = "hot" if i % 3 == 0 else rnd.choice(["a", "b", None, "c"])
        rows.append((group, f"k{i:04d}", float(rnd.randint(-20, 20))))  # small range, so many ties
    return rows


@settings(max_examples=4, deadline=None)
@given(st.integers(0, 10_000), st.integers(1, 5), st.booleans())
def test_top_n_per_group_matches_brute_force(spark, seed, n, ties):
    rows = grouped_rows(seed)
    df = spark.createDataFrame(rows, "g string, k string, v double").repartition(7)
    got = top_n_per_group(df, ["g"], F.col("v").desc(), n, ties=ties, rank_name="r").collect()
    by_group = {}
    for g, k, v in rows:
        by_group.setdefault(g, []).append(v)
    if ties:
        want = sorted(
            ((g, k, v, 1 + sum(1 for x in by_group[g] if x > v))
             for g, k, v in rows
             if 1 + sum(1 for x in by_group[g] if x > v) <= n),
            key=str,
        )
        assert sorted(((r.g, r.k, r.v, r.r) for r in got), key=str) == want
    else:
        for g, values in by_group.items():
            picked = sorted((r.v for r in got if r.g == g), reverse=True)
            assert picked == sorted(values, reverse=True)[:n]


@settings(max_examples=3, deadline=None)
@given(st.integers(0, 10_000))
def test_running_totals_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = [(f"c{i:05d}", float(rnd.randint(1, 1000))) for i in range(2000)]
    df = spark.createDataFrame(rows, "c string, v double").repartition(9)
    got = running_totals(df, [F.col("v").desc(), F.col("c").asc()], "v").collect()
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    total, running, want = sum(v for _, v in rows), 0.0, {}
    for pos, (c, v) in enumerate(ordered, start=1):
        want[c] = (pos, running, running + v)
        running += v
    assert len(got) == len(rows)
    for r in got:
        pos, before, upto = want[r.c]
        assert (r.position, r.before_v, r.running_v, r.total_v) == (pos, before, upto, total)


rate_rows = st.lists(
    st.tuples(
        st.sampled_from(["2022-01-01", "2022-02-01"]),
        st.sampled_from(["BRL", "ARS"]),
        st.one_of(st.none(), st.floats(1, 10, allow_nan=False)),
        st.integers(0, 5),
        st.integers(0, 50),
    ),
    min_size=1,
    max_size=25,
)


@settings(max_examples=4, deadline=None)
@given(rate_rows, rate_rows)
def test_rate_merge_is_order_free_and_idempotent(spark, a, b):
    def frame(rows):
        return spark.createDataFrame(
            [(d, "USD", m, t, dt.datetime(2024, 1, 1, h), r) for d, m, t, h, r in rows],
            "data string, base string, moeda string, taxa double, fetched_at timestamp_ntz, request_id bigint",
        )

    def rows_of(df):
        return sorted(map(tuple, df.collect()), key=str)

    left, right = frame(a), frame(b)
    ab = fx.merge_rates(fx.merge_rates(None, left), right)
    ba = fx.merge_rates(fx.merge_rates(None, right), left)
    again = fx.merge_rates(ab, left)
    assert rows_of(ab) == rows_of(ba) == rows_of(again)


def test_distinct_rows_are_gathered_only_after_the_shuffle(spark):
    rows = [("a", None, 1), ("a", None, 1), ("a ", None, 1), (None, None, None), (None, None, None), ("", "x", 2)] + [("hot", "y", 3)] * 300
    df = spark.createDataFrame(rows, "`a.b` string, c string, n int").repartition(7)
    distinct = distinct_rows(df)
    before_the_shuffle = distinct._jdf.queryExecution().executedPlan().toString().split("Exchange", 1)[1]
    assert "Aggregate" not in before_the_shuffle and "Sort" not in before_the_shuffle
    assert sorted(map(tuple, distinct.collect()), key=str) == sorted(set(rows), key=str)
    assert distinct_rows(df.limit(0)).count() == 0
