"""The shared sales table: writers that stop, repeat and meet, and lasting row identities."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from quintet.plans import approx, loads, row_ids
from quintet.plans.sales import SALES_COLUMNS, SALES_SCHEMA, clean_sales
from quintet.sources import sales_table
from quintet.sources.sales_table import SalesTable
from quintet.sources.tables import read_raw
from quintet.streaming.sales_stream import run_clean_sales


def multiset(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def raw(spark, sf0001):
    return read_raw(spark, sf0001, "billing_raw").cache()


def test_three_writers_end_with_every_sale_once(spark, sf0001, raw, scratch_dir):
    out = loads.shared_sales_load(spark, sf0001, f"{scratch_dir}/t").collect()
    first = raw.groupBy("batch_id").agg(F.count("*").alias("n"), F.min("loaded_at").alias("at"), F.lit("2023-07-01").cast("timestamp_ntz").alias("b"))
    expected = {r.batch_id: ("batch_load" if r.at < r.b else "stream", r.n, r.n) for r in first.collect()}
    assert {r.batch_id: (r.writer, r.appended_rows, r.rows) for r in out} == expected
    assert {"batch_load", "stream"} == {r.writer for r in out}
    again = loads.shared_sales_load(spark, sf0001, f"{scratch_dir}/t").collect()
    assert sorted(again) == sorted(out)


def test_batches_are_counted_once(spark, sf0001, raw, scratch_dir, monkeypatch):
    counted, sizes = [], sales_table.batch_sizes
    monkeypatch.setattr(sales_table, "batch_sizes", lambda rows: counted.append(rows) or sizes(rows))
    loads.shared_sales_load(spark, sf0001, f"{scratch_dir}/t")
    assert len(counted) == 1  # what the stream wrote
    table = SalesTable(spark, f"{scratch_dir}/t", SALES_SCHEMA)
    assert multiset(table.batches().select("batch_id", "loaded_at", "rows")) == multiset(sizes(raw).select("batch_id", "loaded_at", "rows"))
    assert "Join" not in table.read()._jdf.queryExecution().executedPlan().toString()
    assert multiset(table.read()) == multiset(clean_sales(raw).table.select(*SALES_COLUMNS))


def test_a_stop_in_any_write_loses_and_doubles_nothing(spark, sf0001, raw, scratch_dir, monkeypatch):
    load = loads.IncrementalSalesLoad(spark, f"{scratch_dir}/t", batches_per_commit=400)
    expected = multiset(clean_sales(raw).table)

    def stops_before_its_record(self, rows, writer, *args, **kwargs):
        rows.write.parquet(f"{self.root}/data/commit=99999999999999999999-stopped-{writer}")
        raise RuntimeError("stopped")

    def stopped(write):
        before = multiset(load.table())
        with monkeypatch.context() as m, pytest.raises(Exception):
            m.setattr(SalesTable, "_commit", stops_before_its_record)
            write()
        assert multiset(load.table()) == before
        write()

    load.run(raw, max_commits=1)
    stopped(lambda: load.run(raw, max_commits=1))
    stopped(lambda: run_clean_sales(spark, sf0001, load.target.root, f"{scratch_dir}/progress"))
    assert multiset(load.table()) == expected
    stopped(lambda: load.target.refresh(clean_sales(raw).table))
    assert multiset(load.table()) == expected


def test_writers_that_meet(spark, raw, scratch_dir):
    table = SalesTable(spark, f"{scratch_dir}/t", SALES_SCHEMA)
    sales = clean_sales(raw).table.select(*SALES_COLUMNS)
    ids = [r.batch_id for r in raw.select("batch_id").distinct().orderBy("batch_id").limit(3).collect()]
    one, two, three = (sales.where(F.col("batch_id") == i) for i in ids)
    table.append_batches(one)
    table.append_batches(one.union(two))  # a second load that began before the first had finished
    assert multiset(table.read()) == multiset(one.union(two))
    table.append_epoch(two.limit(1).union(three), "s", 0)
    table.append_epoch(three, "s", 0)  # replayed
    assert multiset(table.read()) == multiset(one.union(two).union(three))
    found = table._committed()
    table.append_batches(sales.where(F.col("batch_id") > max(ids)).limit(5))
    table._commit(two, "refresh", replaced=found)  # the batch above came while it ran
    assert table.read().count() == two.count() + 5


def test_row_ids_don_t_depend_on_the_layout(spark, raw, monkeypatch):
    few = raw.limit(3000).union(raw.limit(40))
    ids = row_ids.with_row_ids(few)
    rows = multiset(ids)
    monkeypatch.setattr(row_ids, "COPIES_AT_ONCE", 1)
    assert rows == multiset(row_ids.with_row_ids(few.repartition(7)))
    assert len({r[-2] for r in rows}) == few.count() and all(0 <= r[-1] < 1 for r in rows)
    assert multiset(ids.select(*few.columns)) == multiset(few)
    later = {r[-2] for r in multiset(row_ids.with_row_ids(few.union(raw.limit(50))))}
    assert {r[-2] for r in rows} < later


def test_sample_is_the_same_under_any_split(raw):
    sample = multiset(approx.stratified_sales_sample(raw, 0.05))
    assert sample == multiset(approx.stratified_sales_sample(raw.repartition(5, "mes"), 0.05))
    assert sample != multiset(approx.stratified_sales_sample(raw, 0.05, seed=1))
