"""Row comparison and DuckDB helpers for the tests."""

from __future__ import annotations

import math

import pandas as pd

TABLES = (
    "billing_raw", "fx_responses", "indicator_obs", "country_catalog", "currency_catalog", "currency_lists",
    "territory_names", "invoice_lines",
)


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, float) and v.is_integer() and abs(v) < 2**53:
        return int(v)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _is_number(x) -> bool:
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def _sort_key(row: tuple) -> tuple:
    """Column by column: NULLs first, numbers by six significant digits, the rest as
    text, so rows that differ only by float rounding line up."""
    return tuple(
        (0, "") if x is None else (1, f"{float(x):.6g}") if _is_number(x) else (2, str(x)) for x in row
    )


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(x) for x in r) for r in pdf.astype(object).itertuples(index=False)]
    return sorted(rows, key=_sort_key)


def _close(a, b) -> bool:
    if _is_number(a) and _is_number(b):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, duck_df: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_df.columns)
    a, b = rows_of(got), rows_of(duck_df)
    assert len(a) == len(b), (len(a), len(b))
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    assert not bad, f"first differing rows (Spark, DuckDB): {bad[:3]}"


def duck_for(folder: str):
    """A DuckDB connection with the folder's tables as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con
