"""Column-level cleaning steps: header names, contract casts, text tidying."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quintet.functions.dates import parse_sale_timestamp
from quintet.functions.numbers import parse_amount, parse_digits_int
from quintet.functions.text import normalize_header, tidy


def quoted(name: str) -> Column:
    """Column by exact name, safe for dots, accents, '%' and '/'."""
    return F.col(f"`{name.replace('`', '``')}`")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`normalize_header`. Raises TypeError for
    anything but a DataFrame and ValueError when two columns would end up with
    the same name."""
    if not isinstance(df, DataFrame):
        raise TypeError(f"expected a DataFrame, got {type(df).__name__}")
    names = [normalize_header(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {original!r} both normalize to {new!r}")
        seen[new] = original
    if names == df.columns:
        return df
    return df.toDF(*names)


def contract_cast(c: Column, source: T.DataType, target: str) -> Column:
    """Cast one column to the contract type without ever raising.

    Text uses the strict parsers (plain decimals, the three sale-date layouts,
    plain-digit integers); other sources use ``try_cast``."""
    if isinstance(source, T.StringType):
        if target == "double":
            return parse_amount(c)
        if target == "timestamp":
            return parse_sale_timestamp(c)
        if target == "int":
            return parse_digits_int(c)
        if target == "string":
            return c
    return c.try_cast(target)


def cast_columns(df: DataFrame, contract: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Cast the contract's columns that exist, in one projection; other columns and
    the column order stay as they are. By default a value that does not parse
    becomes NULL; with ``strict`` a plain ``cast`` is used, which fails the job
    on a bad value when ANSI mode is on."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name in df.columns:
        target = contract.get(name)
        if target is None or fields[name].simpleString() == target:
            out.append(quoted(name))
        elif strict:
            out.append(quoted(name).cast(target).alias(name))
        else:
            out.append(contract_cast(quoted(name), fields[name], target).alias(name))
    return df.select(*out)


def tidy_strings(df: DataFrame) -> DataFrame:
    """Trim U+0020 and lower-case every string column, in one projection."""
    out = []
    for f in df.schema.fields:
        c = quoted(f.name)
        out.append(tidy(c).alias(f.name) if isinstance(f.dataType, T.StringType) else c)
    return df.select(*out)
