"""Sales exports from several places, merged although their headers differ."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from quintet.functions.text import header_key, normalize_header
from quintet.plans.sales import SALES_COLUMNS, clean_sales
from quintet.sources.store import TableStore
from quintet.sources.tables import RAW_TABLES, match_headers


def header_report(exports: Mapping[str, DataFrame]) -> list[tuple[str, list[str], list[str]]]:
    """(export, missing columns, headers of unknown columns) for every export."""
    known = {header_key(name): name for name in SALES_COLUMNS}
    report = []
    for export, landed in exports.items():
        found = {header_key(name): name for name in landed.columns}
        missing = [name for key, name in known.items() if key not in found]
        report.append((export, missing, [name for key, name in found.items() if key not in known]))
    return report


def merge_exports(exports: Mapping[str, DataFrame]) -> DataFrame:
    """The cleaned rows of all exports in one table, every row kept.

    Headers name one column if they are equal without accents, case, blanks and signs. A
    column that an export lacks is NULL there. Columns that sales don't have follow at the
    end, cleaned alike, as text if the exports disagree on their type. An export in which
    two headers name one column is an error, found before any row is read."""
    known = {header_key(name) for name in SALES_COLUMNS}
    extra: dict[str, T.StructField] = {}
    for landed in exports.values():
        for field in landed.schema:
            key = header_key(field.name)
            if key not in known:
                first = extra.setdefault(key, T.StructField(normalize_header(field.name), field.dataType))
                if first.dataType != field.dataType:
                    extra[key] = T.StructField(first.name, T.StringType())
    schema = T.StructType([*T.StructType.fromDDL(RAW_TABLES["billing_raw"]), *extra.values()])
    return clean_sales(reduce(DataFrame.unionByName, [match_headers(landed, schema) for landed in exports.values()])).table


def merge_exports_job(exports: Mapping[str, DataFrame], store: TableStore) -> DataFrame:
    """:func:`merge_exports`, with each export's missing and unknown columns written as the
    table ``export_headers``."""
    merged = merge_exports(exports)
    report = store.spark.createDataFrame(header_report(exports), "export string, missing array<string>, unknown array<string>")
    store.write(report, "export_headers")
    return merged
