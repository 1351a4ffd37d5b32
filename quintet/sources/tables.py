"""Landed input tables, read with explicit schemas.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Reading with an
explicit schema skips inference and lets Catalyst prune columns and push
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quintet.functions.text import header_key

RAW_TABLES: dict[str, str] = {
    # Sales export: every business value is text.
    "billing_raw": (
        "tipos_de_clientes string, pais string, produto string, valor_total string, desconto string, "
        "valor_total_c_desconto string, custo_total string, lucro string, data string, mes string, "
        "ano string, cliente string, observacoes string, batch_id bigint, loaded_at timestamp_ntz"
    ),
    # Landed answers of the historical exchange-rate API.
    "fx_responses": (
        "request_id bigint, run_id bigint, request_date string, status int, body string, fetched_at timestamp_ntz"
    ),
    # Invoice ledger: one row per line of an invoice or credit note.
    "invoice_lines": (
        "line_id bigint, invoice_id bigint, reverses_line_id bigint, cliente string, produto string, "
        "valor_total_c_desconto double, data timestamp_ntz"
    ),
    # Economic indicator observations, long format.
    "indicator_obs": "country string, code string, obs_date string, value double",
    # Country catalogue (ISO 3166 style).
    "country_catalog": (
        "alpha_2 string, alpha_3 string, numeric string, name string, official_name string, common_name string"
    ),
    # Currency catalogue (ISO 4217 style), in catalogue order.
    "currency_catalog": "ordinal int, code string, name string, countries array<string>",
    # Currencies per country name, as a second source lists them.
    "currency_lists": "name string, currencies array<string>",
    # Localized country names.
    "territory_names": "locale string, alpha_2 string, name string",
}


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_raw(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read landed table ``name`` from ``folder`` with its declared schema.

    ``fmt`` is 'parquet' (the default), 'json' (one object per line) or 'csv'
    (with a header; list columns hold space-separated codes and are split on
    load, an empty field giving an empty list)."""
    schema = T.StructType.fromDDL(RAW_TABLES[name])
    path = table_path(folder, name, fmt)
    if fmt == "parquet":
        landed = spark.read.parquet(path)
        if set(schema.names) <= set(landed.columns):
            return spark.read.schema(schema).parquet(path)
        return match_headers(landed, schema)
    if fmt == "json":
        return spark.read.schema(schema).json(path)
    if fmt == "csv":
        text_schema = T.StructType(
            [T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.ArrayType) else f.dataType) for f in schema]
        )
        df = spark.read.schema(text_schema).option("header", True).option("emptyValue", "").csv(path)
        out = []
        for f in schema:
            if isinstance(f.dataType, T.ArrayType):
                codes = F.filter(F.split(F.trim(F.col(f.name)), " "), lambda c: c != "")
                out.append(F.when(F.col(f.name).isNotNull(), codes).alias(f.name))
            else:
                out.append(F.col(f.name))
        return df.select(*out)
    raise ValueError(f"unsupported format {fmt!r}")


def match_headers(landed: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` from a table whose headers may be written in another way,
    such as 'País' or 'VALOR TOTAL C/ DESCONTO'. A column that no header names is NULL;
    two headers for one column are an error."""
    found: dict[str, str] = {}
    for name in landed.columns:
        if found.setdefault(header_key(name), name) != name:
            raise ValueError(f"columns {found[header_key(name)]!r} and {name!r} both name {header_key(name)!r}")
    named = {f.name: found.get(header_key(f.name)) for f in schema}
    return landed.select(
        *[(F.lit(None) if named[f.name] is None else F.col(f"`{named[f.name].replace('`', '``')}`")).cast(f.dataType).alias(f.name)
          for f in schema]
    )


def read_raw_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read landed table ``name`` as a stream of Parquet files.

    ``folder`` is either a landing folder that receives new files of the table
    over time, or a folder holding ``<name>.parquet``; only files of that table
    are picked up."""
    reader = spark.readStream.schema(RAW_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(
        _stream_source(spark, folder, name)
    )


def _stream_source(spark: SparkSession, folder: str, name: str) -> str:
    """The table's own dataset when the folder holds one, else the folder."""
    candidate = table_path(folder, name)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(candidate)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return candidate if fs.exists(path) else folder
