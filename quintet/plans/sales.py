"""Sales cleaning and sales table loads."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quintet.contracts import AUDIT_COLUMNS, PERIOD_END, PERIOD_START, SALES_CONTRACT, SALES_HEADER_FORMS
from quintet.operators.audit import negative_rows
from quintet.operators.columns import normalize_columns
from quintet.operators.distinct import distinct_rows
from quintet.plans.cleaning import Cleaned, clean_table
from quintet.sources.store import TableStore
from quintet.sources.tables import read_raw

SALES_COLUMNS = (
    "tipos_de_clientes", "pais", "produto", "valor_total", "desconto", "valor_total_c_desconto",
    "custo_total", "lucro", "data", "mes", "ano", "cliente", "observacoes", "batch_id", "loaded_at",
)

SALES_SCHEMA = (
    "tipos_de_clientes string, pais string, produto string, valor_total double, desconto double, "
    "valor_total_c_desconto double, custo_total double, lucro double, data timestamp, mes string, ano int, "
    "cliente string, observacoes string, batch_id bigint, loaded_at timestamp_ntz"
)


def plain_headers(raw: DataFrame) -> DataFrame:
    """Standard column names for an export, whether its headers are written plainly
    or with accents and signs ('País', 'Mês', 'Valor Total c/ Desconto')."""
    named = normalize_columns(raw)
    return named.toDF(*[SALES_HEADER_FORMS.get(c, c) for c in named.columns])


def clean_sales(raw: DataFrame) -> Cleaned:
    """Clean the raw sales export, keeping every row.

    Amounts become double only from plain decimal text, ``data`` a timestamp from
    the three ISO layouts, ``ano`` an int from plain digits; every string column
    is trimmed of U+0020 and lower-cased. ``batch_id`` and ``loaded_at`` pass
    through."""
    return clean_table(plain_headers(raw), SALES_CONTRACT)


def cleaned_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned sales table computed from ``<folder>/billing_raw.parquet``."""
    return clean_sales(read_raw(spark, folder, "billing_raw")).table


def clean_sales_job(spark: SparkSession, folder: str, store: TableStore) -> tuple[DataFrame, dict]:
    """Clean the sales export and write it as the ``sales`` table, partitioned by
    ``ano``. The before-cast null profile is gathered by ``observe`` during the
    same scan that writes the table and stored as ``sales_null_profile``; the rows
    with a negative amount are stored as ``sales_negative_rows``. Returns the
    written table and the profile (column name to missing count)."""
    profile = Observation(f"sales_null_profile_{uuid.uuid4().hex[:6]}")
    cleaned = clean_table(plain_headers(read_raw(spark, folder, "billing_raw")), SALES_CONTRACT, observation=profile)
    store.write(cleaned.table, "sales", partition_by=["ano"])
    written = store.read("sales", schema=cleaned.table.schema).select(*SALES_COLUMNS)
    missing = profile.get
    store.write(spark.createDataFrame(list(missing.items()), "column string, missing long"), "sales_null_profile")
    store.write(negative_rows(written, AUDIT_COLUMNS), "sales_negative_rows")
    return written, missing


def dedup_sales(raw: DataFrame) -> DataFrame:
    """Keep one copy of raw rows equal in every column (text compared by code
    points, NULL equal to NULL), then clean. One shuffle on the full row."""
    return clean_sales(distinct_rows(raw)).table


def sales_for_period(sales: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Cleaned sales dated in [start, end); undated rows excluded."""
    return sales.where((F.col("data") >= F.to_timestamp(F.lit(start))) & (F.col("data") < F.to_timestamp(F.lit(end))))


def stored_sales(store: TableStore, table: str = "sales") -> DataFrame:
    """The current cleaned sales table written by :func:`clean_sales_job` or the
    dashboard refresh. Metrics computed from it skip re-parsing the export, and
    filters on ``ano`` prune whole partitions."""
    return store.read(table, schema=SALES_SCHEMA).select(*SALES_COLUMNS)
