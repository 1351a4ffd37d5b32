"""Jobs that write tables: the dashboard refresh, the partitioned export, the
validation split and the restartable batch-by-batch load.

Every write goes through :class:`quintet.sources.TableStore`, so a failed run
never damages the previous version and nothing is ever deleted.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from quintet.contracts import COUNTRY_CURRENCY_CONTRACT, FX_CONTRACT, INDICATOR_CONTRACT, SALES_CONTRACT
from quintet.operators.joins import join_on_keys
from quintet.operators.profile import null_profile_long
from quintet.plans import fx, geo, indicators
from quintet.plans.cleaning import Cleaned, clean_table
from quintet.plans.quality import QUARANTINE_COLUMNS, quarantine_reasons
from quintet.plans.sales import SALES_COLUMNS, SALES_SCHEMA, clean_sales
from quintet.sources.sales_table import SalesTable, batch_sizes
from quintet.sources.store import TableStore
from quintet.sources.tables import read_raw
from quintet.streaming.sales_stream import run_clean_sales

LOG = logging.getLogger(__name__)


def cleaned_tables(spark: SparkSession, folder: str, observations: dict[str, Observation] | None = None) -> dict[str, Cleaned]:
    """The four cleaned tables a dashboard reads, keyed by table name. With
    ``observations``, each table's before-cast null profile (and row count) is
    gathered during whatever action runs it."""
    obs = observations or {}

    def raw(name: str) -> DataFrame:
        return read_raw(spark, folder, name)

    dimension = geo.build_country_currency(raw("country_catalog"), raw("currency_catalog"), raw("currency_lists"))
    territory = raw("territory_names")
    panel = indicators.build_indicator_panel(raw("indicator_obs"))
    countries = raw("country_catalog")
    return {
        "sales": clean_table(raw("billing_raw"), SALES_CONTRACT, observation=obs.get("sales")),
        "fx_rates": clean_table(fx.build_fx_rates(raw("fx_responses")), FX_CONTRACT, observation=obs.get("fx_rates")),
        "indicators": clean_table(
            panel,
            INDICATOR_CONTRACT,
            enrich=lambda t: geo.localize_by_name(t, "country", countries, territory),
            observation=obs.get("indicators"),
        ),
        "country_currency": clean_table(
            dimension,
            COUNTRY_CURRENCY_CONTRACT,
            enrich=lambda t: geo.localize_by_iso(t, "código_iso", territory),
            observation=obs.get("country_currency"),
        ),
    }


def cleaned_tables_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One long null profile (table_name, column_name, missing, rows) over the
    outputs of the four cleaners."""
    out = None
    for name, cleaned in cleaned_tables(spark, folder).items():
        part = null_profile_long(cleaned.table, name)
        out = part if out is None else out.unionByName(part)
    return out


def refresh_all_tables(spark: SparkSession, folder: str, store: TableStore) -> tuple[DataFrame, dict[str, dict]]:
    """Rebuild and write the four cleaned tables, each as a new version that
    replaces the previous one only once fully written. Returns (table_name,
    rows) per written table and each table's before-cast null profile; both
    come from metrics observed during the writes, so no table is read twice."""
    observations = {name: Observation(f"profile_{name}_{uuid.uuid4().hex[:6]}") for name in
                    ("sales", "fx_rates", "indicators", "country_currency")}
    tables = cleaned_tables(spark, folder, observations)

    def write(name: str) -> tuple[str, int]:
        partition = ["ano"] if name == "sales" else []
        counted = Observation(f"rows_{name}_{uuid.uuid4().hex[:6]}")
        store.write(tables[name].table.observe(counted, F.count(F.lit(1)).alias("rows")), name, partition_by=partition)
        return name, int(counted.get["rows"])

    # The four writes are independent jobs; submitting them together lets the
    # small tables run alongside the sales table instead of after it.
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        rows = list(pool.map(write, list(tables)))
    profiles = {name: observations[name].get for name in tables}
    return spark.createDataFrame(rows, "table_name string, rows bigint"), profiles


# CSV keeps NULL and empty text apart (NULL is written as \N) and every space.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_sales_partitions(
    sales: DataFrame, store: TableStore, table: str = "sales_export", fmt: str = "parquet"
) -> DataFrame:
    """Write cleaned sales partitioned by ``ano`` (NULL years in their own
    partition) as a new version of ``table`` (Parquet, or CSV with a header for
    spreadsheet users), and report rows per partition from what was written."""
    if fmt == "csv":
        store.write(sales, table, partition_by=["ano"], fmt="csv", options=CSV_OPTIONS)
        written = store.read(table, schema=sales.schema, fmt="csv", options=CSV_OPTIONS)
    else:
        store.write(sales, table, partition_by=["ano"])
        written = store.read(table, schema=sales.schema)
    return written.groupBy("ano").agg(F.count(F.lit(1)).alias("rows"))


def sales_validation_quarantine(
    sales: DataFrame, store: TableStore, accepted: str = "sales_accepted", quarantine: str = "sales_quarantine"
) -> DataFrame:
    """Write usable rows to ``accepted`` and the others, with their reasons, to
    ``quarantine``. Returns the quarantined rows as written."""
    tagged = quarantine_reasons(sales)
    bad = tagged.where(F.size("reasons") > 0)
    store.write(tagged.where(F.size("reasons") == 0).drop("reasons"), accepted)
    store.write(bad, quarantine)
    return store.read(quarantine, schema=bad.schema).select(*QUARANTINE_COLUMNS)


class IncrementalSalesLoad:
    """Load the sales export into the shared sales table batch by batch.

    Each commit appends landing batches in order of (loaded_at, batch_id) and takes effect
    wholly or not at all. A run that stops at any point leaves no half batch behind, and the
    next one appends what the table lacks, whoever wrote the rest of it.

    Every commit reads the export once. So a run makes ``COMMITS`` of even size, however many
    batches have landed; ``batches_per_commit`` sets their size instead."""

    #: More commits lose less work when a run stops, and read the export more often.
    COMMITS = 4

    def __init__(self, spark: SparkSession, root: str, batches_per_commit: int | None = None):
        self.target = SalesTable(spark, root, SALES_SCHEMA)
        self.batches_per_commit = batches_per_commit

    @property
    def data_dir(self) -> str:
        return f"{self.target.root}/data"

    def commits(self) -> DataFrame:
        """One row per batch in the table: batch_id, loaded_at, rows."""
        return self.target.batches().select("batch_id", "loaded_at", "rows")

    def table(self, schema=None) -> DataFrame:
        return self.target.read()

    def run(self, raw: DataFrame, max_commits: int | None = None, landed_before: str | None = None,
            landed: DataFrame | None = None) -> DataFrame:
        """Load pending batches, at most ``max_commits`` commits in this run (None: all), and
        only batches that began to land before ``landed_before``, if given. ``landed`` are the
        ``batch_sizes`` of ``raw``, if known. Returns the records of every batch in the table."""
        landed = batch_sizes(raw) if landed is None else landed
        if landed_before is not None:
            landed = landed.where(F.col("first") < F.lit(landed_before).cast("timestamp_ntz"))
        pending = join_on_keys(landed, self.target.batches().select("batch_id"), ["batch_id"], "left_anti")
        # One row per pending batch: the numbering window runs over batch ids only.
        order = Window.orderBy("loaded_at", "batch_id")
        if self.batches_per_commit is None:
            chunk = F.ntile(self.COMMITS).over(order) - 1
        else:
            chunk = F.floor((F.row_number().over(order) - 1) / self.batches_per_commit)
        # Stored, so that each commit finds its batches as they were numbered and Spark knows how few they are.
        plan = TableStore(self.target.spark, self.target.root).write(
            pending.select("batch_id", "loaded_at", "rows", chunk.cast("long").alias("chunk")), "pending", partition_by=["chunk"]
        )
        numbered = self.target.spark.read.schema("batch_id bigint, loaded_at timestamp_ntz, rows bigint, chunk bigint").parquet(plan)
        ranges = numbered.groupBy("chunk").agg(F.min("batch_id").alias("first"), F.max("batch_id").alias("last"))
        for part in sorted(ranges.collect(), key=lambda r: r.chunk)[:max_commits]:
            # The range lets the scan skip files of other batches; the join picks the very ones.
            near = raw.where(F.col("batch_id").between(part["first"], part["last"]) | F.col("batch_id").isNull())
            batches = numbered.where(F.col("chunk") == part.chunk).select("batch_id", "loaded_at", "rows")
            rows = join_on_keys(near, batches.select("batch_id"), ["batch_id"], "left_semi")
            self.target.append_batches(clean_sales(rows).table.select(*SALES_COLUMNS), batches=batches)
        return self.commits()


def incremental_sales_load(spark: SparkSession, raw: DataFrame, root: str, max_commits: int | None = None,
                           batches_per_commit: int | None = None) -> DataFrame:
    return IncrementalSalesLoad(spark, root, batches_per_commit).run(raw, max_commits)


__all__ = [
    "IncrementalSalesLoad",
    "SALES_COLUMNS",
    "cleaned_tables",
    "cleaned_tables_null_profile",
    "export_sales_partitions",
    "incremental_sales_load",
    "refresh_all_tables",
    "sales_validation_quarantine",
]


def write_cleaned(cleaned_with_profile, store: TableStore, table: str, partition_by=()) -> tuple[DataFrame, dict]:
    """Write a cleaned table built with an ``Observation`` and return the written
    table (read back with the cleaned schema) and the before-cast null profile
    gathered during the write."""
    cleaned, profile = cleaned_with_profile
    store.write(cleaned.table, table, partition_by=list(partition_by))
    return store.read(table, schema=cleaned.table.schema).select(*cleaned.table.columns), profile.get


def clean_fx_rates_job(spark: SparkSession, folder: str, store: TableStore) -> tuple[DataFrame, dict]:
    """Build the quote table from the landed responses, clean it (profile before
    the casts; the negative-value audit finds no audited column) and write it as
    the ``fx_rates`` table."""
    profile = Observation(f"profile_fx_rates_{uuid.uuid4().hex[:6]}")
    cleaned = clean_table(fx.build_fx_rates(read_raw(spark, folder, "fx_responses")), FX_CONTRACT, observation=profile)
    return write_cleaned((cleaned, profile), store, "fx_rates")


def triage_job(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Classify every landed response; accepted ones feed the quote table
    (``fx_quotes``) and rejected ones go to ``fx_rejects`` with their outcome.
    Returns the triage of every response."""
    responses = read_raw(spark, folder, "fx_responses")
    store.write(fx.rejected_responses(responses), "fx_rejects")
    store.write(fx.quote_rows(responses), "fx_quotes")
    return fx.response_triage(responses)


class RateTable:
    """The current exchange-rate table kept in a :class:`TableStore`.

    ``upsert`` merges one collector run's quotes into the stored table and writes
    the result as a new version: per (data, base, moeda) a non-NULL rate beats a
    NULL one, then the later fetch, then the larger request id. Upserting runs
    in any order, or the same run twice, gives the same table."""

    SCHEMA = "data string, base string, moeda string, taxa double, fetched_at timestamp_ntz, request_id bigint"

    def __init__(self, store: TableStore, table: str = "fx_rates_current"):
        self.store = store
        self.table = table

    def current(self) -> DataFrame | None:
        if self.store.current(self.table) is None:
            return None
        return self.store.read(self.table, schema=self.SCHEMA)

    def upsert(self, run_responses: DataFrame) -> DataFrame:
        incoming = fx.fx_rates_upsert(run_responses)
        merged = fx.merge_rates(self.current(), incoming)
        self.store.write(merged.repartition(1), self.table)
        return self.current()


def build_fx_rates_job(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Build the monthly quote table from the landed responses. Rejected responses
    are written to ``fx_rejects`` and logged (they are not retried), and the
    months of the 2022–2023 collector calendar without any accepted response are
    written to ``fx_missing_months``. Returns the quote table."""
    responses = read_raw(spark, folder, "fx_responses")
    rejects_dir = store.write(fx.rejected_responses(responses), "fx_rejects")
    missing_dir = store.write(fx.missing_months(spark, responses), "fx_missing_months")
    by_outcome = spark.read.parquet(rejects_dir).groupBy("outcome").count().collect()
    missing = spark.read.parquet(missing_dir).count()
    LOG.warning(
        "exchange-rate responses rejected (not retried): %s; calendar months without an accepted response: %d",
        {r["outcome"]: r["count"] for r in by_outcome},
        missing,
    )
    return fx.build_fx_rates(responses)


def shared_sales_load(spark: SparkSession, folder: str, root: str, stream_from: str = "2023-07-01") -> DataFrame:
    """Fill one sales table by all three writers: the batch load takes the batches that began
    to land before ``stream_from``, the stream what is left, and a refresh rebuilds the
    table. Returns for each batch who appended it, and its rows before and after the
    refresh. Started again after a stop, it ends with the same table."""
    raw = read_raw(spark, folder, "billing_raw")
    load = IncrementalSalesLoad(spark, root)
    # Counted once for the batch load and the refresh.
    landed = TableStore(spark, root).replace(batch_sizes(raw), "landed")
    load.run(raw, landed_before=stream_from, landed=landed)
    run_clean_sales(spark, folder, root, f"{root}/stream-progress")
    load.target.refresh(clean_sales(raw).table.select(*SALES_COLUMNS), batches=landed)
    appended = load.target.appended().select("batch_id", "writer", F.col("rows").alias("appended_rows"))
    now = load.target.read().groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    return join_on_keys(appended, now, ["batch_id"], "left").select("batch_id", "writer", "appended_rows", "rows")
