"""Country/currency dimension and country-name translation, as joins.

The catalogues are small lookup tables; every lookup is a left join on a
key that is made unique first, so no lookup ever changes the row count of the
table it enriches. Spark broadcasts a catalogue side only when its measured
size is under ``spark.sql.autoBroadcastJoinThreshold``; otherwise it plans a
shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintet.contracts import COUNTRY_CURRENCY_CONTRACT
from quintet.operators.columns import quoted
from quintet.plans.cleaning import Cleaned, clean_table

ALIAS_COLUMNS = ("name", "official_name", "common_name", "alpha_2", "alpha_3")


def first_currency_by_country(currencies: DataFrame) -> DataFrame:
    """alpha_2 and the first currency, in catalogue order, whose country list holds
    it. A NULL or empty list contributes nothing."""
    return (
        currencies.select("ordinal", "code", F.explode("countries").alias("alpha_2"))
        .groupBy("alpha_2")
        .agg(F.min(F.struct("ordinal", "code")).alias("m"))
        .select("alpha_2", F.col("m.code").alias("first_code"))
    )


def listed_currency_by_country(countries: DataFrame, currency_lists: DataFrame) -> DataFrame:
    """alpha_2 and the first currency the second source lists for the country's
    English name, matched ignoring case (an exact-case spelling wins, then the
    smallest spelling). An empty list gives NULL."""
    lists = currency_lists.select(F.col("name").alias("list_name"), "currencies")
    joined = countries.select("alpha_2", "name").join(lists, F.lower(F.col("name")) == F.lower(F.col("list_name")))
    best = joined.groupBy("alpha_2").agg(
        F.min(F.struct((F.col("name") != F.col("list_name")).alias("inexact"), "list_name", "currencies")).alias("m")
    )
    return best.select("alpha_2", F.try_element_at(F.col("m.currencies"), F.lit(1)).alias("listed_code"))


def currency_names(currencies: DataFrame) -> DataFrame:
    """Upper-case code to catalogue name (first in catalogue order if repeated)."""
    return (
        currencies.groupBy(F.upper(F.col("code")).alias("name_code"))
        .agg(F.min(F.struct("ordinal", "name")).alias("m"))
        .select("name_code", F.col("m.name").alias("currency_name"))
    )


def build_country_currency(countries: DataFrame, currencies: DataFrame, currency_lists: DataFrame) -> DataFrame:
    """One row per catalogue country: 'País (en)', 'Código ISO', 'Moeda',
    'Código Moeda'. The code is the first catalogue currency listing the country,
    else the first currency the second source lists for its name; the name is
    looked up from the code."""
    first = first_currency_by_country(currencies)
    listed = listed_currency_by_country(countries, currency_lists)
    names = currency_names(currencies)
    coded = (
        countries.select("alpha_2", "name")
        .join(first, "alpha_2", "left")
        .join(listed, "alpha_2", "left")
        .withColumn("code", F.coalesce(F.col("first_code"), F.col("listed_code")))
    )
    named = coded.join(names, F.upper(F.col("code")) == F.col("name_code"), "left")
    return named.select(
        F.col("name").alias("País (en)"),
        F.col("alpha_2").alias("Código ISO"),
        F.col("currency_name").alias("Moeda"),
        F.col("code").alias("Código Moeda"),
    )


def portuguese_names(territory: DataFrame, locale: str = "pt") -> DataFrame:
    """alpha_2 to its name in ``locale`` (one per code)."""
    return (
        territory.where(F.col("locale") == locale)
        .groupBy(F.col("alpha_2").alias("pt_code"))
        .agg(F.min("name").alias("pais_ptbr"))
    )


def localize_by_iso(df: DataFrame, code_column: str, territory: DataFrame) -> DataFrame:
    """Add ``pais_ptbr``: the Portuguese name of the alpha-2 code in ``code_column``,
    upper-cased but not trimmed; unknown or NULL gives NULL."""
    names = portuguese_names(territory)
    return df.join(names, F.upper(quoted(code_column)) == F.col("pt_code"), "left").drop("pt_code")


def country_aliases(countries: DataFrame, extra: DataFrame | None = None) -> DataFrame:
    """Lower-case alias to alpha_2 over every name and code of the catalogue, plus
    optional extra (alias, alpha_2) rows. Aliases naming two countries are
    ambiguous and dropped."""
    pairs = F.array(*[F.struct(F.col(c).alias("alias"), F.col("alpha_2").alias("a2")) for c in ALIAS_COLUMNS])
    aliases = countries.select(F.inline(pairs)).where(F.col("alias").isNotNull())
    if extra is not None:
        aliases = aliases.unionByName(extra.select(F.col("alias"), F.col("alpha_2").alias("a2")))
    return (
        aliases.groupBy(F.lower(F.col("alias")).alias("alias_key"))
        .agg(F.count_distinct("a2").alias("n"), F.min("a2").alias("alias_alpha_2"))
        .where(F.col("n") == 1)
        .drop("n")
    )


def localize_by_name(
    df: DataFrame, name_column: str, countries: DataFrame, territory: DataFrame, extra_aliases: DataFrame | None = None
) -> DataFrame:
    """Add ``pais_ptbr`` from an English country name: exact, case-insensitive
    match over catalogue names and codes, then the Portuguese name. No match, an
    ambiguous match or no Portuguese name gives NULL and keeps the row."""
    aliases = country_aliases(countries, extra_aliases)
    names = portuguese_names(territory)
    resolved = aliases.join(names, F.col("alias_alpha_2") == F.col("pt_code")).select("alias_key", "pais_ptbr")
    return df.join(resolved, F.lower(quoted(name_column)) == F.col("alias_key"), "left").drop("alias_key")


def clean_country_currency(dimension: DataFrame, territory: DataFrame) -> Cleaned:
    """The dimension through the shared cleaner, with ``pais_ptbr`` added from the
    ISO code after the casts (and lower-cased with every other string)."""
    return clean_table(
        dimension,
        COUNTRY_CURRENCY_CONTRACT,
        enrich=lambda typed: localize_by_iso(typed, "código_iso", territory),
    )


def countries_without_currency(dimension: DataFrame) -> DataFrame:
    """Countries left with no currency code, or with a code the catalogue cannot
    name."""
    reason = F.when(F.col("Código Moeda").isNull(), F.lit("no_currency")).when(F.col("Moeda").isNull(), F.lit("unknown_code"))
    return dimension.select(
        F.col("Código ISO").alias("alpha_2"),
        F.col("País (en)").alias("name"),
        F.col("Código Moeda").alias("code"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def currency_shared_by_countries(dimension: DataFrame) -> DataFrame:
    """Currency codes assigned to two or more countries, with their alpha-2 list."""
    return (
        dimension.where(F.col("Código Moeda").isNotNull())
        .groupBy(F.col("Código Moeda").alias("code"))
        .agg(
            F.max("Moeda").alias("name"),
            F.count(F.lit(1)).alias("countries"),
            F.array_sort(F.collect_list("Código ISO")).alias("alpha_2_list"),
        )
        .where(F.col("countries") >= 2)
    )


def sales_country_currency_check(
    sales: DataFrame, cleaned_dimension: DataFrame, configured: dict[str, str], aliases: dict[str, str]
) -> DataFrame:
    """For each cleaned sales country label: its rows, the catalogue country it
    resolves to through the Portuguese name (``aliases`` maps labels that
    differ), the currency the dimension assigns, the currency amounts are taken
    to be in (``configured``), and whether the two agree. Sales are aggregated
    to one row per label before the join."""
    per = sales.groupBy(F.col("pais").alias("country")).agg(F.count(F.lit(1)).alias("rows"))
    dim = (
        cleaned_dimension.where(F.col("pais_ptbr").isNotNull())
        .groupBy(F.col("pais_ptbr").alias("dim_name"))
        .agg(F.min(F.struct(F.col("código_iso").alias("alpha_2"), F.col("código_moeda").alias("code"))).alias("m"))
    )
    alias_map = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    cfg_map = F.create_map(*[F.lit(x) for kv in configured.items() for x in kv])
    key = F.coalesce(F.try_element_at(alias_map, F.col("country")), F.col("country"))
    joined = per.join(dim, key == F.col("dim_name"), "left")
    dimension_currency = F.upper(F.col("m.code"))
    configured_currency = F.try_element_at(cfg_map, F.col("country"))
    return joined.select(
        "country",
        F.col("rows").cast("bigint").alias("rows"),
        F.upper(F.col("m.alpha_2")).alias("alpha_2"),
        dimension_currency.alias("dimension_currency"),
        configured_currency.alias("configured_currency"),
        F.coalesce(dimension_currency == configured_currency, F.lit(False)).alias("agrees"),
    )
