"""Economic indicators: from long observations to a country-by-year panel.

The panel is one conditional aggregation grouped by (country, year): one
shuffle, where chaining full outer joins per series would need one per join.
An observation given twice with different values resolves to the larger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintet.contracts import INDICATOR_CONTRACT, INDICATORS, PANEL_YEARS
from quintet.functions.dates import parse_year_lenient
from quintet.functions.text import normalize_header
from quintet.plans.cleaning import Cleaned, clean_table
from quintet.plans.geo import localize_by_name


def _usable(obs: DataFrame) -> DataFrame:
    """Observations of the five series with a readable year and a real value."""
    return (
        obs.where(F.col("code").isin(list(INDICATORS)))
        .withColumn("year", parse_year_lenient(F.col("obs_date")))
        .where(F.col("year").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value"))
    )


def build_indicator_panel(obs: DataFrame, years=PANEL_YEARS) -> DataFrame:
    """country, one column per indicator (its Portuguese label), Ano. A country
    appears for a year when it has any value that year; missing series are NULL
    and every indicator column exists even when no value does."""
    usable = _usable(obs).where(F.col("year").isin(list(years)))
    series = [F.max(F.when(F.col("code") == code, F.col("value"))).alias(label) for code, label in INDICATORS.items()]
    return usable.groupBy("country", "year").agg(*series).select(
        "country", *[F.col(f"`{label}`") for label in INDICATORS.values()], F.col("year").cast("int").alias("Ano")
    )


def clean_indicators(panel: DataFrame, countries: DataFrame, territory: DataFrame) -> Cleaned:
    """The panel through the shared cleaner, with ``pais_ptbr`` translated from the
    English country name after the casts."""
    return clean_table(
        panel,
        INDICATOR_CONTRACT,
        enrich=lambda typed: localize_by_name(typed, "country", countries, territory),
    )


SORTED_CODES = sorted(INDICATORS)


def indicator_coverage(obs: DataFrame) -> DataFrame:
    """Per (country, year), over all years: how many of the five series have a
    value, and which are missing."""
    agg = _usable(obs).groupBy("country", "year").agg(F.collect_set("code").alias("codes"))
    return agg.select(
        "country",
        F.col("year").cast("int").alias("year"),
        F.size("codes").cast("int").alias("available"),
        F.array_sort(F.array_except(F.array(*[F.lit(c) for c in SORTED_CODES]), F.col("codes"))).alias("missing_codes"),
    )


def indicator_yoy_change(indicators: DataFrame) -> DataFrame:
    """Change of each indicator from 2022 to 2023 for countries with both values."""
    names = [normalize_header(label) for label in INDICATORS.values()]
    pairs = F.array(*[F.struct(F.lit(n).alias("indicator"), F.col(f"`{n}`").alias("value")) for n in names])
    long = indicators.select("country", "ano", F.inline(pairs))
    agg = long.groupBy("country", "indicator").agg(
        F.max(F.when(F.col("ano") == 2022, F.col("value"))).alias("value_2022"),
        F.max(F.when(F.col("ano") == 2023, F.col("value"))).alias("value_2023"),
    )
    return agg.where(F.col("value_2022").isNotNull() & F.col("value_2023").isNotNull()).withColumn(
        "change", F.col("value_2023") - F.col("value_2022")
    )


def indicator_conflicts(obs: DataFrame) -> DataFrame:
    """(country, code, obs_date) given more than once with different values."""
    real = obs.where(F.col("value").isNotNull() & ~F.isnan("value"))
    agg = real.groupBy("country", "code", "obs_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("value").alias("distinct_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return agg.where(F.col("distinct_values") > 1)


def unresolved_countries(obs: DataFrame, countries: DataFrame, territory: DataFrame) -> DataFrame:
    """Indicator country texts the translation cannot resolve, with their number
    of observations."""
    counts = obs.groupBy("country").agg(F.count(F.lit(1)).alias("observations"))
    return (
        localize_by_name(counts, "country", countries, territory)
        .where(F.col("pais_ptbr").isNull())
        .select("country", "observations")
    )


# --- the panel's single steps, and the join-based form of the merge -----------------


def label_observations(obs: DataFrame) -> DataFrame:
    """The requested series only, each row labelled with its panel column name."""
    labels = F.create_map(*[F.lit(x) for kv in INDICATORS.items() for x in kv])
    return obs.where(F.col("code").isin(list(INDICATORS))).withColumn("label", F.try_element_at(labels, F.col("code")))


def with_parsed_date(obs: DataFrame) -> DataFrame:
    """``date``: the observation date parsed leniently (a bare year is January 1st);
    unreadable text gives NULL."""
    return obs.withColumn("date", F.to_date(F.try_to_timestamp(F.col("obs_date"))))


def observations_in_years(obs: DataFrame, years=PANEL_YEARS) -> DataFrame:
    """Observations whose date falls in one of ``years``; unreadable dates drop out."""
    return with_parsed_date(obs).where(F.year("date").isin(list(years))).withColumn("year", F.year("date"))


def drop_missing(obs: DataFrame) -> DataFrame:
    """Keep country, code, year and value, dropping rows where country or value is
    NULL or NaN."""
    return obs.select("country", "code", "year", "value").where(
        F.col("country").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value")
    )


def stack_years(per_year: dict[int, DataFrame]) -> DataFrame:
    """Tag each yearly table with its year in ``Ano`` and union by column name; a
    column missing in one year is filled with NULL."""
    out = None
    for year, table in per_year.items():
        tagged = table.withColumn("Ano", F.lit(year).cast("int"))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def panel_by_joins(obs: DataFrame, years=PANEL_YEARS) -> DataFrame:
    """The panel as the chain of full outer joins on country, one per series and
    year, then stacked. Each series is first reduced to one value per country
    (the larger on conflict), so it equals :func:`build_indicator_panel`; that
    aggregate form needs one shuffle where this needs one per join."""
    clean = drop_missing(observations_in_years(label_observations(obs), years))
    per_year = {}
    for year in years:
        merged = None
        for code, label in INDICATORS.items():
            series = (
                clean.where((F.col("year") == year) & (F.col("code") == code))
                .groupBy("country")
                .agg(F.max("value").alias(label))
            )
            merged = series if merged is None else merged.join(series, "country", "full")
        per_year[year] = merged
    return stack_years(per_year)


# Sales labels that differ from the Portuguese country name used by the panel.
SALES_COUNTRY_ALIASES = {"eua": "estados unidos"}


def country_year_context(sales: DataFrame, cleaned_indicators: DataFrame, aliases=None) -> DataFrame:
    """Each sales country's yearly revenue, profit and margin beside that
    country's economic indicators for the year, as context for the question of
    leaving a country. Sales labels are matched to the panel's Portuguese
    country name (``aliases`` maps labels that differ, such as 'eua'); a country
    or year without indicators keeps NULLs. Both sides are aggregated before the
    join, so it joins a few rows per country and year."""
    aliases = SALES_COUNTRY_ALIASES if aliases is None else aliases
    per = sales.where(F.col("data").isNotNull()).groupBy(F.col("pais").alias("country"), F.year("data").alias("ano")).agg(
        F.sum("valor_total_c_desconto").alias("revenue"), F.sum("lucro").alias("profit")
    )
    names = [normalize_header(label) for label in INDICATORS.values()]
    panel = (
        cleaned_indicators.where(F.col("pais_ptbr").isNotNull())
        .groupBy(F.col("pais_ptbr").alias("panel_country"), F.col("ano").alias("panel_ano"))
        .agg(*[F.max(F.col(f"`{n}`")).alias(n) for n in names])
    )
    if aliases:
        mapping = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
        key = F.coalesce(F.try_element_at(mapping, F.col("country")), F.col("country"))
    else:
        key = F.col("country")
    joined = per.join(panel, (key == F.col("panel_country")) & (F.col("ano") == F.col("panel_ano")), "left")
    return joined.select(
        "country",
        F.col("ano").cast("int").alias("ano"),
        "revenue",
        "profit",
        F.when(F.col("revenue") != 0, F.col("profit") / F.col("revenue")).alias("margin"),
        *[F.col(f"`{n}`") for n in names],
    )
