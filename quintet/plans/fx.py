"""Exchange rates: from landed API responses to a current monthly rate table.

A response is accepted when its HTTP status is 200 and its body is a JSON object
holding a ``quotes`` object. Each accepted response gives one quote row per
entry of ``quotes``, dated with the requested month (never the body's own date).

The current rate table keeps, for each (month, base, currency), the quote of
the latest fetch. Merging is a maximum over an ordering struct (non-NULL rate
first, then fetch time, then request id), which is associative, commutative
and idempotent: merging runs in any order, or the same run twice, gives the
same table, and all runs can be merged in one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quintet.contracts import FX_CONTRACT, FX_FIRST_MONTH, FX_LAST_MONTH, SALES_CURRENCIES
from quintet.functions.numbers import parse_numeric_text, safe_ratio
from quintet.operators.calendar import month_spine
from quintet.plans.cleaning import Cleaned, clean_table

ENVELOPE_SCHEMA = "array<struct<source string, quotes map<string,string>>>"

OUTCOMES = ("ok", "missing", "http_error", "malformed", "no_quotes")


def triage_responses(responses: DataFrame) -> DataFrame:
    """Every response with ``outcome`` and ``quotes`` (entries in ``quotes`` for
    accepted ones, else 0), plus the parsed ``__source`` and ``__quotes``.

    outcome: 'missing' (no status), 'http_error' (status not 200), 'malformed'
    (no body or not a JSON object), 'no_quotes' (an object without a ``quotes``
    object), else 'ok' (an empty ``quotes`` is still 'ok'). Rates are parsed as
    text so one quoted or odd rate cannot null the whole map; of a repeated key the
    last value counts."""
    # Inside brackets, text after the object or a second value no longer parses as one element.
    bodies = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), ENVELOPE_SCHEMA, {"allowSingleQuotes": "false"})
    parsed = responses.withColumn("__env", F.when(F.size(bodies) == 1, bodies[0]))
    outcome = (
        F.when(F.col("status").isNull(), F.lit("missing"))
        .when(F.col("status") != 200, F.lit("http_error"))
        .when(F.col("__env").isNull(), F.lit("malformed"))
        .when(F.col("__env.quotes").isNull(), F.lit("no_quotes"))
        .otherwise(F.lit("ok"))
    )
    return (
        parsed.withColumn("outcome", outcome)
        .withColumn("quotes", F.when(F.col("outcome") == "ok", F.size("__env.quotes")).otherwise(F.lit(0)).cast("int"))
        .withColumn("__source", F.col("__env.source"))
        .withColumn("__quotes", F.col("__env.quotes"))
        .drop("__env")
    )


def response_triage(responses: DataFrame) -> DataFrame:
    """request_id, request_date, outcome, quotes for every response."""
    return triage_responses(responses).select("request_id", "request_date", "outcome", "quotes")


def rejected_responses(responses: DataFrame) -> DataFrame:
    """The rejects table: responses not accepted, with their outcome."""
    return (
        triage_responses(responses)
        .where(F.col("outcome") != "ok")
        .select("request_id", "run_id", "request_date", "status", "outcome", "fetched_at")
    )


def quote_rows(responses: DataFrame) -> DataFrame:
    """One row per quote of each accepted response, with the response's fetch
    time: request_id, Data, Base, Moeda, Taxa, fetched_at."""
    accepted = triage_responses(responses).where(F.col("outcome") == "ok")
    exploded = accepted.select(
        "request_id",
        "request_date",
        "fetched_at",
        F.coalesce(F.col("__source"), F.lit("USD")).alias("base"),
        F.explode("__quotes").alias("pair", "value"),
    )
    pair, base = F.col("pair"), F.col("base")
    currency = F.when(pair.startswith(base), pair.substr(F.length(base) + 1, F.length(pair))).otherwise(pair)
    return exploded.select(
        "request_id",
        F.col("request_date").alias("Data"),
        base.alias("Base"),
        currency.alias("Moeda"),
        parse_numeric_text(F.col("value")).alias("Taxa"),
        "fetched_at",
    )


def build_fx_rates(responses: DataFrame) -> DataFrame:
    """The long monthly quote table: request_id, Data, Base, Moeda, Taxa."""
    return quote_rows(responses).drop("fetched_at")


def missing_months(spark: SparkSession, responses: DataFrame) -> DataFrame:
    """Months of the collector's calendar with no accepted response (logged by the
    build, not retried)."""
    accepted = triage_responses(responses).where(F.col("outcome") == "ok").select(F.col("request_date").alias("month"))
    return month_spine(spark, FX_FIRST_MONTH, FX_LAST_MONTH).join(accepted, "month", "left_anti")


def clean_fx_rates(responses: DataFrame) -> Cleaned:
    """The quote table through the shared cleaner: data becomes a midnight
    timestamp, base and moeda lower case; no row is dropped."""
    return clean_table(build_fx_rates(responses), FX_CONTRACT)


def month_coverage(spark: SparkSession, responses: DataFrame) -> DataFrame:
    """For each month of 2022–2023: responses, accepted ones with at least one
    quote, the latest accepted fetch, and whether the month is covered."""
    triaged = triage_responses(responses)
    good = (F.col("outcome") == "ok") & (F.col("quotes") > 0)
    per_month = triaged.groupBy(F.col("request_date").alias("month")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(good).alias("accepted"),
        F.max(F.when(good, F.col("fetched_at"))).alias("latest_accepted_at"),
    )
    spine = month_spine(spark, FX_FIRST_MONTH, FX_LAST_MONTH)
    joined = spine.join(per_month, "month", "left")
    return joined.select(
        "month",
        F.coalesce(F.col("responses"), F.lit(0)).cast("bigint").alias("responses"),
        F.coalesce(F.col("accepted"), F.lit(0)).cast("bigint").alias("accepted"),
        "latest_accepted_at",
        (F.coalesce(F.col("accepted"), F.lit(0)) > 0).alias("covered"),
    )


RATE_KEY = ("data", "base", "moeda")


def _as_rate_candidates(quotes: DataFrame) -> DataFrame:
    return quotes.select(
        F.col("Data").alias("data"),
        F.col("Base").alias("base"),
        F.col("Moeda").alias("moeda"),
        F.col("Taxa").alias("taxa"),
        "fetched_at",
        "request_id",
    )


def merge_rates(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert rate rows (data, base, moeda, taxa, fetched_at, request_id) into the
    current table: per key, a non-NULL rate beats a NULL one, then the later
    fetch wins, then the larger request id."""
    rows = incoming if current is None else current.unionByName(incoming)
    best = F.max(
        F.struct(
            F.col("taxa").isNotNull().alias("has_rate"),
            F.col("fetched_at").alias("fetched_at"),
            F.col("request_id").alias("request_id"),
            F.col("taxa").alias("taxa"),
        )
    ).alias("best")
    return rows.groupBy(*RATE_KEY).agg(best).select(
        *RATE_KEY, "best.taxa", "best.fetched_at", "best.request_id"
    )


def fx_rates_upsert(responses: DataFrame) -> DataFrame:
    """The current rate table over all landed runs (all runs merged at once, which
    equals merging them one at a time in any order)."""
    return merge_rates(None, _as_rate_candidates(quote_rows(responses)))


def usd_rates(current: DataFrame) -> DataFrame:
    return current.where(F.col("base") == "USD")


def monthly_rates_wide(current: DataFrame) -> DataFrame:
    """One row per month with the US-dollar rates of BRL, ARS, UYU, CLP and EUR."""
    usd = usd_rates(current)
    cols = [F.max(F.when(F.col("moeda") == c, F.col("taxa"))).alias(c.lower()) for c in ("BRL", "ARS", "UYU", "CLP", "EUR")]
    return usd.groupBy(F.col("data").alias("month")).agg(*cols)


def _previous_month(month_text) -> Column:
    return F.date_format(F.add_months(F.to_date(month_text), -1), "yyyy-MM-dd")


def month_over_month_change(current: DataFrame) -> DataFrame:
    """Change of each currency's US-dollar rate against the previous calendar month.
    The window holds one currency's months (calendar-bounded)."""
    usd = usd_rates(current).where(F.col("taxa").isNotNull())
    w = Window.partitionBy("moeda").orderBy("data")
    lagged = usd.select(
        "moeda",
        F.col("data").alias("month"),
        F.col("taxa").alias("rate"),
        F.lag("data").over(w).alias("prev_month"),
        F.lag("taxa").over(w).alias("previous_rate"),
    )
    return lagged.where(F.col("prev_month") == _previous_month(F.col("month"))).select(
        "moeda", "month", "rate", "previous_rate", (safe_ratio(F.col("rate"), F.col("previous_rate")) - 1).alias("change")
    )


def cross_rates(current: DataFrame, currencies=SALES_CURRENCIES) -> DataFrame:
    """Cross rates between the sales currencies per month, through the US dollar:
    units of to_currency per unit of from_currency. Each month becomes one wide
    row and explodes into the fixed list of ordered pairs; no join is needed."""
    usd = usd_rates(current)
    rate_of = {
        c: (F.lit(1.0) if c == "USD" else F.max(F.when(F.col("moeda") == c, F.col("taxa"))))
        for c in currencies
    }
    wide = usd.groupBy(F.col("data").alias("month")).agg(*[rate_of[c].alias(f"r_{c}") for c in currencies])
    pairs = F.array(
        *[
            F.struct(
                F.lit(a).alias("from_currency"),
                F.lit(b).alias("to_currency"),
                safe_ratio(F.col(f"r_{b}"), F.col(f"r_{a}")).alias("rate"),
                (F.col(f"r_{a}").isNotNull() & F.col(f"r_{b}").isNotNull()).alias("ok"),
            )
            for a in currencies
            for b in currencies
            if a != b
        ]
    )
    return (
        wide.select("month", F.inline(pairs))
        .where(F.col("ok"))
        .select("month", "from_currency", "to_currency", "rate")
    )


def rate_revisions(responses: DataFrame) -> DataFrame:
    """(month, base, currency) quoted by several responses with differing rates."""
    quotes = build_fx_rates(responses).where(F.col("Taxa").isNotNull())
    agg = quotes.groupBy(F.col("Data").alias("data"), F.col("Base").alias("base"), F.col("Moeda").alias("moeda")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_distinct("Taxa").alias("distinct_rates"),
        F.min("Taxa").alias("min_rate"),
        F.max("Taxa").alias("max_rate"),
    )
    return agg.where((F.col("responses") >= 2) & (F.col("distinct_rates") >= 2))


def rate_gap_fill(spark: SparkSession, current: DataFrame, currencies=("BRL", "ARS", "UYU", "CLP")) -> DataFrame:
    """A complete 2022–2023 monthly US-dollar series for each currency, carrying
    the last known rate forward into months without one."""
    grid = month_spine(spark, FX_FIRST_MONTH, FX_LAST_MONTH).select(
        "month", F.explode(F.array(*[F.lit(c) for c in currencies])).alias("moeda")
    )
    usd = usd_rates(current).where(F.col("taxa").isNotNull()).select(
        F.col("data").alias("month"), "moeda", F.col("taxa").alias("own")
    )
    joined = grid.join(usd, ["month", "moeda"], "left")
    earlier = Window.partitionBy("moeda").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.last("own", ignorenulls=True).over(earlier)
    return joined.select(
        "month",
        "moeda",
        F.coalesce(F.col("own"), carried).alias("rate"),
        (F.col("own").isNull() & carried.isNotNull()).alias("filled"),
    )


# --- the quote table's single steps --------------------------------------------


def scan_responses(spark: SparkSession, responses: DataFrame) -> DataFrame:
    """Every month of the collector's calendar with the responses landed for it;
    a month without any keeps one row with NULL status and body."""
    spine = month_spine(spark, FX_FIRST_MONTH, FX_LAST_MONTH, name="request_date")
    return spine.join(responses.select("request_id", "request_date", "status", "body", "fetched_at"), "request_date", "left")


def parse_envelope(responses: DataFrame) -> DataFrame:
    """request_id, source (default 'USD') and quotes (pair to rate text, default
    empty) of every response body."""
    t = triage_responses(responses)
    return t.select(
        "request_id",
        F.coalesce(F.col("__source"), F.lit("USD")).alias("source"),
        F.coalesce(F.col("__quotes"), F.create_map().cast("map<string,string>")).alias("quotes"),
    )


def explode_quotes(responses: DataFrame) -> DataFrame:
    """One row per quote of each accepted response, dated with the requested date:
    request_id, Data, pair, Taxa (NULL for a null or non-numeric rate)."""
    accepted = triage_responses(responses).where(F.col("outcome") == "ok")
    return accepted.select("request_id", F.col("request_date").alias("Data"), F.explode("__quotes").alias("pair", "v")).select(
        "request_id", "Data", "pair", parse_numeric_text(F.col("v")).alias("Taxa")
    )


def quote_currencies(responses: DataFrame) -> DataFrame:
    """Every (base, pair) seen in accepted responses and the currency derived from
    the pair: one leading copy of the base removed ('USDUSD' gives 'USD')."""
    accepted = triage_responses(responses).where(F.col("outcome") == "ok")
    pairs = accepted.select(
        F.coalesce(F.col("__source"), F.lit("USD")).alias("base"), F.explode(F.map_keys("__quotes")).alias("pair")
    ).distinct()
    pair, base = F.col("pair"), F.col("base")
    currency = F.when(pair.startswith(base), pair.substr(F.length(base) + 1, F.length(pair))).otherwise(pair)
    return pairs.select("base", "pair", currency.alias("currency"))
