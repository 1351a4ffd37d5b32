"""Business metrics over the cleaned sales table.

Definitions, in one place:

* revenue is net: sum of ``valor_total_c_desconto``; gross is ``valor_total``. Questions on
  revenue or margin take the column as ``revenue``, so that they can be asked for either;
* profit is ``lucro`` as supplied and cost is ``custo_total``; neither is recomputed;
* margin is profit / revenue, a ratio of sums, NULL when revenue is 0 or NULL;
* discount (``desconto``) is an amount, not a rate;
* a month is the calendar year and month of ``data`` ('yyyy-MM'); undated rows
  are left out of monthly results; the ``mes`` label is never used for grouping;
* sums skip NULLs and are NULL when every value is NULL;
* a NULL label (country, product, segment) is a group of its own;
* all amounts are taken to be in one currency unless converted explicitly.

Every metric is a grouped aggregate with partial (map-side) aggregation, so the
shuffle carries one row per group per task whatever the input size or skew.
Rankings run over aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quintet.contracts import SALES_COUNTRY_CURRENCY
from quintet.functions.dates import month_key, month_start_text
from quintet.functions.numbers import safe_ratio
from quintet.operators.joins import join_on_keys
from quintet.operators.prefix import running_totals
from quintet.operators.ranking import top_n_per_group, top_ties

NET = "valor_total_c_desconto"
GROSS = "valor_total"
COST = "custo_total"
PROFIT = "lucro"
DISCOUNT = "desconto"


def _rows() -> Column:
    return F.count(F.lit(1)).alias("rows")


def _dated(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("data").isNotNull()).withColumn("month", month_key(F.col("data")))


def _with_margin(df: DataFrame) -> DataFrame:
    return df.withColumn("margin", safe_ratio(F.col("profit"), F.col("revenue")))


# --- company totals --------------------------------------------------------------


def profit_or_loss(sales: DataFrame, revenue: str = NET) -> DataFrame:
    """Did the period end in profit or loss? revenue, cost, profit, outcome."""
    totals = sales.agg(F.sum(revenue).alias("revenue"), F.sum(COST).alias("cost"), F.sum(PROFIT).alias("profit"))
    outcome = (
        F.when(F.col("profit") > 0, "profit").when(F.col("profit") < 0, "loss").when(F.col("profit") == 0, "break_even")
    )
    return totals.withColumn("outcome", outcome)


def total_discounts(sales: DataFrame) -> DataFrame:
    """Total discount amount given, refunds included."""
    return sales.agg(F.sum(DISCOUNT).alias("discount"))


def avg_monthly_revenue(sales: DataFrame, revenue: str = NET) -> DataFrame:
    """Mean revenue per calendar month that has dated sales."""
    dated = _dated(sales)
    totals = dated.agg(F.count_distinct("month").alias("months"), F.sum(revenue).alias("revenue"))
    return totals.select(
        F.col("months").cast("bigint").alias("months"),
        safe_ratio(F.col("revenue"), F.col("months")).alias("avg_revenue"),
    )


# --- grouped summaries ---------------------------------------------------------------


def product_revenue_margin(sales: DataFrame, revenue: str = NET) -> DataFrame:
    """Revenue, profit and margin of every product spelling."""
    agg = sales.groupBy(F.col("produto").alias("product")).agg(F.sum(revenue).alias("revenue"), F.sum(PROFIT).alias("profit"))
    return _with_margin(agg)


def monthly_kpis(sales: DataFrame) -> DataFrame:
    """Headline figures per calendar month."""
    agg = _dated(sales).groupBy("month").agg(
        _rows(),
        F.sum(GROSS).alias("gross"),
        F.sum(DISCOUNT).alias("discount"),
        F.sum(NET).alias("revenue"),
        F.sum(COST).alias("cost"),
        F.sum(PROFIT).alias("profit"),
    )
    return _with_margin(agg)


def monthly_revenue_by_country(sales: DataFrame, revenue: str = NET) -> DataFrame:
    """Revenue, cost, profit and margin per (month, country) present."""
    agg = _dated(sales).groupBy("month", F.col("pais").alias("country")).agg(
        _rows(), F.sum(revenue).alias("revenue"), F.sum(COST).alias("cost"), F.sum(PROFIT).alias("profit")
    )
    return _with_margin(agg)


def country_product_margin(sales: DataFrame, revenue: str = NET) -> DataFrame:
    agg = sales.groupBy(F.col("pais").alias("country"), F.col("produto").alias("product")).agg(
        _rows(), F.sum(revenue).alias("revenue"), F.sum(PROFIT).alias("profit")
    )
    return _with_margin(agg)


def segment_country_matrix(sales: DataFrame, revenue: str = NET) -> DataFrame:
    agg = sales.groupBy(F.col("tipos_de_clientes").alias("segment"), F.col("pais").alias("country")).agg(
        _rows(), F.sum(revenue).alias("revenue"), F.sum(PROFIT).alias("profit")
    )
    return _with_margin(agg)


def discount_rate_by_product_segment(sales: DataFrame) -> DataFrame:
    agg = sales.groupBy(F.col("produto").alias("product"), F.col("tipos_de_clientes").alias("segment")).agg(
        _rows(), F.sum(GROSS).alias("gross"), F.sum(DISCOUNT).alias("discount")
    )
    return agg.withColumn("discount_rate", safe_ratio(F.col("discount"), F.col("gross")))


def sales_summary_rollup(sales: DataFrame) -> DataFrame:
    """Country > segment > product totals with subtotals and a grand total; ``level``
    tells a rolled-up column (NULL) from a NULL label."""
    # A rollup copies its input once per level, so it gets the totals and not the sales.
    leaves = sales.groupBy(
        F.col("pais").alias("country"), F.col("tipos_de_clientes").alias("segment"), F.col("produto").alias("product")
    ).agg(_rows(), F.sum(NET).alias("revenue"), F.sum(COST).alias("cost"), F.sum(PROFIT).alias("profit"))
    rolled = leaves.rollup("country", "segment", "product").agg(
        # grouping_id has one bit per rolled-up column.
        (F.lit(3) - F.bit_count(F.grouping_id())).cast("int").alias("level"),
        *[F.sum(c).alias(c) for c in ("rows", "revenue", "cost", "profit")],
    )
    return rolled.select("level", "country", "segment", "product", "rows", "revenue", "cost", "profit")


def product_monthly_profit(sales: DataFrame) -> DataFrame:
    agg = _dated(sales).groupBy(F.col("produto").alias("product"), "month").agg(
        F.sum(NET).alias("revenue"), F.sum(PROFIT).alias("profit")
    )
    return agg.withColumn("loss", F.coalesce(F.col("profit") < 0, F.lit(False)))


def refund_summary(sales: DataFrame) -> DataFrame:
    """Refund count and refunded net per (country, product) with a refund; a refund
    is a row with a negative gross amount."""
    refund = F.col(GROSS) < 0
    agg = sales.groupBy(F.col("pais").alias("country"), F.col("produto").alias("product")).agg(
        F.count_if(refund).alias("refunds"),
        F.sum(F.when(refund, F.col(NET))).alias("refunded_net"),
        F.sum(NET).alias("revenue"),
    )
    return agg.where(F.col("refunds") > 0)


def same_month_yoy_by_country(sales: DataFrame) -> DataFrame:
    """September to December of 2022 against the same months of 2023."""
    year = F.year("data")
    scoped = sales.where(F.month("data").between(9, 12) & year.isin(2022, 2023))
    agg = scoped.groupBy(F.col("pais").alias("country"), F.month("data").alias("month_of_year")).agg(
        F.sum(F.when(year == 2022, F.col(NET))).alias("revenue_2022"),
        F.sum(F.when(year == 2023, F.col(NET))).alias("revenue_2023"),
    )
    return agg.withColumn("change", safe_ratio(F.col("revenue_2023"), F.col("revenue_2022")) - 1)


# --- time series over the monthly table --------------------------------------


def revenue_mom_growth_by_country(sales: DataFrame) -> DataFrame:
    """Growth against the previous calendar month of the same country. The window
    holds one country's months, a calendar-bounded set of aggregated rows."""
    monthly = monthly_revenue_by_country(sales).select("country", "month", "revenue")
    w = Window.partitionBy("country").orderBy("month")
    prev_month = F.date_format(F.add_months(F.to_date(month_start_text(F.col("month"))), -1), "yyyy-MM")
    with_prev = monthly.select(
        "country",
        "month",
        "revenue",
        F.lag("month").over(w).alias("prev_month"),
        F.lag("revenue").over(w).alias("previous_revenue"),
    )
    return with_prev.where(F.col("prev_month") == prev_month).select(
        "country",
        "month",
        "revenue",
        "previous_revenue",
        (safe_ratio(F.col("revenue"), F.col("previous_revenue")) - 1).alias("growth"),
    )


def cumulative_revenue_by_month(sales: DataFrame) -> DataFrame:
    """Running company revenue and profit in calendar order. Months are few (one
    row each after aggregation), so one ordered window is enough."""
    monthly = _dated(sales).groupBy("month").agg(
        F.coalesce(F.sum(NET), F.lit(0.0)).alias("revenue"), F.coalesce(F.sum(PROFIT), F.lit(0.0)).alias("profit")
    )
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "month",
        "revenue",
        "profit",
        F.sum("revenue").over(w).alias("cumulative_revenue"),
        F.sum("profit").over(w).alias("cumulative_profit"),
    )


def revenue_share_by_country_month(sales: DataFrame) -> DataFrame:
    """Each country's share of the month's revenue; the month total is a window
    over that month's aggregated country rows."""
    monthly = monthly_revenue_by_country(sales).select("month", "country", "revenue")
    month_revenue = F.sum("revenue").over(Window.partitionBy("month"))
    return monthly.select(
        "month",
        "country",
        "revenue",
        month_revenue.alias("month_revenue"),
        safe_ratio(F.col("revenue"), month_revenue).alias("share"),
    )


def revenue_trend_by_country(sales: DataFrame) -> DataFrame:
    """Least-squares line of monthly revenue per country; x is the month index with
    2022-01 as 0."""
    monthly = monthly_revenue_by_country(sales).where(F.col("revenue").isNotNull())
    x = (F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int") - 24265).cast("double")
    points = monthly.select("country", x.alias("x"), F.col("revenue").alias("y"))
    agg = points.groupBy("country").agg(
        F.count(F.lit(1)).alias("months"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
    )
    enough = F.col("months") >= 2
    return agg.select(
        "country",
        F.col("months").cast("bigint").alias("months"),
        F.when(enough, F.col("slope")).alias("slope"),
        F.when(enough, F.col("intercept")).alias("intercept"),
    )


# --- top-1 questions --------------------------------------------------------------


def top_country_by_revenue(sales: DataFrame, revenue: str = NET) -> DataFrame:
    agg = sales.groupBy(F.col("pais").alias("country")).agg(F.sum(revenue).alias("revenue"))
    return top_ties(agg, "revenue")


def top_country_by_margin(sales: DataFrame, revenue: str = NET) -> DataFrame:
    agg = sales.groupBy(F.col("pais").alias("country")).agg(F.sum(revenue).alias("revenue"), F.sum(PROFIT).alias("profit"))
    return top_ties(_with_margin(agg).select("country", "margin"), "margin")


def peak_revenue_month(sales: DataFrame, revenue: str = NET) -> DataFrame:
    agg = _dated(sales).groupBy("month").agg(F.sum(revenue).alias("revenue"))
    return top_ties(agg, "revenue")


def top_segment_by_revenue(sales: DataFrame, revenue: str = NET) -> DataFrame:
    agg = sales.groupBy(F.col("tipos_de_clientes").alias("segment")).agg(F.sum(revenue).alias("revenue"))
    return top_ties(agg, "revenue")


def top_segment_by_margin(sales: DataFrame, revenue: str = NET) -> DataFrame:
    agg = sales.groupBy(F.col("tipos_de_clientes").alias("segment")).agg(
        F.sum(revenue).alias("revenue"), F.sum(PROFIT).alias("profit")
    )
    return top_ties(_with_margin(agg).select("segment", "margin"), "margin")


def loss_making_products(sales: DataFrame) -> DataFrame:
    """Products whose total profit is below zero (a test on totals, not rows)."""
    agg = sales.groupBy(F.col("produto").alias("product")).agg(F.sum(PROFIT).alias("profit"))
    return agg.where(F.col("profit") < 0)


def top_three_products_per_country(sales: DataFrame, revenue: str = NET) -> DataFrame:
    agg = (
        sales.groupBy(F.col("pais").alias("country"), F.col("produto").alias("product"))
        .agg(F.sum(revenue).alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    return top_n_per_group(agg, ["country"], F.col("revenue").desc(), 3, rank_name="rank")


# --- decision scorecards --------------------------------------------------------


def _company_total(column: str) -> Column:
    """Company total of ``column``: the sum of the per-group sums (equal to the sum
    over all rows, NULLs skipped), as a window over the aggregated group rows so
    the input is scanned once."""
    return F.sum(column).over(Window.partitionBy())


def country_exit_scorecard(sales: DataFrame, revenue: str = NET) -> DataFrame:
    """Evidence for leaving a country: its totals, its share of company cost, and
    the company margin without it. Candidate when its profit is negative."""
    per = sales.groupBy(F.col("pais").alias("country")).agg(
        F.sum(revenue).alias("revenue"), F.sum(COST).alias("cost"), F.sum(PROFIT).alias("profit")
    )
    R, C, P = (_company_total(c) for c in ("revenue", "cost", "profit"))
    return per.select(
        "country",
        "revenue",
        "cost",
        "profit",
        safe_ratio(F.col("profit"), F.col("revenue")).alias("margin"),
        safe_ratio(F.col("cost"), C).alias("cost_share"),
        safe_ratio(P - F.col("profit"), R - F.col("revenue")).alias("margin_without"),
        F.coalesce(F.col("profit") < 0, F.lit(False)).alias("exit_candidate"),
    )


def product_retire_scorecard(sales: DataFrame, revenue: str = NET) -> DataFrame:
    """Evidence for withdrawing a product: totals, margin, months whose summed
    profit is negative, and the company margin without it. One aggregation at
    (product, month) grain (undated rows under a NULL month) feeds everything."""
    monthly = sales.groupBy(F.col("produto").alias("product"), month_key(F.col("data")).alias("month")).agg(
        F.sum(revenue).alias("r"), F.sum(PROFIT).alias("p")
    )
    per = monthly.groupBy("product").agg(
        F.sum("r").alias("revenue"),
        F.sum("p").alias("profit"),
        F.count_if(F.col("month").isNotNull() & (F.col("p") < 0)).alias("loss_months"),
    )
    R, P = (_company_total(c) for c in ("revenue", "profit"))
    return per.select(
        "product",
        "revenue",
        "profit",
        safe_ratio(F.col("profit"), F.col("revenue")).alias("margin"),
        F.col("loss_months").cast("bigint").alias("loss_months"),
        safe_ratio(P - F.col("profit"), R - F.col("revenue")).alias("margin_without"),
        F.coalesce(F.col("profit") < 0, F.lit(False)).alias("retire_candidate"),
    )


def segment_focus_scorecard(sales: DataFrame, revenue: str = NET) -> DataFrame:
    """Evidence for focusing on one segment: totals, revenue share, profit rank;
    candidate when first by profit with a margin above the company's."""
    per = sales.groupBy(F.col("tipos_de_clientes").alias("segment")).agg(
        F.sum(revenue).alias("revenue"), F.sum(PROFIT).alias("profit")
    )
    R, P = (_company_total(c) for c in ("revenue", "profit"))
    # rank = 1 + number of segments with strictly larger profit (NULL profits sort
    # last and get no rank); the windows run over the aggregated segment rows.
    rank = F.when(F.col("profit").isNotNull(), F.rank().over(Window.orderBy(F.col("profit").desc_nulls_last())))
    margin = safe_ratio(F.col("profit"), F.col("revenue"))
    return per.select(
        "segment",
        "revenue",
        "profit",
        margin.alias("margin"),
        safe_ratio(F.col("revenue"), R).alias("revenue_share"),
        rank.cast("int").alias("profit_rank"),
        F.coalesce((rank == 1) & (margin > safe_ratio(P, R)), F.lit(False)).alias("focus_candidate"),
    )


# --- customers -----------------------------------------------------------------------


def _customer_totals(sales: DataFrame) -> DataFrame:
    return (
        sales.where(F.col("cliente").isNotNull())
        .groupBy("cliente")
        .agg(F.sum(NET).alias("revenue"), F.sum(PROFIT).alias("profit"), _rows())
    )


def customer_revenue_ranking(sales: DataFrame, n: int = 20) -> DataFrame:
    """The n customers with most revenue, ties at the cut all included. Customer
    totals are partially aggregated per task, so the hot customer costs one row
    per task."""
    totals = _customer_totals(sales).where(F.col("revenue").isNotNull())
    top = top_n_per_group(totals, [], F.col("revenue").desc(), n, rank_name="rank")
    return top.select("cliente", "revenue", "profit", F.col("rows").cast("bigint").alias("rows"), "rank")


def customer_concentration(sales: DataFrame, top_k: int = 10) -> DataFrame:
    """Per country: customer count, revenue, share of the largest customer and of
    the ten largest, and the Herfindahl–Hirschman index of customer revenues."""
    per_customer = (
        sales.where(F.col("cliente").isNotNull())
        .groupBy(F.col("pais").alias("country"), "cliente")
        .agg(F.coalesce(F.sum(NET), F.lit(0.0)).alias("r"))
    )
    stats = per_customer.groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("r").alias("revenue"),
        F.max("r").alias("top"),
        F.sum(F.col("r") * F.col("r")).alias("r2"),
    )
    top_ten = (
        top_n_per_group(per_customer, ["country"], F.col("r").desc(), top_k, ties=False)
        .groupBy("country")
        .agg(F.sum("r").alias("top_ten"))
    )
    joined = join_on_keys(stats, top_ten, ["country"], "left")
    return joined.select(
        "country",
        F.col("customers").cast("bigint").alias("customers"),
        "revenue",
        safe_ratio(F.col("top"), F.col("revenue")).alias("top_customer_share"),
        safe_ratio(F.col("top_ten"), F.col("revenue")).alias("top_ten_share"),
        safe_ratio(F.col("r2"), F.col("revenue") * F.col("revenue")).alias("hhi"),
    )


def customer_pareto_set(sales: DataFrame, share: float = 0.8) -> DataFrame:
    """The shortest prefix of customers, by revenue descending then cliente, whose
    revenue reaches ``share`` of the total over customers with positive revenue.

    With a distributed prefix sum, a customer belongs to the set exactly when the
    revenue of the customers before it is still below ``share`` of the total (all
    revenues are positive), so the cut is a per-row test and nothing is scanned
    twice."""
    positive = (
        sales.where(F.col("cliente").isNotNull())
        .groupBy("cliente")
        .agg(F.sum(NET).alias("revenue"))
        .where(F.col("revenue") > 0)
    )
    ranked = running_totals(positive, [F.col("revenue").desc(), F.col("cliente").asc()], "revenue")
    inside = F.col("before_revenue") < F.lit(share) * F.col("total_revenue")
    return ranked.where(inside).select(
        "cliente", "revenue", "position", (F.col("running_revenue") / F.col("total_revenue")).alias("cumulative_share")
    )


# --- currency conversion -----------------------------------------------------------


def sales_in_usd(sales: DataFrame, rates: DataFrame, currencies: dict[str, str] | None = None) -> DataFrame:
    """Monthly revenue of each sales country converted to US dollars with the
    month's first-day rate. ``rates`` is the current rate table (data, base, moeda,
    taxa); amounts are taken to be in the country's currency."""
    currencies = currencies or SALES_COUNTRY_CURRENCY
    mapping = F.create_map(*[F.lit(x) for kv in currencies.items() for x in kv])
    monthly = (
        monthly_revenue_by_country(sales)
        .where(F.col("country").isin(list(currencies)))
        .select("month", "country", mapping[F.col("country")].alias("currency"), F.col("revenue").alias("revenue_local"))
    )
    usd = rates.where(F.col("base") == "USD").select(
        F.col("data").alias("rate_month"), F.col("moeda").alias("rate_currency"), F.col("taxa").alias("quoted")
    )
    cond = (month_start_text(F.col("month")) == F.col("rate_month")) & (F.col("currency") == F.col("rate_currency"))
    joined = monthly.join(usd, cond, "left")
    rate = F.when(F.col("currency") == "USD", F.lit(1.0)).otherwise(F.col("quoted"))
    return joined.select(
        "month", "country", "currency", "revenue_local", rate.alias("rate"),
        safe_ratio(F.col("revenue_local"), rate).alias("revenue_usd"),
    )


def sales_in_usd_by_segment(sales: DataFrame, rates: DataFrame, currencies: dict[str, str] | None = None) -> DataFrame:
    """Monthly revenue in US dollars per customer segment: each (month, country,
    segment) revenue is converted with that month's first-day rate of the
    country's currency, then summed per segment. ``converted_share`` is the part
    of all the segment's local revenue that had a rate; revenue without one, and
    that of country labels without a known currency, is left out of ``revenue_usd``."""
    currencies = currencies or SALES_COUNTRY_CURRENCY
    mapping = F.create_map(*[F.lit(x) for kv in currencies.items() for x in kv])
    per = (
        _dated(sales)
        .groupBy("month", F.col("pais").alias("country"), F.col("tipos_de_clientes").alias("segment"))
        .agg(F.sum(NET).alias("revenue_local"))
        .withColumn("currency", mapping[F.col("country")])
    )
    usd = rates.where(F.col("base") == "USD").select(
        F.col("data").alias("rate_month"), F.col("moeda").alias("rate_currency"), F.col("taxa").alias("quoted")
    )
    cond = (month_start_text(F.col("month")) == F.col("rate_month")) & (F.col("currency") == F.col("rate_currency"))
    rate = F.when(F.col("currency") == "USD", F.lit(1.0)).otherwise(F.col("quoted"))
    converted = per.join(usd, cond, "left").withColumn("usd", safe_ratio(F.col("revenue_local"), rate))
    agg = converted.groupBy("month", "segment").agg(
        F.sum("usd").alias("revenue_usd"),
        F.sum(F.when(F.col("usd").isNotNull(), F.col("revenue_local"))).alias("converted_local"),
        F.sum("revenue_local").alias("revenue_local"),
    )
    return agg.select(
        "month", "segment", "revenue_usd", safe_ratio(F.col("converted_local"), F.col("revenue_local")).alias("converted_share")
    )


# --- figures under another reading ----------------------------------------------------


def monthly_revenue_as_known(sales: DataFrame) -> DataFrame:
    """What each month's revenue came to after every month in which sales for it landed:
    the landed part, the running sum and its share of the final figure. The window holds
    one sale month's landing months."""
    per = _dated(sales).groupBy("month", F.date_format("loaded_at", "yyyy-MM").alias("landed_month")).agg(
        _rows(), F.coalesce(F.sum(NET), F.lit(0.0)).alias("landed_revenue")
    )
    month = Window.partitionBy("month")
    known = F.sum("landed_revenue").over(month.orderBy("landed_month"))
    # The last running sum, so that a month is known in full after its last landing.
    final = F.last("known_revenue").over(month.orderBy("landed_month").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return per.withColumn("known_revenue", known).withColumn("known_share", safe_ratio(F.col("known_revenue"), final))


def revenue_basis_comparison(sales: DataFrame) -> DataFrame:
    """Every country, segment, product and month by gross and by net revenue, with its
    margin and rank under both. Sales are aggregated once over all four dimensions."""
    cube = sales.groupBy(
        F.col("pais").alias("country"), F.col("tipos_de_clientes").alias("segment"), F.col("produto").alias("product"),
        month_key(F.col("data")).alias("month"),
    ).agg(F.sum(GROSS).alias("gross"), F.sum(NET).alias("net"), F.sum(PROFIT).alias("profit"))
    dimensions = ("country", "segment", "product", "month")
    members = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("member")) for d in dimensions])
    per = (
        cube.select("gross", "net", "profit", F.inline(members))
        .where((F.col("dimension") != "month") | F.col("member").isNotNull())
        .groupBy("dimension", "member")
        .agg(F.sum("gross").alias("gross_revenue"), F.sum("net").alias("net_revenue"), F.sum("profit").alias("profit"))
    )

    def rank(measure: str) -> Column:
        place = F.rank().over(Window.partitionBy("dimension").orderBy(F.col(measure).desc_nulls_last()))
        return F.when(F.col(measure).isNotNull(), place).cast("int")

    return per.select(
        "dimension", "member", "gross_revenue", "net_revenue",
        safe_ratio(F.col("profit"), F.col("gross_revenue")).alias("gross_margin"),
        safe_ratio(F.col("profit"), F.col("net_revenue")).alias("net_margin"),
        rank("gross_revenue").alias("gross_rank"), rank("net_revenue").alias("net_rank"),
    )
