"""What the dashboard's fact table says about leaving a country, withdrawing a product or
dropping a customer segment, in US dollars so that countries compare."""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quintet.functions.numbers import safe_ratio

DECISIONS = ("country", "product", "segment")

#: Exact sums, so that what is added and taken away again leaves nothing behind.
MONEY = "decimal(38,10)"


def withdrawal_plans(fact: DataFrame) -> DataFrame:
    """Revenue, profit and margin that are left under every plan to give up at most one
    country, one product and one segment, and what the plan adds to profit.

    The three overlap, so a plan's loss is the total of each part given up, less what two
    of them share, plus what all three share. These totals come from one aggregation of the
    sales; the plans are as many as the labels allow."""
    cells = (
        fact.where(F.col("revenue_usd").isNotNull() & F.col("profit_usd").isNotNull())
        .groupBy(*DECISIONS)
        .agg(*[F.sum(F.col(f"{m}_usd").try_cast(MONEY)).alias(m) for m in ("revenue", "profit")])
        .checkpoint()
    )
    totals = cells.cube(*[F.col(d).alias(f"of_{d}") for d in DECISIONS]).agg(
        F.grouping_id().alias("of_level"), F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit")
    )
    plans = cells.agg(*[F.collect_set(d).alias(d) for d in DECISIONS])
    for d in DECISIONS:
        choices = F.concat(F.array(F.lit(None).cast("string")), F.col(d))
        plans = plans.withColumn(d, F.explode(choices))

    def part(given_up: tuple[str, ...]) -> Column:
        """The sales that have all of these labels, and whether they are added or taken away."""
        level = sum(1 << i for i, d in enumerate(reversed(DECISIONS)) if d not in given_up)
        labels = [F.when(F.lit(d in given_up), F.col(d)).alias(f"part_{d}") for d in DECISIONS]
        chosen = reduce(lambda a, b: a & b, [F.col(d).isNotNull() for d in given_up], F.lit(True))
        return F.when(chosen, F.struct(F.lit((-1) ** len(given_up)).alias("sign"), F.lit(level).cast("long").alias("level"), *labels))

    parts = F.array_compact(F.array(*[part(c) for n in range(len(DECISIONS) + 1) for c in combinations(DECISIONS, n)]))
    same = reduce(lambda a, b: a & b, [F.col(f"part_{d}").eqNullSafe(F.col(f"of_{d}")) for d in DECISIONS])
    signed = plans.select(*DECISIONS, F.inline(parts)).join(totals, same & (F.col("level") == F.col("of_level")), "left")
    everything = F.col("level") == (1 << len(DECISIONS)) - 1

    def total(measure: str, rows: Column = F.lit(True)) -> Column:
        amount = F.when(F.col("sign") > 0, F.col(measure)).otherwise(-F.col(measure))
        return F.coalesce(F.sum(F.when(rows, amount)).cast("double"), F.lit(0.0))

    left = signed.groupBy(*DECISIONS).agg(
        total("revenue").alias("revenue"), total("profit").alias("profit"), total("profit", ~everything).alias("profit_gain")
    )
    return left.select(
        *DECISIONS, F.round("revenue", 2).alias("revenue"), F.round("profit", 2).alias("profit"),
        F.round(safe_ratio(F.col("profit"), F.col("revenue")), 6).alias("margin"), F.round("profit_gain", 2).alias("profit_gain"),
    )


def profit_change_drivers(fact: DataFrame, years: tuple[int, int] = (2022, 2023), months: tuple[int, int] = (9, 12)) -> DataFrame:
    """Why each country's profit in US dollars changed between two years, over the months
    that both have.

    Profit is the number of sales x their mean size x the share left after discounts x the
    exchange rate x the margin. The factors of the first year are replaced by those of the
    second one after the other, and each effect is what its replacement changes."""
    sums = ("gross", "revenue", "revenue_usd", "profit_usd")
    year = F.year("data")
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ("country", *sums)])
    per_country = (
        fact.where(complete & year.isin(*years) & F.month("data").between(*months))
        .groupBy("country")
        .agg(
            *[F.count_if(year == y).cast("double").alias(f"rows_{y}") for y in years],
            *[F.sum(F.when(year == y, F.col(c))).alias(f"{c}_{y}") for y in years for c in sums],
        )
        .where((F.col(f"rows_{years[0]}") > 0) & (F.col(f"rows_{years[1]}") > 0))
    )

    def factors(y: int) -> list[Column]:
        chain = [F.col(f"{c}_{y}") for c in ("rows", *sums)]
        return [chain[0], *[safe_ratio(b, a) for a, b in zip(chain, chain[1:])]]

    before, after = factors(years[0]), factors(years[1])
    known = reduce(lambda a, b: a & b, [f.isNotNull() for f in before + after])
    steps = [reduce(mul, after[:k] + before[k:]) for k in range(len(before) + 1)]
    names = ("sales_effect", "size_effect", "discount_effect", "currency_effect", "margin_effect")
    return per_country.select(
        "country", *[F.round(f"profit_usd_{y}", 2).alias(f"profit_{y}") for y in years],
        *[F.when(known, F.round(b - a, 2)).alias(name) for name, a, b in zip(names, steps, steps[1:])],
    )
