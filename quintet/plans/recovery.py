"""Recovering amounts and dates that the strict casts lose.

A value that the cleaner could read is never touched. Missing ones are read from
Brazilian formats first, then solved from the two equations that tie the amounts of a
sale: net = gross - discount, and profit = net - cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quintet.contracts import SALES_AMOUNTS
from quintet.functions.numbers import parse_amount
from quintet.plans.sales import SALES_COLUMNS, clean_sales, plain_headers

#: An optional currency sign with blanks and no-break spaces around it, and those at the end.
CURRENCY_SIGN = "^[ \u00a0]*(?:R\\$[ \u00a0]*)?|[ \u00a0]+\\z"
#: Digits, in groups of three or not, a comma and a fraction.
BRAZILIAN_AMOUNT = r"^-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+),[0-9]+\z"


def parse_brazilian_amount(c: Column) -> Column:
    """Money text such as '1.234,56', 'R$ 123.45' or '7,5' as a double, else NULL."""
    bare = F.regexp_replace(c, CURRENCY_SIGN, "")
    digits = F.replace(F.replace(bare, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return F.when(bare.rlike(BRAZILIAN_AMOUNT), digits.try_cast("double")).otherwise(parse_amount(bare))


def parse_brazilian_date(c: Column) -> Column:
    """Midnight of a 'dd/MM/yyyy' date, else NULL."""
    return F.when(c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_timestamp(c, F.lit("dd/MM/yyyy")))


def recover_sales(raw: DataFrame) -> DataFrame:
    """Cleaned sales with every amount and date that can be read or solved, and
    ``recovered``, the sorted names of the columns filled that way."""
    named = plain_headers(raw)
    landed = named.withColumn("landed", F.struct(*SALES_AMOUNTS, "data"))
    cleaned = clean_sales(landed).table
    read = cleaned.select(
        *[c for c in SALES_COLUMNS if c not in (*SALES_AMOUNTS, "data")],
        F.struct(*SALES_AMOUNTS, "data").alias("strict"),
        *[F.coalesce(c, parse_brazilian_amount(F.col("landed")[c])).alias(c) for c in SALES_AMOUNTS],
        F.coalesce("data", parse_brazilian_date(F.col("landed")["data"])).alias("data"),
    )
    gross, discount, net, cost, profit = (F.col(c) for c in SALES_AMOUNTS)

    def solved(value: Column, *ways: Column) -> Column:
        return F.coalesce(value, *[F.round(w, 2) for w in ways])

    with_net = read.withColumn("valor_total_c_desconto", solved(net, gross - discount, cost + profit))
    whole = with_net.withColumns({
        "valor_total": solved(gross, net + discount), "desconto": solved(discount, gross - net),
        "custo_total": solved(cost, net - profit), "lucro": solved(profit, net - cost),
    })
    filled = [
        F.when(F.col("strict")[c].isNull() & F.col(c).isNotNull(), F.lit(c)) for c in sorted((*SALES_AMOUNTS, "data"))
    ]
    return whole.select(*SALES_COLUMNS, F.array_compact(F.array(*filled)).alias("recovered"))
