"""One label for every spelling of a customer segment, country or product.

The cleaner keeps spellings apart that differ in accents, hyphens or inner spaces. Here
they are brought together by a key without any of these, and each group elects the
label that its rows use most. All of it runs on one row per spelling.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LABEL_COLUMNS = ("tipos_de_clientes", "pais", "produto")

#: Countries that also go by names with another key; their labels are fixed.
COUNTRY_NAMES = {"brasil": "brasil", "brazil": "brasil", "uruguai": "uruguai", "uruguay": "uruguai",
                 "eua": "eua", "usa": "eua", "estadosunidos": "eua"}


def _unaccented() -> tuple[str, str]:
    """Lower-case letters with accents, and the same letters without."""
    pairs = ((chr(c), unicodedata.normalize("NFD", chr(c))[0]) for c in range(0x80, 0x2000) if chr(c).isalpha())
    found = [(a, b) for a, b in pairs if a != b and a == a.lower()]
    return "".join(a for a, _ in found), "".join(b for _, b in found)


ACCENTED, BARE = _unaccented()


def label_key(c: Column) -> Column:
    """Text without accents (composed or decomposed), case and everything that is neither
    letter nor digit."""
    return F.regexp_replace(F.translate(F.lower(c), ACCENTED, BARE), r"[^\p{L}\p{Nd}]", "")


def unify_labels(sales: DataFrame) -> DataFrame:
    """column_name, clean_value, label and rows for every value of the three label columns
    of cleaned sales. Spellings with one key share a label: the fixed one of a country
    with several names, else the spelling with most rows, on a tie the first by code
    point."""
    spellings = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("clean_value")) for c in LABEL_COLUMNS])
    counts = (
        sales.select(F.inline(spellings))
        .where(F.col("clean_value").isNotNull())
        .groupBy("column_name", "clean_value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    names = F.create_map(*[F.lit(x) for pair in COUNTRY_NAMES.items() for x in pair])
    key = label_key(F.col("clean_value"))
    fixed = F.when(F.col("column_name") == "pais", F.try_element_at(names, key))
    group = Window.partitionBy("column_name", "key")
    elected = F.min(F.struct((-F.col("rows")).alias("fewest"), "clean_value")).over(group)["clean_value"]
    keyed = counts.select("*", fixed.alias("fixed"), key.alias("key"))
    return keyed.select("column_name", "clean_value", F.coalesce("fixed", elected).alias("label"), "rows")


def with_label(df: DataFrame, labels: DataFrame, column: str, name: str, of: str | None = None) -> DataFrame:
    """``df`` with the label of its ``column`` as ``name``; ``of`` is the label column that
    it holds, if it goes by another name. A value without a label gives NULL."""
    own = labels.where(F.col("column_name") == (of or column)).select(F.col("clean_value").alias("__value"), F.col("label").alias(name))
    return df.join(own, F.col(column) == F.col("__value"), "left").drop("__value")
