"""Numeric parsing and arithmetic that never raises under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal amount: optional minus, digits, optional '.' fraction.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"

# Plain digits, for year labels.
DIGITS_PATTERN = r"^[0-9]+\z"

# A JSON-style number written as text (sign, fraction and exponent allowed).
NUMERIC_TEXT_PATTERN = r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"


def parse_amount(c: Column) -> Column:
    """Money text to double. Outer U+0020 spaces are ignored; anything other than
    an optional minus, digits and an optional '.' fraction gives NULL, so '',
    'NaN', '1.234,56' and 'R$ 5' are NULL."""
    s = F.trim(c)
    return F.when(s.rlike(AMOUNT_PATTERN), s.try_cast("double"))


def parse_digits_int(c: Column) -> Column:
    """Integer from plain digits only ('2023.0' and ' 2023' give NULL)."""
    return F.when(c.rlike(DIGITS_PATTERN), c.try_cast("int"))


def parse_numeric_text(c: Column) -> Column:
    """Double from numeric text such as a JSON number; NULL for anything else,
    including 'NaN', 'Infinity' and booleans."""
    return F.when(c.rlike(NUMERIC_TEXT_PATTERN), c.try_cast("double"))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.when(denominator != 0, numerator / denominator)
