"""Column expressions: parsing, text tidying and safe arithmetic.

Everything here returns a ``pyspark.sql.Column`` built from built-in Spark
functions, so it stays inside whole-stage code generation.
"""

from quintet.functions.dates import month_key, month_start_text, parse_sale_timestamp, parse_year_lenient
from quintet.functions.numbers import parse_amount, parse_digits_int, parse_numeric_text, safe_ratio
from quintet.functions.text import normalize_header, tidy

__all__ = [
    "month_key",
    "month_start_text",
    "normalize_header",
    "parse_amount",
    "parse_digits_int",
    "parse_numeric_text",
    "parse_sale_timestamp",
    "parse_year_lenient",
    "safe_ratio",
    "tidy",
]
