"""Date and month helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted sale-date layouts: regex guard and the matching Spark pattern.
SALE_DATE_FORMATS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd'T'HH:mm:ss"),
)


def parse_sale_timestamp(c: Column) -> Column:
    """Timestamp from 'yyyy-MM-dd', 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-ddTHH:mm:ss',
    read as wall-clock time in the session time zone; anything else (including
    'dd/MM/yyyy' and impossible dates) is NULL. The regex picks the layout first,
    so no row pays for a failed parse attempt."""
    out = None
    for pattern, fmt in SALE_DATE_FORMATS:
        parsed = F.try_to_timestamp(c, F.lit(fmt))
        out = F.when(c.rlike(pattern), parsed) if out is None else out.when(c.rlike(pattern), parsed)
    return out


def parse_year_lenient(c: Column) -> Column:
    """Year of an observation date written as a bare year ('2022') or as a date
    ('2022-05-01'); unreadable text such as 'n/a' or '' gives NULL."""
    return F.year(F.try_to_timestamp(c))


def month_key(ts: Column) -> Column:
    """Calendar month of a timestamp as 'yyyy-MM'."""
    return F.date_format(ts, "yyyy-MM")


def month_start_text(month: Column) -> Column:
    """'yyyy-MM' to the month's first day as 'yyyy-MM-01'."""
    return F.concat(month, F.lit("-01"))
