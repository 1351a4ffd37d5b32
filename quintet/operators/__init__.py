"""Generic DataFrame operators used by the jobs.

Each operator takes and returns DataFrames and is built from Spark's own
relational operators; none collects data to the driver.
"""

from quintet.operators.audit import negative_rows, smallest_per_rule
from quintet.operators.calendar import month_spine, months_covering
from quintet.operators.columns import cast_columns, normalize_columns, tidy_strings
from quintet.operators.distinct import distinct_rows
from quintet.operators.joins import join_on_keys
from quintet.operators.prefix import running_totals
from quintet.operators.profile import null_profile, null_profile_long, null_profile_metrics
from quintet.operators.ranking import top_n_per_group, top_ties

__all__ = [
    "cast_columns",
    "distinct_rows",
    "join_on_keys",
    "month_spine",
    "months_covering",
    "negative_rows",
    "normalize_columns",
    "null_profile",
    "null_profile_long",
    "null_profile_metrics",
    "running_totals",
    "smallest_per_rule",
    "tidy_strings",
    "top_n_per_group",
    "top_ties",
]
