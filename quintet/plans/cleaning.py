"""The shared cleaner: one declarative pipeline for all four tables.

Steps, in order: normalize headers; profile missing values (before any cast, so
the profile describes the input as landed); cast the contract's columns;
optionally enrich (a lookup join); audit negative values; tidy text. The row
count never changes and nothing here shuffles: the cleaned table is a single
projection of its input. The profile and audit are separate lazy results that
cost nothing until someone asks for them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation

from quintet.contracts import AUDIT_COLUMNS
from quintet.operators.audit import negative_rows
from quintet.operators.columns import cast_columns, normalize_columns, tidy_strings
from quintet.operators.profile import null_profile, null_profile_metrics


@dataclass(frozen=True)
class Cleaned:
    """A cleaned table with its two reports, all lazy."""

    table: DataFrame
    null_profile: DataFrame
    negatives: DataFrame
    normalized_input: DataFrame


def clean_table(
    raw: DataFrame,
    contract: Mapping[str, str],
    audit_columns: Sequence[str] = AUDIT_COLUMNS,
    enrich: Callable[[DataFrame], DataFrame] | None = None,
    observation: Observation | None = None,
) -> Cleaned:
    """Clean ``raw`` under ``contract``. When ``observation`` is given, the null
    profile is also gathered as observed metrics of whichever action later runs
    the cleaned table (a write, say), so it costs no extra scan."""
    normalized = normalize_columns(raw)
    profile = null_profile(normalized)
    source = normalized if observation is None else normalized.observe(observation, *null_profile_metrics(normalized))
    typed = cast_columns(source, contract)
    if enrich is not None:
        typed = enrich(typed)
    cleaned = tidy_strings(typed)
    # Amounts are untouched by text tidying, so auditing the cleaned rows gives the
    # same matches as auditing before it, with tidy labels in the report.
    negatives = negative_rows(cleaned, audit_columns)
    return Cleaned(cleaned, profile, negatives, normalized)
