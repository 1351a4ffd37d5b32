"""Text helpers."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


#: What becomes of single characters in a header.
HEADER_CHARACTERS = {ord(" "): "_", ord("("): None, ord(")"): None}


def normalize_header(name: str) -> str:
    """Standard column name: outer whitespace stripped, lower case, each space an
    underscore, parentheses removed. Runs of spaces are not collapsed, and
    accents, ``%`` and ``/`` are kept."""
    return name.strip().lower().translate(HEADER_CHARACTERS)


def header_key(name: str) -> str:
    """What stays the same when a header is written with or without accents, signs,
    blanks or capitals."""
    return "".join(c for c in unicodedata.normalize("NFD", name.lower()) if c.isalnum())


def tidy(c: Column) -> Column:
    """Leading and trailing U+0020 spaces removed, then lower case. No-break spaces,
    inner spaces, accents and decomposed characters stay. NULL stays NULL."""
    return F.lower(F.trim(c))
