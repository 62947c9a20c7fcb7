"""Text helpers shared by cleaning and reports."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Java's Unicode white space class: covers no-break and other wide spaces,
# which Spark's trim() leaves in place.
_OUTER_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"


def ustrip(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, _OUTER_SPACE, "")


def collapse_space(col: Column) -> Column:
    """Trim and collapse every run of Unicode white space to one space."""
    return F.regexp_replace(ustrip(col), _INNER_SPACE, " ")


def split_part(col: Column, sep: str, index: int) -> Column:
    """Part `index` (0-based) of col split on a literal separator, trimmed; NULL when missing."""
    return ustrip(F.get(F.split(col, _regex_literal(sep)), index))


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".[]{}()\*+?^$|" else ch for ch in sep)


@F.pandas_udf(T.StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """Unicode NFC composition; Spark SQL has no built-in normaliser."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t) if isinstance(t, str) else None)


def text_key(col: Column) -> Column:
    """Grouping key that ignores case, outer and repeated spaces and composed/decomposed accents."""
    return collapse_space(F.lower(nfc(col)))
