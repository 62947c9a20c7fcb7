"""Text features of a posting for Spark ML: one bag of tagged tokens, hashed to a sparse vector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def _empty() -> Column:
    return F.array().cast("array<string>")


def words(text: Column) -> Column:
    """Lower-cased word tokens (letters and digits, Unicode-aware)."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"(?U)[^\w+#.]+"), lambda t: t != "")


def tagged(prefix: str, values: Column) -> Column:
    """Whole values of a list column as single tokens, prefixed with their field."""
    return F.transform(F.coalesce(values, _empty()), lambda v: F.concat(F.lit(prefix), F.lower(F.trim(v))))


def posting_tokens(df: DataFrame, fields: list[str]) -> Column:
    """The token bag of the named fields; each field's tokens carry its own prefix."""
    parts = []
    for field in fields:
        if field == "title":
            parts.append(F.transform(words(F.col("title")), lambda w: F.concat(F.lit("t:"), w)))
        elif field == "description":
            parts.append(words(F.col("description")))
        elif field in ("skills", "requirement", "category"):
            parts.append(tagged(field[0] + ":", F.col(field)))
        elif field in ("location", "work_type", "work_time_type", "company_name"):
            parts.append(F.array(F.concat(F.lit(field + ":"), F.lower(F.coalesce(F.col(field), F.lit(""))))))
        else:
            raise ValueError(f"unknown feature field {field}")
    return F.concat(*parts)
