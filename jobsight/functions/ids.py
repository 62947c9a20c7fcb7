"""Posting identity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def posting_id(link: Column) -> Column:
    """The URL path segment just before the first '?'.

    NULL when the link has no '?' or the segment is empty (a link ending in '/?').
    """
    before_query = F.substring_index(link, "?", 1)
    segment = F.substring_index(before_query, "/", -1)
    return F.when(F.instr(link, "?") > 0, F.nullif(segment, F.lit("")))


def role_category(link: Column) -> Column:
    """The path segment before the posting id, which names the role a posting is listed under; NULL if there is none."""
    path = F.regexp_replace(F.regexp_extract(link, r"^([^?]*)\?", 1), r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*", "")
    return F.nullif(F.regexp_extract(path, r"([^/]+)/[^/]+$", 1), F.lit(""))
