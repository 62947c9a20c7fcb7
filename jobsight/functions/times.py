"""Crawl times and relative 'updated N units ago' phrases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first crawl time as the crawler writes it: dd-MM-yyyy HH:mm:ss.
_CRAWL_TIME = r"^(\d{2})-(\d{2})-(\d{4}) (\d{2}):(\d{2}):(\d{2})$"

# Units of the relative update phrase, Vietnamese: hours, days, months, years.
HOURS, DAYS, MONTHS, YEARS = "giờ", "ngày", "tháng", "năm"


_STORED_TIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


def _from_parts(text: Column, pattern: str, order: tuple[int, ...]) -> Column:
    def part(i: int) -> Column:
        return F.regexp_extract(text, pattern, i).try_cast("int")

    return F.when(text.rlike(pattern), F.try_make_timestamp_ntz(*[part(i) for i in order]))


def parse_stored_time(text: Column) -> Column:
    """yyyy-MM-dd HH:mm:ss (the clean CSV layout) to timestamp_ntz; NULL when it does not parse."""
    return _from_parts(text, _STORED_TIME, (1, 2, 3, 4, 5, 6))


def parse_crawl_time(text: Column) -> Column:
    """dd-MM-yyyy HH:mm:ss to timestamp_ntz; NULL when it does not parse.

    Built from the parts, so the result never depends on the session time zone.
    """
    return _from_parts(text, _CRAWL_TIME, (3, 2, 1, 4, 5, 6))


def resolve_updated(phrase: Column, crawl_time: Column) -> Column:
    """Crawl time minus 'N units' read from tokens 3 and 4 of the phrase split on single spaces.

    Only whole numbers with hours, days, months or years move the time; month and
    year steps clamp to the month's last day.  Anything else keeps the crawl time.
    """
    tokens = F.split(phrase, " ")
    raw_n = F.get(tokens, 2)
    unit = F.get(tokens, 3)
    n = F.when(raw_n.rlike(r"^[0-9]+$"), raw_n.try_cast("int"))
    zero = F.lit(0)

    def pick(u: str) -> Column:
        return F.when(unit == u, n).otherwise(zero)

    step = F.try_make_interval(pick(YEARS), pick(MONTHS), zero, pick(DAYS), pick(HOURS))
    moved = crawl_time - step
    return F.when(n.isNotNull() & unit.isin(HOURS, DAYS, MONTHS, YEARS), moved).otherwise(crawl_time)
