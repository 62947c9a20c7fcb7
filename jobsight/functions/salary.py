"""Posted salary text to numbers, VND midpoint and pay band.

Grammar of a salary line: a currency ('₫' or 'VND' for dong, 'USD'), an amount
with an optional unit ('N' thousand, 'Tr' million; comma is the decimal mark),
optionally '-' and a second amount, then '/' and the pay period, or the end.
Spaces between parts are optional.  Anything else is undisclosed: 0, 0, 'Unknown'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SALARY_LINE = (
    r"(?s)^\s*(₫|VND|USD)\s*(\d+(?:,\d+)?)\s*(N|Tr)?"
    r"\s*(?:-\s*(\d+(?:,\d+)?)\s*(N|Tr)?)?\s*(?:/.*)?$"
)

# Unit multipliers of the posted amounts.
UNIT_N = 1_000
UNIT_TR = 1_000_000

UNKNOWN = "Unknown"

# Pay bands over the VND midpoint, right-closed upper edges, in pay order.
BAND_EDGES = [5_000_000, 12_000_000, 20_000_000, 27_000_000]
BANDS = ["<5M", "5M-12M", "12M-20M", "20M-27M", ">27M"]
BAND_ORDER = BANDS + [UNKNOWN]


def _unit(u: Column) -> Column:
    return F.when(u == "N", F.lit(UNIT_N)).when(u == "Tr", F.lit(UNIT_TR)).otherwise(F.lit(1))


def _amount(numeral: Column) -> Column:
    return F.regexp_replace(numeral, ",", ".").try_cast("decimal(30,6)")


def salary_bounds(line: Column) -> Column:
    """struct<min_salary bigint, max_salary bigint, currency string> from one salary line.

    A unitless first amount borrows the second amount's unit when its numeral is
    not larger; decimal amounts are scaled exactly, then truncated.
    """
    def grp(i: int) -> Column:
        return F.regexp_extract(line, SALARY_LINE, i)

    cur, n1, u1, n2, u2 = grp(1), grp(2), grp(3), grp(4), grp(5)
    a1, a2 = _amount(n1), _amount(n2)
    has_high = n2 != ""
    low_mult = (F.when(u1 != "", _unit(u1))
                .when(has_high & (a1 <= a2), _unit(u2))
                .otherwise(F.lit(1)))
    low = F.try_multiply(a1, low_mult).try_cast("bigint")
    high = F.when(has_high, F.try_multiply(a2, _unit(u2)).try_cast("bigint")).otherwise(low)
    ok = F.coalesce(line.rlike(SALARY_LINE), F.lit(False)) & low.isNotNull() & high.isNotNull()
    currency = F.when(cur == "USD", F.lit("USD")).otherwise(F.lit("VND"))
    return F.when(ok, F.struct(low.alias("min_salary"), high.alias("max_salary"), currency.alias("currency"))) \
        .otherwise(F.struct(F.lit(0).cast("bigint").alias("min_salary"), F.lit(0).cast("bigint").alias("max_salary"),
                            F.lit(UNKNOWN).alias("currency")))


def salary_mid(min_salary: Column, max_salary: Column) -> Column:
    return (min_salary.cast("double") + max_salary.cast("double")) / 2


def rate_lookup(rates: dict[str, float], currency: Column) -> Column:
    """VND per unit of the currency, from a small literal map; NULL for an unknown currency."""
    if not rates:
        return F.lit(None).cast("double")
    pairs = [x for code, rate in sorted(rates.items()) for x in (F.lit(code), F.lit(float(rate)))]
    return F.try_element_at(F.create_map(*pairs), currency)


def salary_vnd(mid: Column, vnd_rate: Column) -> Column:
    """Midpoint in dong; NULL unless the midpoint is positive (undisclosed or zero pay)."""
    return F.when(mid > 0, mid * vnd_rate)


def salary_band(vnd: Column) -> Column:
    """Right-closed band of the VND midpoint; NULL is 'Unknown'."""
    expr = F.when(vnd.isNull(), F.lit(UNKNOWN))
    for edge, band in zip(BAND_EDGES, BANDS):
        expr = expr.when(vnd <= edge, F.lit(band))
    return expr.otherwise(F.lit(BANDS[-1]))


def band_order(band: Column) -> Column:
    """1 for the lowest band up to 6 for 'Unknown', for sorting in pay order."""
    return F.array_position(F.array(*[F.lit(b) for b in BAND_ORDER]), band).cast("int")
