"""Pay amounts mentioned in free text, by kind.

Each kind is one Java regular expression; every non-overlapping match is a
mention.  The patterns avoid nested quantifiers, so a long description cannot
make them backtrack exponentially.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kinds of pay mention and their patterns, in reporting order.
#   salary_word     a number after 'lương' ("salary"), optionally 'lương từ' ("salary from")
#   dong_amount     an amount or range, optionally in 'triệu' (millions), before 'đồng' (dong)
#   dot_millions    a number written with '.000.000' at the end
#   million_word    a number or range before 'triệu' or 'm' (not followed by another letter)
#   dollar_prefix   '$' then a number
#   usd_suffix      a number then 'USD' or '$'
#   comma_millions  a number written with ',000,000' at the end
MENTION_PATTERNS = {
    "salary_word": r"[Ll]ương(?:\s+từ)?\s+\d[\d.]*",
    "dong_amount": r"\d[\d.]*(?:\s*-\s*\d[\d.]*)?\s*(?:triệu\s*)?đồng",
    "dot_millions": r"\d[\d.,]*\.000\.000",
    "million_word": r"\d+(?:\s*-\s*\d+)?\s*(?:triệu|m)(?!\p{L})",
    "dollar_prefix": r"\$\s?\d[\d.,]*",
    "usd_suffix": r"\d[\d.,]*\s*(?:USD|\$)",
    "comma_millions": r"\d[\d.,]*,000,000",
}


def pay_mentions(text: Column, patterns: dict[str, str] | None = None) -> Column:
    """array<struct<kind, mention>> of every match of every kind, kinds in order; [] for NULL text."""
    patterns = patterns or MENTION_PATTERNS
    def labelled(kind: str):
        return lambda m: F.struct(F.lit(kind).alias("kind"), m.alias("mention"))

    per_kind = [F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(p), 0), labelled(kind))
                for kind, p in patterns.items()]
    return F.concat(*per_kind)
