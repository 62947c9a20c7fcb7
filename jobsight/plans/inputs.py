"""Shared inputs of the jobs: clean rows and current postings derived from the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.functions.tagging import vocabularies
from jobsight.operators.cleaning import (DAILY_ORDER, clean_candidates, clean_rows, currency_rates, gathered,
                                         latest_crawls, with_posting_id, with_tags)
from jobsight.sources.tables import CURRENCY_RATES, RAW_POSTINGS, VOCAB_TERMS, read_table, table_portions


def raw_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, RAW_POSTINGS)


def clean(spark: SparkSession, base_dir: str, keep_description: bool = False, tags: bool = False) -> DataFrame:
    """Clean rows of every run date in the data set.

    Without tags (the default) the framework and language lists are left out and
    the description is never read; jobs that report on tags ask for them.
    """
    return clean_rows(read_table(spark, base_dir, RAW_POSTINGS, dealt=False), read_table(spark, base_dir, CURRENCY_RATES),
                      read_table(spark, base_dir, VOCAB_TERMS), keep_description=keep_description, tags=tags,
                      portions=table_portions(spark, base_dir, RAW_POSTINGS))


def current(spark: SparkSession, base_dir: str, keep_description: bool = False, keep_link: bool = False,
            tag_subjects: tuple[str, ...] = ()) -> DataFrame:
    """Current postings with the clean columns, and the description, link or tag lists when asked.

    The latest crawl of all days is chosen among the raw records, and only that one is
    parsed and tagged.
    """
    rates = currency_rates(read_table(spark, base_dir, CURRENCY_RATES))
    raw = gathered(read_table(spark, base_dir, RAW_POSTINGS, dealt=False), ["posting_id"],
                   table_portions(spark, base_dir, RAW_POSTINGS))
    with_text = keep_description or bool(tag_subjects)
    rows = clean_candidates(latest_crawls(raw, ["posting_id"], with_text), rates, {}, tags=False, keep_description=with_text)
    rows = (rows.withColumn("link", F.col(DAILY_ORDER)["link"]) if keep_link else rows).drop(DAILY_ORDER)
    if not tag_subjects:
        return rows
    tagged = with_tags(rows, vocabularies(read_table(spark, base_dir, VOCAB_TERMS)), tag_subjects)
    return tagged if keep_description else tagged.drop("description")


def crawl_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """(posting_id, first_date, last_date): the first and last run date that each posting was crawled on."""
    rows = with_posting_id(raw_postings(spark, base_dir).select("link", "year", "month", "day"))
    day = F.make_date("year", "month", "day")
    return rows.groupBy("posting_id").agg(F.min(day).alias("first_date"), F.max(day).alias("last_date"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for checking the jobs: the same definitions written
# as plain SQL over the stored tables, registered as views under their names.

# Unicode white space that outer trimming removes (besides ASCII \s).
_WIDE_SPACE = r"\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def sql_ustrip(expr: str) -> str:
    return f"regexp_replace({expr}, '^[\\s{_WIDE_SPACE}]+|[\\s{_WIDE_SPACE}]+$', '', 'g')"


_SALARY_RE = r"^\s*(₫|VND|USD)\s*(\d+(?:,\d+)?)\s*(N|Tr)?\s*(?:-\s*(\d+(?:,\d+)?)\s*(N|Tr)?)?\s*(?:/.*)?$"


def sql_tags(subject: str, text: str) -> str:
    return (f"coalesce((SELECT list(t ORDER BY p) FROM (SELECT trim(v.term) AS t, min(v.position) AS p "
            f"FROM vocab_terms v WHERE v.subject = '{subject}' AND strpos(lower({text}), lower(v.term)) > 0 "
            f"GROUP BY 1)), []::VARCHAR[])")


def sql_salary(line: str) -> str:
    """Columns min_salary, max_salary, currency of a salary line expression."""
    g = f"regexp_extract(coalesce({line}, ''), '(?s){_SALARY_RE}', ['cur', 'n1', 'u1', 'n2', 'u2'])"
    return f"""
    (SELECT CASE WHEN ok THEN lo ELSE 0 END AS min_salary,
            CASE WHEN ok THEN hi ELSE 0 END AS max_salary,
            CASE WHEN ok THEN (CASE WHEN cur = 'USD' THEN 'USD' ELSE 'VND' END) ELSE 'Unknown' END AS currency
     FROM (SELECT *, regexp_matches(coalesce({line}, ''), '(?s){_SALARY_RE}') AND lo IS NOT NULL AND hi IS NOT NULL AS ok
       FROM (SELECT cur,
               CAST(trunc(a1 * CASE WHEN u1 <> '' THEN (CASE u1 WHEN 'N' THEN 1000 ELSE 1000000 END)
                                   WHEN n2 <> '' AND a1 <= a2 THEN (CASE u2 WHEN 'N' THEN 1000 WHEN 'Tr' THEN 1000000 ELSE 1 END)
                                   ELSE 1 END) AS BIGINT) AS lo,
               CASE WHEN n2 <> '' THEN CAST(trunc(a2 * (CASE u2 WHEN 'N' THEN 1000 WHEN 'Tr' THEN 1000000 ELSE 1 END)) AS BIGINT)
                    ELSE CAST(trunc(a1 * CASE WHEN u1 <> '' THEN (CASE u1 WHEN 'N' THEN 1000 ELSE 1000000 END) ELSE 1 END) AS BIGINT)
               END AS hi
             FROM (SELECT g.cur, g.n1, g.u1, g.n2, g.u2,
                     TRY_CAST(replace(g.n1, ',', '.') AS DECIMAL(30,6)) AS a1,
                     TRY_CAST(replace(g.n2, ',', '.') AS DECIMAL(30,6)) AS a2
                   FROM (SELECT {g} AS g)))))"""


SQL_BAND = """CASE WHEN salary_vnd IS NULL THEN 'Unknown' WHEN salary_vnd <= 5000000 THEN '<5M'
  WHEN salary_vnd <= 12000000 THEN '5M-12M' WHEN salary_vnd <= 20000000 THEN '12M-20M'
  WHEN salary_vnd <= 27000000 THEN '20M-27M' ELSE '>27M' END"""

SQL_POSTING_ID = r"CASE WHEN strpos(link, '?') > 0 THEN nullif(regexp_extract(link, '^[^?]*?([^/?]*)\?', 1), '') END"

SQL_CRAWL_TIME = (r"CASE WHEN regexp_full_match(created_time, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}') "
                  r"THEN try_strptime(created_time, '%d-%m-%Y %H:%M:%S') END")


def sql_updated(phrase: str, crawl: str) -> str:
    tok = f"string_split({phrase}, ' ')"
    n = f"TRY_CAST({tok}[3] AS INTEGER)"
    return f"""CASE WHEN regexp_full_match({tok}[3], '[0-9]+') AND {n} IS NOT NULL
                     AND {tok}[4] IN ('giờ', 'ngày', 'tháng', 'năm')
      THEN {crawl} - (CASE {tok}[4] WHEN 'giờ' THEN to_hours({n}) WHEN 'ngày' THEN to_days({n})
                      WHEN 'tháng' THEN to_months({n}) ELSE to_years({n}) END)
      ELSE {crawl} END"""


def sql_part(expr: str, i: int) -> str:
    return sql_ustrip(f"string_split({expr}, '·')[{i}]")


CLEAN_ROWS_SQL = f"""
SELECT posting_id, title, {sql_updated('last_updated', 'crawl_time')} AS last_updated, crawl_time AS created_time,
       skills, requirement, hirer, company_link, company_location, category,
       p.min_salary, p.max_salary, p.currency,
       CASE WHEN (p.min_salary + p.max_salary) / 2.0 > 0 THEN (p.min_salary + p.max_salary) / 2.0 * r.vnd_rate END AS salary_vnd,
       {sql_part('location', 1)} AS location, {sql_part('location', 2)} AS work_type,
       {sql_part('location', 3)} AS work_time_type, {sql_part('company', 2)} AS company_name,
       {sql_tags('framework', 'description')} AS framework, {sql_tags('language', 'description')} AS language,
       source, job_category, year, month, day, description
FROM (SELECT *, {SQL_POSTING_ID} AS posting_id, {SQL_CRAWL_TIME} AS crawl_time FROM raw_postings) AS raw,
     LATERAL {sql_salary('raw.salary[1]')} AS p
LEFT JOIN currency_rates r ON r.currency = p.currency
WHERE posting_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source, job_category, year, month, day, posting_id
                           ORDER BY crawl_time DESC NULLS LAST, link, salary[1] NULLS FIRST, title NULLS FIRST,
                                    location NULLS FIRST, last_updated NULLS FIRST, hirer NULLS FIRST,
                                    company NULLS FIRST, company_link NULLS FIRST, company_location NULLS FIRST,
                                    md5(description) NULLS FIRST) = 1
"""

CURRENT_ROWS_SQL = """
SELECT *, created_time AS last_seen, min(created_time) OVER (PARTITION BY posting_id) AS first_seen,
       count(*) OVER (PARTITION BY posting_id) AS times_seen
FROM clean
QUALIFY row_number() OVER (PARTITION BY posting_id
                           ORDER BY created_time DESC NULLS LAST, source, job_category, year, month, day) = 1
"""


def with_clean(body: str) -> str:
    """A statement over the CTEs `clean` (clean rows with description and salary_range) and `current`."""
    return (f"WITH clean0 AS ({CLEAN_ROWS_SQL}), clean AS (SELECT *, {SQL_BAND} AS salary_range FROM clean0), "
            f"current AS ({CURRENT_ROWS_SQL}) {body}")


CLEAN_POSTINGS_SQL = with_clean("""
SELECT posting_id, title, last_updated, created_time, skills, requirement, hirer, company_link, company_location,
       category, min_salary, max_salary, currency, salary_vnd, salary_range, location, work_type, work_time_type,
       company_name, framework, language, source, job_category, year, month, day FROM clean""")

CURRENT_POSTINGS_SQL = with_clean("""
SELECT posting_id, title, company_link, company_name, location, min_salary, max_salary, currency, salary_vnd,
       salary_range, source, job_category, last_seen, first_seen, times_seen FROM current""")
