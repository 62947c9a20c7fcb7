"""Per-posting jobs: field parsing, the daily and current choice of crawl, activity and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsight.functions.ids import posting_id
from jobsight.functions.salary import rate_lookup, salary_band, salary_bounds, salary_mid, salary_vnd
from jobsight.functions.text import split_part
from jobsight.functions.times import parse_crawl_time, resolve_updated
from jobsight.operators import history as H
from jobsight.operators import stats as S
from jobsight.operators.cleaning import DAY_KEY, DOT, currency_rates, latest_first, with_posting_id
from jobsight.operators.current import upsert_current
from jobsight.plans.inputs import (SQL_CRAWL_TIME, SQL_POSTING_ID, clean, crawl_dates, current, raw_postings, sql_part,
                                     sql_salary, sql_updated, with_clean)
from jobsight.session import new_work_dir
from jobsight.sources.tables import CURRENCY_RATES, read_table


def upsert_current_postings(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merges every run date into the current-postings table under store_dir (a new one when not given)."""
    root = (store_dir or new_work_dir(spark, "current-postings")).rstrip("/")
    return upsert_current(clean(spark, base_dir), f"{root}/state/current", f"{root}/current")


def posting_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    links = raw_postings(spark, base_dir).select("link").distinct()
    return links.withColumn("posting_id", posting_id(F.col("link")))


def parse_salaries(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = raw_postings(spark, base_dir).select(F.get(F.col("salary"), 0).alias("salary_line")).distinct()
    parsed = lines.withColumn("_pay", salary_bounds(F.col("salary_line"))) \
        .select("salary_line", "_pay.*")
    rates = currency_rates(read_table(spark, base_dir, CURRENCY_RATES))
    mid = salary_mid(F.col("min_salary"), F.col("max_salary"))
    out = parsed.withColumn("salary_mid", mid) \
        .withColumn("salary_vnd", salary_vnd(mid, rate_lookup(rates, F.col("currency"))))
    out = out.withColumn("salary_range", salary_band(F.col("salary_vnd")))
    return out.select("salary_line", "min_salary", "max_salary", "currency", "salary_mid", "salary_vnd", "salary_range")


def split_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    loc = raw_postings(spark, base_dir).select(F.col("location").alias("location_text")).distinct()
    t = F.col("location_text")
    return loc.select("location_text", split_part(t, DOT, 0).alias("location"),
                      split_part(t, DOT, 1).alias("work_type"), split_part(t, DOT, 2).alias("work_time_type"))


def resolve_update_times(spark: SparkSession, base_dir: str) -> DataFrame:
    pairs = raw_postings(spark, base_dir).select("created_time", "last_updated").distinct()
    crawl = parse_crawl_time(F.col("created_time"))
    pairs = pairs.withColumn("crawl_time", crawl)
    return pairs.withColumn("updated_time", resolve_updated(F.col("last_updated"), F.col("crawl_time")))


def latest_posting_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = with_posting_id(raw_postings(spark, base_dir).select(
        "link", "created_time", "title", "source", "job_category", "year", "month", "day"))
    w = Window.partitionBy(*DAY_KEY).orderBy(*latest_first(F.col("_t"), raw.columns))
    kept = raw.withColumn("_t", parse_crawl_time(F.col("created_time"))) \
        .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return kept.select(*DAY_KEY, "link", "created_time", "title")


def cross_category_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.cross_category(clean(spark, base_dir))


def daily_posting_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.daily_trend(clean(spark, base_dir))


def new_postings_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.new_per_day(clean(spark, base_dir))


def open_postings_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings open, opened and last seen on every day of the crawl, per job category."""
    return H.open_per_day(clean(spark, base_dir))


def posting_lifetimes(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.lifetimes(clean(spark, base_dir))


def posting_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of postings open for longer than so many days, per job category (Kaplan-Meier estimate)."""
    dates = crawl_dates(spark, base_dir)
    latest = raw_postings(spark, base_dir).where(posting_id(F.col("link")).isNotNull()).groupBy("job_category").agg(
        F.max(F.make_date("year", "month", "day")).alias("latest"))
    postings = current(spark, base_dir).select("posting_id", "job_category").join(dates, "posting_id").join(latest, "job_category")
    return H.survival(postings)


def posting_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.changes(clean(spark, base_dir))


def posting_history_scd2(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merges every run date into the versioned history under store_dir (a new one when not given)."""
    root = (store_dir or new_work_dir(spark, "posting-history")).rstrip("/")
    return H.merge_history(clean(spark, base_dir), f"{root}/state/history", f"{root}/history")


def company_directory(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merges every run date into the company table under store_dir (a new one when not given)."""
    root = (store_dir or new_work_dir(spark, "company-directory")).rstrip("/")
    return H.upsert_company_directory(clean(spark, base_dir), f"{root}/state/companies", f"{root}/companies")


def posting_freshness_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.freshness(current(spark, base_dir))


def exact_salary_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.exact_quartiles(current(spark, base_dir))


def salary_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.outliers(current(spark, base_dir))


def approx_salary_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.approx_percentiles(current(spark, base_dir))


def approx_distinct_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = raw_postings(spark, base_dir).select("job_category", "year", "month", "company_link")
    return S.approx_distinct_companies(raw)


def approx_skill_heavy_hitters(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.heavy_hitters(raw_postings(spark, base_dir).select("skills"))


# Reference SQL (DuckDB) of the per-posting jobs.
POSTING_IDS_SQL = f"SELECT link, {SQL_POSTING_ID} AS posting_id FROM (SELECT DISTINCT link FROM raw_postings)"
PARSE_SALARIES_SQL = f"""
SELECT salary_line, p.min_salary, p.max_salary, p.currency, (p.min_salary + p.max_salary) / 2.0 AS salary_mid,
       CASE WHEN (p.min_salary + p.max_salary) / 2.0 > 0 THEN (p.min_salary + p.max_salary) / 2.0 * r.vnd_rate END AS salary_vnd,
       CASE WHEN (p.min_salary + p.max_salary) / 2.0 > 0 THEN (CASE
         WHEN (p.min_salary + p.max_salary) / 2.0 * r.vnd_rate <= 5000000 THEN '<5M'
         WHEN (p.min_salary + p.max_salary) / 2.0 * r.vnd_rate <= 12000000 THEN '5M-12M'
         WHEN (p.min_salary + p.max_salary) / 2.0 * r.vnd_rate <= 20000000 THEN '12M-20M'
         WHEN (p.min_salary + p.max_salary) / 2.0 * r.vnd_rate <= 27000000 THEN '20M-27M'
         WHEN r.vnd_rate IS NULL THEN 'Unknown' ELSE '>27M' END) ELSE 'Unknown' END AS salary_range
FROM (SELECT DISTINCT salary[1] AS salary_line FROM raw_postings) s, LATERAL {sql_salary('s.salary_line')} AS p
LEFT JOIN currency_rates r ON r.currency = p.currency"""
SPLIT_LOCATIONS_SQL = f"""
SELECT location_text, {sql_part('location_text', 1)} AS location, {sql_part('location_text', 2)} AS work_type,
       {sql_part('location_text', 3)} AS work_time_type
FROM (SELECT DISTINCT location AS location_text FROM raw_postings)"""
RESOLVE_UPDATE_TIMES_SQL = f"""
SELECT created_time, last_updated, crawl_time, {sql_updated('last_updated', 'crawl_time')} AS updated_time
FROM (SELECT *, {SQL_CRAWL_TIME} AS crawl_time FROM (SELECT DISTINCT created_time, last_updated FROM raw_postings))"""
LATEST_POSTING_PER_DAY_SQL = f"""
SELECT source, job_category, year, month, day, posting_id, link, created_time, title
FROM (SELECT *, {SQL_POSTING_ID} AS posting_id, {SQL_CRAWL_TIME} AS crawl_time FROM raw_postings)
WHERE posting_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source, job_category, year, month, day, posting_id
                           ORDER BY crawl_time DESC NULLS LAST, link, title NULLS FIRST) = 1"""
CROSS_CATEGORY_POSTINGS_SQL = with_clean("""
SELECT posting_id, list_sort(list(DISTINCT job_category)) AS categories,
       CAST(count(DISTINCT job_category) AS INTEGER) AS n_categories
FROM clean GROUP BY 1 HAVING count(DISTINCT job_category) >= 2""")
DAILY_POSTING_TREND_SQL = with_clean("""
SELECT make_date(year, month, day) AS run_date, job_category, count(DISTINCT posting_id) AS postings, count(*) AS crawls
FROM clean GROUP BY 1, 2""")
NEW_POSTINGS_PER_DAY_SQL = with_clean("""
SELECT run_date, count(*) AS new_postings
FROM (SELECT posting_id, min(make_date(year, month, day)) AS run_date FROM clean GROUP BY 1) GROUP BY 1""")
OPEN_POSTINGS_PER_DAY_SQL = with_clean("""
SELECT d.on_date, d.job_category, count(p.posting_id) AS open_postings,
       count(*) FILTER (WHERE p.first_date = d.on_date) AS opened, count(*) FILTER (WHERE p.last_date = d.on_date) AS last_seen
FROM (SELECT CAST(unnest(generate_series(min(make_date(year, month, day)), max(make_date(year, month, day)), INTERVAL 1 DAY))
                  AS DATE) AS on_date FROM clean) days
JOIN (SELECT DISTINCT job_category FROM current) categories ON true
JOIN LATERAL (SELECT days.on_date, categories.job_category) d ON true
LEFT JOIN (SELECT posting_id, c.job_category, first_date, last_date
           FROM current c JOIN (SELECT posting_id, min(make_date(year, month, day)) AS first_date,
                                       max(make_date(year, month, day)) AS last_date FROM clean GROUP BY 1) USING (posting_id)) p
  ON p.job_category = d.job_category AND d.on_date BETWEEN p.first_date AND p.last_date
GROUP BY 1, 2""")
POSTING_LIFETIMES_SQL = with_clean("""
SELECT posting_id, min(make_date(year, month, day)) AS first_run_date, max(make_date(year, month, day)) AS last_run_date,
       count(DISTINCT make_date(year, month, day)) AS days_seen, count(*) AS crawls,
       count(DISTINCT job_category) AS categories
FROM clean GROUP BY 1""")
_CRAWLS = """(SELECT *, row_number() OVER w AS rn,
        lag(title) OVER w AS p_title, lag(min_salary) OVER w AS p_min, lag(max_salary) OVER w AS p_max,
        lag(currency) OVER w AS p_cur
      FROM clean WHERE created_time IS NOT NULL
      WINDOW w AS (PARTITION BY posting_id ORDER BY created_time, source, job_category, year, month, day))"""
POSTING_CHANGES_SQL = with_clean(f"""
SELECT posting_id, created_time AS changed_at, field, old_value, new_value FROM (
  SELECT posting_id, created_time, 'title' AS field, p_title AS old_value, title AS new_value, rn
    FROM {_CRAWLS} WHERE title IS DISTINCT FROM p_title
  UNION ALL SELECT posting_id, created_time, 'min_salary', CAST(p_min AS VARCHAR), CAST(min_salary AS VARCHAR), rn
    FROM {_CRAWLS} WHERE min_salary IS DISTINCT FROM p_min
  UNION ALL SELECT posting_id, created_time, 'max_salary', CAST(p_max AS VARCHAR), CAST(max_salary AS VARCHAR), rn
    FROM {_CRAWLS} WHERE max_salary IS DISTINCT FROM p_max
  UNION ALL SELECT posting_id, created_time, 'currency', p_cur, currency, rn
    FROM {_CRAWLS} WHERE currency IS DISTINCT FROM p_cur) WHERE rn > 1""")
POSTING_HISTORY_SCD2_SQL = with_clean(f"""
SELECT posting_id, CAST(row_number() OVER w AS INTEGER) AS version, title, min_salary, max_salary, currency,
       created_time AS valid_from, lead(created_time) OVER w AS valid_to, lead(created_time) OVER w IS NULL AS is_current
FROM {_CRAWLS}
WHERE rn = 1 OR title IS DISTINCT FROM p_title OR min_salary IS DISTINCT FROM p_min
   OR max_salary IS DISTINCT FROM p_max OR currency IS DISTINCT FROM p_cur
WINDOW w AS (PARTITION BY posting_id ORDER BY created_time, source, job_category, year, month, day)""")
COMPANY_DIRECTORY_SQL = with_clean("""
SELECT company_link,
       first(company_name ORDER BY created_time DESC NULLS LAST, company_name ASC NULLS LAST) AS company_name,
       first(company_location ORDER BY created_time DESC NULLS LAST, company_location)
         FILTER (WHERE company_location IS NOT NULL) AS company_location,
       count(DISTINCT posting_id) AS postings, min(created_time) AS first_seen, max(created_time) AS last_seen
FROM clean GROUP BY 1""")
POSTING_FRESHNESS_REPORT_SQL = with_clean("""
SELECT job_category, count(*) AS postings, avg(age) AS avg_age_days, avg(CASE WHEN age >= 30 THEN 1.0 ELSE 0.0 END) AS stale_share
FROM (SELECT job_category, epoch_us(created_time - last_updated) / 1e6 / 86400.0 AS age FROM current
      WHERE created_time IS NOT NULL) GROUP BY 1""")
EXACT_SALARY_QUANTILES_SQL = with_clean("""
SELECT job_category, count(*) AS n, quantile_cont(salary_vnd, 0.25) AS p25, quantile_cont(salary_vnd, 0.5) AS p50,
       quantile_cont(salary_vnd, 0.75) AS p75, min(salary_vnd) AS min_vnd, max(salary_vnd) AS max_vnd
FROM current WHERE salary_vnd IS NOT NULL GROUP BY 1""")
SALARY_OUTLIERS_SQL = with_clean("""
SELECT c.posting_id, c.job_category, c.salary_vnd, q.q1, q.q3
FROM current c JOIN (SELECT job_category, quantile_cont(salary_vnd, 0.25) AS q1, quantile_cont(salary_vnd, 0.75) AS q3
                     FROM current WHERE salary_vnd IS NOT NULL GROUP BY 1) q USING (job_category)
WHERE c.salary_vnd < q.q1 - 1.5 * (q.q3 - q.q1) OR c.salary_vnd > q.q3 + 1.5 * (q.q3 - q.q1)""")

POSTING_SURVIVAL_SQL = with_clean("""
SELECT job_category, days, at_risk, closed, exp(sum(CASE WHEN closed = at_risk THEN -1e9 ELSE ln(1 - closed / at_risk) END)
         OVER (PARTITION BY job_category ORDER BY days)) AS survival
FROM (SELECT job_category, days, sum(n) OVER (PARTITION BY job_category ORDER BY days DESC) AS at_risk, closed
      FROM (SELECT c.job_category, last_date - first_date AS days, count(*) AS n, count(*) FILTER (WHERE last_date < latest) AS closed
            FROM current c
            JOIN (SELECT posting_id, min(make_date(year, month, day)) AS first_date, max(make_date(year, month, day)) AS last_date
                  FROM clean GROUP BY 1) d ON d.posting_id = c.posting_id
            JOIN (SELECT job_category, max(make_date(year, month, day)) AS latest FROM clean GROUP BY 1) l
              ON l.job_category = c.job_category
            GROUP BY 1, 2))
WHERE closed > 0""")
