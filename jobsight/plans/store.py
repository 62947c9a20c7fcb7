"""A lasting store: clean postings by day, merged tables and the salary reports of every run date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.operators.history import run_date
from jobsight.plans.inputs import with_clean
from jobsight.plans.layers import (clean_store, days_of, exclude_company, merge_tables, new_database, publish_dates,
                                     store_layout, without_excluded, write_clean)
from jobsight.schemas import CLEAN_POSTING
from jobsight.session import new_work_dir
from jobsight.sources import catalog as C
from jobsight.sources.tables import CURRENCY_RATES, RAW_POSTINGS, VOCAB_TERMS, read_table, table_portions
from jobsight.sources.upsert import path_exists


def fill_store(spark: SparkSession, raw: DataFrame, rates: DataFrame, vocab_terms: DataFrame, store_dir: str,
               database: str, portions: int | None = None) -> None:
    """Adds every run date of raw to the store, as one daily run per date, oldest first, would have.

    The dates are cleaned and merged together, and the reports of all of them come from one pass over the
    stored rows.  Filling again changes nothing; later dates may follow in a later call or in daily runs.
    """
    root = store_dir.rstrip("/")
    raw = without_excluded(raw, root)
    folder = store_layout(root)["clean"]
    # A new store will hold no other days than those of raw.
    filled = run_date().isin(days_of(raw)) if path_exists(spark, folder) else run_date().isNotNull()
    clean_store(spark, raw, rates, vocab_terms, folder, portions)
    stored = spark.read.schema(CLEAN_POSTING).parquet(folder).where(filled)
    merge_tables(stored, root)
    C.create_report_tables(spark, database, f"{root}/reports")
    publish_dates(stored, database)


def backfill_report_store(spark: SparkSession, base_dir: str, store_dir: str | None = None,
                          database: str | None = None) -> DataFrame:
    """Fills the store from all raw postings and returns its requirement reports, a partition per run date.

    Without store_dir or database the run gets new ones of its own.
    """
    database = database or new_database("job_store")
    fill_store(spark, read_table(spark, base_dir, RAW_POSTINGS, dealt=False), read_table(spark, base_dir, CURRENCY_RATES),
               read_table(spark, base_dir, VOCAB_TERMS), store_dir or new_work_dir(spark, "store"), database,
               table_portions(spark, base_dir, RAW_POSTINGS))
    return spark.table(f"{database}.{C.REQUIREMENT_REPORT}")


def take_down_company(spark: SparkSession, company_link: str, store_dir: str, new_dir: str, database: str) -> None:
    """Writes the store at store_dir to new_dir as if company_link had never been crawled, and publishes its reports.

    The new store keeps the company out when later runs add to it.  Nothing of the
    company is left in the new folder and database; the old ones are the owner's to remove.
    """
    exclude_company(spark, company_link, store_dir, new_dir)
    stored = spark.read.schema(CLEAN_POSTING).parquet(store_layout(store_dir)["clean"])
    folder = store_layout(new_dir)["clean"]
    write_clean(without_excluded(stored, new_dir), folder)
    kept = spark.read.schema(CLEAN_POSTING).parquet(folder)
    merge_tables(kept, new_dir)
    C.create_report_tables(spark, database, f"{new_dir.rstrip('/')}/reports")
    publish_dates(kept, database)


def largest_company(raw: DataFrame) -> str | None:
    """The company_link with the most raw records, the smallest of equals."""
    first = raw.groupBy("company_link").count().orderBy(F.desc("count"), "company_link").first()
    return first.company_link if first else None


def takedown_company(spark: SparkSession, base_dir: str, company_link: str | None = None) -> DataFrame:
    """Fills a store from all raw postings, takes one company down (the largest when not given), and returns the
    requirement reports of what is left."""
    raw = read_table(spark, base_dir, RAW_POSTINGS)
    old, new, database = new_work_dir(spark, "store"), new_work_dir(spark, "store"), new_database("job_store")
    backfill_report_store(spark, base_dir, old)
    take_down_company(spark, company_link or largest_company(raw) or "", old, new, database)
    return spark.table(f"{database}.{C.REQUIREMENT_REPORT}")


# Reference SQL (DuckDB), over the `clean` CTE.
BACKFILL_REPORT_STORE_SQL = with_clean("""
SELECT requirement, (avg(min_salary) + avg(max_salary)) / 2 AS avg_salary, count(title) AS number_of_jobs,
       d.year, d.month, d.day
FROM (SELECT DISTINCT year, month, day FROM raw_postings) d
JOIN (SELECT unnest(requirement) AS requirement, title, min_salary, max_salary, make_date(year, month, day) AS crawled
      FROM clean) r ON r.crawled <= make_date(d.year, d.month, d.day)
WHERE NOT contains(requirement, 'tuổi') GROUP BY ALL""")
