"""Checks of the daily crawls before they are cleaned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.functions.ids import posting_id
from jobsight.functions.salary import salary_bounds
from jobsight.functions.times import parse_crawl_time
from jobsight.operators.history import run_date
from jobsight.plans.inputs import SQL_CRAWL_TIME, SQL_POSTING_ID, raw_postings, sql_salary

PROBLEMS = ["no_posting_id", "bad_crawl_time", "late", "unread_salary"]


def raw_crawl_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records, copies, problems and usable postings per run date, source and job category.

    Equal records share a digest, so only digests and flags cross the network, each distinct record once.
    """
    raw = raw_postings(spark, base_dir)
    crawled = parse_crawl_time(F.col("created_time"))
    line = F.get("salary", F.lit(0))
    unread = line.rlike("[0-9]") & (salary_bounds(line)["currency"] == "Unknown")
    group = ["run_date", "source", "job_category"]
    records = raw.select(
        run_date().alias("run_date"), "source", "job_category", posting_id(F.col("link")).alias("posting_id"),
        F.sha2(F.to_json(F.struct(*raw.columns)), 256).alias("digest"), crawled.isNull().alias("bad_crawl_time"),
        F.coalesce(crawled.cast("date") < run_date(), F.lit(False)).alias("late"),
        F.coalesce(unread, F.lit(False)).alias("unread_salary")).withColumn("no_posting_id", F.col("posting_id").isNull())
    distinct = records.groupBy(*group, "posting_id", "digest", *PROBLEMS).agg(F.count(F.lit(1)).alias("n"))
    postings = distinct.groupBy(*group, "posting_id").agg(
        F.sum("n").alias("records"), F.sum(F.col("n") - 1).alias("copies"),
        *[F.sum(F.when(F.col(p), F.col("n")).otherwise(0)).alias(p) for p in PROBLEMS])
    # Cleaning keeps one row per posting id of a group.
    return postings.groupBy(*group).agg(*[F.sum(c).alias(c) for c in ["records", "copies", *PROBLEMS]],
                                        F.count("posting_id").alias("clean_rows"))


# Reference SQL (DuckDB).
RAW_CRAWL_QUALITY_SQL = f"""
SELECT make_date(year, month, day) AS run_date, source, job_category, CAST(sum(n) AS BIGINT) AS records,
       CAST(sum(n) - count(*) AS BIGINT) AS copies,
       CAST(coalesce(sum(n) FILTER (WHERE posting_id IS NULL), 0) AS BIGINT) AS no_posting_id,
       CAST(coalesce(sum(n) FILTER (WHERE crawl_time IS NULL), 0) AS BIGINT) AS bad_crawl_time,
       CAST(coalesce(sum(n) FILTER (WHERE CAST(crawl_time AS DATE) < make_date(year, month, day)), 0) AS BIGINT) AS late,
       CAST(coalesce(sum(n) FILTER (WHERE regexp_matches(salary[1], '[0-9]') AND p.currency = 'Unknown'), 0) AS BIGINT)
         AS unread_salary,
       count(DISTINCT posting_id) AS clean_rows
FROM (SELECT *, {SQL_POSTING_ID} AS posting_id, {SQL_CRAWL_TIME} AS crawl_time
      FROM (SELECT *, count(*) AS n FROM raw_postings GROUP BY ALL)) AS raw,
     LATERAL {sql_salary('raw.salary[1]')} AS p
GROUP BY 1, 2, 3"""
