"""Near-duplicate jobs over current postings: reposts and similar descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.functions.text import text_key
from jobsight.operators import similarity as S
from jobsight.plans.inputs import crawl_dates, current
from jobsight.session import checkpointed


def repost_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of current postings of one company with the same title (ignoring case, spacing and
    Unicode form) whose descriptions have the same line count and differ in at most one line."""
    cur = current(spark, base_dir, keep_description=True).select("posting_id", "company_link", "title",
                                                                  "description")
    return S.repost_pairs(cur)


def job_openings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per real job: postings that repeat each other are counted as one opening."""
    postings = checkpointed(current(spark, base_dir, keep_description=True)
                            .select("posting_id", "company_link", "title", "description", "source"))
    rows = S.openings(postings).join(postings, "posting_id").join(crawl_dates(spark, base_dir), "posting_id")
    return rows.groupBy("opening_id").agg(
        F.min("company_link").alias("company_link"), F.min(text_key(F.col("title"))).alias("title_key"),
        F.count(F.lit(1)).alias("postings"), F.count_distinct("source").alias("sources"),
        F.min("first_date").alias("first_run_date"), F.max("last_date").alias("last_run_date"))


def similar_description_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of current postings whose descriptions share at least 80% of their 5-token shingles."""
    cur = current(spark, base_dir, keep_description=True).select("posting_id", "description")
    return S.similar_pairs(cur)
