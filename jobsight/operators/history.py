"""Posting activity over time: lifetimes, first sightings, changes and versioned history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsight.operators.cleaning import micros_since_epoch
from jobsight.operators.current import newest_first_key
from jobsight.schemas import COMPANY, POSTING_VERSION
from jobsight.session import checkpointed
from jobsight.sources.upsert import StoredDays, merge_days, read_merged

TRACKED_FIELDS = ["title", "min_salary", "max_salary", "currency"]


def run_date() -> Column:
    return F.make_date("year", "month", "day")


def crawl_order() -> list[Column]:
    """Order of a posting's crawls: created_time, then source, job category and run date."""
    return [F.col("created_time"), F.col("source"), F.col("job_category"),
            F.col("year"), F.col("month"), F.col("day")]


def daily_trend(clean: DataFrame) -> DataFrame:
    return (clean.groupBy(run_date().alias("run_date"), "job_category")
            .agg(F.count_distinct("posting_id").alias("postings"), F.count(F.lit(1)).alias("crawls")))


def new_per_day(clean: DataFrame) -> DataFrame:
    first = clean.groupBy("posting_id").agg(F.min(run_date()).alias("run_date"))
    return first.groupBy("run_date").agg(F.count(F.lit(1)).alias("new_postings"))


def lifetimes(clean: DataFrame) -> DataFrame:
    d = run_date()
    return clean.groupBy("posting_id").agg(
        F.min(d).alias("first_run_date"), F.max(d).alias("last_run_date"),
        F.size(F.collect_set(d)).cast("long").alias("days_seen"), F.count(F.lit(1)).alias("crawls"),
        F.size(F.collect_set("job_category")).cast("long").alias("categories"))


def cross_category(clean: DataFrame) -> DataFrame:
    """Postings crawled under two or more job categories, with the sorted category list."""
    out = clean.groupBy("posting_id").agg(F.array_sort(F.collect_set("job_category")).alias("categories"))
    out = out.withColumn("n_categories", F.size("categories").cast("int"))
    return out.where(F.col("n_categories") >= 2)


def _crawls(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("created_time").isNotNull()) \
        .select("posting_id", *TRACKED_FIELDS, "created_time", "source", "job_category", "year", "month", "day")


def changes(clean: DataFrame) -> DataFrame:
    """One row per changed field between consecutive crawls of a posting (NULL-safe comparison)."""
    w = Window.partitionBy("posting_id").orderBy(*crawl_order())
    prev = _crawls(clean)
    for f in TRACKED_FIELDS:
        prev = prev.withColumn(f"_prev_{f}", F.lag(f).over(w))
    prev = prev.withColumn("_rn", F.row_number().over(w))
    diffs = F.array(*[
        F.when(~F.col(f).eqNullSafe(F.col(f"_prev_{f}")),
               F.struct(F.lit(f).alias("field"), F.col(f"_prev_{f}").cast("string").alias("old_value"),
                        F.col(f).cast("string").alias("new_value")))
        for f in TRACKED_FIELDS
    ])
    out = prev.where(F.col("_rn") > 1).select("posting_id", F.col("created_time").alias("changed_at"),
                                               F.explode(F.array_compact(diffs)).alias("c"))
    return out.select("posting_id", "changed_at", "c.field", "c.old_value", "c.new_value")


def versions(clean: DataFrame) -> DataFrame:
    """Versioned history: a version opens at a posting's first crawl and at every tracked change."""
    w = Window.partitionBy("posting_id").orderBy(*crawl_order())
    crawls = _crawls(clean)
    changed = F.lit(False)
    for f in TRACKED_FIELDS:
        changed = changed | ~F.col(f).eqNullSafe(F.lag(f).over(w))
    first = F.row_number().over(w) == 1
    starts = crawls.withColumn("_start", first | changed).where(F.col("_start"))
    wv = Window.partitionBy("posting_id").orderBy(*crawl_order())
    out = (starts.withColumn("version", F.row_number().over(wv).cast("int"))
           .withColumn("valid_from", F.col("created_time"))
           .withColumn("valid_to", F.lead("created_time").over(wv)))
    return out.select("posting_id", "version", *TRACKED_FIELDS, "valid_from", "valid_to",
                      F.col("valid_to").isNull().alias("is_current"))


def company_directory(clean: DataFrame) -> DataFrame:
    """One row per company_link: latest name and (non-NULL) address, postings and first/last seen."""
    ct = F.col("created_time")
    age = -micros_since_epoch(ct)
    name_key = F.struct(ct.isNull(), age, F.col("company_name").isNull(), F.col("company_name"))
    loc = F.col("company_location")
    loc_key = F.struct(loc.isNull(), ct.isNull(), age, loc)
    return clean.groupBy("company_link").agg(
        F.min_by("company_name", name_key).alias("company_name"),
        F.min_by(loc, loc_key).alias("company_location"),
        F.count_distinct("posting_id").alias("postings"),
        F.min(ct).alias("first_seen"), F.max(ct).alias("last_seen"))


def open_per_day(clean: DataFrame) -> DataFrame:
    """Postings open, opened and last seen per day and job category, days without a crawl included.

    A posting is open from its first to its last run date, under the category of its current row.
    """
    d = run_date()
    postings = clean.groupBy("posting_id").agg(
        F.min_by("job_category", newest_first_key(clean)).alias("job_category"),
        F.min(d).alias("first_date"), F.max(d).alias("last_date"))
    moves = F.array(F.struct(F.col("first_date").alias("on_date"), F.lit(1).alias("opened"), F.lit(0).alias("last_seen")),
                    F.struct(F.col("last_date").alias("on_date"), F.lit(0).alias("opened"), F.lit(1).alias("last_seen")))
    # At most one row per category and day; the steps below never touch single postings again.
    daily = checkpointed(postings.select("job_category", F.inline(moves)).groupBy("job_category", "on_date").agg(
        F.sum("opened").alias("opened"), F.sum("last_seen").alias("last_seen")))
    first, last = daily.agg(F.min("on_date"), F.max("on_date")).first()
    days = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    calendar = daily.select("job_category").distinct().select(
        "job_category", F.explode(days).alias("on_date"), F.lit(0).alias("opened"), F.lit(0).alias("last_seen"))
    full = daily.unionByName(calendar).groupBy("on_date", "job_category").agg(
        F.sum("opened").alias("opened"), F.sum("last_seen").alias("last_seen"))
    so_far = Window.partitionBy("job_category").orderBy("on_date")
    still_open = F.sum(F.col("opened") - F.col("last_seen")).over(so_far) + F.col("last_seen")
    return full.select("on_date", "job_category", still_open.alias("open_postings"), "opened", "last_seen")


def survival(postings: DataFrame) -> DataFrame:
    """(job_category, days, at_risk, closed, survival) of postings (job_category, first_date, last_date, latest).

    A posting last seen on its category's latest run date may still be open: it counts as at risk up to its
    age, but never as closed.
    """
    ages = postings.groupBy("job_category", F.date_diff("last_date", "first_date").alias("days")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("last_date") < F.col("latest")).alias("closed"))
    # From here on there is one row per category and age.
    by_age = Window.partitionBy("job_category")
    at_risk = ages.withColumn("at_risk", F.sum("n").over(by_age.orderBy(F.desc("days")))).where("closed > 0")
    shares = F.collect_list(1 - F.col("closed") / F.col("at_risk")).over(by_age.orderBy("days"))
    return at_risk.select("job_category", "days", "at_risk", "closed",
                          F.aggregate(shares, F.lit(1.0), lambda a, b: a * b).alias("survival"))


def freshness(current: DataFrame) -> DataFrame:
    cur = current.where(F.col("created_time").isNotNull())
    age = (micros_since_epoch(F.col("created_time")) - micros_since_epoch(F.col("last_updated"))) / 1e6 / 86400.0
    cur = cur.withColumn("_age", age)
    return cur.groupBy("job_category").agg(
        F.count(F.lit(1)).alias("postings"), F.avg("_age").alias("avg_age_days"),
        F.avg(F.when(F.col("_age") >= 30, 1.0).otherwise(0.0)).alias("stale_share"))


def merge_history(clean: DataFrame, state_path: str, table_path: str, days: StoredDays | None = None) -> DataFrame:
    """Merges clean rows of new run dates into the versioned history at table_path and returns it.

    A crawl that arrives late can fall between crawls already merged, so the
    versions of every touched posting are rebuilt from all its crawls: the version
    that a new crawl supersedes is closed, and merging run dates one by one equals
    one pass over all of them (see merge_days).
    """
    return merge_days(_crawls(clean), state_path, table_path, "posting_id", versions, days,
                      counted=F.col("created_time").isNotNull())


def read_history(spark: SparkSession, table_path: str) -> DataFrame:
    return read_merged(spark, table_path, POSTING_VERSION, "posting_id")


COMPANY_STATE_COLUMNS = ["company_link", "posting_id", "company_name", "company_location", "created_time",
                         "source", "job_category", "year", "month", "day"]


def upsert_company_directory(clean: DataFrame, state_path: str, table_path: str, days: StoredDays | None = None) -> DataFrame:
    """Merges clean rows of new (or rerun) run dates into the company table by company_link and returns it.

    The rows of the companies that those days name are rebuilt from all their
    clean rows, so postings counts stay distinct counts (see merge_days).
    """
    return merge_days(clean.select(*COMPANY_STATE_COLUMNS), state_path, table_path, "company_link", company_directory, days)


def read_companies(spark: SparkSession, table_path: str) -> DataFrame:
    return read_merged(spark, table_path, COMPANY, "company_link")
