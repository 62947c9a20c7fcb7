"""How demand moves from week to week, and where remote work is offered.  Weeks run from Monday to Sunday."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsight.operators import reports as R
from jobsight.operators.history import run_date
from jobsight.operators.similarity import repeats
from jobsight.plans.inputs import clean, crawl_dates, current, sql_ustrip, with_clean
from jobsight.session import checkpointed

REMOTE, HYBRID = "Làm từ xa", "Hybrid"


def week_of(date: Column) -> Column:
    return F.date_sub(F.next_day(date, "Mon"), 7)


def skill_demand_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings asking for each skill per week, their share of the week's postings and the share in the
    week before; a skill has a row for every week, also where nobody asked for it."""
    rows = clean(spark, base_dir).select("posting_id", "skills", week_of(run_date()).alias("week_start"))
    # One entry per week of the crawl, so the calendar fits into every row.
    weeks = rows.groupBy("week_start").agg(F.count_distinct("posting_id").alias("n")).orderBy("week_start").collect()
    asked = rows.select("posting_id", "week_start", F.explode("skills").alias("skill")).where(F.col("skill").isNotNull()) \
        .groupBy("skill", "week_start").agg(F.count_distinct("posting_id").alias("postings"))
    if not weeks:
        return asked.select("skill", "week_start", "postings", F.lit(0.0).alias("share"), F.lit(0.0).alias("previous_share"))
    calendar = F.array(*(F.struct(F.lit(w.week_start).alias("week_start"), F.lit(w.n).alias("n")) for w in weeks))
    grid = asked.select("skill").distinct().select("skill", F.inline(calendar))
    counted = grid.join(asked, ["skill", "week_start"], "left").withColumn("postings", F.coalesce("postings", F.lit(0)))
    shares = counted.withColumn("share", F.col("postings") / F.col("n"))
    before = F.lag("share").over(Window.partitionBy("skill").orderBy("week_start"))
    return shares.select("skill", "week_start", "postings", "share", before.alias("previous_share"))


def company_hiring_velocity(spark: SparkSession, base_dir: str) -> DataFrame:
    """New postings per company and week, and how many of them repeat an earlier posting of the company."""
    dated = current(spark, base_dir, keep_description=True) \
        .select("posting_id", "company_link", "title", "description").join(crawl_dates(spark, base_dir), "posting_id")
    # Read several times below: without this each of them would choose the current crawls again.
    dated = checkpointed(dated)
    repeated = repeats(dated).select("posting_id", F.lit(1).alias("repeat"))
    return dated.join(repeated, "posting_id", "left").groupBy(
        "company_link", week_of(F.col("first_date")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("new_postings"), F.count("repeat").alias("reposts"),
        (F.count("repeat") / F.count(F.lit(1))).alias("repost_share"))


def remote_share_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each city's current postings that are remote or hybrid."""
    rows = current(spark, base_dir).groupBy(R.city_of(F.col("location")).alias("city")).agg(
        F.count(F.lit(1)).alias("postings"), F.count_if(F.col("work_type") == REMOTE).alias("remote"),
        F.count_if(F.col("work_type") == HYBRID).alias("hybrid"))
    return rows.withColumn("share", (F.col("remote") + F.col("hybrid")) / F.col("postings"))


# Reference SQL (DuckDB).
SKILL_DEMAND_TREND_SQL = with_clean("""
SELECT s.skill, w.week_start, coalesce(a.postings, 0) AS postings, coalesce(a.postings, 0) / w.n AS share,
       lag(coalesce(a.postings, 0) / w.n) OVER (PARTITION BY s.skill ORDER BY w.week_start) AS previous_share
FROM (SELECT DISTINCT unnest(skills) AS skill FROM clean) s
CROSS JOIN (SELECT CAST(date_trunc('week', make_date(year, month, day)) AS DATE) AS week_start,
                   count(DISTINCT posting_id) AS n FROM clean GROUP BY 1) w
LEFT JOIN (SELECT skill, week_start, count(DISTINCT posting_id) AS postings
           FROM (SELECT posting_id, unnest(skills) AS skill,
                        CAST(date_trunc('week', make_date(year, month, day)) AS DATE) AS week_start FROM clean)
           GROUP BY 1, 2) a ON a.skill = s.skill AND a.week_start = w.week_start
WHERE s.skill IS NOT NULL""")
REMOTE_SHARE_BY_CITY_SQL = with_clean(f"""
SELECT city, count(*) AS postings, count(*) FILTER (WHERE work_type = '{REMOTE}') AS remote,
       count(*) FILTER (WHERE work_type = '{HYBRID}') AS hybrid,
       count(*) FILTER (WHERE work_type IN ('{REMOTE}', '{HYBRID}')) / count(*) AS share
FROM (SELECT {sql_ustrip("string_split(location, ',')[-1]")} AS city, work_type FROM current) GROUP BY 1""")
