"""Salary and demand reports over clean or current postings.

All are single-level aggregations: Spark's partial (map-side) aggregation
absorbs hot keys such as the most common skill or the biggest company, so no
salting is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsight.functions.salary import band_order
from jobsight.functions.text import ustrip
from jobsight.session import checkpointed

# Requirement tags holding this word ("years old") are age limits.
AGE_LIMIT_WORD = "tuổi"


def explode_tags(df: DataFrame, array_col: str, out_col: str, *keep: str) -> DataFrame:
    """One row per array element; NULL or empty arrays give no row; repeats count."""
    return df.select(F.explode(F.col(array_col)).alias(out_col), *keep)


def exclude_age_requirements(df: DataFrame, col: str = "requirement") -> DataFrame:
    """Drops exploded requirement tags that contain the age word (case-sensitive)."""
    return df.where(~F.col(col).contains(AGE_LIMIT_WORD))


def _jobs() -> Column:
    return F.count(F.col("title")).alias("number_of_jobs")


def salary_report(rows: DataFrame, key: str, disclosed_only: bool = False) -> DataFrame:
    """(key, avg_salary, number_of_jobs) over rows holding title, min_salary and max_salary.

    avg_salary = (mean min + mean max) / 2, undisclosed pay counted as 0 unless
    disclosed_only; number_of_jobs counts rows with a title.
    """
    lo, hi = F.col("min_salary"), F.col("max_salary")
    if disclosed_only:
        lo = F.when(F.col("min_salary") > 0, lo)
        hi = F.when(F.col("min_salary") > 0, hi)
    avg = ((F.avg(lo) + F.avg(hi)) / 2).alias("avg_salary")
    return rows.groupBy(key).agg(avg, _jobs())


def tag_salary_report(clean: DataFrame, array_col: str, key: str, disclosed_only: bool = False,
                      drop_age_limits: bool = False) -> DataFrame:
    rows = explode_tags(clean, array_col, key, "title", "min_salary", "max_salary")
    if drop_age_limits:
        rows = exclude_age_requirements(rows, key)
    return salary_report(rows, key, disclosed_only)


CATEGORY, REQUIREMENT = "category", "requirement"


def daily_salary_sums(clean: DataFrame) -> DataFrame:
    """What the category and requirement reports add up, per tag and run date.

    (report, tag, lowest, highest, listed, number_of_jobs, year, month, day), age limits left out.  Days are
    independent of each other, so each can be stored once and reports of any run date made from the stored sums.
    """
    def entries(report: str) -> Column:
        tags = F.coalesce(report, F.array().cast("array<string>"))
        return F.transform(tags, lambda tag: F.struct(F.lit(report).alias("report"), tag.alias("tag")))

    rows = clean.select(F.inline(F.concat(entries(CATEGORY), entries(REQUIREMENT))), "title", "min_salary", "max_salary", "year", "month", "day")
    age_limit = (F.col("report") == REQUIREMENT) & F.coalesce(F.col("tag").contains(AGE_LIMIT_WORD), F.lit(True))
    return rows.where(~age_limit).groupBy("report", "tag", "year", "month", "day").agg(
        F.sum("min_salary").alias("lowest"), F.sum("max_salary").alias("highest"), F.count(F.lit(1)).alias("listed"),
        F.count("title").alias("number_of_jobs"))


def salary_reports_of_dates(sums: DataFrame, run_dates: list[dt.date]) -> DataFrame:
    """(report, tag, avg_salary, number_of_jobs, year, month, day): every given run date's reports, over all days up to it.

    The running totals of a tag hold for every run date until the tag's next crawl date.
    """
    totals = ["lowest", "highest", "listed", "number_of_jobs"]
    by_date = Window.partitionBy("report", "tag").orderBy("crawled")
    running = sums.withColumn("crawled", F.make_date("year", "month", "day")).select(
        "report", "tag", "crawled", F.lead("crawled").over(by_date).alias("until"),
        *[F.sum(name).over(by_date).alias(name) for name in totals])
    covered = F.filter(F.array(*[F.lit(d) for d in run_dates]).cast("array<date>"),
                       lambda d: (d >= F.col("crawled")) & (F.col("until").isNull() | (d < F.col("until"))))
    dated = running.select("*", F.explode(covered).alias("run_date"))
    salary = (F.col("lowest") / F.col("listed") + F.col("highest") / F.col("listed")) / 2
    return dated.select("report", "tag", salary.alias("avg_salary"), "number_of_jobs", F.year("run_date").alias("year"),
                        F.month("run_date").alias("month"), F.dayofmonth("run_date").alias("day"))


def skill_profile(rows: DataFrame, key: str) -> DataFrame:
    """Share of each key's rows that ask for a skill, beside the skill's share of all rows.

    Every row also counts once under a NULL skill, so the same small table of counts holds the totals.
    """
    asked = F.filter(F.coalesce("skills", F.array().cast("array<string>")), lambda s: s.isNotNull())
    entries = F.concat(F.array_distinct(asked), F.array(F.lit(None).cast("string")))
    counts = checkpointed(rows.select(key, F.explode(entries).alias("skill")).groupBy(key, "skill").agg(
        F.count(F.lit(1)).alias("postings")))
    whole = counts.where(F.col("skill").isNull())
    total = whole.agg(F.sum("postings")).first()[0]
    overall = counts.groupBy("skill").agg((F.sum("postings") / F.lit(total)).alias("overall_share"))
    share = F.col("postings") / F.col("of_key")
    return counts.join(whole.select(key, F.col("postings").alias("of_key")), key).join(overall, "skill").select(
        key, "skill", "postings", share.alias("share"), "overall_share", (share / F.col("overall_share")).alias("lift"))


def order_report(report: DataFrame, key: str) -> DataFrame:
    """Count descending, then average descending (NULLs last), then key."""
    return report.orderBy(F.col("number_of_jobs").desc(), F.col("avg_salary").desc_nulls_last(),
                          F.col(key).asc_nulls_last())


def demand_report(rows: DataFrame, *keys: str) -> DataFrame:
    """(keys..., number_of_jobs): rows with a title per key; NULL keys form their own group."""
    return rows.groupBy(*keys).agg(_jobs())


def tag_demand_report(clean: DataFrame, array_col: str, key: str) -> DataFrame:
    return demand_report(explode_tags(clean, array_col, key, "title"), key)


def top_rows(report: DataFrame, key: str, n: int = 20) -> DataFrame:
    """The first n rows by number_of_jobs descending, then key ascending (NULL last), ranked 1..n.

    orderBy + limit plans as a distributed top-k (TakeOrderedAndProject); the
    rank window then runs over at most n rows.
    """
    order = [F.col("number_of_jobs").desc(), F.col(key).asc_nulls_last()]
    top = report.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", key, "number_of_jobs")


def vnd_summary(rows: DataFrame, *keys: str) -> DataFrame:
    """(keys..., postings, avg_salary_vnd): count and mean of non-NULL salary_vnd."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("postings"),
                                   F.avg("salary_vnd").alias("avg_salary_vnd"))


def city_of(location: Column) -> Column:
    """Text after the last comma of the place part, trimmed; the whole place without a comma."""
    return ustrip(F.substring_index(location, ",", -1))


def band_distribution(clean: DataFrame) -> DataFrame:
    out = clean.groupBy("salary_range").agg(F.count(F.lit(1)).alias("number_of_jobs"))
    out = out.withColumn("band_order", band_order(F.col("salary_range")))
    return out.select("salary_range", "band_order", "number_of_jobs").orderBy("band_order")


def work_type_by_category(clean: DataFrame) -> DataFrame:
    """Jobs per (category, work_type) and the pair's share of the category's jobs."""
    pairs = explode_tags(clean, "category", "category", "work_type", "title") \
        .groupBy("category", "work_type").agg(_jobs())
    total = F.sum("number_of_jobs").over(Window.partitionBy("category"))
    return pairs.withColumn("share", F.when(total != 0, F.col("number_of_jobs") / total)) \
        .select("category", "work_type", "number_of_jobs", "share")


def disclosed_share(current: DataFrame) -> DataFrame:
    return current.groupBy("job_category").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count("salary_vnd").alias("disclosed"),
    ).withColumn("share", F.col("disclosed") / F.col("postings"))


def company_salary(current: DataFrame) -> DataFrame:
    return current.groupBy("company_link").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count("salary_vnd").alias("disclosed"),
        F.avg("salary_vnd").alias("avg_salary_vnd"),
    )


# Requirement tags naming an experience level contain this word ("experience").
EXPERIENCE_WORD = "kinh nghiệm"
# Requirement tags naming a minimum education start with this word ("at least").
EDUCATION_PREFIX = "Tối thiểu"


def min_years(tag: Column) -> Column:
    """Least years of experience a tag asks for: 'N - M năm …' and 'Trên N năm …' ("over N
    years") give N; 'Không yêu cầu …' ("not required") and 'Dưới …' ("under …") give 0."""
    first_number = F.regexp_extract(tag, r"(\d+)", 1)
    return (F.when(tag.startswith("Không") | tag.startswith("Dưới"), F.lit(0))
            .when(first_number != "", first_number.try_cast("int")))


def level_salary_report(current: DataFrame, level: Column) -> DataFrame:
    """(level, postings, disclosed, avg_salary_vnd) over current postings' requirement tags that
    `level` (a predicate on the exploded tag `requirement`) keeps; a posting counts once per level."""
    tags = current.select("posting_id", "salary_vnd", F.explode("requirement").alias("requirement"))
    once = tags.where(level).dropDuplicates(["posting_id", "requirement"])
    return once.groupBy("requirement").agg(F.count(F.lit(1)).alias("postings"),
                                           F.count("salary_vnd").alias("disclosed"),
                                           F.avg("salary_vnd").alias("avg_salary_vnd"))


def experience_salary(current: DataFrame) -> DataFrame:
    """Pay per experience level, levels in order of the years they ask for."""
    rep = level_salary_report(current, F.col("requirement").contains(EXPERIENCE_WORD))
    return rep.select(F.col("requirement").alias("experience"), min_years(F.col("requirement")).alias("min_years"),
                      "postings", "disclosed", "avg_salary_vnd")


def education_salary(current: DataFrame) -> DataFrame:
    """Pay per minimum education level."""
    rep = level_salary_report(current, F.col("requirement").startswith(EDUCATION_PREFIX))
    return rep.select(F.col("requirement").alias("education"), "postings", "disclosed", "avg_salary_vnd")
