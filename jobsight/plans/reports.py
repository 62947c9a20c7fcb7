"""Salary and demand reports, as published for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.functions.tagging import KNOWLEDGE
from jobsight.functions.text import text_key
from jobsight.operators import reports as R
from jobsight.operators.tagging import knowledge_groups
from jobsight.plans.inputs import clean, current, sql_tags, sql_ustrip, with_clean
from jobsight.session import new_work_dir
from jobsight.sources.tables import TERM_GROUPS, read_table


def category_salary_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average salary and jobs per posting category, over every clean row."""
    rep = R.tag_salary_report(clean(spark, base_dir), "category", "category")
    return R.order_report(rep, "category")


def requirement_salary_report(spark: SparkSession, base_dir: str, disclosed_only: bool = False) -> DataFrame:
    """Average salary and jobs per requirement, age limits left out."""
    rep = R.tag_salary_report(clean(spark, base_dir), "requirement", "requirement",
                              disclosed_only=disclosed_only, drop_age_limits=True)
    return R.order_report(rep, "requirement")


def skill_salary_report(spark: SparkSession, base_dir: str) -> DataFrame:
    rep = R.tag_salary_report(clean(spark, base_dir), "skills", "skill")
    return R.order_report(rep, "skill")


def framework_salary_report(spark: SparkSession, base_dir: str) -> DataFrame:
    rep = R.tag_salary_report(clean(spark, base_dir, tags=True), "framework", "framework")
    return R.order_report(rep, "framework")


def language_salary_report(spark: SparkSession, base_dir: str) -> DataFrame:
    rep = R.tag_salary_report(clean(spark, base_dir, tags=True), "language", "language")
    return R.order_report(rep, "language")


def skill_demand_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.tag_demand_report(clean(spark, base_dir), "skills", "skill")


def location_demand_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.demand_report(clean(spark, base_dir), "location")


def company_demand_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.demand_report(clean(spark, base_dir), "company_name")


def work_type_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.demand_report(clean(spark, base_dir), "work_type", "work_time_type")


def top_skills(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    return R.top_rows(skill_demand_report(spark, base_dir), "skill", n)


def top_locations(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    return R.top_rows(location_demand_report(spark, base_dir), "location", n)


def top_companies(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    return R.top_rows(company_demand_report(spark, base_dir), "company_name", n)


def salary_band_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.band_distribution(clean(spark, base_dir))


def salary_band_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean(spark, base_dir).groupBy("location", "salary_range") \
        .agg(F.count(F.lit(1)).alias("number_of_jobs"))


def work_type_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.work_type_by_category(clean(spark, base_dir))


def city_demand_report(spark: SparkSession, base_dir: str) -> DataFrame:
    cur = current(spark, base_dir).withColumn("city", R.city_of(F.col("location")))
    return R.vnd_summary(cur, "city").select("city", "postings", "avg_salary_vnd")


def disclosed_salary_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.disclosed_share(current(spark, base_dir))


def company_salary_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.company_salary(current(spark, base_dir))


def title_demand_report(spark: SparkSession, base_dir: str) -> DataFrame:
    cur = current(spark, base_dir).where(F.col("title").isNotNull())
    keyed = cur.withColumn("title_key", text_key(F.col("title")))
    return R.vnd_summary(keyed, "title_key").select("title_key", "postings", "avg_salary_vnd")


def title_skill_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skills that each job title asks for; a lift above 1 marks a skill typical of the title."""
    titled = current(spark, base_dir).where(F.col("title").isNotNull())
    return R.skill_profile(titled.select(text_key(F.col("title")).alias("title_key"), "skills"), "title_key")


CUBE = ["job_category", "city", "work_type", "work_time_type"]


def dashboard_cube(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Demand, companies and pay for every combination of dashboard filters, totals included.

    Written as one table under out_dir (a new folder when not given), which dashboards read by grouped_by, the
    filters that are set.
    """
    rows = current(spark, base_dir).withColumn("city", R.city_of(F.col("location")))
    named = [F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE]
    table = rows.cube(*CUBE).agg(
        F.concat_ws(",", *named).alias("grouped_by"), F.count(F.lit(1)).alias("postings"),
        F.count_distinct("company_link").alias("companies"), F.count("salary_vnd").alias("disclosed"),
        F.avg("salary_vnd").alias("avg_salary_vnd"), F.median("salary_vnd").alias("median_salary_vnd")).select(
        "grouped_by", *CUBE, "postings", "companies", "disclosed", "avg_salary_vnd", "median_salary_vnd")
    out = f"{out_dir or new_work_dir(spark, 'dashboard-cube')}/table"
    table.write.mode("overwrite").parquet(out)
    return spark.read.schema(table.schema).parquet(out)


def knowledge_group_report(spark: SparkSession, base_dir: str) -> DataFrame:
    tagged = current(spark, base_dir, tag_subjects=(KNOWLEDGE,))
    return knowledge_groups(tagged, read_table(spark, base_dir, TERM_GROUPS))


def experience_salary_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current postings, disclosed salaries and average VND salary per required experience level,
    in order of the years the level asks for."""
    return R.experience_salary(current(spark, base_dir)).orderBy(F.col("min_years").asc_nulls_last(), "experience")


def education_salary_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current postings, disclosed salaries and average VND salary per minimum education level."""
    return R.education_salary(current(spark, base_dir))


# Reference SQL (DuckDB) of the reports, over the `clean` and `current` CTEs.
def _salary_report_sql(array_col: str, key: str, where: str = "") -> str:
    return with_clean(f"""
SELECT {key}, (avg(min_salary) + avg(max_salary)) / 2 AS avg_salary, count(title) AS number_of_jobs
FROM (SELECT unnest({array_col}) AS {key}, title, min_salary, max_salary FROM clean) {where}
GROUP BY {key}""")


CATEGORY_SALARY_REPORT_SQL = _salary_report_sql("category", "category")
REQUIREMENT_SALARY_REPORT_SQL = _salary_report_sql("requirement", "requirement",
                                                   "WHERE NOT contains(requirement, 'tuổi')")
SKILL_SALARY_REPORT_SQL = _salary_report_sql("skills", "skill")
FRAMEWORK_SALARY_REPORT_SQL = _salary_report_sql("framework", "framework")
LANGUAGE_SALARY_REPORT_SQL = _salary_report_sql("language", "language")
SKILL_DEMAND_REPORT_SQL = with_clean(
    "SELECT skill, count(title) AS number_of_jobs FROM (SELECT unnest(skills) AS skill, title FROM clean) GROUP BY 1")
LOCATION_DEMAND_REPORT_SQL = with_clean(
    "SELECT location, count(title) AS number_of_jobs FROM clean GROUP BY 1")
COMPANY_DEMAND_REPORT_SQL = with_clean(
    "SELECT company_name, count(title) AS number_of_jobs FROM clean GROUP BY 1")
WORK_TYPE_REPORT_SQL = with_clean(
    "SELECT work_type, work_time_type, count(title) AS number_of_jobs FROM clean GROUP BY 1, 2")


def _top_sql(report_sql: str, key: str) -> str:
    return (f"SELECT CAST(row_number() OVER (ORDER BY number_of_jobs DESC, {key} ASC NULLS LAST) AS INTEGER) AS rank, "
            f"{key}, number_of_jobs FROM ({report_sql}) ORDER BY number_of_jobs DESC, {key} ASC NULLS LAST LIMIT 20")


TOP_SKILLS_SQL = _top_sql(SKILL_DEMAND_REPORT_SQL, "skill")
TOP_LOCATIONS_SQL = _top_sql(LOCATION_DEMAND_REPORT_SQL, "location")
TOP_COMPANIES_SQL = _top_sql(COMPANY_DEMAND_REPORT_SQL, "company_name")
SALARY_BAND_DISTRIBUTION_SQL = with_clean("""
SELECT salary_range, CAST(list_position(['<5M', '5M-12M', '12M-20M', '20M-27M', '>27M', 'Unknown'], salary_range) AS INTEGER)
       AS band_order, count(*) AS number_of_jobs FROM clean GROUP BY 1 ORDER BY 2""")
SALARY_BAND_BY_LOCATION_SQL = with_clean(
    "SELECT location, salary_range, count(*) AS number_of_jobs FROM clean GROUP BY 1, 2")
WORK_TYPE_BY_CATEGORY_SQL = with_clean("""
SELECT category, work_type, number_of_jobs,
       CASE WHEN sum(number_of_jobs) OVER (PARTITION BY category) <> 0
            THEN number_of_jobs / sum(number_of_jobs) OVER (PARTITION BY category) END AS share
FROM (SELECT category, work_type, count(title) AS number_of_jobs
      FROM (SELECT unnest(category) AS category, work_type, title FROM clean) GROUP BY 1, 2)""")
CITY_DEMAND_REPORT_SQL = with_clean(f"""
SELECT city, count(*) AS postings, avg(salary_vnd) AS avg_salary_vnd
FROM (SELECT {sql_ustrip("string_split(location, ',')[-1]")} AS city, salary_vnd FROM current) GROUP BY 1""")
DASHBOARD_CUBE_SQL = with_clean(f"""
SELECT concat_ws(',', {', '.join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in CUBE)}) AS grouped_by,
       {', '.join(CUBE)}, count(*) AS postings, count(DISTINCT company_link) AS companies, count(salary_vnd) AS disclosed,
       avg(salary_vnd) AS avg_salary_vnd, median(salary_vnd) AS median_salary_vnd
FROM (SELECT *, {sql_ustrip("string_split(location, ',')[-1]")} AS city FROM current)
GROUP BY CUBE ({', '.join(CUBE)}) HAVING count(*) > 0""")
DISCLOSED_SALARY_SHARE_SQL = with_clean("""
SELECT job_category, count(*) AS postings, count(salary_vnd) AS disclosed, count(salary_vnd) / count(*) AS share
FROM current GROUP BY 1""")
COMPANY_SALARY_REPORT_SQL = with_clean("""
SELECT company_link, count(*) AS postings, count(salary_vnd) AS disclosed, avg(salary_vnd) AS avg_salary_vnd
FROM current GROUP BY 1""")
TITLE_DEMAND_REPORT_SQL = with_clean(f"""
SELECT title_key, count(*) AS postings, avg(salary_vnd) AS avg_salary_vnd
FROM (SELECT regexp_replace({sql_ustrip("lower(nfc_normalize(title))")}, '[\\s\\x{{00A0}}\\x{{2000}}-\\x{{200A}}\\x{{202F}}\\x{{3000}}]+', ' ', 'g')
             AS title_key, salary_vnd FROM current WHERE title IS NOT NULL) GROUP BY 1""")
KNOWLEDGE_GROUP_REPORT_SQL = with_clean(f"""
SELECT g.term_group, count(*) AS postings, avg(salary_vnd) AS avg_salary_vnd
FROM (SELECT DISTINCT posting_id, salary_vnd, g.term_group
      FROM (SELECT posting_id, salary_vnd, unnest({sql_tags('knowledge', 'description')}) AS term FROM current) t
      JOIN term_groups g ON g.term = t.term) g
GROUP BY 1""")
TITLE_SKILL_PROFILE_SQL = with_clean(f"""
, titled AS (SELECT regexp_replace({sql_ustrip("lower(nfc_normalize(title))")}, '[\\s\\x{{00A0}}\\x{{2000}}-\\x{{200A}}\\x{{202F}}\\x{{3000}}]+', ' ', 'g')
               AS title_key, posting_id, skills FROM current WHERE title IS NOT NULL),
asked AS (SELECT DISTINCT title_key, posting_id, unnest(skills) AS skill FROM titled)
SELECT a.title_key, a.skill, a.postings, a.postings / t.n AS share, s.n / (SELECT count(*) FROM titled) AS overall_share,
       (a.postings / t.n) / (s.n / (SELECT count(*) FROM titled)) AS lift
FROM (SELECT title_key, skill, count(*) AS postings FROM asked WHERE skill IS NOT NULL GROUP BY 1, 2) a
JOIN (SELECT title_key, count(*) AS n FROM titled GROUP BY 1) t USING (title_key)
JOIN (SELECT skill, count(*) AS n FROM asked GROUP BY 1) s USING (skill)""")
EXPERIENCE_SALARY_REPORT_SQL = with_clean("""
SELECT requirement AS experience,
       CASE WHEN starts_with(requirement, 'Không') OR starts_with(requirement, 'Dưới') THEN 0
            WHEN regexp_extract(requirement, '(\\d+)', 1) <> '' THEN TRY_CAST(regexp_extract(requirement, '(\\d+)', 1) AS INTEGER)
       END AS min_years,
       count(*) AS postings, count(salary_vnd) AS disclosed, avg(salary_vnd) AS avg_salary_vnd
FROM (SELECT DISTINCT posting_id, salary_vnd, requirement
      FROM (SELECT posting_id, salary_vnd, unnest(requirement) AS requirement FROM current))
WHERE contains(requirement, 'kinh nghiệm') GROUP BY requirement""")
EDUCATION_SALARY_REPORT_SQL = with_clean("""
SELECT requirement AS education, count(*) AS postings, count(salary_vnd) AS disclosed,
       avg(salary_vnd) AS avg_salary_vnd
FROM (SELECT DISTINCT posting_id, salary_vnd, requirement
      FROM (SELECT posting_id, salary_vnd, unnest(requirement) AS requirement FROM current))
WHERE starts_with(requirement, 'Tối thiểu') GROUP BY requirement""")
