"""Report tables in the session catalog, one partition per run date.

Snapshots are written to a new folder, and only then does the catalog point their
(year, month, day) partitions at it.  So a job that stops at any point leaves
either the old snapshot or the new one, and other days stay intact; a run date
without rows loses its partition.  Errors propagate and fail the job.  Folders that
no partition points at any more can be removed when no reader uses them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POSTING_TABLE = "postings"
CATEGORY_REPORT = "category_salary_report"
REQUIREMENT_REPORT = "requirement_salary_report"
# What each day adds to both reports; see operators.reports.daily_salary_sums.
SALARY_SUMS = "daily_salary_sums"

DATE = ["year", "month", "day"]

REPORT_TABLE_DDL = {
    POSTING_TABLE: (
        "posting_id STRING, title STRING, last_updated TIMESTAMP_NTZ, created_time TIMESTAMP_NTZ, "
        "skills ARRAY<STRING>, requirement ARRAY<STRING>, hirer STRING, company_link STRING, "
        "company_location STRING, category ARRAY<STRING>, min_salary BIGINT, max_salary BIGINT, "
        "currency STRING, salary_vnd DOUBLE, salary_range STRING, location STRING, work_type STRING, "
        "work_time_type STRING, company_name STRING, framework ARRAY<STRING>, language ARRAY<STRING>, "
        "source STRING, job_category STRING"),
    CATEGORY_REPORT: "category STRING, avg_salary DOUBLE, number_of_jobs BIGINT",
    REQUIREMENT_REPORT: "requirement STRING, avg_salary DOUBLE, number_of_jobs BIGINT",
    SALARY_SUMS: "report STRING, tag STRING, lowest BIGINT, highest BIGINT, listed BIGINT, number_of_jobs BIGINT",
}


def create_report_tables(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Creates the report database and its partitioned Parquet tables if absent."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    for table, columns in REPORT_TABLE_DDL.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{table} ({columns}, year INT, month INT, day INT) "
                  f"USING parquet PARTITIONED BY ({', '.join(DATE)})")


def write_snapshots(df: DataFrame, table: str, run_dates: Iterable[dt.date] = ()) -> list[dt.date]:
    """Replaces the partition of every run date that is given or occurs in df with df's rows of that (year, month, day).

    Returns these run dates, oldest first.
    """
    spark = df.sparkSession
    place = spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Location'").first()["data_type"]
    folder = f"{place}_snapshots/{uuid.uuid4().hex}"
    rows = df.select(*spark.table(table).columns)
    rows.hint("rebalance", *DATE).write.partitionBy(*DATE).parquet(folder)
    filled = {dt.date(*day) for day in spark.read.schema(rows.schema).parquet(folder).select(*DATE).distinct().collect()}
    replaced = sorted(filled.union(run_dates))
    spec = {day: f"PARTITION (year={day.year}, month={day.month}, day={day.day})" for day in replaced}
    new = {day: f"LOCATION '{folder}/year={day.year}/month={day.month}/day={day.day}'" for day in filled}
    held = {dt.date(*(int(part.split("=")[1]) for part in r[0].split("/"))) for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    if filled - held:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS " + " ".join(f"{spec[day]} {new[day]}" for day in filled - held))
    for day in held.intersection(replaced):
        spark.sql(f"ALTER TABLE {table} {spec[day]} SET {new[day]}" if day in filled else f"ALTER TABLE {table} DROP {spec[day]}")
    spark.catalog.refreshTable(table)
    return replaced


def read_snapshot(spark: SparkSession, table: str, run_date: dt.date) -> DataFrame:
    """One run date's rows; the filter on the partition columns prunes the other days."""
    return spark.table(table).where((F.col("year") == run_date.year) & (F.col("month") == run_date.month)
                                    & (F.col("day") == run_date.day))
