"""Salary distributions per job category: exact and approximate quantiles, outliers,
approximate distinct counts and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def exact_quartiles(current: DataFrame) -> DataFrame:
    """n, p25, p50, p75 (linear interpolation at (n-1)p), min and max of salary_vnd per job category.

    `percentile` keeps a value -> count map per group and merges partial maps,
    so a hot category costs memory per distinct salary, not per row.
    """
    paid = current.where(F.col("salary_vnd").isNotNull())
    q = F.percentile("salary_vnd", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    out = paid.groupBy("job_category").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"),
        F.min("salary_vnd").alias("min_vnd"), F.max("salary_vnd").alias("max_vnd"))
    return out.select("job_category", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p75"), "min_vnd", "max_vnd")


def outliers(current: DataFrame) -> DataFrame:
    """Postings whose salary_vnd lies beyond 1.5 interquartile ranges of their category's quartiles."""
    paid = current.where(F.col("salary_vnd").isNotNull()).select("posting_id", "job_category", "salary_vnd")
    q = F.percentile("salary_vnd", F.array(F.lit(0.25), F.lit(0.75)))
    fences = paid.groupBy("job_category").agg(q.alias("_q")) \
        .select("job_category", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
    joined = paid.join(fences, "job_category")
    iqr = F.col("q3") - F.col("q1")
    out = joined.where((F.col("salary_vnd") < F.col("q1") - 1.5 * iqr) | (F.col("salary_vnd") > F.col("q3") + 1.5 * iqr))
    return out.select("posting_id", "job_category", "salary_vnd", "q1", "q3")


PERCENTILES = [0.10, 0.25, 0.50, 0.75, 0.90]


def approx_percentiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna sketches per category: rank error about n / accuracy."""
    paid = current.where(F.col("salary_vnd").isNotNull())
    q = F.percentile_approx("salary_vnd", F.array(*[F.lit(p) for p in PERCENTILES]), accuracy)
    out = paid.groupBy("job_category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    names = ["p10", "p25", "p50", "p75", "p90"]
    return out.select("job_category", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct_companies(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct company links per category and month, with the exact row count."""
    return raw.groupBy("job_category", "year", "month").agg(
        F.approx_count_distinct("company_link", rsd).alias("companies"),
        F.count(F.lit(1)).alias("rows"))


def heavy_hitters(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Skills with at least `share` of all skill mentions.

    One scan: mentions are counted with map-side partial aggregation (bounded by
    the number of distinct skills per task), and the total is the sum of those
    counts, so the scalar subquery reuses the same aggregation instead of
    reading the postings again.
    """
    mentions = raw.select(F.explode("skills").alias("skill"))
    counts = mentions.groupBy("skill").agg(F.count(F.lit(1)).alias("mentions"))
    total = counts.agg(F.sum("mentions").alias("n"))
    return counts.where(F.col("mentions") >= F.lit(share) * total.scalar())
