"""Skill graph jobs over current postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.operators import skills as K
from jobsight.plans.inputs import current, with_clean
from jobsight.session import checkpointed

# Pairs asked for together by at least this many postings are edges of the cluster graph.
STRONG_PAIR_POSTINGS = 5


def _sets(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.skill_sets(current(spark, base_dir))


def skill_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.cooccurrence(_sets(spark, base_dir))


def frequent_skill_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.frequent_sets(_sets(spark, base_dir))


def _vertices(sets: DataFrame) -> DataFrame:
    return sets.select(F.explode("skills").alias("vertex")).distinct()


def skill_graph_components(spark: SparkSession, base_dir: str) -> DataFrame:
    sets = checkpointed(_sets(spark, base_dir))
    edges = K.cooccurrence(sets).where(F.col("postings") >= STRONG_PAIR_POSTINGS) \
        .select(F.col("skill_a").alias("src"), F.col("skill_b").alias("dst"))
    labels = K.skill_components(_vertices(sets), edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("vertex").alias("skill"), "component", "size")


def skill_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    sets = checkpointed(_sets(spark, base_dir))
    pairs = checkpointed(K.cooccurrence(sets))
    edges = pairs.select(F.col("skill_a").alias("src"), F.col("skill_b").alias("dst"),
                         F.col("postings").cast("double").alias("weight"))
    vertices = _vertices(sets).unionByName(pairs.select(F.col("skill_a").alias("vertex"))).distinct()
    return K.pagerank(vertices, edges).select(F.col("vertex").alias("skill"), "rank")


# Reference SQL (DuckDB) for the pair counts, over the `current` CTE.
SKILL_COOCCURRENCE_SQL = with_clean("""
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS postings
FROM (SELECT DISTINCT posting_id, unnest(skills) AS skill FROM current) a
JOIN (SELECT DISTINCT posting_id, unnest(skills) AS skill FROM current) b
  ON a.posting_id = b.posting_id AND a.skill < b.skill
WHERE a.skill IS NOT NULL AND b.skill IS NOT NULL
GROUP BY 1, 2""")
