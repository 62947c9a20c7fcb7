"""Per-posting tag lists over current postings, the taxonomy labels and term hit counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from jobsight.functions.mentions import pay_mentions
from jobsight.functions.tagging import DESIGN_PATTERN, FRAMEWORK, KNOWLEDGE, LANGUAGE, SUBJECTS
from jobsight.operators import tagging as T
from jobsight.plans.inputs import current, sql_tags, with_clean
from jobsight.sources.tables import TERM_GROUPS, VOCAB_TERMS, read_table


def _tagged(spark: SparkSession, base_dir: str, subjects: tuple[str, ...] = tuple(SUBJECTS)) -> DataFrame:
    """Current postings with the tag lists of the given subjects."""
    return current(spark, base_dir, tag_subjects=subjects)


def tag_frameworks(spark: SparkSession, base_dir: str) -> DataFrame:
    return _tagged(spark, base_dir, (FRAMEWORK,)).select("posting_id", "frameworks")


def tag_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    return _tagged(spark, base_dir, (LANGUAGE,)).select("posting_id", "languages")


def tag_knowledge(spark: SparkSession, base_dir: str) -> DataFrame:
    return _tagged(spark, base_dir, (KNOWLEDGE,)).select("posting_id", "knowledge")


def tag_design_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    return _tagged(spark, base_dir, (DESIGN_PATTERN,)).select("posting_id", "design_patterns")


def label_knowledge(spark: SparkSession, base_dir: str) -> DataFrame:
    tagged = _tagged(spark, base_dir, (KNOWLEDGE,))
    return T.label_knowledge(tagged, read_table(spark, base_dir, TERM_GROUPS)) \
        .select("posting_id", "term", "term_group")


def term_hit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.term_hit_counts(_tagged(spark, base_dir), read_table(spark, base_dir, VOCAB_TERMS))


def salary_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """(posting_id, kind, mention): pay amounts written in current postings' descriptions.

    Every match of every kind is a row, in text order within a kind; a posting
    without mentions gives no row.  Purely per-row work: no shuffle beyond the
    choice of current postings.
    """
    cur = current(spark, base_dir, keep_description=True).select("posting_id", "description")
    found = cur.select("posting_id", F.posexplode(pay_mentions(F.col("description"))).alias("n", "m"))
    return found.select("posting_id", F.col("m.kind").alias("kind"), F.col("m.mention").alias("mention"))


# Reference SQL (DuckDB) of the tag jobs, over the `current` CTE.
def _tag_sql(subject: str, out: str) -> str:
    return with_clean(f"SELECT posting_id, {sql_tags(subject, 'description')} AS {out} FROM current")


TAG_FRAMEWORKS_SQL = _tag_sql(FRAMEWORK, "frameworks")
TAG_LANGUAGES_SQL = _tag_sql(LANGUAGE, "languages")
TAG_KNOWLEDGE_SQL = _tag_sql(KNOWLEDGE, "knowledge")
TAG_DESIGN_PATTERNS_SQL = _tag_sql(DESIGN_PATTERN, "design_patterns")
LABEL_KNOWLEDGE_SQL = with_clean(f"""
SELECT t.posting_id, t.term, g.term_group
FROM (SELECT posting_id, unnest({sql_tags(KNOWLEDGE, 'description')}) AS term FROM current) t
LEFT JOIN term_groups g ON g.term = t.term""")
TERM_HIT_COUNTS_SQL = with_clean(f"""
SELECT v.subject, v.position, trim(v.term) AS term, count(h.posting_id) AS postings
FROM (SELECT DISTINCT subject, position, term FROM vocab_terms) v
LEFT JOIN (SELECT posting_id, '{FRAMEWORK}' AS subject, unnest({sql_tags(FRAMEWORK, 'description')}) AS term FROM current
           UNION ALL SELECT posting_id, '{LANGUAGE}', unnest({sql_tags(LANGUAGE, 'description')}) FROM current
           UNION ALL SELECT posting_id, '{KNOWLEDGE}', unnest({sql_tags(KNOWLEDGE, 'description')}) FROM current
           UNION ALL SELECT posting_id, '{DESIGN_PATTERN}', unnest({sql_tags(DESIGN_PATTERN, 'description')}) FROM current) h
  ON h.subject = v.subject AND h.term = trim(v.term)
GROUP BY 1, 2, 3""")
