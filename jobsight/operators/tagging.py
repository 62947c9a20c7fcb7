"""Tag descriptions with the four vocabularies and label knowledge terms with their group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.functions.tagging import DESIGN_PATTERN, FRAMEWORK, KNOWLEDGE, LANGUAGE
from jobsight.functions.text import ustrip

# Output column of each vocabulary subject.
TAG_COLUMNS = {
    FRAMEWORK: "frameworks",
    LANGUAGE: "languages",
    KNOWLEDGE: "knowledge",
    DESIGN_PATTERN: "design_patterns",
}


def label_knowledge(tagged: DataFrame, term_groups: DataFrame) -> DataFrame:
    """(posting_id, term, term_group) per knowledge tag; a term outside the taxonomy gets NULL."""
    taxonomy = term_groups.select(F.col("term").alias("_term"), "term_group")
    terms = tagged.select("posting_id", F.explode("knowledge").alias("term"), *(
        [c for c in ("salary_vnd",) if c in tagged.columns]))
    return terms.join(taxonomy, terms.term == taxonomy._term, "left").drop("_term")


def knowledge_groups(tagged: DataFrame, term_groups: DataFrame) -> DataFrame:
    """(term_group, postings, avg_salary_vnd): each posting counts once per group."""
    labelled = label_knowledge(tagged, term_groups).where(F.col("term_group").isNotNull())
    once = labelled.dropDuplicates(["posting_id", "term_group"])
    return once.groupBy("term_group").agg(F.count(F.lit(1)).alias("postings"),
                                          F.avg("salary_vnd").alias("avg_salary_vnd"))


def term_hit_counts(tagged: DataFrame, vocab_terms: DataFrame) -> DataFrame:
    """(subject, position, term, postings) for every vocabulary row; 0 when no posting matches."""
    def with_subject(subject: str):
        return lambda t: F.struct(F.lit(subject).alias("subject"), t.alias("term"))

    hits = F.concat(*[F.transform(F.col(col), with_subject(subject)) for subject, col in TAG_COLUMNS.items()])
    counts = (tagged.select(F.explode(hits).alias("h"))
              .groupBy(F.col("h.subject").alias("subject"), F.col("h.term").alias("term"))
              .agg(F.count(F.lit(1)).alias("postings")))
    vocab = (vocab_terms.select("subject", "position", "term").dropDuplicates(["subject", "position"])
             .withColumn("term", ustrip(F.col("term"))))
    joined = vocab.join(counts, ["subject", "term"], "left")
    return joined.select("subject", "position", "term", F.coalesce("postings", F.lit(0)).alias("postings"))
