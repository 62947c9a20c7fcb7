"""Turns the stored documents into packed training sequences, one stage after the other.

Every stage gets the Parquet table that the one before it wrote and returns the
documents that it keeps; the last one returns the pieces of the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsight.llm.decontaminate import drop_contaminated
from jobsight.llm.packing import packed, tokenizer_path
from jobsight.llm.personal_data import fit_phone_trees, mask_personal_data
from jobsight.llm.simhash import drop_near_duplicates
from jobsight.llm.stored import read_corpus, staged
from jobsight.llm.toxicity import drop_toxic, stored_chain


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier chain doesn't call toxic."""
    return drop_toxic(docs, stored_chain(spark, sf_dir, docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data masked."""
    return mask_personal_data(docs, fit_phone_trees(docs))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences, with their token ids."""
    return packed(docs, tokenizer_path())


STAGES = [
    ("toxicity", without_toxic),
    ("near-duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("personal data", without_personal_data),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the stored documents."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
