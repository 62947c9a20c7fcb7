"""Model jobs over current postings: salary bands for undisclosed pay, role categories, role families."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.models import classify as C
from jobsight.models.families import role_families
from jobsight.plans.inputs import current


def predict_salary_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """(posting_id, predicted_range) for every current posting that hides its salary, from a model
    learned on the postings that disclose it (their titles and requirements)."""
    labelled, hidden = C.salary_band_data(current(spark, base_dir))
    fitted = C.fit_classifier(labelled, "salary_range")
    return C.predict_labels(fitted, hidden, "predicted_range").select("posting_id", "predicted_range")


def salary_band_model_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold-out accuracy of the salary-band model next to the share of the most frequent band."""
    labelled, _ = C.salary_band_data(current(spark, base_dir))
    return C.model_quality(labelled, "salary_range", "salary_band")


def _roles(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.role_data(current(spark, base_dir, keep_description=True, keep_link=True))


def category_from_description(spark: SparkSession, base_dir: str) -> DataFrame:
    """(posting_id, role, predicted_role, held_out): the role category predicted from title and description.

    The model learns from the roles in the links of all postings but a fixed fifth, which is marked as held out.
    """
    rows = _roles(spark, base_dir)
    fitted = C.fit_classifier(rows.where(F.col("role").isNotNull()), "role")
    return C.predict_labels(fitted, rows, "predicted_role").select(
        "posting_id", "role", "predicted_role", (C.held_out() & F.col("role").isNotNull()).alias("held_out"))


def category_model_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold-out accuracy of the role model next to the share of the most frequent role."""
    return C.model_quality(_roles(spark, base_dir).where(F.col("role").isNotNull()), "role", "role")


def title_topic_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """(posting_id, family, family_title, title_key): role families found by k-means over the
    current postings' titles and descriptions, each named by its most common title."""
    return role_families(current(spark, base_dir, keep_description=True))
