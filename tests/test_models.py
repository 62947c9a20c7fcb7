"""Models over postings, held against postings they haven't seen."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from jobsight.functions.ids import role_category
from jobsight.models.classify import fit_classifier, predict_labels
from jobsight.plans import models


def test_role_is_the_segment_before_the_id(spark):
    links = {"https://jobs.example/vn/jobs/qa-engineer/ab-12?ref=x/y/z": "qa-engineer", "https://jobs.example/ab-12?x": None,
             "https://jobs.example/jobs//ab-12?x": None, "https://jobs.example/jobs/qa/ab-12": None, "/qa/ab?": "qa"}
    df = spark.createDataFrame([(link,) for link in links], "link string")
    assert [r.role for r in df.select(role_category(F.col("link")).alias("role")).collect()] == list(links.values())


def test_roles_of_unseen_postings_are_predicted(spark, data_root):
    rows = models.category_from_description(spark, os.path.join(data_root, "sf0.1")).toPandas()
    unseen = rows[rows.held_out]
    assert len(unseen) >= 400 and unseen.role.notna().all()
    assert rows.predicted_role.isin(set(rows[~rows.held_out].role.dropna())).all()
    right = (unseen.predicted_role == unseen.role).mean()
    assert right >= unseen.role.value_counts(normalize=True).max() + 0.5
    assert 0.15 < len(unseen) / rows.role.notna().sum() < 0.25


@pytest.mark.parametrize("labels", [[], ["only"]])
def test_too_few_labels(spark, labels):
    rows = spark.createDataFrame([(str(i), ["a"], label) for i in range(20) for label in labels],
                                 "posting_id string, tokens array<string>, kind string")
    more = spark.createDataFrame([("x", ["b"])], "posting_id string, tokens array<string>")
    assert predict_labels(fit_classifier(rows, "kind"), more, "guess").first().guess == (labels or [None])[0]


def test_a_model_is_as_wide_as_its_vocabulary(spark):
    rows = spark.createDataFrame([(str(i), ["all", f"w{i % 3}"], f"k{i % 3}") for i in range(60)],
                                 "posting_id string, tokens array<string>, kind string")
    fitted = fit_classifier(rows, "kind")
    assert fitted.model.stages[-1].numFeatures == 3
    found = predict_labels(fitted, rows, "guess")
    assert found.where("guess = kind").count() == 60
