"""Readers over folders of files: indented raw-posting JSON, link lists and text files."""

from __future__ import annotations

import json
import os
import tempfile

from jobsight.plans.inputs import clean, current
from jobsight.sources.tables import TASK_BYTES, spread

# A made-up raw posting, stored the way the crawler wrote one file per posting.
POSTING = {
    "link": "https://jobs.example/jobs/x/ab-12?ref=1", "title": "Data Engineer",
    "salary": ["₫ 15-20 Tr/Tháng"], "location": "Quận 1, HCM  ·  Hybrid  ·  Việc làm fulltime",
    "last_updated": "Cập nhật 6 ngày trước", "created_time": "15-03-2026 09:30:05",
    "skills": ["SQL"], "requirement": ["1 - 3 năm kinh nghiệm"], "hirer": "Recruiter 7",
    "company": "Nhà tuyển dụng · Example Co", "company_link": "https://jobs.example/companies/7",
    "company_location": "1 Example Street", "category": ["IT"],
}


def test_portions_of_a_table_keep_their_size_as_it_grows(spark):
    rows = spark.range(100)
    cores = spark.sparkContext.defaultParallelism
    for tasks in (cores, 3 * cores, 30 * cores):
        assert spread(rows.coalesce(1), tasks * TASK_BYTES).rdd.getNumPartitions() == tasks
    assert spread(rows.coalesce(1), 0).rdd.getNumPartitions() == cores


def test_choosing_crawls_takes_one_shuffle(spark, sf001, capsys):
    for rows in (clean(spark, sf001, tags=True), current(spark, sf001, tag_subjects=("framework",))):
        rows.explain()
        assert capsys.readouterr().out.count("Exchange") == 1
