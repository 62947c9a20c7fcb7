"""Day-by-day merges of the current-postings table and the versioned history equal one pass."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from jobsight.operators.history import (company_directory, merge_history, read_companies, read_history,
                                         upsert_company_directory, versions)
from jobsight.plans.inputs import clean


def _rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def clean_small(spark, data_root):
    return clean(spark, os.path.join(data_root, "sf0.001")).persist()


def _day_groups(clean_rows, groups: int):
    days = sorted({(r.year, r.month, r.day) for r in clean_rows.select("year", "month", "day").distinct().collect()})
    size = -(-len(days) // groups)
    return [days[i:i + size] for i in range(0, len(days), size)]


def _of_days(clean_rows, days):
    keys = F.struct("year", "month", "day")
    return clean_rows.where(keys.isin(*[F.struct(F.lit(y), F.lit(m), F.lit(d)) for y, m, d in days]))


def test_history_merged_by_date_equals_one_pass(spark, clean_small):
    work = tempfile.mkdtemp(prefix="history-merge-")
    for days in _day_groups(clean_small, 3):
        merge_history(_of_days(clean_small, days), f"{work}/state", f"{work}/history")
    cols = ["posting_id", "version", "title", "min_salary", "max_salary", "currency", "valid_from", "valid_to",
            "is_current"]
    assert _rows(read_history(spark, f"{work}/history"), cols) == _rows(versions(clean_small), cols)


def test_company_directory_upsert_equals_one_pass(spark, clean_small):
    work = tempfile.mkdtemp(prefix="company-merge-")
    groups = _day_groups(clean_small, 3)
    for days in groups + groups[-1:]:
        upsert_company_directory(_of_days(clean_small, days), f"{work}/state", f"{work}/companies")
    cols = ["company_link", "company_name", "company_location", "postings", "first_seen", "last_seen"]
    assert _rows(read_companies(spark, f"{work}/companies"), cols) == _rows(company_directory(clean_small), cols)


def test_merge_jobs_return_what_they_store_and_rerun_unchanged(spark, data_root):
    from jobsight.plans import postings
    base = os.path.join(data_root, "sf0.001")
    for job in (postings.upsert_current_postings, postings.posting_history_scd2, postings.company_directory):
        store = tempfile.mkdtemp(prefix="merge-job-")
        first = job(spark, base, store)
        before = _rows(first, first.columns)
        again = job(spark, base, store)
        assert before and _rows(again, first.columns) == before


def _files(folder):
    return {os.path.join(at, name): os.path.getmtime(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names}
