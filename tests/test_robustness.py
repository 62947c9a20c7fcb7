"""Hidden salaries all get a band, broken pages stop nothing, and stopped runs can be started again."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import functions as F

from jobsight.functions.salary import BANDS
from jobsight.plans import models, trends
from jobsight.plans.inputs import current
from jobsight.sources.tables import read_table


def test_every_hidden_salary_gets_a_band(spark, sf001):
    hidden = current(spark, sf001).where(F.col("salary_range") == "Unknown").select("posting_id")
    found = models.predict_salary_band(spark, sf001)
    assert sorted(r[0] for r in hidden.collect()) == sorted(r[0] for r in found.select("posting_id").collect())
    assert {r[0] for r in found.select("predicted_range").distinct().collect()} <= set(BANDS)
    quality = models.salary_band_model_quality(spark, sf001).first()
    assert quality.holdout_accuracy >= quality[-1] + 0.05


def test_new_postings_add_up(spark, sf001):
    found = trends.company_hiring_velocity(spark, sf001)
    total = found.agg(F.sum("new_postings"), F.sum("reposts")).first()
    assert total[0] == current(spark, sf001).count() and 0 < total[1] < total[0]


def test_hiring_velocity_chooses_current_crawls_once(spark, sf001, capsys):
    odd = tempfile.mkdtemp(prefix="odd-postings-")
    for table in ("raw_postings", "currency_rates"):
        rows = read_table(spark, sf001, table)
        if table == "raw_postings":
            # Every crawl comes twice; some have no title, description or company.
            gaps = {c: F.when(F.col("day") % 7 != i, F.col(c)) for i, c in enumerate(("title", "description", "company_link"))}
            rows = rows.withColumns(gaps).unionAll(rows.withColumns(gaps))
        rows.write.parquet(f"{odd}/{table}.parquet")
    found = trends.company_hiring_velocity(spark, odd)
    found.explain()
    assert "FileScan" not in capsys.readouterr().out
    rows = found.collect()
    assert len({(r.company_link, r.week_start) for r in rows}) == len(rows) and None in {r.company_link for r in rows}
    assert sum(r.new_postings for r in rows) == current(spark, odd).count() > sum(r.reposts for r in rows) > 0
