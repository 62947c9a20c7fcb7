"""How raw records are dealt out: by the size of their table, and by day for rows that are stored by day."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobsight.operators import cleaning
from jobsight.operators.cleaning import DAY_KEY, PARTITION_KEYS, clean_rows, gathered_by_day
from jobsight.plans.inputs import clean, current
from jobsight.sources import tables
from jobsight.sources.tables import read_table


@pytest.mark.parametrize("job", [clean, current])
def test_portions_grow_with_the_table_not_with_the_session(spark, data_root, monkeypatch, job):
    base = os.path.join(data_root, "sf0.001")
    monkeypatch.setattr(tables, "TASK_BYTES", 1 << 10)
    stored = os.path.getsize(f"{base}/raw_postings.parquet")
    assert job(spark, base).rdd.getNumPartitions() == -(-stored // (1 << 10)) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_rows_stored_in_few_bytes_are_dealt_out_by_number(spark, tmp_path):
    rows = spark.sparkContext.defaultParallelism * tables.TASK_ROWS + 1
    spark.range(rows).select(F.lit("the same text").alias("description")).write.parquet(f"{tmp_path}/raw_postings.parquet")
    assert tables.stored_bytes(spark, f"{tmp_path}/raw_postings.parquet") < tables.TASK_BYTES
    assert tables.table_portions(spark, str(tmp_path), "raw_postings") == spark.sparkContext.defaultParallelism + 1


@pytest.mark.parametrize("most", [100_000, 2])
def test_days_lie_together_and_large_ones_in_parts(spark, data_root, monkeypatch, most):
    monkeypatch.setattr(cleaning, "DAY_PART_ROWS", most)
    raw, rates, vocab = (read_table(spark, os.path.join(data_root, "sf0.001"), t)
                         for t in ("raw_postings", "currency_rates", "vocab_terms"))
    places = gathered_by_day(raw, 16).withColumn("task", F.spark_partition_id()) \
        .groupBy(*PARTITION_KEYS, "_part").agg(F.count_distinct("task").alias("n"))
    assert {r.n for r in places.collect()} == {1}
    assert (places.where("_part > 0").count() > 0) == (most == 2)

    def rows(by_day):
        return Counter(map(str, clean_rows(raw, rates, vocab, by_day=by_day).select(*DAY_KEY, "title", "created_time", "framework").collect()))

    assert rows(True) == rows(False) != Counter()


def test_large_days_are_spread_evenly(spark):
    days, portions = 12, 9
    known = {"link": F.format_string("https://jobs.example/qa/%d?x", "id"), "day": (F.col("id") % days).cast("int")}
    rows = spark.range(days * 75_000).select(*[known.get(c, F.lit(None).cast("string")).alias(c) for c in cleaning.RAW_COLUMNS])
    shares = [r["count"] for r in gathered_by_day(rows, portions).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) == days * 75_000
    assert max(shares) < 2 * tables.TASK_ROWS


def test_rows_cleaned_by_day_are_shuffled_once(spark, data_root, capsys):
    raw, rates, vocab = (read_table(spark, os.path.join(data_root, "sf0.001"), t, dealt=False)
                         for t in ("raw_postings", "currency_rates", "vocab_terms"))
    clean_rows(raw, rates, vocab, portions=8, by_day=True).explain()
    # The other shuffle counts the records of each day.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2
