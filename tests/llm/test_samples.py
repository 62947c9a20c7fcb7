from __future__ import annotations

from pyspark.sql import functions as F

from jobsight.llm.stored import hash_limit, sampled


def test_samples_of_any_table_size(spark):
    # 5,000 of 10^12 rows leave room for about 9 * 10^10 of all 2^64 hashes.
    assert hash_limit(5_000 / 10 ** 12) + 2 ** 63 == round(2 ** 64 * 5e-9)
    rows = spark.range(100_000)
    assert 900 < sampled(rows, 1_000, 100_000, "id").count() < 1_100
    assert sampled(rows, 100_000, 100_000, "id").count() == 100_000
    few = rows.where(F.xxhash64("id") < hash_limit(1e-3)).count()
    assert 50 < few < 150
