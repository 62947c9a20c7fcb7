"""Reading the corpus tables and keeping intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.session import new_work_dir
from jobsight.sources.tables import table_path


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def staged(df: DataFrame, name: str) -> DataFrame:
    """df written once to the session's shared folder and read back.

    Lost executors then cost a read instead of a recomputation, and Spark knows
    the table's size, so it broadcasts it in a join only when it is small.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/rows"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_limit(share: float) -> int:
    """The 64-bit hash below which that share of all rows lies, however small it is."""
    return round(share * 2 ** 64) - 2 ** 63


def sampled(rows: DataFrame, most: int, count: int, *keys: str) -> DataFrame:
    """About most of count rows, picked by a hash of some columns; all rows where there are no more."""
    if count <= most:
        return rows
    return rows.where(F.xxhash64(*keys) < F.lit(hash_limit(most / count)))
