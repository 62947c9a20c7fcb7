"""Reading the stored input tables of a crawl data set.

Every table is one Parquet dataset under a base folder.  Readers select only
the columns a job needs, so the scan's ReadSchema stays narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_POSTINGS = "raw_postings"
JOB_PAGES = "job_pages"
LISTING_PAGES = "listing_pages"
LINK_FILES = "link_files"
VOCAB_TERMS = "vocab_terms"
TERM_GROUPS = "term_groups"
CURRENCY_RATES = "currency_rates"
# Tables that grow with the crawl; the others are small parameter tables.
GROWING = {RAW_POSTINGS, JOB_PAGES, LISTING_PAGES, LINK_FILES}

# Stored rows take up to forty times as much memory when a task sorts them, and more where
# they repeat each other and so are stored in a few bytes.
TASK_BYTES = 8 << 20
TASK_ROWS = 100_000


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None,
               dealt: bool = True) -> DataFrame:
    """The stored table; dealt=False leaves its rows where the scan finds them, for jobs that start with a shuffle."""
    path = table_path(base_dir, name)
    df = spark.read.parquet(path)
    if columns:
        df = df.select(*columns)
    return spread(df, stored_bytes(spark, path), stored_rows(spark, path)) if dealt and name in GROWING else df


def stored_bytes(spark: SparkSession, path: str) -> int:
    """The size of a file, or of all files below a folder."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getContentSummary(hadoop_path).getLength()


def stored_rows(spark: SparkSession, path: str) -> int:
    """The number of rows of a Parquet table, which stands in its files' footers."""
    return spark.read.parquet(path).count()


def portions(spark: SparkSession, size: int, rows: int = 0) -> int:
    """Tasks for so many rows stored in size bytes: one for each core at least, and none with much more than TASK_BYTES or TASK_ROWS."""
    return max(spark.sparkContext.defaultParallelism, -(-size // TASK_BYTES), -(-rows // TASK_ROWS))


def table_portions(spark: SparkSession, base_dir: str, name: str) -> int:
    path = table_path(base_dir, name)
    return portions(spark, stored_bytes(spark, path), stored_rows(spark, path))


def spread(df: DataFrame, size: int, rows: int = 0) -> DataFrame:
    """df, so many rows stored in size bytes, dealt over all cores and in portions of at most about TASK_BYTES and TASK_ROWS.

    A file with one row group is read by one task, which would then also parse, tag and clean every row.
    With portions of a fixed size, what a task sorts doesn't grow with the table.
    """
    tasks = portions(df.sparkSession, size, rows)
    return df.repartition(tasks) if df.rdd.getNumPartitions() < tasks else df
