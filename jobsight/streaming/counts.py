"""Distinct postings and crawls per job category and crawl hour, kept up to date from a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobsight.functions.ids import posting_id
from jobsight.functions.times import parse_crawl_time
from jobsight.sources.upsert import read_increments, write_increment

KEY = ["job_category", "hour", "posting_id"]


def hourly_category_stream(raw: DataFrame, table_path: str, checkpoint: str, available_now: bool = False,
                           processing_time: str | None = None) -> StreamingQuery:
    """Adds (job_category, hour, posting_id, crawls) of the keys that each micro-batch changed to table_path.

    The running count per key lives in Spark's checkpointed state store; update
    mode hands each micro-batch the new totals of the keys it changed, and the
    largest total of a key is its latest.
    No watermark: a crawl arriving days late still counts.
    """
    t = parse_crawl_time(F.col("created_time"))
    rows = (raw.select("job_category", posting_id(F.col("link")).alias("posting_id"), t.alias("_t"))
            .where(F.col("posting_id").isNotNull() & F.col("_t").isNotNull())
            .withColumn("hour", F.col("_t") - F.make_dt_interval(mins=F.minute("_t"), secs=F.second("_t"))))
    totals = rows.groupBy(*KEY).agg(F.count(F.lit(1)).alias("crawls"))

    writer = totals.writeStream.outputMode("update").foreachBatch(
        lambda batch, number: write_increment(batch, table_path, number)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def read_hourly_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """(job_category, hour, postings, crawls) from the maintained per-posting totals."""
    keyed = read_increments(spark, table_path).groupBy(*KEY).agg(F.max("crawls").alias("crawls"))
    return keyed.groupBy("job_category", "hour").agg(F.count(F.lit(1)).alias("postings"),
                                                      F.sum("crawls").alias("crawls"))
