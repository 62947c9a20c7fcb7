"""Extraction of stored detail pages as they arrive: raw records appended, failures quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from jobsight.functions.page_fields import DetailLayout
from jobsight.plans.layers import ingest
from jobsight.sources.upsert import path_exists, touch


def ingest_stream(pages: DataFrame, root: str, checkpoint: str, layout: DetailLayout = DetailLayout(),
                  available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Runs the batch ingest on every micro-batch of newly arrived pages, into the store at root.

    Each micro-batch leaves a started and a done marker under root/_batches.  A
    batch replayed after it finished is skipped; one replayed after a failure
    part way first drops the pages that already reached the store, so every page
    is stored exactly once.  Batches seen for the first time skip that check.
    """
    marks = f"{root.rstrip('/')}/_batches"

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done, started = f"{marks}/{batch_id}.done", f"{marks}/{batch_id}.started"
        if path_exists(spark, done):
            return
        retry = path_exists(spark, started)
        touch(spark, started)
        ingest(spark, batch, root, layout, skip_stored=retry)
        touch(spark, done)

    writer = pages.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()
