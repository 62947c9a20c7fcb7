from __future__ import annotations

from pyspark.sql import functions as F

from jobsight.llm.toxicity import drop_toxic, fit_chain, with_toxicity
from tests.llm.conftest import prose


def sample(spark, first: int, n: int):
    """Every fourth text holds made-up insults, every third is repetitive."""
    rows = []
    for i in range(first, first + n):
        text = prose(i, 60) + (" zugrot" * 2 if i % 4 == 0 else "") + (" junkword" * 5 if i % 3 == 0 else "")
        rows.append((i, text, int(i % 3 == 0), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, low_quality int, toxic int")


def test_unseen_documents_are_judged_right(spark):
    seen, unseen = sample(spark, 0, 400), sample(spark, 1000, 200)
    chain = fit_chain(seen.select("doc_id", "text"), seen.select("doc_id", "low_quality", "toxic"))
    found = with_toxicity(unseen, chain, "doc_id").join(unseen.select("doc_id", F.col("toxic").alias("truth")), "doc_id")
    assert found.where(F.col("toxic") == (F.col("truth") == 1)).count() >= 196
    kept = drop_toxic(unseen, chain)
    assert kept.columns == unseen.columns and 140 <= kept.count() <= 154


def test_odd_rows_and_missing_labels(spark, odd_documents, no_documents):
    seen = sample(spark, 0, 200)
    labels = seen.select("doc_id", "low_quality", "toxic")
    chain = fit_chain(seen.select("doc_id", "text"), labels)
    assert with_toxicity(odd_documents, chain, "doc_id").count() == odd_documents.count()
    assert drop_toxic(no_documents, chain).count() == 0
    assert fit_chain(no_documents, labels) is None
    assert fit_chain(seen, labels.where("toxic = 0")) is None
    assert drop_toxic(odd_documents, None).count() == odd_documents.count()
