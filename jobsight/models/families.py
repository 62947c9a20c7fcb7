"""Role families: unsupervised clusters of postings by title and description (Spark ML k-means)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsight.functions.text import text_key
from jobsight.models.features import posting_tokens


def role_families(current: DataFrame, k: int = 12, seed: int = 42, n_features: int = 1 << 16) -> DataFrame:
    """(posting_id, family, family_title, title_key): k-means over L2-normalised TF-IDF vectors of
    the title (weighted by its own prefix) and description, so the Euclidean distance follows the
    cosine.  family_title names the family by its most common normalised title."""
    rows = current.select("posting_id", text_key(F.col("title")).alias("title_key"),
                          posting_tokens(current, ["title", "description"]).alias("tokens"))
    pipe = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=n_features),
        IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2),
        Normalizer(inputCol="tfidf", outputCol="features", p=2.0),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="family", maxIter=30),
    ])
    # k-means passes over the data once per round: keep the token bags while it fits.
    cached = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = pipe.fit(cached)
    finally:
        cached.unpersist()
    assigned = model.transform(rows).select("posting_id", "title_key", F.col("family").cast("int"))
    # Families are few (k), so naming them is a small aggregation.
    names = (assigned.where(F.col("title_key").isNotNull())
             .groupBy("family", "title_key").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("family").orderBy(F.desc("n"), F.asc("title_key"))
    names = names.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1) \
        .select("family", F.col("title_key").alias("family_title"))
    return assigned.join(names, "family", "left").select("posting_id", "family", "family_title", "title_key")
