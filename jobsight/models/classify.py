"""Supervised models over postings: salary band from the posting's content, role category from
its text.  Spark ML pipelines (hashed token bags, IDF, multinomial logistic regression),
trained without a fixed fifth of the postings, so the accuracy on those can be reported next
to the share of the most frequent class, the accuracy of always guessing it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, StringIndexer, VarianceThresholdSelector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsight.functions.ids import role_category
from jobsight.functions.salary import BANDS
from jobsight.models.features import posting_tokens

# Fields the models read.  For salary bands, title and requirements (seniority, experience,
# degree) carry the signal; the other fields measurably add noise on a held-out split.
SALARY_FEATURES = ["title", "requirement"]
ROLE_FEATURES = ["title", "description"]


@dataclass
class Fitted:
    """A model and its labels; without a model every prediction is the first label, or NULL."""

    model: PipelineModel | None
    labels: list[str]


def held_out() -> Column:
    """A fifth of all postings by a hash of their id: the same ones on every run."""
    return F.pmod(F.xxhash64("posting_id"), F.lit(5)) == 0


def fit_classifier(labelled: DataFrame, label_col: str, n_features: int = 1 << 16, max_iter: int = 40,
                   reg: float = 0.05) -> Fitted:
    """Fits on the labelled rows (posting_id, tokens, label_col) that aren't held out."""
    counter = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=n_features)
    # Every pass of the fit reads the token counts, so they are what is kept.
    train = counter.transform(labelled.where(~held_out())).select("tf", label_col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Labels are indexed apart from the prediction pipeline, which rows without a label pass through too.
        indexer = StringIndexer(inputCol=label_col, outputCol="label").fit(train)
        labels = list(indexer.labels)
        if len(labels) < 2:
            return Fitted(None, labels)
        fitted = Pipeline(stages=[
            IDF(inputCol="tf", outputCol="idf", minDocFreq=2),
            # A place of the token bag that is the same in all rows gets no weight.  Without these places the
            # gradients that tasks exchange in every iteration are as short as the vocabulary.
            VarianceThresholdSelector(featuresCol="idf", outputCol="features"),
            LogisticRegression(maxIter=max_iter, regParam=reg, elasticNetParam=0.0, family="multinomial"),
        ]).fit(indexer.transform(train))
        return Fitted(PipelineModel([counter, *fitted.stages]), labels)
    finally:
        train.unpersist()


def predict_labels(fitted: Fitted, rows: DataFrame, out_col: str) -> DataFrame:
    """rows (with tokens) plus out_col, the predicted label text."""
    if fitted.model is None:
        return rows.withColumn(out_col, F.lit(fitted.labels[0] if fitted.labels else None).cast("string"))
    scored = fitted.model.transform(rows)
    return scored.withColumn(out_col, F.element_at(F.array(*[F.lit(x) for x in fitted.labels]),
                                                   F.col("prediction").cast("int") + 1))


def salary_band_data(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(labelled, hidden): current postings with a disclosed band, and those with 'Unknown'."""
    rows = current.select("posting_id", "salary_range", posting_tokens(current, SALARY_FEATURES).alias("tokens"))
    return rows.where(F.col("salary_range").isin(*BANDS)), rows.where(F.col("salary_range") == "Unknown")


def role_data(current: DataFrame) -> DataFrame:
    """(posting_id, role, tokens) per current posting; needs their links and descriptions."""
    return current.select("posting_id", role_category(F.col("link")).alias("role"),
                          posting_tokens(current, ROLE_FEATURES).alias("tokens"))


def model_quality(labelled: DataFrame, label_col: str, name: str) -> DataFrame:
    """One row: how many labelled rows are held out, the model's accuracy on them and their most frequent label's share."""
    test = predict_labels(fit_classifier(labelled, label_col), labelled.where(held_out()), "predicted")
    right = test.groupBy(label_col).agg(F.count(F.lit(1)).alias("n"), F.sum((F.col("predicted") == F.col(label_col)).cast("int"))
                                        .alias("hits"))
    return right.agg(F.lit(name).alias("model"), F.coalesce(F.sum("n"), F.lit(0)).alias("holdout_rows"),
                     (F.sum("hits") / F.sum("n")).alias("holdout_accuracy"), (F.max("n") / F.sum("n")).alias("majority_share"))
