"""Toxicity by a chain of linear classifiers.

The categories are predicted one after the other.  Each model sees the words of
the document and the probabilities of the categories before it.  For training,
those probabilities come from models that have not seen the document, so a later
model learns how far it can trust an earlier one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.llm.stored import read_corpus, sampled, staged
from jobsight.llm.words import portions, split_words

#: Labelled rows to fit on; of more, about so many are taken by a hash of their id.
MAX_LABELLED = 5_000
FOLDS = 3
#: Words are cut to this length, so that inflected forms share a feature, and hashed to one of BUCKETS.
STEM_CHARS, BUCKETS = 5, 1 << 17
#: Each model uses the features that correlate most with its category.
MODEL_FEATURES, RIDGE = 64, 3.0
CATEGORIES = ("low_quality", "toxic")


class Link(NamedTuple):
    """A model of the chain: weights of a stem's presence and of its share of the words, of earlier chances, a constant."""

    present: np.ndarray
    share: np.ndarray
    earlier: np.ndarray
    constant: float


class Stems(NamedTuple):
    """Per pair of text and stem its row, bucket and count, and each text's number of words."""

    rows: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray
    words: np.ndarray


def stems_of(texts: pa.Array) -> Stems:
    words = split_words(texts)
    unique = pc.utf8_slice_codeunits(pc.utf8_lower(words.vocabulary), 0, STEM_CHARS).to_numpy(zero_copy_only=False)
    bucket = np.fromiter((xxhash.xxh3_64_intdigest(x) % BUCKETS for x in unique), np.int64, len(unique))
    pairs, counts = np.unique(words.rows() * BUCKETS + bucket[words.codes], return_counts=True)
    return Stems(pairs // BUCKETS, pairs % BUCKETS, counts, np.maximum(np.diff(words.bounds), 1))


def _chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _ridge_logistic(inputs: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """Weights of a logistic model with a ridge penalty, the last column's left free, by Newton's method."""
    weights, penalty = np.zeros(inputs.shape[1]), np.full(inputs.shape[1], RIDGE)
    penalty[-1] = 1e-6
    for _ in range(12):
        chance = _chance(inputs @ weights)
        slope = inputs.T @ (chance - hits) + penalty * weights
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + np.diag(penalty)
        step = np.linalg.solve(bend, slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def _fit_link(stems: Stems, earlier: np.ndarray, hits: np.ndarray, among: np.ndarray) -> Link:
    """Fit one category on the rows in among."""
    used = among[stems.rows]
    rows, n = stems.rows[used], among.sum()
    values = np.concatenate([np.ones(used.sum()), stems.counts[used] / stems.words[rows]])
    columns = np.concatenate([stems.buckets[used], stems.buckets[used] + BUCKETS])
    both = np.concatenate([rows, rows])
    total, squares = (np.bincount(columns, v, 2 * BUCKETS) for v in (values, values ** 2))
    spread = np.sqrt(np.maximum(squares / n - (total / n) ** 2, 1e-12))
    pull = np.bincount(columns, values * (hits[both] - hits[among].mean()), 2 * BUCKETS) / spread
    pull[np.bincount(columns, minlength=2 * BUCKETS) < 3] = 0
    chosen = np.argsort(-np.abs(pull), kind="stable")[:MODEL_FEATURES]
    place = np.full(2 * BUCKETS, -1)
    place[chosen] = np.arange(len(chosen))
    kept = place[columns] >= 0
    inputs = np.zeros((len(hits), len(chosen) + earlier.shape[1] + 1))
    inputs[both[kept], place[columns[kept]]] = values[kept] / spread[columns[kept]]
    inputs[:, len(chosen):-1] = earlier
    inputs[:, -1] = 1
    weights = _ridge_logistic(inputs[among], hits[among])
    full = np.zeros(2 * BUCKETS)
    full[chosen] = weights[:len(chosen)] / spread[chosen]
    return Link(full[:BUCKETS], full[BUCKETS:], weights[len(chosen):-1], float(weights[-1]))


def _apply_link(link: Link, stems: Stems, earlier: np.ndarray) -> np.ndarray:
    parts = link.present[stems.buckets] + link.share[stems.buckets] * stems.counts / stems.words[stems.rows]
    return _chance(np.bincount(stems.rows, parts, len(stems.words)) + earlier @ link.earlier + link.constant)


def _best_threshold(chances: np.ndarray, hits: np.ndarray) -> float:
    """The chance from which on the F1 score is best."""
    order = np.argsort(-chances, kind="stable")
    score = 2 * np.cumsum(hits[order]) / (hits.sum() + np.arange(1, len(hits) + 1))
    best = int(np.argmax(score))
    return float(chances[order[best:best + 2]].mean())


class Chain(NamedTuple):
    """One model per category, in order, and the chance from which on the last category holds."""

    links: dict[str, Link]
    threshold: float

    def chances(self, stems: Stems) -> np.ndarray:
        found = np.empty((len(stems.words), 0))
        for link in self.links.values():
            found = np.column_stack([found, _apply_link(link, stems, found)])
        return found


def fit_chain(documents: DataFrame, labels: DataFrame, categories: tuple[str, ...] = CATEGORIES,
              max_labelled: int = MAX_LABELLED) -> Chain | None:
    """Fit on labels (doc_id, one 0/1 column per category); None when a category lacks one of the two values.

    Uses every complete labelled row, or about max_labelled of them by a hash of the id.
    """
    complete = labels.dropna(subset=["doc_id", *categories]).dropDuplicates(["doc_id"])
    picked = sampled(complete, max_labelled, complete.count(), "doc_id")
    chosen = staged(picked.select("doc_id", *categories), "labelled-ids")
    sample = documents.select("doc_id", "text").join(chosen, "doc_id").toArrow().combine_chunks().sort_by("doc_id")
    if sample.num_rows == 0 or any(pc.count_distinct(sample[c]).as_py() < 2 for c in categories):
        return None
    stems = stems_of(sample["text"].combine_chunks())
    fold = sample["doc_id"].to_numpy() * 2654435761 % 1_000_003 % FOLDS
    links, earlier, chance = {}, np.empty((sample.num_rows, 0)), np.empty(0)
    for category in categories:
        hits = sample[category].to_numpy().astype(float)
        links[category] = _fit_link(stems, earlier, hits, np.full(len(hits), True))
        chance = np.zeros(len(hits))
        for k in range(FOLDS):
            unseen = fold == k
            chance[unseen] = _apply_link(_fit_link(stems, earlier, hits, ~unseen), stems, earlier)[unseen]
        earlier = np.column_stack([earlier, chance])
    return Chain(links, _best_threshold(chance, hits))


def with_toxicity(documents: DataFrame, chain: Chain | None, keep: str = "text_key") -> DataFrame:
    """(keep, chances, toxic) per document: a chance for each category of the chain, and the verdict.

    A null or empty text has no words and is judged by the models' constants.
    Without a chain nothing is toxic and chances is null.
    """
    if chain is None:
        return documents.select(keep, F.lit(None).cast("array<double>").alias("chances"), F.lit(False).alias("toxic"))

    def per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text", 8 << 20):
            found = chain.chances(stems_of(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column(keep), pa.array(list(found)), pa.array(found[:, -1] >= chain.threshold)],
                [keep, "chances", "toxic"])

    kind = documents.schema[keep].dataType.simpleString()
    return documents.select(keep, "text").mapInArrow(per_batch, f"{keep} {kind}, chances array<double>, toxic boolean")


def stored_chain(spark: SparkSession, base_dir: str, documents: DataFrame) -> Chain | None:
    """The chain fitted on the stored labels of documents: quality first, then toxicity."""
    labels = read_corpus(spark, base_dir, "labels") \
        .select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return fit_chain(documents, labels)


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """(doc_id, p_low_quality, p_toxic, toxic) for every stored document."""
    documents = read_corpus(spark, base_dir, "documents")
    found = with_toxicity(documents, stored_chain(spark, base_dir, documents), "doc_id")
    return found.select("doc_id", *(F.col("chances")[i].alias(f"p_{c}") for i, c in enumerate(CATEGORIES)), "toxic")


def drop_toxic(documents: DataFrame, chain: Chain | None) -> DataFrame:
    """documents without those that the chain calls toxic."""
    keyed = documents.select(F.struct("*").alias("document"), "text")
    return with_toxicity(keyed, chain, "document").where(~F.col("toxic")).select("document.*")
