"""Language identification for texts that may mix languages.

Every word gets a likelihood in each language from its character trigrams.
Expectation-maximisation then estimates which share of a document's words each
language explains, and languages whose removal costs less likelihood than a
penalty are taken out.  The language with the largest share is the prediction.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.llm.stored import read_corpus
from jobsight.llm.words import Words, portions, split_words

BUCKETS = 1 << 15
ROUNDS = 8
UNKNOWN = "und"


def _trigrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams of the vocabulary, each word between spaces, and where each word's begin."""
    padded = pc.binary_join_element_wise(" ", words.vocabulary, " ", "")
    _, offsets, data = padded.buffers()
    raw = np.frombuffer(data, np.uint8).astype(np.uint32)
    ends = np.frombuffer(offsets, np.int32)[:len(padded) + 1]
    at = raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]
    hashed = (at * np.uint32(2654435761)) >> np.uint32(17)
    inside = np.ones(len(hashed), bool)
    inside[ends[1:-1] - 1] = inside[ends[1:-1] - 2] = False
    sizes = np.diff(ends) - 2
    return hashed[inside].astype(np.int64), np.concatenate([[0], np.cumsum(sizes)])


def trigram_counts(documents: DataFrame) -> DataFrame:
    """(lang, bucket, n): how often each hashed trigram occurs in all documents (lang, text) of a language."""
    def per_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in portions([batch], "text"):
                words = split_words(part.column("text"))
                if not len(words.codes):
                    continue
                grams, bounds = _trigrams(words)
                langs = part.column("lang").dictionary_encode()
                of_word = langs.indices.to_numpy()[words.rows()]
                for number, lang in enumerate(langs.dictionary.to_pylist()):
                    seen = np.bincount(words.codes[of_word == number], minlength=len(words.vocabulary))
                    counted = np.bincount(grams, np.repeat(seen, np.diff(bounds)), BUCKETS)
                    totals[lang] = totals.get(lang, 0) + counted
        for lang, counted in totals.items():
            bucket = np.flatnonzero(counted)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(bucket), pa.string()), pa.array(bucket),
                                              pa.array(counted[bucket].astype(np.int64))], ["lang", "bucket", "n"])

    return documents.select("lang", "text").mapInArrow(per_task, "lang string, bucket long, n long") \
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def log_chances(counts: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages in order and the log probability of every bucket in each; one small row per language and bucket."""
    table = counts.toArrow()
    langs = sorted(set(table["lang"].to_pylist()))
    grid = np.full((BUCKETS, max(1, len(langs))), 0.5)
    column = np.searchsorted(np.array(langs), table["lang"].to_numpy()) if langs else np.empty(0, int)
    grid[table["bucket"].to_numpy(), column] += table["n"].to_numpy()
    return langs, np.log(grid / grid.sum(axis=0)).astype(np.float32)


def mixture(likelihood: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each document's share of words per language; likelihood has a row per word, every document at least one.

    A language is removed when the log-likelihood falls by less than half the
    logarithm of the number of words, the cost of its share as a parameter.
    """
    sizes, starts = np.diff(bounds), bounds[:-1]
    rows = np.repeat(np.arange(len(sizes)), sizes)

    def step(shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        joint = likelihood * shares[rows]
        total = np.maximum(joint.sum(axis=1), 1e-30)
        fit = np.add.reduceat(np.log(total), starts)
        return np.add.reduceat(joint / total[:, None], starts, axis=0) / sizes[:, None], fit

    shares = np.full((len(sizes), likelihood.shape[1]), 1 / likelihood.shape[1], np.float32)
    for _ in range(ROUNDS):
        shares, fit = step(shares)
    for _ in range(likelihood.shape[1] - 1):
        held = np.where(shares > 0, shares, np.inf)
        weakest = held.argmin(axis=1)
        several = (shares > 0).sum(axis=1) > 1
        fewer = shares.copy()
        fewer[several, weakest[several]] = 0
        fewer /= np.maximum(fewer.sum(axis=1, keepdims=True), 1e-30)
        refit, _ = step(fewer)
        refit, without = step(refit)
        _, fit = step(shares)
        better = several & (fit - without < 0.5 * np.log(sizes + 1))
        if not better.any():
            break
        shares = np.where(better[:, None], refit, shares)
    return shares


def with_language(documents: DataFrame, key: str, langs: list[str], table: np.ndarray) -> DataFrame:
    """(key, lang_pred, score) per document: the language of most words and its share of them.

    A text that is null or has no letters, or no languages to choose from, gives
    "und" with score 0.
    """
    def per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*langs, UNKNOWN], dtype=object)
        for batch in portions(batches, "text", 8 << 20):
            best, score = np.full(batch.num_rows, len(langs)), np.zeros(batch.num_rows)
            words = split_words(batch.column("text"))
            known = batch.column("lettered").to_numpy(zero_copy_only=False).astype(bool) & (np.diff(words.bounds) > 0)
            if langs and known.any():
                grams, bounds = _trigrams(words)
                fit = np.add.reduceat(table[grams], bounds[:-1], axis=0)
                chances = np.exp(fit - fit.max(axis=1, keepdims=True))
                used = known[words.rows()]
                shares = mixture(chances[words.codes[used]], np.concatenate([[0], np.cumsum(np.diff(words.bounds)[known])]))
                best[known], score[known] = shares.argmax(axis=1), np.minimum(shares.max(axis=1), 1)
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(names[best], pa.string()), pa.array(score)],
                                             [key, "lang_pred", "score"])

    kind = documents.schema[key].dataType.simpleString()
    lettered = F.coalesce(F.rlike("text", F.lit(r"\p{L}")), F.lit(False))
    return documents.select(key, "text", lettered.alias("lettered")) \
        .mapInArrow(per_batch, f"{key} {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for every stored document; a quarter of them is held out from learning."""
    documents = read_corpus(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    learned = trigram_counts(documents.where(~held_out & F.col("lang").isNotNull() & F.col("text").isNotNull()))
    found = with_language(documents, "doc_id", *log_chances(learned))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
