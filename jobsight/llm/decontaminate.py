"""Finding benchmark passages in documents by winnowing.

Both sides keep the smallest hash of every run of neighbouring word groups, so
any shared passage of at least ``LEAST_WORDS`` words leaves a common fingerprint.
Fingerprints are joined, and each match is extended word by word to tell a whole
shared passage from a chance meeting.  Benchmark items shorter than that are
looked up as one group of all their words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.llm.stored import read_corpus, staged
from jobsight.llm.words import portions, split_words

LEAST_WORDS = 10
GROUP_WORDS = 5
#: Size of the filter of benchmark fingerprints that every task gets: 2^22 bits are half a megabyte.
FILTER_BITS = 22
FINGERPRINT = "size int, hash long, start int, before array<long>, after array<long>"


def _group_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of size words."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, size, np.uint64)
    for step in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[step:step + n]
    out ^= out >> np.uint64(31)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def _winnow(groups: np.ndarray, rows: np.ndarray, span: int, size: int) -> np.ndarray:
    """Starts of the groups with the smallest hash in some span of words; the last one of equals."""
    n = len(rows) - span + 1
    if n <= 0:
        return np.empty(0, np.int64)
    best, at = groups[:n].copy(), np.arange(n)
    for step in range(1, span - size + 1):
        better = groups[step:step + n] <= best
        best[better] = groups[step:step + n][better]
        at[better] = np.flatnonzero(better) + step
    return np.unique(at[rows[:n] == rows[span - 1:]])


def _neighbours(hashes: np.ndarray, first: np.ndarray, counts: np.ndarray, step: int) -> pa.Array:
    """Lists of counts[i] word hashes from first[i] on, going up or down by step."""
    offsets = np.concatenate([[0], np.cumsum(counts)])
    within = np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)
    values = hashes[np.repeat(first, counts) + step * within]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64)))


def fingerprints(texts: DataFrame, key: str, short_sizes: list[int] | None = None,
                 known: np.ndarray | None = None) -> DataFrame:
    """Rows (key, size, hash, start, before, after): the winnowed word groups of every text.

    before and after hold the hashes of the neighbouring words, nearest first, as
    far as a shared passage may need them.  Without short_sizes, texts are
    benchmark items, and one with under LEAST_WORDS words is a single group; with
    it, groups of those sizes are listed for every position.  known is a filter of
    hashes: groups that it rules out are left out.
    """
    kind = texts.schema[key].dataType.simpleString()

    def per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text"):
            words = split_words(batch.column("text"))
            unique = words.vocabulary.to_numpy(zero_copy_only=False)
            hashes = np.fromiter((xxhash.xxh3_64_intdigest(x) for x in unique), np.uint64, len(unique))[words.codes]
            rows, counts = words.rows(), np.diff(words.bounds)
            groups = _group_hashes(hashes, GROUP_WORDS)
            found = [(GROUP_WORDS, _winnow(groups, rows, LEAST_WORDS, GROUP_WORDS), groups)]
            for size in range(1, LEAST_WORDS) if short_sizes is None else short_sizes:
                starts = words.bounds[:-1][counts == size] if short_sizes is None else \
                    np.flatnonzero(rows[:max(0, len(rows) - size + 1)] == rows[size - 1:])
                found.append((-size, starts, _group_hashes(hashes, size)))
            for size, at, groups in found:
                if known is not None:
                    bit = groups[at] & np.uint64((1 << FILTER_BITS) - 1)
                    at = at[(known[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1]
                row, reach = rows[at], LEAST_WORDS - GROUP_WORDS if size > 0 else 0
                before = np.minimum(at - words.bounds[row], reach)
                after = np.minimum(words.bounds[row + 1] - at - abs(size), reach)
                yield pa.RecordBatch.from_arrays([
                    batch.column(key).take(pa.array(row)), pa.array(np.full(len(at), size, np.int32)),
                    pa.array(groups[at].view(np.int64)), pa.array((at - words.bounds[row]).astype(np.int32)),
                    _neighbours(hashes, at - 1, before, -1), _neighbours(hashes, at + abs(size), after, 1),
                ], [key, "size", "hash", "start", "before", "after"])

    return texts.select(key, "text").mapInArrow(per_batch, f"{key} {kind}, {FINGERPRINT}")


def _filter_of(prints: DataFrame) -> np.ndarray:
    """A bit set of the fingerprints' hashes; its size is fixed, so any number of fingerprints fits."""
    bit = F.col("hash").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    parts = prints.groupBy(F.shiftright(bit, 6).alias("at")) \
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int")))
             .alias("bits")).collect()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for at, value in parts:
        bits[at] = value
    return bits.view(np.uint64)


def _equal_run(ours: str, theirs: str) -> Column:
    """How many leading entries of two lists are equal."""
    same = F.zip_with(ours, theirs, lambda x, y: x.eqNullSafe(y))
    differs = F.array_position(same, False)
    return F.when(differs > 0, differs - 1).otherwise(F.size(same)).cast("int")


def find_passages(texts: DataFrame, benchmark: DataFrame, key: str) -> DataFrame:
    """(key, n_hit, item_ids) for every text that holds a benchmark passage.

    A passage is a run of LEAST_WORDS words of an item, or all words of a shorter
    one.  n_hit counts the text's words inside passages; item_ids are the items
    found, without nulls.  Rows of texts with the same key must have equal text.
    """
    items = staged(fingerprints(benchmark, "item_id"), "benchmark-fingerprints")
    sizes = [-r[0] for r in items.where("size < 0").select("size").distinct().collect()]
    theirs = items.select("item_id", "size", "hash", F.col("before").alias("_before"), F.col("after").alias("_after"))
    ours = fingerprints(texts, key, sizes, _filter_of(items)).dropDuplicates([key, "size", "start"])
    left, right = _equal_run("before", "_before"), _equal_run("after", "_after")
    shared = ours.join(theirs, ["size", "hash"]).select(
        key, "item_id", "size", (F.col("start") - left).alias("first"),
        (F.col("start") + F.abs("size") + right).alias("end"))
    passages = shared.where((F.col("size") < 0) | (F.col("end") - F.col("first") >= LEAST_WORDS))
    words = F.array_distinct(F.flatten(F.collect_set(F.sequence("first", F.col("end") - 1))))
    return passages.groupBy(key).agg(F.size(words).cast("long").alias("n_hit"), F.collect_set("item_id").alias("item_ids"))


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids) per document; a null text has no words and item_ids may be empty."""
    keyed = documents.withColumn("text_key", F.md5("text"))
    found = staged(find_passages(keyed, benchmark, "text_key"), "benchmark-passages")
    words = F.regexp_count("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"))
    return keyed.select("doc_id", "text_key", F.coalesce(words, F.lit(0)).cast("long").alias("n_words")) \
        .join(found, "text_key", "left") \
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every stored document stands in the stored benchmark, with a digest of the items found."""
    found = contamination(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """documents without those that hold a benchmark passage."""
    keyed = documents.select(F.struct("*").alias("document"), "text", F.md5("text").alias("text_key"))
    found = staged(find_passages(keyed, benchmark, "text_key").select("text_key"), "benchmark-passages")
    return keyed.join(found, "text_key", "left_anti").select("document.*")
