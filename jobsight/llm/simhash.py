"""Near-duplicate documents by SimHash, matched with vantage-point trees.

A fingerprint has 64 bits; two documents are linked when their fingerprints
differ in few bits.  Fingerprints that are equal are handled once.  For
``max_bits`` = 3 at least one half of two linked fingerprints differs in at
most one bit, so each half gets a vantage-point tree with a search radius of 1:

* a tree node splits fingerprints by their distance to a vantage point;
* by the triangle inequality a fingerprint can only have neighbours on the other
  side when it lies within the search radius of the border, so just those
  fingerprints are sent to both branches;
* every leaf is one Spark group, split further by the same rule inside the task,
  and its pairs are compared exactly on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.llm.stored import read_corpus, sampled, staged
from jobsight.llm.words import LOWER, Words, portions, split_words
from jobsight.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Fingerprints that the trees' upper levels are fitted on; all fingerprints are then placed in them.
TREE_SAMPLE = 20_000
#: Leaves of a tree hold at least so many sampled and about so many actual fingerprints.  A task splits its leaf
#: further, so large leaves cost no more comparisons, and fewer fingerprints are sent to several leaves.
LEAST_SAMPLED, LEAF_ROWS = 16, 100_000
#: Below so many fingerprints all pairs are compared.
ALL_PAIRS = 768


def _shingles(words: Words, size: int) -> tuple[pa.Array, np.ndarray]:
    """Space-joined runs of size words, and where each row's runs begin; a shorter row is one run."""
    text = words.vocabulary.take(pa.array(words.codes))
    counts, starts = np.diff(words.bounds), words.bounds[:-1]
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(starts - bounds[:-1], runs) + np.arange(bounds[-1])
    last = np.repeat(words.bounds[1:], runs)
    joined = text.take(pa.array(first))
    for step in range(1, size):
        at = first + step
        inside = at < last
        more = pc.if_else(pa.array(inside), text.take(pa.array(np.where(inside, at, 0))), None)
        joined = pc.binary_join_element_wise(joined, more, " ", null_handling="skip")
    return joined, bounds


def simhashes(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """One 64-bit fingerprint per text: a bit is 1 when over half of the shingles' XXH64 values have it set."""
    joined, bounds = _shingles(split_words(texts, LOWER), shingle_words)
    raw = joined.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter((xxhash.xxh64_intdigest(x, HASH_SEED) for x in raw), np.uint64, len(raw))
    counts, filled = np.diff(bounds), np.diff(bounds) > 0
    prints = np.zeros(len(counts), np.uint64)
    if filled.any():
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, bounds[:-1][filled], axis=0, dtype=np.int32)
        packed = np.packbits(2 * ones > counts[filled][:, None], axis=1, bitorder="little")
        prints[filled] = packed.view(np.uint64).ravel()
    return prints


def row_key() -> F.Column:
    """Tells documents apart by id and text, both of which may be null; fully repeated rows share a key."""
    return F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"),
                    F.coalesce(F.md5("text"), F.lit("")))


def with_fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, row_key, fingerprint) per document."""
    def per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text", 4 << 20):
            prints = simhashes(batch.column("text"), shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_key"), pa.array(prints)],
                                             ["doc_id", "row_key", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), row_key().alias("row_key"), "text") \
        .mapInArrow(per_batch, "doc_id long, row_key string, fingerprint long")


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def _vantage(values: np.ndarray, reach: int, rng: np.random.Generator) -> tuple[np.uint64, int] | None:
    """The vantage point and radius that leave the larger branch smallest, or None when no branch shrinks by a tenth."""
    best, found = 0.9 * len(values), None
    for point in rng.choice(values, 8):
        away = np.bincount(_distance(values, point), minlength=65).cumsum()
        for radius in np.searchsorted(away, len(values) / 2) + np.array([-1, 0]):
            if radius >= 0:
                most = max(away[min(radius + reach, 64)], len(values) - away[radius - reach] if radius >= reach
                           else len(values))
                if most < best:
                    best, found = most, (point, int(radius))
    return found


def _branches(values: np.ndarray, point: np.uint64, radius: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Which values may have neighbours within reach inside the radius, and which outside it."""
    away = _distance(values, point).astype(np.int16)
    return away - reach <= radius, away + reach > radius


def fit_tree(sample: np.ndarray, reach: int, least: int) -> list:
    """Nested [point, radius, inner, outer] with [] for leaves, split while a branch has over least values."""
    rng, root = np.random.default_rng(0), []
    open_nodes = [(root, sample)]
    while open_nodes:
        node, values = open_nodes.pop()
        if len(values) > least and (split := _vantage(values, reach, rng)):
            inner, outer = _branches(values, *split, reach)
            node += [*split, [], []]
            open_nodes += [(node[2], values[inner]), (node[3], values[outer])]
    return root


def leaves_of(tree: list, values: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
    """(leaf, positions of the values that belong or reach into it), for every leaf that has any."""
    open_nodes, leaf = [(tree, np.arange(len(values)))], 0
    while open_nodes:
        node, at = open_nodes.pop()
        if not node:
            if len(at):
                yield leaf, at
            leaf += 1
            continue
        inner, outer = _branches(values[at], node[0], node[1], reach)
        open_nodes += [(node[2], at[inner]), (node[3], at[outer])]


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 the smallest node that links a-b connect each to."""
    root = np.arange(n)
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root != root[root]).any():
            root = root[root]
        if (before == root).all():
            return root


def local_links(prints: np.ndarray, half: np.ndarray, reach: int, max_bits: int) -> np.ndarray:
    """For each fingerprint the position of its group's first member, groups being linked within max_bits."""
    a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    rng, held = np.random.default_rng(0), 0
    open_sets = [np.arange(len(prints))]
    while open_sets:
        at = open_sets.pop()
        if len(at) > ALL_PAIRS and (split := _vantage(half[at], reach, rng)):
            open_sets += [at[side] for side in _branches(half[at], *split, reach)]
            continue
        height = max(1, ALL_PAIRS ** 2 // len(at))  # bounds the block of distances, however large the set is
        for start in range(0, len(at), height):
            rows, others = np.nonzero(_distance(prints[at[start:start + height], None], prints[at[start:]]) <= max_bits)
            linked = others > rows
            a.append(at[start + rows[linked]])
            b.append(at[start + others[linked]])
            held += linked.sum()
            if held > 4_000_000:  # a dense group: keep one link per member instead of all pairs
                root = _roots(len(prints), np.concatenate(a), np.concatenate(b))
                a, b, held = [np.arange(len(prints))], [root], 0
    return _roots(len(prints), np.concatenate(a), np.concatenate(b))


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect exactly the fingerprints joined by steps of at most max_bits differing bits.

    prints holds distinct fingerprints.  Groups are linked through one member
    per leaf instead of by all pairs.
    """
    reach = max_bits // 2
    count = prints.count()
    sample = np.array([r[0] for r in sampled(prints, TREE_SAMPLE, count, "fingerprint").collect()], np.int64).view(np.uint64)
    low = np.uint64(0xFFFFFFFF)
    halves = [lambda v: v & low, lambda v: v >> np.uint64(32)]
    least = max(LEAST_SAMPLED, int(LEAF_ROWS * min(1.0, TREE_SAMPLE / max(1, count))))
    trees = [fit_tree(side(sample), reach, least) for side in halves]

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for number, (tree, side) in enumerate(zip(trees, halves, strict=True)):
                for leaf, at in leaves_of(tree, side(values), reach):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), 2 * leaf + number)), pa.array(values[at].view(np.int64))],
                        ["leaf", "fingerprint"])

    def link(group: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(group["fingerprint"].to_numpy().view(np.uint64))
        root = local_links(values, halves[group["leaf"].iloc[0] % 2](values), reach, max_bits)
        linked = root != np.arange(len(values))
        return pd.DataFrame({"a": values[linked].view(np.int64), "b": values[root[linked]].view(np.int64)})

    return prints.select("fingerprint").mapInArrow(place, "leaf long, fingerprint long") \
        .groupBy("leaf").applyInPandas(link, "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, row_key, fingerprint, root, component_id) for every document.

    root names the group by one of its fingerprints; component_id is the group's
    smallest doc_id (null when no member has one).  Null and empty texts have
    fingerprint zero and are linked like any other.  Repeated rows stay rows.
    """
    prints = staged(with_fingerprints(documents, shingle_words), "fingerprints")
    first = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(first, max_bits))
    rooted = first.join(groups, F.col("fingerprint") == F.col("node"), "left") \
        .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("root"))
    ids = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = staged(rooted.join(ids, "root").select("fingerprint", "root", "component_id"), "fingerprint-groups")
    return prints.join(labels, "fingerprint").select("doc_id", "row_key", "fingerprint", "root", "component_id")


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every stored document."""
    found = near_duplicates(read_corpus(spark, base_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """documents with one row left of each group: the smallest doc_id, then the smallest text digest.

    Rows without an id are kept only when their whole group has none.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    kept = near_duplicates(documents).groupBy("root").agg(F.min(order).alias("keep")).select("keep.row_key")
    rows = documents.select(F.struct("*").alias("document"), row_key().alias("row_key"))
    return rows.join(staged(kept, "kept-rows"), "row_key", "left_semi").dropDuplicates(["row_key"]).select("document.*")
