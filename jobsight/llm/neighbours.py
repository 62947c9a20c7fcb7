"""Nearest neighbours by inner product along several Hilbert curves.

Vectors are projected to a few dimensions in several ways and sorted along a
Hilbert curve in each.  Near vectors tend to lie near each other on at least one
curve, so a query is compared with the vectors inside a window around its place on
every curve, and the findings are merged and ranked by the exact inner product.
How wide the windows must be depends on the data: it is measured on a sample, so
that the wanted share of true neighbours is found.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsight.llm.hilbert import hilbert_keys
from jobsight.llm.stored import read_corpus, sampled, staged

CURVES, DIMENSIONS, BITS = 4, 4, 15
#: Vectors that curves and windows are fitted on; all vectors are then placed on the curves.
SAMPLE = 8_000
#: Share of the true neighbours that the windows must cover on the sample.
RECALL = 0.96
#: A curve is cut into ranges of about so many vectors.
RANGE_ROWS = 4_096


class Curves:
    """Projections, sampled keys and the window's half width as a share of all vectors."""

    def __init__(self, sample: np.ndarray, longest: float, k: int) -> None:
        rng = np.random.default_rng(11)
        self.longest = longest
        wide = self._lifted(sample)
        axes = min(DIMENSIONS, wide.shape[1])
        self.axes = [np.linalg.qr(rng.normal(size=(wide.shape[1],) * 2))[0][:, :axes] for _ in range(CURVES)]
        flat = [wide @ a for a in self.axes]
        self.low = [f.min(axis=0) for f in flat]
        self.span = [np.maximum(np.ptp(f, axis=0), 1e-12) for f in flat]
        self.shift = rng.random((CURVES, axes)) * 0.2
        self.keys = [np.sort(keys) for keys in self.places(sample)]
        self.half = self._half_width(sample, k)

    def _lifted(self, vectors: np.ndarray) -> np.ndarray:
        """One more coordinate makes all lengths equal, so that the largest inner product is the smallest distance."""
        rest = np.maximum(self.longest ** 2 - (vectors ** 2).sum(axis=1), 0)
        return np.column_stack([vectors, np.sqrt(rest)])

    def places(self, vectors: np.ndarray) -> list[np.ndarray]:
        wide, found = self._lifted(vectors), []
        for axes, low, span, shift in zip(self.axes, self.low, self.span, self.shift, strict=True):
            share = np.clip(((wide @ axes - low) / span + shift) / 1.2, 0, 1)
            found.append(hilbert_keys((share * ((1 << BITS) - 1)).astype(np.uint64), BITS))
        return found

    def _half_width(self, sample: np.ndarray, k: int) -> float:
        asked = sample[:400]
        score = asked @ sample.T
        np.fill_diagonal(score, -np.inf)
        near = np.argsort(-score, axis=1)[:, :min(k, len(sample) - 1)]
        ranks = [np.searchsorted(keys, places) / len(sample)
                 for keys, places in zip(self.keys, self.places(sample), strict=True)]
        away = np.min([np.abs(r[near] - r[:len(asked), None]) for r in ranks], axis=0)
        return float(np.quantile(away, RECALL)) if away.size else 1.0

    def ranges(self, places: np.ndarray, curve: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The first and last of count ranges of the curve that hold each place; a frequent place fills several."""
        keys = self.keys[curve]
        borders = keys[np.arange(1, count) * len(keys) // count]
        return np.searchsorted(borders, places, "left"), np.searchsorted(borders, places, "right")


def _usable(vector: str) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of every score that may be among its row's k largest."""
    if scores.shape[1] <= k:
        return np.nonzero(scores > -np.inf)
    least = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]
    return np.nonzero((scores >= least[:, None] - 1e-9) & (scores > -np.inf))


def _with_held(rows: DataFrame, k: int) -> DataFrame:
    """rows with columns held (the vector can be among a query's k nearest) and copied (it stands in more than k rows).

    Of equal vectors only the k + 1 smallest ids can, as a query may be one of them.  They are found in parts first, so
    that no task gets all copies of a frequent vector.
    """
    digest = {"digest": F.xxhash64("vector"), "other": F.xxhash64(F.lit(1), "vector")}
    nth = lambda *keys: F.row_number().over(Window.partitionBy(*digest, *keys).orderBy("vec_id"))
    limits = rows.withColumns(digest | {"part": F.pmod(F.xxhash64("vec_id"), F.lit(16))}).select("vec_id", "part", *digest) \
        .withColumn("nth", nth("part")).where(F.col("nth") <= k + 1) \
        .withColumn("nth", nth()).where(F.col("nth") == k + 1).select(*digest, F.col("vec_id").alias("last"))
    return rows.withColumns(digest).join(staged(limits, "copied-vectors"), list(digest), "left").withColumns({
        "held": F.col("last").isNull() | (F.col("vec_id") <= F.col("last")),
        "copied": F.col("last").isNotNull()}).drop(*digest, "last")


def nearest(vectors: DataFrame, asked: Column, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors with the largest inner product for each vector asked for.

    Takes (vec_id, embedding).  Rows without an id, and vectors that are null, zero,
    not finite or of another length than most, take no part.  Ids that repeat count
    once, with their smallest vector.  A query isn't its own neighbour.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & _usable("embedding")) \
        .groupBy("vec_id").agg(F.min(F.col("embedding").cast("array<double>")).alias("vector"))
    rows = staged(rows.withColumn("asked", asked), "usable-vectors")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n"), F.max(length).alias("longest")) \
        .orderBy(F.desc("n"), "size").first()
    result = "query_id long, ids array<long>, scores array<double>"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == sizes["size"])
    sample = sampled(rows, SAMPLE, sizes["n"], "vec_id").select("vector").toArrow()
    curves = Curves(np.array(sample["vector"].to_pylist() or [[1.0] * sizes["size"]]), sizes["longest"], k)
    count = max(1, round(sizes["n"] / RANGE_ROWS))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each candidate once per curve in its range, and each query in every range that its window touches.

        Of a vector with many copies few are candidates; they stand in every range that the copies fill.
        """
        for batch in batches:
            ids = batch.column("vec_id")
            asked_for, held, copied = (batch.column(c).to_numpy(zero_copy_only=False).astype(bool)
                                       for c in ("asked", "held", "copied"))
            matrix = batch.column("vector").flatten().to_numpy().reshape(len(ids), -1)
            for curve, places in enumerate(curves.places(matrix)):
                first, last = curves.ranges(places, curve, count)
                own = first + ids.to_numpy() % (last - first + 1)
                reach = int(np.ceil(curves.half * count))
                for rows_in, begin, end, query in (
                        (held, np.where(copied, first, own), np.where(copied, last, own), False),
                        (asked_for, np.maximum(first - reach, 0), np.minimum(last + reach, count - 1), True)):
                    lengths = (end - begin + 1)[rows_in]
                    steps = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                    at, cell = np.repeat(np.flatnonzero(rows_in), lengths), np.repeat(begin[rows_in], lengths) + steps
                    for start in range(0, len(at), 20_000):
                        part = pa.array(at[start:start + 20_000])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(cell[start:start + 20_000] * CURVES + curve), pa.array(np.full(len(part), query)),
                             ids.take(part), batch.column("vector").take(part)], ["cell", "query", "vec_id", "vector"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id")
        asked_for, held = group[group["query"]], group[~group["query"]]
        if asked_for.empty or held.empty:
            return pd.DataFrame({"query_id": [], "ids": [], "scores": []})
        left, right = np.stack(asked_for["vector"].to_list()), np.stack(held["vector"].to_list())
        query_ids, ids, found = asked_for["vec_id"].to_numpy(), held["vec_id"].to_numpy(), []
        for start in range(0, len(left), 512):
            scores = left[start:start + 512] @ right.T
            scores[query_ids[start:start + 512, None] == ids] = -np.inf
            row, column = _best(scores, k)
            exact = (left[start + row] * right[column]).sum(axis=1)
            order = np.lexsort((ids[column], -exact, row))
            row, column, exact = row[order], column[order], exact[order]
            bounds = np.searchsorted(row, np.arange(min(512, len(left) - start) + 1))
            found += [(query_ids[start + i], ids[column[a:min(b, a + k)]], exact[a:min(b, a + k)])
                      for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if b > a]
        return pd.DataFrame(found, columns=["query_id", "ids", "scores"])

    partial = _with_held(rows, k).select("vec_id", "vector", "asked", "held", "copied") \
        .mapInArrow(place, "cell long, query boolean, vec_id long, vector array<double>") \
        .groupBy("cell").applyInPandas(compare, result)
    pairs = F.zip_with("scores", "ids", lambda s, i: F.struct((-s).alias("below"), i.alias("vec_id")))
    merged = partial.groupBy("query_id").agg(F.flatten(F.collect_list(pairs)).alias("pairs")) \
        .select("query_id", F.slice(F.array_sort(F.array_distinct("pairs")), 1, k).alias("pairs"))
    return merged.select("query_id", F.posexplode("pairs").alias("place", "pair")).select(
        "query_id", (F.col("place") + 1).cast("int").alias("rank"), "pair.vec_id", (-F.col("pair.below")).alias("score"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest stored vectors of every stored vector whose id is divisible by 20."""
    return nearest(read_corpus(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)
