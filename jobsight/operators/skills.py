"""The skill graph: co-occurrence counts, frequent skill sets, connected clusters and PageRank.

Iterative algorithms run as DataFrame joins and aggregations; their lineage is
cut every few rounds with a reliable checkpoint in the session's checkpoint folder.
"""

from __future__ import annotations

import itertools

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.operators.graph import connected_components
from jobsight.session import checkpointed


def skill_sets(current: DataFrame) -> DataFrame:
    """(posting_id, skills): each posting's distinct exact skill strings, sorted."""
    return current.select("posting_id", F.array_sort(F.array_distinct(
        F.filter(F.coalesce(F.col("skills"), F.array().cast("array<string>")), lambda s: s.isNotNull())))
        .alias("skills"))


def pairs_of(skills: F.Column) -> F.Column:
    """All unordered pairs (a < b) of a sorted, distinct array, as array<struct<skill_a, skill_b>>."""
    def after(x, i):
        rest = F.slice(skills, i + 2, F.greatest(F.size(skills) - i - 1, F.lit(0)))
        return F.transform(rest, lambda y: F.struct(x.alias("skill_a"), y.alias("skill_b")))

    return F.flatten(F.transform(skills, after))


def cooccurrence(sets: DataFrame) -> DataFrame:
    """(skill_a, skill_b, postings) for every pair of skills asked for together.

    Pairs are made inside each posting's own (small) skill set; the count is a
    hash aggregation with map-side combine, which absorbs popular pairs.
    """
    pairs = sets.select(F.explode(pairs_of(F.col("skills"))).alias("p"))
    return pairs.groupBy(F.col("p.skill_a").alias("skill_a"), F.col("p.skill_b").alias("skill_b")) \
        .agg(F.count(F.lit(1)).alias("postings"))


def frequent_sets(sets: DataFrame, min_share: float = 0.01) -> DataFrame:
    """(items, size, support) of every skill set held by at least ceil(min_share * postings) postings.

    Spark ML's parallel FP-growth; its minimum count is ceil(minSupport * rows),
    with postings without skills counted in the rows.
    """
    from pyspark.ml.fpm import FPGrowth

    model = FPGrowth(itemsCol="skills", minSupport=min_share, minConfidence=1.0).fit(sets.select("skills"))
    fis = model.freqItemsets
    return fis.select(F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"),
                      F.col("freq").alias("support"))


# Iterative jobs cut their lineage with a reliable checkpoint this often; in between,
# each round's plan refers to the previous round exactly once, so it grows linearly.
CHECKPOINT_EVERY = 5


def skill_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(vertex, component) with component = the smallest vertex of its connected component."""
    found = connected_components(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    return vertices.join(found, F.col("vertex") == F.col("node"), "left") \
        .select("vertex", F.coalesce("component", "vertex").alias("component"))


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85,
             relative_error: float = 1e-4) -> DataFrame:
    """(vertex, rank) of weighted PageRank on an undirected graph; ranks sum to 1.

    A vertex passes its rank to neighbours in proportion to edge weight;
    vertices without edges spread theirs evenly; teleport is uniform.  Power
    iteration until every rank is within relative_error of the exact one: no rank
    is below (1 - damping) / vertices, and the error is at most the last round's L1
    change times damping / (1 - damping).
    """
    und = edges.select("src", "dst", "weight").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    out_w = und.groupBy("src").agg(F.sum("weight").alias("_out"))
    links = checkpointed(und.join(out_w, "src")
                          .select("src", "dst", (F.col("weight") / F.col("_out")).alias("share")))
    has_out = out_w.select(F.col("src").alias("vertex"), F.lit(True).alias("_has_out"))
    nodes = checkpointed(vertices.select("vertex").join(has_out, "vertex", "left")
                          .select("vertex", F.coalesce("_has_out", F.lit(False)).alias("has_out")))
    n = nodes.count()
    ranks = checkpointed(nodes.select("vertex", "has_out", F.lit(1.0 / n).alias("rank")))
    tol = relative_error * (1.0 - damping) ** 2 / (damping * max(n, 1))
    for round_no in itertools.count():
        dangling = ranks.where(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
        flow = (links.join(ranks.select(F.col("vertex").alias("src"), "rank"), "src")
                .groupBy(F.col("dst").alias("vertex")).agg(F.sum(F.col("rank") * F.col("share")).alias("_in")))
        base = (1.0 - damping) / n + damping * dangling / n
        new = nodes.join(flow, "vertex", "left").select(
            "vertex", "has_out", (F.lit(base) + damping * F.coalesce("_in", F.lit(0.0))).alias("rank"))
        new = checkpointed(new) if round_no % CHECKPOINT_EVERY == CHECKPOINT_EVERY - 1 else \
            new.persist(StorageLevel.MEMORY_AND_DISK)
        delta = new.join(ranks.select("vertex", F.col("rank").alias("_old")), "vertex") \
            .agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0]
        ranks.unpersist()
        ranks = new
        if delta < tol:
            break
    return ranks.select("vertex", "rank")
