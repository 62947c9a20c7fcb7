"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of edges (a, b) that links two different nodes.

    component is the smallest node of the connected component.  Alternates two
    steps until nothing changes: every node's larger neighbours are linked to
    its smallest neighbour, then its smaller neighbours are.  Path lengths
    halve each time, so long chains need few rounds.  Minimums come from
    partial aggregation and plain joins, so a hub is never gathered in one
    task.  Edges with a null end are left out.
    """
    checkpoint_root(edges.sparkSession)
    a, b = F.col("a"), F.col("b")
    links = edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct() \
        .checkpoint()
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(a.alias("node"), b.alias("component")).unionByName(
                links.select(b.alias("node"), b.alias("component")).distinct())
        seen = state
        both = links.unionByName(links.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), a).alias("least"))
        larger = both.join(least, "a").where(b > a).select(b.alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where(b != F.col("least")).select(b.alias("a"), F.col("least").alias("b"))
        links = smaller.unionByName(least.withColumnRenamed("least", "b")).distinct().checkpoint()
