from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from jobsight.llm import neighbours


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def test_recall_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "RANGE_ROWS", 200)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 16))
    points = (centres[rng.integers(0, 20, 3000)] + 0.4 * rng.normal(size=(3000, 16))).astype(np.float32)
    found = neighbours.nearest(vectors(spark, [(i, p.tolist()) for i, p in enumerate(points)]), F.col("vec_id") % 20 == 0)
    got = {}
    for row in found.orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append(row)
    wide, shared = points.astype(float), 0
    for query, rows in got.items():
        score = wide @ wide[query]
        score[query] = -np.inf
        shared += len({r.vec_id for r in rows} & set(np.argsort(-score)[:20].tolist()))
        assert [r["rank"] for r in rows] == list(range(1, 21))
        assert np.allclose([r.score for r in rows], score[[r.vec_id for r in rows]], rtol=1e-12)
    assert len(got) == 150 and shared >= 0.9 * 150 * 20


def test_smallest_ids_of_a_frequent_vector(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "RANGE_ROWS", 50)
    rng = np.random.default_rng(3)
    points = rng.normal(size=(3000, 4)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1)[:, None]
    # Long enough to be the nearest of every query on its side.
    frequent = rng.random(3000) < 1 / 3
    points[frequent] = 2 * points[0]
    queries = np.flatnonzero(~frequent & (np.arange(3000) % 20 == 0) & (points @ points[frequent][0] > 1))
    found = neighbours.nearest(vectors(spark, [(i, p.tolist()) for i, p in enumerate(points)]), F.col("vec_id") % 20 == 0)
    got = {int(q): set() for q in queries}
    for row in found.collect():
        if row.query_id in got and frequent[row.vec_id]:
            got[row.query_id].add(row.vec_id)
    smallest = set(np.flatnonzero(frequent)[:20].tolist())
    assert len(got) > 10 and all(ids == smallest for ids in got.values())


def test_ties_and_unusable_vectors(spark):
    nan = float("nan")
    rows = [(i, [1.0, 0.0]) for i in range(40, 0, -1)] + [
        (100, None), (120, []), (140, [0.0, 0.0]), (160, [nan, 1.0]), (180, [None, 1.0]), (None, [1.0, 1.0]), (200, [1.0])]
    found = neighbours.nearest(vectors(spark, rows), F.col("vec_id") % 20 == 0, k=3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in found] == \
        [(20, 1, 1.0), (20, 2, 1.0), (20, 3, 1.0), (40, 1, 1.0), (40, 2, 1.0), (40, 3, 1.0)]


def test_fewer_candidates_and_empty_table(spark):
    few = neighbours.nearest(vectors(spark, [(0, [1.0, 2.0]), (1, [2.0, 1.0])]), F.col("vec_id") == 0)
    assert [tuple(r) for r in few.collect()] == [(0, 1, 1, 4.0)]
    assert neighbours.nearest(vectors(spark, []), F.col("vec_id") == 0).count() == 0
