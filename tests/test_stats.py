"""Approximate statistics and graph jobs against exact computations in Python (scale 0.01)."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from jobsight.operators import skills as K
from jobsight.operators import stats as S
from jobsight.plans import postings, skills
from jobsight.plans.inputs import current, raw_postings


@pytest.fixture(scope="module")
def current_rows(spark, sf001):
    return current(spark, sf001).select("posting_id", "job_category", "salary_vnd", "skills").collect()


def test_approx_percentiles_rank_error(spark, sf001, current_rows):
    by_cat = defaultdict(list)
    for r in current_rows:
        if r.salary_vnd is not None:
            by_cat[r.job_category].append(r.salary_vnd)
    got = postings.approx_salary_percentiles(spark, sf001).collect()
    assert {r.job_category for r in got} == set(by_cat)
    for r in got:
        values = sorted(by_cat[r.job_category])
        n = len(values)
        assert r.n == n
        for p, v in zip(S.PERCENTILES, (r.p10, r.p25, r.p50, r.p75, r.p90)):
            target = max(1, math.ceil(p * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (r.job_category, p, v)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_heavy_hitters(spark, sf001):
    raw = raw_postings(spark, sf001).select("skills").collect()
    counts = Counter(s for r in raw for s in (r.skills or []))
    total = sum(counts.values())
    got = {r.skill: r.mentions for r in postings.approx_skill_heavy_hitters(spark, sf001).collect()}
    for skill, c in counts.items():
        if c >= 0.01 * total:
            assert skill in got
        if c < 0.009 * total:
            assert skill not in got
    for skill, est in got.items():
        assert abs(est - counts[skill]) <= 0.001 * total


def test_approx_distinct_companies(spark, sf001):
    raw = raw_postings(spark, sf001).select("job_category", "year", "month", "company_link").collect()
    exact = defaultdict(set)
    rows = Counter()
    for r in raw:
        exact[(r.job_category, r.year, r.month)].add(r.company_link)
        rows[(r.job_category, r.year, r.month)] += 1
    got = postings.approx_distinct_companies(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        key = (r.job_category, r.year, r.month)
        assert abs(r.companies - len(exact[key])) <= 0.05 * len(exact[key])
        assert r.rows == rows[key]


def _skill_sets(rows):
    return [sorted(set(s for s in (r.skills or []) if s is not None)) for r in rows]


def test_components_equal_union_find(spark, sf001, current_rows):
    sets = _skill_sets(current_rows)
    pairs = Counter(p for s in sets for p in combinations(s, 2))
    parent = {v: v for s in sets for v in s}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for (a, b), n in pairs.items():
        if n >= skills.STRONG_PAIR_POSTINGS:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in parent:
        members[find(v)].append(v)
    want = {v: (min(m), len(m)) for m in members.values() for v in m}
    got = {r.skill: (r.component, r.size) for r in skills.skill_graph_components(spark, sf001).collect()}
    assert got == want


def test_pagerank_equals_power_iteration(spark, sf001, current_rows):
    sets = _skill_sets(current_rows)
    pairs = Counter(p for s in sets for p in combinations(s, 2))
    names = sorted({v for s in sets for v in s})
    index = {v: i for i, v in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for (a, b), c in pairs.items():
        w[index[a], index[b]] += c
        w[index[b], index[a]] += c
    out = w.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = np.zeros(n)
        has = out > 0
        flow += (rank[has] / out[has]) @ w[has]
        new = 0.15 / n + 0.85 * (flow + rank[~has].sum() / n)
        if np.abs(new - rank).sum() < 1e-15:
            rank = new
            break
        rank = new
    got = {r.skill: r.rank for r in skills.skill_pagerank(spark, sf001).collect()}
    assert set(got) == set(names)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v, r in got.items():
        assert abs(r - rank[index[v]]) <= 1e-4 * rank[index[v]]


def test_frequent_skill_sets_equal_brute_force(spark, sf001, current_rows):
    sets = [frozenset(s) for s in _skill_sets(current_rows)]
    min_support = math.ceil(0.01 * len(sets))
    want = {}
    level = Counter(frozenset([v]) for s in sets for v in s)
    while level:
        kept = {k: c for k, c in level.items() if c >= min_support}
        want.update(kept)
        items = sorted({v for k in kept for v in k})
        size = len(next(iter(kept))) + 1 if kept else 0
        cands = {frozenset(c) for k in kept for v in items for c in [k | {v}] if len(c) == size}
        level = Counter({c: sum(1 for s in sets if c <= s) for c in cands})
    got = {frozenset(r.items): r.support for r in skills.frequent_skill_sets(spark, sf001).collect()}
    assert got == want
    for r in skills.frequent_skill_sets(spark, sf001).collect():
        assert r.items == sorted(r.items) and r.size == len(r.items)


def test_connected_components_on_made_graph(spark):
    vertices = spark.createDataFrame([(v,) for v in "abcdefg"], "vertex string")
    edges = spark.createDataFrame([("b", "c"), ("c", "d"), ("f", "e"), ("a", "a")], "src string, dst string")
    got = {r.vertex: r.component for r in K.skill_components(vertices, edges).collect()}
    assert got == {"a": "a", "b": "b", "c": "b", "d": "b", "e": "e", "f": "e", "g": "g"}
