from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash

from jobsight.llm import simhash
from tests.llm.conftest import lowered, prose


def fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: list[int]) -> list[int]:
    """For each fingerprint the first position reachable in steps of at most three bits."""
    found = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3:
                    found[i] = found[j] = min(found[i], found[j])
    return found


def test_groups_equal_brute_force(odd_documents):
    rows = odd_documents.select("doc_id", "text").collect()
    prints = [fingerprint(r.text) for r in rows]
    groups = components(prints)
    ids = {g: min((r.doc_id for r, h in zip(rows, groups, strict=True) if h == g and r.doc_id is not None), default=None)
           for g in groups}
    want = Counter((r.doc_id, p, ids[g]) for r, p, g in zip(rows, prints, groups, strict=True))
    got = simhash.near_duplicates(odd_documents).collect()
    assert Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got) == want


def test_one_document_of_each_group_stays(odd_documents):
    kept = simhash.drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    prints = [fingerprint(r.text) for r in odd_documents.collect()]
    assert kept.count() == len(set(components(prints)))
    assert {r.doc_id for r in kept.collect()} >= {0, 3, 5}
    assert set(kept.collect()) <= set(odd_documents.collect())


def test_empty_table(no_documents):
    assert simhash.near_duplicates(no_documents).count() == 0
    assert simhash.drop_near_duplicates(no_documents).count() == 0


def test_tree_finds_every_close_pair(monkeypatch):
    monkeypatch.setattr(simhash, "ALL_PAIRS", 16)
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 600, dtype=np.uint64)
    near = base[:200] ^ (np.uint64(1) << rng.integers(0, 64, 200).astype(np.uint64)) ^ np.uint64(1 << 40)
    prints = np.unique(np.concatenate([base, near]))
    a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 3)
    want = simhash._roots(len(prints), a, b)
    found_a, found_b = [], []
    for half in (prints & np.uint64(0xFFFFFFFF), prints >> np.uint64(32)):
        tree = simhash.fit_tree(half, 1, 40)
        for _, at in simhash.leaves_of(tree, half, 1):
            root = simhash.local_links(prints[at], half[at], 1, 3)
            found_a.append(at)
            found_b.append(at[root])
    assert (simhash._roots(len(prints), np.concatenate(found_a), np.concatenate(found_b)) == want).all()


def test_fingerprints_of_long_text():
    text = prose(5, 3000)
    assert int(simhash.simhashes(pa.array([text]))[0]) == fingerprint(text)
