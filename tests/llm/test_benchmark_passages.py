from __future__ import annotations

import re
from collections import Counter

import pytest

from jobsight.llm.decontaminate import contamination, drop_contaminated
from tests.llm.conftest import lowered, prose


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


@pytest.fixture(scope="module")
def benchmark(spark):
    """Long items, one of exactly ten words, shorter ones, one without words, repeats and nulls."""
    items = [(1, prose(1, 60)[100:]), (2, prose(4, 10)), (3, prose(7, 4)), (4, "two"), (5, "..."), (6, None),
             (2, prose(9, 12)), (None, prose(10, 15)), (7, prose(4, 10))]
    return spark.createDataFrame(items, "item_id long, text string")


def expected(documents, benchmark) -> Counter:
    windows: dict[tuple, set] = {}
    for item in benchmark:
        words = words_of(item.text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(item.item_id)
    rows = Counter()
    for document in documents:
        words, hit, items = words_of(document.text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    items |= windows[tuple(words[i:i + size])]
        rows[document.doc_id, len(words), len(hit), tuple(sorted(items - {None}))] += 1
    return rows


def test_hits_equal_brute_force(odd_documents, benchmark):
    got = contamination(odd_documents, benchmark).collect()
    want = expected(odd_documents.collect(), benchmark.collect())
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(sorted(r.item_ids))) for r in got) == want
    assert sum(k[2] > 0 for k in want) > 3


def test_only_clean_documents_stay(odd_documents, benchmark):
    kept = drop_contaminated(odd_documents, benchmark)
    want = expected(odd_documents.collect(), benchmark.collect())
    assert kept.columns == odd_documents.columns
    assert kept.count() == sum(n for key, n in want.items() if key[2] == 0)
    assert set(kept.collect()) <= set(odd_documents.collect())


def test_empty_tables(odd_documents, no_documents, benchmark):
    assert contamination(no_documents, benchmark).count() == 0
    assert drop_contaminated(odd_documents, benchmark.limit(0)).count() == odd_documents.count()
