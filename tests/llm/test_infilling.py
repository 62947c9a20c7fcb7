from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from jobsight.llm.infilling import MOST_OFF, fill_in_middle, fit_rank_index, infilling_documents, restored


def rearranged(doc_id: int | None, text: str) -> tuple:
    """The expected row, built character by character."""
    ends = [0, *(m.end() for m in re.finditer("[A-Za-z]+|[^A-Za-z]", text))]
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    cut1, cut2, plain, order = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    a, b = sorted((ends[cut1 % len(ends)], ends[cut2 % len(ends)]))
    if not text or re.search("<[PSM]>", text) or plain % 100 >= 90:
        return doc_id, len(ends) - 1, "plain", None, None, text
    if order % 100 < 20:
        return doc_id, len(ends) - 1, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return doc_id, len(ends) - 1, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_texts_are_cut_where_the_ids_say(odd_documents):
    rows = fill_in_middle(odd_documents).collect()
    assert Counter(map(tuple, rows)) == Counter(rearranged(r.doc_id, r.text or "") for r in odd_documents.collect())
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_texts_with_marks_or_their_beginnings(spark):
    texts = ["a <P> b", "x<S>", "<M>", *["<<P<S<M< >>", "ends with <", "漢<S字 é"] * 20]
    made = fill_in_middle(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = {r.doc_id: r for r in made.withColumn("back", restored("output", "form")).collect()}
    assert [found[i].back for i in range(len(texts))] == texts
    assert [found[i].form for i in range(3)] == ["plain"] * 3


def test_stored_documents_are_rebuilt(spark, odd_corpus, odd_documents):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    wanted = Counter()
    for row in odd_documents.collect():
        *start, output = rearranged(row.doc_id, row.text or "")
        wanted[*start, sha(output), sha(row.text or "")] += 1
    assert Counter(map(tuple, infilling_documents(spark, odd_corpus).collect())) == wanted


def test_empty_table(no_documents):
    assert fill_in_middle(no_documents).count() == 0


@pytest.mark.parametrize("steps", [[], [1] * 9_000, [1, 1_000_000] * 50, np.random.default_rng(3).integers(1, 90, 20_000)])
def test_rank_index_finds_every_offset(steps):
    offsets = np.concatenate([[0], np.cumsum(steps)]).astype(np.int64)
    index, ranks = fit_rank_index(offsets), np.arange(len(offsets))
    assert (index.offsets(ranks) == offsets).all()
    assert np.abs(index.predicted(ranks) - offsets).max() <= MOST_OFF
