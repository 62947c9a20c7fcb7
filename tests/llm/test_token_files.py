from __future__ import annotations

import zlib

import numpy as np
import pytest

from jobsight.llm import token_files as T
from jobsight.llm.tokens import tokenizer_path


@pytest.fixture(scope="module")
def expected(odd_documents):
    """(doc_id, ids) of the odd documents by ascending id, null first."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path())
    rows = sorted(odd_documents.collect(), key=lambda r: -1 if r.doc_id is None else r.doc_id)
    return [(r.doc_id, tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]) for r in rows]


@pytest.mark.parametrize("width", [1, 7, 8, 15, 16, 17, 25, 32])
def test_packed_numbers_come_back(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1_001).astype("<u4")
    bits = T.pack_ids(ids, width)
    assert len(bits) == -(-1_001 * width // 8) + 8
    assert (T.unpack_ids(bits, width, 0, len(ids)) == ids).all()
    assert (T.unpack_ids(bits, width, 517, 519) == ids[517:519]).all()


def test_files_hold_all_documents_in_order(spark, odd_documents, expected, tmp_path, monkeypatch):
    monkeypatch.setattr(T, "BLOCK_IDS", 100)
    T.write_token_files(odd_documents, tokenizer_path(), str(tmp_path))
    rows = sorted(T.read_token_files(spark, str(tmp_path)).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [doc_id for doc_id, _ in expected]
    found = [(r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows]
    assert sorted(found, key=repr) == sorted(((d, tuple(ids)) for d, ids in expected), key=repr)
    stream = np.concatenate([np.frombuffer(r.ids, "<u4") for r in rows])
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()
    for first, stop in ((0, 1), (95, 207), (len(stream) - 3, len(stream)), (len(stream) // 2, len(stream) // 2 + 5_000), (7, 7)):
        assert (T.ids_between(spark, str(tmp_path), first, stop) == stream[first:stop]).all()


def test_stored_documents(spark, odd_corpus, expected):
    rows = sorted(T.stored_token_ids(spark, odd_corpus).collect(), key=lambda r: r.start)
    assert sorted((r.n_tokens, r.ids_crc32) for r in rows) == \
        sorted((len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for _, ids in expected)


def test_empty_table(spark, no_documents, tmp_path):
    T.write_token_files(no_documents, tokenizer_path(), str(tmp_path))
    assert T.read_token_files(spark, str(tmp_path)).count() == 0
    assert len(T.ids_between(spark, str(tmp_path), 0, 10)) == 0
