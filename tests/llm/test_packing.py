from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from jobsight.llm.hilbert import hilbert_keys
from jobsight.llm.packing import packed, tokenizer_path


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_neighbouring_cells(dimensions, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
    path = cells[np.argsort(hilbert_keys(cells, bits))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_pieces_hold_every_token_once(odd_documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path())
    rows = packed(odd_documents, tokenizer_path()).collect()
    wanted = Counter((r.doc_id, tuple(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + (1,))
                     for r in odd_documents.collect())
    sequences = defaultdict(list)
    for row in rows:
        assert zlib.crc32(row.ids) == row.ids_crc32 and len(row.ids) == 4 * row.length
        sequences[row.sequence_id].append((row.offset, row.length))
    for parts in sequences.values():
        ends = np.cumsum([0] + [length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == ends[:-1].tolist()
        assert ends[-1] <= 2048 and int(ends[-1]).bit_count() == 1
    # A document's pieces follow each other in the stream, so repeated rows can be told apart.
    found, held = Counter(), []
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.start == len(held)
        held += np.frombuffer(row.ids, "<u4").tolist()
        if len(held) == row.doc_tokens:
            found[row.doc_id, tuple(held)] += 1
            held = []
    assert found == wanted


def test_empty_table(no_documents):
    assert packed(no_documents, tokenizer_path()).count() == 0


def test_unusual_words_keep_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    words = ["Word.", "word,", "WORD..", ".", "don't", "a|b", "ÉİX", "H̱.", "é", "́e", "DŽ,", "ŉa", "漢字.", "7.", "<|endoftext|>"]
    text = " ".join([*words, *reversed(words)])
    ids = Tokenizer.from_file(tokenizer_path())
    ids.encode_special_tokens = True
    piece, = packed(spark.createDataFrame([(1, text)], "doc_id long, text string").repartition(1), tokenizer_path()) \
        .where("start = 0").collect()
    assert np.frombuffer(piece.ids, "<u4").tolist() == [*ids.encode(text, add_special_tokens=False).ids, 1][:piece.length]
