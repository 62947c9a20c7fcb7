"""Splitting Arrow string columns into words, a whole batch at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# What each byte of UTF-8 text becomes before the split at white space.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Letters, digits and everything beyond ASCII make words; other ASCII separates them.
ALNUM = LOWER.copy()
ALNUM[:128][[not chr(b).isalnum() for b in range(128)]] = ord(" ")


class Words(NamedTuple):
    """The words of a batch in order: word i is vocabulary[codes[i]]; row r holds words bounds[r] to bounds[r + 1]."""

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def portions(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most max_bytes of text (or one row), so that memory stays bounded."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < len(sizes):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def mapped(texts: pa.Array, table: np.ndarray) -> pa.Array:
    """texts with every UTF-8 byte replaced by its entry in table; null becomes the empty string."""
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.string()), "")])
    _, offsets, data = texts.buffers()
    changed = table[np.frombuffer(data, np.uint8)] if data is not None and data.size else np.empty(0, np.uint8)
    return pa.StringArray.from_buffers(len(texts), offsets, pa.py_buffer(changed), offset=texts.offset)


def split_words(texts: pa.Array, table: np.ndarray = ALNUM) -> Words:
    """Split at ASCII white space after mapping bytes through table."""
    lists = pc.ascii_split_whitespace(mapped(texts, table))
    found = lists.flatten().dictionary_encode()
    codes, bounds = found.indices.to_numpy(), lists.offsets.to_numpy().astype(np.int64)
    blank = pc.index(found.dictionary, "").as_py()
    if blank >= 0:
        kept = codes != blank
        bounds = np.concatenate([[0], np.cumsum(kept)])[bounds]
        codes = codes[kept]
    return Words(codes, found.dictionary, bounds)
