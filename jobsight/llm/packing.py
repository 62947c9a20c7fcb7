"""Packing documents into training sequences along a space-filling curve.

Every document is tokenised and its token counts are projected to a few
dimensions.  Documents are sorted by their place on the Hilbert curve through
that space, so neighbours in a sequence are alike, and the sorted stream is cut
into sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.llm.hilbert import hilbert_keys
from jobsight.llm.stored import read_corpus, staged
from jobsight.llm.tokens import id_type, token_ids, tokenizer_path
from jobsight.llm.words import portions

SEQUENCE_TOKENS = 2048
END_ID = 1
DIMENSIONS, BITS = 4, 15
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long, ids binary")


def _projection(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each document's token counts on DIMENSIONS random axes, as uniform whole numbers of BITS bits."""
    table = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (1 << 16, DIMENSIONS))
    sums = np.add.reduceat(table[ids & 0xFFFF], bounds[:-1], axis=0, dtype=np.int64)
    share = 0.5 + np.arctan(4 * sums / np.diff(bounds)[:, None]) / np.pi
    return (share * ((1 << BITS) - 1)).astype(np.uint64)


def token_rows(documents: DataFrame, tokenizer_file: str, kind: str) -> DataFrame:
    """(doc_id, place, tie, ids): token ids as bytes of numpy type kind, END_ID last, and the place on the curve.

    tie numbers a task's rows, so that documents with equal places can be spread.
    """
    def per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for rows, ids, bounds in token_ids(batches, tokenizer_file, END_ID, kind):
            places = hilbert_keys(_projection(ids, bounds), BITS)
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"), pa.array(places.view(np.int64)), pa.array(np.arange(seen, seen + rows.num_rows)),
                pa.array([ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()),
            ], ["doc_id", "place", "tie", "ids"])
            seen += rows.num_rows

    return documents.select(F.col("doc_id").cast("long"), "text") \
        .mapInArrow(per_batch, "doc_id long, place long, tie long, ids binary")


def _sequence_ends(total: int) -> np.ndarray:
    """Where sequences end in a stream of total tokens: full ones, then powers of two, which need no padding."""
    full, rest = divmod(total, SEQUENCE_TOKENS)
    tail = [1 << b for b in range(SEQUENCE_TOKENS.bit_length() - 2, -1, -1) if rest >> b & 1]
    return np.cumsum([SEQUENCE_TOKENS] * full + tail)


def packed(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Pieces of documents in sequences of at most SEQUENCE_TOKENS tokens.

    (doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, ids): a
    piece holds length ids of its document from start on, at offset in its
    sequence; ids are little-endian 32-bit numbers.  A null or empty text is its end id alone.  Every range of the
    curve ends with sequences whose lengths are powers of two, so none is padded.
    """
    kind = id_type(tokenizer_file)
    tokens = staged(token_rows(documents, tokenizer_file, kind), "token-ids")
    ordered = tokens.repartitionByRange("place", "tie").sortWithinPartitions("place", "tie")

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        sequence, held = TaskContext.get().partitionId() << 40, []

        def pieces(final: bool) -> pa.RecordBatch:
            """Cut the held documents; unless final, the tokens after the last full sequence stay held."""
            nonlocal sequence, held
            sizes = np.array([len(ids) - done for _, ids, done in held], np.int64)
            ends = np.cumsum(sizes)
            total = int(ends[-1]) if len(ends) else 0
            borders = _sequence_ends(total if final else total - total % SEQUENCE_TOKENS)
            stop = int(borders[-1]) if len(borders) else 0
            cuts = np.unique(np.concatenate([[0], borders, ends[ends < stop]])).astype(np.int64)
            rows, begins = [], ends - sizes
            doc = np.searchsorted(ends, cuts[:-1], side="right")
            seq = np.searchsorted(borders, cuts[:-1], side="right")
            starts = np.concatenate([[0], borders])
            for a, b, d, s in zip(cuts[:-1].tolist(), cuts[1:].tolist(), doc.tolist(), seq.tolist(), strict=True):
                doc_id, ids, done = held[d]
                first = a - int(begins[d]) + done
                part = ids[first:first + b - a].astype("<u4").tobytes()
                rows.append((doc_id, first, b - a, zlib.crc32(part), len(ids), sequence + s, a - int(starts[s]), part))
            sequence += len(borders)
            if stop < total:
                d = int(np.searchsorted(ends, stop, side="right"))
                doc_id, ids, done = held[d]
                held = [(doc_id, ids, done + stop - int(begins[d])), *held[d + 1:]]
            else:
                held = []
            columns = list(zip(*rows, strict=True)) or [[]] * 8
            kinds = [pa.int64()] * 7 + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                              ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                                               "offset", "ids"])

        for batch in portions(batches, "ids"):
            held += [(i, np.frombuffer(ids, kind), 0) for i, ids in zip(
                batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist(), strict=True)]
            yield pieces(final=False)
        yield pieces(final=True)

    return ordered.select("doc_id", "ids").mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of the stored documents lies in the packed sequences."""
    return packed(read_corpus(spark, base_dir, "documents"), tokenizer_path()).drop("ids")
