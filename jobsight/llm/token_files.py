"""Token ids of a corpus in files of fixed-width numbers.

A vocabulary of V entries needs ceil(log2 V) bits an id, and every id takes just
that many.  A file holds blocks of whole documents in ascending order of their
ids; each block says where it starts and where each of its documents ends, so a
reader finds any position by these offsets and unpacks just what it needs, with
numpy and without a loop.  The files are Parquet, one row a block, which gives
them Spark's commit protocol and statistics for skipping blocks:

* ``blocks``: shard, start (ids of the shard before the block), size, width (bits
  an id), doc_ids, ends (per document, within the block), bits (the ids, lowest
  bit first);
* ``shards``: shard, start (ids of all shards before it), size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.llm.stored import read_corpus
from jobsight.llm.tokens import id_type, token_ids, tokenizer_path
from jobsight.llm.words import portions
from jobsight.session import new_work_dir

END_ID = 2
#: A new block starts with the first document after so many ids.
BLOCK_IDS = 1 << 16
BLOCKS = "shard int, start long, size long, width int, doc_ids array<long>, ends array<long>, bits binary"
TOKENS = "doc_id long, shard int, start long, n_tokens long, ids binary"


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """ids one after the other with width bits each, lowest bit first; 8 spare bytes let readers load whole words."""
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
    return np.packbits(bits, bitorder="little").tobytes() + bytes(8)


def unpack_ids(bits: bytes, width: int, first: int, stop: int) -> np.ndarray:
    """The ids from place first up to stop."""
    words = np.ndarray(len(bits) - 7, "<u8", bits, strides=(1,))
    at = np.arange(first, stop) * width
    return (words[at >> 3] >> (at & 7).astype(np.uint64) & np.uint64((1 << width) - 1)).astype("<u4")


def id_width(tokenizer_file: str) -> int:
    from tokenizers import Tokenizer

    return (Tokenizer.from_file(tokenizer_file).get_vocab_size() - 1).bit_length()


def write_token_files(documents: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID) -> None:
    """Write the ids of all documents (doc_id, text), end_id after each, below folder.

    A null or empty text is its end id alone.  Rows with the same doc_id, or none, are all kept; null comes first.
    """
    width, kind = id_width(tokenizer_file), id_type(tokenizer_file)

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard, done = TaskContext.get().partitionId(), 0
        for rows, ids, bounds in token_ids(batches, tokenizer_file, end_id, kind):
            doc_ids = rows.column("doc_id")
            borders = np.flatnonzero(np.diff(bounds[:-1] // BLOCK_IDS, prepend=-1, append=-1))
            for a, b in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True):
                first, stop = bounds[a], bounds[b]
                yield pa.RecordBatch.from_pylist([{
                    "shard": shard, "start": done + int(first), "size": int(stop - first), "width": width,
                    "doc_ids": doc_ids.slice(a, b - a), "ends": bounds[a + 1:b + 1] - first,
                    "bits": pack_ids(ids[first:stop], width)}], schema)
            done += len(ids)

    schema = pa.schema([("shard", pa.int32()), ("start", pa.int64()), ("size", pa.int64()), ("width", pa.int32()),
                        ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("bits", pa.binary())])
    # The second key deals out repeated ids; the texts are shuffled, not their ids, so that each is tokenised once.
    keyed = documents.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("tie"))
    ordered = keyed.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    ordered.select("doc_id", "text").mapInArrow(blocks, BLOCKS).write.parquet(f"{folder}/blocks")
    spark = documents.sparkSession
    # One row a shard, which is one a writing task.
    sizes = sorted(spark.read.schema(BLOCKS).parquet(f"{folder}/blocks").groupBy("shard").agg(F.sum("size")).collect())
    starts = np.cumsum([0] + [size for _, size in sizes]).tolist()
    spark.createDataFrame([(shard, start, size) for (shard, size), start in zip(sizes, starts[:-1], strict=True)],
                          "shard int, start long, size long").coalesce(1).write.parquet(f"{folder}/shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) per document: ids before it in all files, and its own as little-endian 32-bit numbers."""
    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "bits"):
            for block in batch.to_pylist():
                ids = unpack_ids(block["bits"], block["width"], 0, block["size"])
                ends = np.array(block["ends"])
                starts = np.concatenate([[0], ends[:-1]])
                offsets = pa.array(np.concatenate([[0], 4 * ends]), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    pa.array(block["doc_ids"], pa.int64()), pa.array(np.full(len(ends), block["shard"], np.int32)),
                    pa.array(block["start"] + starts), pa.array(ends - starts),
                    pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets.buffers()[1], pa.py_buffer(ids)]),
                ], ["doc_id", "shard", "start", "n_tokens", "ids"])

    shards = spark.read.parquet(f"{folder}/shards").select("shard", F.col("start").alias("before"))
    tokens = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks").mapInArrow(documents, TOKENS)
    return tokens.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids")


def ids_between(spark: SparkSession, folder: str, first: int, stop: int) -> np.ndarray:
    """The ids at places first up to stop of the whole corpus; reads and unpacks only the blocks that hold them."""
    parts = [np.empty(0, "<u4")]
    shards = spark.read.parquet(f"{folder}/shards").where((F.col("start") < stop) & (F.col("start") + F.col("size") > first))
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    for shard, before, _ in sorted(shards.collect()):
        held = blocks.where((F.col("shard") == shard) & (F.col("start") < stop - before)
                            & (F.col("start") + F.col("size") > first - before))
        for block in held.select("start", "size", "width", "bits").orderBy("start").toLocalIterator():
            start = before + block.start
            parts.append(unpack_ids(block.bits, block.width, max(0, first - start), min(block.size, stop - start)))
    return np.concatenate(parts)


def stored_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token files of the stored documents, and list every document's place and checksum from them."""
    folder = new_work_dir(spark, "token-files")
    write_token_files(read_corpus(spark, base_dir, "documents"), tokenizer_path(), folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
