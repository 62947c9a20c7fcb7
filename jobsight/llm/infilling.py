"""Documents rearranged so that a model learns to fill in their middle.

A text is cut at two units (a run of letters, or any other character) drawn from a
hash of its id, and its parts are put in another order with a mark before each.
Where unit number k ends is looked up in a learned index: straight lines, each
fitted to a run of unit ends that it predicts within ``MOST_OFF`` bytes, plus what every prediction is off by,
in one byte a unit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.llm.stored import read_corpus
from jobsight.llm.words import portions

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percentages of texts left as they are, and of the others whose suffix comes first.
PLAIN_SHARE, SUFFIX_FIRST_SHARE = 10, 20
#: The farthest that a line may miss a unit's end, so that the rest fits one byte, and the longest run tried for a line.
MOST_OFF, LONGEST_RUN = 127, 1 << 12
PARTS = "n long, prefix_chars long, middle_chars long, prefix string, middle string, suffix string"

LETTER = np.zeros(256, bool)
LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


class RankIndex(NamedTuple):
    """Where each of a rising series of offsets lies, by its rank: lines from firsts on, and what they miss."""

    firsts: np.ndarray
    begins: np.ndarray
    slopes: np.ndarray
    missed: np.ndarray

    def predicted(self, ranks: np.ndarray) -> np.ndarray:
        line = np.searchsorted(self.firsts, ranks, side="right") - 1
        return self.begins[line] + np.rint(self.slopes[line] * (ranks - self.firsts[line])).astype(np.int64)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        return self.predicted(ranks) + self.missed[ranks]


def fit_rank_index(offsets: np.ndarray) -> RankIndex:
    """Lines through both ends of runs of offsets; a run whose line misses by more than MOST_OFF is halved."""
    firsts = np.arange(0, len(offsets), LONGEST_RUN)
    stops = np.append(firsts[1:], len(offsets))
    missed, fitted = np.zeros(len(offsets), np.int8), []
    while len(firsts):
        sizes = stops - firsts
        slopes = (offsets[stops - 1] - offsets[firsts]) / np.maximum(sizes - 1, 1)
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        ranks = within + np.repeat(firsts, sizes)
        off = offsets[ranks] - np.repeat(offsets[firsts], sizes) \
            - np.rint(np.repeat(slopes, sizes) * within).astype(np.int64)
        good = np.maximum.reduceat(np.abs(off), np.cumsum(sizes) - sizes) <= MOST_OFF
        kept = np.repeat(good, sizes)
        missed[ranks[kept]] = off[kept]
        fitted.append((firsts[good], slopes[good]))
        firsts, stops, halves = firsts[~good], stops[~good], (firsts + stops)[~good] // 2
        firsts, stops = np.concatenate([firsts, halves]), np.concatenate([halves, stops])
    begins, slopes = (np.concatenate(x) for x in zip(*fitted, strict=True))
    order = np.argsort(begins)
    return RankIndex(begins[order], offsets[begins[order]], slopes[order], missed)


def unit_ends(text: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """0 and where every unit of some UTF-8 texts ends, in bytes; text r stands at bounds[r]:bounds[r + 1]."""
    letter = LETTER[text]
    # A unit starts at a character's first byte, unless a letter goes on there.
    starts = (text & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    starts[bounds[:-1][np.diff(bounds) > 0]] = True
    return np.append(np.flatnonzero(starts), len(text))


def with_parts(documents: DataFrame, key: str) -> DataFrame:
    """(key, n, prefix_chars, middle_chars, prefix, middle, suffix): each text cut after two of its n units.

    documents has key, text, and cut1 and cut2, whose remainders by n + 1 say after how many units to cut, in
    either order.  A null text is empty: no units, and three empty parts.
    """
    def per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text"):
            texts = pa.concat_arrays([batch.column("text").cast(pa.string()).fill_null("")])
            _, offsets, data = texts.buffers()
            bounds = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
            text = np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]]
            ends = unit_ends(text, bounds - bounds[0])
            index, before = fit_rank_index(ends), np.searchsorted(ends, bounds - bounds[0])
            counts = np.diff(before)
            draws = np.sort([batch.column(c).to_numpy() % (counts + 1) for c in ("cut1", "cut2")], axis=0)
            cuts = index.offsets(before[:-1] + draws) + bounds[0]
            # The same bytes with three strings a text.
            borders = np.append(np.column_stack([bounds[:-1], *cuts]).ravel(), bounds[-1]).astype(np.int32)
            parts = pa.StringArray.from_buffers(3 * len(texts), pa.py_buffer(borders), data)
            prefix, middle, suffix = (parts.take(pa.array(np.arange(i, len(parts), 3))) for i in range(3))
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(counts), *(pc.utf8_length(part).cast(pa.int64()) for part in (prefix, middle)),
                 prefix, middle, suffix],
                [key, "n", "prefix_chars", "middle_chars", "prefix", "middle", "suffix"])

    return documents.select(key, "text", "cut1", "cut2") \
        .mapInArrow(per_batch, f"{key} {documents.schema[key].dataType.simpleString()}, {PARTS}")


def _draws(doc_id: str, seed: int) -> list[Column]:
    """Four numbers below 2^32 from a document's id; null counts as an empty id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)]


def fill_in_middle(documents: DataFrame, seed: int = 1) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output): the texts for training.

    form tells how output is built: plain (the text itself), psm (prefix, suffix, middle) or spm (suffix, prefix,
    middle).  Texts that are empty or hold one of the marks stay plain; null counts as empty.
    """
    cut1, cut2, plain, order = _draws("doc_id", seed)
    marks = [F.contains("text", F.lit(mark)) for mark in (PREFIX, SUFFIX, MIDDLE)]
    form = F.when((F.coalesce(F.length("text"), F.lit(0)) == 0) | marks[0] | marks[1] | marks[2]
                  | (plain % 100 >= 100 - PLAIN_SHARE), "plain") \
        .when(order % 100 < SUFFIX_FIRST_SHARE, "spm").otherwise("psm")
    keyed = documents.select(F.struct("doc_id", form.alias("form")).alias("document"), "text",
                             cut1.alias("cut1"), cut2.alias("cut2"))
    parts = with_parts(keyed, "document").select("document.*", "*")
    prefix, suffix = F.concat(F.lit(PREFIX), "prefix"), F.concat(F.lit(SUFFIX), "suffix")
    middle, moved = F.concat(F.lit(MIDDLE), "middle"), F.col("form") != "plain"
    output = F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle)) \
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.concat("prefix", "middle", "suffix"))
    return parts.select("doc_id", "n", "form", F.when(moved, F.col("prefix_chars")).alias("prefix_chars"),
                        F.when(moved, F.col("middle_chars")).alias("middle_chars"), output.alias("output"))


def restored(output: str, form: str) -> Column:
    """The text that fill_in_middle made output of."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2])) \
        .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.col(output))


def infilling_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every stored document is rearranged, with checksums of the output and of the text rebuilt from it."""
    made = fill_in_middle(read_corpus(spark, base_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored("output", "form"), 256).alias("restored_sha256"))
