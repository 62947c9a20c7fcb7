"""Phrases whose words stand together more often than chance, by dynamic itemset counting.

The documents are dealt into shards, which are read in turn, over and over.  Words
are counted from the start.  As soon as both phrases that a longer one consists of
(all but its last word, all but its first) have been seen often enough, the longer one
is counted too, from the next shard on, and every phrase is done after one full
cycle.  So phrases of all lengths are counted in the same reads.

Only 128-bit hashes of phrases are counted and shuffled, each with one document that
holds the phrase; the words of frequent ones are looked up there.  Which phrases are under way is kept in
a table of fixed size: for a part of a phrase's hash, the step after which it was seen
often enough.  Phrases that share a place only start a longer phrase early, which
changes no count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsight.llm.stored import read_corpus, staged
from jobsight.llm.words import LOWER, Words, portions, split_words
from jobsight.session import new_work_dir

LONGEST = 5
LEAST_COUNT = 100
BEST_PER_LANG = 2000
#: The documents are read in so many parts; a phrase may start to be counted after each, which is a job of its own.
SHARDS = 2
#: 2^24 places for phrases seen often enough: 16 MB in a task.
PLACE_BITS = 24
NEVER = 255
#: since is the step after which a phrase started to be counted.
COUNTS = "high long, low long, words int, since int, row long, n long"
KEYS = ["high", "low", "words", "since"]
TEXTS = "high long, low long, lang string, phrase string"
FACTORS = np.array([[0x9E3779B97F4A7C15], [0xC2B2AE3D27D4EB4F]], np.uint64)

#: Phrases don't reach across these characters; words end at them and at white space.
BREAK = np.zeros(256, bool)
BREAK[list(b".,;:!?\n\v\f\r")] = True
SPACED = LOWER.copy()
SPACED[BREAK] = ord(" ")
SPACED[ord("\t")] = ord(" ")


def places(high: np.ndarray) -> np.ndarray:
    """Where the table of phrases under way keeps phrases: the first bits of their hashes."""
    return (high >> np.uint64(64 - PLACE_BITS)).astype(np.int64)


class Started(NamedTuple):
    """Places of the phrases seen often enough, and after which step each first was."""

    places: np.ndarray
    steps: np.ndarray

    def table(self) -> np.ndarray:
        out = np.full(1 << PLACE_BITS, NEVER, np.uint8)
        out[self.places] = self.steps
        return out


def _pieces(texts: pa.Array) -> np.ndarray:
    """For every word of the texts the number of its piece, rising from text to text."""
    texts = pa.concat_arrays([texts])
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    within = SPACED[raw] != ord(" ")
    starts = within.copy()
    starts[1:] &= ~within[:-1]
    firsts = bounds[:-1][np.diff(bounds) > 0]
    starts[firsts] = within[firsts]
    breaks = BREAK[raw].astype(np.int32)
    breaks[firsts] += 1
    return np.cumsum(breaks)[starts]


class Runs(NamedTuple):
    """All runs of so many words in a batch: both halves of their hashes, and which stay within a piece."""

    size: int
    hashes: np.ndarray
    whole: np.ndarray


def _hashes(values: pa.Array) -> np.ndarray:
    """Two 64-bit hashes of every string."""
    found = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, values.to_numpy(zero_copy_only=False))), np.uint64)
    return found.reshape(-1, 2).T


def _runs_of(words: Words, texts: pa.Array, langs: pa.DictionaryArray) -> Iterator[Runs]:
    """Runs of 0 to LONGEST words; run i starts with word i.  A run of no words stands for its language."""
    of_lang = _hashes(langs.dictionary)[:, langs.indices.to_numpy()[words.rows()]]
    of_word, pieces = _hashes(words.vocabulary)[:, words.codes], _pieces(texts)
    hashes = of_lang
    for size in range(LONGEST + 1):
        if size:
            hashes = hashes[:, :len(words.codes) - size + 1] * FACTORS + of_word[:, size - 1:]
        if not hashes.shape[1]:
            return
        yield Runs(size, hashes, pieces[:hashes.shape[1]] == pieces[max(0, size - 1):])


def _grouped(hashes: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Each distinct hash with the smallest value of every column, and how often it occurs (n)."""
    table = pa.table({"high": hashes[0].view(np.int64), "low": hashes[1].view(np.int64), **columns})
    found = table.group_by(["high", "low"], use_threads=False).aggregate([*((c, "min") for c in columns), ([], "count_all")])
    return found.rename_columns(["high", "low", *columns, "n"])


def _phrase_counts(batch: pa.RecordBatch, started: np.ndarray, step: int) -> Iterator[pa.Table]:
    """Rows of COUNTS: how often every phrase that is being counted at this step occurs in the texts."""
    texts, parts = batch.column("text"), None
    words = split_words(texts, SPACED)
    row = batch.column("row").to_numpy()[words.rows()]
    for size, hashes, whole in _runs_of(words, texts, batch.column("lang").dictionary_encode()):
        if size < 2:
            since = np.full(len(whole), -1, np.int32)
            active = np.full(len(whole), step < SHARDS)
        else:
            # Both runs with a word less have been seen often enough.
            since = np.maximum(parts[:-1], parts[1:]).astype(np.int32)
            active = whole & (since < step) & (step <= since + SHARDS)
        if size:
            parts = started[places(hashes[0])]
        if active.any():
            found = _grouped(hashes[:, active], since=since[active], row=row[:len(whole)][active])
            yield found.append_column("words", pa.array(np.full(len(found), size, np.int32)))


def _phrase_texts(batch: pa.RecordBatch) -> Iterator[pa.Table]:
    """Rows of TEXTS: the phrases whose hashes are listed beside each text, in columns high and low."""
    texts, langs = batch.column("text"), batch.column("lang").dictionary_encode()
    words = split_words(texts, SPACED)
    lang = langs.indices.to_numpy()[words.rows()]
    wanted = pa.table({half: batch.column(half).flatten() for half in ("high", "low")})
    for size, hashes, whole in _runs_of(words, texts, langs):
        at = np.flatnonzero(whole & np.isin(hashes[0].view(np.int64), wanted["high"].to_numpy()))
        found = _grouped(hashes[:, at], at=at).join(wanted, ["high", "low"], join_type="left semi")
        at = found["at"].to_numpy()
        parts = [words.vocabulary.take(pa.array(words.codes[at + i])) for i in range(size)]
        phrase = pc.binary_join_element_wise(*parts, " ") if size else pa.array([""] * len(at), pa.string())
        yield pa.table({"high": found["high"], "low": found["low"], "lang": langs.dictionary.take(pa.array(lang[at])),
                        "phrase": phrase})


def _scanned(texts: DataFrame, look: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.Table]], columns: str) -> DataFrame:
    names = [column.split()[0] for column in columns.split(", ")]

    def per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in look(portions(batches, "text")):
            yield from rows.select(names).to_batches()

    return texts.mapInArrow(per_batch, columns)


def frequent_phrases(documents: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """(lang, words, phrase, n): all phrases of up to LONGEST words that occur at least so often in a language.

    documents has lang and text; null counts as 'und' and as empty.  Letters A-Z are lower-cased.  The phrase of no
    words stands for all words of the language.
    """
    spark, folder = documents.sparkSession, new_work_dir(documents.sparkSession, "phrase-shards")
    row = F.monotonically_increasing_id()
    documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"),
                     row.alias("row"), (row % SHARDS).cast("int").alias("shard")) \
        .write.option("compression", "zstd").partitionBy("shard").parquet(folder + "/texts")
    texts = spark.read.schema("lang string, text string, row long, shard int").parquet(folder + "/texts")
    started, total, step, last = Started(np.empty(0, np.int64), np.empty(0, np.uint8)), None, 0, 0

    def counts(step: int, started: Started) -> DataFrame:
        def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
            table = started.table()
            for batch in batches:
                yield from _phrase_counts(batch, table, step)

        return _scanned(texts.where(F.col("shard") == step % SHARDS), look, COUNTS)

    while step < SHARDS or step <= last + SHARDS:
        found = counts(step, started)
        found = found if total is None else found.unionByName(total)
        under_way = (F.col("words") == 0) | (F.col("n") >= least) | (F.col("since") + SHARDS > step)
        total = staged(found.groupBy(*KEYS).agg(F.sum("n").alias("n"), F.min("row").alias("row")).where(under_way),
                       "phrase-counts")
        reached = total.where(F.col("words").between(1, LONGEST - 1) & (F.col("n") >= least))
        place = F.call_function("shiftrightunsigned", "high", F.lit(64 - PLACE_BITS)).alias("place")
        new = np.setdiff1d(reached.select(place).distinct().toArrow()["place"].to_numpy(), started.places)
        if len(new):
            last = step
            started = Started(np.append(started.places, new), np.append(started.steps, np.full(len(new), step, np.uint8)))
        step += 1
    wanted = total.groupBy("row").agg(F.collect_list("high").alias("high"), F.collect_list("low").alias("low"))
    named = _scanned(texts.join(wanted, "row").select("text", "lang", "high", "low"),
                     lambda batches: chain.from_iterable(map(_phrase_texts, batches)), TEXTS)
    return staged(named.dropDuplicates(["high", "low"]).join(total, ["high", "low"]).select("lang", "words", "phrase", "n"),
                  "phrases")


def collocations(documents: DataFrame, least: int = LEAST_COUNT, best: int = BEST_PER_LANG) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the phrases of two or more words that stick together most.

    A phrase that occurs a times is cut where it sticks together least: score is floor(1000 * a * n / (l * r)) for
    parts that occur l and r times among n words.  Phrases that only occur inside a longer one are left out.
    """
    phrases = frequent_phrases(documents, least)
    known = phrases.where("words > 0").select("lang", "phrase", F.col("n").alias("count"))
    words = F.split("phrase", " ")
    part = lambda first, size: F.array_join(F.slice(words, first, size), " ")
    longer = phrases.where("words > 2").select(
        "lang", F.explode(F.array(part(F.lit(1), F.col("words") - 1), part(F.lit(2), F.col("words") - 1))).alias("phrase"), "n")
    # What occurs inside a longer phrase only does so inside one with a word more, too.
    covered = longer.groupBy("lang", "phrase").agg(F.max("n").alias("a"))
    own = phrases.where("words > 1").withColumnRenamed("n", "a").join(covered, ["lang", "phrase", "a"], "left_anti")
    cuts = own.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))) \
        .withColumns({"left": part(F.lit(1), F.col("k")), "right": part(F.col("k") + 1, F.col("words") - F.col("k"))})
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.withColumnsRenamed({"phrase": side, "count": count}), ["lang", side])
    exact = lambda name: F.col(name).cast("decimal(38,0)")
    cuts = cuts.join(phrases.where("words = 0").select("lang", "n"), "lang") \
        .withColumns({"above": 1000 * exact("a") * exact("n"), "below": exact("l") * exact("r")}) \
        .withColumn("score", F.expr("above div below"))
    weakest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score") \
        .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best) \
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strongest phrases of every language of the stored documents."""
    return collocations(read_corpus(spark, base_dir, "documents"))
