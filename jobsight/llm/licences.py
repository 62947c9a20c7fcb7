"""Finding licence texts in documents with a suffix automaton of licence wording.

The automaton accepts every run of words of every template.  Reading a document
word by word, it tells at each place the longest run ending there that some
template has too.  Long runs are chained along a template, and a licence is
reported where the chain covers most of its text, even with words changed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.llm.licence_templates import PHRASES, TEMPLATES
from jobsight.llm.stored import read_corpus
from jobsight.llm.words import Words, portions, split_words

#: Shorter runs of words count as chance.
LEAST_RUN = 3
#: A licence is reported when its runs cover this share of a template, within so many times the template's length.
LEAST_COVER, STRETCH = 0.7, 1.5


class SuffixAutomaton:
    """All runs of words of several sequences; a state knows where in each sequence its runs end first."""

    def __init__(self, sequences: list[list[int]]) -> None:
        self.next, self.link, self.length = [{}], [-1], [0]
        self.ends: list[dict[int, int]] = [{}]
        for number, words in enumerate(sequences):
            last = 0
            for at, word in enumerate(words):
                last = self._extend(last, word)
                self.ends[last].setdefault(number, at)
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.length[s]):
            for number, at in self.ends[state].items():
                held = self.ends[self.link[state]]
                held[number] = min(held.get(number, at), at)

    def _state(self, length: int, link: int, after: dict[int, int]) -> int:
        self.next.append(dict(after))
        self.link.append(link)
        self.length.append(length)
        self.ends.append({})
        return len(self.next) - 1

    def _split(self, before: int, word: int) -> int:
        """The state for before's longest run plus word, parted from longer runs where they share a state."""
        target = self.next[before][word]
        if self.length[target] == self.length[before] + 1:
            return target
        part = self._state(self.length[before] + 1, self.link[target], self.next[target])
        self.link[target] = part
        while before >= 0 and self.next[before].get(word) == target:
            self.next[before][word] = part
            before = self.link[before]
        return part

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, before = self._state(self.length[last] + 1, 0, {}), last
        while before >= 0 and word not in self.next[before]:
            self.next[before][word] = new
            before = self.link[before]
        if before >= 0:
            self.link[new] = self._split(before, word)
        return new

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """(end, length, state) of each run that the next word doesn't lengthen; end is exclusive."""
        state = length = 0
        for at, word in enumerate(words):
            if length and word not in self.next[state]:
                yield at, length, state
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
        if length:
            yield len(words), length, state


def _covers(runs: list[tuple[int, int, int]], size: int) -> tuple[float, int, int]:
    """The best chain of runs (start in the text, start in the template, length): share covered, first and end word.

    A chain goes forward in both and isn't stretched beyond STRETCH times the template's size.
    """
    best, chains = (0.0, 0, 0), []
    for start, place, length in runs:
        covered, first = length, start
        # Chains that began too long ago can't be carried on.
        chains = [c for c in chains if start + length - c[3] <= STRETCH * size]
        for end, reached, total, begin in chains:
            overlap = max(0, end - start, reached - place)
            if overlap < length and end < start + length and reached < place + length and total + length - overlap > covered:
                covered, first = total + length - overlap, begin
        chains.append((start + length, place + length, covered, first))
        best = max(best, (covered / size, first, start + length), key=lambda x: x[0])
    return best


class LicenceScanner:
    """Looks for templates in the words of a batch."""

    def __init__(self, templates: Iterable[tuple[str, str]]) -> None:
        self.labels = [label for label, _ in templates]
        split = split_words(pa.array([text for _, text in templates]))
        self.codes = {word: i for i, word in enumerate(split.vocabulary.to_pylist())}
        self.known = split.vocabulary
        sequences = [split.codes[a:b].tolist() for a, b in zip(split.bounds[:-1], split.bounds[1:], strict=True)]
        self.sizes = [len(s) for s in sequences]
        self.automaton = SuffixAutomaton(sequences)

    def scan(self, words: Words) -> dict[int, dict[str, tuple[float, int, int]]]:
        """Per row and label the best cover: share, first word and end word."""
        place = pc.index_in(words.vocabulary, self.known).fill_null(-1).to_numpy()
        codes, rows = place[words.codes], words.rows()
        # Only stretches of words that some template has can hold a run.
        border = np.flatnonzero((codes[1:] < 0) | (codes[:-1] < 0) | (rows[1:] != rows[:-1])) + 1
        starts = np.concatenate([[0], border])
        sizes = np.diff(np.concatenate([starts, [len(codes)]]))
        runs: dict[tuple[int, int], list] = defaultdict(list)
        for start, size in zip(starts[sizes >= LEAST_RUN].tolist(), sizes[sizes >= LEAST_RUN].tolist(), strict=True):
            row = int(rows[start])
            for end, length, state in self.automaton.matches(codes[start:start + size].tolist()):
                if length >= LEAST_RUN:
                    first = start + end - length - int(words.bounds[row])
                    for template, at in self.automaton.ends[state].items():
                        runs[row, template].append((first, at + 1 - length, length))
        found: dict[int, dict[str, tuple[float, int, int]]] = defaultdict(dict)
        for (row, template), parts in runs.items():
            cover = _covers(parts, self.sizes[template])
            label = self.labels[template]
            if cover[0] > found[row].get(label, (0.0,))[0]:
                found[row][label] = cover
        return found


def phrase_places(words: Words, phrase: str) -> np.ndarray:
    """Places in the batch where the phrase's words stand in a row within one text."""
    parts, rows = phrase.split(), words.rows()
    n = max(0, len(words.codes) - len(parts) + 1)
    fits = rows[:n] == rows[len(rows) - n:]
    for step, part in enumerate(parts):
        fits &= words.codes[step:step + n] == pc.index(words.vocabulary, part).as_py()
    return np.flatnonzero(fits)


def with_licences(documents: DataFrame, key: str, templates: tuple[tuple[str, str], ...] = TEMPLATES,
                  phrases: tuple[tuple[str, str], ...] = PHRASES) -> DataFrame:
    """(key, n_words, places, phrase_labels, spans) per document; a null text has no words.

    places are the first words of all phrases found.  spans lists every template
    label covered enough: label, cover (0 to 1), first and end word.
    """
    result = (f"{key} {documents.schema[key].dataType.simpleString()}, n_words long, places array<long>, "
              "phrase_labels array<string>, spans array<struct<label:string,cover:double,first:long,end:long>>")
    span = pa.struct([("label", pa.string()), ("cover", pa.float64()), ("first", pa.int64()), ("end", pa.int64())])

    def per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenceScanner(templates)
        for batch in portions(batches, "text"):
            words = split_words(batch.column("text"))
            rows = words.rows()
            places, labels = [[] for _ in range(batch.num_rows)], [set() for _ in range(batch.num_rows)]
            for phrase, label in phrases:
                for at in phrase_places(words, phrase).tolist():
                    places[rows[at]].append(at - int(words.bounds[rows[at]]))
                    labels[rows[at]].add(label)
            found = scanner.scan(words) if len(words.codes) else {}
            spans = [[{"label": label, "cover": cover, "first": first, "end": end}
                      for label, (cover, first, end) in sorted(found.get(row, {}).items()) if cover >= LEAST_COVER]
                     for row in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(np.diff(words.bounds)), pa.array(places, pa.list_(pa.int64())),
                 pa.array([sorted(x) for x in labels], pa.list_(pa.string())), pa.array(spans, pa.list_(span))],
                [key, "n_words", "places", "phrase_labels", "spans"])

    return documents.select(key, "text").mapInArrow(per_batch, result)


def licensed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence phrases and labels of every stored document; score is the best cover, 1 where a phrase stands."""
    found = with_licences(read_corpus(spark, base_dir, "documents"), "doc_id")
    covered = F.transform("spans", lambda s: s["label"])
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"), F.array_max("places").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("phrase_labels", covered)), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(
            F.array_max(F.transform("spans", lambda s: s["cover"])), F.lit(0.0))).alias("score"))
