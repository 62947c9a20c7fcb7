"""Keyword tagging of free text against an ordered vocabulary.

A term matches when its lower-cased text, padding spaces included, occurs as a
literal substring of the lower-cased text.  There are no word boundaries, so
'JavaScript' also yields 'Java'; padded terms such as ' Go ' need a space on
each side.  Hits come back once each, in vocabulary order, with padding trimmed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Vocabulary subjects of the vocab_terms table and the tag column each one fills.
FRAMEWORK = "framework"
LANGUAGE = "language"
KNOWLEDGE = "knowledge"
DESIGN_PATTERN = "design_pattern"
SUBJECTS = [FRAMEWORK, LANGUAGE, KNOWLEDGE, DESIGN_PATTERN]

#: Texts whose tags are Python objects at the same time.
TEXTS_AT_ONCE = 500


def vocabularies(vocab_terms: DataFrame) -> dict[str, list[str]]:
    """Every subject's terms in position order.  A vocabulary is a parameter: it becomes literals of the plan."""
    rows = vocab_terms.select("subject", "position", "term").dropDuplicates(["subject", "position"]).collect()
    out: dict[str, list[tuple[int, str]]] = {}
    for r in rows:
        if r.term is not None and r.subject is not None:
            out.setdefault(r.subject, []).append((r.position, r.term))
    return {subject: [t for _, t in sorted(terms)] for subject, terms in out.items()}


def tag_terms(text: Column, vocab: dict[str, list[str]]) -> Column:
    """struct<subject: array<string>, ...>: the terms of each vocabulary found in text; [] for NULL text or no hit.

    An Aho-Corasick automaton finds the terms of all subjects in one pass over a text, however many there are.
    """
    lists = ", ".join(f"`{subject}`: array<string>" for subject in vocab)
    places = [(subject, position) for subject, terms in vocab.items() for position in range(len(terms))]

    def found(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import ahocorasick

        # Equal terms of several subjects share one entry; the empty term is part of every text.
        places_of: defaultdict[str, list[int]] = defaultdict(list)
        for number, (subject, position) in enumerate(places):
            places_of[vocab[subject][position].lower()].append(number)
        always = places_of.pop("", [])
        automaton = ahocorasick.Automaton()
        for term, numbers in places_of.items():
            automaton.add_word(term, tuple(numbers))
        automaton.make_automaton()
        search = automaton.iter if places_of else lambda text: ()

        def tags(text: str | None) -> dict[str, list[str]]:
            hits: dict[str, dict[str, None]] = {subject: {} for subject in vocab}
            if text is not None:
                for number in sorted({n for numbers in {x for _, x in search(text)} for n in numbers}.union(always)):
                    subject, position = places[number]
                    hits[subject][vocab[subject][position].strip()] = None
            return {subject: list(terms) for subject, terms in hits.items()}

        kind = pa.struct([(subject, pa.list_(pa.string())) for subject in vocab])
        for batch in texts:
            parts = [pa.array([], kind)]
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                # Crawls of one posting often repeat its text.
                unique = batch.slice(start, TEXTS_AT_ONCE).dictionary_encode("encode")
                parts.append(pa.array([tags(text.as_py()) for text in unique.dictionary], kind).take(unique.indices))
            yield pa.concat_arrays(parts)

    return F.arrow_udf(found, f"struct<{lists}>")(F.lower(text))
