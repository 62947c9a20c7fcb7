"""Licence wording and languages."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from jobsight.llm.languages import log_chances, trigram_counts, with_language
from jobsight.llm.licence_templates import TEMPLATES
from jobsight.llm.licences import LEAST_COVER, LicenceScanner, SuffixAutomaton, with_licences
from jobsight.llm.words import split_words
from tests.llm.conftest import prose


def test_automaton_gives_matching_statistics():
    sequences, text = [[1, 2, 1, 2, 3], [2, 1, 2, 2, 4], [3, 1, 2]], [1, 2, 1, 2, 2, 4, 9, 3, 1, 2, 3, 2, 1, 2, 3]
    runs = {tuple(s[i:j]) for s in sequences for i in range(len(s)) for j in range(i + 1, len(s) + 1)}
    longest = [max((e - s for s in range(e) if tuple(text[s:e]) in runs), default=0) for e in range(1, len(text) + 1)]
    want = [(e, n) for e, n in enumerate(longest, 1) if n and (e == len(text) or longest[e] != n + 1)]
    automaton = SuffixAutomaton(sequences)
    assert [(end, length) for end, length, _ in automaton.matches(text)] == want
    for end, length, state in automaton.matches(text):
        for number, at in automaton.ends[state].items():
            assert sequences[number][at + 1 - length:at + 1] == text[end - length:end]


def test_every_template_is_found_in_prose_with_changed_words():
    scanner = LicenceScanner(TEMPLATES)
    for label, text in TEMPLATES:
        words = text.split()
        if len(words) > 30:
            words[len(words) // 2] = "changed"
        found = scanner.scan(split_words(pa.array([prose(1, 50), f"{prose(2, 30)} {' '.join(words)} {prose(3, 30)}"])))
        assert found[1][label][0] > 0.9 and 0 not in found


def test_names_of_common_licences():
    texts = {"mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
             "bsd": "Licensed under the BSD License", "cc-by-sa": "Licensed under CC BY-SA 4.0", "epl": "under the Eclipse Public License 2.0",
             "lgpl": "under the GNU Lesser General Public License", "agpl": "under the GNU Affero General Public License",
             "gpl": "This work is licensed under the GNU General Public License, version 3"}
    found = LicenceScanner(TEMPLATES).scan(split_words(pa.array(list(texts.values()))))
    for row, label in enumerate(texts):
        assert [name for name, cover in found[row].items() if cover[0] >= LEAST_COVER] == [label]


def test_phrases_and_odd_rows(spark, odd_documents, no_documents):
    rows = [(1, "CC-BY. All rights, reserved! cc by"), (2, None), (3, "cc"), (4, "by cc")]
    got = {r.doc_id: r for r in with_licences(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id").collect()}
    assert sorted(got[1].places) == [0, 2, 5] and got[1].phrase_labels == ["cc-by", "reserved"] and got[1].n_words == 7
    assert [(got[i].n_words, got[i].places) for i in (2, 3, 4)] == [(0, []), (1, []), (2, [])]
    assert with_licences(odd_documents, "doc_id").count() == odd_documents.count()
    assert with_licences(no_documents, "doc_id").count() == 0


def test_languages_and_mixtures(spark, odd_documents, no_documents):
    texts = {"aa": lambda s: prose(s, 50), "bb": lambda s: prose(s, 50).translate(str.maketrans("aeiou", "yüöäw"))}
    learned = spark.createDataFrame([(lang, make(s)) for lang, make in texts.items() for s in range(40)], "lang string, text string")
    model = log_chances(trigram_counts(learned))
    asked = [(1, texts["aa"](100)), (2, texts["bb"](100)), (3, texts["bb"](101) + " " + prose(102, 10)), (4, None), (5, "12 34.")]
    got = {r.doc_id: r for r in with_language(spark.createDataFrame(asked, "doc_id long, text string"), "doc_id", *model).collect()}
    assert [got[i].lang_pred for i in range(1, 6)] == ["aa", "bb", "bb", "und", "und"]
    assert got[1].score > 0.95 and 0.7 < got[3].score < 0.95 and got[4].score == 0
    assert with_language(odd_documents, "doc_id", *model).count() == odd_documents.count()
    nothing = log_chances(trigram_counts(no_documents.withColumn("lang", F.lit("aa"))))
    assert {r.lang_pred for r in with_language(odd_documents, "doc_id", *nothing).collect()} == {"und"}
