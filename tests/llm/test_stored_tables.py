"""What the corpus jobs return for stored tables, against plain Python; and the whole preparation of a small corpus."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest

from jobsight.llm.decontaminate import contaminated_documents
from jobsight.llm.licences import licensed_documents
from jobsight.llm.personal_data import KINDS, personal_data
from jobsight.llm.simhash import simhash_groups
from jobsight.llm.urls import judged_pages
from tests.llm import test_benchmark_passages as passages
from tests.llm import test_near_duplicates as copies
from tests.llm import test_personal_data as formats
from tests.llm.conftest import lowered, prose

sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


def stored(spark, folder, **tables) -> str:
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_personal_data_of_stored_documents(spark, tmp_path):
    folder = stored(spark, tmp_path, documents=(list(enumerate(formats.TEXTS)), "doc_id long, text string"))
    for row in personal_data(spark, folder).collect():
        want = formats.expected(formats.TEXTS[row.doc_id])
        spans = [f"{kind}:{a}:{b}" for kind in KINDS for a, b in want[kind]]
        assert row[1:5] == tuple(len(want[kind]) for kind in KINDS)
        assert row.base_sha256 == sha(",".join(spans)) and set(spans) <= set(row.spans.split(",") if row.spans else [])


def test_fingerprints_and_groups_of_stored_documents(spark, odd_corpus, odd_documents):
    rows = odd_documents.collect()
    prints = [copies.fingerprint(r.text) for r in rows]
    groups = copies.components(prints)
    least = {g: min((r.doc_id for r, h in zip(rows, groups, strict=True) if h == g and r.doc_id is not None), default=None)
             for g in groups}
    want = Counter((r.doc_id, f"{p:016x}", least[g]) for r, p, g in zip(rows, prints, groups, strict=True))
    assert Counter(map(tuple, simhash_groups(spark, odd_corpus).collect())) == want


def test_benchmark_hits_of_stored_documents(spark, tmp_path, odd_documents):
    items = [(1, prose(1, 60)[100:]), (20, prose(4, 10)), (3, prose(7, 4)), (100, prose(4, 12))]
    folder = stored(spark, tmp_path, documents=(odd_documents.collect(), odd_documents.schema),
                    benchmark=(items, "item_id long, text string"))
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet").collect()
    want = Counter()
    for (doc_id, words, hit, found), n in passages.expected(odd_documents.collect(), benchmark).items():
        want[doc_id, words, hit, len(found), sha(",".join(sorted(map(str, found)))), hit > 0] += n
    assert Counter(map(tuple, contaminated_documents(spark, folder).collect())) == want


def test_licence_phrases_of_stored_documents(spark, tmp_path):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    texts = [None, "", "CC BY, cc-by; ccby", "cc cc by by", "GENERAL public\nLicense general public licenses",
             "All rights reserved. All rights reserved", prose(1, 50) + " cc by", "É all rights é reserved"]
    folder = stored(spark, tmp_path, documents=(list(enumerate(texts)), "doc_id long, text string"))
    for row in licensed_documents(spark, folder).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(texts[row.doc_id]))
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        at, labels = sorted(i for i, _ in places), sorted({label for _, label in places})
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(at), *(at[:1] + at[-1:] or [None] * 2))
        assert row.base_labels == ",".join(labels) and set(labels) <= set(row.labels.split(",") if row.labels else [])
        assert 0 <= row.score <= 1


def test_rules_for_stored_pages(spark, tmp_path):
    hosts = ["a.net", "NET", "example.net", "x.example.net", "example.com", "b.example.com", "my-example.com", "c.org", "org"]
    urls = [f"http://{host}{path}" for host in hosts for path in ("", "/", "/en/x", "/de/", "/fr/y?q=/de/", "?/en/", "#/fr/")]
    folder = stored(spark, tmp_path, pages=(list(enumerate([*urls, None, "a.net/en/"])), "page_id long, url string"))
    rules = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}
    for row in judged_pages(spark, folder).collect():
        url = [*urls, None, "a.net/en/"][row.page_id] or ""
        host, path = re.match("([^/?#]*)([^?#]*)", url.partition("://")[2]).groups()
        host = host.lower()
        fits = [(len(h) + len(p), h + p, verdict) for (h, p), verdict in rules.items()
                if (host == h or host.endswith(f".{h}")) and path.startswith(p)]
        assert (row.host, row.path, row.rule) == (host, path, max(fits)[1] if fits else None)
        assert row.verdict == max(fits)[2] if fits else row.verdict in ("allow", "block")


def test_corpus_is_prepared_in_order(spark, tmp_path):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    # Made up for the test: every fifth text holds invented insults, some are copies, some hold benchmark passages.
    texts = {i: prose(i, 80) + (" zugrot" * 3 if i % 5 == 0 else "") for i in range(300)}
    texts |= {400 + i: texts[i] for i in (1, 2, 3)} | {500: f"{prose(901, 40)} {prose(900, 15)} {prose(902, 40)}"}
    labels = [(i, int(i % 3 > 0), int(i % 5 == 0)) for i in range(200)]
    texts |= {i: text + " junkword" * 4 for i, text in texts.items() if i < 300 and i % 3 == 0}
    texts[600] = prose(600, 80) + " write to a@b.example"
    folder = stored(spark, tmp_path, documents=([(i, t, "xx", "s", len(t)) for i, t in texts.items()],
                                                "doc_id long, text string, lang string, source string, n_chars long"),
                    labels=(labels, "doc_id long, quality int, toxic int"),
                    benchmark=([(1, prose(900, 15))], "item_id long, text string"))
    pieces = corpus_pipeline.run(spark, folder).toPandas()
    clean = {i for i in texts if not (i < 300 and i % 5 == 0 or 400 <= i < 404 or i == 500)}
    kept = set(pieces.doc_id)
    assert kept.isdisjoint({401, 402, 403, 500})
    assert len(kept - clean) <= 2 and len(clean - kept) <= 5 and 600 in kept
    assert (pieces.groupby("doc_id").length.sum() == pieces.groupby("doc_id").doc_tokens.first()).all()
