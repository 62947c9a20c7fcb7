"""Reposts, similar descriptions and pay mentions against brute-force Python on rows the test builds."""

from __future__ import annotations

import itertools
import unicodedata

import regex
from pyspark.sql import functions as F

from jobsight.functions.mentions import MENTION_PATTERNS
from jobsight.operators import similarity as S
from jobsight.operators.similarity import repost_pairs, similar_pairs
from jobsight.plans import duplicates
from jobsight.plans.inputs import crawl_dates, current

BASE = "\n".join(f"line {i} about the role" for i in range(8))


def _variant(text: str, pos: int, new: str) -> str:
    lines = text.split("\n")
    lines[pos] = new
    return "\n".join(lines)


# (posting_id, company_link, title, description): copies, one-line edits, two-line edits,
# different line counts, other companies, title spelling variants, NULLs and empty text.
ROWS = [
    ("p1", "c1", "Data Engineer", BASE),
    ("p2", "c1", "  data   ENGINEER ", BASE),
    ("p3", "c1", "Data Engineer", _variant(BASE, 3, "changed line")),
    ("p4", "c1", "Data Engineer", _variant(_variant(BASE, 3, "x"), 5, "y")),
    ("p5", "c1", "Data Engineer", BASE + "\nextra"),
    ("p6", "c2", "Data Engineer", BASE),
    ("p7", "c1", unicodedata.normalize("NFD", "Kỹ sư"), "a\nb"),
    ("p8", "c1", "Kỹ sư", "a\nc"),
    ("p9", "c1", None, BASE),
    ("p10", "c1", "Data Engineer", None),
    ("p11", "c1", "Empty", ""),
    ("p12", "c1", "Empty", ""),
    ("p13", "c1", "Data Engineer", _variant(BASE, 0, "")),
]


def _key(title: str) -> str:
    return " ".join(unicodedata.normalize("NFC", title).lower().split())


def _brute_reposts():
    out = set()
    for a, b in itertools.combinations(ROWS, 2):
        if None in (a[2], a[3], b[2], b[3]) or a[1] != b[1] or _key(a[2]) != _key(b[2]):
            continue
        la, lb = a[3].split("\n"), b[3].split("\n")
        if len(la) != len(lb):
            continue
        diff = sum(x != y for x, y in zip(la, lb))
        if diff <= 1:
            pa, pb = sorted([a[0], b[0]])
            out.add((pa, pb, a[1], diff))
    return out


def test_repost_pairs_equal_brute_force(spark):
    df = spark.createDataFrame(ROWS, "posting_id string, company_link string, title string, description string")
    got = {tuple(r) for r in repost_pairs(df).collect()}
    assert got == _brute_reposts()
    assert ("p1", "p3", "c1", 1) in got and ("p1", "p2", "c1", 0) in got


def _shingles(text: str) -> set:
    tokens = text.lower().split()
    if len(tokens) < 5:
        return {tuple(tokens)}
    return {tuple(tokens[i:i + 5]) for i in range(len(tokens) - 4)}


def _jaccard(a: str, b: str) -> float:
    sa, sb = _shingles(a), _shingles(b)
    return len(sa & sb) / len(sa | sb)


def _docs():
    words = [f"w{i}" for i in range(200)]
    base = " ".join(words)
    docs = [("d0", base), ("d1", base), ("d2", base.replace("w100", "zz")), ("d3", base.replace("w5 ", "a b ")),
            ("d4", " ".join(reversed(words))), ("d5", " ".join(words[:120])), ("d6", "short text"),
            ("d7", "SHORT   text"), ("d8", ""), ("d9", None), ("d10", " ".join(words[:100] + ["q"] * 100))]
    return docs


def test_similar_pairs_against_exact_jaccard(spark):
    docs = _docs()
    df = spark.createDataFrame(docs, "posting_id string, description string")
    got = {(r.posting_a, r.posting_b): r.similarity for r in similar_pairs(df, min_similarity=0.5).collect()}
    present = [d for d in docs if d[1] is not None]
    exact = {(a[0], b[0]) if a[0] < b[0] else (b[0], a[0]): _jaccard(a[1], b[1])
             for a, b in itertools.combinations(present, 2)}
    for pair, sim in got.items():
        assert exact[pair] >= 0.5 and abs(sim - exact[pair]) <= 0.1
    for pair, sim in exact.items():
        if sim >= 0.9:
            assert pair in got, pair


def test_sketches_rule_out_unlike_texts_only(spark):
    """Texts (made up here) with every share of common words: none at the limit or above it is lost, hardly any far below it stays."""
    docs = [(f"{size}-{kept}-{i}", " ".join(f"w{n}" for n in range(size)), " ".join(
        [f"w{n}" for n in range(kept)] + [f"v{i}x{n}" for n in range(size - kept)]))
        for size in (1, 12, 100, 900) for kept in range(0, size + 1, max(1, size // 50)) for i in range(3)]
    df = spark.createDataFrame(docs, "id string, a string, b string").select("id", S.tokens(F.col("a")).alias("a"), S.tokens(F.col("b")).alias("b")) \
        .select("id", S.shingles("a").alias("a"), S.shingles("b").alias("b"))
    rows = df.select(S.jaccard(F.col("a"), F.col("b")).alias("exact"), S.may_be_similar(
        S.sketch(F.col("a")), F.size("a"), S.sketch(F.col("b")), F.size("b"), 0.8).alias("near")).collect()
    assert all(r.near for r in rows if r.exact >= 0.8)
    unlike = [r.near for r in rows if r.exact < 0.4]
    assert len(unlike) > 100 and sum(unlike) == 0


def test_pay_mentions_equal_python_regex(spark):
    from jobsight.functions.mentions import pay_mentions
    texts = ["Lương 15.000.000 đồng, thưởng 2-3 triệu", "Salary up to $1200 net; 500 USD bonus",
             "Income from 39,000,000 VND gross", "lương từ 20 triệu", "10 members, 25m budget", None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [[(m.kind, m.mention) for m in r.m] for r in df.select(pay_mentions(F.col("t")).alias("m")).collect()]
    want = [[(k, m.group(0)) for k, p in MENTION_PATTERNS.items() for m in regex.finditer(p, t or "")]
            for t in texts]
    assert got == want
    assert ("million_word", "25m") in got[4] and all(m != "10 m" for _, m in got[4])


def test_openings_and_repeats_equal_those_of_all_pairs(spark, sf001):
    postings = current(spark, sf001, keep_description=True).join(crawl_dates(spark, sf001), "posting_id").persist()
    first = {r.posting_id: (r.first_date, r.posting_id) for r in postings.select("posting_id", "first_date").collect()}
    pairs = [(r.posting_a, r.posting_b) for r in S.repost_pairs(postings).collect()]
    assert {r.posting_id for r in S.repeats(postings).collect()} == {max(pair, key=first.get) for pair in pairs}
    root = {posting: posting for posting in first}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            least = min(root[a], root[b])
            changed |= (root[a], root[b]) != (least, least)
            root[a] = root[b] = least
    assert {r.posting_id: r.opening_id for r in S.openings(postings).collect()} == root
    openings = duplicates.job_openings(spark, sf001).toPandas()
    assert openings.postings.sum() == len(first) and set(openings.opening_id) == set(root.values())
    assert len(openings) < len(first)
