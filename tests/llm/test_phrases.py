from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from jobsight.llm.phrases import collocations, frequent_phrases
from tests.llm.conftest import lowered


def counted(documents: list[tuple]) -> tuple[Counter, Counter]:
    """How often every run of up to five words occurs in each language, and the number of its words."""
    found, sizes = Counter(), Counter()
    for lang, text in documents:
        for piece in re.split("[.,;:!?\n-\r]", lowered(text)):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            found.update((lang or "und", " ".join(words[i:i + size]))
                         for size in range(1, 6) for i in range(len(words) - size + 1))
    return found, sizes


def strongest(documents: list[tuple], least: int, best: int) -> set[tuple]:
    found, sizes = counted(documents)
    ranked: dict[str, list] = {}
    for (lang, phrase), a in found.items():
        inside = any(a == n and len(longer) > len(phrase) and f" {phrase} " in f" {longer} "
                     for (other, longer), n in found.items() if other == lang) if a >= least and " " in phrase else True
        if inside:
            continue
        words, n = phrase.split(" "), sizes[lang]
        score, _, left, right = min((1000 * a * n // (left * right), k, left, right) for k in range(1, len(words))
                                    for left in [found[lang, " ".join(words[:k])]] for right in [found[lang, " ".join(words[k:])]])
        ranked.setdefault(lang, []).append((-score, -a, phrase.encode(), left, right, n))
    return {(lang, rank, phrase.decode(), -a, left, right, n, -score) for lang, rows in ranked.items()
            for rank, (score, a, phrase, left, right, n) in enumerate(sorted(rows)[:best], 1)}


@pytest.fixture(scope="module")
def documents():
    """Few words and fixed phrases, so that phrases of every length are frequent; some only in late documents."""
    rng, rows = random.Random(5), []
    for i in range(160):
        words = rng.choices(["so", "Là", "to", "x", "a\x01b", "漢", "no-one"], k=rng.randint(0, 40))
        phrase = ["New York City Hall steps", "to be or not", "x x x x x x"][i % 3] if i < 120 else "late But never too late"
        at = rng.randint(0, len(words))
        text = " ".join([*words[:at], phrase, *words[at:]])
        rows.append((rng.choice(["en", "fr", None]), re.sub(" ", lambda _: rng.choice(["  ", " ", "\t", ", ", "\n", " "]), text, count=5)))
    return [*rows, ("en", None), ("en", ""), (None, " \t.,"), ("de", "once only")]


def test_counts_of_frequent_phrases(spark, documents):
    found = frequent_phrases(spark.createDataFrame(documents, "lang string, text string"), least=8)
    rows = Counter({(r.lang, r.phrase): r.n for r in found.collect() if r.words})
    assert rows == Counter({key: n for key, n in counted(documents)[0].items() if n >= 8})


@pytest.mark.parametrize("best", [5, 2_000])
def test_strongest_phrases(spark, documents, best):
    found = collocations(spark.createDataFrame(documents, "lang string, text string"), least=8, best=best)
    assert set(map(tuple, found.collect())) == strongest(documents, 8, best)


def test_numbers_beyond_64_bits(spark):
    """1000 * a * n and l * r leave 64 bits in large corpora; here they are made large by hand."""
    from unittest.mock import patch

    big = 3_000_000_000_000_000
    rows = [("en", 0, "", big), ("en", 1, "a", big // 3), ("en", 1, "b", big // 7), ("en", 2, "a b", big // 11)]
    counts = spark.createDataFrame(rows, "lang string, words int, phrase string, n long")
    with patch("jobsight.llm.phrases.frequent_phrases", return_value=counts):
        row, = collocations(counts).collect()
    assert row.score == 1000 * (big // 11) * big // ((big // 3) * (big // 7))


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
