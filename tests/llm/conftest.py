"""Small invented documents with the odd rows that every operator must cope with."""

from __future__ import annotations

import random

import pytest

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


def lowered(text: str | None) -> str:
    """Only A-Z lower-cased."""
    return "".join(c.lower() if c.isascii() else c for c in text or "")


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null ids and texts, empty and very long texts, repeated rows, and columns whose names operators might use."""
    texts = [None, "", " \t\n", "one", "one two", prose(1, 60), prose(1, 60), prose(1, 59) + " changed",
             prose(2, 30_000), "É à ß 漢字", *(prose(s, 40) for s in range(3, 20))]
    rows = [(i, t, "x", len(t or ""), i) for i, t in enumerate(texts)]
    rows += [rows[5], (None, prose(1, 60), None, None, None), (None, None, None, None, None), (5, "other text", "y", 10, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, row_key string, n_chars long, root long")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)


@pytest.fixture(scope="session")
def odd_corpus(odd_documents, tmp_path_factory):
    """The odd documents as a stored table."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    odd_documents.write.parquet(f"{folder}/documents.parquet")
    return folder
