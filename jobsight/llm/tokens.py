"""Token ids of Arrow string columns, a whole batch at a time."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobsight.llm.words import portions

#: Documents whose ids are put together at once, after all words of a batch are tokenised.
ROWS_AT_ONCE = 500
#: Words of Latin letters that lower-casing leaves letters, with at most one closing mark.
PLAIN = "^[A-Za-zÀ-ÖØ-öø-įı-ſ]+[.,]?$"
#: So many plain words are tokenised as one text.
WORDS_AT_ONCE = 200


def tokenizer_path() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def id_type(tokenizer_file: str) -> str:
    """Two bytes hold the ids of vocabularies of up to 65,536 entries, which halves what is stored and shuffled."""
    from tokenizers import Tokenizer

    return "<u2" if Tokenizer.from_file(tokenizer_file).get_vocab_size() <= 1 << 16 else "<u4"


def _word_ends(tokenizer) -> np.ndarray | None:
    """Which ids end a word, for tokenizers that mark word ends and ignore case; else None."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if not suffix or tokenizer.encode("A").ids != tokenizer.encode("a").ids:
        return None
    ends = np.zeros(tokenizer.get_vocab_size(), bool)
    ends[[i for token, i in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
    return ends


def _runs(values: np.ndarray, firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """values[first:first + size] for every run, one after the other."""
    return values[np.repeat(firsts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


def _word_ids(tokenizer, word_ends: np.ndarray | None, words: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words, one after the other, and how many each word has.

    With word_ends, words that differ only in case or a closing mark are tokenised
    once, and many in one text, which takes less than half the time.
    """
    def encoded(texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, kind) for at in range(0, len(texts), 20_000)
                for e in tokenizer.encode_batch_fast(texts[at:at + 20_000], add_special_tokens=False)]

    plain = np.full(len(words), False) if word_ends is None else \
        pc.match_substring_regex(words, PLAIN).to_numpy(zero_copy_only=False)
    stems = pc.utf8_rtrim(pc.ascii_lower(words.filter(pa.array(plain))), ".,").dictionary_encode()
    texts, alone = stems.dictionary.to_pylist(), encoded(words.filter(pa.array(~plain)).to_pylist())
    together = np.concatenate([np.empty(0, kind), *encoded(
        [" ".join(texts[at:at + WORDS_AT_ONCE]) for at in range(0, len(texts), WORDS_AT_ONCE)])])
    marks = encoded([".", ","])
    # Every word is two runs of ids: its letters, or all of it, and its closing mark.
    firsts, sizes = np.zeros((2, len(words), 2), np.int64)
    if plain.any():
        borders = np.concatenate([[0], np.flatnonzero(word_ends[together]) + 1])
        codes = stems.indices.to_numpy()
        firsts[plain, 0], sizes[plain, 0] = borders[codes], np.diff(borders)[codes]
        for number, mark in enumerate(".,"):
            marked = plain & pc.ends_with(words, mark).to_numpy(zero_copy_only=False)
            firsts[marked, 1] = len(together) + sum(map(len, marks[:number]))
            sizes[marked, 1] = len(marks[number])
    sizes[~plain, 0] = [len(ids) for ids in alone]
    firsts[~plain, 0] = len(together) + sum(map(len, marks)) + np.cumsum(sizes[~plain, 0]) - sizes[~plain, 0]
    return _runs(np.concatenate([together, *marks, *alone]), firsts.ravel(), sizes.ravel()), sizes.sum(axis=1)


def token_ids(batches: Iterable[pa.RecordBatch], tokenizer_file: str, end_id: int, kind: str,
              ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows of the batches with the ids of their column text, end_id last: row r has ids[bounds[r]:bounds[r + 1]].

    Words are tokenised once per batch: the tokenizer never joins text across
    white space, so a text's ids are those of its white-space-separated parts.
    A null text is empty.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    word_ends = _word_ends(tokenizer)
    for batch in portions(batches, "text", 32 << 20):
        lists = pc.ascii_split_whitespace(pc.fill_null(batch.column("text"), ""))
        parts = lists.flatten().dictionary_encode()
        codes, counts = parts.indices.to_numpy(), lists.value_lengths().to_numpy()
        table, sizes = _word_ids(tokenizer, word_ends, parts.dictionary, kind)
        # One more word after the others: the end id.
        table, sizes = np.append(table, np.array(end_id, kind)), np.append(sizes, 1)
        firsts, borders = np.cumsum(sizes) - sizes, np.concatenate([[0], np.cumsum(counts)])
        for start in range(0, len(counts), ROWS_AT_ONCE):
            stop = min(start + ROWS_AT_ONCE, len(counts))
            ends = borders[start + 1:stop + 1] - borders[start]
            some = np.insert(codes[borders[start]:borders[stop]].astype(np.int64), ends, len(parts.dictionary))
            lengths = sizes[some]
            stops = np.cumsum(lengths)
            ids = _runs(table, firsts[some], lengths)
            yield batch.slice(start, stop - start), ids, np.concatenate([[0], stops[ends + np.arange(len(ends))]])
