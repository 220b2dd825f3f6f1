"""Vectorized word tokenization. Words are dictionary-encoded, so each distinct word in a batch is processed once."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tillflow.llm.arrays import (
    lengths_to_offsets,
    factorize,
    from_binary,
    offsets_to_row_indices,
    to_binary,
)

# Byte translation tables. Each maps all word delimiters to spaces.
PRESERVE_CASE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_CASE = PRESERVE_CASE.lower()
WITHOUT_PUNCTUATION = bytes(
    ord(" ") if chr(byte) in string.punctuation else byte for byte in LOWER_CASE
)

# Lookup tables: whether a byte is ASCII whitespace, and whether it can end a Unicode whitespace character in UTF-8.
_IS_SPACE = np.frombuffer(PRESERVE_CASE, np.uint8) == ord(" ")
_MAY_END_SPACE = np.isin(
    range(256),
    [char.encode()[-1] for char in map(chr, range(0x3001)) if char.isspace()],
)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, encoded as ``ids`` into a binary ``vocabulary``.

    ``bounds`` holds the word offsets of each text, and ``texts`` holds the text index of each word.
    ``starts`` and ``ends`` are byte offsets into the concatenated texts, which begin at ``text_starts``.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.texts, values, len(self.text_starts)).astype(
            np.result_type(values, np.int64)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across processes."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary.to_pylist()), np.uint64
        )[self.ids]


def split_words(
    texts: pa.Array, translation: bytes | None = PRESERVE_CASE, separator: str = " "
) -> TokenizedTexts:
    """Apply the ``translation`` table and split each text on ``separator``, dropping empty words."""
    data, text_bounds = from_binary(texts)
    data = np.frombuffer(data.tobytes().translate(translation), np.uint8)
    in_word = data != ord(separator)
    # Whether each byte belongs to the same word as the previous byte.
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    encoded = to_binary(
        data[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    bounds = np.searchsorted(starts, text_bounds)
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        bounds,
        offsets_to_row_indices(bounds),
        starts,
        ends,
        text_bounds[:-1],
    )


def split_preserving_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words that keep their leading whitespace, so concatenating them restores the text.

    Whitespace runs stay intact, including non-ASCII ones: no split follows a byte that could end a whitespace character.
    """
    data, text_bounds = from_binary(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _IS_SPACE[data[1:]] & ~_MAY_END_SPACE[data[:-1]]
    is_boundary[text_bounds] = True
    offsets = np.flatnonzero(is_boundary)
    encoded = to_binary(data, offsets).dictionary_encode()
    bounds = np.searchsorted(offsets, text_bounds)
    ids = encoded.indices.to_numpy()
    return TokenizedTexts(
        encoded.dictionary,
        ids,
        bounds,
        offsets_to_row_indices(bounds),
        offsets[:-1],
        offsets[1:],
        text_bounds[:-1],
    )


def flag_repeated_ngrams(words: TokenizedTexts, ngram_size: int) -> np.ndarray:
    """Flag words covered by an n-gram that occurs more than once in the same text."""
    ngram_starts = np.flatnonzero(
        np.arange(len(words.ids)) + ngram_size <= words.bounds[1:][words.texts]
    )
    ngram_ids = words.texts[ngram_starts]
    for offset in range(ngram_size):
        ngram_ids = factorize(
            ngram_ids * len(words.vocabulary) + words.ids[ngram_starts + offset]
        )
    repeated_starts = ngram_starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(words.ids), bool)
    for offset in range(ngram_size):
        is_repeated[repeated_starts + offset] = True
    return is_repeated


def flag_duplicate_words(group_ids: np.ndarray, words: TokenizedTexts) -> np.ndarray:
    """Flag words that duplicate an earlier word in the same group."""
    ids = factorize(group_ids * len(words.vocabulary) + words.ids)
    is_duplicate = np.zeros(len(ids), bool)
    is_duplicate[1:] = ids[1:] <= np.maximum.accumulate(ids)[:-1]
    return is_duplicate


def repeated_lines(
    texts: pa.Array, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and word count of each line that has words and repeats an earlier line in its text."""
    lines = split_words(texts, translation=None, separator="\n")
    is_duplicate = flag_duplicate_words(lines.texts, lines)
    first_words = np.searchsorted(words.starts, lines.starts[is_duplicate])
    word_counts = np.searchsorted(words.starts, lines.ends[is_duplicate]) - first_words
    return first_words[word_counts > 0], word_counts[word_counts > 0]
