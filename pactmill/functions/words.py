"""Batched word counts, using the tokeniser shared by search, embeddings and classifiers.

A word is a maximal run of Unicode letters and decimal digits, lowercased.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array

from pactmill.functions.matrices import (
    ArrowColumn,
    expand_ranges,
    sparse_product,
    to_numpy,
)

_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{Nd}]+"


class WordCounts(NamedTuple):
    """Sparse document-term matrix in coordinate (COO) format.

    ``vocabulary[word[i]]`` occurs ``count[i]`` times in the text at index ``text[i]``. Entries are
    sorted by text index. Null texts and texts without words have no entries.
    """

    texts: int
    vocabulary: pa.Array
    text: np.ndarray
    word: np.ndarray
    count: np.ndarray

    def where(self, mask: np.ndarray) -> "WordCounts":
        """Filter entries by a boolean mask."""
        text_ids = self.text[mask]
        word_ids = self.word[mask]
        counts = self.count[mask]
        return WordCounts(self.texts, self.vocabulary, text_ids, word_ids, counts)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-entry values by text."""
        return np.bincount(self.text, values, minlength=self.texts).astype(np.float64)

    def times(self, word_matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Multiply this matrix by ``word_matrix``, using ``weights`` as the entry values."""
        return sparse_product(self.text, self.word, weights, self.texts, word_matrix)


def count_words(texts: ArrowColumn) -> WordCounts:
    """Count word occurrences in each text.

    Texts are split on whitespace first, which is cheap. The Unicode regex then runs only on the
    batch's distinct tokens, a small fraction of its characters.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten().dictionary_encode()
    vocabulary, token_word_ids, words_per_token = _split_tokens(tokens.dictionary)

    token_ids = to_numpy(tokens.indices)
    sizes = words_per_token[token_ids]
    word_offsets = np.cumsum(words_per_token) - words_per_token
    word_ids = token_word_ids[expand_ranges(word_offsets[token_ids], sizes)]
    text_ids = np.repeat(to_numpy(token_lists.value_parent_indices()), sizes)

    stride = max(len(vocabulary), 1)
    flat_indices, counts = np.unique(text_ids * stride + word_ids, return_counts=True)
    return WordCounts(len(texts), vocabulary, *np.divmod(flat_indices, stride), counts)


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across machines."""
    return hash_array(to_numpy(vocabulary), categorize=False).astype("<u8")


def _split_tokens(tokens: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, the flattened word IDs in token order, and word counts per token."""
    part_lists = pc.split_pattern_regex(tokens, _WORD_SEPARATOR_PATTERN)
    parts = part_lists.flatten()
    is_word = pc.not_equal(parts, "")
    cased_words = parts.filter(is_word).dictionary_encode()
    lowercased = list(map(str.lower, to_numpy(cased_words.dictionary)))
    words = (
        pa.array(lowercased, pa.string()).dictionary_encode().take(cased_words.indices)
    )
    token_ids = to_numpy(part_lists.value_parent_indices().filter(is_word))
    return (
        words.dictionary,
        to_numpy(words.indices),
        np.bincount(token_ids, minlength=len(tokens)),
    )
