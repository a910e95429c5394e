"""Heuristic text quality labellers. Each is noisy and often abstains, and several are correlated.

They use word shape rather than a vocabulary, so they apply to most languages. Words are split at
whitespace, before each Chinese or Japanese character, and after ``MAX_WORD_LENGTH`` characters, so
that text without spaces is scored like any other.
"""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pactmill.functions.matrices import expand_ranges, find_run_starts
from pactmill.llm.batches import (
    HASH_MULTIPLIER,
    to_code_points,
    rolling_hashes,
    run_lengths,
    iter_slices_by_bytes,
)

BAD, ABSTAIN, GOOD = -1, 0, 1

SPACE, LETTER, CAPITAL, DIGIT, FULL_STOP, PUNCTUATION, SYMBOL, CASELESS = range(8)

MAX_WORD_LENGTH = 32

# Sentence-ending punctuation, and other punctuation common in prose.
_SENTENCE_TERMINATORS = ".?…。？؟।"
_PUNCTUATION = ",;:'\"()-–—‘’“”„«»¿¡、，：；（）「」《》،"

# The code points of the Chinese and Japanese scripts, which are written without spaces.
_CJK_CODE_POINTS = range(0x2E80, 0xA000)

_BATCH_BYTES = 1 << 18


class Words:
    """Word features for a batch of texts, stored as arrays with one element per word."""

    def __init__(self, texts: Sequence[bytes], kind_table: np.ndarray):
        code_points, text_starts = to_code_points(texts)
        kinds = kind_table.take(code_points, mode="clip")
        in_word = kinds != SPACE
        starts, ends = _split_long_words(*_find_word_boundaries(code_points, kinds))
        bigram_hashes = rolling_hashes(code_points * in_word, 2) * in_word[:-1]

        self.per_text = run_lengths(np.searchsorted(starts, text_starts), len(starts))
        self.text = np.repeat(np.arange(len(texts)), self.per_text)
        self.length = ends - starts
        self.first_kind = kinds[starts]
        self.last_kind = kinds[ends - 1]
        self.kinds = np.bitwise_or.reduceat(np.uint8(1) << kinds, starts)
        self.hash = np.add.reduceat(
            bigram_hashes ^ bigram_hashes >> 15, starts, dtype=np.uint32
        )

    @classmethod
    def of(cls, texts: pa.Array, kind_table: np.ndarray) -> Iterator["Words"]:
        """Tokenise an array of UTF-8 texts, yielding one ``Words`` per size-limited batch."""
        for batch_slice in iter_slices_by_bytes(texts, _BATCH_BYTES):
            yield cls(texts[batch_slice].to_pylist(), kind_table)

    def has(self, *kinds: int) -> np.ndarray:
        """Return a mask of the words that contain a character of any of the given kinds."""
        return (self.kinds & sum(1 << kind for kind in kinds)) != 0

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Lag ``values`` by one word, using zero for the first word of each text."""
        shifted = np.roll(values, 1)
        shifted[find_run_starts(self.text)] = 0
        return shifted

    def share(self, mask: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's words selected by ``mask``."""
        counts = np.bincount(self.text[mask], minlength=len(self.per_text))
        return counts / np.maximum(self.per_text, 1)

    def tally(self, *columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count each distinct 32-bit value per text. Return text indices, values and counts."""
        keys = np.sort(np.concatenate([self.text << 32 | values for values in columns]))
        starts = find_run_starts(keys)
        return (
            keys[starts] >> 32,
            keys[starts] & 0xFFFFFFFF,
            run_lengths(starts, len(keys)),
        )


class Labeller(NamedTuple):
    """A labelling function that thresholds a per-text defect score, ``fault``.

    Votes bad at or above ``bad_from`` and good below ``good_below``. Abstains between the
    thresholds and on texts with fewer than ``min_words`` words.
    """

    name: str
    fault: Callable[[Words], np.ndarray]
    good_below: float
    bad_from: float
    min_words: int = 10

    def vote(self, words: Words) -> np.ndarray:
        """Return one vote per text."""
        score = self.fault(words)
        cases = [
            words.per_text < self.min_words,
            score >= self.bad_from,
            score < self.good_below,
        ]
        return np.select(cases, [ABSTAIN, BAD, GOOD], ABSTAIN).astype(np.int8)


def build_character_kind_table() -> np.ndarray:
    """Build a lookup table from code point to character kind.

    Covers the Basic Multilingual Plane; higher code points are treated as symbols.
    """

    def classify(character: str) -> int:
        if character.isspace():
            return SPACE
        category = unicodedata.category(character)
        if category == "Lo":
            return CASELESS
        if category[0] in "LM":
            return CAPITAL if character.isupper() else LETTER
        if character.isdigit():
            return DIGIT
        if character in _SENTENCE_TERMINATORS:
            return FULL_STOP
        return PUNCTUATION if character in _PUNCTUATION else SYMBOL

    return np.array(
        [classify(chr(code_point)) for code_point in range(0x10000)], np.uint8
    )


def apply_labellers(words: Words, labellers: Sequence[Labeller]) -> np.ndarray:
    """Return a vote matrix with one row per text and one column per labeller."""
    return np.stack([labeller.vote(words) for labeller in labellers], axis=1)


def _find_word_boundaries(
    code_points: np.ndarray, kinds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word. The input must end with a space."""
    is_space = kinds == SPACE
    after_space = np.roll(is_space, 1)
    is_cjk = (
        (kinds == CASELESS)
        & (code_points >= _CJK_CODE_POINTS.start)
        & (code_points < _CJK_CODE_POINTS.stop)
    )
    is_start = is_cjk | (after_space & ~is_space)
    is_end = (is_cjk | is_space) & ~after_space
    return np.flatnonzero(is_start), np.flatnonzero(is_end)


def _split_long_words(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    chunk_counts = (ends - starts - 1) // MAX_WORD_LENGTH + 1
    starts = np.repeat(starts, chunk_counts) + MAX_WORD_LENGTH * expand_ranges(
        0, chunk_counts
    )
    return starts, np.minimum(starts + MAX_WORD_LENGTH, np.repeat(ends, chunk_counts))


def _symbol_ratio(words: Words) -> np.ndarray:
    return words.share(words.has(SYMBOL))


def _all_caps_ratio(words: Words) -> np.ndarray:
    return words.share(words.has(CAPITAL) & ~words.has(LETTER))


def _no_lower_case_ratio(words: Words) -> np.ndarray:
    return words.share(~words.has(LETTER, CASELESS))


def _non_function_word_ratio(words: Words) -> np.ndarray:
    return 1 - words.share(
        (words.length <= 3) & np.isin(words.last_kind, (LETTER, CASELESS))
    )


def _non_sentence_start_ratio(words: Words) -> np.ndarray:
    can_start_sentence = np.isin(words.first_kind, (CAPITAL, CASELESS))
    is_sentence_start = can_start_sentence & (
        words.previous(words.last_kind) == FULL_STOP
    )
    return 1 - words.share(
        is_sentence_start & (words.hash != words.previous(words.hash))
    )


def _adjacent_repeat_ratio(words: Words) -> np.ndarray:
    return words.share(words.hash == words.previous(words.hash))


def _alternating_repeat_ratio(words: Words) -> np.ndarray:
    return words.share(words.hash == words.previous(words.previous(words.hash)))


def _top_word_ratio(words: Words) -> np.ndarray:
    text_indices, _, counts = words.tally(words.hash)
    max_counts = np.zeros(len(words.per_text), np.int64)
    np.maximum.at(max_counts, text_indices, counts)
    return max_counts / np.maximum(words.per_text, 1)


def _duplicate_bigram_ratio(words: Words) -> np.ndarray:
    text_indices, _, _ = words.tally(
        words.previous(words.hash) * HASH_MULTIPLIER + words.hash
    )
    return 1 - np.bincount(text_indices, minlength=len(words.per_text)) / np.maximum(
        words.per_text, 1
    )


LABELLERS = (
    Labeller("symbols", _symbol_ratio, good_below=0.1, bad_from=0.25),
    Labeller("shouting", _all_caps_ratio, good_below=0.1, bad_from=0.4),
    Labeller("no_lower_case", _no_lower_case_ratio, good_below=0.15, bad_from=0.3),
    Labeller(
        "no_function_words",
        _non_function_word_ratio,
        good_below=0.82,
        bad_from=0.9,
        min_words=25,
    ),
    Labeller(
        "no_sentences",
        _non_sentence_start_ratio,
        good_below=0.97,
        bad_from=0.995,
        min_words=60,
    ),
    Labeller("stutter", _adjacent_repeat_ratio, good_below=0.1, bad_from=0.3),
    Labeller("echo", _alternating_repeat_ratio, good_below=0.1, bad_from=0.25),
    Labeller(
        "dominant_word", _top_word_ratio, good_below=0.12, bad_from=0.22, min_words=25
    ),
    Labeller("repeated_pairs", _duplicate_bigram_ratio, good_below=0.3, bad_from=0.6),
)
