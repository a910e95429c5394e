"""Prefix-free parsing (Boucher et al., 2019), for sorting suffixes to a fixed depth.

A trigger is a byte window whose minimum rolling hash is at either end (a closed syncmer; Edgar,
2021). This depends only on the window, and any ``depth`` consecutive bytes contain at least one.
A phrase runs from just after the start of one trigger to the end of the next. Phrase suffixes that
include the final trigger contain no other, so none is a prefix of another. Corpus suffixes are
therefore ordered by phrase suffix, with ties broken by the parse suffixes that follow.

Only the first ``depth`` bytes of a parse suffix affect the order. A *context* is a phrase plus
those bytes. Contexts with different triggers share no suffix, so they can be sorted independently.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from pactmill.functions.matrices import expand_ranges, find_run_starts
from pactmill.llm.batches import counts_to_offsets, rolling_hashes

MIN_DEPTH = 10

_HASHED_BYTES = 5

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Contexts(NamedTuple):
    """Contexts stored as slices of ``data``. ``lead`` is the trigger's byte offset within each."""

    data: np.ndarray
    start: np.ndarray
    length: np.ndarray
    lead: np.ndarray

    @classmethod
    def from_arrow(cls, strings: pa.Array, lead: np.ndarray) -> "Contexts":
        """Build contexts from an Arrow binary array, which must not be sliced."""
        offsets = np.frombuffer(
            strings.buffers()[1], np.int32, len(strings) + 1
        ).astype(np.int64)
        data = np.frombuffer(strings.buffers()[2], np.uint8, offsets[-1])
        return cls(data, offsets[:-1], np.diff(offsets), lead.astype(np.int64))

    def to_arrow(self) -> pa.Array:
        """Return the bytes of each context as an Arrow binary array."""
        width = self.length.max(initial=1)
        content = _sliding_windows(self.data, width)[self.start][
            np.arange(width) < self.length[:, None]
        ]
        offsets = counts_to_offsets(self.length).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
        return pa.Array.from_buffers(pa.binary(), len(self.start), buffers)

    def take(self, indices: np.ndarray) -> "Contexts":
        """Return the contexts at the given indices."""
        return Contexts(
            self.data, self.start[indices], self.length[indices], self.lead[indices]
        )


class SuffixArray(NamedTuple):
    """Sorted corpus suffixes, each identified by a ``context`` index and a byte offset, ``skip``.

    ``runs`` holds the start of each run of suffixes that share their first ``depth`` bytes.
    """

    context: np.ndarray
    skip: np.ndarray
    runs: np.ndarray


def max_trigger_width(depth: int) -> int:
    """Return the largest trigger width that guarantees a trigger in every ``depth``-byte window."""
    return (depth + _HASHED_BYTES + 1) // 2


def parse(
    data: np.ndarray, offsets: np.ndarray, depth: int
) -> tuple[Contexts, np.ndarray]:
    """Parse the texts delimited by ``offsets``. Return the contexts and the text index of each.

    Every substring of ``depth`` bytes starts in the phrase of exactly one context.
    """
    triggers = _find_triggers(data, max_trigger_width(depth))
    text_indices = np.searchsorted(offsets, triggers, side="right") - 1
    start = np.maximum(np.append(0, triggers + 1)[:-1], offsets[text_indices])
    length = np.minimum(triggers + depth, offsets[text_indices + 1]) - start
    valid = np.flatnonzero(length >= depth)
    return (
        Contexts(data, start, length, triggers - start).take(valid),
        text_indices[valid],
    )


def hash_strings(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of the ``width`` bytes at each start. ``width`` must be at least 8."""
    words = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, width - 8, 8), width - 8]:
        hashes = (hashes ^ words[starts + offset]) * _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes


def sort_suffixes(contexts: Contexts, depth: int) -> SuffixArray:
    """Sort the corpus suffixes by combining the suffix arrays of the dictionary and the parse."""
    data, start, length, lead = contexts
    counts = length - depth + 1
    context_ids = np.repeat(np.arange(len(start)), counts)
    offsets = expand_ranges(0, counts)

    phrase_length = lead + max_trigger_width(depth)
    entries, phrase_ids = _rank_strings(data, start, phrase_length, depth)
    suffixes_per_phrase = np.zeros(len(entries), np.int64)
    np.maximum.at(suffixes_per_phrase, phrase_ids, counts)
    suffix_starts = expand_ranges(start[entries], suffixes_per_phrase)
    suffix_ends = np.repeat((start + phrase_length)[entries], suffixes_per_phrase)
    _, dictionary_rank = _rank_strings(
        data, suffix_starts, suffix_ends - suffix_starts, depth
    )
    _, parse_rank = _rank_strings(data, start + lead, length - lead, depth)

    phrase_suffix = (
        counts_to_offsets(suffixes_per_phrase)[phrase_ids[context_ids]] + offsets
    )
    order = np.argsort(
        dictionary_rank[phrase_suffix] * len(start) + parse_rank[context_ids]
    )
    context_ids = context_ids[order]
    offsets = offsets[order]
    prefixes = _sliding_windows(data, depth)[start[context_ids] + offsets]
    return SuffixArray(
        context_ids, offsets, find_run_starts(prefixes.view(f"S{depth}").ravel())
    )


def _find_triggers(data: np.ndarray, width: int) -> np.ndarray:
    hashes = rolling_hashes(data, _HASHED_BYTES)
    span = width - _HASHED_BYTES + 1
    minima, covered = hashes, 1
    while covered < span:
        step = min(covered, span - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return np.flatnonzero(
        (hashes[: len(minima)] == minima) | (hashes[span - 1 :] == minima)
    )


def _rank_strings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the distinct strings in sorted order, and each string's dense rank."""
    strings = _sliding_windows(data, width)[starts]
    strings *= np.arange(width) < lengths[:, None]
    return np.unique(
        strings.view(f"S{width}").ravel(), return_index=True, return_inverse=True
    )[1:]


def _sliding_windows(data: np.ndarray, width: int) -> np.ndarray:
    return sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)
