"""Approximate passage matching using the q-gram lemma (Rasmussen, Stoye and Myers, 2006).

An edit changes at most q of a passage's q-grams. If a passage of n characters occurs with at most
k edits, at least n + 1 - (k + 1) * q of its q-grams match, on at most k + 1 adjacent diagonals.
Shared q-grams are counted in overlapping bands of diagonals, and only the bands that reach this
threshold are aligned. The filter has no false negatives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from pactmill.functions.matrices import expand_ranges, find_run_starts
from pactmill.llm.batches import (
    to_code_points,
    counts_to_offsets,
    rolling_hashes,
    run_lengths,
)

_SPACE = ord(" ")
_HITS_AT_ONCE = 1 << 20
_BAND_BATCH_SIZE = 1 << 13
_SLOTS_PER_GRAM = 8


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching benchmark text in a document.

    Matching is case-insensitive, and each run of non-alphanumeric characters becomes one space.
    Items are split into passages of ``passage_chars`` with 50% overlap. A shorter item is a single
    passage, and items under ``min_chars`` are skipped as too generic. A match allows edits in up to
    ``edit_rate`` of a passage's characters, capped so one q-gram of ``gram_chars`` stays intact.
    """

    passage_chars: int = 80
    min_chars: int = 24
    edit_rate: float = 0.1
    gram_chars: int = 8

    def __post_init__(self):
        if (
            not 1 <= self.gram_chars <= self.min_chars <= self.passage_chars
            or self.edit_rate < 0
        ):
            raise ValueError(
                "need 1 <= gram_chars <= min_chars <= passage_chars, edit_rate >= 0"
            )

    def budget(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage length."""
        edits_by_rate = np.floor(np.multiply(length, self.edit_rate) + 1e-9).astype(
            np.int64
        )
        return np.minimum(edits_by_rate, length // self.gram_chars - 1)


class PassageIndex:
    """An inverted q-gram index over the passages of benchmark items."""

    def __init__(self, items: Sequence[bytes], rule: MatchRule):
        self._rule = rule
        self._folding = _build_case_folding_table()
        self._stride = max(int(rule.budget(rule.passage_chars)), 1)
        # Padding between texts, wide enough that no band can span two of them.
        self._reach = rule.passage_chars + 3 * self._stride
        self._characters, item_starts, item_lengths, _ = self._fold(items)
        self._cut_passages(item_starts, item_lengths)
        self._index_grams()

    def search(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, dict]:
        """Return text indices, item indices and match statistics for pairs that share a passage."""
        characters, text_starts, text_lengths, source_positions = self._fold(texts)
        matches = [np.empty((3, 0), np.int64)]
        for passages, diagonals in self._promising_bands(characters):
            for batch_start in range(0, len(passages), _BAND_BATCH_SIZE):
                batch = slice(batch_start, batch_start + _BAND_BATCH_SIZE)
                matches.append(
                    self._align(characters, passages[batch], diagonals[batch])
                )
        passages, ends, edits = np.concatenate(matches, axis=1)

        rows = np.searchsorted(text_starts, ends) - 1
        order = np.lexsort((passages, rows))
        rows = rows[order]
        passages = passages[order]
        edits = edits[order]
        ends = np.minimum(ends[order] - text_starts[rows], text_lengths[rows])
        starts = np.maximum(ends - self._lengths[passages], 0)
        text_offsets = counts_to_offsets(text_lengths)[rows]

        items = self._items[passages]
        pairs = find_run_starts(rows, items)
        distinct = find_run_starts(rows, passages)
        stats = {
            "passages_found": run_lengths(
                np.searchsorted(distinct, pairs), len(distinct)
            ),
            "passages": self._passages_per_item[items[pairs]],
            "fewest_edits": np.minimum.reduceat(edits, pairs),
            "start": np.minimum.reduceat(
                source_positions[text_offsets + starts], pairs
            ),
            "end": np.maximum.reduceat(
                source_positions[text_offsets + ends - 1] + 1, pairs
            ),
        }
        return (
            rows[pairs],
            items[pairs],
            {k: v.astype(np.int32) for k, v in stats.items()},
        )

    def _fold(self, texts: Sequence[bytes]) -> tuple[np.ndarray, ...]:
        """Normalise texts and concatenate them with zero padding around each.

        Also returns each text's start and length, and each character's offset in its source text.
        """
        code_points, starts = to_code_points(texts)
        folded = self._folding[code_points]
        keep_mask = folded != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        positions = np.flatnonzero(keep_mask)
        lengths = run_lengths(np.searchsorted(positions, starts), len(positions))
        # Every text that contains a word now has exactly one trailing space; strip it.
        positions = np.delete(positions, np.cumsum(lengths)[lengths > 0] - 1)
        lengths = np.maximum(lengths - 1, 0)

        offsets = counts_to_offsets(lengths + self._reach) + self._reach
        characters = np.zeros(offsets[-1], np.uint32)
        characters[expand_ranges(offsets[:-1], lengths)] = folded[positions]
        return characters, offsets[:-1], lengths, positions - np.repeat(starts, lengths)

    def _cut_passages(self, item_starts: np.ndarray, item_lengths: np.ndarray) -> None:
        rule = self._rule
        step = max(rule.passage_chars // 2, 1)
        last_start = np.maximum(item_lengths - rule.passage_chars, 0)
        counts = np.where(item_lengths >= rule.min_chars, -(-last_start // step) + 1, 0)
        self._passages_per_item = counts
        self._items = np.repeat(np.arange(len(counts)), counts)
        offsets = np.minimum(expand_ranges(0, counts) * step, last_start[self._items])
        self._starts = item_starts[self._items] + offsets
        self._lengths = np.minimum(item_lengths, rule.passage_chars)[self._items]
        self._budgets = rule.budget(self._lengths)
        self._grams_needed = self._lengths + 1 - (self._budgets + 1) * rule.gram_chars

    def _index_grams(self) -> None:
        """Build posting lists keyed by q-gram hash. Collisions can only cause false positives."""
        counts = self._lengths - self._rule.gram_chars + 1
        slot_bits = max(int(counts.sum() * _SLOTS_PER_GRAM).bit_length() - 1, 1)
        self._slot_shift = 32 - slot_bits
        slots = self._slots(self._characters)[expand_ranges(self._starts, counts)]
        # Adding a text position and dividing by the stride turns a posting into (passage, cell).
        passages = np.repeat(np.arange(len(counts)), counts)
        postings = (passages << 32) * self._stride - expand_ranges(0, counts)
        order = np.argsort(slots)
        list_starts = find_run_starts(slots[order])
        self._postings = postings[order]
        self._list_edges = np.append(list_starts, len(order))
        self._list_of_slot = np.full(1 << slot_bits, -1, np.int32)
        self._list_of_slot[slots[order[list_starts]]] = np.arange(len(list_starts))

    def _slots(self, characters: np.ndarray) -> np.ndarray:
        return rolling_hashes(characters, self._rule.gram_chars) >> self._slot_shift

    def _promising_bands(
        self, characters: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the passage and lowest diagonal of each band that meets the q-gram threshold.

        A band is two adjacent cells of diagonals, so each cell belongs to two bands.
        """
        for cells in self._hit_cells(characters):
            run_starts = find_run_starts(cells)
            hit_counts = run_lengths(run_starts, len(cells))
            cells = cells[run_starts]
            hit_counts[:-1] += hit_counts[1:] * (cells[1:] == cells[:-1] + 1)
            cells = cells[hit_counts >= self._grams_needed[cells >> 32]]
            yield cells >> 32, (cells & 0xFFFFFFFF) * self._stride

    def _hit_cells(self, characters: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the sorted cells of all shared q-grams, in overlapping batches of bounded size."""
        list_ids = self._list_of_slot[self._slots(characters)]
        positions = np.flatnonzero((list_ids >= 0) & (characters[: len(list_ids)] != 0))
        list_ids = list_ids[positions]
        list_starts = self._list_edges[list_ids]
        counts = self._list_edges[list_ids + 1] - list_starts
        batch_starts = find_run_starts(np.cumsum(counts) // _HITS_AT_ONCE)
        for start, size in zip(batch_starts, run_lengths(batch_starts, len(positions))):
            stop = np.searchsorted(positions, positions[start + size - 1] + self._reach)
            batch = slice(start, stop)
            hits = self._postings[expand_ranges(list_starts[batch], counts[batch])]
            hits += np.repeat(positions[batch], counts[batch])
            yield np.sort(hits // self._stride)

    def _align(
        self, characters: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Run banded alignment and return passage, end and edits for matches within budget.

        Vectorised across bands, one passage character at a time. An alignment may start one cell
        below the band, since its first diagonals need not contain a hit.
        """
        band_offsets = np.arange(3 * self._stride, dtype=np.int32)[:, None]
        min_diagonals = diagonals - self._stride
        lengths = self._lengths[passages]
        text = characters.take(
            min_diagonals + np.arange(self._reach)[:, None], mode="clip"
        )
        costs = np.zeros((len(band_offsets), len(passages)), np.int32)
        for pos in range(lengths.max(initial=0)):
            expected_chars = self._characters[self._starts[passages] + pos]
            next_costs = costs + (text[pos : pos + len(band_offsets)] != expected_chars)
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            next_costs = np.minimum.accumulate(next_costs - band_offsets) + band_offsets
            costs = np.where(pos < lengths, next_costs, costs)
        edits = costs.min(axis=0)
        ends = min_diagonals + costs.argmin(axis=0) + lengths
        return np.stack([passages, ends, edits])[:, edits <= self._budgets[passages]]


def _build_case_folding_table() -> np.ndarray:
    """Build a lookup table that lowercases letters and maps non-alphanumerics to a space.

    Code points beyond the first two Unicode planes are left unchanged.
    """
    table = np.arange(0x110000, dtype=np.uint32)
    low_planes = table[:0x20000]
    characters = low_planes.view("U1")
    upper_indices = np.flatnonzero(np.strings.isupper(characters))
    low_planes[~np.strings.isalnum(characters)] = _SPACE
    low_planes[upper_indices] = [
        ord(chr(point).lower()[0]) for point in low_planes[upper_indices]
    ]
    return table
