"""Covering codes for 64-bit words, built as direct sums of perfect codes.

Every word is within the covering radius of exactly one codeword, its nearest anchor. If two words
are within Hamming distance d, each is within the radius plus d of the other's nearest anchor.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from pactmill.functions.matrices import expand_ranges
from pactmill.llm.batches import counts_to_offsets


class PerfectCode(NamedTuple):
    """A cyclic code whose Hamming balls of ``radius`` around the codewords partition all words."""

    length: int
    generator: int
    radius: int

    @property
    def check_bits(self) -> int:
        """Number of parity bits. ``2**check_bits`` words decode to each codeword."""
        return self.generator.bit_length() - 1

    def syndromes(self, words: np.ndarray) -> np.ndarray:
        """Return each word modulo the generator polynomial, which is zero for a codeword."""
        remainders = words.copy()
        for bit in reversed(range(self.check_bits, self.length)):
            remainders ^= (remainders >> bit) * np.uint64(
                self.generator << (bit - self.check_bits)
            )
        return remainders.astype(np.intp)


# The binary Golay code and two Hamming codes, defined by their generator polynomials.
GOLAY_23 = PerfectCode(23, 0b1010_1110_0011, 3)
HAMMING_15 = PerfectCode(15, 0b1_0011, 1)
HAMMING_63 = PerfectCode(63, 0b100_0011, 1)

# 2**12, 2**24 and 2**35 anchors, with a fan-out per word of about 22, 61 and 153 at distance 2.
_COARSE_TO_FINE = ((GOLAY_23,), (GOLAY_23, GOLAY_23), (GOLAY_23, GOLAY_23, HAMMING_15))


def blocks_for(words: int) -> Sequence[PerfectCode]:
    """Choose the lowest fan-out code with at least ``words`` anchors, falling back to the largest."""
    for blocks in _COARSE_TO_FINE:
        if words <= 1 << sum(block.length - block.check_bits for block in blocks):
            break
    return blocks


class _SyndromeTable:
    """Lookup table of all error patterns with Hamming weight up to the radius plus ``distance``.

    Patterns are sorted by syndrome and then by ``excess``, their weight beyond the radius.
    ``counts[syndrome, e]`` is the number of patterns with an excess of at most ``e``.
    """

    def __init__(self, code: PerfectCode, distance: int):
        by_weight = [np.zeros(1, np.uint64)]
        for _ in range(code.radius + distance):
            previous = by_weight[-1]
            extended = [
                previous[previous < 1 << bit] | 1 << bit for bit in range(code.length)
            ]
            by_weight.append(np.concatenate(extended))
        patterns = np.concatenate(by_weight)
        syndromes = code.syndromes(patterns)
        order = np.argsort(syndromes, kind="stable")
        self.patterns = patterns[order]
        self.excess = (
            np.maximum(np.bitwise_count(self.patterns), code.radius) - code.radius
        )
        histogram = np.zeros((1 << code.check_bits, distance + 1), np.int64)
        np.add.at(histogram, (syndromes[order], self.excess), 1)
        self.counts = histogram.cumsum(axis=1)
        self.first = counts_to_offsets(self.counts[:, -1])[:-1]


class CoveringCode:
    """A direct sum of perfect codes, packed from the lowest bit up. Unused anchor bits are zero."""

    def __init__(self, blocks: Sequence[PerfectCode], distance: int):
        self._blocks = blocks
        self._corrections = {
            block: _SyndromeTable(block, distance) for block in set(blocks)
        }
        self._distance = distance

    def homes(self, words: np.ndarray) -> np.ndarray:
        """Return the nearest anchor of each word."""
        anchors = np.zeros_like(words)
        for shift, bits, syndromes, table in self._split(words):
            anchors |= (bits ^ table.patterns[table.first[syndromes]]) << shift
        return anchors

    def within_reach(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of word indices and anchors within the radius plus the distance.

        The radius applies per block, while the distance budget is shared across blocks. This prunes
        only anchors that cannot be the nearest anchor of any word within the distance.
        """
        word_indices = np.arange(len(words))
        anchors = np.zeros_like(words)
        remaining_budget = np.full(len(words), self._distance, np.uint8)
        for shift, bits, syndromes, table in self._split(words):
            counts = table.counts[syndromes[word_indices], remaining_budget]
            pattern_indices = expand_ranges(
                table.first[syndromes[word_indices]], counts
            )
            word_indices = np.repeat(word_indices, counts)
            anchors = (
                np.repeat(anchors, counts)
                | (bits[word_indices] ^ table.patterns[pattern_indices]) << shift
            )
            remaining_budget = (
                np.repeat(remaining_budget, counts) - table.excess[pattern_indices]
            )
        return word_indices, anchors

    def _split(self, words: np.ndarray) -> Iterator[tuple]:
        """Yield the bit offset, word bits, syndromes and syndrome table for each block."""
        shift = 0
        for block in self._blocks:
            bits = (words >> shift) & ((1 << block.length) - 1)
            yield shift, bits, block.syndromes(bits), self._corrections[block]
            shift += block.length
