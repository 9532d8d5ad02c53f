"""A suffix array and wavelet tree for vectorized lookups of a block's next occurrence."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from foldwise.llm.words import sizes_to_offsets


class RepeatedBlocks(NamedTuple):
    """Block start positions, each with the suffix array range that contains its occurrences."""

    start: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def where(self, selector: np.ndarray) -> RepeatedBlocks:
        """Return the blocks selected by a boolean mask or an index array."""
        return RepeatedBlocks(*(column[selector] for column in self))


def build_suffix_array(
    symbols: np.ndarray,
) -> tuple[np.ndarray, Mapping[int, RepeatedBlocks]]:
    """Return the suffix array and the repeated aligned blocks of each power-of-two length.

    The last symbol must be unique. Prefix doubling (Larsson and Sadakane, 2007) re-sorts only the
    suffixes that are still tied, so text without long repeats needs only a few short passes.
    """
    n = len(symbols)
    suffix_array = np.arange(n)
    rank = np.empty(n, np.int64)
    blocks_by_length = {}
    slots, keys, length = np.arange(n), symbols, 1
    while len(slots):
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        suffixes = suffix_array[slots][sort_order]
        group_starts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
        group_sizes = np.diff(group_starts, append=len(keys))
        low = np.repeat(slots[group_starts], group_sizes)
        size = np.repeat(group_sizes, group_sizes)
        suffix_array[slots], rank[suffixes] = suffixes, low
        tied_indices = np.flatnonzero(size > 1)
        slots = slots[tied_indices]
        tied = RepeatedBlocks(suffixes, low, low + size).where(tied_indices)
        blocks_by_length[length] = tied.where(tied.start & (length - 1) == 0)
        keys = tied.low * n + rank[tied.start + length]
        length = 2 * length
    return suffix_array, blocks_by_length


class _RankBitVector(NamedTuple):
    """One bit per value, packed into 64-bit words, with the count of ones before each word."""

    words: np.ndarray
    before: np.ndarray
    n_zeros: int

    def children(self, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map ranges to their 0-bit and 1-bit child ranges in the next level."""
        word_index = ranges >> 6
        mask = (np.uint64(1) << (ranges & 63).view(np.uint64)) - np.uint64(1)
        ones = self.before[word_index] + np.bitwise_count(self.words[word_index] & mask)
        return ranges - ones, self.n_zeros + ones


@dataclass(frozen=True)
class WaveletTree:
    """A wavelet tree over a permutation, with one level per bit and each level's nodes concatenated.

    The layout follows Claude and Navarro, "The Wavelet Matrix" (2012).
    """

    levels: Sequence[_RankBitVector]
    size: int

    @classmethod
    def of(cls, values: np.ndarray) -> WaveletTree:
        """Build the tree from a permutation of ``range(len(values))``."""
        levels, size = [], len(values)
        values = values.astype(np.min_scalar_type(size))
        for bit in reversed(range(size.bit_length())):
            is_one = values & (1 << bit) != 0
            padded = np.append(is_one, np.zeros(64 - size % 64, bool))
            words = np.packbits(padded, bitorder="little").view("<u8")
            ones_before = sizes_to_offsets(np.bitwise_count(words))
            levels.append(_RankBitVector(words, ones_before, size - ones_before[-1]))
            values = np.concatenate([values.compress(~is_one), values.compress(is_one)])
        return cls(levels, size)

    def successor(
        self, low: np.ndarray, high: np.ndarray, min_value: np.ndarray
    ) -> np.ndarray:
        """Return the smallest value >= ``min_value`` at positions ``[low, high)``, or ``size`` if none."""
        min_value = np.minimum(min_value, self.size)
        ranges = np.stack([low, high])
        n_smaller = 0
        for bit, level in zip(reversed(range(len(self.levels))), self.levels):
            (zeros, ones), is_one = level.children(ranges), min_value >> bit & 1
            n_smaller += is_one * (zeros[1] - zeros[0])
            ranges = np.where(is_one, ones, zeros)

        exists = n_smaller < high - low
        ranges = np.stack([low, high])
        value = 0
        for level in self.levels:
            zeros, ones = level.children(ranges)
            is_one = n_smaller >= zeros[1] - zeros[0]
            n_smaller -= is_one * (zeros[1] - zeros[0])
            ranges = np.where(is_one, ones, zeros)
            value = 2 * value + is_one
        return np.where(exists, value, self.size)
