"""Weighted word shingles and their DartMinHash signatures (Christiani, 2020).

Each element defines a weight-rank plane filled with pseudorandom points ("darts") at unit density.
A dart hits a weighted set if it lies below its element's weight. Each dart is hashed to a signature
position, and each position keeps its lowest-ranked hit. Two signatures match at a position with
probability equal to the weighted Jaccard similarity of their sets. Only the lowest-ranked darts are
generated, so a signature of length ``k`` takes about ``k log k + elements`` steps rather than
``k * elements``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa

from foldwise.llm.words import TokenizedTexts, expand_sizes, sizes_to_offsets
from foldwise.operators.batches import splitmix64

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(18)])
_DARTS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class WeightedSets:
    """A batch of weighted sets as parallel arrays of set index, element and positive weight."""

    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray
    count: int

    @classmethod
    def of_shingles(cls, texts: pa.Array, shingle_size: int) -> WeightedSets:
        """Build each text's set of lowercase word shingles, weighted by frequency in that text.

        A text with fewer than ``shingle_size`` words yields a single shingle of all its words,
        which may be empty.
        """
        words = TokenizedTexts.split_any_script(texts).lower()
        hashes = np.append(words.hashes(), np.zeros(shingle_size, np.uint64))
        shingle_counts = np.maximum(words.sizes - shingle_size + 1, 1)
        set_ids, positions = expand_sizes(shingle_counts)
        starts = words.offsets[set_ids] + positions
        text_ends = words.offsets[set_ids + 1]
        shingles = np.zeros(len(set_ids), np.uint64)
        for offset in range(shingle_size):
            shingles = splitmix64(
                shingles ^ hashes[starts + offset] * (starts + offset < text_ends)
            )

        set_offsets = sizes_to_offsets(shingle_counts)[:-1]
        for text_shingles in np.split(shingles, set_offsets[1:]):
            text_shingles.sort()
        is_first = shingles != np.roll(shingles, 1)
        is_first[set_offsets] = True
        unique_idx = np.flatnonzero(is_first)
        weights = np.diff(unique_idx, append=len(shingles))
        return cls(set_ids[unique_idx], shingles[unique_idx], weights, len(texts))

    @property
    def totals(self) -> np.ndarray:
        """The total weight of each set."""
        return np.bincount(self.owners, self.weights, self.count)

    def units(self) -> tuple[np.ndarray, np.ndarray]:
        """Expand integer weights into one set index and hash per unit of weight.

        The number of hashes two sets share is the size of their weighted intersection.
        """
        rows, occurrence_idx = expand_sizes(self.weights)
        return self.owners[rows], self.elements[rows].view(np.int64) + occurrence_idx


def _hash_to_unit_interval(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 11) * 2.0**-53


def generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the element index, rank and hash of darts below each element's weight and rank limit.

    Both axes are split into intervals of doubling length. Each resulting region is divided into
    unit-area cells, each with a Poisson-distributed number of darts. Only cells within the bounds
    are visited.
    """
    for nu in count():
        min_weight = 2.0**nu - 1
        active = np.flatnonzero(weights > min_weight)
        if not len(active):
            return
        for rho in count():
            min_rank = 2.0**rho - 1
            active = active[rank_limits[active] > min_rank]
            if not len(active):
                break
            height = 2.0 ** (nu - rho)
            width = 2.0 ** (rho - nu)
            num_rows = np.minimum(
                np.ceil((weights[active] - min_weight) / height), 2**rho
            )
            num_columns = np.minimum(
                np.ceil((rank_limits[active] - min_rank) / width), 2**nu
            )
            element_idx, grid_position = expand_sizes(
                (num_rows * num_columns).astype(np.int64)
            )
            row, column = np.divmod(
                grid_position, num_columns.astype(np.int64)[element_idx]
            )
            element_idx = active[element_idx]

            cell_keys = ((row << nu | column) << 16 | nu << 8 | rho).view(np.uint64)
            cell_hashes = splitmix64(splitmix64(elements[element_idx]) ^ cell_keys)
            cell_idx, dart_idx = expand_sizes(
                np.searchsorted(_POISSON_CDF, _hash_to_unit_interval(cell_hashes))
            )
            darts = splitmix64(cell_hashes[cell_idx] + dart_idx.view(np.uint64))
            element_idx = element_idx[cell_idx]
            ranks = (
                min_rank + (column[cell_idx] + _hash_to_unit_interval(darts)) * width
            )
            below_limit = np.flatnonzero(ranks < rank_limits[element_idx])
            darts = splitmix64(darts[below_limit])
            element_idx = element_idx[below_limit]
            is_hit = (
                min_weight
                + (row[cell_idx[below_limit]] + _hash_to_unit_interval(darts)) * height
                < weights[element_idx]
            )
            yield element_idx[is_hit], ranks[below_limit[is_hit]], splitmix64(
                darts[is_hit]
            )


def compute_signatures(sets: WeightedSets, length: int) -> np.ndarray:
    """Return the hash of the lowest-ranked dart per set and position, or 0 for an empty set."""
    total_weights = sets.totals
    min_ranks = np.full(sets.count * length, np.inf)
    signatures = np.zeros(sets.count * length, np.uint64)
    pending_sets = np.flatnonzero(total_weights)
    expected_darts = length * (math.log(length) + 2)
    while len(pending_sets):
        for batch in np.array_split(
            pending_sets, len(pending_sets) * expected_darts // _DARTS_PER_BATCH + 1
        ):
            rows = np.flatnonzero(np.isin(sets.owners, batch, kind="table"))
            set_ids = sets.owners[rows]
            rank_limits = expected_darts / total_weights[set_ids]
            for element_idx, ranks, darts in generate_darts(
                sets.elements[rows], sets.weights[rows], rank_limits
            ):
                flat_idx = set_ids[element_idx] * length + (darts % length).view(
                    np.int64
                )
                np.minimum.at(min_ranks, flat_idx, ranks)
                is_min_rank = ranks == min_ranks[flat_idx]
                signatures[flat_idx[is_min_rank]] = darts[is_min_rank]
        # Retry sets that still have an empty signature position, doubling the rank limit.
        pending_sets = pending_sets[
            np.isinf(min_ranks.reshape(-1, length)[pending_sets]).any(axis=1)
        ]
        expected_darts *= 2
    return signatures.reshape(-1, length)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands and return one hash per band."""
    return signatures.reshape(len(signatures), num_bands, -1).sum(axis=2).view(np.int64)
