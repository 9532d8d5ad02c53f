"""Split benchmark items into searchable pieces and select their seeds.

A *strong* seed is a contiguous word n-gram. A *weak* seed may skip words in either the item or the
document, so it tolerates regularly spaced edits that leave no n-gram intact. Weak seeds have
negative hashes, and a candidate match requires either one strong hit or two weak hits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwise.llm.alignment import MATCH
from foldwise.operators.batches import splitmix64

# Text shared by more than this many items is aligned once for all of them.
MAX_RARE_ITEMS = 8

_WEAK_FLAG = np.uint64(1 << 63)
_TIER_LIMITS = MAX_RARE_ITEMS ** np.arange(1, 20)

SeedShape = tuple[int, ...]


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for seed selection and leak thresholds.

    A seed is an n-gram of ``seed_words`` words with probability at most ``2 ** -seed_bits``. An
    item's top ``min_seeds`` n-grams are also seeds, as is the top n-gram in every window of
    ``min_words`` words, so exact copies of spans made of common words are still detected. N-grams
    are ranked by roughly how many items share them (fewest first), then by rarity. An item shorter
    than a seed is matched as a whole. It can match anywhere in a text if it is as rare as a seed or
    is not expected to occur twice in the corpus; otherwise it must match the entire text.

    An alignment is a leak if it scores at least as high as an exact copy of a ``min_similarity``
    fraction of the item. That length is capped at ``enough_words`` words, but is at least
    ``min_words`` words, or the whole item if it is shorter.

    Text longer than ``segment_words`` words is split into segments of that length with 50% overlap,
    which keeps the cost linear in the text length.
    """

    seed_words: int = 3
    seed_bits: float = 24
    min_seeds: int = 3
    min_similarity: float = 0.4
    min_words: int = 8
    enough_words: int = 13
    segment_words: int = 512

    @property
    def shapes(self) -> tuple[SeedShape, SeedShape, SeedShape]:
        """Word offsets per seed shape: contiguous, gap before the last word, every other word."""
        n = self.seed_words
        return tuple(range(n)), (*range(n - 1), n), tuple(range(0, 2 * n, 2))

    def is_leak(self, score: Column, item_words: Column) -> Column:
        """Return whether ``score`` meets the leak threshold for an item of ``item_words`` words."""
        required_words = F.least(
            item_words * self.min_similarity, F.lit(self.enough_words)
        )
        return score >= MATCH * F.least(
            item_words, F.greatest(required_words, F.lit(self.min_words))
        )


def _slice_by_shape(values: np.ndarray, shape: Sequence[int]) -> list[np.ndarray]:
    return [values[offset:][: max(len(values) - shape[-1], 0)] for offset in shape]


def hash_ngrams(
    words: np.ndarray, shape: Sequence[int], is_weak: bool = False
) -> np.ndarray:
    """Hash the n-gram with word offsets ``shape`` at every valid start position."""
    combined, *remaining = _slice_by_shape(words, shape)
    for column in remaining:
        combined = splitmix64(combined) ^ column
    return ~combined | _WEAK_FLAG if is_weak else combined & ~_WEAK_FLAG


def mark_as_whole_text(ngrams: np.ndarray) -> np.ndarray:
    """Rehash strong n-grams so that they match only when they span an entire text."""
    return splitmix64(ngrams) & ~_WEAK_FLAG


def pieces(
    words: np.ndarray,
    bits: np.ndarray,
    item_counts: np.ndarray,
    corpus_bits: float,
    config: ContaminationConfig,
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield ``(start, end, seeds)`` for each piece of one item.

    ``bits`` is each word's surprisal (NaN if it is not in the corpus), and ``item_counts`` is the
    number of items containing each n-gram. An n-gram's frequency *tier* is the number of powers of
    ``MAX_RARE_ITEMS`` below that count, and it seeds the surrounding span that contains no lower
    tier. N-grams from a shared prompt therefore seed only the prompt, while item-specific n-grams
    seed the whole item. The top-ranked n-gram of an exact copy has the lowest tier in that copy, so
    its piece covers the entire copy.
    """
    n, contiguous = len(words), config.shapes[0]
    if n < len(contiguous):
        item_hash = hash_ngrams(words, range(n))
        is_rare = bits.sum().round(6) >= round(min(config.seed_bits, corpus_bits), 6)
        yield 0, n, item_hash if is_rare else mark_as_whole_text(item_hash)
        return

    tiers = np.searchsorted(_TIER_LIMITS, item_counts)
    seeds = []
    for shape, is_weak in [
        (contiguous, False),
        *((weak_shape, True) for weak_shape in config.shapes if weak_shape[-1] < n),
    ]:
        surprisal = sum(_slice_by_shape(bits, shape)).round(6)
        positions = np.flatnonzero(surprisal >= config.seed_bits)
        if not is_weak:
            positions = np.union1d(
                positions, _select_seed_positions(surprisal, tiers, config)
            )
        seed_tiers = np.min(
            _slice_by_shape(tiers, range(shape[-1] - contiguous[-1] + 1)), axis=0
        )
        seeds.append(
            (
                positions,
                positions + shape[-1],
                seed_tiers[positions],
                hash_ngrams(words, shape, is_weak)[positions],
            )
        )
    columns = list(map(np.concatenate, zip(*seeds)))
    first_pos, last_pos, seed_tiers, seed_hashes = (
        column[np.argsort(columns[0])] for column in columns
    )

    for tier in np.unique(seed_tiers):
        boundaries = np.flatnonzero(np.diff(tiers >= tier, prepend=False, append=False))
        for span_start, span_end in boundaries.reshape(-1, 2) + (0, contiguous[-1]):
            for start, end in _overlapping_segments(
                span_start, span_end, config.segment_words
            ):
                in_segment = slice(*np.searchsorted(first_pos, [start, end]))
                piece_seeds = seed_hashes[in_segment][
                    (last_pos[in_segment] < end) & (seed_tiers[in_segment] == tier)
                ]
                if len(piece_seeds) and end - start >= min(config.min_words, n):
                    yield start, end, piece_seeds


def _select_seed_positions(
    surprisal: np.ndarray, tiers: np.ndarray, config: ContaminationConfig
) -> np.ndarray:
    """Return the positions of the top-ranked n-grams in the item and in each sliding window.

    N-grams containing an out-of-vocabulary word are excluded.
    """
    is_oov = np.isnan(surprisal)
    order = np.lexsort((-surprisal, tiers, is_oov))
    window_size = np.clip(config.min_words - config.seed_words + 1, 1, len(order))
    best_ranks = sliding_window_view(np.argsort(order), window_size).min(axis=1)
    is_valid_window = ~sliding_window_view(is_oov, window_size).any(axis=1)
    positions = np.append(order[: config.min_seeds], order[best_ranks[is_valid_window]])
    return positions[~is_oov[positions]]


def _overlapping_segments(start: int, end: int, length: int) -> list[tuple[int, int]]:
    """Split a range into segments of ``length`` with 50% overlap, or one segment if shorter."""
    last_start = max(end - length, start)
    return [
        (offset, min(offset + length, end))
        for offset in [*range(start, last_start, length // 2), last_start]
    ]
