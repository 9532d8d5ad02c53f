"""Vectorized Smith-Waterman alignment of word hash sequences."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from foldwise.operators.batches import runs

MATCH, MISMATCH, GAP = 2, -1, -1

_START_BITS = 32
_MAX_CELLS_PER_BATCH = 1 << 14
# Pairs are bucketed by length. Lengths within a bucket differ by less than this factor.
_LENGTH_BUCKET_RATIO = 1.4


def align(
    item: np.ndarray, passage: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the score of the best local alignment and its start and end in ``passage``.

    2-D inputs hold one pair per row. Each dynamic programming cell packs the score into its high
    bits and the start offset into its low bits, so only one row is kept in memory. Ties are broken
    by the latest start, then by the first end found.
    """
    scale = 1 << _START_BITS
    zero_score_row = np.arange(passage.shape[-1] + 1)
    best = end = np.zeros(passage.shape[:-1], np.int64)
    gap_penalties = zero_score_row * GAP * scale
    row = best[..., None] + zero_score_row
    for word in item.T:
        diagonal = row[..., :-1] + np.where(
            passage == word[..., None], MATCH * scale, MISMATCH * scale
        )
        row = np.maximum(zero_score_row, row + GAP * scale)
        np.maximum(row[..., 1:], diagonal, out=row[..., 1:])
        row = np.maximum.accumulate(row - gap_penalties, axis=-1) + gap_penalties
        row_max = row.max(axis=-1)
        best, end = np.maximum(row_max, best), np.where(
            row_max > best, row.argmax(axis=-1), end
        )
    return *divmod(best, scale), end


def align_pairs(items: pa.Array, passages: pa.Array) -> pa.Array:
    """Align two columns of non-empty word lists row by row and return ``score, start, end``."""
    lengths = [column.value_lengths().to_numpy() for column in (items, passages)]
    item_bucket, passage_bucket = (
        np.log(lengths) / np.log(_LENGTH_BUCKET_RATIO)
    ).astype(np.int64)
    results = np.zeros((3, len(items)), np.int64)
    for _, bucket_rows in runs(item_bucket << 32 | passage_bucket):
        batch_size = max(_MAX_CELLS_PER_BATCH // lengths[1][bucket_rows].max(), 1)
        for rows in np.split(
            bucket_rows, range(batch_size, len(bucket_rows), batch_size)
        ):
            results[:, rows] = align(
                _pad_to_matrix(items.take(rows), 0),
                _pad_to_matrix(passages.take(rows), 1),
            )
    return pa.StructArray.from_arrays(results, ["score", "start", "end"])


def _pad_to_matrix(sequences: pa.Array, pad_value: int) -> np.ndarray:
    lengths = sequences.value_lengths().to_numpy()
    matrix = np.full((len(sequences), lengths.max()), pad_value)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = sequences.flatten().to_numpy()
    return matrix
