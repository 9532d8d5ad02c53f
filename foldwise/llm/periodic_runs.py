"""Detect periodic runs (tandem repeats) of words, as found in spam and looping generated text.

The search uses internal pattern matching (Kociumaka, Radoszewski, Rytter and Waleń, 2015). A run
with a period between ``b`` and ``2b``, where ``b`` is a power of two, contains an aligned block of
``b`` words that recurs one period later. Each such block's occurrences in the next window are found
with range successor queries on a wavelet tree over the suffix array. They form an arithmetic
progression, which leaves at most four candidate periods regardless of its length. Adjacent blocks
with the same candidate period are chained, and only the ends of a chain are extended word by word.

The algorithm is exact and takes ``O(n log² n)`` time and ``O(n)`` memory for ``n`` words.
Texts are independent, so no shuffle is needed; each task indexes short texts in batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.documents import sanitized_text
from foldwise.llm.suffixes import RepeatedBlocks, WaveletTree, build_suffix_array
from foldwise.llm.words import WHITESPACE_CHARS, TokenizedTexts, let, make_text_udf

_RUNS_SCHEMA = "array<struct<start: bigint, length: bigint, period: bigint>>"


@dataclass(frozen=True)
class RunConfig:
    """Thresholds for run detection.

    A run spans at least ``min_words`` words and at least ``min_repeats`` times its smallest period.
    Words one period apart are identical, and the run cannot be extended in either direction.
    """

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_repeats < 3:
            raise ValueError(
                "a run needs three periods, so that it holds an aligned block twice"
            )

    @property
    def smallest_block(self) -> int:
        """The largest block length such that even the shortest run repeats an aligned block."""
        return 1 << (max(self.min_words // 3, 1).bit_length() - 1)


def _common_extension_length(
    symbols: np.ndarray, a: np.ndarray, b: np.ndarray, limit: int
) -> np.ndarray:
    """Count matching symbols from ``a`` and ``b`` onward, or before them if ``limit`` is negative."""
    offsets = np.arange(limit) if limit > 0 else ~np.arange(-limit)
    window_a, window_b = (
        symbols.take(starts[:, None] + offsets, mode="clip") for starts in (a, b)
    )
    mismatches = window_a != window_b
    return np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), abs(limit))


def _find_block_recurrences(
    symbols: np.ndarray,
    tree: WaveletTree,
    blocks: RepeatedBlocks,
    length: int,
    shifts: range,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield block starts and the positions within ``shifts`` where they recur at a candidate period."""
    window_end = np.minimum(blocks.start + shifts.stop, tree.size)
    first = tree.successor(blocks.low, blocks.high, blocks.start + shifts.start)
    found = first < window_end
    (start, low, high), first, window_end = (
        blocks.where(found),
        first[found],
        window_end[found],
    )
    yield start, first
    second = tree.successor(low, high, first + 1)
    found = second < window_end
    yield start[found], second[found]

    # With more occurrences, the block is itself periodic, with their spacing as its period. A longer
    # period must then align one end of the block's periodic region with the same end of the
    # occurrences' periodic region.
    found &= 2 * (second - first) <= length
    start, first, window_end, spacing = (
        arr[found] for arr in (start, first, window_end, second - first)
    )
    for direction in (1, -1):
        block_extent = _common_extension_length(
            symbols, start, start + spacing, direction * 4 * length
        )
        match_extent = _common_extension_length(
            symbols, first, first + spacing, direction * 4 * length
        )
        match_start = first + direction * (match_extent - block_extent)
        found = (first < match_start) & (match_start < window_end)
        found &= _common_extension_length(symbols, start, match_start, length) == length
        yield start[found], match_start[found]


def _extend_block_chains(
    symbols: np.ndarray, start: np.ndarray, match_start: np.ndarray, length: int
) -> np.ndarray:
    """Chain recurring blocks, extend each chain at both ends, and return (start, end, period) rows."""
    stride = len(symbols) + length
    keys = np.unique((match_start - start) * stride + start)
    period, chain_start = np.divmod(
        keys[np.diff(keys, prepend=-stride) != length], stride
    )
    chain_end = keys[np.diff(keys, append=-stride) != length] % stride + length
    left_ext = _common_extension_length(
        symbols, chain_start, chain_start + period, -length
    )
    right_ext = _common_extension_length(symbols, chain_end, chain_end + period, length)
    # Every block of a run recurs at the run's smallest period, so an incomplete chain must have a
    # different period and can be dropped.
    is_maximal = np.maximum(left_ext, right_ext) < length
    return np.column_stack(
        [chain_start - left_ext, chain_end + right_ext + period, period]
    )[is_maximal]


def find_runs(symbols: np.ndarray, config: RunConfig) -> np.ndarray:
    """Return the runs as (start, end, period) rows, sorted by start and period.

    The first and last symbols must be unique.
    """
    suffix_array, blocks_by_length = build_suffix_array(symbols)
    tree = WaveletTree.of(suffix_array)
    candidates = [np.zeros((0, 3), np.int64)]
    for length, blocks in blocks_by_length.items():
        windows = [range(length, 2 * length)] if length >= config.smallest_block else []
        windows += [range(1, length)] if length == config.smallest_block else []
        for shifts in windows:
            pairs = _find_block_recurrences(symbols, tree, blocks, length, shifts)
            candidates.append(
                _extend_block_chains(symbols, *map(np.concatenate, zip(*pairs)), length)
            )
    runs = np.concatenate(candidates)
    start, end, period = runs.T
    runs = runs[
        end - start >= np.maximum(config.min_words, config.min_repeats * period)
    ]
    runs = np.unique(runs, axis=0)
    runs = runs[np.diff(runs[:, :2], axis=0, prepend=-1).any(axis=1)]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def find_runs_in_texts(texts: pa.Array, config: RunConfig = RunConfig()) -> pa.Array:
    """Return the runs in each text.

    Each text is encoded with its own symbol range and enclosed by two unique separators.
    """
    words = TokenizedTexts.split(texts)
    text_ids = np.arange(len(texts) + 1)
    symbols = words.codes + np.repeat(
        text_ids[:-1] * len(words.vocabulary), words.sizes
    )
    start, end, period = find_runs(
        np.insert(symbols, words.offsets, ~text_ids), config
    ).T.copy()
    separators = words.offsets + text_ids
    offsets = np.searchsorted(start, separators)
    text_start = np.repeat(separators[:-1] + 1, np.diff(offsets))
    columns = {"start": start - text_start, "length": end - start, "period": period}
    runs = pa.StructArray.from_arrays(list(columns.values()), list(columns))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), runs)


def with_runs(docs: DataFrame, config: RunConfig = RunConfig()) -> DataFrame:
    """Add a ``runs`` array of ``start, length, period`` structs, sorted by start and period.

    Words are indexed from 0 and compared exactly. Null texts and texts without words have no runs.
    Rows are processed independently, including duplicates, so empty input gives empty output. An
    existing ``runs`` column is overwritten; other columns are preserved.
    """
    runs_udf = make_text_udf(
        lambda texts: find_runs_in_texts(texts, config), _RUNS_SCHEMA, max_bytes=1 << 19
    )
    return docs.withColumn("runs", runs_udf(sanitized_text()))


def most_repetitive_run(runs: Column) -> Column:
    """Return the run with the highest length-to-period ratio, or null if there are no runs.

    Ratios are compared exactly, and ties go to the first run.
    """

    def pick_more_repetitive(best: Column, run: Column) -> Column:
        is_better = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(is_better, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_more_repetitive)


def collapse_runs(docs: DataFrame, config: RunConfig = RunConfig()) -> DataFrame:
    """Apply ``with_runs`` and remove from ``text`` all words after the first period of each run.

    A word is removed along with its leading whitespace. Texts without runs, including null texts,
    are unchanged.
    """

    def repeated_indices(run: Column) -> Column:
        return F.sequence(
            run["start"] + run["period"], run["start"] + run["length"] - 1
        )

    def remove_repeats(tokens: Column) -> Column:
        drop_indices = F.flatten(F.transform("runs", repeated_indices)).cast(
            "array<int>"
        )
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(tokens) - 1), drop_indices
        )
        return F.array_join(F.transform(keep_indices, lambda i: tokens[i]), "")

    token_pattern = F.lit(
        f"[{WHITESPACE_CHARS}]*+[^{WHITESPACE_CHARS}]++|[{WHITESPACE_CHARS}]++"
    )
    collapsed_text = let(
        F.regexp_extract_all(sanitized_text(), token_pattern, 0), remove_repeats
    )
    text = F.when(F.size("runs") > 0, collapsed_text).otherwise(F.col("text"))
    return with_runs(docs, config).withColumn("text", text)
