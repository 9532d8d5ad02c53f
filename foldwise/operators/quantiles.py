"""Exact quantiles by iterative histogram refinement, without sorting or shuffling the values.

Each scan splits a value range into narrow bins and keeps only the bins that contain a target rank.
Once a range is small enough, each distinct value is counted separately. Only counts are shuffled.
Uniformly distributed data takes three scans for 100 million values and four for 100 billion.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.session import collect_bounded, create_local_df

QUARTILES = (0.25, 0.5, 0.75)

_NUM_BINS = 4096
_MAX_COLLECTED_VALUES = 25_000


@dataclass(frozen=True)
class Distribution:
    """Exact summary statistics for one group's values."""

    count: int
    minimum: float
    maximum: float
    mean: float
    sd: float | None
    quantiles: tuple[float, ...]


class _ValueRange(NamedTuple):
    """A group's ``size`` values in ``[low, high]``, preceded by ``before`` smaller values."""

    group: Hashable
    low: float
    high: float
    size: int
    before: int
    ranks: list[int]


def exact_quantiles(
    df: DataFrame,
    group_col: Column | str,
    value_col: Column | str,
    probabilities: Sequence[float] = QUARTILES,
    max_collected_values: int = _MAX_COLLECTED_VALUES,
) -> dict[Hashable, Distribution]:
    """Compute exact quantiles and summary statistics of ``value_col`` for each group.

    Expects finite, non-null values and a small number of groups, such as one per column.

    Quantile p is interpolated linearly at position ``1 + p * (n - 1)`` of the sorted values. No
    task receives more than ``max_collected_values`` values per rank.
    """
    values_df = df.select(group_col, value_col).toDF("group", "value")
    values_df = values_df.withColumn("value", F.col("value").cast("double"))
    agg_exprs = [
        agg_fn("value") for agg_fn in (F.count, F.min, F.max, F.avg, F.stddev_samp)
    ]
    group_stats = collect_bounded(values_df.groupBy("group").agg(*agg_exprs), "groups")

    def get_target_ranks(count: int) -> list[int]:
        return sorted(
            {rank for p in probabilities for rank in _quantile_position(p, count)[:2]}
        )

    ranges = [
        _ValueRange(key, low, high, n, 0, get_target_ranks(n))
        for key, n, low, high, *_ in group_stats
    ]
    value_by_rank = {}
    while ranges:
        value_by_rank |= {
            (r.group, rank): r.low
            for r in ranges
            if r.low == r.high
            for rank in r.ranks
        }
        ranges = _refine_ranges(
            values_df, [r for r in ranges if r.low < r.high], max_collected_values
        )

    def interpolate_quantile(key: Hashable, count: int, p: float) -> float:
        lower, upper, fraction = _quantile_position(p, count)
        return value_by_rank[key, lower] + fraction * (
            value_by_rank[key, upper] - value_by_rank[key, lower]
        )

    return {
        key: Distribution(
            count,
            *rest,
            tuple(interpolate_quantile(key, count, p) for p in probabilities),
        )
        for key, count, *rest in group_stats
    }


def quantiles_from_counts(
    counts: Sequence[tuple[float, int]], probabilities: Sequence[float] = QUARTILES
) -> list[float]:
    """Compute quantiles like ``exact_quantiles``, from a short list of ``(value, count)`` pairs."""
    sorted_counts = sorted(counts)

    def get_value_at(rank: int) -> float:
        for value, count in sorted_counts:
            rank -= count
            if rank <= 0:
                return value
        raise ValueError("rank beyond the last value")

    total = sum(count for _, count in sorted_counts)
    positions = (_quantile_position(p, total) for p in probabilities)
    return [
        get_value_at(a) + fraction * (get_value_at(b) - get_value_at(a))
        for a, b, fraction in positions
    ]


def _quantile_position(p: float, count: int) -> tuple[int, int, float]:
    """Return the lower rank, upper rank and interpolation fraction for quantile ``p``."""
    position = 1 + Fraction(str(p)) * (count - 1)
    return math.floor(position), math.ceil(position), float(position % 1)


def _refine_ranges(
    values_df: DataFrame, ranges: Sequence[_ValueRange], max_collected_values: int
) -> list[_ValueRange]:
    """Split each range into bins in one scan and return the bins that contain a target rank."""
    if not ranges:
        return []
    ranges_df = create_local_df(
        values_df.sparkSession,
        [(range_id, *value_range) for range_id, value_range in enumerate(ranges)],
        f"span int, group {values_df.schema['group'].dataType.simpleString()}, "
        "low double, high double, size bigint, before bigint, ranks array<bigint>",
    )
    value, low, high, size = map(F.col, ("value", "low", "high", "size"))
    # Halve before subtracting so that the difference of two very large values cannot overflow.
    normalized = F.try_divide(value / 2 - low / 2, high / 2 - low / 2)
    bin_key = F.coalesce(
        F.when(size > max_collected_values, F.floor(normalized * _NUM_BINS)), value
    )
    bins_df = (
        values_df.join(F.broadcast(ranges_df), "group")
        .where(value.between(low, high))
        .groupBy("span", bin_key)
        .agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.count("*").alias("size"),
        )
    )
    n_preceding = F.sum(size).over(Window.partitionBy("span").orderBy(low)) - size
    ranks_in_bin = F.filter(
        "ranks", lambda rank: (rank - F.col("before")).between(1, size)
    )
    target_bins_df = (
        bins_df.join(
            F.broadcast(ranges_df.select("span", "group", "before", "ranks")), "span"
        )
        .withColumn("before", F.col("before") + n_preceding)
        .withColumn("ranks", ranks_in_bin)
        .where(F.size("ranks") > 0)
    )
    return [
        _ValueRange(*row)
        for row in target_bins_df.select(*_ValueRange._fields).collect()
    ]
