"""Exact best-split search over all thresholds between adjacent values, without sorting rows.

Each scan counts both classes in ordered cells (histogram bins) of every feature. The decrease in
Gini impurity is convex in the class counts left of a split, so the gain of any split inside a cell
is bounded by the gain at the corners of that cell's count range. Only cells whose upper bound
reaches the best gain so far are refined.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.operators.cells import FEW_VALUES, ValueCells, midpoint
from foldwise.session import materialize, create_local_df, tidy
from foldwise.sources.datasets import is_malignant

# Splits whose floating-point gain is within this factor of the best are compared exactly.
_GAIN_TOLERANCE_FACTOR = 1 - 1e-9


class Split(NamedTuple):
    """A split's feature and threshold, with the benign and malignant row counts below it."""

    feature_no: int
    threshold: float
    below: tuple[int, int]


def _gain(n_left: Column, malignant_left: Column) -> Column:
    """Return a score proportional to the node's impurity decrease, or null if a side is empty."""
    excess = malignant_left * F.col("n_rows") - n_left * F.col("n_malignant")
    return F.try_divide(excess * excess, n_left * (F.col("n_rows") - n_left))


def _exact_gain(counts: tuple[int, int], split: Split) -> Fraction:
    n_rows, n_left = sum(counts), sum(split.below)
    return Fraction(
        (split.below[1] * n_rows - n_left * counts[1]) ** 2, n_left * (n_rows - n_left)
    )


@tidy
def best_splits(
    rows: DataFrame,
    counts: Sequence[tuple[int, int]],
    n_features: int,
    min_leaf: int,
    few_values: int = FEW_VALUES,
) -> dict[int, Split]:
    """Return each node's split with the largest positive decrease in Gini impurity, if any.

    ``rows`` has the columns ``features``, ``marked`` (true if malignant) and ``nodes`` (the nodes
    containing the row, as indices into ``counts``). ``counts`` holds each node's benign and
    malignant row counts. Both children get at least ``min_leaf`` rows. Ties go to the lower feature
    number, then to the lower threshold.
    """
    node_rows = rows.select("features", "marked", F.explode("nodes").alias("node"))
    values = node_rows.select(
        "node", "marked", F.posexplode("features").alias("feature", "value")
    )
    values = values.withColumn("group", F.col("node") * n_features + F.col("feature"))
    node_sizes = F.expr(f"array({', '.join(str(sum(c)) for c in counts)})")
    cells = ValueCells.of(values, node_sizes[F.col("node")], few_values)
    best = {}
    while True:
        best_gains = {
            node: float(_exact_gain(counts[node], split))
            for node, split in best.items()
        }
        node_stats = [
            (n, sum(c), c[1], best_gains.get(n, 0.0)) for n, c in enumerate(counts)
        ]
        schema = "node int, n_rows double, n_malignant double, reached double"
        cell_stats = cells.table().withColumn(
            "node", F.expr(f"int(group div {n_features})")
        )
        cell_stats = cell_stats.join(
            F.broadcast(create_local_df(rows.sparkSession, node_stats, schema)), "node"
        )
        candidates = _filter_candidate_cells(cell_stats, min_leaf)
        if max(map(sum, counts)) > few_values:
            candidates = materialize(candidates, drop_shuffle_files=True)

        malignant_left = F.col("marked_before") + F.col("n_marked")
        left_counts = F.col("before") + F.col("size") - malignant_left, malignant_left
        split_struct = F.struct(
            "node", F.col("group") % n_features + 1, "high", "next_low", *left_counts
        )
        summary = candidates.agg(
            F.collect_list(F.when(F.col("is_top"), split_struct)), F.bool_or("is_open")
        )
        top_splits, needs_refinement = summary.collect()[0]
        for node, feature_no, low, high, *left_counts in top_splits:
            split = Split(feature_no, midpoint(low, high), tuple(left_counts))
            new_and_best = split, best.get(node, split)
            _, best[node] = min(
                (-_exact_gain(counts[node], s), s) for s in new_and_best
            )
        if not needs_refinement:
            return {
                node: s for node, s in best.items() if _exact_gain(counts[node], s) > 0
            }
        cells = cells.refine(candidates.where("is_open"))


def find_best_split_per_feature(
    samples: DataFrame, n_features: int, min_leaf: int
) -> DataFrame:
    """Find the best split of each feature independently.

    Returns ``feature_no, threshold, n_below, n_malignant_below, gini_decrease``. Features with no
    split that reduces impurity are omitted.
    """
    counts = tuple(
        samples.agg(F.count_if(~is_malignant()), F.count_if(is_malignant())).first()
    )
    values = samples.select(is_malignant().alias("marked"), F.posexplode("features"))
    per_feature = values.select(
        "marked", F.array("pos").alias("nodes"), F.array("col").alias("features")
    )
    rows = []
    for feature, split in best_splits(
        per_feature, [counts] * n_features, 1, min_leaf
    ).items():
        decrease = float(2 * _exact_gain(counts, split) / sum(counts) ** 2)
        rows.append(
            (feature + 1, split.threshold, sum(split.below), split.below[1], decrease)
        )
    return create_local_df(
        samples.sparkSession,
        rows,
        "feature_no int, threshold double, n_below bigint, n_malignant_below bigint, "
        "gini_decrease double",
    )


def _filter_candidate_cells(cells: DataFrame, min_leaf: int) -> DataFrame:
    """Keep cells that a node's best split may follow (``is_top``) or fall within (``is_open``)."""
    n_before, size = F.col("before"), F.col("size")
    marked_before = F.col("marked_before")
    n_marked = F.col("n_marked")
    boundary_gain = _gain(n_before + size, marked_before + n_marked)
    meets_min_leaf = (n_before + size).between(min_leaf, F.col("n_rows") - min_leaf)
    corner_gains = (
        boundary_gain,
        _gain(n_before, marked_before),
        _gain(n_before + n_marked, marked_before + n_marked),
        _gain(n_before + size - n_marked, marked_before),
    )
    cells = cells.withColumns(
        {
            "gain": F.when(meets_min_leaf & F.isnotnull("next_low"), boundary_gain),
            "bound": F.when(F.col("low") < F.col("high"), F.greatest(*corner_gains)),
        }
    )
    # Filtering within each span first drops most cells before the shuffle by node.
    for window in (Window.partitionBy("group", "span"), Window.partitionBy("node")):
        min_gain = (
            F.greatest(F.max("gain").over(window), "reached") * _GAIN_TOLERANCE_FACTOR
        )
        is_top, is_open = (
            (F.col(name) >= min_gain) & (F.col(name) > 0) for name in ("gain", "bound")
        )
        cells = cells.withColumns({"is_top": is_top, "is_open": is_open}).where(
            "is_top OR is_open"
        )
    return cells
