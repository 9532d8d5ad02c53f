"""Cross-validated cost-complexity pruning of decision trees (Breiman et al., 1984)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from foldwise.models.trees.decision_tree import DecisionTree, TreeConfig, fit_trees
from foldwise.operators.sampling import assign_folds
from foldwise.session import materialize, create_local_df, repartition_if_small

# No split can remove more errors than the root makes, so this complexity prunes to the root.
_MAX_COMPLEXITY = Fraction(1)


def pruning_path(
    tree: DecisionTree, min_complexity: Fraction
) -> dict[Fraction, DecisionTree]:
    """Return the weakest-link pruning sequence, starting at ``min_complexity``.

    Each distinct pruned tree is keyed by the lowest complexity that produces it.
    """
    path = {min_complexity: (tree := tree.pruned(min_complexity))}
    while tree.children:
        link_strengths = (
            Fraction(node.saving, node.n_splits)
            for _, node in tree.nodes()
            if node.children
        )
        complexity = min(link_strengths) / min(tree.counts)
        path[complexity] = tree = tree.pruned(complexity)
    return path


@dataclass(frozen=True)
class PruningResults:
    """The pruned trees, largest first, with their complexities and cross-validated errors."""

    trees: Sequence[DecisionTree]
    complexities: Sequence[Fraction]
    cv_errors: Sequence[int]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        n_features: int,
        n_folds: int = 10,
        config: TreeConfig = TreeConfig(),
    ) -> PruningResults:
        """Fit a tree on ``train_df`` and cross-validate its pruning path with stratified folds.

        The full tree and the fold trees are trained in the same scans. Each tree size is evaluated
        by pruning the fold trees at the geometric mean of the complexity interval in which that
        size is optimal. One additional scan counts the held-out rows per leaf, which is enough to
        compute the errors at every pruning level.
        """
        folds_df = assign_folds(train_df, n_folds, "sample_id", "diagnosis")
        folds_df = materialize(repartition_if_small(folds_df, "sample_id"))
        fold = F.col("fold")
        train_filters = [F.lit(True), *(fold != fold_no for fold_no in range(n_folds))]
        full_tree, *fold_trees = fit_trees(folds_df, n_features, train_filters, config)
        leaf_id = F.coalesce(
            *(F.when(fold == n, tree.leaf_id()) for n, tree in enumerate(fold_trees))
        )
        leaf_counts = folds_df.groupBy("fold", leaf_id, "diagnosis").count().collect()

        path = pruning_path(full_tree, config.exact_complexity) if leaf_counts else {}
        cv_complexities = [
            *map(_geometric_mean, path, list(path)[1:]),
            _MAX_COMPLEXITY,
        ][: len(path)]
        errors = [
            _count_held_out_errors(
                [tree.pruned(cp) for tree in fold_trees], leaf_counts
            )
            for cp in cv_complexities
        ]
        return cls(list(path.values()), list(path), errors)

    @property
    def best(self) -> DecisionTree:
        """The tree with the fewest cross-validated errors. Ties go to the smallest tree."""
        ranked = sorted(
            zip(self.cv_errors, (tree.n_splits for tree in self.trees), self.trees)
        )
        return ranked[0][2] if ranked else DecisionTree(0, 0)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return ``n_splits, cp, n_errors, cv_errors, is_best``; empty without training rows."""
        rows = [
            (tree.n_splits, float(complexity), tree.errors, errors, tree is self.best)
            for tree, complexity, errors in zip(
                self.trees, self.complexities, self.cv_errors
            )
        ]
        schema = "n_splits int, cp double, n_errors bigint, cv_errors bigint, is_best boolean"
        return create_local_df(spark, rows, schema)


def _geometric_mean(a: Fraction, b: Fraction) -> Fraction:
    """Return the geometric mean of ``a`` and ``b``.

    The result is exact when it is rational, the only case in which it can tie with a split's
    error reduction.
    """
    numerator, denominator = (a * b).as_integer_ratio()
    return Fraction(math.isqrt(numerator * denominator << 256), denominator << 128)


def _count_held_out_errors(
    trees: Sequence[DecisionTree], leaf_counts: Sequence[Row]
) -> int:
    """Count misclassified held-out rows across folds, given the row counts per unpruned leaf."""
    nodes_by_fold = [dict(tree.nodes()) for tree in trees]
    errors = 0
    for fold, node_id, diagnosis, count in leaf_counts:
        while node_id not in nodes_by_fold[fold]:
            node_id //= 2
        errors += count * (nodes_by_fold[fold][node_id].predicted != diagnosis)
    return errors
