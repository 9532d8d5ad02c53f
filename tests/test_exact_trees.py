"""Check rank binning, exact splits and pruning against a reference that sorts each node's rows."""

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pytest
from foldwise.models.trees.decision_tree import DecisionTree, TreeConfig
from foldwise.models.trees.pruning import PruningResults
from foldwise.plans.biopsies.trees import tree_pruning_study
from foldwise.session import create_local_df
from foldwise.sources.tables import SCHEMAS
from tests import made_up
from tests.compare import ScaledSamples, assert_same_rows, fetch_rows, sampling_hash

MIN_COMPLEXITY = Fraction(1, 100)


class Node(NamedTuple):
    counts: tuple
    feature: int | None = None
    threshold: float | None = None
    children: tuple = ()

    def predict(self, row):
        if not self.children:
            return self.counts[1] > self.counts[0]
        return self.children[int(row[self.feature] >= self.threshold)].predict(row)

    def figures(self):
        """Return the number of training errors and the number of splits in this subtree."""
        child_stats = [child.figures() for child in self.children]
        return (
            np.sum(child_stats, axis=0) + (0, 1)
            if child_stats
            else np.array([min(self.counts), 0])
        )


def grow_full_tree(x, y, depth=0):
    node = Node((int((~y).sum()), int(y.sum())))
    n = len(y)
    n_positive = int(y.sum())
    if n < 20 or depth == 30:
        return node
    order = np.argsort(x, axis=0).T
    n_left = np.arange(1, n)
    values = np.take_along_axis(x.T, order, axis=1)
    left_positives = np.cumsum(y[order], axis=1)[:, :-1]
    is_valid = (values[:, :-1] < values[:, 1:]) & (n_left >= 7) & (n - n_left >= 7)
    purity = np.where(
        is_valid,
        left_positives**2 / n_left + (n_positive - left_positives) ** 2 / (n - n_left),
        -1,
    )

    def exact_purity(feature, i):
        n_left_positive = int(left_positives[feature, i])
        return Fraction(n_left_positive**2, i + 1) + Fraction(
            (n_positive - n_left_positive) ** 2, n - i - 1
        )

    candidates = np.argwhere(is_valid & (purity > purity.max() - 1e-6)).tolist()
    if (
        not candidates
        or exact_purity(
            *(best := max(candidates, key=lambda split: exact_purity(*split)))
        )
        * n
        <= n_positive**2
    ):
        return node
    threshold = values[best[0], best[1] : best[1] + 2].mean()
    is_left = x[:, best[0]] < threshold
    children = tuple(
        grow_full_tree(x[mask], y[mask], depth + 1) for mask in (is_left, ~is_left)
    )
    return Node(node.counts, best[0], threshold, children)


def best_subtrees_by_size(node):
    """Map each number of splits to the pruned tree with the fewest errors."""
    best = {0: Node(node.counts)}
    if node.children:
        left_trees, right_trees = (
            best_subtrees_by_size(child).values() for child in node.children
        )
        trees = [
            node._replace(children=(a, b)) for a in left_trees for b in right_trees
        ]
        for tree in sorted(trees, key=lambda tree: -tree.figures()[0]):
            best[int(tree.figures()[1])] = tree
    return best


def select_min_cost_tree(trees, complexity):
    split_penalty = complexity * min(trees[0].counts)
    return trees[
        min(
            trees,
            key=lambda size: (
                int(trees[size].figures()[0]) + split_penalty * size,
                size,
            ),
        )
    ]


def reference_pruning_study(ids, x, y, n_folds=10):
    """Return the cost-complexity pruning table and the best tree by cross-validation."""
    folds = np.zeros(len(y), int)
    for class_indices in map(np.flatnonzero, (y, ~y)):
        folds[sorted(class_indices, key=lambda i: sampling_hash("fold", ids[i]))] = (
            np.arange(len(class_indices)) % n_folds
        )
    subtrees, *fold_subtrees = (
        best_subtrees_by_size(grow_full_tree(x[folds != f], y[folds != f]))
        for f in range(-1, n_folds)
    )
    errors = {size: int(tree.figures()[0]) for size, tree in subtrees.items()}
    path = {}
    breakpoints = {
        Fraction(errors[a] - errors[b], (b - a) * errors[0])
        for b in errors
        for a in range(b)
    }
    for complexity in sorted(
        c for c in {MIN_COMPLEXITY, *breakpoints} if c >= MIN_COMPLEXITY
    ):
        path.setdefault(select_min_cost_tree(subtrees, complexity), complexity)
    rows = []
    for (tree, low), high in zip(path.items(), [*list(path.values())[1:], 1e99]):
        pruned = [
            select_min_cost_tree(trees, math.sqrt(low * high))
            for trees in fold_subtrees
        ]
        cv_errors = sum(
            pruned[fold].predict(row) != label for fold, row, label in zip(folds, x, y)
        )
        rows.append((int(cv_errors), int(tree.figures()[1]), float(low), tree))
    table = [
        (n, cp, errors[n], cv_errors, (cv_errors, n) == min(rows)[:2])
        for cv_errors, n, cp, _ in rows
    ]
    return table, min(rows)[3]


def as_node(tree):
    feature = tree.feature_no and tree.feature_no - 1
    return Node(
        tree.counts, feature, tree.threshold, tuple(map(as_node, tree.children))
    )


def create_samples_df(spark, x, y):
    rows = [
        (i, "BM"[int(label)], row.tolist()) for i, (row, label) in enumerate(zip(x, y))
    ]
    return create_local_df(spark, rows, SCHEMAS["biopsies"])


def make_sample_arrays(n, n_features):
    rows = made_up.make_samples(n, n_features=n_features)
    return np.array([row[2] for row in rows]), np.array([row[1] == "M" for row in rows])


@pytest.mark.parametrize("few_values", [8, 25_000])
def test_tree_matches_reference_and_breaks_ties_by_lowest_feature_index(
    spark, few_values
):
    x, y = make_sample_arrays(400, 4)
    x = np.column_stack([x[:, 0].round(1), 1e6 + x[:, 1], -x[:, 1], x[:, 2], x[:, 2]])
    tree = DecisionTree.fit(create_samples_df(spark, x, y), 5, few_values=few_values)
    assert (
        as_node(tree)
        == select_min_cost_tree(
            best_subtrees_by_size(grow_full_tree(x, y)), MIN_COMPLEXITY
        )
        and tree.n_splits > 2
    )


def test_pruning_is_invariant_to_monotonic_feature_transforms(spark):
    x, y = make_sample_arrays(300, 4)
    ranks = x.argsort(axis=0).argsort(axis=0)
    transformed = [
        1 + ranks[:, 0] * 2.0**-52,
        9.0 ** ranks[:, 1],
        x[:, 2] * 3e307,
        x[:, 3] * 1e-300,
    ]
    results = PruningResults.fit(
        create_samples_df(spark, np.column_stack(transformed), y), 4, 2, TreeConfig()
    )
    expected, _ = reference_pruning_study(range(len(y)), x, y, 2)
    assert_same_rows(
        [row[:3] for row in results.table(spark).collect()], [r[:3] for r in expected]
    )


def test_single_class_produces_single_leaf(spark):
    results = PruningResults.fit(create_samples_df(spark, np.eye(30), np.ones(30)), 30)
    assert (
        results.table(spark).collect() == [(0, 0.01, 0, 0, True)]
        and results.best.predicted == "M"
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_pruning_study_matches_reference_cross_validation(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    samples = ScaledSamples(data_dir)
    ids = samples.ids[~samples.is_test]
    y = samples.malignant[~samples.is_test]
    features = dict(fetch_rows(data_dir, "SELECT sample_id, features FROM biopsies"))
    table, best = reference_pruning_study(ids, np.array([features[i] for i in ids]), y)
    assert_same_rows(tree_pruning_study(spark, data_dir, tmp_path).collect(), table)
    assert (
        as_node(DecisionTree.load(spark, tmp_path / "tree")) == best and len(table) > 2
    )
