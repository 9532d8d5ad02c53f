"""An interpretable decision tree classifier with cost-complexity pruning."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.models.trees.exact_splits import Split, best_splits
from foldwise.operators.cells import FEW_VALUES
from foldwise.session import create_local_df
from foldwise.sources.datasets import BENIGN, MALIGNANT, is_malignant
from foldwise.sources.outputs import publish_table


@dataclass(frozen=True)
class TreeConfig:
    """Hyperparameters for splitting and pruning.

    A subtree is kept only if its error reduction per split exceeds ``complexity`` times the root's
    error count. Nodes that cannot achieve this are never split, so the tree stays small at any
    scale. ``few_values`` affects only performance, not the result.
    """

    min_split: int = 20
    min_leaf: int = 7
    max_depth: int = 30
    complexity: float = 0.01
    few_values: int = FEW_VALUES

    @property
    def exact_complexity(self) -> Fraction:
        """``complexity`` as an exact fraction, parsed from its decimal representation."""
        return Fraction(str(self.complexity))


@dataclass(frozen=True)
class DecisionTree:
    """A node and its subtree. Rows whose feature is below the threshold go to the left child."""

    n_benign: int
    n_malignant: int
    feature_no: int | None = None
    threshold: float | None = None
    children: tuple[DecisionTree, ...] = ()

    @classmethod
    def fit(cls, samples: DataFrame, n_features: int, **params: float) -> DecisionTree:
        """Grow a tree by Gini impurity, then apply cost-complexity pruning.

        ``params`` are passed to ``TreeConfig``. Every midpoint between adjacent values in a node is
        a candidate threshold, so only the order of the values matters.
        """
        return fit_trees(samples, n_features, [F.lit(True)], TreeConfig(**params))[0]

    @property
    def counts(self) -> tuple[int, int]:
        """The benign and malignant training row counts at this node."""
        return self.n_benign, self.n_malignant

    @property
    def predicted(self) -> str:
        """The majority class at this node. Ties go to benign."""
        return MALIGNANT if self.n_malignant > self.n_benign else BENIGN

    @property
    def errors(self) -> int:
        """The number of training rows misclassified by the leaves."""
        if not self.children:
            return min(self.counts)
        return sum(child.errors for child in self.children)

    @property
    def n_splits(self) -> int:
        """The number of internal nodes."""
        return bool(self.children) + sum(child.n_splits for child in self.children)

    @property
    def saving(self) -> int:
        """The reduction in training errors compared with making this node a leaf."""
        return min(self.counts) - self.errors

    def pruned(self, complexity: Fraction) -> DecisionTree:
        """Return the smallest pruned tree that minimizes the cost-complexity measure.

        Each error costs 1, and each split costs ``complexity`` times this node's errors as a leaf.
        """
        split_penalty = complexity * min(self.counts)

        def prune(node: DecisionTree) -> DecisionTree:
            subtree = replace(node, children=tuple(map(prune, node.children)))
            return (
                subtree
                if subtree.saving > split_penalty * subtree.n_splits
                else DecisionTree(*node.counts)
            )

        return prune(self)

    def nodes(self, node_id: int = 1) -> Iterator[tuple[int, DecisionTree]]:
        """Yield ``(node_id, node)`` pairs in preorder. Node i has children 2i and 2i + 1."""
        yield node_id, self
        for side, child in enumerate(self.children):
            yield from child.nodes(2 * node_id + side)

    def transform(self, samples: DataFrame) -> DataFrame:
        """Add a ``predicted`` column."""
        prediction_sql = self._at_leaf(lambda _, leaf: repr(leaf.predicted))
        return samples.withColumn("predicted", F.expr(prediction_sql))

    def leaf_id(self) -> Column:
        """Return the ``node_id`` of the leaf that each row's ``features`` are routed to."""
        return F.expr(self._at_leaf(lambda node_id, _: f"{node_id}L"))

    def save(self, path: str) -> None:
        """Write the ``node_table`` to a new path."""
        publish_table(self.node_table(SparkSession.active()), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DecisionTree:
        """Load a tree written by ``save``."""
        rows = {row["node_id"]: row for row in spark.read.parquet(str(path)).collect()}

        def build_subtree(node_id: int) -> DecisionTree:
            row = rows[node_id]
            child_ids = (i for i in (2 * node_id, 2 * node_id + 1) if i in rows)
            fields = (
                row[name]
                for name in ("n_benign", "n_malignant", "feature_no", "threshold")
            )
            return cls(*fields, tuple(map(build_subtree, child_ids)))

        return build_subtree(1) if rows else cls(0, 0)

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per node. The root is ``node_id`` 1; node i has children 2i and 2i + 1."""
        total = self.n_benign + self.n_malignant
        rows = [
            (
                *(
                    node_id,
                    node.feature_no,
                    node.threshold,
                    node.n_benign,
                    node.n_malignant,
                ),
                *((node.n_benign + node.n_malignant) / total, node.predicted),
            )
            for node_id, node in (self.nodes() if total else [])
        ]
        return create_local_df(
            spark,
            rows,
            "node_id bigint, feature_no int, threshold double, n_benign bigint, "
            "n_malignant bigint, row_share double, predicted string",
        )

    def _at_leaf(
        self, leaf_sql: Callable[[int, DecisionTree], str], node_id: int = 1
    ) -> str:
        """Build SQL that routes ``features`` to a leaf and evaluates that leaf's ``leaf_sql``."""
        if not self.children:
            return leaf_sql(node_id, self)
        left, right = (
            self.children[side]._at_leaf(leaf_sql, 2 * node_id + side)
            for side in (0, 1)
        )
        is_below = (
            f"get(features, {self.feature_no - 1}) < double('{self.threshold!r}')"
        )
        return left if left == right else f"if({is_below}, {left}, {right})"

    def _extended(self, splits: Mapping[int, Split], node_id: int = 1) -> DecisionTree:
        """Return a copy of the tree with ``splits``, keyed by node ID, applied to its leaves."""
        if node_id in splits:
            feature_no, threshold, left_counts = splits[node_id]
            child_counts = left_counts, (
                self.n_benign - left_counts[0],
                self.n_malignant - left_counts[1],
            )
            children = tuple(DecisionTree(*counts) for counts in child_counts)
            return DecisionTree(*self.counts, feature_no, threshold, children)
        indexed_children = enumerate(self.children, start=2 * node_id)
        return replace(
            self,
            children=tuple(child._extended(splits, i) for i, child in indexed_children),
        )


def fit_trees(
    samples: DataFrame, n_features: int, subsets: Sequence[Column], config: TreeConfig
) -> list[DecisionTree]:
    """Fit one pruned tree per filter condition in ``subsets``, sharing scans across all trees."""
    class_filters = ~is_malignant(), is_malignant()
    counts = samples.agg(
        *(
            F.array(*(F.count_if(subset & is_class) for is_class in class_filters))
            for subset in subsets
        )
    )
    trees = [DecisionTree(*root_counts) for root_counts in counts.collect()[0]]

    def get_leaf_index(
        tree_index: int, leaf_indices: Mapping[tuple[int, int], int]
    ) -> Column:
        index_sql = trees[tree_index]._at_leaf(
            lambda i, _: str(leaf_indices.get((tree_index, i), "int(NULL)"))
        )
        return F.when(subsets[tree_index], F.expr(index_sql))

    for depth in range(config.max_depth):
        leaves = {
            (tree_index, node_id): leaf.counts
            for tree_index, tree in enumerate(trees)
            for node_id, leaf in _find_splittable_leaves(tree, depth, config)
        }
        if not leaves:
            break
        leaf_indices = {key: leaf_index for leaf_index, key in enumerate(leaves)}
        nodes = F.array_compact(
            F.array(*(get_leaf_index(n, leaf_indices) for n in range(len(trees))))
        )
        rows = samples.select(
            "features", is_malignant().alias("marked"), nodes.alias("nodes")
        )
        splits_by_leaf = best_splits(
            rows, list(leaves.values()), n_features, config.min_leaf, config.few_values
        )
        splits_by_tree = [{} for _ in trees]
        for (tree_index, node_id), leaf_index in leaf_indices.items():
            if leaf_index in splits_by_leaf:
                splits_by_tree[tree_index][node_id] = splits_by_leaf[leaf_index]
        trees = [tree._extended(splits) for tree, splits in zip(trees, splits_by_tree)]
    return [tree.pruned(config.exact_complexity) for tree in trees]


def _find_splittable_leaves(
    tree: DecisionTree, depth: int, config: TreeConfig
) -> list[tuple]:
    """Return ``(node_id, leaf)`` for the leaves at ``depth`` where a split could survive pruning.

    In the best case, one more split removes all of a leaf's errors. A node whose error reduction
    would not exceed its split penalties even then is certain to be pruned, so its subtree need not
    be grown.
    """
    split_penalty = config.exact_complexity * min(tree.counts)

    def find_candidates(
        node_id: int, node: DecisionTree
    ) -> tuple[Fraction, list[tuple]]:
        max_gain = min(node.counts) - split_penalty
        leaves = [(node_id, node)]
        if node.children:
            child_gains, child_leaves = zip(
                *map(find_candidates, (2 * node_id, 2 * node_id + 1), node.children)
            )
            max_gain += sum(child_gains) - sum(
                min(child.counts) for child in node.children
            )
            leaves = sum(child_leaves, [])
        elif node_id.bit_length() - 1 < depth or sum(node.counts) < config.min_split:
            max_gain = 0
        return (max_gain, leaves) if max_gain > 0 else (0, [])

    return find_candidates(1, tree)[1]
