import numpy as np
import pytest

from foldwise.models.trees.decision_tree import DecisionTree
from foldwise.plans.biopsies import classify
from foldwise.session import create_local_df
from foldwise.sources.tables import SCHEMAS
from tests import made_up
from tests.compare import ScaledSamples

ROWS = made_up.make_samples(600, n_features=8)


@pytest.fixture(scope="module")
def sets(spark):
    return tuple(
        create_local_df(spark, rows, SCHEMAS["biopsies"])
        for rows in (ROWS[:400], ROWS[400:])
    )


def weighted_gini_impurity(is_malignant):
    return 2 * is_malignant.sum() * (~is_malignant).sum() / len(is_malignant)


def test_every_split_minimizes_gini_impurity(spark):
    rows = [
        (sample_id, label, np.round(features, 1).tolist())
        for sample_id, label, features in ROWS[:60]
    ]
    x = np.array([row[2] for row in rows])
    is_malignant = np.array([row[1] == "M" for row in rows])
    samples_df = create_local_df(spark, rows, SCHEMAS["biopsies"])
    tree = DecisionTree.fit(samples_df, 8, min_split=2, min_leaf=1, complexity=0)

    def assert_optimal_splits(node, x, is_malignant):
        assert (node.n_benign, node.n_malignant) == (
            (~is_malignant).sum(),
            is_malignant.sum(),
        )
        if node.children:
            split_masks = [
                column < value for column in x.T for value in np.unique(column)[1:]
            ]
            min_impurity = min(
                weighted_gini_impurity(is_malignant[mask])
                + weighted_gini_impurity(is_malignant[~mask])
                for mask in split_masks
            )
            left_mask = x[:, node.feature_no - 1] < node.threshold
            assert weighted_gini_impurity(
                is_malignant[left_mask]
            ) + weighted_gini_impurity(is_malignant[~left_mask]) == pytest.approx(
                min_impurity
            )
            assert_optimal_splits(
                node.children[0], x[left_mask], is_malignant[left_mask]
            )
            assert_optimal_splits(
                node.children[1], x[~left_mask], is_malignant[~left_mask]
            )

    assert_optimal_splits(tree, x, is_malignant)
    assert tree.errors == 0
    assert tree.transform(samples_df).where("predicted <> diagnosis").count() == 0


@pytest.mark.parametrize(
    "tables, least_accuracy", [("medium_dir", 0.88), ("odd_dir", 0.7)]
)
def test_pruned_tree_satisfies_node_size_and_complexity_constraints(
    spark, request, tables, least_accuracy
):
    data_dir = request.getfixturevalue(tables)
    samples = ScaledSamples(data_dir)
    z = samples.z[~samples.is_test]
    is_malignant = samples.malignant[~samples.is_test]
    nodes = {
        row["node_id"]: row
        for row in classify.decision_tree_nodes(spark, data_dir).collect()
    }
    split_penalty = 0.01 * min(is_malignant.sum(), (~is_malignant).sum())

    def validate_subtree(node_id, node_mask):
        node = nodes.pop(node_id)
        class_counts = (node_mask & ~is_malignant).sum(), (
            node_mask & is_malignant
        ).sum()
        assert (node["n_benign"], node["n_malignant"]) == class_counts
        assert node["row_share"] == pytest.approx(node_mask.mean())
        assert node["predicted"] == "BM"[int(class_counts[1] > class_counts[0])]
        if node["feature_no"] is None:
            assert sum(class_counts) >= 7
            return np.array([min(class_counts), 0])
        left_mask = z[:, node["feature_no"] - 1] < node["threshold"]
        left_totals = validate_subtree(2 * node_id, node_mask & left_mask)
        n_errors, n_splits = (
            left_totals
            + validate_subtree(2 * node_id + 1, node_mask & ~left_mask)
            + (0, 1)
        )
        assert (
            sum(class_counts) >= 20
            and min(class_counts) - n_errors >= split_penalty * n_splits
        )
        return np.array([n_errors, n_splits])

    n_errors, _ = validate_subtree(1, np.ones(len(z), bool))
    assert not nodes and 1 - n_errors / len(z) >= least_accuracy


def test_pruned_tree_classifies_held_out_samples(spark, medium_dir):
    predictions = classify.decision_tree_predictions(spark, medium_dir).collect()
    assert len(predictions) == ScaledSamples(medium_dir).is_test.sum()
    assert (
        np.mean([row["predicted"] == row["diagnosis"] for row in predictions]) >= 0.88
    )


def test_forest_classifies_held_out_samples(spark, medium_dir):
    samples = ScaledSamples(medium_dir)
    predictions = sorted(classify.forest_predictions(spark, medium_dir).collect())
    assert [row["sample_id"] for row in predictions] == samples.ids[
        samples.is_test
    ].tolist()
    assert all(
        row["predicted"] == "BM"[row["p_malignant"] > 0.5] for row in predictions
    )
    assert (
        np.mean([row["predicted"] == row["diagnosis"] for row in predictions]) >= 0.88
    )


def test_duplicate_samples_get_identical_probabilities(spark, odd_dir):
    predictions = classify.forest_predictions(spark, odd_dir).collect()
    duplicate_probs = [
        row["p_malignant"]
        for row in predictions
        if 0 <= row["sample_id"] - made_up.BIG_ID < 120
    ]
    assert (
        len(duplicate_probs) > 10
        and len(set(duplicate_probs)) == 1
        and 0.2 < duplicate_probs[0] < 0.5
    )


def test_most_important_feature_separates_classes(spark, medium_dir):
    samples = ScaledSamples(medium_dir)
    benign, malignant = (
        samples.z[samples.malignant == label] for label in (False, True)
    )
    mean_diffs = np.abs(malignant.mean(axis=0) - benign.mean(axis=0))
    importances = classify.forest_feature_importance(spark, medium_dir).collect()
    assert sorted(row["place"] for row in importances) == list(range(1, 31))
    top_feature = max(importances, key=lambda row: row["gini_importance"])
    assert (
        top_feature["place"] == 1
        and top_feature["feature_no"] - 1 in np.argsort(-mean_diffs)[:10]
    )
