import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from foldwise.operators.sampling import (
    HoldoutSplit,
    assign_folds,
    stratified_split,
    split_by_quantile,
)
from foldwise.plans.biopsies.samples import bootstrap_resamples
from foldwise.session import create_local_df
from tests.compare import sampling_hash


def reference_stratified_sample(keys_by_stratum, inverse_fraction):
    return {
        key
        for keys in keys_by_stratum.values()
        for key in sorted(keys, key=lambda key: sampling_hash("s", key))[
            : -(-len(keys) // inverse_fraction)
        ]
    }


@pytest.mark.parametrize("partitions", [1, 13])
def test_stratified_split_selects_lowest_hashes_per_class(spark, partitions):
    rows = list(enumerate(["rare"] * 30 + ["lone"] + ["common"] * 19_969))
    df = create_local_df(spark, rows, "id bigint, label string").repartition(partitions)
    strata = defaultdict(list)
    for key, label in rows:
        strata[label].append(key)
    sampled_rows = (
        stratified_split(df, "label", 0.1, "s", ["id"]).where("drawn").collect()
    )
    assert {row["id"] for row in sampled_rows} == reference_stratified_sample(
        strata, 10
    )


def test_large_strata_are_split_exactly_using_hashes_near_cutoff(spark):
    df = spark.range(400_000).selectExpr("id", "id % 2 AS label")
    sampled_ids = (
        stratified_split(df, "label", 0.1, "s", ["id"]).where("drawn").toArrow()["id"]
    )
    strata = {label: range(label, 400_000, 2) for label in (0, 1)}
    assert set(sampled_ids.to_pylist()) == reference_stratified_sample(strata, 10)


def test_continuous_target_is_stratified_by_exact_quartiles(spark):
    values = np.random.default_rng(0).lognormal(size=4003)
    bins = 1 + np.searchsorted(np.quantile(values, [0.25, 0.5, 0.75]), values)
    df = create_local_df(spark, enumerate(values), "id bigint, y double")
    result = sorted(split_by_quantile(df, "y", 0.2, "s", ["id"]).collect())
    strata = {
        quartile: np.flatnonzero(bins == quartile).tolist() for quartile in range(1, 5)
    }
    assert [row["stratum"] for row in result] == bins.tolist()
    assert {row["id"] for row in result if row["drawn"]} == reference_stratified_sample(
        strata, 5
    )


@pytest.mark.parametrize("first_digit", "02f")
def test_sample_size_is_exact_with_hot_key(spark, first_digit):
    hot_key = next(
        f"hot{i}"
        for i in range(999)
        if sampling_hash("s", f"hot{i}").startswith(first_digit)
    )
    keys = [hot_key if row_id % 3 == 0 else f"line{row_id}" for row_id in range(30_000)]
    rows = [(row_id, key, 1) for row_id, key in enumerate(keys)]
    df = create_local_df(spark, rows, "id bigint, text string, all int")
    sampled_rows = (
        stratified_split(df, "all", 0.2, "s", ["text", "id"]).where("drawn").collect()
    )
    expected = sorted(keys, key=lambda key: sampling_hash("s", key))[:6000]
    assert Counter(row["text"] for row in sampled_rows) == Counter(expected)


def test_stratified_split_raises_on_duplicate_keys_at_cutoff(spark):
    df = create_local_df(spark, [(1, "a")] * 10, "id bigint, label string")
    with pytest.raises(ValueError, match="not unique"):
        stratified_split(df, "label", 0.5, "s", ["id"])


def test_cold_start_rows_are_moved_to_train_or_dropped(spark):
    train_pairs = [(1, 10), (1, 20), (2, 10), (2, 30), (3, 20), (3, 30)]
    warm_pairs = [(1, 30), (2, 20), (3, 10)]
    cold_pairs = [(4, 10), (1, 40), (10, 1), (10, 1)]
    rows = [
        (i, *pair, pair not in train_pairs)
        for i, pair in enumerate(train_pairs + warm_pairs + cold_pairs)
    ]
    df = create_local_df(spark, rows, "id int, user int, item int, drawn boolean")
    holdout_split = HoldoutSplit.of(df, ["user", "item"], "id")

    def collect_pairs(split_dfs):
        return [sorted(row[1:] for row in split_df.collect()) for split_df in split_dfs]

    assert collect_pairs(holdout_split.drop_cold_rows()) == [train_pairs, warm_pairs]
    assert collect_pairs(holdout_split.return_cold_rows()) == [
        sorted(train_pairs + cold_pairs),
        warm_pairs,
    ]


def test_folds_are_assigned_round_robin_in_hash_order(spark):
    fold_by_id = dict(assign_folds(spark.range(0, 1003, 1, 5), 4, "id").collect())
    sorted_ids = sorted(fold_by_id, key=lambda key: sampling_hash("fold", key))
    assert [fold_by_id[key] for key in sorted_ids] == [rank % 4 for rank in range(1003)]


def test_bootstrap_resamples_are_unbiased_independent_and_deterministic(
    spark, medium_dir
):
    first_run, second_run = (
        sorted(bootstrap_resamples(spark, medium_dir).collect()) for _ in range(2)
    )
    assert first_run == second_run
    assert {row["resample"] for row in first_run} == set(range(1, 26))
    assert all(row["left_out"] == (row["weight"] == 0) for row in first_run)
    weights = np.array([row["weight"] for row in first_run]).reshape(25, -1)
    n = weights.shape[1]
    assert np.abs(weights.sum(axis=1) - n).max() <= 5 * math.sqrt(n)
    for weight in (0, 1):
        assert np.abs(
            (weights == weight).sum(axis=1) - n / math.e
        ).max() <= 2.5 * math.sqrt(n)
    assert np.abs(np.corrcoef(weights) - np.eye(25)).max() < 5 / math.sqrt(n)
