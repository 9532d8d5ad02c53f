"""Tree-based jobs: feature binning, split search, out-of-bag evaluation and pruning."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.models.scaling import FeatureScaler
from foldwise.models.trees.binning import Binning
from foldwise.models.trees.decision_tree import DecisionTree, TreeConfig
from foldwise.models.trees.exact_splits import find_best_split_per_feature
from foldwise.models.trees.forest import Forest, fit_forest
from foldwise.models.trees.out_of_bag import OutOfBagEvaluator
from foldwise.models.trees.pruning import PruningResults
from foldwise.models.trees.tuning import tune_out_of_bag
from foldwise.plans.biopsies.classify import DEFAULT_MTRY, write_predictions
from foldwise.plans.biopsies.samples import (
    FOLDS,
    SampleSets,
    read_samples,
    read_scaled_sets,
)
from foldwise.session import materialize, repartition_if_small, tidy
from foldwise.sources.datasets import MALIGNANT, is_malignant
from foldwise.sources.outputs import Run
from foldwise.sources.tables import N_FEATURES

REPORT_BINS = 20


@tidy
def feature_rank_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each feature into twenty quantile bins, and count total and malignant samples per bin.

    Tied values are binned by their midrank, so a feature with many ties has fewer bins.
    """
    samples = read_samples(spark, data_dir)
    binned = Binning.fit(samples, N_FEATURES, REPORT_BINS).cells(samples)
    return binned.groupBy("feature_no", "bin_no").agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("n_samples"),
        F.count_if(is_malignant()).alias("n_malignant"),
    )


@tidy
def best_feature_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold on each unscaled feature that best separates the diagnoses."""
    return find_best_split_per_feature(
        read_samples(spark, data_dir), N_FEATURES, TreeConfig().min_leaf
    )


@tidy
def forest_out_of_bag_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune ``mtry`` (features per split) by out-of-bag accuracy, fitting one forest per value."""
    return tune_out_of_bag(read_scaled_sets(spark, data_dir).train, N_FEATURES)


@tidy
def forest_out_of_bag_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute a forest's out-of-bag error and permutation importance, without a holdout set.

    One forest of 500 trees is fitted on all samples, and each tree is evaluated on its out-of-bag
    samples. Writes the ``scaling``, the ``model``, each sample's ``votes``, the ``error_curve`` by
    number of trees, and the ``report``, both overall and per diagnosis.
    """
    run = Run.over_tables(
        spark, "forest_out_of_bag_study", out_dir, data_dir, "biopsies"
    )
    raw_samples = read_samples(spark, data_dir)
    scaler = run.saved("scaling", FeatureScaler, lambda: FeatureScaler.fit(raw_samples))
    get_samples = cache(
        lambda: materialize(
            scaler.transform(repartition_if_small(raw_samples, "sample_id"))
        )
    )
    forest = run.saved(
        "model", Forest, lambda: fit_forest(get_samples(), N_FEATURES, DEFAULT_MTRY)
    )
    get_evaluator = cache(lambda: OutOfBagEvaluator.of(forest, get_samples()))

    def build_votes() -> DataFrame:
        malignant_votes = F.col("votes")[forest.classes.index(MALIGNANT)]
        predictions = get_evaluator().predictions().withColumn("votes", malignant_votes)
        return predictions.withColumnRenamed("votes", "n_malignant")

    def build_report() -> DataFrame:
        full_forest_errors = error_curve.where(F.col("n_trees") == len(forest.seeds))
        feature_no = F.explode(F.sequence(F.lit(1), F.lit(N_FEATURES))).alias(
            "feature_no"
        )
        grid = full_forest_errors.select("scope", feature_no, "n_samples", "oob_error")
        return grid.join(get_evaluator().importance(), ["scope", "feature_no"], "left")

    run.table("votes", build_votes)
    error_curve = run.table("error_curve", lambda: get_evaluator().error_curve())
    return run.table("report", build_report)


@tidy
def tree_pruning_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select the decision tree's pruning level by ten-fold cross-validation on the training set.

    Features are not scaled. Writes and returns the ``pruning`` table, with one row per tree size.
    Also writes the nodes of the best ``tree`` and, only after it is selected, its test results.
    """
    run = Run.over_tables(spark, "tree_pruning_study", out_dir, data_dir, "biopsies")
    get_sets = cache(lambda: SampleSets.split(read_samples(spark, data_dir)))
    get_results = cache(lambda: PruningResults.fit(get_sets().train, N_FEATURES, FOLDS))
    pruning_table = run.table("pruning", lambda: get_results().table(spark))
    tree = run.saved("tree", DecisionTree, lambda: get_results().best)
    write_predictions(run, lambda: tree.transform(get_sets().test).drop("features"))
    return pruning_table
