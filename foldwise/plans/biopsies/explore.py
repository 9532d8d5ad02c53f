"""Exploratory analysis of the samples: summary statistics, distances, clustering and PCA."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.vectors import euclidean, vector_literal
from foldwise.models.feature_tree import FeatureDistances
from foldwise.models.pca import PrincipalComponents
from foldwise.models.scaling import FeatureScaler, explode_features
from foldwise.operators.distance_moments import DistanceMoments
from foldwise.operators.distance_sums import distance_sums
from foldwise.operators.joins import lookup
from foldwise.operators.neighbors import PointIndex
from foldwise.operators.profiling import approx_quartiles, boxplot_stats
from foldwise.operators.quantiles import exact_quantiles
from foldwise.plans.biopsies.samples import read_samples, read_scaled_samples
from foldwise.session import (
    materialize,
    create_local_df,
    repartition_if_small,
    materialize_as_parquet,
    tidy,
)
from foldwise.sources.datasets import BENIGN, MALIGNANT, is_malignant, is_trainable
from foldwise.sources.outputs import Run
from foldwise.sources.tables import N_FEATURES, read_table

N_COMPONENTS = 10
N_FEATURE_CLUSTERS = 5


def first_look(biopsies: DataFrame) -> DataFrame:
    """Return a one-row profile of the dataset.

    It holds the row counts, the class balance, the features with the highest mean and the lowest
    standard deviation, and a sanity check of feature 1's z-scores.
    """
    is_valid = is_trainable(N_FEATURES)
    count_exprs = (
        F.count_if(is_valid),
        F.count_if(~is_valid),
        F.count_if(is_valid & is_malignant()),
    )
    n_samples, n_rejected, n_malignant = biopsies.agg(*count_exprs).collect()[0]
    samples_df = biopsies.where(is_valid)
    scaler = FeatureScaler.fit(samples_df)
    z_scores_df = explode_features(scaler.transform(samples_df, if_constant=None))
    first_feature_df = z_scores_df.where(
        (F.col("feature_no") == 1) & F.col("value").isNotNull()
    )
    z_stats = exact_quantiles(first_feature_df, "feature_no", "value", [0.5]).get(1)
    row = (
        n_samples,
        n_rejected,
        N_FEATURES,
        n_malignant / n_samples if n_samples else None,
        1 + scaler.means.index(max(scaler.means)) if n_samples else None,
        1 + scaler.sds.index(min(scaler.sds)) if n_samples > 1 else None,
        z_stats.sd if z_stats else None,
        z_stats.quantiles[0] if z_stats else None,
    )
    return create_local_df(
        biopsies.sparkSession,
        [row],
        "n_samples bigint, n_rejected bigint, n_features int, malignant_share double, "
        "highest_mean_feature int, lowest_sd_feature int, first_z_sd double, first_z_median double",
    )


def describe_features(samples_df: DataFrame) -> DataFrame:
    """Return ``feature_no, n_samples, mean, sd`` and the exact ``median`` of each feature."""
    feature_stats = exact_quantiles(
        explode_features(samples_df), "feature_no", "value", [0.5]
    )
    return create_local_df(
        samples_df.sparkSession,
        [
            (feature_no, s.count, s.mean, s.sd, *s.quantiles)
            for feature_no, s in sorted(feature_stats.items())
        ],
        "feature_no int, n_samples bigint, mean double, sd double, median double",
    )


def anchor_distances(
    samples_df: DataFrame, skip_first_per_class: bool = False
) -> DataFrame:
    """Compute the mean distance from the lowest-id sample to the other samples of each diagnosis.

    With ``skip_first_per_class``, the lowest-id sample of the other diagnosis is excluded too.
    """
    min_id_rows = samples_df.groupBy("diagnosis").agg(F.min("sample_id")).collect()
    first_ids = sorted(first_id for _, first_id in min_id_rows)
    anchor_df = samples_df.where(F.col("sample_id").isin(first_ids[:1])).select(
        "sample_id", "features"
    )
    anchor_id, anchor_features = next(iter(anchor_df.collect()), (None, []))
    excluded_ids = first_ids if skip_first_per_class else first_ids[:1]
    remaining_df = samples_df.where(~F.col("sample_id").isin(excluded_ids))
    return remaining_df.groupBy("diagnosis").agg(
        F.lit(anchor_id).cast("bigint").alias("anchor_id"),
        F.count("*").alias("n_samples"),
        F.avg(euclidean(F.col("features"), vector_literal(anchor_features))).alias(
            "mean_distance"
        ),
    )


def mean_class_distances(samples_df: DataFrame) -> DataFrame:
    """Compute each sample's mean distance to all other benign and all other malignant samples."""
    classes = {"mean_to_benign": BENIGN, "mean_to_malignant": MALIGNANT}
    class_indicators = [
        (F.col("diagnosis") == label).cast("int") for label in classes.values()
    ]
    class_sizes = dict(samples_df.groupBy("diagnosis").count().collect())
    mean_cols = [
        F.try_divide(
            F.col("sums")[i], class_sizes.get(label, 0) - class_indicators[i]
        ).alias(name)
        for i, (name, label) in enumerate(classes.items())
    ]
    sums_df = samples_df.join(
        distance_sums(samples_df, "sample_id", class_indicators), "sample_id"
    )
    return sums_df.select("sample_id", "diagnosis", *mean_cols)


def enclosed_class_distances(samples_df: DataFrame) -> DataFrame:
    """Approximate ``mean_class_distances``, with lower (``least``) and upper (``most``) bounds."""
    class_no = is_malignant().cast("int")
    moments = DistanceMoments.fit(samples_df, "sample_id", class_no, n_classes=2)
    class_sizes = dict(samples_df.groupBy(class_no).count().collect())
    mean_cols = {}
    for class_index, name in enumerate(["benign", "malignant"]):
        n_others = class_sizes.get(class_index, 0) - (class_no == class_index).cast(
            "int"
        )
        for prefix, field in {
            "mean": "estimate",
            "least": "least",
            "most": "most",
        }.items():
            mean_cols[f"{prefix}_to_{name}"] = F.try_divide(
                F.col("sums")[field][class_index], n_others
            )
    sums_df = samples_df.select(
        "sample_id", "diagnosis", moments.sums(F.col("features")).alias("sums")
    )
    return sums_df.withColumns(mean_cols).drop("sums")


def find_close_vector_pairs(samples_df: DataFrame, radius: float) -> DataFrame:
    """Return the ``distance`` of each pair of distinct feature vectors within ``radius``.

    Each side, ``_a`` and ``_b``, has its lowest sample id (``sample``), row count (``copies``) and
    ``malignant`` count. A vector with duplicates is also paired with itself, in a single row.
    """
    agg_exprs = {
        "sample": F.min("sample_id"),
        "copies": F.count("*"),
        "malignant": F.count_if(is_malignant()),
    }
    vectors_df = materialize(samples_df.groupBy("features").agg(*agg_exprs.values()))
    left_df, right_df = (
        vectors_df.toDF("features", *(f"{name}_{side}" for name in agg_exprs))
        for side in "ab"
    )
    index = PointIndex.build(right_df, "sample_b")
    pairs_df = index.within(
        repartition_if_small(left_df, "sample_a"),
        radius,
        ordered=("sample_a", "sample_b"),
    )
    return pairs_df.where("sample_a < sample_b OR copies_a > 1")


def find_close_sample_pairs(samples_df: DataFrame, radius: float) -> DataFrame:
    """Return ``sample_a, sample_b, distance, same_diagnosis`` for the pairs within ``radius``.

    The search runs on deduplicated vectors. Matches are then expanded to sample pairs with
    skew-tolerant joins that spread a large group of duplicates over many tasks.
    """
    vectors_df = materialize(
        samples_df.groupBy("features").agg(F.min("sample_id").alias("vector"))
    )
    members_df = materialize_as_parquet(
        lookup(samples_df, vectors_df, "features").select(
            "vector", "sample_id", "diagnosis"
        )
    )
    index = PointIndex.build(vectors_df.toDF("features", "b"), "b")
    vector_pairs_df = index.within(
        repartition_if_small(vectors_df.toDF("features", "a"), "a"),
        radius,
        ordered=("a", "b"),
    )
    left_expanded_df = materialize_as_parquet(
        lookup(
            materialize_as_parquet(vector_pairs_df),
            members_df.toDF("a", "id_a", "diagnosis_a"),
            "a",
            "inner",
        )
    )
    pairs_df = lookup(
        left_expanded_df, members_df.toDF("b", "id_b", "diagnosis_b"), "b", "inner"
    )
    return pairs_df.where("a <> b OR id_a < id_b").select(
        F.least("id_a", "id_b").alias("sample_a"),
        F.greatest("id_a", "id_b").alias("sample_b"),
        "distance",
        (F.col("diagnosis_a") == F.col("diagnosis_b")).alias("same_diagnosis"),
    )


def compute_pca_scores(
    samples_df: DataFrame, components: PrincipalComponents
) -> DataFrame:
    """Return ``sample_id, diagnosis, component, score`` for the first ten principal components."""
    projected_df = materialize(components.transform(samples_df, N_COMPONENTS))
    scores_df = explode_features(projected_df, "sample_id", "diagnosis")
    return scores_df.withColumnsRenamed({"feature_no": "component", "value": "score"})


def compute_pca_boxplot_stats(scores_df: DataFrame) -> DataFrame:
    """Compute box plot statistics of ``compute_pca_scores`` output by component and diagnosis."""
    stats_df = boxplot_stats(scores_df, ["component", "diagnosis"], "score")
    return stats_df.withColumnRenamed("n_rows", "n_samples")


@tidy
def biopsy_exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the dataset: row counts, class balance, feature extremes and a scaling check."""
    return first_look(read_table(spark, data_dir, "biopsies"))


@tidy
def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and exact median of every feature."""
    return describe_features(read_samples(spark, data_dir))


@tidy
def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every feature's quartiles per diagnosis in one scan, with at most 0.1% rank error."""
    values_df = explode_features(read_samples(spark, data_dir), "diagnosis")
    quartiles_df = approx_quartiles(values_df, ["feature_no", "diagnosis"], "value")
    return quartiles_df.withColumnRenamed("n_rows", "n_samples")


@tidy
def standardize_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute every value's z-score (null for a constant feature) and save the ``scaling``."""
    run = Run.over_tables(spark, "standardize_features", out_dir, data_dir, "biopsies")
    samples_df = read_samples(spark, data_dir)
    scaler = run.saved("scaling", FeatureScaler, lambda: FeatureScaler.fit(samples_df))
    z_scores_df = explode_features(
        scaler.transform(samples_df, if_constant=None), "sample_id"
    )
    return z_scores_df.withColumnRenamed("value", "z")


@tidy
def anchor_class_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean distance from the first sample to the benign and the malignant samples."""
    return anchor_distances(read_scaled_samples(spark, data_dir))


@tidy
def sample_class_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every sample's exact mean distance to each class, in quadratic time."""
    return mean_class_distances(read_scaled_samples(spark, data_dir))


@tidy
def approx_class_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sample's mean distance to each class in linear time, with guaranteed bounds."""
    return enclosed_class_distances(read_scaled_samples(spark, data_dir))


@tidy
def close_vector_pairs(
    spark: SparkSession, data_dir: str, radius: float = 1.0
) -> DataFrame:
    """List the pairs of distinct feature vectors within ``radius``, with their duplicate counts."""
    return find_close_vector_pairs(read_scaled_samples(spark, data_dir), radius)


@tidy
def close_sample_pairs(
    spark: SparkSession, data_dir: str, radius: float = 1.0
) -> DataFrame:
    """List the sample pairs within ``radius`` in z-score space, and whether diagnoses match."""
    return find_close_sample_pairs(read_scaled_samples(spark, data_dir), radius)


@tidy
def feature_distance_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature distances, with row-standardized values for a heatmap."""
    return FeatureDistances.fit(
        read_scaled_samples(spark, data_dir), N_FEATURES
    ).heatmap(spark)


@tidy
def feature_dendrogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the complete-linkage dendrogram of the features, one row per merge."""
    return FeatureDistances.fit(
        read_scaled_samples(spark, data_dir), N_FEATURES
    ).dendrogram(spark)


@tidy
def feature_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut the feature dendrogram into five clusters and list each cluster's members."""
    distances = FeatureDistances.fit(read_scaled_samples(spark, data_dir), N_FEATURES)
    return distances.clusters(spark, N_FEATURE_CLUSTERS)


@tidy
def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each component's standard deviation, explained variance ratio and cumulative ratio."""
    samples_df = read_scaled_samples(spark, data_dir)
    return PrincipalComponents.fit(samples_df, N_FEATURES).variance_table(spark)


@tidy
def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's loadings on the first ten principal components."""
    samples_df = read_scaled_samples(spark, data_dir)
    return PrincipalComponents.fit(samples_df, N_FEATURES).loading_table(
        spark, N_COMPONENTS
    )


@tidy
def pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every sample onto the first ten principal components, keeping its diagnosis."""
    samples_df = read_scaled_samples(spark, data_dir)
    return compute_pca_scores(
        samples_df, PrincipalComponents.fit(samples_df, N_FEATURES)
    )


@tidy
def pca_class_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the first ten principal components for each diagnosis."""
    return compute_pca_boxplot_stats(pca_scores(spark, data_dir))
