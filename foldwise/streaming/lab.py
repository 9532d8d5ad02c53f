"""Streaming jobs for incoming lab sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.numeric import is_finite
from foldwise.models.centroids import Centroids
from foldwise.models.scaling import FeatureScaler
from foldwise.plans.biopsies.lab import pending_sheets
from foldwise.plans.biopsies.samples import read_samples
from foldwise.session import create_local_df
from foldwise.sources.outputs import Run
from foldwise.sources.tables import FEATURE_NAMES, stream_table
from foldwise.sources.versioned import KeyedTable
from foldwise.streaming.runner import (
    append_to_table,
    run_foreach_batch,
    deduplicate_stream,
)


def stream_lab_feature_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each feature's mean and standard deviation, used for scaling, into ``statistics``."""
    run = Run.open(spark, "stream_lab_feature_statistics", out_dir)
    schema = (
        "feature_name string, n_values bigint, n_missing bigint, mean double, sd double"
    )
    table = KeyedTable(spark, run.path("statistics"), schema, ["feature_name"])
    sheets = stream_table(spark, data_dir, "lab_sheets").select(
        "sheet_id", *FEATURE_NAMES
    )
    finite_value = F.when(is_finite(F.col("value")), F.col("value"))
    statistics = (
        deduplicate_stream(sheets, "sheet_id")
        .unpivot("sheet_id", list(FEATURE_NAMES), "feature_name", "value")
        .groupBy("feature_name")
        .agg(
            F.count(finite_value).alias("n_values"),
            F.count_if(finite_value.isNull()).alias("n_missing"),
            F.avg(finite_value).alias("mean"),
            F.stddev_samp(finite_value).alias("sd"),
        )
    )
    run_foreach_batch(statistics, run, table.upsert)
    names_df = create_local_df(
        spark, [(name,) for name in FEATURE_NAMES], "feature_name string"
    )
    return names_df.join(table.read(), "feature_name", "left").fillna(
        0, ["n_values", "n_missing"]
    )


def stream_lab_classification(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify each pending sheet once, using the nearest class centroid of the labelled biopsies.

    The fitted ``scaling`` and ``centres`` are reused across restarts, and predictions are appended
    to ``classified``. Sheets with a missing measurement get a null prediction and distance.
    """
    run = Run.open(spark, "stream_lab_classification", out_dir)
    samples = read_samples(spark, data_dir)
    scaler = run.saved("scaling", FeatureScaler, lambda: FeatureScaler.fit(samples))
    centroids = run.saved(
        "centres", Centroids, lambda: Centroids.of_classes(scaler.transform(samples))
    )
    pending = pending_sheets(stream_table(spark, data_dir, "lab_sheets"))
    classified = centroids.transform(
        scaler.transform(deduplicate_stream(pending, "sheet_id"))
    )
    predictions = classified.select("sheet_id", "predicted", "distance")
    return append_to_table(predictions, run, "classified")
