"""End-to-end tests for the pipelines that run from raw input to final metrics."""

import inspect
import math
import threading
from pathlib import Path

import pytest
from foldwise.plans.biopsies import study as biopsy_study
from foldwise.plans.biopsies.classify import ForestTuningConfig
from tests import made_up
from tests.compare import fetch_rows

SMALL_FOREST_CONFIG = ForestTuningConfig(resamples=5, tuning_trees=50)


@pytest.fixture
def raw_files(tmp_path):
    tables = made_up.edge_case_tables()
    for name in ("rating_lines", "movie_lines"):
        (tmp_path / name).write_text(
            "".join(f"{line}\n" for _, line in tables[name]), "utf-8"
        )
    return str(tmp_path / "rating_lines"), str(tmp_path / "movie_lines")


def get_parquet_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def stop(*_):
    raise InterruptedError("stopped by the test")


def assert_resumes_after_interruption(monkeypatch, target, attr_name, job, out_dir):
    """Interrupt ``job`` at ``attr_name``, rerun it, and assert existing output is not rewritten."""
    with monkeypatch.context() as patch:
        patch.setattr(target, attr_name, stop)
        with pytest.raises(InterruptedError):
            job()
    mtimes_before_resume = get_parquet_mtimes(out_dir)
    result = job().collect()
    assert (
        mtimes_before_resume
        and mtimes_before_resume.items() < get_parquet_mtimes(out_dir).items()
    )
    return result


def assert_leaderboard_accuracy(leaderboard):
    rows_by_model = {row["model"]: row for row in leaderboard}
    assert set(rows_by_model) == {
        "kmeans",
        "logistic",
        "ridge",
        "lasso",
        "knn",
        "forest",
    }
    kmeans_row = rows_by_model.pop("kmeans")
    assert kmeans_row[1:3] == (None, None) and kmeans_row["test_accuracy"] >= 0.8
    for model, row in rows_by_model.items():
        assert min(row["resampled_accuracy"], row["test_accuracy"]) >= 0.88
        assert (row["setting"] is None) == (model == "logistic")
        assert row["n_test"] == kmeans_row["n_test"]


def test_classifier_leaderboard_reports_best_tuning_accuracy_per_model(
    spark, medium_dir, tmp_path
):
    leaderboard_df = biopsy_study.classifier_leaderboard(
        spark, medium_dir, tmp_path, SMALL_FOREST_CONFIG
    )
    rows = leaderboard_df.collect()
    assert_leaderboard_accuracy(rows)
    for row in rows:
        if row["model"] != "kmeans":
            tuning_df = spark.read.parquet(str(tmp_path / row["model"] / "tuning"))
            assert (
                row["resampled_accuracy"]
                == tuning_df.groupBy().max("accuracy").first()[0]
            )


def test_both_studies_default_to_25_resamples_and_500_trees():
    for job in (
        biopsy_study.classifier_leaderboard,
        biopsy_study.biopsy_study_end_to_end,
    ):
        config = inspect.signature(job).parameters["search"].default
        assert (config.resamples, config.tuning_trees, config.final_trees) == (
            25,
            500,
            500,
        )


def test_resumed_biopsy_study_does_not_retrain_forest(
    spark, medium_dir, tmp_path, monkeypatch
):
    def job():
        return biopsy_study.biopsy_study_end_to_end(
            spark, medium_dir, tmp_path, SMALL_FOREST_CONFIG
        )

    grow_calls = []
    original_grow = ForestTuningConfig.grow
    monkeypatch.setattr(
        ForestTuningConfig,
        "grow",
        lambda *args: grow_calls.append(args) or original_grow(*args),
    )
    leaderboard = assert_resumes_after_interruption(
        monkeypatch, biopsy_study, "feature_importance", job, tmp_path
    )
    assert_leaderboard_accuracy(leaderboard)
    reports = ["data/rejected_counts", "exploration/pca_boxplots", "knn/tuning"]
    reports += ["forest/importance", "tree/nodes"]
    assert (
        all((tmp_path / name / "_SUCCESS").exists() for name in reports)
        and len(grow_calls) == 1
    )


def test_classifiers_run_concurrently_and_failures_do_not_block_others(
    spark, small_dir, tmp_path, monkeypatch
):
    start_barrier = threading.Barrier(2, timeout=60)

    def wait_then_fail(*_):
        start_barrier.wait()
        stop()

    monkeypatch.setattr(biopsy_study.classify, "classify_by_kmeans", wait_then_fail)
    monkeypatch.setattr(ForestTuningConfig, "tune", wait_then_fail)
    with pytest.raises(InterruptedError):
        biopsy_study.classifier_leaderboard(spark, small_dir, tmp_path)
    completed_models = {path.parent.name for path in tmp_path.glob("*/predictions")}
    assert completed_models == {"logistic", "ridge", "lasso", "knn"}
    assert not (tmp_path / "leaderboard").exists()
