"""Tests for costs not visible in results: task skew, I/O, shuffle volume and leftover files."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from foldwise.models.bias import BiasPath
from foldwise.operators.joins import lookup
from foldwise.plans.ratings import baselines
from foldwise.plans.ratings.splits import RatingSets
from foldwise.session import materialize, session_settings, materialize_as_parquet, tidy
from foldwise.sources.tables import read_table
from tests.metrics import recorded_tasks

N_ROWS = 300_000


@pytest.fixture
def many_tasks(spark, no_broadcast):
    settings = {
        "shuffle.partitions": "32",
        "adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(
        spark, {f"spark.sql.{name}": value for name, value in settings.items()}
    ):
        yield


def make_skewed_df(spark):
    """Return a DataFrame with ``id`` and a skewed ``key`` that is 0 in a third of the rows."""
    return spark.range(0, N_ROWS, 1, 32).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )


def make_skewed_ratings(spark):
    column_exprs = (
        "key % 50000 AS user_id",
        "id % 997 AS movie_id",
        "double(id % 5 + 1) AS rating",
    )
    return make_skewed_df(spark).selectExpr("id AS row_id", *column_exprs)


def sweep_with_a_hot_user(spark):
    return BiasPath.fit(make_skewed_ratings(spark)).users


def split_with_a_hot_user(spark):
    return RatingSets.split(make_skewed_ratings(spark)).test


def lookup_with_a_hot_table_key(spark):
    return lookup(
        spark.range(N_ROWS).toDF("key"), make_skewed_df(spark).drop("id"), "key"
    )


@pytest.mark.parametrize(
    "job",
    [
        sweep_with_a_hot_user,
        split_with_a_hot_user,
        lookup_with_a_hot_table_key,
    ],
)
def test_task_skew_is_at_most_three_times_median(spark, many_tasks, tmp_path, job):
    with recorded_tasks(spark, tmp_path) as tasks:
        job(spark).write.format("noop").mode("append").save()
    assert tasks.worst_skew(least_rows=N_ROWS // 10) <= 3


def test_leaderboard_writes_ratings_at_most_once_and_reads_at_most_seven_times(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.1")
    n_ratings = read_table(spark, data_dir, "ratings").count()
    with recorded_tasks(spark, tmp_path) as tasks:
        baselines.baseline_rmse_leaderboard(spark, data_dir)
    assert tasks.total("Output Metrics", "Records Written") <= n_ratings
    assert tasks.total("Input Metrics", "Records Read") <= 7 * n_ratings


def test_jobs_clean_up_checkpoints_not_referenced_by_result(spark, small_dir, tmp_path):
    @tidy
    def job(should_fail=False):
        materialized_df = materialize_as_parquet(
            materialize(materialize_as_parquet(spark.range(5)))
        )
        assert not should_fail
        return materialized_df.union(materialize(materialized_df))

    input_df = materialize(spark.range(3))
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    initial_paths = set(checkpoint_dir.iterdir())
    assert baselines.final_bias_model(spark, small_dir, tmp_path).count() == 1
    assert tidy(lambda: job().union(input_df).count())() == 13
    with pytest.raises(AssertionError):
        job(should_fail=True)
    assert set(checkpoint_dir.iterdir()) <= initial_paths and input_df.count() == 3
    result_df = job()
    assert (
        len(set(checkpoint_dir.iterdir()) - initial_paths) == 2
        and result_df.count() == 10
    )
