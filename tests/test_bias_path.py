"""Tests for shuffle volume when fitting the bias model's regularization path."""

from foldwise.models import bias
from foldwise.session import session_settings
from tests.compare import assert_same_rows
from tests.metrics import recorded_tasks


def test_repartitioning_by_user_halves_shuffle_bytes_and_limits_skew(
    spark, tmp_path, monkeypatch
):
    user_expr = "if(id % 3 = 0, 0, id % 2000) AS user_id"
    other_exprs = "pmod(xxhash64(id), 997) AS movie_id", "double(id % 5 + 1) AS rating"
    ratings = spark.range(0, 80_000, 1, 32).selectExpr(user_expr, *other_exprs)
    user_results = []
    shuffle_bytes = []
    monkeypatch.setattr(bias, "parallelism", lambda _: 16, raising=False)
    for threshold in (10**9, 0):
        monkeypatch.setattr(bias, "_SCATTERED_SUMS", threshold, raising=False)
        (log_dir := tmp_path / str(threshold)).mkdir()
        with session_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            with recorded_tasks(spark, log_dir) as tasks:
                user_results.append(bias.BiasPath.fit(ratings).users.collect())
        shuffle_bytes.append(
            tasks.total("Shuffle Write Metrics", "Shuffle Bytes Written")
        )
    assert_same_rows(*user_results)
    assert shuffle_bytes[1] < shuffle_bytes[0] / 2
    assert tasks.worst_skew(least_rows=80_000) <= 3
