"""Tests for shuffle volume when iterating the bias model to convergence."""

from collections import Counter

import numpy as np

from foldwise.models.bias import fit_converged_bias
from tests.metrics import recorded_tasks


def test_ratings_are_shuffled_once_per_key_column_despite_user_skew(
    spark, no_broadcast, tmp_path
):
    id_exprs = (
        "if(id % 3 = 0, 0, id % 200) AS user_id",
        "pmod(xxhash64(id), 97) AS movie_id",
    )
    rating_expr = "double(1 + user_id % 3 + movie_id % 2) AS rating"
    ratings = (
        spark.range(0, 60_000, 1, 4).selectExpr(*id_exprs).selectExpr("*", rating_expr)
    )
    with recorded_tasks(spark, tmp_path) as tasks:
        model = fit_converged_bias(ratings)
    records_written = Counter()
    for stage, metrics in tasks:
        records_written[stage] += metrics["Shuffle Write Metrics"][
            "Shuffle Records Written"
        ]
    assert sum(count >= 60_000 for count in records_written.values()) == 2

    user, movie, rating = (column.to_numpy() for column in ratings.toArrow().columns)
    users, movies = (
        np.array(sorted(df.collect())) for df in (model.users, model.movies)
    )
    residual = rating - model.mu - users[user, 2] - movies[movie, 2]
    for key, (_, count, effect) in ((user, users.T), (movie, movies.T)):
        assert (count == np.bincount(key)).all()
        step = (np.bincount(key, residual) - model.lam * effect) / (count + model.lam)
        assert np.abs(step).max() <= 5e-4
