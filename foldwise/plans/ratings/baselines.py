"""Jobs that fit, tune, compare and inspect the mean and bias baselines."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.numeric import round_for_comparison, power_of_ten_floor
from foldwise.models.bias import (
    DEFAULT_LAM,
    BiasModel,
    BiasPath,
    GenreMeans,
    MovieEffects,
    cross_validate_bias,
    fit_converged_bias,
    movie_totals,
)
from foldwise.models.recommend import recommend_by_bias
from foldwise.operators.evaluation import get_best_row, compare_rmse, rmse
from foldwise.operators.joins import lookup_all
from foldwise.operators.ranking import top_k
from foldwise.operators.sampling import assign_folds
from foldwise.plans.ratings.profile import describe_movies
from foldwise.plans.ratings.splits import RatingSets, read_usable_ratings
from foldwise.session import materialize, create_local_df, tidy
from foldwise.sources.outputs import Run
from foldwise.sources.tables import read_table

FOLDS = 5


def predict_baselines(
    pairs: DataFrame, bias_path: BiasPath, movies: DataFrame, lam: float
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the pairs joined to the six baselines' inputs, and the prediction columns by name."""
    genre_means = GenreMeans.fit(bias_path.movies.totals, movies)
    bias_path = bias_path.only([0, lam])
    predictions = {
        "mean": bias_path.movies.mean(),
        "genre": genre_means.prediction(),
        "movie": bias_path.movies.prediction(0),
        "movie_user": bias_path.prediction(0),
        "shrunk_movie": bias_path.movies.prediction(lam),
        "shrunk_movie_user": bias_path.prediction(lam),
    }
    movie_stats = materialize(
        bias_path.movies.totals.join(genre_means.by_movie(), "movie_id", "full")
    )
    return (
        lookup_all(
            pairs, movie_id=movie_stats, user_id=bias_path.users.drop("n_ratings")
        ),
        predictions,
    )


def compare_baselines(
    test: DataFrame, bias_path: BiasPath, movies: DataFrame, lam: float
) -> DataFrame:
    """Return ``method, n_test, rmse`` for each of the six baselines."""
    enriched, predictions = predict_baselines(test, bias_path, movies, lam)
    return compare_rmse(enriched, "method", predictions)


def compare_tuned_baselines(sets: RatingSets, movies: DataFrame) -> DataFrame:
    """Run ``compare_baselines`` at the lambda with the lowest movie-and-user test RMSE."""
    bias_path = BiasPath.fit(sets.train)
    return compare_baselines(
        sets.test, bias_path, movies, get_best_row(bias_path.sweep(sets.test))["lam"]
    )


def get_largest_residuals(
    test: DataFrame, effects: MovieEffects, movies: DataFrame, n: int = 10
) -> DataFrame:
    """Return the ``n`` ratings furthest from their movie's mean, with the signed ``residual``."""
    residual = (F.col("rating") - effects.prediction(0)).alias("residual")
    residuals = effects.attach(test).select("row_id", "movie_id", residual)
    largest = materialize(
        top_k(residuals, n, [round_for_comparison(F.abs("residual")).desc(), "row_id"])
    )
    with_titles = describe_movies(largest, movies, "title")
    return with_titles.select("place", "row_id", "movie_id", "title", "residual")


def get_best_and_worst_movies(
    effects: MovieEffects, movies: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top and bottom ``n`` movies by unregularized effect, with their rating counts."""
    effects_df = effects.totals.select(
        "movie_id", effects.effect(0).alias("b_i"), "n_ratings"
    )
    b_i = round_for_comparison("b_i")
    best = top_k(effects_df, n, [b_i.desc(), "movie_id"]).withColumn(
        "chart", F.lit("best")
    )
    worst = top_k(effects_df, n, [b_i.asc(), "movie_id"]).withColumn(
        "chart", F.lit("worst")
    )
    with_titles = describe_movies(materialize(best.union(worst)), movies, "title")
    return with_titles.select("chart", "place", "movie_id", "title", "b_i", "n_ratings")


def evaluate_on_holdout(model: BiasModel, holdout: DataFrame) -> DataFrame:
    """Return one row with ``n_development, n_holdout, mu`` and the holdout ``rmse``."""
    n_development = model.movies.agg(F.sum("n_ratings")).collect()[0][0] or 0
    n_holdout, holdout_rmse = (
        model.transform(holdout).agg(F.count("*"), rmse()).collect()[0]
    )
    schema = "n_development bigint, n_holdout bigint, mu double, rmse double"
    return create_local_df(
        holdout.sparkSession,
        [(n_development, n_holdout, model.mu, holdout_rmse)],
        schema,
    )


@tidy
def genre_mean_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the genre baseline: the mean rating for each distinct, unsplit ``genres`` string."""
    totals = movie_totals(read_usable_ratings(spark, data_dir))
    return GenreMeans.fit(totals, read_table(spark, data_dir, "movies")).groups


@tidy
def movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each movie's effect (offset from the global mean), with and without regularization."""
    effects = MovieEffects.fit(read_usable_ratings(spark, data_dir))
    return effects.totals.select(
        "movie_id",
        "n_ratings",
        effects.mean().alias("mu"),
        effects.effect(0).alias("b_plain"),
        effects.effect(DEFAULT_LAM).alias("b_shrunk"),
    )


@tidy
def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each user's effect on the movie model's residuals, with and without regularization."""
    bias_path = BiasPath.fit(read_usable_ratings(spark, data_dir), [0, DEFAULT_LAM])
    effect_cols = bias_path.user_effect(0).alias("b_plain"), bias_path.user_effect(
        DEFAULT_LAM
    ).alias("b_shrunk")
    return bias_path.users.select("user_id", "n_ratings", *effect_cols)


@tidy
def bias_lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the movie-and-user model's test RMSE for 41 lambda values, and flag the best."""
    sets = RatingSets.split(read_usable_ratings(spark, data_dir))
    return BiasPath.fit(sets.train).sweep(sets.test)


@tidy
def baseline_rmse_leaderboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the six baselines by test RMSE, and write a sorted ``leaderboard``."""
    job_name = "baseline_rmse_leaderboard"
    run = Run.over_tables(spark, job_name, out_dir, data_dir, "ratings", "movies")

    def build_leaderboard() -> DataFrame:
        sets = RatingSets.split(read_usable_ratings(spark, data_dir))
        results = compare_tuned_baselines(sets, read_table(spark, data_dir, "movies"))
        return results.sortWithinPartitions("rmse", "method")

    return run.table("leaderboard", build_leaderboard)


@tidy
def baseline_request_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each requested user-movie pair with all six baselines; null where one lacks data."""
    bias_path = BiasPath.fit(read_usable_ratings(spark, data_dir), [0, DEFAULT_LAM])
    requests, movies = (
        read_table(spark, data_dir, name) for name in ("score_requests", "movies")
    )
    enriched, predictions = predict_baselines(requests, bias_path, movies, DEFAULT_LAM)
    return enriched.select(
        "request_id", *[col.alias(f"p_{name}") for name, col in predictions.items()]
    )


@tidy
def largest_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten test ratings with the largest errors under the unregularized movie model."""
    sets = RatingSets.split(read_usable_ratings(spark, data_dir))
    movies = read_table(spark, data_dir, "movies")
    return get_largest_residuals(sets.test, MovieEffects.fit(sets.train), movies)


@tidy
def best_and_worst_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top and bottom ten movies by unregularized effect; most have very few ratings."""
    effects = MovieEffects.fit(read_usable_ratings(spark, data_dir))
    return get_best_and_worst_movies(effects, read_table(spark, data_dir, "movies"))


@tidy
def rmse_by_movie_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test RMSE with and without regularization, grouped by movie support.

    Support is the movie's number of training ratings, rounded down to a power of ten.
    """
    sets = RatingSets.split(read_usable_ratings(spark, data_dir))
    effects = MovieEffects.fit(sets.train)
    support = power_of_ten_floor(F.col("n_ratings")).alias("support")
    return (
        effects.attach(sets.test)
        .groupBy(support)
        .agg(
            F.count("*").alias("n_test"),
            rmse(prediction=effects.prediction(0)).alias("rmse_plain"),
            rmse(prediction=effects.prediction(DEFAULT_LAM)).alias("rmse_shrunk"),
        )
    )


@tidy
def bias_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the stability of the regularized movie-and-user model's RMSE across five folds."""
    with_folds = assign_folds(read_usable_ratings(spark, data_dir), FOLDS, "row_id")
    return cross_validate_bias(with_folds, FOLDS)


@tidy
def bias_effects_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alternately update the regularized movie and user effects until they converge."""
    model = fit_converged_bias(read_usable_ratings(spark, data_dir))
    movies = model.movies.select(F.lit("movie"), "*")
    users = model.users.select(F.lit("user"), "*")
    return movies.union(users).toDF("side", "id", "n_ratings", "effect")


@tidy
def bias_top_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's top ten unrated movies under the regularized bias model."""
    ratings = read_usable_ratings(spark, data_dir)
    return recommend_by_bias(BiasModel.fit(ratings), ratings)


@tidy
def final_bias_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune lambda on the train/test split, refit on the development set, and score the holdout.

    Writes the ``sweep``, the ``model`` and the one-row ``score``, which is returned.
    """
    run = Run.over_tables(spark, "final_bias_model", out_dir, data_dir, "ratings")
    get_sets = cache(lambda: RatingSets.split(read_usable_ratings(spark, data_dir)))
    best = get_best_row(
        run.table(
            "sweep", lambda: BiasPath.fit(get_sets().train).sweep(get_sets().test)
        )
    )
    model = run.saved(
        "model", BiasModel, lambda: BiasModel.fit(get_sets().development, best["lam"])
    )
    tuning_cols = F.lit(best["lam"]).alias("lam"), F.lit(best["rmse"]).cast(
        "double"
    ).alias("test_rmse")

    def score_holdout() -> DataFrame:
        metrics = evaluate_on_holdout(model, get_sets().holdout).withColumnRenamed(
            "rmse", "holdout_rmse"
        )
        return metrics.select(*tuning_cols, "*")

    return run.table("score", score_holdout)
