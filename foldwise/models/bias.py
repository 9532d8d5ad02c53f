"""Baseline models that predict a rating as the global mean plus movie and user effects.

Effects are fitted sequentially in a single round. ``mu`` is the mean rating. The movie effect is
``b_i = sum(rating - mu) / (n + lam)`` over the movie's n ratings, and the user effect is then
``b_u = sum(rating - mu - b_i) / (n + lam)`` over the user's. The regularization parameter ``lam``
shrinks effects based on few ratings towards zero. Predictions are not clipped, and are null for
unseen keys.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators.evaluation import mark_best, rmse
from foldwise.operators.joins import SaltedPartitioning, lookup, lookup_all
from foldwise.session import cached, materialize, parallelism, create_local_df
from foldwise.sources.outputs import publish_tables_atomically

DEFAULT_LAM = 4.75
LAM_GRID = tuple(step / 4 for step in range(41))

# Each task shuffles one partial sum per user and lambda, which can approach one per rating and
# lambda. Above both of these thresholds, it is cheaper to repartition by user before aggregating.
_FEW_LAMS = 3
_SCATTERED_SUMS = 1 << 25
_RATINGS_PER_PATH_TASK = 2_000_000
# Larger partitions produce fewer partial sums per key.
_RATINGS_PER_REFIT_TASK = 16_000_000


def regularized_mean(total: Column, count: Column, lam: float) -> Column:
    """Return the mean shrunk towards zero, equivalent to adding ``lam`` zero observations."""
    return F.try_divide(total, count + lam)


def movie_totals(ratings: DataFrame) -> DataFrame:
    """Return ``movie_id, n_ratings, rating_sum``, sufficient statistics for ``mu`` and ``b_i``."""
    return ratings.groupBy("movie_id").agg(
        F.count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum")
    )


@dataclass(frozen=True)
class MovieEffects:
    """The global mean and per-movie totals, from which ``b_i`` is derived for any ``lam``."""

    mu: float | None
    n_ratings: int
    totals: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame) -> MovieEffects:
        """Fit with a single aggregation."""
        return cls.from_totals(movie_totals(ratings))

    @classmethod
    def from_totals(cls, totals: DataFrame) -> MovieEffects:
        """Build from precomputed ``movie_totals``, such as an incrementally updated table."""
        totals = materialize(totals)
        total, count = totals.agg(F.sum("rating_sum"), F.sum("n_ratings")).collect()[0]
        return cls(total / count if count else None, count or 0, totals)

    def mean(self) -> Column:
        """Return ``mu`` as a literal column."""
        return F.lit(self.mu).cast("double")

    def effect(self, lam: float) -> Column:
        """Return the ``b_i`` expression, for use on ``totals`` or the output of ``attach``."""
        count = F.col("n_ratings")
        return regularized_mean(F.col("rating_sum") - count * self.mean(), count, lam)

    def prediction(self, lam: float) -> Column:
        """Return the ``mu + b_i`` expression, for use on the output of ``attach``."""
        return self.mean() + self.effect(lam)

    def attach(self, rows: DataFrame) -> DataFrame:
        """Join the per-movie totals onto ``rows`` by ``movie_id``."""
        return lookup(rows, self.totals, "movie_id")


@dataclass(frozen=True)
class GenreMeans:
    """The unregularized mean rating for each distinct ``genres`` string.

    Movies with no genres or no catalog entry are grouped under a null key.
    """

    groups: DataFrame
    catalog: DataFrame

    @classmethod
    def fit(cls, totals: DataFrame, movies: DataFrame) -> GenreMeans:
        """Fit from ``movie_totals`` to avoid joining individual ratings to the catalog."""
        catalog = movies.select("movie_id", "genres")
        count = F.sum("n_ratings")
        groups = (
            totals.join(catalog, "movie_id", "left")
            .groupBy("genres")
            .agg(
                count.alias("n_ratings"),
                (F.sum("rating_sum") / count).alias("mean_rating"),
            )
        )
        return cls(materialize(groups), catalog)

    def by_movie(self) -> DataFrame:
        """Return the lookup table required by ``prediction``, keyed on ``movie_id``."""
        means = self.groups.select("genres", F.col("mean_rating").alias("genre_mean"))
        tagged = lookup(
            self.catalog.where(F.col("genres").isNotNull()), means, "genres"
        )
        return tagged.select("movie_id", "genre_mean", F.lit(True).alias("has_genres"))

    def prediction(self) -> Column:
        """Return the mean rating of the movie's genre group, or null if it has no ratings."""
        untagged = self.groups.where(F.col("genres").isNull()).agg(F.max("mean_rating"))
        return F.when(F.col("has_genres"), F.col("genre_mean")).otherwise(
            untagged.collect()[0][0]
        )


@dataclass(frozen=True)
class BiasModel:
    """A fitted ``mu + b_i + b_u`` model.

    ``movies`` has columns ``movie_id, n_ratings, b_i``; ``users`` has ``user_id, n_ratings, b_u``.
    """

    mu: float | None
    lam: float
    movies: DataFrame
    users: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame, lam: float = DEFAULT_LAM) -> BiasModel:
        """Fit movie effects, then user effects. A ``lam`` of 0 disables regularization."""
        return BiasPath.fit(ratings, [lam]).at(lam)

    def transform(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to rows with a ``user_id`` and a ``movie_id``."""
        movies = self.movies.drop("n_ratings")
        users = self.users.drop("n_ratings")
        joined = lookup_all(pairs, movie_id=movies, user_id=users)
        prediction = F.lit(self.mu) + F.col("b_i") + F.col("b_u")
        return joined.select(*pairs.columns, prediction.alias("prediction"))

    def save(self, folder: str) -> None:
        """Write the model to a new directory."""
        spark = self.users.sparkSession
        summary = create_local_df(spark, [(self.mu, self.lam)], "mu double, lam double")
        publish_tables_atomically(
            {"summary": summary, "movies": self.movies, "users": self.users}, folder
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> BiasModel:
        """Load a model written by ``save``."""
        summary, movies, users = (
            spark.read.parquet(f"{folder}/{name}")
            for name in ("summary", "movies", "users")
        )
        return cls(*summary.collect()[0], movies, users)


@dataclass(frozen=True)
class BiasPath:
    """The bias model's regularization path. All lambdas share one fit's joins and shuffles."""

    lams: tuple[float, ...]
    movies: MovieEffects
    users: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame, lams: Sequence[float] = LAM_GRID) -> BiasPath:
        """Fit all ``lams`` at once, with one effect column per lambda in the user table."""
        movies = MovieEffects.fit(ratings)
        count = F.count("*")
        residual_sums = (
            F.sum(F.col("rating") - movies.prediction(lam)) for lam in lams
        )
        effects = [
            regularized_mean(residual_sum, count, lam).alias(f"b_u_{i}")
            for i, (residual_sum, lam) in enumerate(zip(residual_sums, lams))
        ]
        rows = movies.attach(ratings.select("user_id", "movie_id", "rating"))
        if len(lams) > _FEW_LAMS and len(lams) * movies.n_ratings > _SCATTERED_SUMS:
            n_tasks = _get_task_count(movies, _RATINGS_PER_PATH_TASK)
            rows = SaltedPartitioning.of(
                rows.drop("movie_id"), "user_id", n_tasks, source=ratings
            ).rows
        users = rows.groupBy("user_id").agg(count.alias("n_ratings"), *effects)
        return cls(tuple(lams), movies, materialize(users))

    def user_effect(self, lam: float) -> Column:
        """Return the ``b_u`` column, for use on ``users`` or the output of ``attach``."""
        return F.col(f"b_u_{self.lams.index(lam)}")

    def prediction(self, lam: float) -> Column:
        """Return the ``mu + b_i + b_u`` expression, for use on the output of ``attach``."""
        return self.movies.prediction(lam) + self.user_effect(lam)

    def attach(self, rows: DataFrame) -> DataFrame:
        """Join the per-movie totals and the user effects onto ``rows``."""
        return lookup_all(
            rows, movie_id=self.movies.totals, user_id=self.users.drop("n_ratings")
        )

    def only(self, lams: Sequence[float]) -> BiasPath:
        """Restrict the path to ``lams``, pruning the other effect columns from the user table."""
        effects = [
            self.user_effect(lam).alias(f"b_u_{i}") for i, lam in enumerate(lams)
        ]
        users = self.users.select("user_id", "n_ratings", *effects)
        return BiasPath(tuple(lams), self.movies, users)

    def at(self, lam: float) -> BiasModel:
        """Return the model for one of the fitted lambdas."""
        b_i = self.movies.effect(lam).alias("b_i")
        b_u = self.user_effect(lam).alias("b_u")
        return BiasModel(
            self.movies.mu,
            float(lam),
            self.movies.totals.select("movie_id", "n_ratings", b_i),
            self.users.select("user_id", "n_ratings", b_u),
        )

    def sweep(self, test: DataFrame) -> DataFrame:
        """Return ``lam, n_test, rmse, is_best`` per lambda. Ties go to the smallest lambda."""
        rmse_exprs = [rmse(prediction=self.prediction(lam)) for lam in self.lams]
        n_test, *rmse_values = (
            self.attach(test).agg(F.count("*"), *rmse_exprs).collect()[0]
        )
        metrics = create_local_df(
            test.sparkSession,
            [(lam, n_test, error) for lam, error in zip(self.lams, rmse_values)],
            "lam double, n_test bigint, rmse double",
        )
        return mark_best(metrics, [F.round("rmse", 13).asc_nulls_last(), "lam"])


def cross_validate_bias(
    ratings: DataFrame, n_folds: int, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Score each ``fold`` with a model trained on the other folds, fitting all models at once.

    Returns ``fold, n_train, n_cold, n_scored, rmse``. ``n_cold`` counts cold-start rows, whose user
    or movie occurs in no other fold.
    """
    fold_stats = ratings.groupBy("fold").agg(F.count("*"), F.sum("rating")).collect()
    n_train = [
        sum(n for fold, n, _ in fold_stats if fold != holdout)
        for holdout in range(n_folds)
    ]
    sums = [
        sum(total for fold, _, total in fold_stats if fold != holdout)
        for holdout in range(n_folds)
    ]
    means = [total / n if n else 0.0 for total, n in zip(sums, n_train)]

    def fit_effect(holdout: int, baseline: Column | float) -> Column:
        residual = F.when(F.col("fold") != holdout, F.col("rating") - baseline)
        return regularized_mean(F.sum(residual), F.count(residual), lam)

    by_movie = F.array(
        *[fit_effect(holdout, mu) + mu for holdout, mu in enumerate(means)]
    )
    movies = materialize(ratings.groupBy("movie_id").agg(by_movie.alias("by_movie")))
    with_movies = lookup(ratings, movies, "movie_id")
    by_user = F.array(
        *[fit_effect(holdout, F.col("by_movie")[holdout]) for holdout in range(n_folds)]
    )
    users = materialize(with_movies.groupBy("user_id").agg(by_user.alias("by_user")))

    fold = F.col("fold")
    error = F.col("rating") - F.col("by_movie")[fold] - F.col("by_user")[fold]
    scores = (
        lookup_all(ratings, movie_id=movies, user_id=users)
        .groupBy("fold")
        .agg(
            F.count_if(error.isNull()).alias("n_cold"),
            F.count(error).alias("n_scored"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )
    )
    train_sizes = create_local_df(
        ratings.sparkSession, enumerate(n_train), "fold int, n_train bigint"
    )
    return train_sizes.join(scores, "fold", "left").fillna(0, ["n_cold", "n_scored"])


def fit_converged_bias(
    ratings: DataFrame,
    lam: float = DEFAULT_LAM,
    tolerance: float = 5e-4,
    max_iterations: int = 1000,
) -> BiasModel:
    """Alternately refit user and movie effects until none would change by more than ``tolerance``.

    This minimizes the squared error plus ``lam`` times the squared effects, with ``mu`` fixed.
    Plain alternation converges slowly along one direction: raising all movie effects while lowering
    all user effects leaves the predictions unchanged. The optimal shift has a closed form, so each
    iteration applies it.

    The ratings are partitioned once by user and once by movie, so iterations shuffle only effects
    and partial sums.
    """
    ratings = ratings.select("user_id", "movie_id", "rating")
    initial = MovieEffects.fit(ratings)
    n_tasks = _get_task_count(initial, _RATINGS_PER_REFIT_TASK)
    by_user, by_movie = (
        SaltedPartitioning.of(ratings, key, n_tasks) for key in ("user_id", "movie_id")
    )

    def refit(
        key: str, output_col: str, partitioned: SaltedPartitioning, fixed: DataFrame
    ) -> DataFrame:
        _, fixed_effect_col = fixed.columns
        residual_sum = F.sum(F.col("rating") - initial.mean() - F.col(fixed_effect_col))
        grouped = partitioned.lookup(fixed).groupBy(key)
        count = F.count("*")
        return grouped.agg(
            count.alias("n_ratings"),
            regularized_mean(residual_sum, count, lam).alias(output_col),
        )

    movies = initial.totals.select(
        "movie_id", "n_ratings", initial.effect(lam).alias("b_i")
    )
    with cached(by_user.rows), cached(by_movie.rows):
        # Materialize the caches first: the planner only sees the partitioning of a populated cache.
        by_user.rows.count()
        by_movie.rows.count()
        for _ in range(max_iterations):
            users = materialize(
                refit("user_id", "b_u", by_movie, movies.select("movie_id", "b_i"))
            )
            updated_movies = refit(
                "movie_id", "answer", by_user, users.select("user_id", "b_u")
            )
            compared = materialize(
                updated_movies.join(movies.drop("n_ratings"), "movie_id")
            )
            deltas = compared.select(
                F.abs(F.col("answer") - F.col("b_i")).alias("gap"), "answer"
            )
            all_effects = deltas.union(users.select(F.lit(0.0), -F.col("b_u")))
            max_delta, shift = all_effects.agg(F.max("gap"), F.avg("answer")).collect()[
                0
            ]
            if (max_delta or 0.0) <= tolerance:
                return BiasModel(initial.mu, lam, movies, users)
            count = F.col("n_ratings")
            shifted = F.col("answer") - regularized_mean(count * shift, count, lam)
            movies = compared.select("movie_id", "n_ratings", shifted.alias("b_i"))
    raise RuntimeError(f"the effects did not agree within {max_iterations} iterations")


def _get_task_count(movies: MovieEffects, ratings_per_task: int) -> int:
    cores = parallelism(movies.totals.sparkSession)
    return cores * max(math.ceil(movies.n_ratings / (cores * ratings_per_task)), 1)
