"""DuckDB SQL equivalents of the ``baselines`` jobs."""

from foldwise.plans.ratings.splits_sql import RATING_SPLIT_CTES, USABLE_RATINGS_CTE


def bias_ctes(prefix: str, source: str, lam_query: str) -> str:
    """Build ``<prefix>_mean``, ``_movies`` and ``_users`` CTEs for the lambdas in ``lam_query``."""
    return f"""
    {prefix}_mean AS (SELECT avg(rating) AS mu FROM {source}),
    {prefix}_movies AS MATERIALIZED (
        SELECT lam::DOUBLE AS lam, mu, movie_id, count(*) AS n_movie,
            sum(rating - mu) / (count(*) + lam) AS b_i
        FROM {source}, {prefix}_mean, ({lam_query}) grid(lam) GROUP BY grid.lam, mu, movie_id
    ),
    {prefix}_users AS MATERIALIZED (
        SELECT lam, user_id, count(*) AS n_user, sum(rating - mu - b_i) / (count(*) + lam) AS b_u
        FROM {source} JOIN {prefix}_movies USING (movie_id) GROUP BY lam, user_id
    )"""


def _baseline_prediction_ctes(train_table: str, pairs_table: str, lam: str) -> str:
    return f"""
    genre_means AS (
        SELECT genres, avg(rating) AS genre_mean
        FROM {train_table} LEFT JOIN movies USING (movie_id) GROUP BY genres
    ),
    predicted AS (
        SELECT p.*, fit_mean.mu AS p_mean, genre_mean AS p_genre,
            m0.mu + m0.b_i AS p_movie, m0.mu + m0.b_i + u0.b_u AS p_movie_user,
            m1.mu + m1.b_i AS p_shrunk_movie, m1.mu + m1.b_i + u1.b_u AS p_shrunk_movie_user
        FROM fit_mean, {pairs_table} p
        LEFT JOIN movies USING (movie_id)
        LEFT JOIN genre_means g ON g.genres IS NOT DISTINCT FROM movies.genres
        LEFT JOIN (FROM fit_movies WHERE lam = 0) m0 USING (movie_id)
        LEFT JOIN (FROM fit_users WHERE lam = 0) u0 USING (user_id)
        LEFT JOIN (FROM fit_movies WHERE lam = {lam}) m1 USING (movie_id)
        LEFT JOIN (FROM fit_users WHERE lam = {lam}) u1 USING (user_id)
    )"""


_FULL_FIT_CTES = (
    f"{USABLE_RATINGS_CTE}, {bias_ctes('fit', 'used', 'VALUES (0), (4.75)')}"
)
_TRAIN_FIT_CTES = (
    f"{RATING_SPLIT_CTES}, {bias_ctes('fit', 'train', 'VALUES (0), (4.75)')}"
)
_LAMBDA_SWEEP_CTES = f"""
    {RATING_SPLIT_CTES},
    lams AS (SELECT step / 4 AS lam FROM range(41) steps(step)),
    {bias_ctes("fit", "train", "FROM lams")},
    errors AS (
        SELECT lam, rating - mu - b_i - b_u AS miss
        FROM test JOIN fit_movies USING (movie_id) JOIN fit_users USING (lam, user_id)
    ),
    sweep AS MATERIALIZED (
        SELECT lam, count(miss) AS n_test, sqrt(avg(miss * miss)) AS rmse
        FROM lams LEFT JOIN errors USING (lam) GROUP BY lam
    ),
    best AS (SELECT * FROM sweep ORDER BY round(rmse, 13), lam LIMIT 1)"""

GENRE_MEAN_MODEL = f"""
    WITH {USABLE_RATINGS_CTE}
    SELECT genres, count(*) AS n_ratings, avg(rating) AS mean_rating
    FROM used LEFT JOIN movies USING (movie_id) GROUP BY genres"""

MOVIE_EFFECTS = f"""
    WITH {_FULL_FIT_CTES}
    SELECT movie_id, n_movie AS n_ratings, mu,
        max(b_i) FILTER (lam = 0) AS b_plain, max(b_i) FILTER (lam > 0) AS b_shrunk
    FROM fit_movies GROUP BY ALL"""

USER_EFFECTS = f"""
    WITH {_FULL_FIT_CTES}
    SELECT user_id, n_user AS n_ratings,
        max(b_u) FILTER (lam = 0) AS b_plain, max(b_u) FILTER (lam > 0) AS b_shrunk
    FROM fit_users GROUP BY ALL"""

BIAS_LAMBDA_SWEEP = f"WITH {_LAMBDA_SWEEP_CTES} SELECT *, lam = (SELECT lam FROM best) AS is_best FROM sweep"

BASELINE_RMSE_LEADERBOARD = (
    f"WITH {_LAMBDA_SWEEP_CTES}, {_baseline_prediction_ctes('train', 'test', '(SELECT lam FROM best)')}"
) + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS method, count(*) AS n_test, sqrt(avg((rating - p_{name}) ** 2)) AS rmse
    FROM predicted"""
    for name in (
        "mean",
        "genre",
        "movie",
        "movie_user",
        "shrunk_movie",
        "shrunk_movie_user",
    )
)

BASELINE_REQUEST_SCORES = f"""
    WITH {_FULL_FIT_CTES}, {_baseline_prediction_ctes("used", "score_requests", "4.75")}
    SELECT * EXCLUDE (user_id, movie_id) FROM predicted"""

LARGEST_RESIDUALS = f"""
    WITH {_TRAIN_FIT_CTES},
    residuals AS (
        SELECT row_id, movie_id, title, rating - mu - b_i AS residual
        FROM test JOIN fit_movies USING (movie_id) LEFT JOIN movies USING (movie_id) WHERE lam = 0
    )
    SELECT (row_number() OVER (ORDER BY round(abs(residual), 9) DESC, row_id))::INT AS place, *
    FROM residuals QUALIFY place <= 10"""

BEST_AND_WORST_MOVIES = f"""
    WITH {_FULL_FIT_CTES}, charts(chart, direction) AS (VALUES ('best', -1), ('worst', 1))
    SELECT chart,
        (row_number() OVER (PARTITION BY chart ORDER BY direction * round(b_i, 9), movie_id))::INT
            AS place,
        movie_id, title, b_i, n_movie AS n_ratings
    FROM charts, fit_movies LEFT JOIN movies USING (movie_id) WHERE lam = 0 QUALIFY place <= 10"""

RMSE_BY_MOVIE_SUPPORT = f"""
    WITH {_TRAIN_FIT_CTES}
    SELECT (10 ** floor(log10(n_movie)))::BIGINT AS support, count(*) FILTER (lam = 0) AS n_test,
        sqrt(avg((rating - mu - b_i) ** 2) FILTER (lam = 0)) AS rmse_plain,
        sqrt(avg((rating - mu - b_i) ** 2) FILTER (lam > 0)) AS rmse_shrunk
    FROM test JOIN fit_movies USING (movie_id) GROUP BY support"""

BIAS_CROSS_VALIDATION = f"""
    WITH {USABLE_RATINGS_CTE},
    dealt AS MATERIALIZED (
        SELECT *, (row_number() OVER (ORDER BY md5('fold:1:' || row_id)) - 1) % 5 AS fold FROM used
    )""" + " UNION ALL ".join(
    f"""
    SELECT * FROM (
        WITH rest AS (FROM dealt WHERE fold <> {fold}), {bias_ctes("fit", "rest", "SELECT 4.75")}
        SELECT {fold} AS fold, (SELECT count(*) FROM rest) AS n_train,
            count(*) - count(b_i + b_u) AS n_cold, count(b_i + b_u) AS n_scored,
            sqrt(avg((rating - mu - b_i - b_u) ** 2)) AS rmse
        FROM dealt LEFT JOIN fit_movies USING (movie_id) LEFT JOIN fit_users USING (user_id)
        WHERE dealt.fold = {fold}
    )""" for fold in range(5)
)

BIAS_TOP_RECOMMENDATIONS = f"""
    WITH {USABLE_RATINGS_CTE}, {bias_ctes("fit", "used", "SELECT 4.75")},
    chart AS (
        SELECT *, row_number() OVER (ORDER BY round(b_i, 9) DESC, movie_id) AS standing
        FROM fit_movies
    )
    SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY standing))::INT AS place,
        movie_id, mu + b_i + b_u AS prediction
    FROM (FROM fit_users JOIN chart ON standing <= n_user + 10) candidates
    ANTI JOIN used USING (user_id, movie_id)
    QUALIFY place <= 10"""

FINAL_BIAS_MODEL = f"""
    WITH {_LAMBDA_SWEEP_CTES}, {bias_ctes("refit", "development", "SELECT lam FROM best")}
    SELECT (SELECT lam FROM best) AS lam, (SELECT rmse FROM best) AS test_rmse,
        (SELECT count(*) FROM development) AS n_development, count(*) AS n_holdout,
        (SELECT mu FROM refit_mean) AS mu,
        sqrt(avg((rating - refit_movies.mu - b_i - b_u) ** 2)) AS holdout_rmse
    FROM holdout JOIN refit_movies USING (movie_id) JOIN refit_users USING (user_id)"""
