"""DuckDB SQL equivalents of the ``profile`` jobs."""

from foldwise.plans.ratings.splits_sql import USABLE_RATINGS_CTE

MAIN_GENRES_CTE = (
    "main_genres(genre) AS (VALUES ('Comedy'), ('Drama'), ('Romance'), ('Thriller'))"
)

_JOINED_CTE = "joined AS (SELECT * FROM ratings LEFT JOIN movies USING (movie_id))"
_MOVIE_COUNTS_CTES = f"""
    {_JOINED_CTE},
    counted AS (
        SELECT movie_id, title, genres, count(*) AS n_ratings
        FROM joined WHERE movie_id IS NOT NULL GROUP BY ALL
    )"""

RATINGS_PREVIEW = f"WITH {_JOINED_CTE} SELECT * FROM joined ORDER BY row_id LIMIT 5"

RATINGS_OVERVIEW = f"""
    WITH {_JOINED_CTE}
    SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
        count(DISTINCT movie_id) AS n_movies, count(DISTINCT genres) AS n_genre_strings
    FROM joined"""


def _numeric_summary_sql(name: str) -> str:
    return f"""
    SELECT '{name}' AS column_name, count(x) AS n_values, count(*) - count(x) AS n_missing,
        min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
        avg(x) AS mean, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM (SELECT CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END AS x FROM joined)"""


def _text_summary_sql(name: str) -> str:
    return f"""
    SELECT '{name}' AS column_name, count({name}) AS n_values, count(*) - count({name}) AS n_missing
    FROM joined"""


RATINGS_COLUMN_SUMMARY = f"WITH {_JOINED_CTE}" + " UNION ALL BY NAME ".join(
    [
        *map(_numeric_summary_sql, ("user_id", "movie_id", "rating", "ts")),
        *map(_text_summary_sql, ("title", "genres")),
    ]
)

GENRE_RATING_COUNTS = f"""
    WITH {_JOINED_CTE}, {MAIN_GENRES_CTE}
    SELECT genre, (SELECT count(*) FROM joined WHERE contains(genres, genre)) AS n_ratings
    FROM main_genres"""

MOST_RATED_MOVIES = f"""
    WITH {_MOVIE_COUNTS_CTES}
    SELECT movie_id, title, n_ratings, (rank() OVER (ORDER BY n_ratings DESC))::INT AS place
    FROM counted QUALIFY place <= 10"""

MOST_RATED_PER_GENRE = f"""
    WITH {_MOVIE_COUNTS_CTES},
    tagged AS (
        SELECT DISTINCT unnest(string_split(genres, '|')) AS tag, movie_id, title, n_ratings
        FROM counted
    )
    SELECT *, (rank() OVER (PARTITION BY tag ORDER BY n_ratings DESC))::INT AS place
    FROM tagged WHERE tag <> '' QUALIFY place <= 10"""

MOVIE_POPULARITY_RANKING = f"""
    WITH {_MOVIE_COUNTS_CTES}
    SELECT movie_id, title, n_ratings, row_number() OVER chart AS place,
        sum(n_ratings) OVER chart / sum(n_ratings) OVER () AS cumulative_share
    FROM counted WINDOW chart AS (ORDER BY n_ratings DESC, movie_id)"""

RATED_MOVIE_TITLES = f"WITH {_MOVIE_COUNTS_CTES} SELECT movie_id, title FROM counted"

USER_MEAN_HISTOGRAM = f"""
    WITH {USABLE_RATINGS_CTE},
    users AS (SELECT avg(rating) AS mean, count(*) AS n FROM used GROUP BY user_id),
    span AS (SELECT min(mean) AS lo, max(mean) AS hi FROM users HAVING count(*) > 0),
    binned AS (
        SELECT n, CASE WHEN hi = lo THEN 1
            ELSE least(1 + floor(30 * (mean - lo) / (hi - lo) + 1e-9), 30) END AS bin
        FROM users, span
    ),
    bins AS (
        SELECT bin::INT AS bin, lo + (bin - 1) * (hi - lo) / 30 AS lower_edge,
            lo + bin * (hi - lo) / 30 AS upper_edge
        FROM range(1, 31) numbers(bin), span
    )
    SELECT bins.*, count(n) AS n_users, count(*) FILTER (n >= 100) AS n_active_users
    FROM bins LEFT JOIN binned USING (bin) GROUP BY ALL"""
