"""DuckDB SQL queries for the expected final results of the rating streaming jobs."""

from foldwise.plans.ratings.baselines_sql import bias_ctes
from foldwise.plans.ratings.ingest_sql import PARSED_RATINGS_CTE
from foldwise.plans.ratings.profile_sql import MAIN_GENRES_CTE
from foldwise.plans.ratings.splits_sql import IS_USABLE_RATING, USABLE_RATINGS_CTE

_FEED_CTE = """
    feed AS (
        SELECT DISTINCT *, make_timestamp(epoch_us(rated_at))::DATE AS rated_on FROM rating_feed
    )"""

STREAM_RATING_INGEST = f"""
    WITH {PARSED_RATINGS_CTE}
    SELECT line_no, user_id, movie_id, rating, ts FROM parsed_ratings WHERE raw_line <> ''"""

STREAM_MOVIE_EFFECTS = f"""
    WITH {_FEED_CTE}, used AS (SELECT * FROM feed WHERE {IS_USABLE_RATING})
    SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
        sum(rating - (SELECT avg(rating) FROM used)) / (count(*) + 4.75) AS b_i
    FROM used GROUP BY movie_id"""

STREAM_GENRE_COUNTS = f"""
    WITH {_FEED_CTE}, {MAIN_GENRES_CTE}
    SELECT rated_on, genre, count(*) AS n_ratings
    FROM feed JOIN movies USING (movie_id) JOIN main_genres ON contains(genres, genre)
    WHERE rated_on IS NOT NULL GROUP BY ALL"""

STREAM_DAILY_RMSE = f"""
    WITH {_FEED_CTE}, {USABLE_RATINGS_CTE}, {bias_ctes("fit", "used", "SELECT 4.75")}
    SELECT rated_on, count(*) - count(b_i + b_u) AS n_cold, count(b_i + b_u) AS n_scored,
        sqrt(avg((rating - mu - b_i - b_u) ** 2)) AS rmse
    FROM feed LEFT JOIN fit_movies USING (movie_id) LEFT JOIN fit_users USING (user_id)
    WHERE rated_on IS NOT NULL AND {IS_USABLE_RATING} GROUP BY rated_on"""
