"""DuckDB SQL equivalents of the ``incremental`` jobs."""

from foldwise.plans.ratings.splits_sql import IS_USABLE_RATING

RATINGS_APPEND_NEW = """
    WITH feed AS (
        SELECT DISTINCT event_id, user_id, movie_id, rating,
            floor(epoch_us(rated_at) / 1000000)::BIGINT AS ts
        FROM rating_feed
    )
    SELECT * FROM feed f WHERE NOT EXISTS (
        SELECT 1 FROM ratings r
        WHERE r.user_id IS NOT DISTINCT FROM f.user_id
            AND r.movie_id IS NOT DISTINCT FROM f.movie_id
            AND r.rating IS NOT DISTINCT FROM f.rating
            AND r.ts IS NOT DISTINCT FROM f.ts
    )"""

MOVIE_EFFECTS_REFRESH = f"""
    WITH merged AS (
        SELECT movie_id, rating, true AS is_stored FROM ratings WHERE {IS_USABLE_RATING}
        UNION ALL
        SELECT movie_id, rating, false FROM ({RATINGS_APPEND_NEW}) WHERE {IS_USABLE_RATING}
    )
    SELECT movie_id, count(*) FILTER (is_stored) AS n_stored,
        count(*) FILTER (NOT is_stored) AS n_new,
        sum(rating - (SELECT avg(rating) FROM merged)) / (count(*) + 4.75) AS b_i
    FROM merged GROUP BY movie_id"""
