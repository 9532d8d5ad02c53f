"""DuckDB SQL equivalents of the ``splits`` jobs, and CTEs shared with other queries."""

IS_USABLE_RATING = (
    "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5"
)
USABLE_RATINGS_CTE = f"used AS (SELECT * FROM ratings WHERE {IS_USABLE_RATING})"


def stratified_sample_cte(
    name: str, source: str, one_in: int, salt: str, key: str = "row_id"
) -> str:
    """Build the CTE ``name``, which adds ``stratum``, ``drawn`` and ``cold`` to ``source``."""
    return f"""
    {name}_breaks AS (
        SELECT list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1])) AS breaks FROM {source}
    ),
    {name}_strata AS (
        SELECT s.*, greatest(len(list_filter(breaks, lambda b: b < rating)), 1)::INT AS stratum
        FROM {source} s, {name}_breaks
    ),
    {name}_marked AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY md5('{salt}:1:' || {key}))
            <= (count(*) OVER (PARTITION BY stratum) + {one_in - 1}) // {one_in} AS drawn
        FROM {name}_strata
    ),
    {name} AS MATERIALIZED (
        SELECT *, user_id NOT IN (SELECT user_id FROM {name}_marked WHERE NOT drawn)
            OR movie_id NOT IN (SELECT movie_id FROM {name}_marked WHERE NOT drawn) AS cold
        FROM {name}_marked
    )"""


RATING_SPLIT_CTES = f"""
    {USABLE_RATINGS_CTE},
    {stratified_sample_cte("first_draw", "used", 10, "holdout")},
    holdout AS (SELECT * FROM first_draw WHERE drawn AND NOT cold),
    development AS (
        SELECT * EXCLUDE (stratum, drawn, cold) FROM first_draw WHERE cold OR NOT drawn
    ),
    {stratified_sample_cte("second_draw", "development", 5, "test")},
    train AS (SELECT * FROM second_draw WHERE NOT drawn),
    test AS (SELECT * FROM second_draw WHERE drawn AND NOT cold)"""

RATINGS_HOLDOUT_SPLIT = f"""
    WITH {USABLE_RATINGS_CTE}, {stratified_sample_cte("first_draw", "used", 10, "holdout")}
    SELECT row_id, stratum, cold AS returned,
        CASE WHEN drawn AND NOT cold THEN 'holdout' ELSE 'development' END AS split
    FROM first_draw"""

RATINGS_TRAIN_TEST_SPLIT = f"""
    WITH {RATING_SPLIT_CTES}
    SELECT row_id, 'holdout' AS split FROM holdout
    UNION ALL
    SELECT row_id, CASE WHEN cold THEN 'dropped' WHEN drawn THEN 'test' ELSE 'train' END
    FROM second_draw"""
