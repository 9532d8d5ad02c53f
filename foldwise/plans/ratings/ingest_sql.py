"""DuckDB SQL equivalents of the ``ingest`` jobs."""

from foldwise.plans.ratings.splits_sql import USABLE_RATINGS_CTE


def _number(position: int, pattern: str, sql_type: str) -> str:
    field = f"fields[{position}]"
    return f"if(regexp_full_match({field}, '{pattern}'), try_cast(trim({field}) AS {sql_type}), NULL)"


def _parse_integer_field(position: int) -> str:
    return _number(position, " *[+-]?[0-9]+ *", "BIGINT")


PARSED_RATINGS_CTE = f"""
    parsed_ratings AS (
        SELECT line_no, raw_line, len(fields) AS n_fields,
            {_parse_integer_field(1)} AS user_id,
            {_parse_integer_field(2)} AS movie_id,
            {_number(3, " *[+-]?[0-9]+([.][0-9]+)? *", "DOUBLE")} AS rating,
            {_parse_integer_field(4)} AS ts
        FROM (SELECT *, string_split(raw_line, '::') AS fields FROM rating_lines)
    )"""

PARSED_MOVIES_CTE = f"""
    parsed_movies AS (
        SELECT line_no, {_parse_integer_field(1)} AS movie_id,
            coalesce(fields[2], '') AS title, coalesce(fields[3], '') AS genres
        FROM (SELECT *, string_split(raw_line, '::') AS fields FROM movie_lines)
        WHERE movie_id IS NOT NULL
    )"""

MOVIE_CATALOG_INGEST = f"""
    WITH {PARSED_MOVIES_CTE}
    SELECT movie_id, arg_min(title, line_no) AS title, arg_min(genres, line_no) AS genres,
        count(*) AS n_lines
    FROM parsed_movies GROUP BY movie_id"""

RATING_LINES_VALIDATION = f"""
    WITH {PARSED_RATINGS_CTE}, {PARSED_MOVIES_CTE},
    judged AS (
        SELECT line_no, raw_line, CASE
            WHEN raw_line = '' THEN 'empty'
            WHEN n_fields <> 4 THEN 'field_count'
            WHEN user_id IS NULL THEN 'bad_user'
            WHEN movie_id IS NULL THEN 'bad_movie'
            WHEN rating IS NULL THEN 'bad_rating'
            WHEN rating NOT BETWEEN 0.5 AND 5 THEN 'rating_range'
            WHEN ts IS NULL THEN 'bad_ts'
            WHEN movie_id NOT IN (SELECT movie_id FROM parsed_movies) THEN 'unknown_movie'
        END AS reason
        FROM parsed_ratings
    )
    SELECT * FROM judged WHERE reason IS NOT NULL"""

RATING_MATRIX_TRIPLES = f"""
    WITH {USABLE_RATINGS_CTE}
    SELECT row_id, dense_rank() OVER (ORDER BY user_id) - 1 AS user_index,
        dense_rank() OVER (ORDER BY movie_id) - 1 AS movie_index, rating
    FROM used"""
