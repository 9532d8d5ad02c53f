"""Small test input tables. All ratings, titles, measurements and malformed lines are synthetic."""

import math
import uuid
from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from foldwise.sources.tables import N_FEATURES, SCHEMAS, table_path

HOT_USER, HOT_MOVIE = 7, 11
BIG_ID = 2**62 + 1

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
    "array<float>": pa.list_(pa.float32()),
    "int": pa.int32(),
}

MALFORMED_RATING_LINES = [
    "",
    " ",
    "::::::",
    "user::movie::rating::time",
    "1::11",
    "1::11::4",
    "1::11::4::",
    "1::11::4::5::web",
    "1:::11::4::5",
    "1,11,4,5",
    " 2 :: +11 :: 04.50 :: -5 ",
    '2::"11"::4::5',
    "2::11::4.::5",
    "2::11::.5::5",
    "2::11::4e0::5",
    "2::11::NaN::5",
    "2::11::４::5",
    "2\t::11::4::5",
    "2.0::11::4::5",
    "2::11::0::5",
    "2::11::45::5",
    f"2::11::{'9' * 40}::5",
    "2::11::4::5.5",
    "2::999::4::5",
    f"{2**63}::11::4::5",
    f"{2**63 - 1}::{-(2**63)}::4::5",
]
MALFORMED_MOVIE_LINES = [
    "",
    "id::title::genres",
    '12::Dawn: "Part 2", The (1999)::Drama',
    " 13 :: padded \\ title :: drama ",
    "14::Two::Parts::Comedy",
    "15",
    "15::Later Title::Drama",
    "+16::夜の列車::Thriller",
    f"{2**63}::Too Large::Drama",
]


def add_file(data_dir, table_name, rows):
    """Append ``rows`` to a table as a new Parquet file."""
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    path = Path(table_path(data_dir, table_name))
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path / f"{uuid.uuid4().hex}.parquet")


def write_tables(data_dir, **rows):
    """Write every input table, empty unless its rows are given, and return the directory."""
    for name in SCHEMAS:
        table_rows = list(rows.get(name, []))
        for part in range(min(len(table_rows), 3) or 1):
            add_file(data_dir, name, table_rows[part::3])
    return str(data_dir)


def to_timestamp(seconds):
    return None if seconds is None else _EPOCH + timedelta(seconds=seconds)


def ratings(n=1500, users=40, movies=90, seed=0):
    """Generate low-rank ratings. One hot user and one hot movie each get over a third of rows."""
    rng = np.random.default_rng(seed)
    user_ids = [HOT_USER, BIG_ID, BIG_ID + 1, -3, *range(100, 96 + users)]
    movie_ids = [HOT_MOVIE, BIG_ID, -BIG_ID, *range(12, 9 + movies)]
    user_factors = rng.normal(0, 0.7, (users, 2))
    movie_factors = rng.normal(0, 0.7, (movies, 2))
    rows = []
    for row_id in range(1, n + 1):
        user = 0 if rng.random() < 1 / 3 else int(users * rng.random() ** 2)
        movie = 0 if rng.random() < 1 / 3 else int(movies * rng.random() ** 2)
        score = (
            3.2
            + user_factors[user] @ movie_factors[movie]
            + movie_factors[movie, 0] / 2
            + rng.normal(0, 0.3)
        )
        rating = float(np.clip(round(2 * score) / 2, 0.5, 5))
        rows.append(
            (
                3 * row_id,
                user_ids[user],
                movie_ids[movie],
                rating,
                1_700_000_000 + row_id,
            )
        )
    return rows


def make_samples(n=240, seed=0, n_features=N_FEATURES):
    """Generate samples with correlated features. Only the first three predict the diagnosis."""
    rng = np.random.default_rng(seed)
    malignant = rng.random(n) < 0.4
    features = rng.normal(size=(n, 4)) @ rng.normal(size=(4, n_features))
    features += 0.4 * rng.normal(size=features.shape)
    features[:, :3] = rng.normal(size=(n, 3)) + 1.8 * malignant[:, None]
    return [
        (5 * i - 20, "BM"[int(malignant[i])], x.tolist())
        for i, x in enumerate(features)
    ]


def _edge_case_ratings():
    rows = ratings()
    singletons = [(500 + i, HOT_MOVIE, 4.0, 5) for i in range(40)]
    singletons += [(HOT_USER, 500 + i, 1.0 + i % 5, 5) for i in range(40)]
    invalid = [
        (None, 12, 3.0, 1),
        (100, None, 3.0, 2),
        (None,) * 4,
        (100, 12, 3.75, None),
    ]
    invalid += [
        (100, 12, value, 0)
        for value in (None, math.nan, math.inf, -math.inf, 0.0, -1.0, 45.0)
    ]
    movie_ids = {row[2] for row in rows} | set(range(500, 540))
    heavy_user_rows = [(900, movie, 3.0, 6) for movie in sorted(movie_ids)]
    heavy_user_rows += [(901, movie, 2.5, 6) for movie in sorted(movie_ids)[4:]]
    rare_movie_rows = [(100, 700 + i, 4.5, 8) for i in range(3)] + [
        (900, 700 + i, 2.0, 8) for i in range(3)
    ]
    extra_rows = singletons + invalid + heavy_user_rows + rare_movie_rows
    return rows + [(10_000 + i, *row) for i, row in enumerate(extra_rows)]


def _edge_case_movies():
    genres = [
        None,
        "",
        "Comedy",
        "Dark Comedy|Drama",
        "Docudrama",
        "drama| Drama",
        "Drama|Drama||",
    ]
    genres += ["Romance|Thriller", "Thriller|Romance", "(untagged)"]
    titles = [None, "Same (2001)", "Same (2001)", ' "Padded": \\ ', "夜の列車"]
    ids = [HOT_MOVIE + 1, BIG_ID, HOT_MOVIE, *range(13, 80), *range(500, 520)]
    rated_movies = [(m, titles[i % 5], genres[i % 10]) for i, m in enumerate(ids)]
    return [*rated_movies, (999, "Unrated", "Western")]


def _edge_case_feed(existing_ratings):
    new_events = [
        (u, m, r, to_timestamp(ts * 977.25 % 400_000))
        for _, u, m, r, ts in ratings(300, seed=1)
    ]
    replays = [
        (u, m, r, to_timestamp(ts and ts + 0.75))
        for _, u, m, r, ts in existing_ratings[1490:1595]
    ]
    edge_cases = [
        (8000, 12, 4.0, to_timestamp(9e5)),
        (100, 8000, 4.0, to_timestamp(-0.5)),
        (100, 12, 4.0, None),
    ]
    events = [
        (i, *event)
        for i, event in enumerate(new_events + replays + edge_cases + edge_cases)
    ]
    return events + events[::7] + [events[0]] * 200


def _edge_case_biopsies():
    rows = [(i, y, [*x[:-1], 2.5]) for i, y, x in make_samples()]
    valid_vector = rows[1][2]
    duplicates = [("BM"[i % 3 == 0], valid_vector) for i in range(120)]
    near_duplicates = [
        ("M", [valid_vector[0] + 1e-3 * i, *valid_vector[1:]]) for i in range(1, 5)
    ]
    invalid = [(label, valid_vector) for label in (None, "b", "B ", "?")]
    invalid += [("B", x) for x in (None, [], valid_vector[:-1], [*valid_vector, 1.0])]
    invalid += [
        ("M", [value, *valid_vector[1:]])
        for value in (None, math.nan, math.inf, -math.inf)
    ]
    return rows + [
        (BIG_ID + i, *row)
        for i, row in enumerate(duplicates + near_duplicates + invalid)
    ]


def _edge_case_sheets():
    sheets = []
    for i, (_, label, values) in enumerate(make_samples(60, seed=2)):
        if i % 7 == 0:
            values[i % N_FEATURES] = (None, math.nan, math.inf)[i % 3]
        diagnosis = (None, label, None, label, label.lower())[i % 5]
        sheets.append((i, to_timestamp(i if i % 9 else None), diagnosis, *values))
    sheets.append((BIG_ID, None, None, *[None] * N_FEATURES))
    return sheets + sheets[::4] + [sheets[2]] * 30


def edge_case_tables():
    """Return tables with nulls, NaN, hot keys, many duplicates, huge IDs and malformed lines."""
    rating_rows = _edge_case_ratings()
    lines = [f"{u}::{m}::{r:g}::{ts}" for _, u, m, r, ts in ratings(600, seed=3)]
    lines += MALFORMED_RATING_LINES + ["7::11::3::28"] * 300
    movie_lines = [
        f"{m}::Film {m}::Drama" for m in range(11, 70)
    ] + MALFORMED_MOVIE_LINES
    pairs = [row[1:3] for row in rating_rows[::20]]
    pairs += [(None, 12), (100, None), (8000, 999), (100, 8000)] * 2
    return {
        "ratings": rating_rows,
        "movies": _edge_case_movies(),
        "rating_feed": _edge_case_feed(rating_rows),
        "score_requests": [(i, *pair) for i, pair in enumerate(pairs)],
        "rating_lines": list(enumerate(lines, start=1)),
        "movie_lines": list(enumerate(reversed(movie_lines), start=1)),
        "biopsies": _edge_case_biopsies(),
        "lab_sheets": _edge_case_sheets(),
    }


def single_row_tables():
    """Return one valid row for every table."""
    (sample,) = make_samples(1)
    return {
        "ratings": [(1, 2, 3, 4.0, 5)],
        "movies": [(3, "Only (2000)", "Drama")],
        "rating_feed": [(1, 2, 3, 2.5, to_timestamp(6))],
        "score_requests": [(1, 2, 3)],
        "rating_lines": [(1, "2::3::4::5")],
        "movie_lines": [(1, "3::Only (2000)::Drama")],
        "biopsies": [sample],
        "lab_sheets": [(1, to_timestamp(6), None, *sample[2])],
        "embeddings": [(1, [0.5] * 64, 3)],
    }
