"""Helpers for comparing job results against DuckDB and NumPy reference results."""

import hashlib
import math
from pathlib import Path

import duckdb
import numpy as np

from foldwise.plans.biopsies.samples_sql import SAMPLE_CTES
from foldwise.sources.tables import SCHEMAS, table_path

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "DOUBLE[]": "array<double>"}


def run_sql(data_dir, sql):
    """Run ``sql`` in DuckDB on the tables in ``data_dir``; return Spark-style dtypes and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.execute(sql)
        columns = [(name, str(dtype)) for name, dtype, *_ in result.description]
        return [
            (n, _SPARK_TYPES.get(t, t.lower())) for n, t in columns
        ], result.fetchall()


def fetch_rows(data_dir, sql):
    return run_sql(data_dir, sql)[1]


def _sort_key(row):
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list, type(None)))
    ]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _is_close(a, b, tolerance):
    if isinstance(a, (tuple, list)) and isinstance(b, (tuple, list)):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, data_dir, sql):
    expected_dtypes, expected_rows = run_sql(data_dir, sql)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(df.collect(), expected_rows)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def sampling_hash(salt, key):
    return hashlib.md5(f"{salt}:1:{key}".encode()).hexdigest()


def root_mean_square(errors):
    return math.sqrt(np.mean(np.square(errors)))


class ScaledSamples:
    """The valid, standardized biopsy samples as NumPy arrays, sorted by sample ID."""

    def __init__(self, data_dir):
        sql = f"WITH {SAMPLE_CTES} SELECT sample_id, diagnosis = 'M', z, is_test FROM scaled"
        columns = zip(*sorted(fetch_rows(data_dir, sql)))
        self.ids, self.malignant, self.z, self.is_test = map(np.array, columns)
