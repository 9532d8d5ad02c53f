import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from foldwise.functions import numeric, vectors
from foldwise.functions.hashing import shuffle_key
from foldwise.session import create_local_df
from tests import compare, made_up


def evaluate_column_function(spark, function, data_type, values):
    df = create_local_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(function(F.col("x"))).collect()]


def assert_function_outputs(spark, function, data_type, cases):
    assert evaluate_column_function(
        spark, function, data_type, [value for value, _ in cases]
    ) == [expected for _, expected in cases]


def test_is_finite_never_returns_null(spark):
    cases = [
        (0.0, True),
        (1e308, True),
        (math.nan, False),
        (-math.inf, False),
        (None, False),
    ]
    assert_function_outputs(spark, numeric.is_finite, "double", cases)


def test_recode_preserves_null(spark):
    cases = [(True, "M"), (False, "B"), (None, None)]
    assert_function_outputs(
        spark, lambda x: numeric.recode(x, "M", "B"), "boolean", cases
    )


def test_percent_caption_rounds_half_to_even(spark):
    tie_cases = [
        (0.94125, "94.12 %"),
        (0.94135, "94.14 %"),
        (0.9412500000004, "94.12 %"),
    ]
    cases = [(0.945, "94.50 %"), (1.0, "100.00 %"), (0.0, "0.00 %"), (None, None)]
    assert_function_outputs(spark, numeric.percent_caption, "double", tie_cases + cases)


def test_power_of_ten_floor(spark):
    cases = [(1, 1), (9, 1), (10, 10), (999, 100), (1000, 1000), (10**18 - 1, 10**17)]
    assert_function_outputs(spark, numeric.power_of_ten_floor, "bigint", cases)


def test_timestamps_are_floored_in_utc(spark):
    timestamps = [
        made_up.to_timestamp(seconds) for seconds in (-0.5, 86_399.999999, 86_400, None)
    ]
    seconds = [-1, 86_399, 86_400, None]
    assert (
        evaluate_column_function(spark, numeric.epoch_seconds, "timestamp", timestamps)
        == seconds
    )
    dates = [date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 2), None]
    assert (
        evaluate_column_function(spark, numeric.utc_date, "timestamp", timestamps)
        == dates
    )


def test_is_valid_vector(spark):
    invalid = [None, [], [1.0], [1.0, 2.0, 3.0], [None, None]]
    invalid += [[1.0, value] for value in (None, math.nan, math.inf, -math.inf)]
    cases = [([0.0, -1e300], True), *[(vector, False) for vector in invalid]]
    assert_function_outputs(
        spark, lambda x: vectors.is_valid_vector(x, 2), "array<double>", cases
    )


def test_vector_arithmetic(spark):
    other = vectors.vector_literal([1, 2])
    distances = [([4, 6], 5), (None, None)]
    assert_function_outputs(
        spark, lambda x: vectors.euclidean(x, other), "array<double>", distances
    )
    assert_function_outputs(
        spark,
        lambda x: vectors.dot(x, other),
        "array<double>",
        [([4, 6], 16), (None, None)],
    )
    assert_function_outputs(
        spark, vectors.array_argmin, "array<double>", [([3, 1, 1], 2), ([], None)]
    )


@pytest.mark.parametrize("values", [[], [0.1, -1e-300, 1 / 3, 1.7976931348623157e308]])
def test_vector_literals_are_exact(spark, values):
    assert evaluate_column_function(
        spark, lambda _: vectors.vector_literal(values), "int", [0]
    ) == [values]


def test_shuffle_key_hashes_salt_seed_and_key(spark):
    assert_function_outputs(
        spark,
        lambda x: shuffle_key(x, "test"),
        "bigint",
        [(-5, compare.sampling_hash("test", -5))],
    )
