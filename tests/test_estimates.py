"""Check that approximate jobs stay within their documented error bounds."""

import math

import pytest

from foldwise.operators.profiling import approx_distinct
from foldwise.plans.biopsies.explore import approx_feature_quartiles
from foldwise.plans.biopsies.samples_sql import SAMPLE_CTES
from tests.compare import fetch_rows

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["medium_dir", "odd_dir", "empty_dir"]
)


@parametrize_datasets
def test_approx_quartiles_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"""WITH {SAMPLE_CTES}
        SELECT feature_no, diagnosis, list(x ORDER BY x) FROM cells GROUP BY ALL"""
    groups = {
        (feature_no, diagnosis): values
        for feature_no, diagnosis, values in fetch_rows(data_dir, sql)
    }
    actual = approx_feature_quartiles(spark, data_dir).collect()
    assert len(actual) == len(groups)
    for feature_no, diagnosis, n, min_value, *quartiles, max_value in actual:
        values = groups[feature_no, diagnosis]
        assert (n, min_value, max_value) == (len(values), values[0], values[-1])
        for p, estimate in zip((0.25, 0.5, 0.75), quartiles):
            min_rank = max(math.floor((p - 0.001) * n), 1)
            max_rank = min(math.ceil((p + 0.001) * n) + 1, n)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_approx_distinct_is_within_five_percent_at_high_cardinality(spark):
    df = spark.range(0, 900_000, 1, 12).selectExpr(
        "'all' AS scope", "id % 300007 AS user_id"
    )
    (actual,) = approx_distinct(df, "scope", {"n_users": "user_id"}).collect()
    assert actual["n_rows"] == 900_000 and actual["n_users"] == pytest.approx(
        300_007, rel=0.05
    )
