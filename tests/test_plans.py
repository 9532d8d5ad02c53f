"""Tests for physical plan optimizations that are not visible in query results."""

import re

from foldwise.models.bias import movie_totals
from foldwise.operators.ranking import top_k, top_k_per_group
from foldwise.plans.ratings.splits import read_usable_ratings
from foldwise.session import session_settings
from foldwise.sources.tables import read_table
from tests.compare import physical_plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(movie_totals(read_usable_ratings(spark, small_dir)))
    assert "GreaterThanOrEqual(rating,0.5), LessThanOrEqual(rating,5.0)" in plan
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double>" in plan


def test_top_k_applies_limit_before_shuffle(spark, small_dir):
    ratings_df = read_table(spark, small_dir, "ratings")
    assert "TakeOrderedAndProject" in physical_plan(top_k(ratings_df, 3, ["ts"]))
    per_user_plan = physical_plan(top_k_per_group(ratings_df, 3, ["ts"], ["user_id"]))
    assert re.search(r"WindowGroupLimit.*Partial", per_user_plan)
