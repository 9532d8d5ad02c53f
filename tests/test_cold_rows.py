"""Tests for cold-start row detection in holdout splits, including its shuffle volume."""

from foldwise.operators import sampling
from foldwise.operators.sampling import HoldoutSplit
from foldwise.session import create_local_df
from tests.metrics import recorded_tasks


def test_only_keys_are_shuffled_for_unsampled_rows(spark, tmp_path):
    columns = (
        "id",
        "id div 2 AS user",
        "id % 7 AS item",
        "sha2(string(id), 512) AS note",
    )
    df = spark.range(0, 40_000, 1, 4).selectExpr(*columns, "id % 1000 < 3 AS drawn")
    with recorded_tasks(spark, tmp_path) as tasks:
        split = HoldoutSplit.of(df, ["user", "item"], "id")
    assert (
        sorted(split.cold.collect())
        == df.where("id % 1000 < 2").drop("drawn").collect()
    )
    assert tasks.total("Shuffle Write Metrics", "Shuffle Bytes Written") < 20 * 20_000


def test_key_is_not_cold_when_its_unsampled_row_is_in_another_batch(spark, monkeypatch):
    def split_into_single_rows(batches, _):
        return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))

    monkeypatch.setattr(
        sampling, "joined_batches", split_into_single_rows, raising=False
    )
    rows = [
        (1, "a", True),
        (2, None, True),
        (3, "b", True),
        (4, "a", False),
        (5, None, False),
    ]
    df = create_local_df(spark, rows, "id int, user string, drawn boolean").coalesce(1)
    assert HoldoutSplit.of(df, ["user"], "id").cold.collect() == [(3, "b")]
