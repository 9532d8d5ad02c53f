"""Tests for per-task memory use and shuffle volume when processing rows by shard."""

import numpy as np
import pyarrow as pa
from pyspark.sql.types import StructType

from foldwise.operators.batches import serialize_table
from foldwise.operators.parcels import ROUTED_BATCH_SCHEMA, process_shards
from foldwise.session import materialize, session_settings, create_local_df
from tests.metrics import recorded_tasks


def test_large_input_is_streamed_in_chunks_and_shard_is_loaded_once(
    spark, no_broadcast
):
    def process_chunk(_, chunk_sizes, chunk):
        chunk_sizes.append(len(chunk))
        yield pa.table({"turn": [len(chunk_sizes)], "ids": [chunk["id"].to_pylist()]})

    batches = [
        (0, serialize_table(pa.table({"id": ids})))
        for ids in np.split(np.arange(10_000), 20)
    ]
    batches_df = create_local_df(spark, batches, ROUTED_BATCH_SCHEMA).coalesce(1)
    shards_df = create_local_df(spark, [(0, b"host")], "host bigint, content binary")
    schema = StructType.fromDDL("turn bigint, ids array<bigint>")
    result_df = process_shards(
        batches_df,
        shards_df,
        process_chunk,
        schema,
        lane_bytes=9000,
        open_host=lambda _: [],
    )
    chunk_numbers, ids = zip(*sorted(result_df.collect()))
    assert chunk_numbers == tuple(range(1, 11)) and set(map(len, ids)) == {1000}
    assert sorted(np.concatenate(ids)) == list(range(10_000))


def test_shards_too_large_to_broadcast_are_shuffled_once(spark, tmp_path):
    rng = np.random.default_rng(0)
    n_shards = 20
    shard_bytes = 100_000
    shard_rows = [(shard_id, rng.bytes(shard_bytes)) for shard_id in range(n_shards)]
    shards_df = materialize(
        create_local_df(spark, shard_rows, "host bigint, content binary")
    )
    batches = [
        (shard_id, serialize_table(pa.table({"id": [shard_id]})))
        for shard_id in range(n_shards)
    ]
    batches_df = create_local_df(spark, batches, ROUTED_BATCH_SCHEMA).coalesce(1)
    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "64k"}
    with session_settings(spark, broadcast_conf), recorded_tasks(
        spark, tmp_path
    ) as tasks:
        result_df = process_shards(
            batches_df,
            shards_df,
            lambda *args: args[2:],
            StructType.fromDDL("id bigint"),
        )
        assert sorted(result_df.collect()) == [
            (shard_id,) for shard_id in range(n_shards)
        ]
    assert (
        tasks.total("Shuffle Write Metrics", "Shuffle Bytes Written")
        < 1.2 * n_shards * shard_bytes
    )
