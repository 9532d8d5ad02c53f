"""Route rows to large serialized shards, such as point sets or subtrees, and process them there.

A plain join would duplicate the shard for every row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.operators.batches import (
    joined_batches,
    serialize_table,
    deserialize_table,
)
from foldwise.operators.joins import (
    get_broadcast_threshold,
    lookup,
    measure_table_bytes,
    unsalted_lookup,
)
from foldwise.session import materialize, parallelism

# Maps a batch to (shard ID, row indices) pairs, one for each shard that needs some of its rows.
RouteFn = Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]]
# Maps a shard ID, the shard's loaded content and a chunk of its routed rows to result tables.
ShardFn = Callable[[int, Any, pa.Table], Iterable[pa.Table]]

ROUTED_BATCH_SCHEMA = "host bigint, rows binary"

_BUFFER_BYTES = 16 << 20
_MAX_BATCH_ROWS = 20_000


def route_to_shards(
    df: DataFrame,
    route_fn: RouteFn,
    prune_fn: Callable[
        [int, pa.RecordBatch], pa.RecordBatch
    ] = lambda _, shard_rows: shard_rows,
) -> DataFrame:
    """Split each buffer of input into one serialized batch per destination shard.

    Returns ``host`` (the shard ID) and ``rows`` (the serialized batch). ``prune_fn`` can reduce a
    batch to the data its shard needs.
    """

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in joined_batches(batches, _BUFFER_BYTES):
            for shard_id, indices in route_fn(batch):
                if len(shard_rows := prune_fn(shard_id, batch.take(indices))):
                    yield pa.record_batch(
                        {"host": [shard_id], "rows": [serialize_table(shard_rows)]}
                    )

    return df.mapInArrow(route_batches, ROUTED_BATCH_SCHEMA)


def process_shards(
    routed_df: DataFrame,
    shards_df: DataFrame,
    shard_fn: ShardFn,
    schema: StructType,
    lane_bytes: int = _BUFFER_BYTES,
    open_host: Callable[[pa.BinaryScalar], Any] = lambda content: content,
) -> DataFrame:
    """Apply ``shard_fn`` to each shard and the rows routed to it.

    ``shards_df`` has the columns ``host`` (the shard ID) and ``content``, and is broadcast if it
    fits the broadcast threshold. Otherwise each shard's routed batches are split into salted
    buckets (the ``lane`` column) of ``lane_bytes`` or more, and the shard is replicated once per
    bucket, so a hot shard is spread across as many tasks as it needs. A task loads the content once
    with ``open_host`` and streams the batches through it, never holding a whole bucket in memory.

    Several rows of ``shards_df`` may share a shard ID, and therefore one copy of its routed
    batches. Each then has a ``seat``, a bit index below 63, and processes the rows that have that
    bit set in their ``_seats`` bitmask.
    """
    spark = routed_df.sparkSession
    schema = schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_shard(
        shard_id: int, contents: dict, payloads: Iterable
    ) -> Iterator[pa.RecordBatch]:
        loaders = {
            bit: cache(partial(open_host, content)) for bit, content in contents.items()
        }
        input_batches = (
            batch
            for payload in payloads
            for batch in deserialize_table(payload).to_batches()
        )
        for rows in joined_batches(input_batches, lane_bytes):
            for bit, load_content in loaders.items():
                shard_rows = (
                    rows.filter(rows["_seats"].to_numpy() >> bit & 1 > 0)
                    if has_shared_ids
                    else rows
                )
                for start in range(0, len(shard_rows), _MAX_BATCH_ROWS):
                    for result in shard_fn(
                        shard_id,
                        load_content(),
                        pa.table(shard_rows.slice(start, _MAX_BATCH_ROWS)),
                    ):
                        yield from filter(len, result.cast(arrow_schema).to_batches())

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            key_columns = batch["host"].to_pylist(), batch["seat"].to_pylist()
            yield from zip(*key_columns, batch["content"], batch["rows"])

    def process_broadcast_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard_id, bit, content, payload in iter_records(batches):
            yield from process_shard(shard_id, {bit: content}, [payload])

    def process_shuffled_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard_id, shard_records in groupby(iter_records(batches), itemgetter(0)):
            contents = {}
            for has_content, records in groupby(
                shard_records, lambda record: record[2].is_valid
            ):
                if has_content:
                    contents = {bit: content for _, bit, content, _ in records}
                else:
                    yield from process_shard(
                        shard_id, contents, (payload for *_, payload in records)
                    )

    if not (has_shared_ids := "seat" in shards_df.columns):
        shards_df = shards_df.withColumn("seat", F.lit(None).cast("int"))
    if (shard_bytes := measure_table_bytes(shards_df)) <= get_broadcast_threshold(
        spark
    ):
        return routed_df.join(F.broadcast(shards_df), "host").mapInArrow(
            process_broadcast_partition, schema
        )

    routed_df = materialize(routed_df)
    sizes_df = materialize(
        routed_df.groupBy("host").agg(F.sum(F.octet_length("rows")).alias("bytes"))
    )
    total_bytes, n_shards = (
        stat or 1 for stat in sizes_df.agg(F.sum("bytes"), F.count("*")).first()
    )
    # A bucket must be larger than its shard replica, or the replicas would dominate the shuffle.
    task_bytes = max(lane_bytes, 2 * shard_bytes / n_shards)
    n_tasks = max(math.ceil(total_bytes / task_bytes), 2 * parallelism(spark))
    loads_df = sizes_df.select(
        "host", (F.col("bytes") / total_bytes * n_tasks).alias("load")
    )
    tagged_df = routed_df.withColumn("origin", F.spark_partition_id())
    salted_df = lookup(tagged_df, loads_df, "host", "inner", probe=routed_df).select(
        "host", (F.col("origin") % F.ceil("load")).alias("lane"), "rows"
    )
    n_buckets = F.least(F.ceil("load"), F.lit(max(routed_df.rdd.getNumPartitions(), 1)))
    all_buckets = F.explode(F.sequence(F.lit(0), n_buckets - 1)).alias("lane")
    replicas_df = unsalted_lookup(shards_df, loads_df, "host", "inner")
    replicas_df = replicas_df.select("host", all_buckets, "seat", "content")
    bucketed_df = salted_df.unionByName(replicas_df, allowMissingColumns=True)
    # Shared IDs produce few, long-running buckets, so use more partitions to reduce collisions.
    bucketed_df = bucketed_df.repartition(
        4 * n_tasks if has_shared_ids else n_tasks, "host", "lane"
    )
    content_first_df = bucketed_df.sortWithinPartitions("host", F.isnull("content"))
    return content_first_df.mapInArrow(process_shuffled_partition, schema)
