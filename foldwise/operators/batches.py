"""Helpers for processing Arrow batches with NumPy inside Spark tasks."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.session import materialize, parallelism

# Number of partial sums merged per group at each level of the tree aggregation.
_FAN_IN = 64


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def as_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list column with one array per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))


def joined_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Coalesce the input into non-empty batches of about ``target_bytes``."""
    buffer, buffer_bytes = [], 0
    for batch in filter(len, batches):
        if buffer and buffer_bytes + batch.nbytes > target_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffer_bytes = [], 0
        buffer = [*buffer, batch]
        buffer_bytes = buffer_bytes + batch.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def serialize_table(table: pa.RecordBatch | pa.Table) -> bytes:
    """Serialize rows to one Arrow IPC payload, which Spark can move without per-row overhead."""
    sink = io.BytesIO()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write(table)
    return sink.getvalue()


def to_binary_column(payload: bytes) -> pa.Array:
    """Wrap ``payload`` in a single-row binary column without copying it."""
    offsets = pa.array([0, len(payload)], pa.int32()).buffers()[1]
    return pa.Array.from_buffers(pa.binary(), 1, [None, offsets, pa.py_buffer(payload)])


def deserialize_table(payload: pa.BinaryScalar) -> pa.Table:
    """Deserialize a payload created by ``serialize_table``."""
    return pa.ipc.open_stream(payload.as_buffer()).read_all()


def serialize_groups(
    df: DataFrame,
    key_col: str,
    output_col: str,
    transform: Callable[[pa.Table], pa.Table] = pa.table,
) -> DataFrame:
    """Serialize each key's rows to one binary value, returning ``<key_col>, <output_col>``.

    The number of rows per key must be bounded.
    """

    def serialize_group(group: pa.Table) -> pa.Table:
        payload = serialize_table(
            transform(group.drop_columns(key_col)).combine_chunks()
        )
        return pa.table({key_col: group[key_col][:1], output_col: [payload]})

    n_partitions = max(df.rdd.getNumPartitions(), parallelism(df.sparkSession))
    schema = (
        f"{key_col} {df.schema[key_col].dataType.simpleString()}, {output_col} binary"
    )
    return materialize(
        df.repartition(n_partitions, key_col)
        .groupBy(key_col)
        .applyInArrow(serialize_group, schema)
    )


def serialize_arrays(**arrays: np.ndarray) -> bytes:
    """Serialize named 1-D arrays, which may differ in length, to one binary value."""
    return serialize_table(
        pa.table({name: as_vectors(array[None]) for name, array in arrays.items()})
    )


def deserialize_arrays(payload: pa.BinaryScalar) -> dict[str, np.ndarray]:
    """Deserialize a payload created by ``serialize_arrays`` into read-only arrays."""
    table = deserialize_table(payload)
    return {name: np.asarray(table[name][0].values) for name in table.column_names}


def runs(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct integer key with the indices at which it occurs."""
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys.take(order)
    starts = np.flatnonzero(np.diff(sorted_keys, prepend=sorted_keys[:1] - 1))
    return zip(sorted_keys[starts].tolist(), np.split(order, starts[1:]))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values with the SplitMix64 output function."""
    hashes = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``batch_fn(batch)``, an array of a fixed ``shape``, over all batches of ``df``.

    Per-partition sums are merged by tree aggregation, so the driver collects only a few arrays
    regardless of the number of partitions.
    """

    def merge_sums(payloads: list[bytes]) -> np.ndarray:
        return sum(
            (np.frombuffer(payload).reshape(shape) for payload in payloads),
            np.zeros(shape),
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (batch_fn(batch) for batch in batches if batch.num_rows), np.zeros(shape)
        )
        yield pa.record_batch({"total": [total.tobytes()]})

    def sum_group(group: pa.Table) -> pa.Table:
        return pa.table({"total": [merge_sums(group["total"].to_pylist()).tobytes()]})

    totals = df.mapInArrow(sum_partition, "total binary")
    n_partitions = df.rdd.getNumPartitions()
    while n_partitions > _FAN_IN:
        n_partitions = -(-n_partitions // _FAN_IN)
        keyed_df = totals.withColumn("group", F.spark_partition_id() % n_partitions)
        totals = keyed_df.repartitionById(n_partitions, "group").groupBy("group")
        totals = totals.applyInArrow(sum_group, "total binary")
    return merge_sums([row["total"] for row in totals.collect()])
