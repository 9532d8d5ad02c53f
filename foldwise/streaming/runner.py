"""Exactly-once building blocks for streams with duplicate or arbitrarily late events."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from foldwise.session import cached, session_settings, tidy
from foldwise.sources.outputs import Run

# State grows without bound, so use RocksDB to keep it off the JVM heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream, keeping the first row for each ``key``.

    No watermark is set because duplicates may arrive arbitrarily late, so the state store retains
    one key per event. Each Arrow batch is deduplicated before the shuffle, so a heavily duplicated
    event cannot cause partition skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def append_to_table(stream: DataFrame, run: Run, name: str) -> DataFrame:
    """Append all available rows exactly once to the Parquet table ``name`` and return the table."""
    _run_available_now(
        stream.writeStream.format("parquet").option("path", run.path(name)), run
    )
    return run.spark.read.schema(stream.schema).parquet(run.path(name))


def run_foreach_batch(
    stream: DataFrame, run: Run, handler: Callable[[DataFrame, int], None]
) -> None:
    """Call ``handler`` with each micro-batch of new or updated rows and its batch ID.

    The last batch may be replayed after a restart, so ``handler`` must be idempotent and skip batch
    IDs it has already committed.
    """

    @tidy
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            # State is only committed if the batch is fully consumed, even with nothing to write.
            cached_df.count()
            handler(cached_df, batch_id)

    _run_available_now(
        stream.writeStream.outputMode("update").foreachBatch(process_batch), run
    )


def _run_available_now(writer: DataStreamWriter, run: Run) -> None:
    writer = writer.option("checkpointLocation", run.path("progress")).trigger(
        availableNow=True
    )
    with session_settings(run.spark, _ROCKSDB_STATE_SETTINGS):
        query = writer.start()
    query.awaitTermination()
