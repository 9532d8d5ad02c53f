"""A bounded-size Bloom filter that lets tasks prefilter keys against a table of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.operators.batches import splitmix64

# The filter uses one byte per slot, up to 64 MB. More keys only raise the false positive rate.
_MAX_SLOTS = 1 << 26
_SLOTS_PER_KEY = 1 << 8
_SLOTS_PER_PAGE = 1 << 16
_NUM_PROBES = 6


def _probe_slots(keys: np.ndarray, probe: int, n_slots: int) -> np.ndarray:
    return ((splitmix64(keys + probe) if probe else keys) & (n_slots - 1)).view(
        np.int64
    )


def build_bloom_filter(keys: DataFrame) -> Broadcast:
    """Broadcast a filter that maps each ``key`` to at least its ``level``, and most other keys to 0."""
    target_slots = max(keys.count() * _SLOTS_PER_KEY, _SLOTS_PER_PAGE)
    n_slots = min(1 << (target_slots.bit_length() - 1), _MAX_SLOTS)

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for probe in range(_NUM_PROBES):
                slots = _probe_slots(
                    batch["key"].to_numpy().view(np.uint64), probe, n_slots
                )
                pages, slots = np.divmod(slots, _SLOTS_PER_PAGE)
                yield pa.record_batch(
                    {"page": pages, "slot": slots, "level": batch["level"]}
                )

    def build_page(page: pa.Table) -> pa.Table:
        levels = np.zeros(_SLOTS_PER_PAGE, np.uint8)
        levels[page["slot"].to_numpy()] = page["level"].to_numpy()
        return pa.table({"page": page["page"][:1], "levels": [levels.tobytes()]})

    slot_levels = keys.mapInArrow(assign_slots, "page bigint, slot bigint, level int")
    max_levels = slot_levels.groupBy("page", "slot").agg(F.max("level").alias("level"))
    bloom_filter = np.zeros((n_slots // _SLOTS_PER_PAGE, _SLOTS_PER_PAGE), np.uint8)
    pages = max_levels.groupBy("page").applyInArrow(
        build_page, "page bigint, levels binary"
    )
    for page, levels in pages.collect():
        bloom_filter[page] = np.frombuffer(levels, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(bloom_filter.ravel())


def probe_bloom_filter(
    keys: np.ndarray, bloom_filter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and levels of the keys that pass the filter."""
    levels = bloom_filter[_probe_slots(keys, 0, len(bloom_filter))]
    candidates = np.flatnonzero(levels)
    levels = levels[candidates]
    for probe in range(1, _NUM_PROBES):
        levels = np.minimum(
            levels,
            bloom_filter[_probe_slots(keys[candidates], probe, len(bloom_filter))],
        )
        candidates = candidates[levels > 0]
        levels = levels[levels > 0]
    return candidates, levels
