"""Write pages as WARC archives, and read archives of any size in parallel.

A task that starts mid-file cannot distinguish a record from a payload that looks like one, so it
lists every candidate in its byte range along with the offset where its successor would start.
The valid records are those reachable from offset 0 through this chain. Pointer jumping finds them
in a logarithmic number of steps: first within each range, then across ranges.

Tasks open files directly using the session's ``Storage`` settings, so the directory must be
accessible from every executor. Unsupported URI schemes are rejected before any work starts.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.llm import warc_records as records
from foldwise.llm.documents import id_sort_key
from foldwise.llm.storage import Storage
from foldwise.operators.joins import lookup
from foldwise.session import materialize, parallelism, materialize_as_parquet, tidy
from foldwise.sources.outputs import make_dirs, publishing

PAGE_ID_HEADER = "x-page-id"
RECORD_SCHEMA = "path string, offset bigint, headers map<string,string>, payload binary, payload_digest string"


def _make_record_id(page_id: int | None, url: str, content_hash: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {content_hash.hex()} {url}').urn}>"


def _encode_page_record(page: dict, date: str, compress: bool) -> bytes:
    payload = page["payload"]
    original = page["original"]
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(
            page["page_id"], page["url"], page["content"]
        ),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{records.payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_HEADER: page["page_id"],
    }
    if original is None or original["id"] == page["page_id"]:
        return records.encode_record(headers, http_headers + payload, compress)
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": records.IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _make_record_id(
            original["id"], original["url"], page["content"]
        ),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": date,
    }
    return records.encode_record(headers, http_headers, compress)


@tidy
def write_archives(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    compress: bool = True,
    min_revisit_bytes: int = 0,
) -> None:
    """Write one record per ``page_id, url, html`` row to a new directory, one file per partition.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id is written as a response record, and the rest as revisit records that refer to it.
    Null ids sort last, and rows tied for the smallest id are all responses. Null html becomes an
    empty payload, and a null url becomes ``about:blank``. Other columns are ignored. The directory
    is published atomically, and is empty if there are no pages.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit("")).cast("binary")
    storage = Storage.of(spark, folder)
    pages = pages.select(
        "page_id",
        F.make_valid_utf8(F.coalesce("url", F.lit("about:blank"))).alias("url"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
        payload.alias("payload"),
    )
    first_page = F.min(id_sort_key(F.col("page_id"), F.col("url"))).alias("original")
    large_pages = pages.where(F.octet_length("payload") >= min_revisit_bytes)
    originals = (
        large_pages.groupBy("content")
        .agg(first_page, F.count("*").alias("n"))
        .where(F.col("n") > 1)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        fs, parent = storage.open(staging_dir)
        name = f"part-{TaskContext.get().partitionId():05d}.warc{'.gz' if compress else ''}"
        # Readers skip underscore-prefixed files. A retried task replaces its earlier output in full.
        temp_path = f"{parent}/_attempt-{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path, buffer_size=1 << 20) as archive:
            for batch in chain([first_batch], batches):
                for page in batch.to_struct_array():
                    archive.write(_encode_page_record(page.as_py(), date, compress))
        fs.move(temp_path, f"{parent}/{name}")
        yield pa.record_batch({"name": [name]})

    with publishing(spark, folder) as staging_dir:
        make_dirs(spark, staging_dir)
        with_originals = lookup(
            pages, materialize_as_parquet(originals.drop("n")), "content"
        )
        with_originals.mapInArrow(write_partition, "name string").count()


@contextmanager
def _open_range(
    path: str, start: int, end: int, storage: Storage
) -> Iterator[tuple[bytes, records.RangeReader]]:
    """Yield a buffered byte range and a reader that falls back to the file outside that range."""
    fs, fs_path = storage.open(path)
    with fs.open_input_file(fs_path) as file:
        content = file.read_at(end - start, start)
        size = file.size()

        def read(offset: int, count: int) -> bytes:
            if start <= offset and offset + count <= end:
                return content[offset - start : offset - start + count]
            return (
                file.read_at(min(count, size - offset), offset)
                if offset < size
                else b""
            )

        yield content, read


def find_candidate_offsets(
    path: str, start: int, end: int, storage: Storage = Storage()
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of well-formed candidate records in a range, and of their successors."""
    with _open_range(path, start, end, storage) as (content, read):
        if read(0, len(records.GZIP_MAGIC)) == records.GZIP_MAGIC:
            magic, record_end = records.GZIP_MAGIC, records.gzip_record_end
        else:
            magic, record_end = records.MAGIC, records.plain_record_end
        matches = re.finditer(re.escape(magic), content + read(end, len(magic) - 1))
        offsets = (start + match.start() for match in matches)
        links = [
            (offset, successor)
            for offset in offsets
            if (successor := record_end(read, offset))
        ]
    offsets, successors = np.array(links, np.int64).reshape(-1, 2).T
    return offsets, successors


def follow_chains(
    offsets: np.ndarray, successors: np.ndarray, entry_offset: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chain's exit offset and a mask of candidates reachable from ``entry_offset``."""
    successor_indices = np.searchsorted(offsets, successors)
    is_linked = np.append(offsets, -1)[successor_indices] == successors
    jump = np.where(is_linked, successor_indices, np.arange(len(offsets)))
    reachable = offsets == entry_offset
    for _ in range(len(offsets).bit_length()):
        reachable[jump[reachable]] = True
        jump = jump[jump]
    return successors[jump], reachable


def _scan_ranges(
    storage: Storage, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for byte_range in chain.from_iterable(batch.to_pylist() for batch in batches):
        offsets, successors = find_candidate_offsets(**byte_range, storage=storage)
        exits, _ = follow_chains(offsets, successors)
        row = byte_range | {
            "offsets": offsets,
            "successors": successors,
            "exits": exits,
        }
        yield pa.record_batch({name: [value] for name, value in row.items()})


def _find_range_entry_offsets(candidates: DataFrame, ranges_per_file: int) -> DataFrame:
    """Return ``path, offset`` rows where each file's record chain enters a range or terminates."""
    reachable = candidates.where(F.col("start") == 0).select(
        "path", F.col("start").alias("offset")
    )
    if ranges_per_file <= 1:
        return reachable
    join_keys = ["path", "offset"]
    jumps = candidates.select("path", F.inline(F.arrays_zip("offsets", "exits")))
    jumps = jumps.toDF(*join_keys, "target")

    def select_targets(links: DataFrame) -> DataFrame:
        return links.select("path", F.col("target").alias("offset"))

    jumps = jumps.join(
        reachable.union(select_targets(jumps)).distinct(), join_keys, "left_semi"
    )
    for _ in range((ranges_per_file - 1).bit_length()):
        jumps = materialize(jumps)
        reachable = materialize(
            reachable.union(
                select_targets(jumps.join(reachable, join_keys, "left_semi"))
            )
        )
        two_hops = jumps.join(
            jumps.toDF("path", "target", "beyond"), ["path", "target"]
        )
        jumps = two_hops.select(*join_keys, F.col("beyond").alias("target"))
    return reachable


@tidy
def read_archives(
    spark: SparkSession,
    path: str,
    range_bytes: int = 4 << 20,
    allow_damage: bool = False,
) -> DataFrame:
    """Read all records from the plain or gzip archives at ``path``, using ``RECORD_SCHEMA``.

    Header names are lowercased, and ``payload_digest`` is computed from the bytes read. A corrupt
    or truncated record chain raises an error; with ``allow_damage``, the records before the break
    are returned instead. Empty files and directories produce no rows.
    """
    storage = Storage.of(spark, path)
    listing = spark.read.format("binaryFile").load(path)
    files = materialize(listing.where(F.col("length") > 0).select("path", "length"))
    ranges_per_file = F.ceil(F.col("length") / range_bytes)
    max_ranges, total_ranges = (
        n or 0
        for n in files.agg(F.max(ranges_per_file), F.sum(ranges_per_file)).first()
    )
    starts = F.sequence(
        F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(range_bytes)
    )
    ranges = files.withColumn("start", F.explode(starts)).select(
        "path", "start", F.least("length", F.col("start") + range_bytes).alias("end")
    )
    num_partitions = max(parallelism(spark), total_ranges * range_bytes >> 27)
    array_fields = ", ".join(
        f"{name} array<bigint>" for name in ("offsets", "successors", "exits")
    )
    scanned = ranges.repartition(num_partitions).mapInArrow(
        partial(_scan_ranges, storage),
        f"path string, start bigint, end bigint, {array_fields}",
    )
    candidates = materialize(scanned)

    offset = F.col("offset")
    entry_offsets = _find_range_entry_offsets(candidates, max_ranges).withColumn(
        "start", offset - offset % range_bytes
    )
    reachable_ranges = candidates.drop("exits").join(entry_offsets, ["path", "start"])
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for byte_range in chain.from_iterable(
            batch.to_struct_array() for batch in batches
        ):
            rows = _read_verified_records(
                **byte_range.as_py(), allow_damage=allow_damage, storage=storage
            )
            yield pa.RecordBatch.from_pylist(
                [dict(zip(schema.names, row)) for row in rows], schema
            )

    return reachable_ranges.repartition(num_partitions).mapInArrow(
        read_records, RECORD_SCHEMA
    )


def _read_verified_records(
    path: str,
    start: int,
    end: int,
    offsets: list[int],
    successors: list[int],
    offset: int,
    allow_damage: bool,
    storage: Storage,
) -> Iterator[tuple]:
    """Decode and yield the candidate records in a range that are reachable from ``offset``."""
    links = np.array([offsets, successors], np.int64)
    links = links[:, follow_chains(*links, offset)[1]]
    if (chain_end := links[1].max(initial=offset)) < end and not allow_damage:
        raise ValueError(f"no WARC record starts at byte {chain_end} of {path}")
    with _open_range(path, start, end, storage) as (_, read):
        for record_start, record_end in links.T.tolist():
            headers, payload = records.decode_record(
                read(record_start, record_end - record_start)
            )
            yield path, record_start, headers, payload, records.payload_digest(payload)
