"""Tests for reading and writing WARC files. All pages and corrupt archives are synthetic."""

import base64
import gzip
import hashlib
from collections import Counter

import pytest
from pyspark.errors import PythonException

from foldwise.llm import queries, queries_sql
from foldwise.llm.documents import SCHEMAS
from foldwise.llm.warc import find_candidate_offsets, read_archives, write_archives
from foldwise.session import create_local_df
from tests.compare import assert_same_rows
from tests.llm import made_up


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_record(payload, compress=False):
    """Build a record as a third-party writer would. Gzip level 0 stores the payload verbatim."""
    header = b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length:%d\r\n\r\n" % len(
        payload
    )
    record = header + payload + b"\r\n\r\n"
    return gzip.compress(record, 0) if compress else record


@pytest.mark.parametrize("compress", [False, True], ids=["plain", "gzip"])
@pytest.mark.parametrize("range_bytes", [97, 1 << 20])
def test_records_inside_payloads_are_rejected(spark, tmp_path, compress, range_bytes):
    nested = b"".join(make_warc_record(b"inner %d" % i, compress) for i in range(9))
    # The last nested record ends exactly where its outer record does, so its offset chain
    # merges into the chain of top-level records.
    payloads = [
        b"first",
        nested,
        b"WARC/1.1\r\n",
        nested[:-4],
        b"",
        b"\x1f\x8b\x08" * 99,
        b"last",
    ]
    records = [make_warc_record(payload, compress) for payload in payloads]
    path = tmp_path / "crawl 100%.warc"
    path.write_bytes(b"".join(records))
    assert (
        len(find_candidate_offsets(f"file:{path}", 0, path.stat().st_size)[0])
        >= len(payloads) + 17
    )

    actual = (
        read_archives(spark, str(tmp_path), range_bytes).orderBy("offset").collect()
    )
    assert [bytes(row["payload"]) for row in actual] == payloads
    assert [row["offset"] for row in actual] == [
        len(b"".join(records[:i])) for i in range(7)
    ]


@pytest.mark.parametrize("range_bytes", [70, 1 << 20])
def test_truncated_archive_raises_unless_allow_damage_is_set(
    spark, tmp_path, range_bytes
):
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record(b"whole")
        + make_warc_record(make_warc_record(b"inner") * 3)[:-9]
    )
    (tmp_path / "empty.warc").touch()
    with pytest.raises(
        PythonException, match=f"starts at byte {len(make_warc_record(b'whole'))} "
    ):
        read_archives(spark, str(tmp_path), range_bytes).collect()
    (record,) = read_archives(
        spark, str(tmp_path), range_bytes, allow_damage=True
    ).collect()
    assert record["payload"] == b"whole"


@pytest.mark.parametrize("compress", [False, True], ids=["plain", "gzip"])
def test_written_files_can_be_parsed_sequentially(spark, tmp_path, compress):
    rows = [(2, "http://b.example/", "é"), (1, "http://a.example/\r\nX: y", "é")]
    pages = create_local_df(spark, rows, SCHEMAS["pages"]).coalesce(1)
    write_archives(pages, str(tmp_path / "out"), compress=compress)
    (file,) = (tmp_path / "out").glob("*.warc.gz" if compress else "*.warc")
    rest = (gzip.decompress if compress else bytes)(file.read_bytes())
    records = {}
    while rest:
        raw_header, _, rest = rest.partition(b"\r\n\r\n")
        version, *fields = raw_header.decode().split("\r\n")
        headers = dict(field.split(": ", 1) for field in fields)
        size = int(headers["Content-Length"])
        assert (version, rest[size : size + 4]) == ("WARC/1.1", b"\r\n\r\n")
        records[headers["WARC-Type"]], rest = (
            headers | {"block": rest[:size]},
            rest[size + 4 :],
        )
    response = records["response"]
    revisit = records["revisit"]
    assert response["block"] == revisit["block"] + "é".encode()
    assert response["WARC-Target-URI"] == "http://a.example/%0D%0AX: y"
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Payload-Digest"] == f"sha1:{digest('é'.encode())}"
    with pytest.raises(FileExistsError):
        write_archives(pages, str(tmp_path / "out"))


def test_round_trip_handles_edge_case_pages_and_payload_skew(
    spark, no_broadcast, tmp_path
):
    warc_html = make_warc_record(b"inner").decode()
    rows = [
        (9, None, None),
        (4, "u", ""),
        (None, "u", warc_html),
        (7, "u" * 9000, warc_html),
    ]
    rows += [(5, "u", made_up.LONG_TEXT)] * 2 + [
        (6, "v", made_up.LONG_TEXT),
        (None, None, "x"),
    ]
    rows += [(page_id, f"u{page_id}", "hot") for page_id in range(100, 400)]
    pages = made_up.with_conflicting_columns(
        create_local_df(spark, rows, SCHEMAS["pages"])
    )
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    write_archives(pages, str(tmp_path / "direct"))
    assert read_archives(spark, str(tmp_path / "direct"), 50_000).count() == len(rows)

    canonical_ids = {"": 4, warc_html: 7, made_up.LONG_TEXT: 5, "x": None, "hot": 100}
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = canonical_ids[html or ""]
        type_and_ref = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        expected.append((page_id, len(payload), digest(payload), *type_and_ref))
    assert Counter(
        queries.archive_round_trip(spark, str(tmp_path)).collect()
    ) == Counter(expected)


def test_empty_input_produces_no_records(spark, tmp_path):
    create_local_df(spark, [], SCHEMAS["pages"]).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert queries.archive_round_trip(spark, str(tmp_path)).collect() == []


def test_round_trip_matches_sql(spark, medium_dir):
    actual_df = queries.archive_round_trip(spark, medium_dir)
    assert_same_rows(
        actual_df.collect(),
        made_up.fetch_rows(medium_dir, queries_sql.ARCHIVE_ROUND_TRIP),
    )
    pages = made_up.read_rows(medium_dir, "pages")
    digests = {page["page_id"]: digest(page["html"].encode()) for page in pages}
    assert dict(actual_df.select("page_id", "payload_digest").collect()) == digests
