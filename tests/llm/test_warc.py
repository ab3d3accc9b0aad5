"""Round-trip tests for WARC archives. The pages and the corruption are synthetic."""

from __future__ import annotations

import gzip
import random

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tests.llm.corpora import LONG_TEXT, with_conflicting_columns
from tests.support import to_multiset, table
from tidyforce.llm.warc import list_archives, read_archives, write_archives
from tidyforce.llm.warc_format import (
    GZIP_MAGIC,
    CorruptArchiveError,
    encode_record,
    read_records_in_range,
)

PAGES_SCHEMA = "page_id long, url string, html string"
CHUNKED_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"


def make_gzip_member(block, level=6):
    return encode_record({"WARC-Type": "resource"}, block, level)


def read_in_splits(data, split_size):
    archive = pa.BufferReader(data)
    ranges = (
        (start, min(start + split_size, len(data)))
        for start in range(0, len(data), split_size)
    )
    return [
        record.block
        for byte_range in ranges
        for record in read_records_in_range(archive, *byte_range)
    ]


def summary(records_df):
    rows = records_df.collect()
    page_id_by_record_id = {
        row.fields["warc-record-id"]: int(row.fields["page-id"]) for row in rows
    }
    assert len(page_id_by_record_id) == len(rows)
    return {
        int(row.fields["page-id"]): (
            row.fields["warc-target-uri"],
            page_id_by_record_id.get(row.fields.get("warc-refers-to")),
            bytes(row.payload).decode(),
        )
        for row in rows
    }


@pytest.mark.parametrize("size", [1, 2, 3, 61, 10**6])
def test_each_record_is_read_exactly_once_for_any_split_size(size):
    blocks = [b"", b"short", b"\r\n\r\n", GZIP_MAGIC * 9, b"last"]
    assert (
        read_in_splits(b"".join(make_gzip_member(block, 0) for block in blocks), size)
        == blocks
    )


@pytest.mark.parametrize("size", [997, 30_000])
def test_nested_archive_in_payload_is_not_parsed_as_records(size):
    random_bytes = random.Random(1).randbytes
    nested_archive = b"".join(make_gzip_member(random_bytes(900)) for _ in range(150))
    blocks = [
        random_bytes(500),
        nested_archive,
        gzip.compress(b"not a record"),
        random_bytes(70_000),
        make_gzip_member(b"x"),
    ]
    assert (
        read_in_splits(b"".join(make_gzip_member(block, 0) for block in blocks), size)
        == blocks
    )


@pytest.mark.parametrize("damaged", [0, 1, 57, 99])
def test_corrupt_gzip_member_raises(damaged):
    members = [make_gzip_member(random.Random(n).randbytes(3000)) for n in range(100)]
    members[damaged] = b"\0" + members[damaged][1:]
    with pytest.raises(CorruptArchiveError):
        read_in_splits(b"".join(members), len(members[0]))


@pytest.mark.parametrize(
    ("message", "payload"),
    [
        (
            CHUNKED_HTTP_HEADER
            + b"3\r\n<p>\r\nA;n=1\r\n0\r\n\r\nferry\r\n0\r\nAge: 0\r\n\r\n",
            b"<p>0\r\n\r\nferry",
        ),
        (CHUNKED_HTTP_HEADER + b"3\r\ncut\r\nff\r\n short", b"cut short"),
        (CHUNKED_HTTP_HEADER + b"<p>joined already", b"<p>joined already"),
        (CHUNKED_HTTP_HEADER, b""),
        (b"HTTP/1.0 200 OK\nServer: old\n\n3\r\nabc\r\n\r\n", b"3\r\nabc\r\n\r\n"),
        (b"HTTP/1.1 304 Not Modified", b""),
    ],
    ids=[
        "chunks",
        "truncated",
        "not_framed",
        "no_chunks",
        "bare_line_feeds",
        "no_body",
    ],
)
def test_payload_returns_decoded_http_body(message, payload):
    data = encode_record(
        {"Content-Type": "application/http;msgtype=response"}, message, 6
    )
    (record,) = read_records_in_range(pa.BufferReader(data), 0, len(data))
    assert record.payload() == payload


@pytest.mark.usefixtures("at_any_size")
def test_edge_case_pages_round_trip_across_splits(spark, output):
    rows = [
        (5, "http://a.example/é x\r\nWARC-Type: forged", "<p>é\r\n\r\n😀"),
        (6, "u", LONG_TEXT),
    ]
    rows += [
        (2, None, None),
        (3, "", ""),
        (3, "", ""),
        (None, "u", "lost"),
        (7, "u", "a"),
    ]
    rows += [(page_id, "u", "same") for page_id in range(7, 17)]
    archives = write_archives(
        with_conflicting_columns(table(spark, PAGES_SCHEMA, rows)), output
    )
    expected = {page_id: ("u", 7, "") for page_id in range(8, 17)} | {
        2: ("about:blank", None, ""),
        3: ("about:blank", 2, ""),
        5: (
            "http://a.example/%C3%A9%20x%0D%0AWARC-Type:%20forged",
            None,
            "<p>é\r\n\r\n😀",
        ),
        6: ("u", None, LONG_TEXT),
        7: ("u", None, "same"),
    }
    assert (
        summary(read_archives(archives.union(archives), split_bytes=9000)) == expected
    )


def test_small_payloads_skip_revisit_records_and_archives_roll_over(spark, tmp_path):
    rows = [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")]
    pages = table(spark, PAGES_SCHEMA, rows)
    folder = str(tmp_path / "with space")
    archives = write_archives(pages, folder, min_revisit_bytes=4, archive_bytes=1)
    files = list(tmp_path.rglob("*.warc.gz"))
    assert archives.count() == len(files) == 4
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )
    actual = summary(read_archives(list_archives(spark, folder)))
    assert [actual[page_id][1] for page_id in (1, 2, 3, 4)] == [None, None, None, 3]

    files[0].write_bytes(files[0].read_bytes()[:-9])
    with pytest.raises(
        PythonException, match=f"{files[0].name}: .* at byte 0 is cut short"
    ):
        read_archives(archives).collect()


def test_empty_input_writes_no_archives(spark, output):
    archives = write_archives(table(spark, PAGES_SCHEMA, []), output)
    assert (
        to_multiset(archives) == to_multiset(read_archives(archives)) == to_multiset([])
    )
