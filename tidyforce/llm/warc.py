"""Write pages to ``.warc.gz`` archives and read archives in parallel splits.

A gzip file has no index, but an archive holds one gzip member per record. A task can therefore
scan its byte range for the gzip magic bytes, validate a candidate by decoding it, and read the
records that start in the range. This lets many tasks read one archive of any size, with each
record read exactly once.
"""

from __future__ import annotations

import base64
import itertools
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidyforce.llm.batches import SLICE_BYTES, Batches, iter_rows
from tidyforce.llm.expressions import let, null_to_empty
from tidyforce.llm.frames import deduplicate_by_id
from tidyforce.llm.shared_files import new_file, open_file
from tidyforce.llm.warc_format import (
    CorruptArchiveError,
    encode_record,
    read_records_in_range,
)
from tidyforce.operators.joins import lookup
from tidyforce.sources.files import Folder
from tidyforce.sources.releases import create_release
from tidyforce.sources.workspace import store

PAGE_ID_FIELD = "Page-ID"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"

_RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
    compression_level: int = 4,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) and return the archive manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest id gets a
    ``response`` record and the others get ``revisit`` records that refer to it. The manifest
    (``path``, ``length``) is published as the ``archives`` table of ``output`` only after all
    archives are written, so a failed run exposes no partial output.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. Rows are
    deduplicated by id, null ids are dropped, and other columns are ignored. Empty input produces
    no archives. Records are never split, so a large page may push an archive past
    ``archive_bytes``.
    """
    spark = pages.sparkSession
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        null_to_empty("html").cast("binary").alias("payload"),
    )
    hashed = deduplicate_by_id(pages, "page_id", "payload").withColumn(
        "sha256", F.unhex(F.sha2("payload", 256))
    )
    originals = (
        hashed.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha256")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    records = lookup(hashed, store(originals.drop("copies")), ["sha256"]).select(
        "page_id",
        "url",
        "payload",
        F.unhex(F.sha1("payload")),
        F.coalesce("original", "page_id"),
    )
    release = create_release(spark, output)
    write_partition = partial(
        _write_task,
        folder=Folder(spark, release.path("warc")).location,
        date=f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        archive_bytes=archive_bytes,
        level=compression_level,
    )
    renamed = records.toDF("page_id", "url", "payload", "sha1", "original")
    release.write(
        archives=renamed.mapInArrow(write_partition, "path string, length long")
    )
    return release.publish().read("archives")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of every ``.warc.gz`` file in a folder."""
    reader = spark.read.format("binaryFile")
    files = reader.load(folder, pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    return files.select("path", "length")


def read_archives(archives: DataFrame, split_bytes: int | None = None) -> DataFrame:
    """Read the listed archives, one row per record: ``path``, ``offset``, ``fields``, ``payload``.

    ``fields`` maps lowercase WARC header names to their values. The split size defaults to
    ``spark.sql.files.maxPartitionBytes`` and does not affect the result. Empty archives and rows
    with a null path or length are skipped, duplicate entries are read once, and other columns are
    ignored. A corrupt archive fails the job with its path and offset in the error.
    """
    split_bytes = split_bytes or archives.sparkSession._jconf.filesMaxPartitionBytes()
    start_offsets = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = (
        archives.select("path", "length")
        .where("path IS NOT NULL AND length > 0")
        .distinct()
        .select("path", F.explode(start_offsets).alias("start"), "length")
        .select(
            "path",
            "start",
            F.least(F.col("start") + split_bytes, "length").alias("end"),
        )
    )
    repartitioned = splits.repartition(max(splits.count(), 1))
    return repartitioned.mapInArrow(_read_task, from_arrow_schema(_RECORDS_SCHEMA))


def payload_digest(payload: Column | str) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, as used in WARC headers."""

    def hex_to_base32(hex_digest: Column) -> Column:
        chunks = (
            F.conv(F.substring(hex_digest, pos, 10), 16, 32) for pos in range(1, 41, 10)
        )
        return F.concat(*(F.lpad(chunk, 8, "0") for chunk in chunks))

    return F.translate(
        let(F.sha1(payload), hex_to_base32),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _make_record_id(page_id: int, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}').urn}>"


def _encode_gzip_members(batches: Batches, date: str, level: int) -> Iterator[bytes]:
    for page_id, url, payload, sha1, original_id in iter_rows(batches):
        fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": _make_record_id(page_id, date),
            "WARC-Date": date,
            "WARC-Target-URI": quote(url or "about:blank", _URL_SAFE_CHARS),
            "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
            "Content-Type": "application/http; msgtype=response",
            PAGE_ID_FIELD: str(page_id),
        }
        block = _HTTP_HEADER % len(payload)
        if original_id == page_id:
            block += payload
        else:
            fields["WARC-Type"] = "revisit"
            fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
            fields["WARC-Refers-To"] = _make_record_id(original_id, date)
        yield encode_record(fields, block, level)


def _write_task(
    batches: Batches, folder: str, date: str, archive_bytes: int, level: int
) -> Batches:
    members = _encode_gzip_members(batches, date, level)
    for first_member in members:
        bytes_written = 0
        with new_file(folder, "pages", ".warc.gz") as (path, stream):
            for member in itertools.chain([first_member], members):
                bytes_written += stream.write(member)
                if bytes_written >= archive_bytes:
                    break
        yield pa.record_batch({"path": [path], "length": [bytes_written]})


def _read_task(splits: Batches) -> Batches:
    rows, buffered_bytes = [], 0
    for row in _read_split_records(splits):
        rows.append(row)
        buffered_bytes += len(row["payload"]) + 100 * len(row["fields"])
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _read_split_records(splits: Batches) -> Iterator[dict]:
    for path, start, end in iter_rows(splits):
        with open_file(path) as archive:
            try:
                for record in read_records_in_range(archive, start, end):
                    values = path, record.start, record.fields, record.payload()
                    yield dict(zip(("path", "offset", "fields", "payload"), values))
            except CorruptArchiveError as error:
                raise CorruptArchiveError(f"{path}: {error}") from error
