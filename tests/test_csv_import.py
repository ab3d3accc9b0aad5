"""Tests for importing real CSV files. The malformed lines are synthetic test data."""

from __future__ import annotations

import csv
import gzip
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import to_multiset, table
from tidyforce.functions.csv_fields import split_fields
from tidyforce.jobs.imports import import_any_layout, import_first_source
from tidyforce.schemas import FILE_LINES, LAYOFF_FEED_A
from tidyforce.session import using
from tidyforce.sources.csv_files import parse_by_header, parse_with_schema, read_lines
from tidyforce.sources.tables import read_table


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "in box"
    folder.mkdir()
    return folder


def make_lines_df(spark, **files):
    numbered = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    return table(spark, FILE_LINES, [line for line in numbered if line[2] is not None])


def reference_split_fields(line):
    """Split on commas outside quotes, returning None if any field has invalid quoting."""
    fields = [""]
    for char in line:
        if char == "," and fields[-1].count('"') % 2 == 0:
            fields.append("")
        else:
            fields[-1] += char

    def is_valid(field):
        is_quoted = len(field) > 1 and field[0] == field[-1] == '"'
        return '"' not in (field[1:-1].replace('""', "") if is_quoted else field)

    return fields if all(map(is_valid, fields)) else None


def test_split_fields_matches_reference_for_all_short_lines(spark):
    lines = [
        "".join(chars) for length in range(9) for chars in product('a,"', repeat=length)
    ]
    lines_df = table(spark, "line string", [(line,) for line in lines])
    actual = dict(lines_df.select("line", split_fields(F.col("line"))).collect())
    assert actual == {line: reference_split_fields(line) for line in lines}


def test_feed_round_trips_through_csv_and_import_is_idempotent(
    spark, small_folder, inbox, output
):
    feed = read_table(spark, small_folder, "layoff_feed_a").collect()
    with open(inbox / "feed.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerow(LAYOFF_FEED_A.names)
        csv.writer(file, quoting=csv.QUOTE_STRINGS).writerows(feed)
    for _ in range(2):
        release = import_first_source(read_lines(spark, str(inbox)), output)
    assert to_multiset(release.read("records")) == to_multiset(
        [("feed.csv", *row) for row in feed]
    )
    assert release.read("bad_lines").isEmpty()


def test_line_numbers_are_consecutive_across_partitions(spark, inbox):
    lines = [f"line {number}" if number % 7 else "" for number in range(1, 3000)]
    (inbox / "long.csv").write_text("\n".join(lines))
    with using(spark, {"spark.sql.files.maxPartitionBytes": "2048"}):
        df = read_lines(spark, str(inbox))
    assert to_multiset(df) == to_multiset(
        [("long.csv", *line) for line in enumerate(lines, 1)]
    )


def test_read_lines_handles_special_file_names_bom_crlf_and_gzip(spark, inbox):
    (inbox / "2025").mkdir()
    (inbox / "2025" / "é+%20 1.csv").write_bytes("\ufeffhead\r\nbody\r\n".encode())
    (inbox / "packed.csv.gz").write_bytes(gzip.compress(b"top\nrest"))
    assert to_multiset(read_lines(spark, f"{inbox}/")) == to_multiset(
        [
            ("2025/é+%20 1.csv", 1, "head"),
            ("2025/é+%20 1.csv", 2, "body"),
            ("packed.csv.gz", 1, "top"),
            ("packed.csv.gz", 2, "rest"),
        ]
    )


@pytest.mark.usefixtures("at_any_size")
def test_every_line_is_parsed_or_quarantined_with_reason(spark):
    valid = {
        '"a, ""b""",007': ('a, "b"', 7),
        '"",""': ("", None),
        ",": (None, None),
        '"NULL",NULL': (None, None),
        " null\\,1": (" null\\", 1),
        '"' + 'x""' * 50_000 + '",2': ('x"' * 50_000, 2),
    }
    invalid = {
        "name,n": "repeated header",
        'a"b,1': "stray quote",
        '"a"b,1': "stray quote",
        "": "wrong number of fields",
        "a,1,": "wrong number of fields",
        "a, 1": "unreadable n",
        "a,1234567890": "unreadable n",
    }
    lines_df = make_lines_df(
        spark, own=["name,n", *valid, *invalid], other=["NAME,N", "a,1"]
    )
    result = parse_with_schema(lines_df, StructType.fromDDL("name string, n int"))
    assert to_multiset(result.records) == to_multiset(
        [("own", *row) for row in valid.values()]
    )
    assert to_multiset(result.bad_lines.select("line_text", "reason")) == to_multiset(
        invalid.items()
    )
    rejected = dict(result.rejected_files.collect())
    assert rejected == {"other": "header differs from the declared columns"}


def test_parse_by_header_maps_columns_and_rejects_invalid_headers(spark):
    lines_df = make_lines_df(
        spark,
        reordered=['x,"B",a,A', "1,2,3,4"],
        partial=["b", "5", ""],
        unrelated=["x,y", "1,2"],
        broken=['a,"b', "1,2"],
        headless=[None, "1,2"],
    )
    result = parse_by_header(lines_df, ["a", "b"])
    expected = [
        ("reordered", "3", "2"),
        ("partial", None, "5"),
        ("partial", None, None),
    ]
    assert to_multiset(result.records) == to_multiset(expected)
    assert dict(result.rejected_files.collect()) == {
        "unrelated": "header shares no column",
        "broken": "header is ill formed",
        "headless": "header is missing",
    }


def test_import_publishes_bad_lines_and_rejected_files(spark, output):
    release = import_any_layout(
        make_lines_df(spark, a=["company", "x", "y,z"], b=["?"]), output
    )
    assert [row.company for row in release.read("records").collect()] == ["x"]
    assert release.read("bad_lines").collect() == [
        ("a", 3, "y,z", "wrong number of fields")
    ]
    assert release.read("rejected_files").collect() == [
        ("b", "header shares no column")
    ]
