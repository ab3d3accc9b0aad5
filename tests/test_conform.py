"""Tests for strict parsing and conforming a feed to a target schema."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    StructType,
)

from tests.support import to_multiset, table
from tidyforce.functions.parsing import ISO, LONG_YEAR, SHORT_YEAR, parse_as, parse_date
from tidyforce.operators.conform import conform
from tidyforce.session import using

INTEGER_CASES = {
    **{
        "12": 12,
        " 12 ": 12,
        "12.0": 12,
        "12.5": 13,
        "12.49": 12,
        "0": 0,
        "0" * 50 + "7": 7,
    },
    **{"2147483647.4": 2**31 - 1, "2147483647.5": None, "9" * 50: None},
    **dict.fromkeys(
        [None, "", "12.", ".5", "+1", "-1", "1e2", "1,200", "~200", "7\n", "\t7", "٧"]
    ),
}
FRACTION_CASES = {
    **{
        "0.1": Decimal("0.1"),
        "0.12345": Decimal("0.1235"),
        "9.99994": Decimal("9.9999"),
    },
    **{
        "0.00004" + "9" * 50: Decimal(0),
        "9.99995": None,
        "30": None,
        "15%": None,
        "0,25": None,
    },
}
DATE_CASES = {
    **{
        "3/6/2023": date(2023, 3, 6),
        " 03/06/2023 ": date(2023, 3, 6),
        "1/1/0001": date(1, 1, 1),
    },
    **{
        "2/29/2024": date(2024, 2, 29),
        "2/29/2023": None,
        "1/1/0000": None,
        "13/1/2023": None,
    },
    **dict.fromkeys(
        ["3/6/23", "2023-03-06", "3/6/20231", "003/6/2023", "3/6/2023 noon", None]
    ),
}


def parse_texts(spark, texts, expression):
    df = table(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", expression).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("target", "expected"),
    [
        (IntegerType(), INTEGER_CASES),
        (DecimalType(5, 4), FRACTION_CASES),
        (DateType(), DATE_CASES),
    ],
)
def test_parses_only_well_formed_in_range_values(spark, target, expected, ansi):
    with using(spark, {"spark.sql.ansi.enabled": ansi}):
        assert parse_texts(spark, expected, parse_as(F.col("text"), target)) == expected


def test_parse_date_accepts_additional_formats(spark):
    expected = {
        "1/2/69": date(2069, 1, 2),
        "1/2/70": date(1970, 1, 2),
        "2/29/00": date(2000, 2, 29),
        "2023-03-06": date(2023, 3, 6),
        "2023-3-6": None,
    }
    date_col = parse_date(F.col("text"), [LONG_YEAR, SHORT_YEAR, ISO])
    assert parse_texts(spark, expected, date_col) == expected


def test_parse_as_rejects_unsupported_type(spark):
    with pytest.raises(TypeError, match="boolean"):
        parse_as(F.col("text"), BooleanType())


def test_matches_column_names_case_insensitively(spark):
    source_schema = "`odd.name` string, N string, name string"
    feed = table(spark, source_schema, [("x", "0", "a"), ("y", " ", "")])
    target_schema = StructType.fromDDL("name string, n int, day date")
    valid_df, rejected_df = conform(feed, target_schema)
    assert valid_df.dtypes == [("name", "string"), ("n", "int"), ("day", "date")]
    assert to_multiset(valid_df) == to_multiset([("a", 0, None), ("", None, None)])
    assert rejected_df.isEmpty()


def test_rejected_rows_keep_raw_values_and_list_all_errors(spark):
    feed = table(
        spark,
        "n string, day string, big long",
        [
            ("1", "1/2/2023", 5),
            ("many", "soon", 5),
            ("2", "", 5),
            ("3", "1/2/2023", 2**40),
        ],
    )
    valid_df, rejected_df = conform(
        feed, StructType.fromDDL("n int, day date, big int"), required=["day"]
    )
    assert to_multiset(valid_df) == to_multiset([(1, date(2023, 1, 2), 5)])
    assert to_multiset(rejected_df) == to_multiset(
        [
            ("many", "soon", 5, "unreadable n, unreadable day"),
            ("2", "", 5, "missing day"),
            ("3", "1/2/2023", 2**40, "unreadable big"),
        ]
    )


def test_conform_raises_when_no_columns_match(spark):
    with pytest.raises(ValueError, match="no column is shared"):
        conform(table(spark, "x int", []), StructType.fromDDL("y int"))
