"""Parse CSV files with one record per line and report every malformed line.

Spark's CSV reader applies one schema to all files and silently repairs stray quotes. This module
reads files as numbered lines, keeping them splittable, and validates each against its own header.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from tidyforce.functions.csv_fields import parse_field, split_fields
from tidyforce.operators.conform import compute_once
from tidyforce.operators.joins import lookup
from tidyforce.operators.keys import Exact
from tidyforce.operators.mutate import append_rows
from tidyforce.schemas import build_schema
from tidyforce.sources.files import Folder
from tidyforce.sources.workspace import store

NULL_TOKEN = "NULL"

# An integer field is empty or has up to nine digits, which always fit in 32 bits.
_INTEGER_PATTERN = r"^[0-9]{0,9}\z"
_FILE_NAME_KEY = Exact("file_name")


class CsvParseResult(NamedTuple):
    """Valid records with their ``file_name``, plus rejected lines and files with a ``reason``."""

    records: DataFrame
    bad_lines: DataFrame
    rejected_files: DataFrame


def read_lines(
    spark: SparkSession, folder: str, line_sep: str | None = None
) -> DataFrame:
    """Recursively read UTF-8 files into rows of ``file_name``, ``line_no`` and ``line_text``.

    File names are relative to ``folder``. Unless ``line_sep`` is set, CR, LF and CRLF are all line
    separators. Large files are read in parallel blocks, and only per-block line counts are
    shuffled to assign line numbers.
    """
    text_df = spark.read.text(folder, lineSep=line_sep, recursiveFileLookup=True)
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    lines_df = store(
        text_df.select(
            F.substr(path, F.lit(len(Folder(spark, folder).location) + 2)).alias(
                _FILE_NAME_KEY
            ),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line_text"),
        )
    )
    running_count = F.sum(F.count("*")).over(
        Window.partitionBy(_FILE_NAME_KEY).orderBy("block")
    )
    offsets_df = lines_df.groupBy(_FILE_NAME_KEY, "block").agg(
        (running_count - F.max("serial")).alias("shift")
    )
    return lookup(lines_df, store(offsets_df), [_FILE_NAME_KEY, "block"]).select(
        _FILE_NAME_KEY, (F.col("serial") + F.col("shift")).alias("line_no"), "line_text"
    )


def parse_with_schema(
    lines_df: DataFrame, schema: StructType, null_token: str = NULL_TOKEN
) -> CsvParseResult:
    """Parse files whose header exactly matches ``schema`` (string and integer columns only)."""
    expected_header = ",".join(schema.names)
    positions = F.array(*map(F.lit, range(1, len(schema) + 1)))
    header_error = F.when(
        F.col("header") != expected_header, "header differs from the declared columns"
    )
    return _parse(lines_df, schema, null_token, positions, header_error)


def parse_by_header(
    lines_df: DataFrame, columns: Sequence[str], null_token: str = NULL_TOKEN
) -> CsvParseResult:
    """Parse ``columns`` as strings, matching them case-insensitively against each file's header.

    Extra columns are dropped and missing ones are null. Duplicate names use the first occurrence.
    """
    header_names = F.transform(
        "header_fields", lambda field: F.lower(parse_field(field, null_token))
    )
    positions = F.array(
        *(F.array_position(header_names, name.lower()).cast("int") for name in columns)
    )
    header_error = F.when(F.array_max("positions") == 0, "header shares no column")
    schema = build_schema(**dict.fromkeys(columns, StringType()))
    return _parse(lines_df, schema, null_token, positions, header_error)


def _parse(
    lines_df: DataFrame,
    schema: StructType,
    null_token: str,
    positions: Column,
    header_error: Column,
) -> CsvParseResult:
    """Validate each file's header, then validate and parse the lines of the accepted files.

    ``positions`` holds each column's 1-based index in the file, or 0 if missing. ``header_error``
    is the rejection reason for a file with a well-formed header, or null to accept it.
    """
    if any(field.dataType not in (StringType(), IntegerType()) for field in schema):
        raise TypeError(
            "CSV columns are read as text or int; convert them further with conform()"
        )
    files_df = store(_validate_file_headers(lines_df, positions, header_error))
    valid_files_df = files_df.where("reason IS NULL").drop("reason")
    data_lines_df = lookup(
        lines_df.where("line_no > 1"), valid_files_df, [_FILE_NAME_KEY], "inner"
    )
    tokenized_df = compute_once(
        data_lines_df, {"fields": split_fields(F.col("line_text"))}
    )
    field_values = {
        field: parse_field(F.get("fields", F.col("positions")[index] - 1), null_token)
        for index, field in enumerate(schema)
    }
    line_errors = [
        F.when(F.col("line_text") == F.col("header"), "repeated header"),
        F.when(F.isnull("fields"), "stray quote"),
        F.when(F.size("fields") != F.col("width"), "wrong number of fields"),
        *(
            F.when(~value.rlike(_INTEGER_PATTERN), f"unreadable {field.name}")
            for field, value in field_values.items()
            if field.dataType == IntegerType()
        ),
    ]
    validated_df = tokenized_df.withColumn("reason", F.coalesce(*line_errors))
    typed_cols = [
        value.try_cast(field.dataType).alias(field.name)
        for field, value in field_values.items()
    ]
    return CsvParseResult(
        records=validated_df.where("reason IS NULL").select(
            _FILE_NAME_KEY, *typed_cols
        ),
        bad_lines=validated_df.where("reason IS NOT NULL").select(
            *lines_df.columns, "reason"
        ),
        rejected_files=files_df.where("reason IS NOT NULL").select(
            _FILE_NAME_KEY, "reason"
        ),
    )


def _validate_file_headers(
    lines_df: DataFrame, positions: Column, header_error: Column
) -> DataFrame:
    headers_df = lines_df.where("line_no = 1").selectExpr(
        _FILE_NAME_KEY, "line_text AS header"
    )
    candidates_df = append_rows(headers_df, lines_df.select(_FILE_NAME_KEY).distinct())
    reason = F.coalesce(
        F.when(F.isnull("header"), "header is missing"),
        F.when(F.isnull("header_fields"), "header is ill formed"),
        header_error,
    )
    return (
        candidates_df.groupBy(_FILE_NAME_KEY)
        .agg(F.max("header").alias("header"))
        .withColumn("header_fields", split_fields(F.col("header")))
        .withColumns({"positions": positions, "width": F.size("header_fields")})
        .withColumn("reason", reason)
        .drop("header_fields")
    )
