"""Readers for input tables stored as ``<name>.parquet``, either a file or a folder of files."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidyforce.schemas import LAYOFF_RECORDS, TABLES
from tidyforce.sources.files import Folder
from tidyforce.sources.releases import get_latest_release

# Output subfolder for the cleaned table in jobs that run both cleaning and reporting.
CLEANED_FOLDER = "cleaned"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{folder}/{name}.parquet")


def read_layoff_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read typed ``layoff_records``, falling back to a cleaning job's output in the folder."""
    if "layoff_records.parquet" not in Folder(spark, folder).names():
        for root in (folder, f"{folder}/{CLEANED_FOLDER}"):
            if (
                release := get_latest_release(spark, root)
            ) and "layoffs" in release.schemas:
                return release.read("layoffs").select(LAYOFF_RECORDS.names)
    return read_table(spark, folder, "layoff_records")


def read_staff(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the employee demographics and salary tables."""
    return (
        read_table(spark, folder, "employee_demographics"),
        read_table(spark, folder, "employee_salary"),
    )


def read_feeds(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read both layoff feeds, inferring their schemas from the source files."""
    return (
        spark.read.parquet(f"{folder}/layoff_feed_a.parquet"),
        spark.read.parquet(f"{folder}/layoff_feed_b.parquet"),
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream using its declared schema."""
    if f"{name}.parquet" not in Folder(spark, folder).names():
        raise FileNotFoundError(f"there is no {name}.parquet in {folder}")
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(TABLES[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single-file path but accepts a glob that matches one.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small local relation, so Spark knows its size and needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
