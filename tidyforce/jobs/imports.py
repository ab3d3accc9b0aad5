"""Jobs that ingest CSV exports into raw tables.

Each job publishes ``records``, ``bad_lines`` and ``rejected_files``. The input is either a folder
of files or a DataFrame of their numbered lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyforce.schemas import LAYOFF_FEED_A
from tidyforce.sources.csv_files import parse_by_header, parse_with_schema, read_lines
from tidyforce.sources.releases import Release, publish
from tidyforce.sources.workspace import scratch_scope


@scratch_scope()
def import_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    any_layout: bool = False,
    line_end: str | None = None,
) -> Release:
    """Recursively load a folder of CSV files in feed A's layout, or optionally in any layout."""
    import_fn = import_any_layout if any_layout else import_first_source
    return import_fn(read_lines(spark, folder, line_end), output)


@scratch_scope()
def import_first_source(lines: DataFrame, output: str) -> Release:
    """Load the files that exactly match feed A's layout, using its declared schema."""
    return publish(output, **parse_with_schema(lines, LAYOFF_FEED_A)._asdict())


@scratch_scope()
def import_any_layout(lines: DataFrame, output: str) -> Release:
    """Load all files that share a column with feed A into one table of string columns."""
    return publish(output, **parse_by_header(lines, LAYOFF_FEED_A.names)._asdict())
