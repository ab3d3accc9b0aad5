"""Queries that import, profile, merge and cast the raw layoff feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyforce.jobs import imports, layoffs
from tidyforce.operators.profile import count_invalid_values
from tidyforce.plans import feeds
from tidyforce.schemas import LAID_OFF_COUNT_COL
from tidyforce.sources.tables import read_feeds, read_table
from tidyforce.sources.workspace import generate_scratch_path


def import_csv_by_header(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load CSV lines with different layouts into one table of strings, mapping columns by header."""
    lines = read_table(spark, folder, "layoff_csv_lines")
    return imports.import_any_layout(
        lines, output or generate_scratch_path(spark)
    ).read("records")


def feed_schema_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feed column's source and target types and its count of uncastable values."""
    return feeds.profile_feed_schemas(*read_feeds(spark, folder))


def feed_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Count each feed's rows and its non-null companies, dates and locations."""
    return feeds.profile_completeness(*read_feeds(spark, folder))


def feed_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return 15 arbitrary rows from each feed as a preview."""
    return feeds.preview(*read_feeds(spark, folder))


def invalid_count_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the second feed's layoff counts that are not all digits, with their frequencies."""
    return count_invalid_values(
        read_table(spark, folder, "layoff_feed_b"), LAID_OFF_COUNT_COL, "[0-9]+"
    )


def fraction_text_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sorted distinct fraction strings in both feeds, with their frequencies."""
    return feeds.profile_fraction_strings(*read_feeds(spark, folder))


def parse_mixed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct date string in both feeds with its format and parsed date."""
    return feeds.profile_date_strings(*read_feeds(spark, folder))


def feed_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Find layoffs that appear in both feeds with mismatched counts."""
    return feeds.find_count_mismatches(*read_feeds(spark, folder))


def merge_layoff_feeds(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stage both feeds, align the second to the first's schema and write their distinct union."""
    release = layoffs.merge_feeds(
        *read_feeds(spark, folder), output or generate_scratch_path(spark)
    )
    return release.read("merged")


def merge_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return row and company counts before and after the merge."""
    return feeds.reconcile_counts(*read_feeds(spark, folder))


def retype_feed_atomically(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Cast the second feed's counts, fractions and dates, and write the result atomically."""
    feed = read_table(spark, folder, "layoff_feed_b")
    return layoffs.cast_feed(feed, output or generate_scratch_path(spark), strict).read(
        "typed"
    )
