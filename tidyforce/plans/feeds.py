"""Profiling, merging and type casting for the two raw layoff feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidyforce.functions.parsing import ISO, LONG_YEAR, SHORT_YEAR, parse_date
from tidyforce.functions.text import match_key, quoted
from tidyforce.operators import profile
from tidyforce.operators.conform import ConformResult, conform
from tidyforce.operators.dedup import keep_best
from tidyforce.operators.grouping import count, group_by, group_by_key, summarize
from tidyforce.operators.joins import drop_null_keys
from tidyforce.operators.labels import remove_text, trim_columns
from tidyforce.operators.unions import union_with_label
from tidyforce.schemas import (
    LAID_OFF_COUNT_COL,
    LAYOFF_DATE_COL,
    LAID_OFF_FRACTION_COL,
    LAYOFF_RECORDS,
)
from tidyforce.sources.tables import create_literal_df

# Feed B appends this suffix to cities outside the US.
ABROAD_MARKER = ", Non-U.S."

DATE_FORMS = (LONG_YEAR, SHORT_YEAR, ISO)
PREVIEW_COLUMNS = ("company", "location", "country", LAID_OFF_COUNT_COL, "stage")


def union_feeds(feed_a: DataFrame, feed_b: DataFrame) -> DataFrame:
    """Union all rows of feed A with the rows of feed B that conform to feed A's schema."""
    return feed_a.unionByName(conform(feed_b, feed_a.schema).rows)


def merged(feed_a: DataFrame, feed_b: DataFrame) -> DataFrame:
    """Union and deduplicate the feeds. Fractions and dates are still compared as strings."""
    return keep_best(union_feeds(feed_a, feed_b), feed_a.columns)


def typed(
    feed: DataFrame, target: StructType = LAYOFF_RECORDS, required: Sequence[str] = ()
) -> ConformResult:
    """Cast a feed to ``target`` and return the valid and rejected rows.

    ``ABROAD_MARKER`` is removed from the locations of valid rows.
    """
    valid_df, rejected_df = conform(feed, target, required)
    return ConformResult(remove_text(valid_df, "location", ABROAD_MARKER), rejected_df)


def find_unparseable_reports(feed_a: DataFrame, feed_b: DataFrame) -> DataFrame:
    """Return each row that fails casting in either feed as a JSON ``record`` with a ``reason``."""

    def get_rejected_records(feed: DataFrame) -> DataFrame:
        record = F.to_json(F.struct(*map(quoted, feed.columns)))
        return conform(feed, LAYOFF_RECORDS).rejected.select(
            "reason", record.alias("record")
        )

    return _union_with_feed_label(
        get_rejected_records(feed_a), get_rejected_records(feed_b)
    )


def profile_feed_schemas(feed_a: DataFrame, feed_b: DataFrame) -> DataFrame:
    """Return the source type, target type and number of cast failures for each feed column."""
    return _union_with_feed_label(
        *(
            profile.profile_schema_compatibility(feed, LAYOFF_RECORDS)
            for feed in (feed_a, feed_b)
        )
    )


def profile_completeness(feed_a: DataFrame, feed_b: DataFrame) -> DataFrame:
    """Count the total rows and the non-null companies, dates and locations in each feed."""
    cols_by_metric = {
        "total_rows": "*",
        "companies_entered": "company",
        "dates_entered": LAYOFF_DATE_COL,
        "locations_entered": "location",
    }
    return _union_with_feed_label(
        *(profile.count_non_nulls(feed, **cols_by_metric) for feed in (feed_a, feed_b))
    )


def preview(feed_a: DataFrame, feed_b: DataFrame, rows: int = 15) -> DataFrame:
    """Return up to ``rows`` arbitrary rows per feed, with the preview columns cast to strings."""

    def take_rows(feed: DataFrame) -> DataFrame:
        preview_df = feed.select(
            *(F.col(name).cast("string") for name in PREVIEW_COLUMNS)
        )
        # take() stops once it has enough rows, whereas a limit below a union would open every file.
        return create_literal_df(
            feed.sparkSession, preview_df.take(rows), preview_df.schema
        )

    return _union_with_feed_label(take_rows(feed_a), take_rows(feed_b))


def reconcile_counts(feed_a: DataFrame, feed_b: DataFrame) -> DataFrame:
    """Return row and company counts before and after the merge to show where rows are dropped."""
    dfs_by_step = {
        "feed_a": feed_a,
        "feed_b": feed_b,
        "feed_b_aligned": conform(feed_b, feed_a.schema).rows,
        "merged": group_by_key(union_feeds(feed_a, feed_b), feed_a.columns),
    }
    counts_by_step = {
        step: profile.count_non_nulls(df, row_count="*", companies_entered="company")
        for step, df in dfs_by_step.items()
    }
    return union_with_label("step", counts_by_step)


def find_count_mismatches(feed_a: DataFrame, feed_b: DataFrame) -> DataFrame:
    """Return the (company, date) pairs whose maximum layoff count differs between the feeds."""
    target = StructType(
        [
            LAYOFF_RECORDS[name]
            for name in ("company", LAYOFF_DATE_COL, LAID_OFF_COUNT_COL)
        ]
    )

    def extract_counts(feed: DataFrame, count_col: str) -> DataFrame:
        reports = trim_columns(conform(feed, target).rows, ["company"])
        valid_df = drop_null_keys(reports, target.names).where("company != ''")
        return valid_df.withColumnRenamed(LAID_OFF_COUNT_COL, count_col)

    counts_df = extract_counts(feed_a, "a").unionByName(
        extract_counts(feed_b, "b"), allowMissingColumns=True
    )
    events_df = group_by(
        counts_df, ["company", LAYOFF_DATE_COL], count_a=F.max("a"), count_b=F.max("b")
    )
    difference = F.col("count_b").cast("long") - F.col("count_a")
    return events_df.where("count_a != count_b").withColumn("difference", difference)


def profile_date_strings(feed_a: DataFrame, feed_b: DataFrame) -> DataFrame:
    """Return each distinct date string with its detected format, parsed date and row count."""
    dates_df = (
        feed_a.select(LAYOFF_DATE_COL)
        .union(feed_b.select(LAYOFF_DATE_COL))
        .groupBy(LAYOFF_DATE_COL)
        .count()
    )
    raw_date = F.col(LAYOFF_DATE_COL)
    date_format = F.coalesce(
        F.when(raw_date.isNull() | (F.trim(raw_date) == ""), "missing"),
        *(F.when(fmt.parse(raw_date).isNotNull(), fmt.name) for fmt in DATE_FORMS),
        F.lit("unreadable"),
    )
    return dates_df.select(
        raw_date.alias("raw_text"),
        date_format.alias("date_form"),
        parse_date(raw_date, DATE_FORMS).alias("parsed_date"),
        F.col("count").alias("row_count"),
    )


def profile_fraction_strings(feed_a: DataFrame, feed_b: DataFrame) -> DataFrame:
    """Return sorted distinct fraction strings with row counts to show what parsing must handle."""
    fractions_df = (
        feed_a.select(LAID_OFF_FRACTION_COL)
        .union(feed_b.select(LAID_OFF_FRACTION_COL))
        .toDF("raw_text")
    )
    return summarize(fractions_df, ["raw_text"], row_count=count()).orderBy(
        match_key("raw_text")
    )


def _union_with_feed_label(feed_a_df: DataFrame, feed_b_df: DataFrame) -> DataFrame:
    return union_with_label(
        "feed", {"layoff_feed_a": feed_a_df, "layoff_feed_b": feed_b_df}
    )
