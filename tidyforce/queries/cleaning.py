"""The full feed cleaning pipeline, and its individual steps applied to the typed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyforce.jobs import layoffs
from tidyforce.operators.dedup import keep_best
from tidyforce.plans import cleaning, feeds, reports
from tidyforce.schemas import FUNDS_RAISED_COL
from tidyforce.sources.tables import read_feeds, read_layoff_records, read_table
from tidyforce.sources.workspace import generate_scratch_path, store


def clean_layoff_feeds(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Merge, cast, deduplicate and standardize both raw feeds, and fill missing values."""
    fixes = read_table(spark, folder, "company_fixes")
    release = layoffs.clean_feeds(
        *read_feeds(spark, folder),
        fixes,
        output or generate_scratch_path(spark),
        strict=strict,
    )
    return release.read("layoffs")


def feeds_to_top_companies(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Clean and write the feeds, then rank the top five companies by layoffs per year."""
    fixes = read_table(spark, folder, "company_fixes")
    release = layoffs.rank_from_feeds(
        *read_feeds(spark, folder),
        fixes,
        output or generate_scratch_path(spark),
        run_id,
    )
    return release.read("top_companies")


def feeds_to_report_suite(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Write the cleaned feeds, ten reports and a summary; return the reports and summary in long format."""
    fixes = read_table(spark, folder, "company_fixes")
    release = layoffs.report_from_feeds(
        *read_feeds(spark, folder),
        fixes,
        output or generate_scratch_path(spark),
        run_id,
    )
    return reports.to_long_format(
        {name: release.read(name) for name in release.schemas}
    )


def second_feed_change_set(spark: SparkSession, folder: str) -> DataFrame:
    """Return the layoffs that the second feed adds, removes or updates in the cleaned table."""
    feed_a, feed_b = read_feeds(spark, folder)
    fixes = read_table(spark, folder, "company_fixes")
    old_df, new_df = (
        cleaning.clean(raw_df, fixes)
        for raw_df in (feed_a, feeds.union_feeds(feed_a, feed_b))
    )
    return cleaning.compute_change_set(store(old_df), store(new_df))


def cleaning_step_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count, missing value counts and total laid off per cleaning step."""
    raw_df = feeds.union_feeds(*read_feeds(spark, folder))
    return cleaning.audit_steps(raw_df, read_table(spark, folder, "company_fixes"))


def dedup_keep_highest_funds(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate records that differ only in funds raised, keeping the highest amount."""
    return keep_best(
        read_layoff_records(spark, folder), cleaning.SAME_REPORT, [FUNDS_RAISED_COL]
    )


def standardize_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Trim company names, normalize industries and countries, and set empty labels to null."""
    return cleaning.standardize(read_layoff_records(spark, folder))


def apply_company_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Repair garbled locations and apply the manual overrides in ``company_fixes``."""
    return cleaning.apply_corrections(
        read_layoff_records(spark, folder), read_table(spark, folder, "company_fixes")
    )


def fill_industry_from_company(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing industries from the company's other records."""
    return cleaning.fill_industry(read_layoff_records(spark, folder))


def fill_industry_from_list(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing industries from the manually maintained ``company_fixes`` lookup table."""
    fixes = read_table(spark, folder, "company_fixes")
    return cleaning.fill_industry_from_fixes(read_layoff_records(spark, folder), fixes)


def fill_from_same_event(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing values by company and date, and drop records that still have no measures."""
    return cleaning.complete_events(read_layoff_records(spark, folder))


def dedup_final_events(spark: SparkSession, folder: str) -> DataFrame:
    """Keep one record per layoff, preferring the highest fraction, then the highest funds."""
    return keep_best(
        read_layoff_records(spark, folder),
        cleaning.SAME_LAYOFF,
        cleaning.BEST_OF_LAYOFF,
    )


def upsert_feed_into_records(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the second feed into the existing layoff records."""
    records = read_layoff_records(spark, folder)
    feed = read_table(spark, folder, "layoff_feed_b")
    return layoffs.upsert_feed(
        records, feed, output or generate_scratch_path(spark)
    ).read("layoffs")
