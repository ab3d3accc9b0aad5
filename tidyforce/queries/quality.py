"""Data quality checks on the typed layoff records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyforce.operators import profile
from tidyforce.operators.dedup import surplus_rows
from tidyforce.plans import quality
from tidyforce.plans.cleaning import SAME_REPORT
from tidyforce.schemas import FUNDS_RAISED_COL
from tidyforce.sources.tables import read_layoff_records


def column_value_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Return each label column's distinct values with their row and spelling counts."""
    label_cols = ["industry", "location", "country", "stage"]
    return profile.profile_distinct_values(
        read_layoff_records(spark, folder), label_cols
    )


def text_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the maximum and mean byte length of the company and industry columns."""
    return profile.compute_length_stats(
        read_layoff_records(spark, folder), ["company", "industry"]
    )


def layoff_table_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row with the record count, non-null counts and date range."""
    return quality.summarize_table(read_layoff_records(spark, folder))


def odd_character_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Find records whose location contains unexpected characters."""
    return quality.find_invalid_locations(read_layoff_records(spark, folder))


def padded_company_names(spark: SparkSession, folder: str) -> DataFrame:
    """Count records for each company name with leading or trailing spaces."""
    return quality.find_padded_names(read_layoff_records(spark, folder))


def industry_variant_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return records whose industry matches a label rule, with the standardized label."""
    return quality.find_industry_rule_matches(read_layoff_records(spark, folder))


def united_states_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """The ways in which the United States are written, and the rows of each."""
    return quality.count_country_spellings(read_layoff_records(spark, folder))


def surplus_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows that the first deduplication step would drop."""
    return surplus_rows(
        read_layoff_records(spark, folder), SAME_REPORT, [FUNDS_RAISED_COL]
    )


def companies_with_repeated_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return all records for companies with suspected duplicates."""
    return quality.find_company_reports_with_duplicates(
        read_layoff_records(spark, folder)
    )


def rows_of_incomplete_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Return all records for companies with any missing industry, missing date or unknown stage."""
    return quality.find_incomplete_company_reports(read_layoff_records(spark, folder))


def rows_without_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return records with neither a count nor a fraction, ordered by company."""
    return quality.find_missing_measures(read_layoff_records(spark, folder))


def rows_without_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Return records with a null or empty industry, ordered by company."""
    return quality.find_missing_labels(read_layoff_records(spark, folder), "industry")


def rows_without_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Return records with a null or empty stage, ordered by company."""
    return quality.find_missing_labels(read_layoff_records(spark, folder), "stage")


def industry_donor_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find candidate fill values for each missing industry in the company's other records."""
    return quality.find_industry_donors(read_layoff_records(spark, folder))


def event_donor_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find candidate fill values for missing measures from records with the same company and date."""
    return quality.event_donors(read_layoff_records(spark, folder))


def multi_location_double_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Find layoffs with the same count in multiple locations, which are double-counted in totals."""
    return quality.find_double_counts(read_layoff_records(spark, folder))
