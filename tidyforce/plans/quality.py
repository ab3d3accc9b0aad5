"""Data quality checks on typed layoff reports, to preview the rows a cleaning step would affect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyforce.functions.text import (
    equals_normalized,
    is_null_or_empty,
    like,
    match_key,
)
from tidyforce.operators import profile
from tidyforce.operators.grouping import count, group_by, group_by_key, summarize
from tidyforce.operators.joins import lookup, drop_null_keys
from tidyforce.operators.labels import label_by_rules, trim_columns
from tidyforce.operators.ordering import sort_with_salt
from tidyforce.plans.cleaning import (
    DEFAULT_RULES,
    MEASURES,
    SAME_EVENT,
    UNKNOWN_STAGE,
    LabelRules,
)
from tidyforce.schemas import (
    LAID_OFF_COUNT_COL,
    LAYOFF_DATE_COL,
    LAID_OFF_FRACTION_COL,
    FUNDS_RAISED_COL,
)

# Characters expected in a city name, written as the body of a regex character class.
ALLOWED_LOCATION_CHARACTERS = "A-Za-z '.-"


def summarize_table(reports: DataFrame) -> DataFrame:
    """Return one row with the record count, non-null counts and date range."""
    return reports.agg(
        F.count("*").alias("records"),
        F.count("company").alias("companies"),
        F.count("stage").alias("non_null_stages"),
        F.count("location").alias("locations"),
        F.min(LAYOFF_DATE_COL).alias("min_date"),
        F.max(LAYOFF_DATE_COL).alias("max_date"),
        F.count(LAID_OFF_COUNT_COL).alias("non_null_layoffs"),
        F.count(FUNDS_RAISED_COL).alias("non_null_funds"),
    )


def find_invalid_locations(reports: DataFrame) -> DataFrame:
    """Return reports whose location has unexpected characters, such as mis-encoded accents."""
    invalid_rows = profile.find_rows_with_invalid_characters(
        reports, "location", ALLOWED_LOCATION_CHARACTERS
    )
    return invalid_rows.select("company", "location")


def find_padded_names(reports: DataFrame) -> DataFrame:
    """Return each space-padded company name with its trimmed form and report count."""
    trimmed = F.trim("company").alias("trimmed")
    padded = reports.where(F.col("company") != trimmed)
    return padded.groupBy("company", trimmed).agg(F.count("*").alias("reports"))


def find_industry_rule_matches(
    reports: DataFrame, rules: LabelRules = DEFAULT_RULES
) -> DataFrame:
    """Return reports whose industry matches a rule, with the standardized label."""
    label = label_by_rules("industry", rules.industries).alias("standard_industry")
    return reports.where(label.isNotNull()).select(
        "company", "industry", "stage", label
    )


def count_country_spellings(
    reports: DataFrame, rules: LabelRules = DEFAULT_RULES
) -> DataFrame:
    """Count rows per country spelling matched by the rule that strips stray periods."""
    countries = summarize(reports, ["country"], row_count=count())
    return countries.where(like("country", rules.countries_with_stray_periods))


def find_missing_measures(reports: DataFrame) -> DataFrame:
    """Return reports where both the count and the fraction are null, sorted by company."""
    missing_rows = profile.find_all_null_rows(reports, MEASURES).select(
        "company", "location", *MEASURES, FUNDS_RAISED_COL
    )
    return sort_with_salt(missing_rows, [match_key("company")])


def find_missing_labels(reports: DataFrame, label_col: str) -> DataFrame:
    """Return reports where ``label_col`` is null or empty, sorted by company."""
    missing_rows = reports.where(is_null_or_empty(label_col)).select(
        "company", "location", LAYOFF_DATE_COL, LAID_OFF_COUNT_COL, label_col
    )
    return sort_with_salt(missing_rows, [match_key("company")])


def find_company_reports_with_duplicates(reports: DataFrame) -> DataFrame:
    """Return all reports of companies with an event reported three times, or twice with one count."""
    event_cols = ["location", "industry", LAYOFF_DATE_COL, "country"]
    return profile.find_entity_rows_with_duplicates(
        reports,
        "company",
        has_triple=profile.DuplicateRule([*event_cols, "stage"], rows=3),
        has_same_count=profile.DuplicateRule([*event_cols, LAID_OFF_COUNT_COL], rows=2),
    )


def find_incomplete_company_reports(reports: DataFrame) -> DataFrame:
    """Return all reports of companies with any missing industry, missing date or unknown stage."""
    return profile.find_flagged_entity_rows(
        reports,
        "company",
        lacks_industry=is_null_or_empty("industry"),
        lacks_date=F.isnull(LAYOFF_DATE_COL),
        unknown_stage=equals_normalized("stage", UNKNOWN_STAGE),
    )


def find_industry_donors(reports: DataFrame) -> DataFrame:
    """Find imputation candidates for each missing industry in the company's other reports.

    Donor rows are counted per industry rather than listed, which avoids a near-Cartesian join
    for companies with many reports.
    """
    known_industries = reports.where("industry != ''").selectExpr(
        "company", "industry AS donor_industry"
    )
    donors = group_by(
        known_industries, ["company", "donor_industry"], donor_rows=F.count("*")
    )
    missing_rows = reports.where(is_null_or_empty("industry")).select(
        "company", "location", LAYOFF_DATE_COL
    )
    return lookup(missing_rows, donors, ["company"], "inner")


def event_donors(reports: DataFrame) -> DataFrame:
    """For each report missing a count or fraction, return the range of values in the same event."""
    count_is_null = F.isnull(LAID_OFF_COUNT_COL)
    fraction_is_null = F.isnull(LAID_OFF_FRACTION_COL)
    event_stats = group_by_key(
        reports,
        SAME_EVENT,
        size=F.count("*"),
        with_either=F.count_if(~(count_is_null & fraction_is_null)),
        with_count=F.count(LAID_OFF_COUNT_COL),
        with_fraction=F.count(LAID_OFF_FRACTION_COL),
        min_count=F.min(LAID_OFF_COUNT_COL),
        max_count=F.max(LAID_OFF_COUNT_COL),
        min_fraction=F.min(LAID_OFF_FRACTION_COL),
        max_fraction=F.max(LAID_OFF_FRACTION_COL),
    )
    imputable_events = event_stats.where(
        "with_count NOT IN (0, size) OR with_fraction NOT IN (0, size)"
    )
    incomplete_reports = reports.where(count_is_null | fraction_is_null).select(
        "company", "location", LAYOFF_DATE_COL, *MEASURES
    )
    donor_count = (
        F.when(count_is_null & fraction_is_null, F.col("with_either"))
        .when(count_is_null, F.col("with_count"))
        .otherwise(F.col("with_fraction"))
    )
    range_conditions = {
        "min_count": count_is_null,
        "max_count": count_is_null,
        "min_fraction": fraction_is_null,
        "max_fraction": fraction_is_null,
    }
    range_cols = [
        F.when(condition, F.col(name)).alias(name)
        for name, condition in range_conditions.items()
    ]
    return (
        lookup(incomplete_reports, imputable_events, SAME_EVENT, "inner")
        .select(
            *incomplete_reports.columns, donor_count.alias("donor_rows"), *range_cols
        )
        .where("donor_rows > 0")
    )


def find_double_counts(reports: DataFrame) -> DataFrame:
    """Find layoffs reported with the same count in multiple locations.

    Cleaning keeps all of these reports, which inflates totals.
    """
    layoff_key = ["company", LAYOFF_DATE_COL, LAID_OFF_COUNT_COL]
    valid_reports = trim_columns(
        drop_null_keys(reports, layoff_key).where("location != ''"), ["company"]
    )
    location_counts = group_by(
        valid_reports, [*layoff_key, "location"], reports=F.count("*")
    )
    layoffs = group_by(
        location_counts, layoff_key, locations=F.count("*"), reports=F.sum("reports")
    )
    excess = F.col(LAID_OFF_COUNT_COL) * (F.col("locations") - 1)
    return layoffs.where("locations > 1").withColumn("possible_excess", excess)
