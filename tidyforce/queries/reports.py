"""Exploratory reports over the layoff records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyforce.jobs import layoffs
from tidyforce.plans import reports
from tidyforce.sources.tables import read_layoff_records
from tidyforce.sources.workspace import generate_scratch_path


def layoff_extremes_and_span(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum layoff count, maximum fraction laid off and date range."""
    return reports.extremes(read_layoff_records(spark, folder))


def layoffs_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total laid off per industry, in descending order."""
    return reports.compute_totals_by(read_layoff_records(spark, folder), ["industry"])


def layoffs_by_country_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total laid off per country and industry, in descending order."""
    return reports.compute_totals_by(
        read_layoff_records(spark, folder), ["country", "industry"]
    )


def layoffs_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total laid off per funding stage, in descending order."""
    return reports.compute_totals_by(read_layoff_records(spark, folder), ["stage"])


def mean_fraction_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean fraction laid off per funding stage, in descending order."""
    return reports.compute_mean_fraction_by(
        read_layoff_records(spark, folder), ["stage"]
    )


def monthly_layoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total laid off per month, in chronological order."""
    return reports.compute_monthly_totals(read_layoff_records(spark, folder))


def cumulative_monthly_layoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running total laid off by month."""
    return reports.compute_cumulative_totals(read_layoff_records(spark, folder))


def cumulative_layoffs_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Return each industry's monthly total, running total and rank within the month."""
    return reports.compute_industry_trends(read_layoff_records(spark, folder))


def layoffs_by_company_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total laid off per company and year, in descending order."""
    return reports.sort_company_years(
        reports.aggregate_by_company_year(read_layoff_records(spark, folder))
    )


def top_companies_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five companies by total laid off per year, including ties."""
    return reports.top_companies(read_layoff_records(spark, folder))


def approx_distinct_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate distinct count of companies with layoffs per industry and year."""
    return reports.estimate_distinct_companies(read_layoff_records(spark, folder))


def approx_layoff_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate median and upper quantiles of layoff size per funding stage."""
    return reports.estimate_size_quantiles(read_layoff_records(spark, folder))


def layoff_report_suite(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the ten standard reports and return them as one long-format table."""
    release = layoffs.run_reports(
        read_layoff_records(spark, folder), output or generate_scratch_path(spark)
    )
    return reports.to_long_format(
        {name: release.read(name) for name in release.schemas}
    )


def dashboard_extract(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write additive measures aggregated by month, country, industry and stage."""
    records = read_layoff_records(spark, folder)
    return layoffs.extract_for_dashboards(
        records, output or generate_scratch_path(spark)
    ).read("extract")
