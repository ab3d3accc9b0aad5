"""Exploratory reports over any table with the columns of ``LAYOFF_RECORDS``.

Label grouping is case- and accent-insensitive, and each group shows the spelling that sorts first.
A total is null when all of its counts are null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyforce.functions.text import empty_to_null, match_key
from tidyforce.operators.grouping import (
    Measure,
    count,
    group_by,
    mean_measure,
    summarize,
    total,
)
from tidyforce.operators.labels import trim_columns
from tidyforce.operators.ordering import top_n_per_group
from tidyforce.operators.unions import union_with_label
from tidyforce.schemas import LAID_OFF_COUNT_COL, LAYOFF_DATE_COL, LAID_OFF_FRACTION_COL
from tidyforce.sources.workspace import checkpoint

MONTH, YEAR = "layoff_month", "layoff_year"

# 2^14 buckets give a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def extremes(reports: DataFrame) -> DataFrame:
    """Return the maximum layoff count, the maximum fraction and the date range."""
    return reports.agg(
        F.max(LAID_OFF_COUNT_COL).alias("max_laid_off"),
        F.max(LAID_OFF_FRACTION_COL).alias("max_fraction"),
        F.min(LAYOFF_DATE_COL).alias("first_date"),
        F.max(LAYOFF_DATE_COL).alias("last_date"),
    )


def compute_totals_by(reports: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute total layoffs per group, sorted descending."""
    return summarize(
        reports, group_cols, total_letgo=total(LAID_OFF_COUNT_COL)
    ).orderBy(F.desc("total_letgo"))


def compute_mean_fraction_by(
    reports: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the unweighted mean layoff fraction per group to two decimals, sorted descending."""
    means = summarize(reports, group_cols, share=mean_measure(_summable_fraction()))
    rounded = F.round("share", 2).cast("decimal(4,2)").alias("percent_letgo")
    return means.select(*group_cols, rounded).orderBy(F.desc("percent_letgo"))


def aggregate_by_month(reports: DataFrame) -> DataFrame:
    """Count reports and sum layoffs for each month that has data. Supports streaming input."""
    months = _with_month_start(_drop_null_dates(reports)).groupBy(MONTH)
    return _format_months(
        months.agg(
            F.count("*").alias("reports"),
            F.sum(LAID_OFF_COUNT_COL).alias("total_layoffs"),
        )
    )


def with_running_total(months: DataFrame) -> DataFrame:
    """Add a running total. The unpartitioned window is safe, as there is one row per month."""
    return months.withColumn(
        "running_total", F.sum("total_layoffs").over(Window.orderBy(MONTH))
    )


def compute_monthly_totals(reports: DataFrame) -> DataFrame:
    """Compute total layoffs per month, in chronological order."""
    return aggregate_by_month(reports).select(MONTH, "total_layoffs").orderBy(MONTH)


def compute_cumulative_totals(reports: DataFrame) -> DataFrame:
    """Compute cumulative layoffs through each month, in chronological order."""
    return (
        with_running_total(aggregate_by_month(reports))
        .select(MONTH, "running_total")
        .orderBy(MONTH)
    )


def compute_industry_trends(reports: DataFrame) -> DataFrame:
    """Compute each industry's monthly total, running total and dense rank within the month.

    The windows run on pre-aggregated rows, one per industry and month, not on individual reports.
    """
    monthly_totals = summarize(
        _with_month_start(_drop_null_dates(reports)),
        ["industry", MONTH],
        total_layoffs=total(LAID_OFF_COUNT_COL),
    )
    industry_window = Window.partitionBy("_industry")
    trends = monthly_totals.withColumn("_industry", match_key("industry")).select(
        F.min("industry").over(industry_window).alias("industry"),
        MONTH,
        "total_layoffs",
        F.sum("total_layoffs")
        .over(industry_window.orderBy(MONTH))
        .alias("running_total"),
    )
    rank = F.dense_rank().over(
        Window.partitionBy(MONTH).orderBy(F.desc("total_layoffs"))
    )
    return _format_months(trends.withColumn("month_rank", rank))


def aggregate_by_company_year(reports: DataFrame) -> DataFrame:
    """Sum layoffs per company and year, grouping undated reports under a null year.

    A company's reports may have conflicting industries. The minimum is used, because grouping by
    industry would split the total.
    """
    return group_by(
        reports.withColumn(YEAR, F.year(LAYOFF_DATE_COL)),
        ["company", YEAR],
        industry=F.min(empty_to_null("industry")),
        total_letgo=F.sum(LAID_OFF_COUNT_COL),
    ).select("company", "industry", YEAR, "total_letgo")


def sort_company_years(totals: DataFrame) -> DataFrame:
    """Sort company-year totals descending. Breaking ties by company avoids partition skew."""
    return totals.drop("industry").orderBy(F.desc("total_letgo"), "company")


def get_top_company_years(totals: DataFrame, n: int = 5) -> DataFrame:
    """Return each year's top ``n`` totals from ``aggregate_by_company_year``, including ties."""
    top = top_n_per_group(
        totals.where(F.isnotnull(YEAR)), [YEAR], "total_letgo", n, "ranking"
    )
    return top.orderBy(YEAR, "ranking", "company")


def top_companies(reports: DataFrame, n: int = 5) -> DataFrame:
    """Return the companies with the most layoffs in each year."""
    return get_top_company_years(
        aggregate_by_company_year(_drop_null_dates(reports)), n
    )


def build_dashboard_extract(reports: DataFrame) -> DataFrame:
    """Build additive measures per month, country, industry and stage for dashboard rollups."""
    extract = summarize(
        _with_month_start(reports),
        [MONTH, "country", "industry", "stage"],
        reports=count(),
        total_letgo=total(LAID_OFF_COUNT_COL),
        fraction_sum=total(_summable_fraction()),
        fraction_count=count(LAID_OFF_FRACTION_COL),
    )
    fraction_sum = F.col("fraction_sum").cast("decimal(24,4)")
    return _format_months(extract).withColumn("fraction_sum", fraction_sum)


def estimate_distinct_companies(reports: DataFrame) -> DataFrame:
    """Estimate the distinct company count per industry and year using HyperLogLog."""
    keyed = trim_columns(reports, ["company"]).select(
        "industry",
        F.year(LAYOFF_DATE_COL).alias(YEAR),
        F.when(F.col("company") != "", match_key("company")),
    )
    distinct_companies = Measure(
        F.hll_sketch_agg("company", _SKETCH_BITS),
        lambda sketch_col: F.hll_sketch_estimate(F.hll_union_agg(sketch_col)),
    )
    return summarize(
        keyed.toDF("industry", YEAR, "company"),
        ["industry", YEAR],
        reports=count(),
        companies_estimate=distinct_companies,
    )


def estimate_size_quantiles(
    reports: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of the layoff counts per stage."""
    probabilities = [percentile / 100 for percentile in percentiles]
    stage_stats = group_by(
        reports.where(F.isnotnull(LAID_OFF_COUNT_COL)),
        ["stage"],
        counted=F.count("*"),
        sizes=F.percentile_approx(
            LAID_OFF_COUNT_COL, probabilities, _QUANTILE_ACCURACY
        ),
    )
    percentile_cols = [
        F.col("sizes")[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]
    return stage_stats.select("stage", "counted", *percentile_cols)


def build_report_suite(reports: DataFrame) -> dict[str, DataFrame]:
    """Build the ten standard reports, keyed by name. Most reuse one of two shared aggregates."""
    month = F.trunc(LAYOFF_DATE_COL, "month").alias(LAYOFF_DATE_COL)
    grouped = reports.groupBy(month, "country", "industry", "stage")
    rolled_up = checkpoint(
        grouped.agg(F.sum(LAID_OFF_COUNT_COL).alias(LAID_OFF_COUNT_COL))
    )
    company_totals = checkpoint(aggregate_by_company_year(reports))
    bounds = extremes(reports)
    return {
        "extremes": bounds.select("max_laid_off", "max_fraction"),
        "span": bounds.select("first_date", "last_date"),
        "industry": compute_totals_by(rolled_up, ["industry"]),
        "country_industry": compute_totals_by(rolled_up, ["country", "industry"]),
        "stage": compute_totals_by(rolled_up, ["stage"]),
        "stage_fraction": compute_mean_fraction_by(reports, ["stage"]),
        "month": compute_monthly_totals(rolled_up),
        "cumulative": compute_cumulative_totals(rolled_up),
        "company_year": sort_company_years(company_totals),
        "top_five": get_top_company_years(company_totals),
    }


def to_long_format(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the output of ``build_report_suite`` into one long-format table.

    The columns are ``report``, ``label``, ``detail`` and ``figure``. If ``tables`` includes a
    ``summary``, each of its counts adds a row.
    """
    column_mappings = {
        "extremes": ("measure", "NULL", "maximum"),
        "span": ("first_date", "last_date", "NULL"),
        "industry": ("industry", "NULL", "total_letgo"),
        "country_industry": ("country", "industry", "total_letgo"),
        "stage": ("stage", "NULL", "total_letgo"),
        "stage_fraction": ("stage", "NULL", "percent_letgo"),
        "month": (MONTH, "NULL", "total_layoffs"),
        "cumulative": (MONTH, "NULL", "running_total"),
        "company_year": ("company", YEAR, "total_letgo"),
        "top_five": ("company", YEAR, "total_letgo"),
    }
    maxima = (
        tables["extremes"]
        .toDF("count", "fraction")
        .unpivot([], None, "measure", "maximum")
    )
    tables = {**tables, "extremes": maxima}
    if "summary" in tables:
        counts = tables["summary"].drop("min_date", "max_date")
        tables["summary"] = counts.unpivot([], None, "measure", "counted")
        column_mappings["summary"] = ("measure", "NULL", "counted")
    long_tables = {
        name: tables[name].selectExpr(
            f"CAST({label} AS STRING) AS label",
            f"CAST({detail} AS STRING) AS detail",
            f"CAST({figure} AS DECIMAL(24, 4)) AS figure",
        )
        for name, (label, detail, figure) in column_mappings.items()
    }
    return union_with_label("report", long_tables)


def _drop_null_dates(reports: DataFrame) -> DataFrame:
    return reports.where(F.isnotnull(LAYOFF_DATE_COL))


def _with_month_start(reports: DataFrame) -> DataFrame:
    """Add the month start as a grouping key, which is cheaper than formatting every date."""
    return reports.withColumn(MONTH, F.trunc(LAYOFF_DATE_COL, "month"))


def _format_months(months: DataFrame) -> DataFrame:
    return months.withColumn(MONTH, F.date_format(MONTH, "yyyy-MM"))


def _summable_fraction() -> Column:
    """Cast the fraction to a decimal that Spark sums as integers, with room for 10^13 values."""
    return F.col(LAID_OFF_FRACTION_COL).cast("decimal(8,4)")
