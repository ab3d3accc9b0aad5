"""Enrichment of the layoff records: IDs, clusters, imputed values and repair rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyforce.jobs import layoffs
from tidyforce.plans import companies, label_variants
from tidyforce.sources.tables import read_layoff_records
from tidyforce.sources.workspace import generate_scratch_path, store


def assign_company_ids(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a company table with consecutive IDs."""
    records = read_layoff_records(spark, folder)
    return layoffs.build_company_table(
        records, output or generate_scratch_path(spark)
    ).read("companies")


def company_name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster misspelled company names and assign each cluster a canonical name."""
    return companies.cluster_company_names(read_layoff_records(spark, folder))


def linked_report_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group transitively linked records that likely describe the same layoff."""
    return companies.link_reports(read_layoff_records(spark, folder))


def impute_count_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate each record's layoff count from its other fields."""
    records = read_layoff_records(spark, folder)
    return layoffs.impute_counts(records, output or generate_scratch_path(spark)).read(
        "estimates"
    )


def impute_industry_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict each company's industry from its name."""
    records = read_layoff_records(spark, folder)
    return layoffs.impute_industries(
        records, output or generate_scratch_path(spark)
    ).read("predictions")


def learn_label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Propose repair rules for variant and garbled industries, locations and countries."""
    return label_variants.learn_rules(read_layoff_records(spark, folder))


def repair_label_variants(
    spark: SparkSession, folder: str, place_extensions: bool = False
) -> DataFrame:
    """Learn label repair rules and apply them to the records."""
    records = read_layoff_records(spark, folder)
    rules = store(label_variants.learn_rules(records))
    selected_rules = (
        rules if place_extensions else label_variants.filter_safe_rules(rules)
    )
    return label_variants.apply_rules(records, selected_rules)
