"""Entity resolution for companies and record linkage for layoff reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyforce.functions.text import match_key, normalize_for_display
from tidyforce.operators.components import assign_node_ids, connected_components
from tidyforce.operators.grouping import count, summarize, max_by_weight
from tidyforce.operators.joins import lookup, drop_null_keys
from tidyforce.operators.keys import Exact
from tidyforce.operators.labels import trim_columns
from tidyforce.operators.linking import nearby_date_links, one_edit_links
from tidyforce.operators.ordering import with_global_row_number
from tidyforce.operators.unions import union_all
from tidyforce.schemas import LAID_OFF_COUNT_COL, LAYOFF_DATE_COL


def get_reports_with_company(reports: DataFrame) -> DataFrame:
    """Trim company names and drop reports whose company is null or empty."""
    return trim_columns(reports, ["company"]).where("company != ''")


def company_table(reports: DataFrame) -> DataFrame:
    """Return one row per company, with consecutive IDs assigned in name order."""
    companies_df = summarize(
        get_reports_with_company(reports), ["company"], reports=count()
    )
    numbered_df = with_global_row_number(companies_df, ["company"], "company_id")
    return numbered_df.select("company_id", "company", "reports")


def cluster_company_names(reports: DataFrame, min_length: int = 8) -> DataFrame:
    """Cluster names transitively by edit distance 1, using the most reported name as canonical.

    Names shorter than ``min_length`` are left unclustered because they are prone to false matches.
    """
    name_counts_df = get_reports_with_company(reports).groupBy("company").count()
    names_df = assign_node_ids(
        name_counts_df.select(
            normalize_for_display("company").alias("company_name"), "count"
        )
        .groupBy("company_name")
        .agg(F.sum("count").alias("reports"))
        .where("company_name != ''")
    )
    edges_df = one_edit_links(
        names_df.where(F.length("company_name") >= min_length), "company_name"
    )
    components_df = connected_components(edges_df)
    names_by_component = names_df.join(components_df, "node").groupBy("component")
    clusters_df = names_by_component.agg(
        max_by_weight("company_name", "reports").alias("canonical_name"),
        F.count("*").alias("cluster_size"),
    )
    return names_df.join(
        lookup(components_df, clusters_df, ["component"]), "node", "left"
    ).select(
        "company_name",
        "reports",
        F.coalesce("canonical_name", "company_name").alias("canonical_name"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def link_reports(reports: DataFrame, max_days_apart: int = 3) -> DataFrame:
    """Return one row per cluster of linked reports that likely describe the same layoff.

    Two reports of a company are linked if their dates are within ``max_days_apart`` and they share
    a location or a count. Reports that match on all of these fields are first collapsed into one
    node. Reports with neither a location nor a count are never linked, even to exact duplicates.
    """
    nodes_df = assign_node_ids(
        drop_null_keys(reports, ["company", LAYOFF_DATE_COL])
        .where((F.col("location") != "") | F.isnotnull(LAID_OFF_COUNT_COL))
        .groupBy(
            match_key("company").alias("company_key"),
            F.when(F.col("location") != "", match_key("location")).alias(
                "location_key"
            ),
            LAYOFF_DATE_COL,
            LAID_OFF_COUNT_COL,
        )
        .agg(F.min("company").alias("company"), F.count("*").alias("reports"))
    )
    edges_df = union_all(
        nearby_date_links(
            nodes_df, [Exact("company_key"), key], LAYOFF_DATE_COL, max_days_apart
        )
        for key in (Exact("location_key"), LAID_OFF_COUNT_COL)
    )
    return (
        nodes_df.join(connected_components(edges_df), "node", "left")
        .where("component IS NOT NULL OR reports > 1")
        .groupBy(F.coalesce("component", "node").alias("chain"))
        .agg(
            F.min("company").alias("company"),
            F.min(LAYOFF_DATE_COL).alias("first_date"),
            F.max(LAYOFF_DATE_COL).alias("last_date"),
            F.sum("reports").alias("reports"),
            F.count_distinct("location_key").alias("locations"),
            F.max(LAID_OFF_COUNT_COL).alias("max_laid_off"),
        )
        .drop("chain")
    )
