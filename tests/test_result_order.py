"""Tests that sorted queries stay ordered across partitions and previews return source rows."""

from __future__ import annotations

import pytest

from tests.support import to_multiset, fold
from tidyforce.queries import all_queries
from tidyforce.queries.feeds import feed_preview
from tidyforce.sources.tables import read_table


def alphabetical_key(*columns):
    return lambda row: [
        (row[name] is not None, fold(row[name] or "")) for name in columns
    ]


def ascending_key(column):
    return lambda row: (row[column] is not None, row[column] or 0)


def descending_key(column):
    return lambda row: (row[column] is None, -(row[column] or 0))


SORT_KEYS = {
    "column_value_domains": alphabetical_key("column_name", "label"),
    "fraction_text_values": alphabetical_key("raw_text"),
    "rows_without_measures": alphabetical_key("company"),
    "rows_without_industry": alphabetical_key("company"),
    "rows_without_stage": alphabetical_key("company"),
    "labelled_staff_cohorts": alphabetical_key("first_name", "last_name"),
    "layoffs_by_industry": descending_key("total_letgo"),
    "layoffs_by_country_industry": descending_key("total_letgo"),
    "layoffs_by_stage": descending_key("total_letgo"),
    "layoffs_by_company_year": descending_key("total_letgo"),
    "mean_fraction_by_stage": descending_key("percent_letgo"),
    "monthly_layoffs": ascending_key("layoff_month"),
    "cumulative_monthly_layoffs": ascending_key("layoff_month"),
    "first_names_by_length": ascending_key("name_bytes"),
    "sorted_staff_roster": ascending_key("roster_position"),
}


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", SORT_KEYS)
def test_query_results_are_sorted(spark, awkward_folder, name):
    keys = list(
        map(SORT_KEYS[name], all_queries()[name](spark, awkward_folder).collect())
    )
    assert len(keys) > 3
    assert keys == sorted(keys)


@pytest.mark.parametrize("feed", ["layoff_feed_a", "layoff_feed_b"])
def test_preview_returns_fifteen_rows_per_feed(spark, awkward_folder, feed):
    preview_df = (
        feed_preview(spark, awkward_folder).where(f"feed = '{feed}'").drop("feed")
    )
    source_df = read_table(spark, awkward_folder, feed).to(preview_df.schema)
    assert preview_df.count() == 15
    assert to_multiset(preview_df) <= to_multiset(source_df)
