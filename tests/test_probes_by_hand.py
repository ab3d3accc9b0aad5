"""Data quality query tests with hand-computed results on deliberately corrupted synthetic data."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.support import to_multiset, write_tables
from tidyforce.queries import all_queries

MAY = date(2023, 5, 2)
JUNE = date(2023, 6, 1)
HALF = Decimal("0.5")
US = "United States"

RECORDS = [
    ("Acme", "Reno", "Food", 10, None, MAY, "Seed", US, 9),
    ("ACME", "Reno", "Food", 10, None, MAY, "Seed", US, 5),
    ("Acme", "Waco", "", 10, HALF, MAY, "", f"{US}.", None),
    (" Bolt", "MalmÃ¶", "Crypto Art", None, None, JUNE, "Unknown", "Sweden", 1),
    ("Cog", "St. John's", "Media", 3, HALF, JUNE, "Seed", None, None),
]
FEED_A = [
    ("Acme", "Reno", None, 10, "0.5", "5/2/2023", None, None, None),
    (None, None, None, None, "50%", "2023-06-01", None, None, None),
]
FEED_B = [
    ("acme", "Reno", "10", "5/2/2023", "0.5", *[None] * 6),
    ("Acme ", "", "12.0", "05/02/2023", "", *[None] * 6),
    ("Dyn", None, "~7", "soon", None, *[None] * 6),
]

EXPECTED = {
    "layoff_table_summary": [(5, 5, 5, 5, MAY, JUNE, 4, 3)],
    "text_length_stats": [("company", 5, 4.0), ("industry", 10, 4.6)],
    "odd_character_locations": [(" Bolt", "MalmÃ¶")],
    "padded_company_names": [(" Bolt", "Bolt", 1)],
    "industry_variant_reports": [(" Bolt", "Crypto Art", "Unknown", "Crypto")],
    "united_states_spellings": [(US, 2), (f"{US}.", 1)],
    "surplus_duplicate_rows": [(*RECORDS[1], 2)],
    "companies_with_repeated_reports": [(*row, False, True) for row in RECORDS[:3]],
    "rows_of_incomplete_companies": [
        *((*row, True, False, False) for row in RECORDS[:3]),
        (*RECORDS[3], False, False, True),
    ],
    "rows_without_measures": [(" Bolt", "MalmÃ¶", None, None, 1)],
    "rows_without_industry": [("Acme", "Waco", MAY, 10, "")],
    "rows_without_stage": [("Acme", "Waco", MAY, 10, "")],
    "industry_donor_pairs": [("Acme", "Waco", MAY, "Food", 2)],
    "event_donor_pairs": [
        (name, "Reno", MAY, 10, None, 1, None, None, HALF, HALF)
        for name in ("Acme", "ACME")
    ],
    "multi_location_double_counts": [("ACME", MAY, 10, 2, 3, 10)],
    "feed_completeness": [("layoff_feed_a", 2, 1, 2, 1), ("layoff_feed_b", 3, 3, 3, 2)],
    "invalid_count_values": [("12.0", 1), ("~7", 1)],
    "fraction_text_values": [(None, 1), ("", 1), ("0.5", 2), ("50%", 1)],
    "feed_disagreements": [("Acme", MAY, 10, 12, 2)],
    "merge_reconciliation": [
        ("feed_a", 2, 1),
        ("feed_b", 3, 3),
        ("feed_b_aligned", 2, 2),
        ("merged", 3, 2),
    ],
    "parse_mixed_dates": [
        ("5/2/2023", "long_year", MAY, 2),
        ("05/02/2023", "long_year", MAY, 1),
        ("2023-06-01", "iso", JUNE, 1),
        ("soon", "unreadable", None, 1),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    tables = {
        "layoff_records": RECORDS,
        "layoff_feed_a": FEED_A,
        "layoff_feed_b": FEED_B,
    }
    return write_tables(tmp_path_factory.mktemp("probed"), tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_quality_query_returns_expected_rows(spark, folder, name):
    assert to_multiset(all_queries()[name](spark, folder)) == to_multiset(
        EXPECTED[name]
    )


def test_column_value_domains_counts_each_distinct_value(spark, folder):
    domains_df = all_queries()["column_value_domains"](spark, folder)
    countries = [
        row[1:] for row in domains_df.collect() if row.column_name == "country"
    ]
    assert countries == [(None, 1, 0), ("Sweden", 1, 1), (US, 2, 1), (f"{US}.", 1, 1)]


def test_feed_schema_fit_counts_cast_failures(spark, folder):
    cast_failures_df = all_queries()["feed_schema_fit"](spark, folder).where(
        "unfit_values > 0"
    )
    assert to_multiset(cast_failures_df) == to_multiset(
        [
            ("layoff_feed_a", "percentage_laid_off", "string", "decimal(5,4)", 0, 0, 1),
            ("layoff_feed_a", "layoff_date", "string", "date", 0, 0, 1),
            ("layoff_feed_b", "total_laid_off", "string", "int", 0, 0, 1),
            ("layoff_feed_b", "layoff_date", "string", "date", 0, 0, 1),
        ]
    )
