"""Tests for the cleaning pipeline against a hand-computed example. The companies are fictional."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, get_executed_plan, table
from tidyforce.jobs.layoffs import report_from_feeds
from tidyforce.plans import cleaning, feeds, reports
from tidyforce.queries.quality import multi_location_double_counts
from tidyforce.queries.reports import layoffs_by_stage
from tidyforce.schemas import COMPANY_FIXES, LAYOFF_FEED_A, LAYOFF_RECORDS
from tidyforce.session import using
from tidyforce.sources.tables import read_feeds, read_table
from tidyforce.sources.workspace import scratch_scope

US = "United States"

FEED_A = [
    ("Acme", "Austin", "Retail", 100, "0.1", "3/6/2023", "Series B", US, 50),
    ("Acme", "Austin", "Retail", 100, "0.1", "3/6/2023", "Series B", US, 50),
    (" Acme", "Austin", "Retail", 100, "0.1", "3/6/2023", "Series B", f"{US}.", 40),
    ("Acme", "Austin", "", 30, None, "1/5/2024", "", US, None),
    (
        "Bolt",
        "Düsseldorf",
        "Crypto Currency",
        130,
        None,
        "3/20/2023",
        "Unknown",
        "Germany",
        10,
    ),
    ("Cog", "Oslo", "Food", None, None, "4/1/2023", "Seed", "Norway", 5),
    ("Cog", "Oslo", None, 100, "0.5", "5/2/2023", "Seed", "Norway", 5),
    ("Dyn", "Lima", "Media", 7, None, None, "Seed", "Peru", 1),
    ("Dyn", "Cusco", "Media", None, None, None, "Seed", "Peru", 1),
]
FEED_B = [
    ("Acme", "Austin", "Retail", " 100 ", "0.10", "03/06/2023", "Series B", US),
    ("BOLT", "Berlin, Non-U.S.", "Crypto", "", "0.25", "03/20/2023", "", "Germany"),
    ("Eon", "Malmö, Non-U.S.", "Energy", "", "1", "02/01/2024", "Seed", "Sweden"),
]
QUARTER = Decimal("0.25")
MARCH_20 = date(2023, 3, 20)
EXPECTED_CLEANED = [
    (
        "Acme",
        "Austin",
        "Retail",
        100,
        Decimal("0.1"),
        date(2023, 3, 6),
        "Series B",
        US,
        50,
    ),
    ("Acme", "Austin", "Retail", 30, None, date(2024, 1, 5), "unknown", US, None),
    ("BOLT", "Berlin", "Crypto", 130, QUARTER, MARCH_20, "Unknown", "Germany", 10),
    ("Bolt", "Dusseldorf", "Crypto", 130, QUARTER, MARCH_20, "Unknown", "Germany", 10),
    ("Cog", "Oslo", "Food", 100, Decimal("0.5"), date(2023, 5, 2), "Seed", "Norway", 5),
    ("Dyn", "Lima", "Media", 7, None, None, "Seed", "Peru", 1),
    (
        "Eon",
        "Malmo",
        "Energy",
        None,
        Decimal(1),
        date(2024, 2, 1),
        "Seed",
        "Sweden",
        None,
    ),
]


@pytest.fixture
def both_feeds(spark):
    string_schema = ", ".join(f"{name} string" for name in LAYOFF_FEED_A.names[:-1])
    return table(spark, LAYOFF_FEED_A, FEED_A), table(spark, string_schema, FEED_B)


@pytest.fixture
def raw(both_feeds):
    return feeds.union_feeds(*both_feeds)


@pytest.fixture
def no_fixes(spark):
    return table(spark, COMPANY_FIXES, [])


@pytest.mark.usefixtures("at_any_size")
def test_clean_returns_expected_schema_and_rows(raw, no_fixes):
    cleaned_df = cleaning.clean(raw, no_fixes)
    assert cleaned_df.schema.simpleString() == LAYOFF_RECORDS.simpleString()
    assert to_multiset(cleaned_df) == to_multiset(EXPECTED_CLEANED)


def test_clean_is_invariant_to_duplicates_and_row_order(raw, no_fixes):
    assert to_multiset(
        cleaning.clean(raw.union(raw).repartition(5), no_fixes)
    ) == to_multiset(EXPECTED_CLEANED)


@pytest.mark.usefixtures("at_any_size")
def test_clean_resumes_from_materialized_step(raw, no_fixes):
    with scratch_scope():
        checkpoint = cleaning.run_steps_through(
            raw, no_fixes, cleaning.DEFAULT_RULES, "deduplicated"
        ).held()
        assert to_multiset(cleaning.clean(checkpoint, no_fixes)) == to_multiset(
            EXPECTED_CLEANED
        )
        with pytest.raises(ValueError, match="already past"):
            cleaning.clean(checkpoint, no_fixes, last_step="typed")


def test_audit_reports_metrics_per_step(raw, no_fixes):
    audit_df = cleaning.audit_steps(raw, no_fixes)
    assert to_multiset(
        audit_df.select("step", "row_count", "missing_count", "total_letgo")
    ) == to_multiset(
        [
            ("merged", 11, 4, 567),
            ("typed", 11, 4, 567),
            ("deduplicated", 10, 4, 467),
            ("filled", 8, 1, 597),
            ("final", 7, 1, 497),
        ]
    )


@pytest.mark.usefixtures("at_any_size")
def test_audit_evaluates_each_row_once_per_step(spark, raw, no_fixes, monkeypatch):
    original_typed = feeds.typed
    row_counter = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_row():
        row_counter.add(1)
        return True

    def typed_spy(df, target):
        return original_typed(df.where(count_row.asNondeterministic()()), target)

    monkeypatch.setattr(feeds, "typed", typed_spy)
    counts = dict(
        cleaning.audit_steps(raw, no_fixes).select("step", "row_count").collect()
    )
    assert row_counter.value == counts["merged"] == 11


@pytest.mark.usefixtures("at_any_size")
def test_audit_counts_missing_values_and_includes_empty_steps(spark, no_fixes):
    blank_row = ("", "", "", None, "", "", "", "", None)
    # This date is intentionally unparseable.
    malformed_row = ("Acme", None, " ", 7, None, "soon", "Seed", None, 1)
    edge_case_df = table(
        spark, LAYOFF_FEED_A, [(None,) * 9] * 6 + [blank_row, blank_row, malformed_row]
    )
    empty_metrics = (0, 0, 0, 0, 0, None)
    expected = [
        ("merged", 3, 2, 2, 2, 2, 7),
        ("typed", 2, 2, 2, 2, 2, None),
        ("deduplicated", 2, 2, 2, 2, 2, None),
        ("filled", *empty_metrics),
        ("final", *empty_metrics),
    ]
    assert to_multiset(cleaning.audit_steps(edge_case_df, no_fixes)) == to_multiset(
        expected
    )
    empty_input_audit_df = cleaning.audit_steps(
        table(spark, LAYOFF_FEED_A, []), no_fixes
    )
    assert to_multiset(empty_input_audit_df) == to_multiset(
        [(step, *empty_metrics) for step, *_ in expected]
    )


def test_date_fix_groups_undated_records_into_one_event(spark, raw):
    fixes = table(
        spark, COMPANY_FIXES, [("DYN", None, None, date(2022, 2, 2), "ignored")]
    )
    dyn_df = cleaning.clean(raw, fixes).where("company = 'Dyn'")
    actual = dyn_df.select("location", "industry", "total_laid_off", "layoff_date")
    assert to_multiset(actual) == to_multiset(
        [(city, "Media", 7, date(2022, 2, 2)) for city in ("Lima", "Cusco")]
    )


def test_location_rule_takes_precedence_but_does_not_rewrite_fix_value(spark, raw):
    fixes = table(spark, COMPANY_FIXES, [("bolt", "Malmesbury", None, None, None)])
    bolt_df = cleaning.clean(raw, fixes).where("lower(company) = 'bolt'")
    assert to_multiset(bolt_df.select("location")) == to_multiset(
        [("Dusseldorf",), ("Malmesbury",)]
    )


def test_label_rules_can_be_replaced(raw, no_fixes):
    rules = cleaning.LabelRules({"%tail": "Shops"}, {}, "Nowhere%")
    industries = {
        row.industry for row in cleaning.clean(raw, no_fixes, rules).collect()
    }
    assert industries == {
        "Shops",
        "Crypto",
        "Crypto Currency",
        "Food",
        "Media",
        "Energy",
    }


def test_report_suite_matches_expected_values(spark):
    suite = reports.build_report_suite(table(spark, LAYOFF_RECORDS, EXPECTED_CLEANED))
    assert suite["stage"].collect() == [
        ("Unknown", 290),
        ("Seed", 107),
        ("Series B", 100),
    ]
    assert [str(row[1]) for row in suite["stage_fraction"].collect()] == [
        "0.75",
        "0.25",
        "0.10",
    ]
    assert [row[1] for row in suite["month"].collect()] == [360, 100, 30, None]
    assert [row[1] for row in suite["cumulative"].collect()] == [360, 460, 490, 490]
    assert to_multiset(suite["top_five"].drop("industry")) == to_multiset(
        [
            ("BOLT", 2023, 260, 1),
            ("Acme", 2023, 100, 2),
            ("Cog", 2023, 100, 2),
            ("Acme", 2024, 30, 1),
            ("Eon", 2024, None, 2),
        ]
    )


def test_report_from_feeds_publishes_all_reports_and_queryable_table(
    spark, both_feeds, no_fixes, output
):
    top_companies = [("BOLT", "2023", 260), ("Acme", "2023", 100), ("Cog", "2023", 100)]
    top_companies += [("Acme", "2024", 30), ("Eon", "2024", None)]
    expected_by_label = {
        "extremes": {"count": 130, "fraction": 1},
        "industry": {
            "Crypto": 260,
            "Retail": 130,
            "Food": 100,
            "Media": 7,
            "Energy": None,
        },
        "stage": {"Unknown": 290, "Seed": 107, "Series B": 100},
        "stage_fraction": {
            "Seed": 3 * QUARTER,
            "Unknown": QUARTER,
            "Series B": Decimal("0.1"),
        },
        "month": {"2023-03": 360, "2023-05": 100, "2024-01": 30, "2024-02": None},
        "cumulative": {"2023-03": 360, "2023-05": 460, "2024-01": 490, "2024-02": 490},
        "summary": dict.fromkeys(
            ["records", "companies", "non_null_stages", "locations"], 7
        )
        | {"non_null_layoffs": 6, "non_null_funds": 5},
    }
    expected_with_detail = {
        "span": [("2023-03-06", "2024-02-01", None)],
        "country_industry": [
            ("Germany", "Crypto", 260),
            (US, "Retail", 130),
            ("Norway", "Food", 100),
            ("Peru", "Media", 7),
            ("Sweden", "Energy", None),
        ],
        "company_year": [*top_companies, ("Dyn", None, 7)],
        "top_five": top_companies,
    }
    expected = [
        (name, *row) for name, rows in expected_with_detail.items() for row in rows
    ]
    expected += [
        (name, k, None, v)
        for name, rows in expected_by_label.items()
        for k, v in rows.items()
    ]
    release = report_from_feeds(*both_feeds, no_fixes, output)
    long_df = reports.to_long_format(
        {name: release.read(name) for name in release.schemas}
    )
    assert to_multiset(long_df) == to_multiset(expected)

    assert dict(layoffs_by_stage(spark, output).collect()) == expected_by_label["stage"]
    double_counts_df = multi_location_double_counts(spark, f"{output}/cleaned")
    assert double_counts_df.collect() == [("BOLT", MARCH_20, 130, 2, 2, 130)]


@pytest.mark.usefixtures("at_any_size")
def test_change_set_matches_on_normalized_keys_and_omits_unchanged_rows(spark):
    old_rows = [EXPECTED_CLEANED[1], EXPECTED_CLEANED[4], EXPECTED_CLEANED[5]]
    new_rows = [
        ("ÁCME", *EXPECTED_CLEANED[1][1:6], "UNKNOWN", US, None),
        ("DYN", *EXPECTED_CLEANED[5][1:8], 2),
    ]
    new_rows.append(EXPECTED_CLEANED[6])
    changes = cleaning.compute_change_set(
        *(table(spark, LAYOFF_RECORDS, rows) for rows in (old_rows, new_rows))
    )
    assert to_multiset(
        changes.select("company", "change", "old_funds", "new_funds", "new_stage")
    ) == to_multiset(
        [
            ("Cog", "removed", 5, None, None),
            ("DYN", "revised", 1, 2, "Seed"),
            ("Eon", "added", None, None, "Seed"),
        ]
    )


@pytest.mark.parametrize(
    "threshold", ["10MB", "-1"], ids=["small_fixes", "large_fixes"]
)
def test_clean_shuffles_feed_records_once(spark, small_folder, threshold):
    raw_df = feeds.union_feeds(*read_feeds(spark, small_folder))
    with using(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        plan = get_executed_plan(
            cleaning.clean(raw_df, read_table(spark, small_folder, "company_fixes"))
        )
    plan_above_union = plan[: plan.index("Union")]
    assert plan_above_union.count("Exchange") == 1
