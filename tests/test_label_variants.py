"""Tests for learned label repair rules. The labels are synthetic and deliberately corrupted."""

from __future__ import annotations

import pytest

from tests.support import to_multiset, records
from tidyforce.plans.label_variants import (
    LABEL_COLUMNS,
    apply_rules,
    learn_rules,
    filter_safe_rules,
)
from tidyforce.queries.enrichment import learn_label_variants, repair_label_variants
from tidyforce.sources.tables import read_layoff_records
from tidyforce.sources.workspace import store


def learn_variant_mapping(spark, reports):
    rules = learn_rules(records(spark, *reports)).collect()
    return {rule.variant: (rule.canonical, rule.kind) for rule in rules}


@pytest.mark.usefixtures("at_any_size")
def test_variants_map_to_most_frequent_valid_spelling(spark):
    counts = {
        "Malmö": 5,
        "MalmÃ¶": 9,
        "malmã¶": 1,
        "Malmo": 2,
        "MALMÖ": 1,
        " Malmö..": 1,
        "Oslo": 1,
    }
    counts |= {"Malm??": 7, "MALM\ufffd": 1, "??": 1, "東京": 3}
    reports = [
        {"location": city}
        for city, n in {**counts, "": 2, None: 2}.items()
        for _ in range(n)
    ]
    assert learn_variant_mapping(spark, reports) == {
        "MalmÃ¶": ("Malmö", "garbled_encoding"),
        "malmã¶": ("Malmö", "garbled_encoding"),
        "Malm??": ("Malmö", "garbled_encoding"),
        "MALM\ufffd": ("Malmö", "garbled_encoding"),
        "Malmo": ("Malmö", "accents"),
        "MALMÖ": ("Malmö", "case"),
        " Malmö..": ("Malmö", "padding_or_periods"),
    }


def test_extension_is_variant_only_if_same_companies_use_its_prefix(spark):
    labels = (
        [("Food", "Peru")] * 40 + [("Solar", "Niger")] * 6 + [("Food", "Nigeria")] * 4
    )
    reports = [
        {"company": f"Firm {n}", "industry": industry, "country": country}
        for n, (industry, country) in enumerate(labels)
    ]
    reports += [{**report, "industry": "Solar Panels"} for report in reports[40:43]]
    reports += [
        {**report, "country": "Peru; Chad; Cuba; Mali"} for report in reports[:3]
    ]
    assert learn_variant_mapping(spark, reports) == {
        "Solar Panels": ("Solar", "extension")
    }


def test_learns_prefixes_of_any_length_but_repair_preserves_places_and_lists(spark):
    common = [("Crypto", "Berlin", "Guinea"), ("HR", "Oslo", "Peru")]
    rare = [("Crypto Asset Trading Platform", "Berlin, Paris", "Guinea-Bissau")]
    rare += [("HR Tech", "Oslo", "Peru")]
    reports_df = records(
        spark,
        *(
            {"company": f"Firm {n}", **dict(zip(LABEL_COLUMNS, labels))}
            for n in range(6)
            for labels in (common[n % 2], common[n % 2], rare[n % 2])
        ),
    )
    rules_df = store(learn_rules(reports_df))
    assert to_multiset(
        rules_df.select("variant", "canonical", "support", "share")
    ) == to_multiset(
        [
            ("Crypto Asset Trading Platform", "Crypto", 3, 1.0),
            ("HR Tech", "HR", 3, 1.0),
            ("Guinea-Bissau", "Guinea", 3, 1.0),
        ]
    )
    repaired_df = apply_rules(reports_df, filter_safe_rules(rules_df)).select(
        *LABEL_COLUMNS
    )
    assert set(to_multiset(repaired_df)) == {
        *common,
        ("Crypto", "Berlin, Paris", "Guinea-Bissau"),
    }


def test_learned_rules_reproduce_hardcoded_rules(spark, medium_folder):
    rules = learn_label_variants(spark, medium_folder).collect()
    canonical = {rule.variant: rule.canonical for rule in rules}
    assert canonical["Crypto Assets"] == canonical["CryptoTrading"] == "Crypto"
    assert canonical["DÃ¼sseldorf"] == canonical["Dusseldorf"] == "Düsseldorf"
    assert canonical["United States."] == "United States"
    assert {rule.canonical for rule in rules if rule.kind == "extension"} == {"Crypto"}


@pytest.mark.parametrize("tables", ["small_folder", "awkward_folder"])
def test_repair_applies_each_rule_once_and_preserves_other_values(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    rules = learn_label_variants(spark, folder).collect()
    canonical = {(rule.column_name, rule.variant): rule.canonical for rule in rules}
    assert len(canonical) == len(rules)
    assert {column for column, _ in canonical} == set(LABEL_COLUMNS)
    assert not canonical.keys() & {(rule.column_name, rule.canonical) for rule in rules}
    expected = [
        [canonical.get(cell, cell[1]) for cell in row.asDict().items()]
        for row in read_layoff_records(spark, folder).collect()
    ]
    assert to_multiset(
        repair_label_variants(spark, folder, place_extensions=True)
    ) == to_multiset(expected)
