"""Tests for connected components, name clustering and record linkage against brute-force search."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter
from datetime import date, timedelta

import pytest

from tests.support import to_multiset, find_components_brute_force, fold, records, table
from tidyforce.operators.components import connected_components
from tidyforce.plans.companies import link_reports, cluster_company_names
from tidyforce.queries.enrichment import company_name_clusters, linked_report_groups
from tidyforce.session import using
from tidyforce.sources.tables import read_layoff_records


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def expected_clusters(reports_df):
    trimmed_names = [(row.company or "").strip(" ") for row in reports_df.collect()]
    counts = Counter(fold(name) for name in trimmed_names if name)

    def is_match(a, b):
        return min(len(a), len(b)) >= 8 and is_one_edit_apart(a, b)

    return [
        (
            name,
            counts[name],
            min(cluster, key=lambda other: (-counts[other], other)),
            len(cluster),
        )
        for cluster in find_components_brute_force(counts, is_match)
        for name in cluster
    ]


def expected_groups(reports_df):
    def is_match(a, b):
        if abs((a.layoff_date - b.layoff_date).days) > 3 or fold(a.company) != fold(
            b.company
        ):
            return False
        same_location = (
            a.location and b.location and fold(a.location) == fold(b.location)
        )
        return same_location or (
            a.total_laid_off is not None and a.total_laid_off == b.total_laid_off
        )

    linkable = [
        row
        for row in reports_df.collect()
        if row.company is not None and row.layoff_date
    ]
    return [
        (
            min(row.company for row in group),
            min(row.layoff_date for row in group),
            max(row.layoff_date for row in group),
            len(group),
            len({fold(row.location) for row in group if row.location}),
            max({row.total_laid_off for row in group} - {None}, default=None),
        )
        for group in find_components_brute_force(linkable, is_match)
        if len(group) > 1
    ]


def collect_components(spark, edges):
    nodes_by_component = {}
    for node, component in connected_components(
        table(spark, "a long, b long", edges)
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    return sorted(map(sorted, nodes_by_component.values()))


@pytest.mark.usefixtures("at_any_size")
def test_connected_components_of_chain_star_and_pair(spark):
    chain = [(n, n + 1) for n in range(999)]
    star = [(-1, -n) for n in range(2, 500)]
    edges = chain + star + [(2**63 - 1, -(2**63))] * 3
    random.Random(1).shuffle(edges)
    expected = [[-(2**63), 2**63 - 1], list(range(-499, 0)), list(range(1000))]
    assert collect_components(spark, edges) == expected


def test_connected_components_of_random_graph_across_arrow_batches(spark):
    rng = random.Random(2)
    edges = {(rng.randrange(3000), rng.randrange(3000)) for _ in range(2000)}
    nodes = {node for edge in edges for node in edge}
    expected = find_components_brute_force(
        nodes, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    with using(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert collect_components(spark, list(edges)) == sorted(map(sorted, expected))


@pytest.mark.usefixtures("at_any_size")
def test_name_clusters_match_brute_force_for_many_similar_names(spark):
    rng = random.Random(4)
    names = ["".join(rng.choices("aÁb😀", k=rng.randint(7, 10))) for _ in range(500)]
    long_prefix = "x" * 300
    names += [f"{long_prefix}a", f"{long_prefix}b", f"{long_prefix}cd", " ", None]
    reports_df = records(spark, *({"company": name} for name in names))
    expected = expected_clusters(reports_df)
    assert {size for *_, size in expected} > {1, 2, 3}
    assert to_multiset(cluster_company_names(reports_df)) == to_multiset(expected)


def test_name_clusters_handle_final_sigma_and_hangul_in_nfc_and_nfd(spark):
    names = [
        "Ολυμπιακός",
        "ΟΛΥΜΠΙΑΚΟΣ",
        "ολυμπιακοσ",
        "한빛전자서비스",
        "한빛전자서비소",
        "한빛",
    ]
    names += [unicodedata.normalize("NFD", name) for name in names]
    reports_df = records(spark, *({"company": name} for name in names))
    expected = expected_clusters(reports_df)
    assert sorted(size for *_, size in expected) == [1, 2, 2, 2, 2]
    assert ("ολυμπιακοσ", 2, "ολυμπιακος", 2) in expected
    assert to_multiset(cluster_company_names(reports_df)) == to_multiset(expected)


def test_transposition_counts_as_two_edits(spark):
    reports_df = records(spark, {"company": "Northwind"}, {"company": "Northwidn"})
    assert {
        row.cluster_size for row in cluster_company_names(reports_df).collect()
    } == {1}


@pytest.mark.usefixtures("at_any_size")
def test_reports_are_linked_transitively_by_location_or_count(spark):
    rng = random.Random(6)
    domains = {
        "company": ["Acme", "ÁCME", "Acme ", None],
        "location": ["Oslo", "OSLO", "Lima", "Pisa", "", None],
        "total_laid_off": [None, None, 0, 1, 2, 3],
        "layoff_date": [
            None,
            *(date(2023, 12, 1) + timedelta(days) for days in range(150)),
        ],
    }
    rows = [
        {column: rng.choice(values) for column, values in domains.items()}
        for _ in range(400)
    ]
    reports_df = records(spark, *rows, *rows[:20])
    assert to_multiset(link_reports(reports_df)) == to_multiset(
        expected_groups(reports_df)
    )


@pytest.mark.parametrize("tables", ["small_folder", "awkward_folder"])
def test_linking_queries_match_brute_force_on_full_tables(spark, request, tables):
    folder = request.getfixturevalue(tables)
    reports_df = read_layoff_records(spark, folder)
    assert to_multiset(company_name_clusters(spark, folder)) == to_multiset(
        expected_clusters(reports_df)
    )
    assert to_multiset(linked_report_groups(spark, folder)) == to_multiset(
        expected_groups(reports_df)
    )
