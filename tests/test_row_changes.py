"""Tests for deduplication, null filling, and the update, delete, insert and upsert operators."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, get_executed_plan, table
from tidyforce.operators import labels, mutate
from tidyforce.operators.dedup import keep_best_streaming, keep_best, surplus_rows
from tidyforce.operators.entities import ENTITY, HotEntityGroups, split_by_entity
from tidyforce.operators.fill import (
    fill_from_lookup,
    fill_from_peers,
    fill_small_groups,
    override_from_lookup,
)
from tidyforce.operators.unions import union_all


@pytest.fixture
def messy(spark):
    rng = random.Random(5)
    value_pools = (
        ["Ana", "ANA", "Ána", " Ana", "Bo", "", None],
        [None, 1, 2],
        [None, Decimal("0.5"), Decimal("1.5")],
        [None, None, -(2**31), 0, 7],
    )
    rows = [tuple(map(rng.choice, value_pools)) for _ in range(80)] + [
        ("Cy", 1, None, None)
    ]
    return table(spark, "name string, day int, share decimal(2,1), n int", rows)


def test_keep_best_picks_highest_value_and_breaks_ties_lexicographically(spark):
    rows = [("ana", 5), ("Ana", 5), ("ANA", None), ("", 1), (None, None), (None, None)]
    deduped_df = keep_best(
        table(spark, "name string, n int", rows), ["name"], highest=["n"]
    )
    assert to_multiset(deduped_df) == to_multiset([("Ana", 5), ("", 1), (None, None)])


def test_distinct_composite_keys_do_not_collide(spark):
    rows = [
        ("aS", "b"),
        ("a", "Sb"),
        ("N", ""),
        (None, ""),
        ("", None),
        ("", ""),
        (None, None),
    ]
    assert to_multiset(
        keep_best(table(spark, "x string, y string", rows), ["x", "y"])
    ) == to_multiset(rows)


def test_deduplication_ignores_order_and_repeated_input_and_is_idempotent(messy):
    def dedup(df):
        return keep_best(df, ["name", "day"], ["share", "n"])

    assert to_multiset(dedup(messy.union(messy).repartition(7))) == to_multiset(
        dedup(messy)
    )
    assert to_multiset(dedup(dedup(messy))) == to_multiset(dedup(messy))


def test_partial_deduplication_runs_before_shuffle(messy):
    _, pre_shuffle_plan = get_executed_plan(keep_best(messy, ["name"], ["n"])).split(
        "Exchange"
    )
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_streaming_deduplication_matches_batch(messy):
    args = (messy, ["name", "day"], ["share", "n"])
    assert to_multiset(keep_best_streaming(*args)) == to_multiset(keep_best(*args))


@pytest.mark.usefixtures("at_any_size")
def test_deduplicated_and_surplus_rows_add_up_to_input(messy):
    surplus_df = surplus_rows(messy, ["name", "day"], ["n"]).drop("row_num")
    assert to_multiset(keep_best(messy, ["name", "day"], ["n"])) + to_multiset(
        surplus_df
    ) == to_multiset(messy)


@pytest.mark.usefixtures("at_any_size")
@pytest.mark.parametrize("fill", [fill_from_peers, fill_small_groups])
def test_fill_uses_group_max_and_skips_null_keys(spark, fill):
    rows = [
        ("Ana", 1),
        ("ANA", 5),
        ("ána", None),
        ("Bo", None),
        (None, 9),
        (None, None),
    ]
    filled_df = fill(table(spark, "name string, n int", rows * 5), ["name"], ["n"])
    rows[2] = ("ána", 5)
    assert to_multiset(filled_df) == to_multiset(rows * 5)


def test_lookup_fill_replaces_only_nulls_and_override_replaces_existing_values(spark):
    df = table(
        spark,
        "name string, n int",
        [("Ana", 1), ("Ana", None), ("Bo", 2), (None, None)],
    )
    lookup_df = table(
        spark, "name string, n int", [("ANA", 7), ("ana", 8), ("Bo", None), (None, 9)]
    )
    unchanged_rows = [("Bo", 2), (None, None)]
    args = (df, lookup_df, ["name"], ["n"])
    assert to_multiset(fill_from_lookup(*args)) == to_multiset(
        [("Ana", 1), ("Ana", 8), *unchanged_rows]
    )
    assert to_multiset(override_from_lookup(*args)) == to_multiset(
        [("Ana", 8), ("Ana", 8), *unchanged_rows]
    )


@pytest.mark.usefixtures("as_if_large")
def test_splitting_hot_entities_matches_unsplit_result(spark, messy):
    lookup_df = table(spark, "name string, day int", [("ana", 2), ("cy", 3)])
    keys = ["name", "day"]

    def apply_operators(groups):
        overridden_df = override_from_lookup(
            groups.rows, lookup_df, ["name"], ["day"], groups.lookup
        )
        return groups.keep_best(
            groups.fill(overridden_df, keys, ["n"]), [*keys, "n"], ["share"]
        ).drop(ENTITY)

    regular_groups, hot_groups = split_by_entity(messy, "name")
    assert isinstance(hot_groups, HotEntityGroups)
    assert max(to_multiset(regular_groups.rows.select(ENTITY)).values()) <= 4
    filled_df = fill_from_peers(
        override_from_lookup(messy, lookup_df, ["name"], ["day"]), keys, ["n"]
    )
    expected_df = keep_best(filled_df, [*keys, "n"], ["share"])
    assert to_multiset(
        union_all([apply_operators(regular_groups), apply_operators(hot_groups)])
    ) == to_multiset(expected_df)


def test_update_reads_original_values_and_null_condition_leaves_row_unchanged(spark):
    df = table(spark, "a int, b int", [(1, 2), (3, 4), (None, 5)])
    swapped_df = mutate.update_where(
        df, F.col("a") < 2, {"a": F.col("b"), "b": F.col("a")}
    )
    assert to_multiset(swapped_df) == to_multiset([(2, 1), (3, 4), (None, 5)])
    assert to_multiset(mutate.delete_where(df, F.col("a") < 2)) == to_multiset(
        [(3, 4), (None, 5)]
    )


def test_append_allows_missing_columns_and_rejects_extra_columns(spark):
    df = table(spark, "a int, b int", [(1, 2)])
    assert to_multiset(
        mutate.append_rows(df, table(spark, "B int", [(3,)]))
    ) == to_multiset([(1, 2), (None, 3)])
    with pytest.raises(ValueError, match="no columns"):
        mutate.append_rows(df, table(spark, "c int", [(3,)]))


def test_update_from_overwrites_with_nulls(spark):
    target_df = table(spark, "id int, n int", [(1, 10), (2, 20)])
    source_df = table(spark, "id int, n int", [(1, None), (3, 30)])
    updated_df = mutate.update_from(target_df, source_df, ["id"], ["n"], "hit")
    assert to_multiset(updated_df) == to_multiset([(1, None, True), (2, 20, False)])


@pytest.mark.usefixtures("at_any_size")
def test_upsert_updates_inserts_and_is_idempotent(spark):
    existing_rows = [("a", 1, "x"), ("b", 2, "y"), (None, 3, "z")]
    target_df = table(spark, "k string, n int, note string", existing_rows)
    source_df = table(
        spark, "k string, n int", [("A", 5), ("b", None), (None, 6), ("c", 7)]
    )
    merged_df = mutate.upsert(target_df, source_df, ["k"], ["n"])
    assert to_multiset(merged_df) == to_multiset(
        [
            ("a", 5, "x", "updated"),
            ("b", 2, "y", "unchanged"),
            (None, 6, "z", "updated"),
            ("c", 7, None, "inserted"),
        ]
    )
    rerun_df = mutate.upsert(merged_df.drop("outcome"), source_df, ["k"], ["n"])
    assert to_multiset(rerun_df) == to_multiset(
        merged_df.withColumn("outcome", F.lit("unchanged"))
    )


def test_relabel_applies_first_matching_rule(spark):
    df = table(spark, "city string", [("Newport",), ("NEWARK",), ("Oslo",), (None,)])
    relabelled_df = labels.relabel(df, "city", {"%port": "harbour", "New%": "new"})
    assert to_multiset(relabelled_df) == to_multiset(
        [("harbour",), ("new",), ("Oslo",), (None,)]
    )
    assert to_multiset(labels.relabel(df, "city", {})) == to_multiset(df)
