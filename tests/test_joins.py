"""Tests for lookup joins and their handling of hot keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, get_executed_plan, fold, table
from tidyforce.operators import skew
from tidyforce.operators.joins import join_many_to_many, lookup, outer_lookup
from tidyforce.operators.keys import Exact, Keys
from tidyforce.session import using

ROWS = [("Åsa", 0)] * 9 + [("ASA", 1), ("asa ", 2), ("Bo", 3)] + [(None, 4)] * 6
DETAILS = [("asa", "first"), ("Cy", "second"), (None, "nameless")]


def make_join_inputs(spark):
    df = table(spark, "name string, n int", ROWS)
    return df, table(spark, "name string, detail string", DETAILS)


@pytest.mark.usefixtures("at_any_size")
@pytest.mark.parametrize("nulls_match", [False, True])
def test_lookup_ignores_case_and_accents_for_all_join_types(spark, nulls_match):
    details_by_key = {
        fold(name): detail for name, detail in DETAILS if name or nulls_match
    }
    expected = {
        "left": [(*row, details_by_key.get(fold(row[0]))) for row in ROWS],
        "inner": [
            (*row, details_by_key[fold(row[0])])
            for row in ROWS
            if fold(row[0]) in details_by_key
        ],
        "left_semi": [row for row in ROWS if fold(row[0]) in details_by_key],
        "left_anti": [row for row in ROWS if fold(row[0]) not in details_by_key],
    }
    for how, rows in expected.items():
        assert to_multiset(
            lookup(*make_join_inputs(spark), ["name"], how, nulls_match=nulls_match)
        ) == to_multiset(rows)


def test_exact_key_uses_binary_comparison(spark):
    assert lookup(*make_join_inputs(spark), [Exact("name")], "inner").isEmpty()


def test_lookup_rejects_invalid_join_type_and_keys(spark):
    df, lookup_df = make_join_inputs(spark)
    with pytest.raises(ValueError, match="a lookup is one of"):
        lookup(df, lookup_df, ["name"], "full")
    with pytest.raises(ValueError, match="no such key columns"):
        lookup(df, lookup_df, ["n"])
    with pytest.raises(TypeError, match="differ in type"):
        lookup(df, table(spark, "n long", []), ["n"])


def test_lookup_table_is_broadcast_only_within_threshold(spark):
    df = spark.range(100)
    lookup_df = spark.range(10).withColumn("detail", F.col("id"))
    assert "BroadcastHashJoin" in get_executed_plan(lookup(df, lookup_df, ["id"]))
    with using(spark, {"spark.sql.autoBroadcastJoinThreshold": "16"}):
        assert "Broadcast" not in get_executed_plan(lookup(df, lookup_df, ["id"]))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("hot_key", [7, None])
def test_hot_key_rows_are_spread_across_partitions(spark, hot_key):
    key = F.when(F.col("id") % 4 == 0, F.col("id")).otherwise(F.lit(hot_key))
    df = spark.range(0, 6400, numPartitions=64).select(key.alias("id"))
    joined = lookup(df, spark.range(6400).withColumn("detail", F.col("id")), ["id"])
    partitions = (
        joined.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("detail"))
        .collect()
    )
    assert sum(partition[1] for partition in partitions) == 6400
    assert max(partition[1] for partition in partitions) < 6400 / 4


@pytest.mark.usefixtures("as_if_large")
def test_all_hot_keys_are_handled_when_broadcast_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 1)
    df, lookup_df = make_join_inputs(spark)
    keys = Keys(df, ["name"])
    keyed_df = keys.attach(df)
    hot_keys = skew.find_hot_keys(df, keys.attach)
    assert hot_keys.pieces.count() == 2
    assert to_multiset(hot_keys.without(keyed_df).select("name")) == to_multiset(
        [("asa ",), ("Bo",)]
    )
    assert "Broadcast" not in get_executed_plan(hot_keys.only(keyed_df))
    assert lookup(df, lookup_df, ["name"], "inner", nulls_match=True).count() == 16
    assert outer_lookup(df, lookup_df, ["name"]).count() == len(ROWS) + 1


def test_hot_key_in_highly_compressed_file_is_detected_with_default_config(
    spark, tmp_path
):
    company = F.when(F.col("id") < 3, "Small").otherwise("Giant").alias("company")
    spark.range(2_000_003).select(company).write.parquet(str(tmp_path / "copies"))
    assert (
        sum(file.stat().st_size for file in (tmp_path / "copies").iterdir()) < 100_000
    )
    non_skewed_df, skewed_df = skew.split_hot_groups(
        spark.read.parquet(str(tmp_path / "copies")), ["company"]
    )
    assert (non_skewed_df.count(), skewed_df.count()) == (3, 2_000_000)


@pytest.mark.usefixtures("at_any_size")
def test_many_to_many_join_returns_each_pair_once_when_both_sides_are_skewed(spark):
    left = [
        (key, n)
        for key, size in {1: 9, 2: 9, 3: 1, None: 9}.items()
        for n in range(size)
    ]
    right = [
        (key, n)
        for key, size in {1: 7, 2: 1, 3: 7, None: 7}.items()
        for n in range(size)
    ]
    input_dfs = table(spark, "k int, a int", left), table(spark, "k int, b int", right)
    joined = join_many_to_many(*input_dfs, ["k"])
    assert to_multiset(joined) == to_multiset(
        [(k, a, b) for k, a in left for j, b in right if k and k == j]
    )
