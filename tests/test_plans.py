"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tests.support import LARGE_DATA_CONF, to_multiset, get_executed_plan, table
from tidyforce.operators import components, ordering
from tidyforce.operators.conform import conform
from tidyforce.operators.dedup import surplus_rows
from tidyforce.operators.mutate import upsert
from tidyforce.operators.skew import HOT_KEY_ROWS_SETTING
from tidyforce.plans import cleaning, quality
from tidyforce.queries import all_queries
from tidyforce.schemas import (
    COMPANY_FIXES,
    LAID_OFF_COUNT_COL,
    LAYOFF_FEED_A,
    LAYOFF_RECORDS,
)
from tidyforce.session import using

QUERIES = all_queries()


@pytest.mark.parametrize(
    ("name", "pushed_filter"),
    [
        ("staff_born_in_year", "GreaterThanOrEqual(birth_date,1989-01-01)"),
        ("young_high_earners", "GreaterThan(salary,50000)"),
        ("department_members", "EqualTo(dept_id,1)"),
        ("salary_lookup_routine", "EqualTo(employee_id,2)"),
        ("rows_without_measures", "IsNull(total_laid_off)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, small_folder, name, pushed_filter):
    assert pushed_filter in get_executed_plan(QUERIES[name](spark, small_folder))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("layoffs_by_stage", {"stage", "total_laid_off"}),
        ("monthly_layoffs", {"layoff_date", "total_laid_off"}),
        ("layoffs_by_company_year", {"company", "layoff_date", "total_laid_off"}),
        ("salary_stats_by_gender", {"employee_id", "gender", "salary"}),
    ],
)
def test_unused_columns_are_pruned(spark, small_folder, name, columns):
    schemas = re.findall(
        "ReadSchema: (.*)", get_executed_plan(QUERIES[name](spark, small_folder))
    )
    assert set(re.findall(r"(\w+):", "".join(schemas))) == columns


@pytest.mark.usefixtures("at_any_size")
@pytest.mark.parametrize(
    "name",
    [
        "industry_donor_pairs",
        "event_donor_pairs",
        "next_id_gift_pairs",
        "salary_with_group_totals",
        "running_payroll_overall",
    ],
)
def test_plan_uses_only_equi_joins_and_no_python_udfs(spark, small_folder, name):
    plan = get_executed_plan(QUERIES[name](spark, small_folder))
    assert "Join" in plan
    assert not re.search("Cartesian|NestedLoop|Python|MapInArrow", plan)


@pytest.mark.parametrize(
    "name", ["running_payroll_by_gender", "salary_ranks_by_gender"]
)
def test_bucketed_window_shuffles_rows_once_and_computes_offsets_in_one_extra_scan(
    spark, small_folder, name
):
    plan = get_executed_plan(QUERIES[name](spark, small_folder))
    main_plan, _, offsets_plan = plan.partition("BroadcastQueryStage")
    assert (main_plan.count("Exchange"), main_plan.count("FileScan")) == (1, 1)
    assert offsets_plan.count("FileScan") == 1 and "first_name" not in offsets_plan


def test_fill_from_small_donor_table_rescans_once_without_shuffle(spark, small_folder):
    plan = get_executed_plan(QUERIES["fill_industry_from_company"](spark, small_folder))
    assert plan.count("layoff_records") == 1 and "ShuffleQueryStage" not in plan


def test_company_ranking_scans_once_and_materializes_only_top_rows_per_partition(
    spark, small_folder, monkeypatch
):
    plans, original_store = [], ordering.store

    def store_spy(df):
        plans.append(get_executed_plan(df))
        return original_store(df)

    monkeypatch.setattr(ordering, "store", store_spy)
    final_plan = get_executed_plan(
        QUERIES["top_companies_per_year"](spark, small_folder)
    )
    (store_plan,) = plans
    assert (store_plan + final_plan).count("layoff_records") == 1
    assert store_plan.count("Exchange") == 2 and re.search(
        "WindowGroupLimit .* Partial", store_plan
    )


def typed(raw):
    return conform(raw, LAYOFF_RECORDS).rows


HOT_KEY_TRANSFORMS = {
    "clean": lambda raw: cleaning.clean(
        raw, table(raw.sparkSession, COMPANY_FIXES, [])
    ),
    "fill_industry": lambda raw: cleaning.fill_industry(typed(raw)),
    "complete_events": lambda raw: cleaning.complete_events(typed(raw)),
    "event_donors": lambda raw: quality.event_donors(typed(raw)),
    "incomplete_companies": lambda raw: quality.find_incomplete_company_reports(
        typed(raw)
    ),
    "surplus_rows": lambda raw: surplus_rows(raw, ["company"]),
    "upsert": lambda raw: upsert(
        raw, raw.dropDuplicates(["company"]), ["company"], [LAID_OFF_COUNT_COL]
    ),
}


@pytest.mark.parametrize("work", HOT_KEY_TRANSFORMS)
def test_hot_event_key_is_spread_across_partitions(spark, work):
    raw = spark.range(0, 6400, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 'Giant', concat('Firm ', id)) AS company",
        "concat('City ', id) AS location",
        "if(id % 10 = 0, 'Food', NULL) AS industry",
        "if(id % 10 = 0, 5, NULL) AS total_laid_off",
        "'0.5' AS percentage_laid_off",
        "'1/2/2023' AS layoff_date",
    )
    with using(spark, {**LARGE_DATA_CONF, HOT_KEY_ROWS_SETTING: "500"}):
        result = HOT_KEY_TRANSFORMS[work](raw.to(LAYOFF_FEED_A))
        partition_sizes = to_multiset(
            [row[-1:] for row in result.select("*", F.spark_partition_id()).collect()]
        )
    assert partition_sizes.total() >= 2500
    assert max(partition_sizes.values()) < 1600


def test_executor_task_unpickles_without_package_installed(tmp_path):
    pickled_task = cloudpickle.dumps(components._make_star_contraction_task(seed=0))
    script = "import pickle, sys; sys.modules['tidyforce'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_task, cwd=tmp_path, check=True
    )
