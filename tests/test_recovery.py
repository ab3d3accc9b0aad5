"""Tests that tasks recomputed after executor loss produce identical rows.

Nondeterministic output would be inconsistent with that of tasks that had already completed.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset
from tidyforce.queries import all_queries


def simulate_shuffle_loss(spark):
    """Unregister all shuffle map output, as Spark does when an executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "fill_from_same_event",
        "surplus_duplicate_rows",
        "rows_without_measures",
        "next_id_gift_pairs",
        "running_payroll_by_gender",
        "salary_ranks_by_gender",
    ],
)
def test_salted_and_bucketed_partitions_recompute_deterministically(
    spark, awkward_folder, name
):
    result = all_queries()[name](spark, awkward_folder).select(
        "*", F.spark_partition_id()
    )
    before = to_multiset(result)
    simulate_shuffle_loss(spark)
    assert to_multiset(result) == before
