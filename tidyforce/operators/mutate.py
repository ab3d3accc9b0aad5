"""``UPDATE``, ``DELETE``, ``INSERT`` and ``MERGE`` for immutable tables.

Each operation returns the updated table; ``sources.releases`` writes it atomically.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyforce.operators.joins import lookup, outer_lookup

_INCOMING = "_incoming"


def update_where(
    df: DataFrame, condition: Column, updates: Mapping[str, Column]
) -> DataFrame:
    """Update columns where the condition is true. All expressions read the pre-update row."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Delete rows where the condition is true. Rows where it is null are kept."""
    return df.where(~condition | condition.isNull())


def append_rows(target: DataFrame, source: DataFrame) -> DataFrame:
    """Append rows that have a subset of the target's columns, setting the rest to null."""
    target_cols = {name.lower() for name in target.columns}
    if unknown_cols := [
        name for name in source.columns if name.lower() not in target_cols
    ]:
        raise ValueError(f"the table has no columns {unknown_cols}")
    return target.unionByName(source, allowMissingColumns=True)


def update_from(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    columns: Sequence[str],
    flag_col: str,
) -> DataFrame:
    """Overwrite ``columns`` with values, including nulls, from a source with one row per key.

    Adds a boolean ``flag_col`` column indicating which rows matched.
    """
    joined = lookup(target, _incoming(source, on), on).withColumn(
        flag_col, F.isnotnull(_INCOMING)
    )
    updates = {name: F.col(_INCOMING)[name] for name in columns}
    return update_where(joined, F.col(flag_col), updates).drop(_INCOMING)


def upsert(
    target: DataFrame, source: DataFrame, on: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Upsert from a source with one row per key, using null-safe key matching.

    Matched rows are updated with the source's non-null ``columns``, and unmatched source rows are
    inserted. The ``outcome`` column marks each row as ``inserted``, ``updated`` or ``unchanged``.
    """
    joined = outer_lookup(
        target.withColumn("_stored", F.lit(True)), _incoming(source, on), on
    )
    is_new = F.isnull("_stored")
    source_row = F.col(_INCOMING)
    updates = {name: F.coalesce(source_row[name], name) for name in columns}
    is_unchanged = reduce(
        and_, (value.eqNullSafe(F.col(name)) for name, value in updates.items())
    )
    outcome = (
        F.when(is_new, "inserted").when(is_unchanged, "unchanged").otherwise("updated")
    )
    merged = joined.withColumns({**updates, "outcome": outcome})
    result = update_where(
        merged, is_new, {name: source_row[name] for name in source.columns}
    )
    return result.select(*target.columns, "outcome")


def _incoming(source: DataFrame, on: Sequence[str]) -> DataFrame:
    """Select the join keys plus the full source row as a struct to avoid column name collisions."""
    return source.select(*on, F.struct("*").alias(_INCOMING))
