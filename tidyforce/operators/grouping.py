"""Aggregations with case- and accent-insensitive grouping keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyforce.functions.text import match_key
from tidyforce.operators.keys import KEY_HASH, Exact, Keys


class Measure(NamedTuple):
    """A two-phase aggregate: a partial aggregate per exact key, and a merge of those results."""

    partial: Column
    merge: Callable[[str], Column]


def total(column: Column | str) -> Measure:
    """Return a measure for the sum, which is null if all values are null."""
    return Measure(F.sum(column), F.sum)


def count(column: Column | str = "*") -> Measure:
    """Return a measure that counts rows, or non-null values if a column is given."""
    return Measure(F.count(column), F.sum)


def least(column: Column | str) -> Measure:
    """Return a measure for the minimum non-null value."""
    return Measure(F.min(column), F.min)


def max_measure(column: Column | str) -> Measure:
    """Return a measure for the maximum non-null value."""
    return Measure(F.max(column), F.max)


def mean_measure(column: Column | str) -> Measure:
    """Return a measure for the mean of non-null values, using an exact, order-independent sum."""
    return Measure(
        F.struct(F.sum(column).alias("total"), F.count(column).alias("count")),
        lambda name: F.try_divide(F.sum(f"{name}.total"), F.sum(f"{name}.count")),
    )


def max_by_weight(value_col: str, weight_col: str) -> Column:
    """Aggregate to the value with the highest non-null weight, breaking ties by lowest value."""
    return F.min_by(
        value_col,
        F.when(F.isnotnull(weight_col), F.struct(-F.col(weight_col), value_col)),
    )


def group_by(rows: DataFrame, by: Sequence[str], **aggregates: Column) -> DataFrame:
    """Aggregate each group in one shuffle, keeping each key's minimum spelling by code point.

    Nulls form their own group. Suited to keys with few rows each, such as company and day.
    """
    keys = Keys(rows, by)
    aggs = [F.min(name).alias(name) for name in keys.loose]
    aggs += [aggregate.alias(name) for name, aggregate in aggregates.items()]
    if not keys.loose:
        return rows.groupBy(*by).agg(*aggs) if aggs else rows.select(*by).distinct()
    grouped = keys.attach(rows).groupBy(KEY_HASH, *keys.compared)
    return grouped.agg(*aggs).select(*by, *aggregates)


def group_by_key(rows: DataFrame, by: Sequence[str], **aggregates: Column) -> DataFrame:
    """Aggregate like ``group_by``, but return normalized match keys, for counts and lookups.

    No original spelling has to be selected, so Spark can use a hash aggregate.
    """
    normalized = rows.withColumns(
        {name: match_key(name) for name in Keys(rows, by).loose}
    )
    return group_by(normalized, [Exact(name) for name in by], **aggregates)


def summarize(rows: DataFrame, by: Sequence[str], **measures: Measure) -> DataFrame:
    """Aggregate like ``group_by``, optimized for low-cardinality keys such as industry or stage.

    Selecting the minimum spelling forces a sort. Rows are therefore hash-aggregated by exact key
    first, so only the few partial results need to be normalized and sorted.
    """
    partial_aggs = {name: measure.partial for name, measure in measures.items()}
    partial_df = group_by(rows, [Exact(name) for name in by], **partial_aggs)
    return group_by(
        partial_df,
        by,
        **{name: measure.merge(name) for name, measure in measures.items()},
    )
