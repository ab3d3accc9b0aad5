"""Fill nulls and override values from related rows, preserving the row count.

Conflicts resolve to the maximum value, so results do not depend on row order. Rows with a null in
their key are neither updated nor used as a source. No pairwise self-join is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyforce.operators.grouping import group_by, group_by_key
from tidyforce.operators.joins import lookup, drop_null_keys
from tidyforce.operators.keys import Exact, Keys
from tidyforce.operators.sizing import is_broadcastable
from tidyforce.operators.skew import split_hot_groups
from tidyforce.sources.workspace import store

Lookup = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def fill_from_peers(
    rows: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Fill nulls in each column with the maximum value in the same group.

    Suited to large groups. Scans the input once to find fill values and once to apply them. Only
    distinct values are shuffled, plus rows with nulls if the fill values cannot be broadcast.
    """
    # max() on strings forces a sort aggregate, so deduplicate with a hash aggregate first.
    distinct_values = group_by_key(
        drop_null_keys(rows, by), [*by, *map(Exact, columns)]
    )
    aggs = {
        _candidate_column_name(name): F.when(F.count(name) < F.count("*"), F.max(name))
        for name in columns
    }
    candidates = group_by(distinct_values, list(map(Exact, by)), **aggs)
    return _fill_nulls(
        rows, store(candidates.dropna(how="all", subset=list(aggs))), by, columns
    )


def fill_small_groups(
    rows: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Fill nulls like ``fill_from_peers``, using a single shuffle.

    Suited to groups too small to benefit from pre-aggregation. Hot groups are still aggregated.
    """
    regular_df, hot_df = split_hot_groups(rows, by)
    filled = fill_bounded_groups(regular_df, by, columns)
    return (
        filled
        if hot_df is None
        else filled.unionByName(fill_from_peers(hot_df, by, columns))
    )


def fill_bounded_groups(
    rows: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Fill nulls like ``fill_from_peers``, using a window. Callers must exclude hot groups."""
    keys = Keys(rows, by)
    window = keys.window()
    has_key = reduce(and_, map(F.isnotnull, by))
    fill_exprs = {
        name: F.coalesce(name, F.when(has_key, F.max(name).over(window)))
        for name in columns
    }
    return keys.attach(rows).withColumns(fill_exprs).select(rows.columns)


def fill_from_lookup(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Fill nulls from a lookup table, which may contain duplicate or conflicting rows."""
    return _fill_nulls(rows, _get_best_candidates(lookup_df, on, columns), on, columns)


def override_from_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    columns: Sequence[str],
    join_fn: Lookup = lookup,
) -> DataFrame:
    """Overwrite ``columns`` in all matching rows with the lookup table's non-null values."""
    overrides = {
        name: F.coalesce(_candidate_column_name(name), name) for name in columns
    }
    joined = join_fn(rows, _get_best_candidates(lookup_df, on, columns), on)
    return joined.withColumns(overrides).select(rows.columns)


def _candidate_column_name(name: str) -> str:
    return f"_offered_{name}"


def _get_best_candidates(
    lookup_df: DataFrame, on: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    valid_df = drop_null_keys(lookup_df, on).dropna(how="all", subset=list(columns))
    return group_by(
        valid_df, on, **{_candidate_column_name(name): F.max(name) for name in columns}
    )


def _fill_nulls(
    rows: DataFrame, candidates: DataFrame, on: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Fill nulls from ``candidates``. If it cannot be broadcast, join only rows with nulls."""
    fill_exprs = {
        name: F.coalesce(name, _candidate_column_name(name)) for name in columns
    }

    def apply_fill(df: DataFrame) -> DataFrame:
        return lookup(df, candidates, on).withColumns(fill_exprs).select(rows.columns)

    if is_broadcastable(candidates):
        return apply_fill(rows)
    has_null = reduce(or_, map(F.isnull, columns))
    return rows.where(~has_null).unionByName(apply_fill(rows.where(has_null)))
