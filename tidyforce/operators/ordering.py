"""Row numbers, running totals and ranks over groups of any size.

A plain window sends each group to one task, or the whole table if it is unpartitioned. These
operators range-partition the rows into *slices* instead. Each slice is processed independently,
and only a small per-slice total is passed to later slices as an offset. Rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyforce.operators.grouping import group_by_key
from tidyforce.operators.joins import broadcast_lookup, lookup
from tidyforce.operators.keys import Exact, Keys
from tidyforce.operators.sizing import get_shuffle_partitions
from tidyforce.operators.skew import split_hot_groups
from tidyforce.operators.slicing import SliceBounds
from tidyforce.sources.workspace import checkpoint, store

_SLICE = "_slice"
_INDEX = "_index"
_ORIGIN = "_origin"
_STEP = "_step"

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_INDEX_MASK = (1 << 33) - 1


def sort_with_salt(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort like ``orderBy``, salting the sort key so that tied rows can span several tasks."""
    return _with_partition_id(rows).orderBy(*order_by, _ORIGIN).drop(_ORIGIN)


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], name: str, start: int = 1
) -> DataFrame:
    """Sort all rows and add a consecutive row number, like an auto-increment ID."""
    # Set the partition count explicitly, or Spark would coalesce slices of highly compressible
    # duplicates. Range bounds are randomly sampled, so checkpoint to keep them stable across reads.
    partitioned = _with_partition_id(rows).repartitionByRange(
        get_shuffle_partitions(rows), *order_by, _ORIGIN
    )
    index = F.monotonically_increasing_id().bitwiseAND(_INDEX_MASK)
    sliced = checkpoint(
        partitioned.sortWithinPartitions(*order_by).select(
            *rows.columns, F.spark_partition_id().alias(_SLICE), index.alias(_INDEX)
        )
    )
    prior_count = F.sum("count").over(Window.orderBy(_SLICE)) - F.col("count")
    offsets = (
        sliced.groupBy(_SLICE)
        .count()
        .select(_SLICE, (prior_count + start).alias("_offset"))
    )
    row_number = F.col("_offset") + F.col(_INDEX)
    return sliced.join(F.broadcast(offsets), _SLICE).select(
        *rows.columns, row_number.alias(name)
    )


def with_row_number(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Number each group's rows from 1. Hot groups are range-partitioned; the rest use a window."""
    regular_df, hot_df = split_hot_groups(rows, by)
    keys = Keys(rows, by)
    row_number = F.row_number().over(keys.window().orderBy(*order_by)).cast("long")
    regular_numbered = keys.attach(regular_df).select(
        *rows.columns, row_number.alias(name)
    )
    if hot_df is None:
        return regular_numbered

    keyed, group_cols = _with_group_keys(hot_df, by)
    globally_numbered = with_global_row_number(keyed, [*group_cols, *order_by], name)
    offsets = store(
        globally_numbered.groupBy(group_cols).agg(F.min(name).alias("_start"))
    )
    hot_numbered = lookup(
        globally_numbered, offsets, group_cols, nulls_match=True
    ).select(*rows.columns, (F.col(name) - F.col("_start") + 1).alias(name))
    return regular_numbered.unionByName(hot_numbered)


def with_running_total(
    rows: DataFrame, value_col: str, order_by: str, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``SUM(value_col) OVER (PARTITION BY by ORDER BY order_by)``. Tied rows share one total.

    A *step* is the set of rows between two range bounds, or equal to a bound. Large ties always
    fall on a bound. Those rows need only their step's total, so they can go to any slice.
    """
    keyed, group_cols = _with_group_keys(rows, by)
    materialized = store(_with_partition_id(keyed))
    bounds = SliceBounds(materialized, [*group_cols, order_by])
    first_slice = F.col("_first")
    last_slice = F.col("_last")
    sliced = materialized.withColumns(
        {"_first": bounds.passed(), "_last": bounds.passed(or_met=True)}
    )
    sliced = sliced.withColumns(
        {
            _STEP: first_slice + last_slice,
            _SLICE: first_slice + F.col(_ORIGIN) % (last_slice - first_slice + 1),
        }
    )

    step_window = Window.partitionBy(*group_cols).orderBy(_STEP)
    total = F.sum(F.sum(value_col))
    offsets = sliced.groupBy(_STEP, *group_cols).agg(
        total.over(step_window.rowsBetween(Window.unboundedPreceding, -1)).alias(
            "_before"
        ),
        total.over(step_window).alias("_through"),
        (
            F.max(first_slice < last_slice) | (F.row_number().over(step_window) > 1)
        ).alias("_is_needed"),
    )
    # Only a step's first group can start in an earlier step, leaving at most one row per step.
    offsets = offsets.where("_is_needed")
    local_total = F.sum(value_col).over(
        Window.partitionBy(_SLICE, _STEP, *group_cols).orderBy(order_by)
    )
    partial_sums = sliced.repartitionById(bounds.slices, _SLICE).withColumn(
        "_within", local_total
    )
    running_total = F.coalesce(
        F.col("_before") + F.col("_within"), "_before", "_within"
    )
    return broadcast_lookup(partial_sums, offsets, [_STEP, *group_cols]).select(
        *rows.columns,
        F.when(first_slice < last_slice, F.col("_through"))
        .otherwise(running_total)
        .alias(name),
    )


def with_ranks(
    rows: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Rank rows within each group by ``value_col``, descending with nulls last.

    Adds ``row_num`` (ties ordered by ``tie_break``), ``rank_num`` (gaps after ties) and
    ``dense_rank_num`` (no gaps).
    """
    keyed, group_cols = _with_group_keys(rows, by)
    materialized = store(_with_partition_id(keyed))
    bounds = SliceBounds(
        materialized,
        [*group_cols, value_col, *tie_break, _ORIGIN],
        descending={value_col},
    )
    sliced = materialized.withColumn(_SLICE, bounds.passed())

    window = Window.partitionBy(_SLICE, *group_cols).orderBy(F.desc(value_col))
    local_ranks = (
        sliced.repartitionById(bounds.slices, _SLICE)
        .withColumn(
            "_row", F.row_number().over(window.orderBy(F.desc(value_col), *tie_break))
        )
        .withColumns(
            {"_rank": F.rank().over(window), "_dense": F.dense_rank().over(window)}
        )
    )
    # Only a slice's first group can start in an earlier slice, so each has at most one offset row.
    offsets = _compute_rank_offsets(sliced, group_cols, value_col).where(
        "_rows_before > 0"
    )
    joined = broadcast_lookup(local_ranks, offsets, [_SLICE, *group_cols])
    return joined.fillna(0, ["_rows_before", "_values_before", "_tied_before"]).select(
        *rows.columns,
        F.expr("_rows_before + _row AS row_num"),
        F.expr("_rows_before + _rank - if(_rank = 1, _tied_before, 0) AS rank_num"),
        F.expr("_values_before + _dense AS dense_rank_num"),
    )


def top_n_per_group(
    rows: DataFrame, by: Sequence[str], value_col: str, n: int, name: str
) -> DataFrame:
    """Return rows with the top ``n`` distinct values in each group, along with their dense rank.

    The input is scanned once, and each task emits only its local top ``n``. If ties still leave a
    group hot, only its distinct values are ranked.
    """
    keyed, group_cols = _with_group_keys(rows, by)

    def filter_top_n(df: DataFrame, *extra_keys: str) -> DataFrame:
        rank = F.dense_rank().over(
            Window.partitionBy(*group_cols, *extra_keys).orderBy(F.desc(value_col))
        )
        return df.withColumn(name, rank).where(F.col(name) <= n)

    candidates = store(
        filter_top_n(_with_partition_id(keyed), _ORIGIN).select(keyed.columns)
    )
    regular_df, hot_df = split_hot_groups(candidates, group_cols)
    top_rows = filter_top_n(regular_df)
    if hot_df is not None:
        join_cols = [*group_cols, Exact(value_col)]
        top_values = store(filter_top_n(group_by_key(hot_df, join_cols)))
        top_rows = top_rows.unionByName(
            lookup(hot_df, top_values, join_cols, "inner", nulls_match=True)
        )
    return top_rows.select(*rows.columns, name)


def _with_partition_id(rows: DataFrame) -> DataFrame:
    """Add the input partition ID, used as a salt to distinguish exact duplicates."""
    return rows.withColumn(_ORIGIN, F.spark_partition_id())


def _with_group_keys(
    rows: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, list[Exact]]:
    """Add normalized grouping key columns and return the DataFrame and the new column names."""
    keys = Keys(rows, by)
    key_exprs = {
        Exact(f"_group_{index}"): F.col(key) for index, key in enumerate(keys.compared)
    }
    return keys.detach(keys.attach(rows).withColumns(key_exprs)), list(key_exprs)


def _compute_rank_offsets(
    sliced: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Count a group's rows, higher distinct values and boundary ties preceding each slice.

    All three derive from one count per value. The windows process one row per slice and group.
    """
    min_value_with_count = F.min(F.struct(F.col(value_col).alias("value"), "count"))
    slice_stats = (
        sliced.groupBy(_SLICE, *group_cols, value_col)
        .count()
        .groupBy(_SLICE, *group_cols)
        .agg(
            F.sum("count").alias("rows"),
            F.count("*").alias("values"),
            F.max(value_col).alias("highest"),
            min_value_with_count.alias("lowest"),
        )
    )
    window = Window.partitionBy(*group_cols).orderBy(_SLICE)
    trailing_ties = F.sum("lowest.count").over(
        Window.partitionBy(*group_cols, "lowest.value").orderBy(_SLICE)
    )
    has_boundary_tie = F.lag("lowest.value").over(window).eqNullSafe(F.col("highest"))
    tie_stats = slice_stats.withColumn("tail", trailing_ties)
    tie_stats = tie_stats.withColumn(
        "_tied_before", F.when(has_boundary_tie, F.lag("tail").over(window))
    )
    overlap_count = F.count("_tied_before").over(window)
    return tie_stats.select(
        _SLICE,
        *group_cols,
        (F.sum("rows").over(window) - F.col("rows")).alias("_rows_before"),
        (F.sum("values").over(window) - F.col("values") - overlap_count).alias(
            "_values_before"
        ),
        "_tied_before",
    )
