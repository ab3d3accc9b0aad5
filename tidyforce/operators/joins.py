"""Skew-aware equi-joins with case- and accent-insensitive string keys.

Every join keeps the left side's columns and adds the right side's non-key columns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyforce.functions.text import quoted
from tidyforce.operators.keys import KEY_HASH, MATCH_KEYS, Keys
from tidyforce.operators.sizing import is_broadcastable
from tidyforce.operators.skew import find_hot_keys

_LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key.

    The table is broadcast only if it fits within ``spark.sql.autoBroadcastJoinThreshold``.
    Otherwise a shuffle join is used and hot keys in ``rows`` are salted. Detecting them takes an
    extra scan of the key columns, so checkpoint ``rows`` if it is expensive to compute.
    """
    if how not in _LOOKUP_JOIN_TYPES:
        raise ValueError(f"a lookup is one of {_LOOKUP_JOIN_TYPES}, not {how!r}")
    keys = _resolve_join_keys(rows, table, on)
    if not nulls_match:
        table = drop_null_keys(table, on)
    left = keys.attach(rows)
    right = keys.attach(table)
    salts = []
    if is_broadcastable(table):
        right = F.broadcast(right)
    elif hot_keys := find_hot_keys(rows, keys.attach):
        left = hot_keys.salt(left, "_salt")
        right = hot_keys.replicate(right, "_salt")
        salts.append("_salt")
    return _join(left, right, keys, how, nulls_match, salts)


def broadcast_lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a null-safe ``lookup``, always broadcasting the table. Its size must be bounded."""
    keys = _resolve_join_keys(rows, table, on)
    return _join(
        keys.attach(rows), F.broadcast(keys.attach(table)), keys, how, nulls_match=True
    )


def outer_lookup(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run a null-safe full outer join against a table with one row per key.

    Salted replicas of a table row would appear unmatched, so hot keys use a left plus an anti join.
    """
    keys = _resolve_join_keys(rows, table, on)
    if is_broadcastable(table):
        return _split_full_outer_join(rows, table, on, broadcast_lookup)
    left = keys.attach(rows)
    right = keys.attach(table)
    hot_keys = find_hot_keys(rows, keys.attach)
    if not hot_keys:
        return _join(left, right, keys, "full", nulls_match=True)
    regular_df = _join(
        hot_keys.without(left), hot_keys.without(right), keys, "full", nulls_match=True
    )
    hot_rows = keys.detach(hot_keys.only(left))
    hot_table = keys.detach(hot_keys.only(right))
    join_fn = (
        broadcast_lookup if hot_keys.are_few else partial(lookup, nulls_match=True)
    )
    return regular_df.unionByName(
        _split_full_outer_join(hot_rows, hot_table, on, join_fn)
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner-join two DataFrames, salting hot keys on either or both sides."""
    keys = _resolve_join_keys(left, right, on)
    right = drop_null_keys(right, on)
    left_hot_keys = find_hot_keys(left, keys.attach)
    right_hot_keys = find_hot_keys(right, keys.attach)
    left = keys.attach(left)
    right = keys.attach(right)
    salts = []
    if left_hot_keys:
        left = left_hot_keys.salt(left, "_row")
        right = left_hot_keys.replicate(right, "_row")
        salts.append("_row")
    if right_hot_keys:
        left = right_hot_keys.replicate(left, "_column")
        right = right_hot_keys.salt(right, "_column")
        salts.append("_column")
    return _join(left, right, keys, "inner", nulls_match=False, salts=salts)


def drop_null_keys(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column."""
    return rows.where(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in on))


def _resolve_join_keys(left: DataFrame, right: DataFrame, on: Sequence[str]) -> Keys:
    left_keys = Keys(left, on)
    right_keys = Keys(right, on)
    if left_keys.types != right_keys.types:
        raise TypeError(
            f"join keys {list(on)} differ in type: {left_keys.types} and {right_keys.types}"
        )
    return left_keys


def _split_full_outer_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    join_fn: Callable[..., DataFrame],
) -> DataFrame:
    """Rewrite a full outer join as a left plus an anti join to allow broadcasting or salting."""
    matched_keys = join_fn(rows.select(*on), table, on, "left_semi").distinct()
    unmatched = lookup(table, matched_keys, on, "left_anti", nulls_match=True).drop(*on)
    return join_fn(rows, table, on).unionByName(unmatched, allowMissingColumns=True)


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Keys,
    how: str,
    nulls_match: bool,
    salts: Sequence[str] = (),
) -> DataFrame:
    join_cols = [*([KEY_HASH] if keys.loose else []), *keys.compared, *salts]
    aliases = {name: f"_other_{index}" for index, name in enumerate(join_cols)}
    # When nulls must not match, the right side has no null keys. Match keys still use `<=>`,
    # because with `=` Spark would evaluate each one twice just to filter out nulls.
    null_safe_cols = keys.compared if nulls_match else [MATCH_KEYS]
    condition = " AND ".join(
        f"{quoted(name)} {'<=>' if name in null_safe_cols else '='} {alias}"
        for name, alias in aliases.items()
    )
    right = right.withColumnsRenamed(aliases).drop(KEY_HASH, *keys.loose)
    return keys.detach(
        left.join(right, F.expr(condition), how).drop(*aliases.values(), *salts)
    )
