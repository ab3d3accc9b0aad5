"""Deterministic deduplication: the retained row never depends on input order.

Nulls compare equal to each other and are distinct from empty strings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tidyforce.operators.keys import KEY_HASH, Keys
from tidyforce.operators.ordering import with_row_number


def keep_best(
    rows: DataFrame, by: Sequence[str], highest: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on ``by``, keeping the row with the highest values in ``highest`` (nulls last).

    Ties are broken by the remaining columns in ascending order. Spark plans this as a partial
    group limit, so each task emits one row per group and avoids shuffling every duplicate.
    """
    keys = Keys(rows, by)
    window = keys.window().orderBy(*_build_dedup_order(rows, highest))
    ranked = keys.attach(rows).withColumn("_rank", F.row_number().over(window))
    return ranked.where("_rank = 1").select(rows.columns)


def keep_best_streaming(
    stream: DataFrame, by: Sequence[str], highest: Sequence[str] = ()
) -> DataFrame:
    """Apply ``keep_best`` as a streaming aggregation. The ``highest`` columns must be numeric."""
    keys = Keys(stream, by)
    sort_keys = []
    for name in highest:
        # Negating the minimum integer would overflow; bitwise NOT reverses the order safely.
        is_integer = isinstance(stream.schema[name].dataType, IntegralType)
        sort_keys += [
            F.isnull(name),
            F.bitwise_not(name) if is_integer else F.negative(name),
        ]
    best_row = F.min(F.struct(*sort_keys, F.struct(*stream.columns).alias("row")))
    grouped = keys.attach(stream).groupBy(KEY_HASH, *keys.compared)
    return grouped.agg(best_row.alias("_best")).select("_best.row.*")


def surplus_rows(
    rows: DataFrame, by: Sequence[str], highest: Sequence[str] = ()
) -> DataFrame:
    """Return the duplicates ``keep_best`` would drop, with their in-group rank as ``row_num``."""
    return with_row_number(
        rows, by, _build_dedup_order(rows, highest), "row_num"
    ).where("row_num > 1")


def _build_dedup_order(rows: DataFrame, highest: Sequence[str]) -> list[Column]:
    tiebreakers = [name for name in rows.columns if name not in highest]
    return [*map(F.desc_nulls_last, highest), *map(F.asc_nulls_first, tiebreakers)]
