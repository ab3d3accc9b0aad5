"""Compare two versions of a table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tidyforce.operators.joins import outer_lookup
from tidyforce.operators.keys import Keys


def diff_by_key(
    old_df: DataFrame,
    new_df: DataFrame,
    key: Sequence[str],
    value_columns: Mapping[str, str],
) -> DataFrame:
    """Return one row per changed key, with ``change`` set to ``added``, ``removed`` or ``revised``.

    Each version must have one row per key. ``value_columns`` maps labels to the columns to
    compare, which are returned as ``old_<label>`` and ``new_<label>``. Comparisons are null-safe
    and ignore case and accents. Key values are taken from the new version when present.
    """

    def nest_version(df: DataFrame, version: str) -> DataFrame:
        comparison_keys = Keys(df, list(value_columns.values()))
        return comparison_keys.attach(df).select(
            *key,
            F.struct(*key, *value_columns.values()).alias(version),
            F.struct(*comparison_keys.compared).alias(f"{version}_compared"),
        )

    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(F.col("old_compared") != F.col("new_compared"), "revised")
    )
    joined = outer_lookup(nest_version(new_df, "new"), nest_version(old_df, "old"), key)
    return joined.select(
        *(
            F.coalesce(F.col("new")[name], F.col("old")[name]).alias(name)
            for name in key
        ),
        change_type.alias("change"),
        *(
            F.col(version)[name].alias(f"{version}_{label}")
            for label, name in value_columns.items()
            for version in ("old", "new")
        ),
    ).where(F.isnotnull("change"))


def have_same_rows(left_df: DataFrame, right_df: DataFrame) -> bool:
    """Return whether two tables have the same rows in any order. Uses a shuffle-free checksum."""

    def checksum(df: DataFrame) -> Row:
        row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20,0)")
        return df.agg(F.count("*"), F.sum(row_hash)).first()

    return left_df.dtypes == right_df.dtypes and checksum(left_df) == checksum(right_df)
