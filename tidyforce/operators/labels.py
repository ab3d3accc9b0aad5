"""Row-level cleaning of string columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyforce.functions.text import empty_to_null, like, without_trailing
from tidyforce.operators.mutate import update_where


def trim_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim leading and trailing spaces. Tabs and inner spaces are preserved."""
    return rows.withColumns({name: F.trim(name) for name in columns})


def null_empty_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace empty strings with null."""
    return rows.withColumns({name: empty_to_null(name) for name in columns})


def remove_text(rows: DataFrame, column: str, substring: str) -> DataFrame:
    """Remove every exact occurrence of ``substring``."""
    return rows.withColumn(column, F.replace(column, F.lit(substring), F.lit("")))


def strip_trailing(
    rows: DataFrame, column: str, characters: str, pattern: str = "%"
) -> DataFrame:
    """Strip trailing ``characters`` from values that match a ``LIKE`` pattern."""
    return update_where(
        rows, like(column, pattern), {column: without_trailing(column, characters)}
    )


def label_by_rules(column: str, rules: Mapping[str, str]) -> Column:
    """Return the label of the first rule whose ``LIKE`` pattern matches, or null if none does."""
    matches = [F.when(like(column, pattern), label) for pattern, label in rules.items()]
    return F.coalesce(*matches, F.lit(None).cast("string"))


def relabel(rows: DataFrame, column: str, rules: Mapping[str, str]) -> DataFrame:
    """Replace values using the first matching rule. Unmatched values are left unchanged."""
    return rows.withColumn(column, F.coalesce(label_by_rules(column, rules), column))
