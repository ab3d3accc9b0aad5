"""Data profiling and data quality checks for any table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tidyforce.functions.parsing import is_unparseable
from tidyforce.functions.text import match_key, quoted
from tidyforce.operators.conform import try_cast_field
from tidyforce.operators.grouping import count, group_by, group_by_key, summarize
from tidyforce.operators.joins import lookup
from tidyforce.operators.keys import Keys
from tidyforce.operators.unions import union_with_label


class DuplicateRule(NamedTuple):
    """A rule that flags entities with at least ``rows`` rows that match on ``columns``."""

    columns: Sequence[str]
    rows: int


def count_non_nulls(rows: DataFrame, **counted: str) -> DataFrame:
    """Return one row with the non-null count of each column; ``"*"`` counts all rows."""
    return rows.agg(*(F.count(column).alias(name) for name, column in counted.items()))


def profile_schema_compatibility(
    rows: DataFrame, target_schema: StructType
) -> DataFrame:
    """Report each column's source and target type and null, blank and uncastable counts in one scan."""
    target_types = {field.name.lower(): field.dataType for field in target_schema}

    def build_stats(field: StructField) -> Column:
        text = F.col(quoted(field.name)).cast("string")
        target_type = target_types.get(field.name.lower())
        skip_cast = target_type in (None, field.dataType)
        cast_failed = (
            F.lit(False)
            if skip_cast
            else is_unparseable(text, try_cast_field(field, target_type))
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("stored_type"),
            F.lit(target_type and target_type.simpleString())
            .cast("string")
            .alias("target_type"),
            F.count_if(text.isNull()).alias("null_values"),
            F.count_if(F.trim(text) == "").alias("blank_values"),
            F.count_if(cast_failed).alias("unfit_values"),
        )

    return _aggregate_column_stats(rows, map(build_stats, rows.schema))


def compute_length_stats(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's maximum and mean UTF-8 byte length in one scan."""

    def build_stats(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.max(F.octet_length(name)).alias("max_bytes"),
            F.avg(F.octet_length(name)).alias("mean_bytes"),
        )

    return _aggregate_column_stats(rows, map(build_stats, columns))


def profile_distinct_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """List each string column's distinct values alphabetically, with row and spelling counts."""
    unpivoted = rows.unpivot([], list(columns), "column_name", "label")
    variant_counts = unpivoted.groupBy("column_name", "label").count()
    value_counts = group_by(
        variant_counts,
        ["column_name", "label"],
        row_count=F.sum("count"),
        spellings=F.count("label"),
    )
    return value_counts.orderBy("column_name", match_key("label"))


def count_invalid_values(rows: DataFrame, column: str, pattern: str) -> DataFrame:
    """Count occurrences of each non-null value that does not fully match the regex ``pattern``."""
    invalid_df = rows.where(~F.col(column).rlike(rf"^(?:{pattern})\z"))
    return summarize(invalid_df, [column], row_count=count()).toDF(
        "raw_value", "row_count"
    )


def find_rows_with_invalid_characters(
    rows: DataFrame, column: str, allowed_chars: str
) -> DataFrame:
    """Return rows with a character outside ``allowed_chars``, a regex character class body."""
    return rows.where(F.col(column).rlike(f"[^{allowed_chars}]"))


def find_all_null_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows where all of ``columns`` are null."""
    return rows.where(reduce(and_, map(F.isnull, columns)))


def find_flagged_entity_rows(
    rows: DataFrame, entity_col: str, **flags: Column
) -> DataFrame:
    """Return all rows of entities where any row meets a condition, with one flag per condition."""
    return _join_entity_flags(
        rows, rows.where(reduce(or_, flags.values())), entity_col, flags
    )


def find_entity_rows_with_duplicates(
    rows: DataFrame, entity_col: str, **rules: DuplicateRule
) -> DataFrame:
    """Return all rows of entities that match any duplicate rule, with one flag per rule."""

    def find_matching_entities(rule: DuplicateRule) -> DataFrame:
        keys = Keys(rows, rule.columns)
        counts = (
            keys.attach(rows)
            .groupBy(match_key(entity_col).alias(entity_col), *keys.compared)
            .count()
        )
        return counts.where(F.col("count") >= rule.rows).select(entity_col)

    matches = union_with_label(
        "_repeat", {name: find_matching_entities(rule) for name, rule in rules.items()}
    )
    return _join_entity_flags(
        rows, matches, entity_col, {name: F.col("_repeat") == name for name in rules}
    )


def _join_entity_flags(
    rows: DataFrame, matches: DataFrame, entity_col: str, flags: Mapping[str, Column]
) -> DataFrame:
    flag_aggs = {name: F.count_if(condition) > 0 for name, condition in flags.items()}
    return lookup(
        rows, group_by_key(matches, [entity_col], **flag_aggs), [entity_col], "inner"
    )


def _aggregate_column_stats(rows: DataFrame, stat_exprs: Iterable[Column]) -> DataFrame:
    return rows.agg(F.array(*stat_exprs).alias("columns")).select(
        F.inline_outer("columns")
    )
