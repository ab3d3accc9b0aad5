"""Conform a source DataFrame to the schema of a target table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tidyforce.functions.parsing import is_unparseable, parse_as
from tidyforce.functions.text import quoted


class ConformResult(NamedTuple):
    """The conformed ``rows``, and the ``rejected`` rows in their source form with a ``reason``."""

    rows: DataFrame
    rejected: DataFrame


def get_shared_columns(
    source: StructType, target: StructType
) -> dict[str, StructField]:
    """Map target column names to their matching source fields, ignoring case."""
    fields = {field.name.lower(): field for field in source}
    shared = {
        name: fields[name.lower()] for name in target.names if name.lower() in fields
    }
    if not shared:
        raise ValueError(
            f"no column is shared between {source.names} and {target.names}"
        )
    return shared


def try_cast_field(field: StructField, data_type: DataType) -> Column:
    """Cast a column to ``data_type``, returning null on failure. Strings are parsed strictly."""
    value = F.col(quoted(field.name))
    if field.dataType == data_type:
        return value
    return (
        parse_as(value, data_type)
        if field.dataType == StringType()
        else value.try_cast(data_type)
    )


def compute_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns without re-evaluating them in downstream filters.

    Spark inlines a projected expression into every predicate that references it. It does not do
    this for generator output, so these columns come from a single-row generator.
    """
    if not columns:
        return df
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*aliased_columns))))


def conform(
    df: DataFrame, target_schema: StructType, required: Sequence[str] = ()
) -> ConformResult:
    """Conform ``df`` to ``target_schema`` by column name, separating out invalid rows.

    Shared columns are cast, with blank strings becoming null numbers or dates. Extra source
    columns are dropped and missing target columns are filled with nulls. A row is rejected if a
    value cannot be parsed or a ``required`` column ends up null. Raises ``ValueError`` if the
    schemas share no columns.
    """
    shared_columns = get_shared_columns(df.schema, target_schema)
    casts, errors, output_columns = {}, [], []
    for position, target_field in enumerate(target_schema):
        field = shared_columns.get(target_field.name)
        value = (
            F.col(quoted(field.name))
            if field
            else F.lit(None).cast(target_field.dataType)
        )
        checks = []
        if field and field.dataType != target_field.dataType:
            text = value.cast("string")
            temp_name = f"_converted_{position}"
            casts[temp_name], value = try_cast_field(
                field, target_field.dataType
            ), F.col(temp_name)
            checks.append(
                F.when(is_unparseable(text, value), f"unreadable {target_field.name}")
            )
        if target_field.name in required:
            checks.append(F.when(value.isNull(), f"missing {target_field.name}"))
        if checks:
            errors.append(F.coalesce(*checks))
        output_columns.append(value.alias(target_field.name))
    checked = compute_once(df, casts).withColumn("_faults", F.concat_ws(", ", *errors))
    rejected_columns = [*map(quoted, df.columns), F.col("_faults").alias("reason")]
    return ConformResult(
        rows=checked.where("_faults = ''").select(output_columns),
        rejected=checked.where("_faults != ''").select(rejected_columns),
    )
