"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyforce.llm.expressions import null_to_empty
from tidyforce.operators.joins import lookup
from tidyforce.session import using
from tidyforce.sources.workspace import scratch_scope, store

# Shuffle files are not needed once a step is materialised. By default they remain until JVM GC.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def nest_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct and add ``columns`` without risking name collisions."""
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return rows.select(F.struct("*").alias("row"), *aliased_columns)


def unnest_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``nest_rows`` struct and add ``columns``, replacing fields with the same name."""
    new_names = {name.lower() for name in columns}
    fields = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in new_names
    ]
    # Select in two steps, or Spark could resolve a reference in a new column to an unnested field.
    nested_df = rows.select(
        "row", *(column.alias(name) for name, column in columns.items())
    )
    return nested_df.select(
        *(nested_df["row"][name].alias(name) for name in fields), *columns
    )


def deduplicate_by_id(rows: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Drop null ids and deduplicate by id, keeping the row whose text sorts last.

    Duplicate detection reads only the id column, and only rows with duplicate ids are aggregated.
    """
    non_null_df = rows.where(F.col(id_column).isNotNull())
    id_counts_df = non_null_df.groupBy(F.col(id_column).alias("id")).count()
    duplicate_ids_df = id_counts_df.where("count > 1").select("id")
    if duplicate_ids_df.isEmpty():
        return non_null_df
    duplicate_ids_df = store(duplicate_ids_df)
    nested_df = nest_rows(non_null_df, id=F.col(id_column))
    sort_key = F.struct(F.col("row")[text_column], F.to_json("row"))
    duplicate_groups = lookup(nested_df, duplicate_ids_df, ["id"], "left_semi").groupBy(
        "id"
    )
    return unnest_rows(
        lookup(nested_df, duplicate_ids_df, ["id"], "left_anti").unionByName(
            duplicate_groups.agg(F.max_by("row", sort_key).alias("row"))
        )
    )


def select_texts_by_id(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select a bigint ``doc`` id and a non-null ``text``, then apply ``deduplicate_by_id``."""
    doc_id = F.col(id_column).cast("long").alias("doc")
    return deduplicate_by_id(
        docs.select(doc_id, null_to_empty(text_column).alias("text")), "doc", "text"
    )


def stores_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step operator to materialise its result and clean up intermediate data."""

    @functools.wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        df = next(
            arg for arg in (*args, *kwargs.values()) if isinstance(arg, DataFrame)
        )
        with using(df.sparkSession, SHUFFLE_CLEANUP_CONF), scratch_scope():
            return store(operator(*args, **kwargs), outlive_scope=True)

    return wrapper
