"""Jobs that build and modify the staff database.

Each command reads the tables published in ``output`` and carries unchanged tables forward. It
publishes its changes atomically, then updates the catalog to point to the new release.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyforce.functions.text import quoted
from tidyforce.operators import mutate
from tidyforce.operators.constraints import ConstraintError
from tidyforce.operators.mutate import append_rows
from tidyforce.operators.unions import union_with_label
from tidyforce.plans import staff_changes
from tidyforce.schemas import DEPARTMENTS, EMPLOYEE_SALARY, TABLES
from tidyforce.sources.catalog import register_release_tables, replace_namespace
from tidyforce.sources.releases import (
    Release,
    publish_table_updates,
    get_latest_release,
    create_release,
    read_published,
)
from tidyforce.sources.tables import create_literal_df, read_table
from tidyforce.sources.workspace import scratch_scope

STAFF_TABLES = {
    "employee_demographics": staff_changes.DEMOGRAPHICS_RULES,
    "employee_salary": staff_changes.SALARY_RULES,
    "departments": staff_changes.DEPARTMENT_RULES,
}


def build_database(
    inputs: Mapping[str, DataFrame], namespace: str, output: str
) -> Release:
    """Load the three ``STAFF_TABLES``, replacing all tables in a catalog namespace.

    Rows that violate a null or length constraint go to ``<table>_quarantine``. A duplicate key
    fails the job before any changes are made.
    """
    tables = {}
    for name, rules in STAFF_TABLES.items():
        df = inputs[name].to(TABLES[name])
        rules.require_unique_key(df)
        tables[name], tables[f"{name}_quarantine"] = rules.screen(df)
    release = create_release(tables["departments"].sparkSession, output).write(**tables)
    replace_namespace(
        release.publish(namespace=namespace), namespace, _get_column_definitions()
    )
    return release


def import_missing_tables(
    spark: SparkSession, folder: str, tables: Sequence[str], output: str
) -> None:
    """Copy missing tables from ``folder`` to ``output``, so commands can run without a build."""
    release = get_latest_release(spark, output)
    if missing := [
        name for name in tables if not release or name not in release.schemas
    ]:
        publish_table_updates(
            output, **{name: read_table(spark, folder, name) for name in missing}
        )


def describe_database(release: Release, namespace: str) -> DataFrame:
    """Summarize the rows ``build_database`` loaded and rejected, reading tables by qualified name."""

    def get_load_stats(name: str) -> DataFrame:
        table_df = release.spark.table(f"{quoted(namespace)}.{name}")
        rejected_count = release.read(f"{name}_quarantine").agg(F.count("*")).scalar()
        stats_df = table_df.agg(
            F.count("*").alias("rows_loaded"),
            F.count_distinct(table_df.columns[0]).alias("distinct_ids"),
            F.max(table_df.columns[0]).alias("max_id"),
        )
        return stats_df.select(
            "rows_loaded", rejected_count.alias("rows_rejected"), *stats_df.columns[1:]
        )

    return union_with_label(
        "table_name", {name: get_load_stats(name) for name in STAFF_TABLES}
    )


def read_all_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """Read all three tables by qualified name and union them, adding a ``table_name`` column."""
    tables = [
        spark.table(f"{quoted(namespace)}.{name}").select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in STAFF_TABLES
    ]
    union_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)
    # Cast to drop the declared length limits, which apply only to the stored tables.
    return union_df.select(
        *(F.col(name).cast(dtype).alias(name) for name, dtype in union_df.dtypes)
    )


def append_departments(
    spark: SparkSession, names: Sequence[str], output: str
) -> Release:
    """Add departments, numbered on from the greatest id. A null or overlong name refuses all."""
    departments_df = read_published(spark, output, "departments")
    max_id = departments_df.agg(F.greatest(F.max("department_id"), F.lit(0))).first()[0]
    new_departments_df = create_literal_df(
        spark, enumerate(names, max_id + 1), DEPARTMENTS
    )
    staff_changes.DEPARTMENT_RULES.require_valid(new_departments_df)
    return _commit(output, departments=append_rows(departments_df, new_departments_df))


@scratch_scope()
def hire(inserts: DataFrame, output: str) -> Release:
    """Add a salary row and a demographics row for the earliest valid insert of each new id.

    The remaining inserts in the batch go to ``insert_quarantine`` with a rejection reason.
    """
    spark = inserts.sparkSession
    demographics_df = read_published(spark, output, "employee_demographics")
    salary_df = read_published(spark, output, "employee_salary")
    used_ids_df = demographics_df.select("employee_id").union(
        _read_purged_ids(spark, output)
    )
    hires_df, rejected_df = staff_changes.validate_hires(inserts, used_ids_df)
    new_demographics_df = hires_df.select("employee_id", "first_name", "last_name")
    return _commit(
        output,
        employee_demographics=append_rows(demographics_df, new_demographics_df),
        employee_salary=append_rows(salary_df, hires_df.select(EMPLOYEE_SALARY.names)),
        insert_quarantine=rejected_df,
    )


@scratch_scope()
def apply_updates(updates: DataFrame, output: str) -> Release:
    """Apply the latest age and birth date update to each existing employee."""
    demographics_df = read_published(
        updates.sparkSession, output, "employee_demographics"
    )
    updated_df = staff_changes.with_latest_updates(demographics_df, updates)
    return _commit(
        output, employee_demographics=updated_df.select(demographics_df.columns)
    )


def purge_retirees(
    spark: SparkSession, output: str, age: int = staff_changes.RETIREMENT_AGE
) -> Release:
    """Delete retirees, keeping their ids as tombstones in ``purged_ids`` to prevent reinsertion."""
    demographics_df = read_published(spark, output, "employee_demographics")
    retiree_ids_df = demographics_df.where(F.col("age") >= age).select("employee_id")
    return _commit(
        output,
        employee_demographics=staff_changes.exclude_retirees(demographics_df, age),
        purged_ids=retiree_ids_df.union(_read_purged_ids(spark, output)),
    )


def update_where(
    spark: SparkSession,
    table: str,
    condition: Column,
    values: Mapping[str, object],
    output: str,
) -> Release:
    """Update rows matching ``condition`` with literal ``values``, either typed or as strings.

    The update fails if a value violates a type, null, length or unique key constraint.
    """
    df = read_published(spark, output, table)
    if unknown_columns := [name for name in values if name not in df.columns]:
        raise ValueError(f"{table} has no columns {unknown_columns}")
    string_values = {
        name: F.lit(value).cast("string") for name, value in values.items()
    }
    typed_values = {
        name: text.try_cast(df.schema[name].dataType)
        for name, text in string_values.items()
    }
    single_row_df = spark.range(1)
    for name, text in string_values.items():
        if not single_row_df.select(
            typed_values[name].cast("string").eqNullSafe(text)
        ).first()[0]:
            raise ConstraintError(f"{name} cannot hold {values[name]!r}")
    rules = STAFF_TABLES[table].restricted_to(values)
    rules.require_valid(single_row_df.withColumns(typed_values).select(*typed_values))
    updated_df = mutate.update_where(df, condition, typed_values)
    rules.require_unique_key(updated_df)
    return _commit(output, **{table: updated_df})


def _read_purged_ids(spark: SparkSession, output: str) -> DataFrame:
    release = get_latest_release(spark, output)
    if "purged_ids" in release.schemas:
        return release.read("purged_ids")
    return release.read("employee_demographics").select("employee_id").limit(0)


def _get_column_definitions() -> dict[str, str]:
    return {
        name: rules.column_definitions(TABLES[name])
        for name, rules in STAFF_TABLES.items()
    }


def _commit(output: str, **tables: DataFrame) -> Release:
    release = publish_table_updates(output, **tables)
    if namespace := release.notes.get("namespace"):
        register_release_tables(release, namespace, _get_column_definitions())
    return release
