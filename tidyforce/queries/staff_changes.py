"""Queries that create and modify the staff tables.

Changes apply cumulatively to the tables stored in ``output``. Missing tables are first copied
from the input folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyforce.functions.text import equals_normalized
from tidyforce.jobs import staff
from tidyforce.plans.staff_changes import find_hire_violations
from tidyforce.sources.releases import read_published
from tidyforce.sources.tables import read_table
from tidyforce.sources.workspace import generate_scratch_path


def build_staff_database(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    namespace: str = "tidyforce_staff",
) -> DataFrame:
    """Rebuild the staff database and report loaded and rejected row counts per table."""
    inputs = {name: read_table(spark, folder, name) for name in staff.STAFF_TABLES}
    release = staff.build_database(
        inputs, namespace, output or generate_scratch_path(spark)
    )
    return staff.describe_database(release, namespace)


def hire_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return not-null, length and key constraint violations in the incoming salary rows."""
    inserts_df = read_table(spark, folder, "salary_inserts")
    return find_hire_violations(
        inserts_df, read_table(spark, folder, "employee_demographics")
    )


def append_departments(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    names: Sequence[str] = (),
) -> DataFrame:
    """Append departments to the stored table, assigning the next sequential IDs."""
    output = _ensure_tables(spark, folder, output, "departments")
    return staff.append_departments(spark, names, output).read("departments")


def hire_employees(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Add each valid salary insert to both stored staff tables, and return the demographics."""
    output = _ensure_tables(
        spark, folder, output, "employee_demographics", "employee_salary"
    )
    inserts_df = read_table(spark, folder, "salary_inserts")
    return staff.hire(inserts_df, output).read("employee_demographics")


def apply_demographic_updates(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Apply each employee's latest update to the stored demographics and flag updated rows."""
    output = _ensure_tables(spark, folder, output, "employee_demographics")
    updates_df = read_table(spark, folder, "demographic_updates")
    demographics_df = staff.apply_updates(updates_df, output).read(
        "employee_demographics"
    )
    updated_ids_df = (
        updates_df.select("employee_id")
        .distinct()
        .withColumn("was_updated", F.lit(True))
    )
    return demographics_df.join(updated_ids_df, "employee_id", "left").fillna(
        {"was_updated": False}
    )


def purge_retirees(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Delete the employees aged 60 or over from the stored demographics."""
    output = _ensure_tables(spark, folder, output, "employee_demographics")
    return staff.purge_retirees(spark, output).read("employee_demographics")


def update_staff_where(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    table: str = "employee_demographics",
    where: Sequence[str] = ("first_name=Feva",),
    values: Sequence[str] = ("birth_date=1960-08-24", "age=64"),
) -> DataFrame:
    """Set ``values`` on the rows of a stored staff table that match all ``where`` conditions."""
    output = _ensure_tables(spark, folder, output, table)
    dtypes = dict(read_published(spark, output, table).dtypes)
    condition = F.lit(True)
    for name, value in _parse_assignments(where).items():
        condition &= (
            equals_normalized(name, value)
            if dtypes.get(name) == "string"
            else F.col(name) == value
        )
    return staff.update_where(
        spark, table, condition, _parse_assignments(values), output
    ).read(table)


def run_staff_database_maintenance(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    namespace: str = "tidyforce_maintained",
    names: Sequence[str] = (),
) -> DataFrame:
    """Build the database, add departments and hires, and purge retirees before and after updates."""
    output = output or generate_scratch_path(spark)
    inputs = {name: read_table(spark, folder, name) for name in staff.STAFF_TABLES}
    staff.build_database(inputs, namespace, output)
    staff.append_departments(spark, names, output)
    staff.hire(read_table(spark, folder, "salary_inserts"), output)
    staff.purge_retirees(spark, output)
    staff.apply_updates(read_table(spark, folder, "demographic_updates"), output)
    staff.purge_retirees(spark, output)
    return staff.read_all_tables(spark, namespace)


def _ensure_tables(
    spark: SparkSession, folder: str, output: str | None, *tables: str
) -> str:
    output = output or generate_scratch_path(spark)
    staff.import_missing_tables(spark, folder, tables, output)
    return output


def _parse_assignments(assignments: Sequence[str]) -> dict[str, str]:
    if malformed := [assignment for assignment in assignments if "=" not in assignment]:
        raise ValueError(f"expected column=value, not {malformed}")
    return dict(assignment.split("=", 1) for assignment in assignments)
