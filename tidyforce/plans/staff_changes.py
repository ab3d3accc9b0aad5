"""Business rules for changes to the staff tables: hires, corrections and retirements."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyforce.operators.constraints import Constraints
from tidyforce.operators.joins import lookup
from tidyforce.operators.mutate import delete_where, update_from, update_where
from tidyforce.schemas import EMPLOYEE_SALARY
from tidyforce.sources.workspace import checkpoint

RETIREMENT_AGE = 60

# Not-null, maximum length and key constraints for the three staff tables.
DEMOGRAPHICS_RULES = Constraints(
    not_null=["employee_id"],
    max_length={"first_name": 50, "last_name": 50, "gender": 10},
    key="employee_id",
)
SALARY_RULES = Constraints(
    not_null=["employee_id", "first_name", "last_name"],
    max_length={"first_name": 50, "last_name": 50, "occupation": 50},
)
DEPARTMENT_RULES = Constraints(
    not_null=["department_id", "department_name"],
    max_length={"department_name": 50},
    key="department_id",
)
# A hire inserts into both salary and demographics, so its employee id must also be unique.
HIRE_RULES = Constraints(
    SALARY_RULES.not_null, SALARY_RULES.max_length, DEMOGRAPHICS_RULES.key
)

CORRECTED_COLUMNS = ("age", "birth_date")


class HireResult(NamedTuple):
    """Accepted and rejected inserts. Rejected rows include a ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame


def find_hire_violations(inserts: DataFrame, demographics: DataFrame) -> DataFrame:
    """Return all constraint violations for each insert. Duplicate deliveries count once."""
    return HIRE_RULES.violations(inserts, "insert_id", demographics)


def validate_hires(inserts: DataFrame, existing: DataFrame) -> HireResult:
    """Accept the earliest valid insert for each employee id not already in ``existing``."""
    validated = inserts.distinct().withColumn("reason", HIRE_RULES.reason())
    earliest = F.min_by(
        F.struct(*inserts.columns), F.struct("inserted_at", "insert_id")
    )
    earliest_inserts = (
        validated.where("reason IS NULL")
        .groupBy("employee_id")
        .agg(earliest.alias("first"))
    )
    accepted = checkpoint(
        earliest_inserts.join(existing, "employee_id", "left_anti").select("first.*")
    )
    rejected = validated.join(accepted, "insert_id", "left_anti")
    return HireResult(
        accepted, rejected.fillna({"reason": "employee_id duplicate_key"})
    )


def exclude_retirees(
    demographics: DataFrame, retirement_age: int = RETIREMENT_AGE
) -> DataFrame:
    """Return staff whose age is below the retirement age or null."""
    return delete_where(demographics, F.col("age") >= retirement_age)


def compact_update_history(
    updates: DataFrame,
    previous_history: DataFrame | None = None,
    retirement_age: int = RETIREMENT_AGE,
) -> DataFrame:
    """Compact updates into one row per employee.

    Each row holds the latest update and ``retired_at``, the timestamp of the latest update at or
    above the retirement age. Both are maxima, so merging with ``previous_history`` is idempotent
    and order-independent.
    """
    retired_at = F.when(F.col("age") >= retirement_age, F.col("updated_at"))
    events = updates.withColumn("retired_at", retired_at)
    if previous_history is not None:
        events = events.unionByName(previous_history)
    latest = F.max(F.struct("updated_at", "update_id", *CORRECTED_COLUMNS))
    return (
        events.groupBy("employee_id")
        .agg(latest.alias("latest"), F.max("retired_at").alias("retired_at"))
        .select("employee_id", "latest.*", "retired_at")
    )


def with_latest_updates(demographics: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply each employee's latest age and birth date update, and flag the updated rows."""
    latest = compact_update_history(updates)
    return update_from(
        demographics, latest, ["employee_id"], CORRECTED_COLUMNS, "was_updated"
    )


def apply_update_history(
    employees: DataFrame, history: DataFrame, since_col: str | None = None
) -> DataFrame:
    """Apply ``compact_update_history`` output, deleting employees that any update retired.

    If ``since_col`` is given, updates before its timestamp are ignored; null means no lower bound.
    """

    def is_applicable(timestamp_col: str) -> Column:
        in_range = (
            F.isnull(since_col) | (F.col(timestamp_col) >= F.col(since_col))
            if since_col
            else F.lit(True)
        )
        return F.isnotnull(timestamp_col) & in_range

    updates = history.withColumnsRenamed(
        {name: f"new_{name}" for name in CORRECTED_COLUMNS}
    )
    active_employees = delete_where(
        employees.join(updates, "employee_id", "left"), is_applicable("retired_at")
    )
    assignments = {name: F.col(f"new_{name}") for name in CORRECTED_COLUMNS}
    return update_where(
        active_employees, is_applicable("updated_at"), assignments
    ).select(employees.columns)


def with_employment_status(salary: DataFrame, demographics: DataFrame) -> DataFrame:
    """Add a ``has_demographics`` flag to each salary record, plus age and birth date if matched."""
    has_demographics = F.lit(True).alias("has_demographics")
    employees = demographics.select("employee_id", has_demographics, *CORRECTED_COLUMNS)
    salaries = salary.select(EMPLOYEE_SALARY.names)
    return lookup(salaries, employees, ["employee_id"]).fillna(
        {"has_demographics": False}
    )
