"""Salary queries registered as temporary views and table-valued functions for Spark SQL.

define_salary_routines(salary)
spark.sql("SELECT * FROM salary_of(2)")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyforce.sources.session_tables import create_session_table

# Thresholds for the large-salary queries; the large_salaries view uses the first.
SALARY_THRESHOLDS = (50_000, 10_000)

_ROUTINE_DEFINITIONS = (
    """
    CREATE OR REPLACE TEMPORARY FUNCTION salaries_from(threshold INT) RETURNS TABLE
    RETURN SELECT * FROM routine_salary WHERE salary >= salaries_from.threshold
    """,
    """
    CREATE OR REPLACE TEMPORARY FUNCTION salary_of(id BIGINT) RETURNS TABLE
    RETURN SELECT first_name, last_name, salary FROM routine_salary WHERE employee_id = salary_of.id
    """,
    f"""
    CREATE OR REPLACE TEMPORARY VIEW large_salaries AS
    SELECT * FROM routine_salary WHERE salary >= {SALARY_THRESHOLDS[0]}
    """,
)


def define_salary_routines(salary: DataFrame) -> None:
    """Register ``large_salaries``, ``salaries_from(threshold)`` and ``salary_of(id)`` on a table.

    They are session-scoped, and calling this again replaces them.
    """
    salary.createOrReplaceTempView("routine_salary")
    for definition in _ROUTINE_DEFINITIONS:
        salary.sparkSession.sql(definition)


def get_salaries_by_threshold(spark: SparkSession) -> dict[int, DataFrame]:
    """Return the salary records at or above each threshold, keyed by threshold."""
    query = "SELECT * FROM salaries_from(:threshold)"
    return {
        threshold: spark.sql(query, {"threshold": threshold})
        for threshold in SALARY_THRESHOLDS
    }


def materialize_large_salaries(
    spark: SparkSession, table_name: str = "kept_large_salaries"
) -> DataFrame:
    """Materialize a snapshot of ``large_salaries`` as a session-scoped table."""
    return create_session_table(table_name, spark.table("large_salaries"))


def salary_of(spark: SparkSession, employee_id: int | None) -> DataFrame:
    """Return the name and salary on each of an employee's records; empty for an unknown or null id."""
    return spark.sql("SELECT * FROM salary_of(:id)", {"id": employee_id})
