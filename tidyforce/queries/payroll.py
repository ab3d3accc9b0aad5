"""Payroll queries by position, gender and department."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from tidyforce.operators.unions import union_with_label
from tidyforce.plans import payroll, routines
from tidyforce.sources.tables import read_staff, read_table


def staff_ages_and_occupations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the age and occupation for each salary record with a matching employee."""
    return payroll.join_staff_salaries(*read_staff(spark, folder)).select(
        "employee_id", "age", "occupation"
    )


def payroll_with_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Left join salary records to employee demographics."""
    return payroll.with_demographics(*read_staff(spark, folder))


def young_high_earners(spark: SparkSession, folder: str) -> DataFrame:
    """Return employees born after 1 January 1985 who earn more than 50,000."""
    return payroll.young_high_earners(
        *read_staff(spark, folder),
        born_after=datetime.date(1985, 1, 1),
        paid_over=50_000,
    )


def raises_and_bonuses(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each position's tiered raise and the finance department bonus."""
    salary_df = read_table(spark, folder, "employee_salary")
    return payroll.compute_raises(salary_df, read_table(spark, folder, "departments"))


def department_raise_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cost of raises and bonuses per department."""
    salary_df = read_table(spark, folder, "employee_salary")
    return payroll.compute_raise_budget(
        salary_df, read_table(spark, folder, "departments")
    )


def well_paid_manager_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Return manager occupations with a mean salary above 75,000."""
    salary_df = read_table(spark, folder, "employee_salary")
    return payroll.find_well_paid_roles(salary_df, "%manager%", mean_over=75_000)


def salary_stats_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Compute salary statistics per gender."""
    return payroll.compute_salary_stats(*read_staff(spark, folder))


def means_of_gender_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Compute unweighted means of the per-gender maximum age and mean salary."""
    return payroll.compute_means_across_genders(*read_staff(spark, folder))


def salary_with_overall_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Add the overall mean to every salary record, including those with no matching employee."""
    salary_df = read_table(spark, folder, "employee_salary")
    return payroll.with_overall_mean(
        salary_df.select("employee_id", "first_name", "salary"), salary_df
    )


def salary_with_group_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each salary with the per-gender mean and total and the overall payroll mean."""
    return payroll.with_gender_totals(*read_staff(spark, folder))


def running_payroll_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the running salary total per gender, ordered by employee ID."""
    return payroll.compute_running_payroll(*read_staff(spark, folder), by=["gender"])


def running_payroll_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the running salary total across all employees, ordered by employee ID."""
    return payroll.compute_running_payroll(*read_staff(spark, folder))


def salary_ranks_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the row number, rank and dense rank of salaries within each gender."""
    return payroll.rank_salaries(*read_staff(spark, folder))


def salary_threshold_routines(spark: SparkSession, folder: str) -> DataFrame:
    """Define the salary threshold routines and their session table, and union both results."""
    routines.define_salary_routines(read_table(spark, folder, "employee_salary"))
    routines.materialize_large_salaries(spark)
    return union_with_label("threshold", routines.get_salaries_by_threshold(spark))


def salary_lookup_routine(
    spark: SparkSession, folder: str, employee_id: int = 2
) -> DataFrame:
    """Look up an employee's name and salary by ID using a parameterized routine."""
    routines.define_salary_routines(read_table(spark, folder, "employee_salary"))
    return routines.salary_of(spark, employee_id)
