"""Queries for staff listings and summary statistics."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyforce.operators.grouping import summarize
from tidyforce.plans import staff
from tidyforce.sources.tables import read_staff, read_table


def staff_compound_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return non-female employees who were born after 1985-01-01 or have an ID below 10."""
    return staff.filter_young_or_founding_staff(
        read_table(spark, folder, "employee_demographics"),
        not_gender="Female",
        born_after=datetime.date(1985, 1, 1),
        id_below=10,
    )


def staff_born_in_year(spark: SparkSession, folder: str, year: int = 1989) -> DataFrame:
    """Return employees born in ``year``, with their age in ten years."""
    return staff.filter_by_birth_year(
        read_table(spark, folder, "employee_demographics"), year
    )


def staff_name_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Derive formatted names, substrings, a match position and birth month for each employee."""
    return staff.derive_name_fields(read_table(spark, folder, "employee_demographics"))


def first_names_by_length(spark: SparkSession, folder: str) -> DataFrame:
    """Return all first names sorted by ascending length."""
    return staff.sort_names_by_length(
        read_table(spark, folder, "employee_demographics")
    )


def staff_age_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Assign an age band to each employee."""
    return staff.assign_age_bands(read_table(spark, folder, "employee_demographics"))


def all_staff_names(spark: SparkSession, folder: str) -> DataFrame:
    """Union the names from the demographics and salary tables, keeping duplicates."""
    return staff.union_names(*read_staff(spark, folder))


def labelled_staff_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Label men over 40, women over 40 and employees paid over 70,000 in one sorted result."""
    return staff.assign_cohorts(
        *read_staff(spark, folder), older_than=40, paid_over=70_000
    )


def sorted_staff_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Return all employees with row numbers, ordered by gender and then descending age."""
    return staff.build_roster(read_table(spark, folder, "employee_demographics"))


def third_oldest_employee(spark: SparkSession, folder: str) -> DataFrame:
    """Return the third-oldest employee."""
    return staff.paginate_by_age(
        read_table(spark, folder, "employee_demographics"), skip=2, take=1
    )


def staff_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join salary records with demographics and departments."""
    return staff.build_directory(
        *read_staff(spark, folder), read_table(spark, folder, "departments")
    )


def next_id_gift_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pair each employee with the one whose ID is ``employee_id + 1``, for a gift exchange."""
    return staff.pair_consecutive_employees(
        read_table(spark, folder, "employee_salary")
    )


def department_members(
    spark: SparkSession, folder: str, department_id: int = 1
) -> DataFrame:
    """Return demographics for employees with a salary record in the given department."""
    return staff.department_members(*read_staff(spark, folder), department_id)


def department_occupation_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return each department with a sorted list of its occupations."""
    salary_df = read_table(spark, folder, "employee_salary")
    return staff.list_department_occupations(
        salary_df, read_table(spark, folder, "departments")
    )


def distinct_genders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct gender values."""
    return summarize(read_table(spark, folder, "employee_demographics"), ["gender"])


def age_stats_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Compute age statistics by gender and flag groups with a mean age above 40."""
    stats_df = staff.compute_age_stats(
        read_table(spark, folder, "employee_demographics")
    )
    return stats_df.withColumn("mean_over_40", F.expr("(avg_age > 40) IS TRUE"))


def genders_above_mean_age(
    spark: SparkSession, folder: str, age: int = 40
) -> DataFrame:
    """Return the gender and mean age of groups whose mean exceeds ``age``."""
    stats_df = staff.compute_age_stats(
        read_table(spark, folder, "employee_demographics")
    )
    return stats_df.where(F.col("avg_age") > age).select("gender", "avg_age")
