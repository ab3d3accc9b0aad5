"""Staff listings and summary statistics."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyforce.functions.text import equals_normalized, match_key, locate_normalized
from tidyforce.operators.dedup import keep_best
from tidyforce.operators.grouping import (
    count,
    max_measure,
    least,
    mean_measure,
    summarize,
)
from tidyforce.operators.joins import join_many_to_many, lookup
from tidyforce.operators.ordering import sort_with_salt, with_global_row_number
from tidyforce.operators.unions import union_with_label

NAME_COLUMNS = ("first_name", "last_name")

# Inclusive upper bound of each age band; the last band is unbounded.
AGE_BANDS = {"Young": 30, "Old": 50, "On Death's Door": None}
# Cohort labels for older staff (by gender) and for high earners.
OLDER_COHORTS = {"Male": "Old Man", "Female": "Old Lady"}
HIGH_PAY_COHORT = "highly paid employee"


def filter_young_or_founding_staff(
    demographics: DataFrame, not_gender: str, born_after: datetime.date, id_below: int
) -> DataFrame:
    """Return staff born after ``born_after`` or with an id below ``id_below``.

    Rows whose gender is null or matches ``not_gender`` are excluded.
    """
    is_young_or_founding = (F.col("birth_date") > born_after) | (
        F.col("employee_id") < id_below
    )
    return demographics.where(
        is_young_or_founding & ~equals_normalized("gender", not_gender)
    )


def filter_by_birth_year(demographics: DataFrame, year: int) -> DataFrame:
    """Return staff born in ``year``, with their age in ten years.

    Filtering on a date range enables predicate pushdown.
    """
    in_year = F.col("birth_date").between(
        datetime.date(year, 1, 1), datetime.date(year, 12, 31)
    )
    age_in_ten_years = (F.col("age").cast("long") + 10).alias("age_in_ten_years")
    return demographics.where(in_year).select(
        "employee_id", *NAME_COLUMNS, "birth_date", "age", age_in_ten_years
    )


def derive_name_fields(demographics: DataFrame) -> DataFrame:
    """Derive formatted, substring and search columns from each name, plus the birth month."""
    first_name = F.col("first_name")
    return demographics.select(
        "employee_id",
        F.octet_length(first_name).alias("name_bytes"),
        F.upper(first_name).alias("upper_name"),
        F.trim(first_name).alias("trimmed_name"),
        F.left(first_name, F.lit(4)).alias("first_four"),
        F.right(first_name, F.lit(4)).alias("last_four"),
        F.substring(first_name, 3, 2).alias("third_and_fourth"),
        F.replace(first_name, F.lit("a"), F.lit("z")).alias("replaced_name"),
        locate_normalized("first_name", "An").alias("an_position"),
        F.concat(first_name, F.lit(" "), "last_name").alias("full_name"),
        F.date_format("birth_date", "MM").alias("birth_month"),
    )


def sort_names_by_length(demographics: DataFrame) -> DataFrame:
    """Return all first names with their length in bytes, shortest first."""
    lengths = demographics.select(
        "first_name", F.octet_length("first_name").alias("name_bytes")
    )
    return sort_with_salt(lengths, ["name_bytes"])


def assign_age_bands(demographics: DataFrame) -> DataFrame:
    """Assign each employee to the first matching age band."""
    age = F.col("age")
    bands = [
        F.when(age.isNotNull() if max_age is None else age <= max_age, label)
        for label, max_age in AGE_BANDS.items()
    ]
    return demographics.select(
        "employee_id", *NAME_COLUMNS, F.coalesce(*bands).alias("age_range")
    )


def union_names(demographics: DataFrame, salary: DataFrame) -> DataFrame:
    """Union the names from both tables, keeping duplicates."""
    return demographics.select(*NAME_COLUMNS).union(salary.select(*NAME_COLUMNS))


def assign_cohorts(
    demographics: DataFrame, salary: DataFrame, older_than: int, paid_over: int
) -> DataFrame:
    """Return the distinct names in each cohort, sorted alphabetically. Cohorts can overlap."""
    older_staff = demographics.where(F.col("age") > older_than)
    cohorts = {
        label: older_staff.where(equals_normalized("gender", gender)).select(
            *NAME_COLUMNS
        )
        for gender, label in OLDER_COHORTS.items()
    }
    cohorts[HIGH_PAY_COHORT] = salary.where(F.col("salary") > paid_over).select(
        *NAME_COLUMNS
    )
    labelled = union_with_label("label", cohorts).select(*NAME_COLUMNS, "label")
    return keep_best(labelled, labelled.columns).orderBy(*map(match_key, NAME_COLUMNS))


def build_roster(demographics: DataFrame) -> DataFrame:
    """Assign each employee a global row number, ordered by gender and then by age descending."""
    keyed = demographics.withColumn("_gender", match_key("gender"))
    numbered = with_global_row_number(
        keyed, ["_gender", F.desc("age"), "employee_id"], "roster_position"
    )
    return numbered.select("roster_position", *demographics.columns)


def paginate_by_age(demographics: DataFrame, skip: int, take: int) -> DataFrame:
    """Return one page of staff by age descending. Each task keeps only ``skip + take`` rows."""
    return demographics.orderBy(F.desc("age"), "employee_id").offset(skip).limit(take)


def build_directory(
    demographics: DataFrame, salary: DataFrame, departments: DataFrame
) -> DataFrame:
    """Inner join salary records to their department and employee details."""
    salaries = salary.drop(*NAME_COLUMNS).withColumnRenamed("dept_id", "department_id")
    with_department = lookup(salaries, departments, ["department_id"], "inner")
    return lookup(with_department, demographics, ["employee_id"], "inner").select(
        *demographics.columns, "occupation", "salary", *departments.columns
    )


def pair_consecutive_employees(salary: DataFrame) -> DataFrame:
    """Self-join salary records on ``employee_id + 1``. Records just before an id gap get no pair."""

    def select_with_prefix(prefix: str) -> DataFrame:
        employees = salary.select("employee_id", *NAME_COLUMNS)
        return employees.toDF(
            f"{prefix}_id", f"{prefix}_first_name", f"{prefix}_last_name"
        )

    givers = select_with_prefix("giver").withColumn(
        "receiver_id", F.try_add("giver_id", F.lit(1))
    )
    return join_many_to_many(givers, select_with_prefix("receiver"), ["receiver_id"])


def department_members(
    demographics: DataFrame, salary: DataFrame, department_id: int
) -> DataFrame:
    """Return the demographics of employees with a salary record in the department."""
    member_ids = (
        salary.where(F.col("dept_id") == department_id).select("employee_id").distinct()
    )
    return demographics.join(member_ids, "employee_id", "left_semi")


def list_department_occupations(salary: DataFrame, departments: DataFrame) -> DataFrame:
    """Return each department with a sorted, comma-separated list of its distinct occupations."""
    salaries = salary.where("occupation != ''").withColumnRenamed(
        "dept_id", "department_id"
    )
    occupations = (
        summarize(salaries, ["department_id", "occupation"])
        .groupBy("department_id")
        .agg(
            F.array_join(F.sort_array(F.collect_list("occupation")), ",").alias(
                "occupations"
            ),
            F.count("*").alias("occupation_count"),
        )
    )
    return departments.join(occupations, "department_id", "left").fillna(
        {"occupation_count": 0}
    )


def compute_age_stats(demographics: DataFrame) -> DataFrame:
    """Compute the mean, max, min and non-null count of ages per gender."""
    return summarize(
        demographics,
        ["gender"],
        avg_age=mean_measure("age"),
        max_age=max_measure("age"),
        min_age=least("age"),
        age_count=count("age"),
    )
