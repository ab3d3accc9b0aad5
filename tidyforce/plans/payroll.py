"""Payroll metrics by salary record, gender and department."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyforce.functions.text import equals_normalized, like
from tidyforce.operators.grouping import (
    count,
    max_measure,
    least,
    mean_measure,
    summarize,
    total,
)
from tidyforce.operators.joins import lookup
from tidyforce.operators.ordering import with_ranks, with_running_total
from tidyforce.plans.staff import NAME_COLUMNS, compute_age_stats
from tidyforce.sources.workspace import checkpoint, store


@dataclass(frozen=True)
class PayPolicy:
    """Raise rates below and above a salary threshold, and the bonus rate for one department."""

    threshold: int = 50_000
    raise_below: Decimal = Decimal("0.05")
    raise_above: Decimal = Decimal("0.07")
    bonus: Decimal = Decimal("0.10")
    bonus_department: str = "Finance"

    def raise_amount(self) -> Column:
        """Return the raise amount. A salary equal to the threshold matches no tier and gets null."""
        salary = F.col("salary")
        lower_tier_rate = F.when(salary < self.threshold, self.raise_below)
        return salary * lower_tier_rate.when(salary > self.threshold, self.raise_above)

    def bonus_amount(self, pay_col: str) -> Column:
        """Return the bonus on ``pay_col``, or null outside the bonus department."""
        return F.when(
            equals_normalized("department_name", self.bonus_department),
            F.col(pay_col) * self.bonus,
        )


DEFAULT_POLICY = PayPolicy()


def join_staff_salaries(demographics: DataFrame, salary: DataFrame) -> DataFrame:
    """Inner join salary records to demographics, taking the name columns from demographics."""
    return lookup(salary.drop(*NAME_COLUMNS), demographics, ["employee_id"], "inner")


def with_demographics(demographics: DataFrame, salary: DataFrame) -> DataFrame:
    """Left join salary records to employee demographics."""
    prefixed_cols = [
        F.col(name).alias(f"dem_{name}") for name in ("employee_id", *NAME_COLUMNS)
    ]
    employee_details = demographics.select(
        "employee_id", *prefixed_cols, "age", "gender", "birth_date"
    )
    return lookup(salary, employee_details, ["employee_id"])


def young_high_earners(
    demographics: DataFrame,
    salary: DataFrame,
    born_after: datetime.date,
    paid_over: int,
) -> DataFrame:
    """Return salary records above ``paid_over`` for employees born after ``born_after``."""
    young_staff = demographics.where(F.col("birth_date") > born_after)
    high_earners = join_staff_salaries(
        young_staff, salary.where(F.col("salary") > paid_over)
    )
    return high_earners.select("employee_id", "gender", "birth_date", "salary")


def compute_raises(
    salary: DataFrame, departments: DataFrame, policy: PayPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the new salary and bonus for each salary record as exact decimals."""
    salaries = salary.withColumnRenamed("dept_id", "department_id")
    return lookup(salaries, departments, ["department_id"]).select(
        "employee_id",
        *NAME_COLUMNS,
        "salary",
        "department_name",
        (F.col("salary") + policy.raise_amount())
        .cast("decimal(14,2)")
        .alias("new_salary"),
        policy.bonus_amount("salary").cast("decimal(14,2)").alias("bonus"),
    )


def compute_raise_budget(
    salary: DataFrame, departments: DataFrame, policy: PayPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute raise and bonus costs per department. Unmatched records form one null group."""
    totals_by_dept_id = salary.groupBy("dept_id").agg(
        F.count("*").alias("posts"),
        F.sum("salary").alias("payroll"),
        F.sum(policy.raise_amount()).alias("raise_cost"),
    )
    totals = (
        totals_by_dept_id.join(
            departments, F.col("dept_id") == F.col("department_id"), "left"
        )
        .groupBy(*departments.columns)
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in totals_by_dept_id.columns[1:]
            )
        )
    )
    return totals.withColumns(
        {
            "raise_cost": F.col("raise_cost").cast("decimal(24,2)"),
            "bonus_cost": F.zeroifnull(policy.bonus_amount("payroll")).cast(
                "decimal(24,2)"
            ),
        }
    )


def find_well_paid_roles(salary: DataFrame, pattern: str, mean_over: int) -> DataFrame:
    """Return occupations matching a ``LIKE`` pattern whose mean salary exceeds ``mean_over``."""
    roles = summarize(salary, ["occupation"], avg_salary=mean_measure("salary"))
    return roles.where(like("occupation", pattern) & (F.col("avg_salary") > mean_over))


def compute_salary_stats(demographics: DataFrame, salary: DataFrame) -> DataFrame:
    """Compute the mean, max, min and non-null count of salaries per gender."""
    return summarize(
        join_staff_salaries(demographics.select("employee_id", "gender"), salary),
        ["gender"],
        avg_sal=mean_measure("salary"),
        max_sal=max_measure("salary"),
        min_sal=least("salary"),
        count_sal=count("salary"),
    )


def compute_means_across_genders(
    demographics: DataFrame, salary: DataFrame
) -> DataFrame:
    """Compute unweighted means of the per-gender maximum age and mean salary."""
    gender_stats = compute_age_stats(demographics).unionByName(
        compute_salary_stats(demographics, salary), allowMissingColumns=True
    )
    return gender_stats.agg(
        F.avg("max_age").alias("mean_of_max_ages"),
        F.avg("avg_sal").alias("mean_of_mean_salaries"),
    )


def with_overall_mean(df: DataFrame, salary: DataFrame) -> DataFrame:
    """Add the overall mean salary to every row."""
    return df.withColumn("overall_mean", salary.agg(F.avg("salary")).scalar())


def with_gender_totals(demographics: DataFrame, salary: DataFrame) -> DataFrame:
    """Add the per-gender mean and total and the overall mean to each salary record.

    The aggregates are joined back to avoid skew: a window would send half the rows to one task.
    """
    salaries = checkpoint(_get_salaries_with_gender(demographics, salary))
    gender_stats = summarize(
        salaries,
        ["gender"],
        gender_mean=mean_measure("salary"),
        gender_total=total("salary"),
    )
    return with_overall_mean(
        lookup(salaries, store(gender_stats), ["gender"], nulls_match=True), salary
    )


def compute_running_payroll(
    demographics: DataFrame, salary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the running salary total per group, up to and including each employee id."""
    salaries = _get_salaries_with_gender(demographics, salary)
    return with_running_total(salaries, "salary", "employee_id", "running_total", by)


def rank_salaries(demographics: DataFrame, salary: DataFrame) -> DataFrame:
    """Add the row number, rank and dense rank by salary within each gender."""
    salaries = _get_salaries_with_gender(demographics, salary)
    return with_ranks(salaries, "salary", by=["gender"], tie_break=["employee_id"])


def _get_salaries_with_gender(demographics: DataFrame, salary: DataFrame) -> DataFrame:
    employees = demographics.select("employee_id", *NAME_COLUMNS, "gender")
    return join_staff_salaries(employees, salary).select(*employees.columns, "salary")
