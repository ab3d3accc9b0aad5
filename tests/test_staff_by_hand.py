"""Staff and payroll tests with hand-computed expected results. All employees are fictional."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.support import to_multiset, table
from tidyforce.plans import payroll, staff
from tidyforce.schemas import DEPARTMENTS, EMPLOYEE_DEMOGRAPHICS, EMPLOYEE_SALARY

DEMOGRAPHICS_ROWS = [
    (1, "Joanna", "Vik", 50, "Female", date(1975, 3, 9)),
    (3, "Omar", "Lund", 30, "Male", date(1995, 7, 1)),
    (4, "Élan", "Berg", 61, "MALE", date(1964, 11, 30)),
    (5, "Piet", "Aas", 41, "Male", date(1985, 1, 1)),
    (7, "Rosa", "Dahl", 36, "Female", date(1989, 12, 31)),
    (8, None, None, None, None, None),
]
# Employee 2 has no demographics, 5 has no department, and 3 and 5 tie at the raise threshold.
SALARY_ROWS = [
    (1, "Joanna", "Vik", "Harbour Manager", 90_000, 1),
    (2, "Kai", "Moe", "Shift manager", 70_000, 1),
    (3, "Omar", "Lund", "Clerk", 50_000, 1),
    (4, "Élan", "Berg", "Clerk", 20_000, 1),
    (5, "Piet", "Aas", "Pilot", 50_000, None),
    (7, "Rosa", "Dahl", "Auditor", 80_000, 2),
]


@pytest.fixture
def people(spark):
    return table(spark, EMPLOYEE_DEMOGRAPHICS, DEMOGRAPHICS_ROWS)


@pytest.fixture
def posts(spark):
    return table(spark, EMPLOYEE_SALARY, SALARY_ROWS)


@pytest.fixture
def departments(spark):
    return table(spark, DEPARTMENTS, [(1, "Docks"), (2, "FINANCE"), (3, "Archive")])


def ids(df):
    return sorted(row.employee_id for row in df.collect())


def collect_by_employee_id(df, *columns):
    return {row[0]: row[1:] for row in df.select("employee_id", *columns).collect()}


def test_filters(people, posts):
    assert ids(
        staff.filter_young_or_founding_staff(people, "female", date(1985, 1, 1), 5)
    ) == [3, 4]
    assert collect_by_employee_id(
        staff.filter_by_birth_year(people, 1989), "age_in_ten_years"
    ) == {7: (46,)}
    assert ids(staff.department_members(people, posts, 1)) == [1, 3, 4]
    assert ids(payroll.young_high_earners(people, posts, date(1985, 1, 1), 50_000)) == [
        7
    ]


def test_name_fields(people):
    joanna, _, elan, _, _, null_row = (
        row[1:] for row in staff.derive_name_fields(people).collect()
    )
    assert joanna == (
        6,
        "JOANNA",
        "Joanna",
        "Joan",
        "anna",
        "an",
        "Joznnz",
        3,
        "Joanna Vik",
        "03",
    )
    assert elan == (
        5,
        "ÉLAN",
        "Élan",
        "Élan",
        "Élan",
        "an",
        "Élzn",
        3,
        "Élan Berg",
        "11",
    )
    assert null_row == (None,) * 10
    assert [row[1] for row in staff.sort_names_by_length(people).collect()] == [
        None,
        4,
        4,
        4,
        5,
        6,
    ]


def test_boundary_age_gets_first_matching_band(people):
    bands = [row.age_range for row in staff.assign_age_bands(people).collect()]
    assert bands == ["Old", "Young", "On Death's Door", "Old", "Old", None]


def test_sorting_and_pagination(people):
    assert [
        row.employee_id for row in sorted(staff.build_roster(people).collect())
    ] == [8, 1, 7, 4, 5, 3]
    assert ids(staff.paginate_by_age(people, skip=2, take=1)) == [5]


def test_joins(people, posts, departments):
    assert ids(payroll.join_staff_salaries(people, posts)) == [1, 3, 4, 5, 7]
    ages = collect_by_employee_id(payroll.with_demographics(people, posts), "age")
    assert ages == {1: (50,), 2: (None,), 3: (30,), 4: (61,), 5: (41,), 7: (36,)}
    directory = collect_by_employee_id(
        staff.build_directory(people, posts, departments), "department_name"
    )
    assert directory == {1: ("Docks",), 3: ("Docks",), 4: ("Docks",), 7: ("FINANCE",)}
    pairs = (
        staff.pair_consecutive_employees(posts)
        .select("giver_first_name", "receiver_first_name")
        .collect()
    )
    assert dict(pairs) == {
        "Joanna": "Kai",
        "Kai": "Omar",
        "Omar": "Élan",
        "Élan": "Piet",
    }


def test_unions(people, posts):
    assert staff.union_names(people, posts).count() == 12
    assert to_multiset(
        staff.assign_cohorts(people, posts, older_than=41, paid_over=70_000)
    ) == to_multiset(
        [
            ("Élan", "Berg", "Old Man"),
            ("Joanna", "Vik", "Old Lady"),
            ("Joanna", "Vik", "highly paid employee"),
            ("Rosa", "Dahl", "highly paid employee"),
        ]
    )


def test_grouped_aggregations(people, posts, departments):
    assert to_multiset(staff.compute_age_stats(people)) == to_multiset(
        [
            ("Female", 43.0, 50, 36, 2),
            ("MALE", 44.0, 61, 30, 3),
            (None, None, None, None, 0),
        ]
    )
    assert to_multiset(payroll.compute_salary_stats(people, posts)) == to_multiset(
        [("Female", 85_000.0, 90_000, 80_000, 2), ("MALE", 40_000.0, 50_000, 20_000, 3)]
    )
    assert payroll.compute_means_across_genders(people, posts).collect() == [
        (55.5, 62_500.0)
    ]
    roles_df = payroll.find_well_paid_roles(posts, "%manager%", mean_over=70_000)
    assert roles_df.collect() == [("Harbour Manager", 90_000.0)]
    assert sorted(staff.list_department_occupations(posts, departments).collect()) == [
        (1, "Docks", "Clerk,Harbour Manager,Shift manager", 3),
        (2, "FINANCE", "Auditor", 1),
        (3, "Archive", None, 0),
    ]


def test_salary_at_threshold_gets_no_raise(posts, departments):
    assert collect_by_employee_id(
        payroll.compute_raises(posts, departments), "new_salary", "bonus"
    ) == {
        1: (96_300, None),
        2: (74_900, None),
        3: (None, None),
        4: (21_000, None),
        5: (None, None),
        7: (85_600, Decimal("8000.00")),
    }
    assert to_multiset(payroll.compute_raise_budget(posts, departments)) == to_multiset(
        [
            (1, "Docks", 4, 230_000, 12_200, 0),
            (2, "FINANCE", 1, 80_000, 5_600, 8_000),
            (None, None, 1, 50_000, 0, 0),
        ]
    )


def test_window_functions(people, posts):
    female_stats = (85_000.0, 170_000, 60_000.0)
    male_stats = (40_000.0, 120_000, 60_000.0)
    totals_df = payroll.with_gender_totals(people, posts)
    actual = collect_by_employee_id(
        totals_df, "gender_mean", "gender_total", "overall_mean"
    )
    assert actual == {
        1: female_stats,
        3: male_stats,
        4: male_stats,
        5: male_stats,
        7: female_stats,
    }

    def get_running_totals(partition_by):
        return [
            row[-1]
            for row in sorted(
                payroll.compute_running_payroll(people, posts, partition_by).collect()
            )
        ]

    assert get_running_totals([]) == [90_000, 140_000, 160_000, 210_000, 290_000]
    assert get_running_totals(["gender"]) == [90_000, 50_000, 70_000, 120_000, 170_000]
    ranks = collect_by_employee_id(
        payroll.rank_salaries(people, posts), "row_num", "rank_num", "dense_rank_num"
    )
    assert ranks == {
        1: (1, 1, 1),
        7: (2, 2, 2),
        3: (1, 1, 1),
        5: (2, 1, 1),
        4: (3, 3, 2),
    }
