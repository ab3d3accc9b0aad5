"""Tests for staff database builds, mutations and saved queries. All employees are fictional."""

from __future__ import annotations

import uuid
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import to_multiset, table, write_tables
from tidyforce.cli import main
from tidyforce.jobs import staff
from tidyforce.operators.constraints import ConstraintError, Constraints
from tidyforce.plans import routines
from tidyforce.queries import staff_changes
from tidyforce.schemas import DEMOGRAPHIC_UPDATES, DEPARTMENTS, EMPLOYEE_SALARY, TABLES
from tidyforce.sources.releases import (
    Release,
    get_latest_release,
    publish,
    read_published,
)
from tidyforce.sources.session_tables import SessionTable

NOON = datetime(2026, 1, 1, 12)
ROWS = {
    "employee_demographics": [
        (1, "é" * 50, None, 59, "Female", None),
        (2, "Bo", "Poe", 60, "Male       ", None),
        (3, "Cy", "Roe", None, None, None),
    ],
    "employee_salary": [
        (1, "Ana", "Doe", "Clerk", 50_000, 99),
        (1, "Ana", "Doe", "Clerk", 50_000, 99),
        (2, "Bo", None, "Aide", 10_000, None),
        (3, "Cy", "Roe", None, None, 1),
    ],
    "departments": [(1, "Fleet"), (7, "Water")],
}


@pytest.fixture
def inputs(spark):
    return {name: table(spark, TABLES[name], rows) for name, rows in ROWS.items()}


@pytest.fixture
def namespace():
    return f"staff_{uuid.uuid4().hex}"


def test_build_loads_valid_rows_and_quarantines_invalid_rows(inputs, namespace, output):
    release = staff.build_database(inputs, namespace, output)
    assert to_multiset(staff.describe_database(release, namespace)) == to_multiset(
        [
            ("employee_demographics", 2, 1, 2, 3),
            ("employee_salary", 3, 1, 2, 3),
            ("departments", 2, 0, 2, 7),
        ]
    )
    assert (
        release.read("employee_demographics_quarantine").first().reason
        == "gender too_long"
    )
    assert (
        release.read("employee_salary_quarantine").first().reason == "last_name missing"
    )


def test_rebuild_replaces_namespace_and_enforces_length_limits(
    spark, inputs, namespace, output
):
    staff.build_database(inputs, namespace, output)
    spark.sql(f"CREATE VIEW {namespace}.stray AS SELECT 1 AS n")
    staff.build_database(inputs, namespace, output)
    table_names = {
        entry.name
        for entry in spark.catalog.listTables(namespace)
        if not entry.isTemporary
    }
    assert table_names == set(ROWS)
    assert to_multiset(spark.table(f"{namespace}.departments")) == to_multiset(
        ROWS["departments"]
    )
    with pytest.raises(PySparkException, match="EXCEED_LIMIT_LENGTH"):
        spark.sql(f"INSERT INTO {namespace}.departments VALUES (8, repeat('x', 51))")


def test_duplicate_key_fails_build_before_any_change(spark, inputs, namespace, output):
    inputs["departments"] = table(spark, DEPARTMENTS, [(1, "Fleet"), (1, "Water")])
    with pytest.raises(ConstraintError, match="department_id 1"):
        staff.build_database(inputs, namespace, output)
    assert get_latest_release(spark, output) is None
    assert not spark.catalog.databaseExists(namespace)


def test_namespace_with_managed_tables_is_not_replaced(
    spark, inputs, namespace, output
):
    spark.sql(f"CREATE DATABASE {namespace}")
    spark.range(3).write.saveAsTable(f"{namespace}.precious")
    with pytest.raises(ValueError, match="precious"):
        staff.build_database(inputs, namespace, output)
    assert spark.table(f"{namespace}.precious").count() == 3


@pytest.mark.parametrize(
    ("existing", "next_id"), [([], 1), ([(-4, "Old")], 1), ([(7, "Water")], 8)]
)
def test_department_ids_auto_increment_from_max_positive_id(
    spark, output, existing, next_id
):
    publish(output, departments=table(spark, DEPARTMENTS, existing))
    release = staff.append_departments(spark, ["Zoo", "Water"], output)
    new_rows = [(next_id, "Zoo"), (next_id + 1, "Water")]
    assert to_multiset(release.read("departments")) == to_multiset(existing + new_rows)


@pytest.mark.parametrize("name", [None, "x" * 51])
def test_invalid_department_name_fails_entire_append(spark, inputs, output, name):
    initial_release = publish(output, **inputs)
    with pytest.raises(ConstraintError, match="department_name"):
        staff.append_departments(spark, ["Zoo", name], output)
    assert get_latest_release(spark, output).name == initial_release.name


def test_updates_and_purge_are_idempotent(spark, inputs, output):
    updates_df = table(
        spark, DEMOGRAPHIC_UPDATES, [(2, NOON, 1, 61, None), (1, NOON, 1, 30, None)]
    )
    publish(output, **inputs)
    for _ in range(2):
        demographics_df = staff.apply_updates(updates_df, output).read(
            "employee_demographics"
        )
        assert dict(demographics_df.select("employee_id", "age").collect()) == {
            1: 61,
            2: 60,
            3: None,
        }
    for _ in range(2):
        demographics_df = staff.purge_retirees(spark, output).read(
            "employee_demographics"
        )
        assert [row.employee_id for row in demographics_df.collect()] == [3]


def test_each_command_preserves_earlier_changes_in_all_tables(
    spark, tmp_path, namespace, output
):
    ana = (1, "Ana", "Doe", 30, "Female", None)
    bo = (2, "Bo", "Poe", 60, "Male", None)
    salary_row = (2, "Bo", "Poe", "Aide", 10, 1)
    new_salary_row = (5, "Eve", "Roe", "Clerk", 20, 1)
    raw_tables = {
        "employee_demographics": [ana, bo],
        "employee_salary": [salary_row],
        "departments": [(1, "Fleet")],
        "salary_inserts": [
            (1, NOON, *new_salary_row),
            (1, NOON, *new_salary_row),
            (2, NOON, *salary_row),
        ],
        "demographic_updates": [(1, NOON, 2, 40, None), (2, NOON, 5, 25, None)],
    }
    folder = write_tables(tmp_path / "in", raw_tables)
    expected = {name: raw_tables[name] for name in staff.STAFF_TABLES}

    def run_and_verify(command, *options, **expected_changes):
        main([command, folder, "--output", output, *options])
        expected.update(expected_changes)
        for name, rows in expected.items():
            actual_dfs = spark.table(f"{namespace}.{name}"), read_published(
                spark, output, name
            )
            assert [(to_multiset(df), df.columns) for df in actual_dfs] == [
                (to_multiset(rows), TABLES[name].names)
            ] * 2

    def with_eve(age=None, gender=None):
        return {"employee_demographics": [ana, (5, "Eve", "Roe", age, gender, None)]}

    run_and_verify("build_staff_database", "--namespace", namespace)
    run_and_verify(
        "append_departments", "--names", "Zoo", departments=[(1, "Fleet"), (2, "Zoo")]
    )
    run_and_verify("purge_retirees", employee_demographics=[ana])
    run_and_verify(
        "hire_employees", **with_eve(), employee_salary=[salary_row, new_salary_row]
    )
    run_and_verify("apply_demographic_updates", **with_eve(25))
    spark.sql(f"DROP TABLE {namespace}.departments")
    options = "--where", "first_name=ÉVE", "age=25", "--values", "gender=Other"
    run_and_verify("update_staff_where", *options, **with_eve(25, "Other"))
    rejected_df = read_published(spark, output, "insert_quarantine").select(
        "insert_id", "reason"
    )
    assert rejected_df.collect() == [(2, "employee_id duplicate_key")]


def test_hire_interrupted_before_publish_leaves_tables_unchanged(
    spark, small_folder, namespace, output, monkeypatch
):
    def get_row_counts():
        return [
            spark.table(f"{namespace}.{name}").count() for name in staff.STAFF_TABLES
        ]

    def fail_publish(*_, **__):
        raise InterruptedError

    staff_changes.build_staff_database(spark, small_folder, output, namespace)
    counts_before = get_row_counts()
    monkeypatch.setattr(Release, "publish", fail_publish)
    with pytest.raises(InterruptedError):
        staff_changes.hire_employees(spark, small_folder, output)
    assert (
        get_row_counts() == counts_before
        and get_latest_release(spark, output).number == 1
    )


@pytest.mark.parametrize(
    "values",
    [
        {"age": "old"},
        {"age": 64.5},
        {"age": 2**31},
        {"birth_date": "1960"},
        {"gender": "x" * 11},
        {"employee_id": None},
        {"employee_id": 2},
    ],
    ids=str,
)
def test_update_rejects_type_and_constraint_violations(spark, inputs, output, values):
    publish(output, employee_demographics=inputs["employee_demographics"])
    with pytest.raises(ConstraintError, match=next(iter(values))):
        staff.update_where(
            spark, "employee_demographics", F.expr("age = 59"), values, output
        )
    assert get_latest_release(spark, output).number == 1


def test_update_skips_rows_where_condition_is_null(spark, inputs, output):
    publish(output, **inputs)
    values = {"age": None, "birth_date": date(1960, 8, 24)}
    release = staff.update_where(
        spark, "employee_demographics", F.expr("age < 60"), values, output
    )
    updated_row = (1, "é" * 50, None, None, "Female", date(1960, 8, 24))
    expected = [updated_row, *ROWS["employee_demographics"][1:]]
    assert to_multiset(release.read("employee_demographics")) == to_multiset(expected)


def test_session_table_accepts_inserts_and_rejects_rows_over_max_length(spark):
    schema = StructType.fromDDL("name string, n long")
    constraints = Constraints(max_length={"name": 3})
    visitors = SessionTable(spark, "visitors", schema, constraints)
    assert spark.table("visitors").collect() == []
    names = [("😀😀😀",), ("abc ",), ("",), (None,), ("",)]
    rejected_df = visitors.insert(table(spark, "name string", names))
    assert rejected_df.collect() == [("abc ", None, "name too_long")]
    assert visitors.insert(table(spark, "n int, name string", [(1, "Bo")])).isEmpty()
    expected = [("😀😀😀", None), ("", None), (None, None), ("", None), ("Bo", 1)]
    assert to_multiset(spark.sql("SELECT * FROM visitors")) == to_multiset(expected)
    assert not spark.newSession().catalog.tableExists("visitors")


def test_saved_queries_can_be_called_from_sql_and_redefined(spark, inputs):
    routines.define_salary_routines(inputs["employee_salary"])
    row_counts = {
        threshold: df.count()
        for threshold, df in routines.get_salaries_by_threshold(spark).items()
    }
    assert row_counts == {50_000: 2, 10_000: 3}
    assert spark.sql("SELECT * FROM salary_of(3)").collect() == [("Cy", "Roe", None)]
    assert routines.salary_of(spark, 1).count() == 2
    assert routines.salary_of(spark, 2**40).isEmpty()
    assert routines.salary_of(spark, None).isEmpty()

    routines.materialize_large_salaries(spark, "kept")
    routines.define_salary_routines(table(spark, EMPLOYEE_SALARY, []))
    assert spark.table("large_salaries").isEmpty()
    assert spark.table("kept").count() == 2
    assert not spark.newSession().catalog.tableExists("kept")
