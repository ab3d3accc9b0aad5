"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from tests.support import to_multiset
from tidyforce.cli import main
from tidyforce.operators.constraints import ConstraintError
from tidyforce.queries import all_queries
from tidyforce.queries.staff import distinct_genders
from tidyforce.sources.releases import read_published


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(all_queries()) <= set(capsys.readouterr().out.split())


def test_report_accepts_parameters_and_publishes_result(
    spark, small_folder, output, capsys
):
    main(["staff_born_in_year", small_folder, "--year", "1990", "--output", output])
    assert "age_in_ten_years" in capsys.readouterr().out
    published_rows = read_published(spark, output, "result").collect()
    assert {row.birth_date.year for row in published_rows} == {1990}


def test_job_appends_to_previously_published_table(spark, small_folder, output):
    main(
        [
            "append_departments",
            small_folder,
            "--output",
            output,
            "--names",
            "Zoo",
            "Mint",
        ]
    )
    main(["append_departments", small_folder, "--output", output, "--names", "Docks"])
    names = [
        row[1] for row in sorted(read_published(spark, output, "departments").collect())
    ]
    assert names[-3:] == ["Zoo", "Mint", "Docks"]


def test_strict_flag_enables_strict_mode(spark, awkward_folder):
    with pytest.raises(ConstraintError):
        main(["retype_feed_atomically", awkward_folder, "--strict"])


def test_imports_csv_files_from_folder(spark, tmp_path, output):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "one.csv").write_text("stage,company\nSeed,Acme\n")
    main(["import_csv_files", str(tmp_path / "in"), "--any-layout", "--output", output])
    assert read_published(spark, output, "records").first().company == "Acme"


def test_sql_command_registers_tables_and_match_key_function(
    spark, awkward_folder, output
):
    statement = (
        "SELECT min(gender) FROM employee_demographics GROUP BY match_key(gender)"
    )
    main(["sql", awkward_folder, statement, "--output", output])
    genders = distinct_genders(spark, awkward_folder)
    assert to_multiset(read_published(spark, output, "result")) == to_multiset(genders)
