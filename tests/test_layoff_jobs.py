"""Tests for layoff job outputs, failure handling and resumption. The rows are synthetic."""

from __future__ import annotations

import json
from datetime import date

import pytest

from tests.support import to_multiset, records, table, write_tables
from tidyforce.cli import main
from tidyforce.jobs import layoffs
from tidyforce.operators.constraints import ConstraintError
from tidyforce.plans import cleaning, reports
from tidyforce.queries.cleaning import upsert_feed_into_records
from tidyforce.schemas import COMPANY_FIXES, LAYOFF_FEED_A
from tidyforce.sources.releases import get_latest_release, read_published


@pytest.fixture
def feed_a(spark):
    rows = [
        ("Acme", "Oslo", "Food", 10, "0.1", "1/2/2023", "Seed", "Norway", 5),
        ("Bolt", "Lima", "Media", 20, "15%", "1/2/2023", "Seed", "Peru", 5),
    ]
    return table(spark, LAYOFF_FEED_A, rows)


@pytest.fixture
def feed_b(spark):
    rows = [
        ("Cog", "Pisa, Non-U.S.", "30.0", "1/3/2023", "memo"),
        ("Dyn", "Pisa", "~200", "1/3/2023", "memo"),
        ("Eon", "Pisa", "40", "", "memo"),
    ]
    schema = "COMPANY string, location string, Total_Laid_Off string, layoff_date string, x string"
    return table(spark, schema, rows)


@pytest.fixture
def fixes(spark):
    return table(spark, COMPANY_FIXES, [])


def stop(*_):
    raise InterruptedError


def companies(df):
    return sorted(row[0] for row in df.select("company").collect())


def test_merge_stages_both_feeds_and_quarantines_invalid_counts(feed_a, feed_b, output):
    layoffs.merge_feeds(feed_a, feed_b, output)
    release = layoffs.merge_feeds(feed_a, feed_b, output)
    assert to_multiset(release.read("staged_a")) == to_multiset(feed_a)
    assert to_multiset(release.read("staged_b")) == to_multiset(feed_b)
    assert companies(release.read("merged")) == ["Acme", "Bolt", "Cog", "Eon"]
    assert release.read("quarantine").collect() == [
        ("Dyn", "Pisa", "~200", "1/3/2023", "memo", "unreadable total_laid_off")
    ]


def test_feeds_without_a_shared_column_fail_before_any_write(
    feed_a, feed_b, fixes, tmp_path
):
    with pytest.raises(ValueError, match="no column is shared"):
        layoffs.merge_feeds(feed_a, feed_b.select("x"), str(tmp_path))
    with pytest.raises(ValueError, match="no column is shared"):
        layoffs.clean_feeds(feed_a, feed_b.select("x"), fixes, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_strict_cast_failure_preserves_previous_release(spark, feed_b, output):
    release = layoffs.cast_feed(feed_b, output)
    assert companies(release.read("quarantine")) == ["Dyn"]
    with pytest.raises(ConstraintError, match="unreadable total_laid_off"):
        layoffs.cast_feed(feed_b.where("company != 'Cog'"), output, strict=True)
    assert companies(read_published(spark, output, "typed")) == ["Cog", "Eon"]
    layoffs.cast_feed(feed_b.where("company = 'Eon'"), output, strict=True)
    assert companies(read_published(spark, output, "typed")) == ["Eon"]


def test_strict_cleaning_publishes_nothing_on_invalid_row(
    spark, feed_a, feed_b, fixes, output
):
    with pytest.raises(ConstraintError, match="unreadable"):
        layoffs.clean_feeds(feed_a, feed_b, fixes, output, strict=True)
    assert get_latest_release(spark, output) is None


def test_cleaning_recovers_after_interruption(
    spark, feed_a, feed_b, fixes, output, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(cleaning, "clean", stop)
        layoffs.clean_feeds(feed_a, feed_b, fixes, output)
    assert get_latest_release(spark, output) is None

    release = layoffs.clean_feeds(feed_a, feed_b, fixes, output)
    assert companies(release.read("layoffs")) == ["Acme", "Cog", "Eon"]
    feed_a_row, feed_b_row = sorted(release.read("quarantine").collect())
    assert feed_a_row[:2] == ("layoff_feed_a", "unreadable percentage_laid_off")
    assert feed_b_row[:2] == ("layoff_feed_b", "unreadable total_laid_off")
    assert json.loads(feed_a_row.record)["percentage_laid_off"] == "15%"


@pytest.mark.parametrize(("second_run", "cleanings"), [("monday", 1), ("tuesday", 2)])
def test_ranking_reuses_cleaned_output_only_for_same_run_id(
    spark, feed_a, feed_b, fixes, output, monkeypatch, second_run, cleanings
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(reports, "top_companies", stop)
        layoffs.rank_from_feeds(feed_a, feed_b, fixes, output, "monday")
    release = layoffs.rank_from_feeds(feed_a, feed_b, fixes, output, second_run)
    assert get_latest_release(spark, f"{output}/cleaned").number == cleanings
    assert companies(release.read("top_companies")) == ["Acme", "Cog"]


@pytest.mark.parametrize(
    ("change", "cleanings", "ranked"),
    [
        ("nothing", 1, [("Cog", 2023), ("Acme", 2023)]),
        ("feed", 2, [("Acme", 2023)]),
        ("fixes", 2, [("Cog", 2020), ("Acme", 2023)]),
    ],
)
def test_run_without_id_resumes_only_if_feeds_and_fixes_are_unchanged(
    spark, feed_a, feed_b, fixes, output, monkeypatch, change, cleanings, ranked
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(reports, "top_companies", stop)
        layoffs.rank_from_feeds(feed_a, feed_b, fixes, output)
    feed_b = (
        feed_b.where("company != 'Cog'") if change == "feed" else feed_b.repartition(2)
    )
    if change == "fixes":
        fixes = table(
            spark, COMPANY_FIXES, [("Cog", None, None, date(2020, 1, 1), None)]
        )
    release = layoffs.rank_from_feeds(feed_a, feed_b, fixes, output)
    assert get_latest_release(spark, f"{output}/cleaned").number == cleanings
    assert to_multiset(
        release.read("top_companies").select("company", "layoff_year")
    ) == to_multiset(ranked)


def test_successive_upserts_preserve_earlier_inserts(spark, tmp_path, output):
    for name in ("Cog", "Dyn"):
        tables = {
            "layoff_records": [("Acme", *[None] * 8)],
            "layoff_feed_b": [(name, "Pisa", "5", "1/3/2023", *[None] * 7)],
        }
        upserted_df = upsert_feed_into_records(
            spark, write_tables(tmp_path / name, tables), output
        )
    outcomes = dict(upserted_df.select("company", "outcome").collect())
    assert outcomes == {"Acme": "unchanged", "Cog": "unchanged", "Dyn": "inserted"}


def test_csv_files_with_different_schemas_are_cleaned_together(
    spark, fixes, tmp_path, output
):
    files = {
        "a.csv": "company,total_laid_off,layoff_date\nAcme, 9.5 ,1/2/2023\nBolt,~5,\nCog\n",
        "b.csv": "LAYOFF_DATE,Industry,Company\n01/02/2023,Food,ACME\n",
        "c.csv": "colour\nred\n",
    }
    (folder := tmp_path / "in").mkdir()
    for name, content in files.items():
        (folder / name).write_text(content)
    fixes.write.parquet(str(tmp_path / "fixes"))

    def read_rows(table_name, *columns):
        return read_published(spark, output, table_name).select(*columns).collect()

    main(["clean_csv_files", str(folder), str(tmp_path / "fixes"), "--output", output])
    assert read_rows("layoffs", "company", "industry", "total_laid_off") == [
        ("ACME", "Food", 10)
    ]
    assert read_rows("quarantine", "file_name", "reason") == [
        ("a.csv", "unreadable total_laid_off")
    ]
    assert read_rows("bad_lines", "file_name", "reason") == [
        ("a.csv", "wrong number of fields")
    ]
    assert read_rows("rejected_files", "*") == [("c.csv", "header shares no column")]

    (folder / "b.csv").write_text(files["a.csv"])
    layoffs.clean_csv_folder(str(folder), fixes, output)
    assert read_rows("layoffs", "company", "industry", "total_laid_off") == [
        ("Acme", None, 10)
    ]


def test_ranking_reruns_cleaning_after_completed_run(feed_a, feed_b, fixes, output):
    layoffs.rank_from_feeds(feed_a, feed_b, fixes, output)
    release = layoffs.rank_from_feeds(feed_a, feed_b.limit(0), fixes, output)
    assert companies(release.read("top_companies")) == ["Acme"]


def test_upsert_feed_is_idempotent(spark, feed_b, output):
    existing_row = {
        "company": "COG",
        "location": "Pisa",
        "layoff_date": date(2023, 1, 3),
    }
    first_release = layoffs.upsert_feed(
        records(spark, existing_row, existing_row), feed_b, output
    )
    second_release = layoffs.upsert_feed(first_release.read("layoffs"), feed_b, output)
    for release, outcome in ((first_release, "updated"), (second_release, "unchanged")):
        upserted_df = release.read("layoffs").select(
            "company", "total_laid_off", "outcome"
        )
        assert upserted_df.collect() == [("COG", 30, outcome)] * 2
    assert dict(
        second_release.read("quarantine").select("company", "reason").collect()
    ) == {
        "Dyn": "unreadable total_laid_off",
        "Eon": "missing layoff_date",
    }


def test_rerun_replaces_all_ten_reports(spark, output):
    def run(count):
        report = {
            "company": "Acme",
            "total_laid_off": count,
            "layoff_date": date(2023, 1, 3),
        }
        return layoffs.run_reports(records(spark, report), output)

    run(1)
    assert len(run(2).schemas) == 10
    assert read_published(spark, output, "cumulative").collect() == [("2023-01", 2)]
    assert read_published(spark, output, "top_five").collect() == [
        ("Acme", None, 2023, 2, 1)
    ]
