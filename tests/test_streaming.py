"""Tests for streaming jobs across micro-batches, with late data, duplicates, failures and replays."""

from __future__ import annotations

import os
import random
import re
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from tests import awkward_tables
from tests.support import (
    assert_matches_sql,
    to_multiset,
    get_executed_plan,
    run_duckdb_query,
    table,
    write_parquet_file,
    write_tables,
)
from tidyforce.queries import streams, streams_sql
from tidyforce.schemas import TABLES
from tidyforce.session import using
from tidyforce.sources.releases import Release, get_latest_release, create_release
from tidyforce.sources.tables import read_table, stream_table
from tidyforce.streaming import staff
from tidyforce.streaming.tables import (
    BUCKETS_SETTING,
    SMALL_CHANGES_SETTING,
    Change,
    LiveTables,
    TableSpec,
)

STREAMED_TABLES = {
    "stream_clean_feeds": ["layoff_feed_a", "layoff_feed_b"],
    "stream_dedup_records": ["layoff_records"],
    "stream_monthly_layoffs": ["layoff_records"],
    "stream_propagate_hires": ["salary_inserts"],
    "stream_retention_purge": ["demographic_updates"],
    "stream_staff_lifecycle": ["salary_inserts", "demographic_updates"],
}


class FileStreamSource:
    """A folder of input tables that simulates a stream by adding one Parquet file at a time."""

    def __init__(self, path, **tables):
        self.path = path
        self.folder = write_tables(path, tables)
        self.deliveries = 0

    def deliver(self, table_name, rows):
        self.deliveries += 1
        file = (
            self.path / f"{table_name}.parquet" / f"delivery-{self.deliveries}.parquet"
        )
        write_parquet_file(file, TABLES[table_name], rows)
        return file


def make_timestamp(day):
    return datetime(2026, 1, day)


def make_failing_commit(fail_after_commit):
    """Return a ``commit`` that fails the query just before or just after a batch is published."""
    original_commit = LiveTables.commit

    def failing_commit(*args):
        if fail_after_commit:
            original_commit(*args)
        raise InterruptedError

    return failing_commit


@pytest.fixture
def recleaned(monkeypatch):
    """Capture the layoff rows written or deleted by the latest batch."""
    original_commit = LiveTables.commit
    changed_rows = []

    def commit_spy(tables, batch_id, changes):
        changed_rows[:] = [
            row for df in changes["layoffs"] if df is not None for row in df.collect()
        ]
        original_commit(tables, batch_id, changes)

    monkeypatch.setattr(LiveTables, "commit", commit_spy)
    return changed_rows


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each table's latest write."""
    original_write, plans = Release.write, {}

    def write_spy(release, *args, **tables):
        plans.update({name: get_executed_plan(df) for name, df in tables.items()})
        return original_write(release, *args, **tables)

    monkeypatch.setattr(Release, "write", write_spy)
    return plans


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_output_matches_sql_after_each_batch_despite_commit_failures(
    spark, tmp_path, output, monkeypatch, name
):
    query = getattr(streams, name)
    sql = getattr(streams_sql, name.upper())
    rng = random.Random(7)
    tables = awkward_tables.generate_tables(seed=2)
    streamed_rows = {
        table_name: tables.pop(table_name) for table_name in STREAMED_TABLES[name]
    }
    for rows in streamed_rows.values():
        rng.shuffle(rows)
    source = FileStreamSource(tmp_path / "in", **tables)

    with using(spark, {SMALL_CHANGES_SETTING: "3"}):
        for batch_id, failing_commit in enumerate(
            [None, make_failing_commit(False), make_failing_commit(True), None, None]
        ):
            for table_name, rows in streamed_rows.items():
                source.deliver(table_name, rows[batch_id::5])
            if failing_commit:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(LiveTables, "commit", failing_commit)
                    query(spark, source.folder, output)
            assert_matches_sql(query(spark, source.folder, output), source.folder, sql)

    live_tables = LiveTables.open(spark, output)
    assert live_tables.batch_id == 4
    if "salary_inserts" in streamed_rows:
        accepted_ids = run_duckdb_query(source.folder, streams_sql.ACCEPTED_INSERTS)[
            "insert_id"
        ].to_pylist()
        rejected_rows = {
            row for row in streamed_rows["salary_inserts"] if row[0] not in accepted_ids
        }
        assert to_multiset(
            live_tables.read("quarantine").drop("reason")
        ) == to_multiset(rejected_rows)


@pytest.mark.usefixtures("as_if_large")
def test_all_jobs_process_backlog_concurrently_with_hot_keys(
    spark, awkward_folder, output
):
    def process_backlog(name):
        job_output = f"{output}/{name}"
        result_df = getattr(streams, name)(
            spark, awkward_folder, job_output, files_per_batch=1
        )
        assert_matches_sql(
            result_df, awkward_folder, getattr(streams_sql, name.upper())
        )
        return LiveTables.open(spark, job_output).batch_id

    with ThreadPoolExecutor(len(STREAMED_TABLES)) as pool:
        assert set(pool.map(process_backlog, STREAMED_TABLES)) == {2}


def test_late_insert_supersedes_accepted_insert_and_applies_skipped_update(
    spark, tmp_path, output
):
    source = FileStreamSource(tmp_path / "in")

    def run_and_collect():
        result_df = streams.stream_staff_lifecycle(spark, source.folder, output)
        return result_df.select("first_name", "has_demographics", "age").collect()

    source.deliver(
        "demographic_updates",
        [(1, make_timestamp(2), 7, 64, None), (2, make_timestamp(5), 7, 40, None)],
    )
    assert run_and_collect() == []
    source.deliver(
        "salary_inserts", [(2, make_timestamp(3), 7, "Second", "Roe", None, 1, None)]
    )
    assert run_and_collect() == [("Second", True, 40)]
    source.deliver(
        "salary_inserts", [(1, make_timestamp(1), 7, "First", "Roe", None, 1, None)]
    )
    assert run_and_collect() == [("First", False, None)]
    quarantine_df = LiveTables.open(spark, output).read("quarantine")
    assert quarantine_df.select("insert_id", "reason").collect() == [
        (2, "employee_id duplicate_key")
    ]


def test_late_report_restores_dropped_row_and_reprocesses_only_its_company(
    spark, tmp_path, output, recleaned
):
    def make_report(company, location, total_laid_off, raw_date="1/2/2023"):
        return (
            company,
            location,
            "Food",
            total_laid_off,
            None,
            raw_date,
            "Seed",
            "Peru",
            None,
        )

    initial_rows = [
        make_report("Acme", "Lima", None),
        make_report("Bolt", "Pisa", 5),
        make_report("Cog", "", 1, "soon"),
    ]
    source = FileStreamSource(tmp_path / "in", layoff_feed_a=initial_rows)
    assert streams.stream_clean_feeds(spark, source.folder, output).count() == 1
    source.deliver("layoff_feed_a", [make_report(" ACME", "Cusco", 9)])
    cleaned_df = streams.stream_clean_feeds(spark, source.folder, output)
    counts_df = cleaned_df.select("location", "total_laid_off")
    assert dict(counts_df.collect()) == {"Lima": 9, "Cusco": 9, "Pisa": 5}
    assert {row.company for row in recleaned} == {"Acme", "ACME"}
    assert LiveTables.open(spark, output).read("quarantine").count() == 1


def test_company_is_fully_reprocessed_only_when_industry_fill_value_changes(
    spark, tmp_path, output, recleaned
):
    source = FileStreamSource(tmp_path / "in")

    def process_batch(industry_by_day):
        """Run a batch and return the first day's filled industry and the rewritten days."""
        rows = [
            ("Acme", "", industry, 5, "", f"1/{day}/2023", "", "", 1)
            for day, industry in industry_by_day.items()
        ]
        source.deliver("layoff_feed_a", rows)
        cleaned_df = streams.stream_clean_feeds(spark, source.folder, output)
        assert_matches_sql(cleaned_df, source.folder, streams_sql.STREAM_CLEAN_FEEDS)
        filled_industry = cleaned_df.orderBy("layoff_date").first().industry
        return filled_industry, {row.layoff_date.day for row in recleaned}

    process_batch({1: None, 2: "food"})
    assert process_batch({3: "Art"}) == ("food", {2, 3})
    assert process_batch({4: None}) == ("food", {2, 4})
    # A duplicate that sorts lower ("Food" < "food") replaces the source row, lowering the fill value.
    assert process_batch({2: "Food"}) == ("Food", {1, 2, 3, 4})
    assert process_batch({5: "Media"}) == ("Media", {1, 2, 3, 4, 5})


@pytest.mark.parametrize(
    "threshold", ["10MB", "-1"], ids=["small_fixes", "large_fixes"]
)
def test_initial_offers_and_layoffs_share_one_shuffle_by_company(
    spark, awkward_folder, output, written_plans, threshold
):
    persisted_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    with using(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        streams.stream_clean_feeds(spark, awkward_folder, output)
    for name in ("offers", "layoffs"):
        downstream_plan, _, cached_plan = written_plans[name].partition(
            "InMemoryRelation"
        )
        assert re.findall(r"Exchange \w+\((\w+)", downstream_plan) == ["_bucket"]
        assert "StorageLevel(disk, 1 replicas)" in cached_plan
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_before


@pytest.mark.usefixtures("at_any_size")
def test_offers_use_only_valid_deduplicated_rows_and_include_null_keys(
    spark, tmp_path, output
):
    # The companies are fictional, and one date is intentionally malformed.
    def make_report(company, industry, raw_date="1/2/2023", funds=None):
        return (company, None, industry, 5, None, raw_date, None, None, funds)

    rows = [
        *[make_report("Acme", "food")] * 5,
        make_report("ÁCME", "Food", funds=1),
        make_report(" Acme", "Art"),
        make_report("Acme", "Media", "soon"),
        make_report("Acme", "", None),
        make_report("", "Crypto Coins"),
        make_report(None, "Art"),
        (None,) * 9,
    ]
    source = FileStreamSource(tmp_path / "in", layoff_feed_a=rows)
    cleaned_df = streams.stream_clean_feeds(spark, source.folder, output)
    assert_matches_sql(cleaned_df, source.folder, streams_sql.STREAM_CLEAN_FEEDS)
    layoff_date = date(2023, 1, 2)
    assert to_multiset(LiveTables.open(spark, output).read("offers")) == to_multiset(
        [
            ("acme", layoff_date, "acme", "Food"),
            ("acme", None, "acme", None),
            ("", layoff_date, "", "Crypto"),
            (None, layoff_date, None, "Art"),
            (None, None, None, None),
        ]
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("buckets", "shuffles"), [(8, 1), (16, 1), (5, 2)])
def test_deduplication_writes_one_file_per_bucket_without_state_store(
    spark, tmp_path, output, written_plans, buckets, shuffles
):
    source = FileStreamSource(tmp_path / "in")
    with using(spark, {BUCKETS_SETTING: str(buckets)}):
        for funds in (1, 2):
            source.deliver(
                "layoff_records",
                [(f"Firm {n}", *[None] * 7, funds) for n in range(400)],
            )
            deduped_df = streams.stream_dedup_records(spark, source.folder, output)
            assert to_multiset(deduped_df.select("funds_raised_millions")) == {
                (funds,): 400
            }
            assert (
                len(deduped_df.inputFiles())
                == len(get_bucket_ids(deduped_df.inputFiles()))
                == buckets
            )
            assert written_plans["layoffs"].count("Exchange") == shuffles
    assert not Path(output, "checkpoint", "state").exists()


@pytest.mark.usefixtures("at_any_size")
def test_late_reports_are_deduplicated_against_their_own_buckets_only(
    spark, tmp_path, output
):
    # The companies are fictional.
    def make_report(company, fraction=None, funds=None):
        return (company, None, None, None, fraction, None, None, None, funds)

    unrelated_rows = [make_report(f"Firm {n}") for n in range(100)]
    initial_rows = [
        make_report(None),
        make_report(None),
        make_report(""),
        make_report("Ácme", funds=5),
    ]
    source = FileStreamSource(
        tmp_path / "in", layoff_records=unrelated_rows + initial_rows
    )
    files = set(streams.stream_dedup_records(spark, source.folder, output).inputFiles())
    lower_ranked = make_report("acme")
    tied = make_report("ACME", funds=5)
    higher_ranked = make_report(None, Decimal(0))
    for late_rows in ([], [lower_ranked], [tied, tied], [higher_ranked]):
        source.deliver("layoff_records", late_rows)
        deduped_df = streams.stream_dedup_records(spark, source.folder, output)
        assert_matches_sql(deduped_df, source.folder, streams_sql.STREAM_DEDUP_RECORDS)
        files_before = files
        files = set(deduped_df.inputFiles())
        assert len(get_bucket_ids(files - files_before)) == len(set(late_rows))
    assert to_multiset(deduped_df) == to_multiset(
        [*unrelated_rows, make_report(""), tied, higher_ranked]
    )


def test_small_batch_shuffles_only_stored_reports_with_matching_keys(
    spark, tmp_path, output, written_plans
):
    source = FileStreamSource(
        tmp_path / "in", layoff_records=[(f"Firm {n}", *[None] * 8) for n in range(99)]
    )
    streams.stream_dedup_records(spark, source.folder, output)
    source.deliver("layoff_records", [("FIRM 7", *[None] * 8)])
    assert streams.stream_dedup_records(spark, source.folder, output).count() == 99
    _, pre_shuffle_plan = written_plans["layoffs"].split("Exchange hashpartitioning")
    assert re.search("BroadcastHashJoin .* LeftSemi", pre_shuffle_plan)


def test_file_with_old_modification_time_is_processed(spark, tmp_path, output):
    source = FileStreamSource(tmp_path / "in")
    assert streams.stream_dedup_records(spark, source.folder, output).isEmpty()
    os.utime(source.deliver("layoff_records", [("Acme", *[None] * 8)]), (1e9, 1e9))
    assert streams.stream_dedup_records(spark, source.folder, output).count() == 1


def test_stream_table_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="layoff_records"):
        stream_table(spark, str(tmp_path), "layoff_records")


def test_long_running_job_purges_at_startup_and_on_each_trigger(
    spark, tmp_path, output
):
    employees = [
        (n, "Ana", "Roe", age, None, None) for n, age in enumerate([60, 59, None])
    ]
    source = FileStreamSource(tmp_path / "in", employee_demographics=employees)

    def read_ages():
        return {
            row.age
            for row in LiveTables.open(spark, output).read("demographics").collect()
        }

    updates_df = stream_table(
        spark, source.folder, "demographic_updates", files_per_batch=3
    )
    demographics_df = read_table(spark, source.folder, "employee_demographics")
    query = staff.purge_retirees(updates_df, demographics_df, output, every="1 second")
    try:
        assert read_ages() == {59, None}
        query.processAllAvailable()
        source.deliver(
            "demographic_updates",
            [(1, make_timestamp(1), 1, 60, None), (2, make_timestamp(2), 1, 30, None)],
        )
        query.processAllAvailable()
        assert read_ages() == {None}
    finally:
        query.stop()


def test_rejects_checkpoint_that_does_not_match_tables(spark, tmp_path, output):
    months_spec = TableSpec(StructType.fromDDL("layoff_month string"))
    LiveTables.resume_or_start(spark, output, {"months": months_spec}).commit(5, {})
    with pytest.raises(StreamingQueryException, match="batch 0 does not follow 5"):
        streams.stream_monthly_layoffs(
            spark, FileStreamSource(tmp_path / "in").folder, output
        )


def test_jobs_leave_session_config_unchanged(spark, empty_folder):
    keys = [
        "spark.sql.shuffle.partitions",
        "spark.sql.streaming.stateStore.providerClass",
    ]
    original_values = list(map(spark.conf.get, keys))
    streams.stream_monthly_layoffs(spark, empty_folder)
    streams.stream_dedup_records(spark, empty_folder)
    assert list(map(spark.conf.get, keys)) == original_values


@pytest.mark.parametrize("small_changes", ["2", "100"])
def test_changes_replace_and_delete_all_rows_with_matching_keys(
    spark, output, small_changes
):
    def make_df(*rows):
        return table(spark, "k string, n int", rows)

    initial_df = make_df(("a", 1), ("A", 2), ("b", 3), (None, 4))
    live_tables = LiveTables.resume_or_start(
        spark, output, {"t": TableSpec(initial_df, ["k"])}
    )
    steps = [
        (Change(make_df(("á", 5))), [("á", 5), ("b", 3), (None, 4)]),
        (Change(make_df(), removed=make_df(("a", 0), (None, 0))), [("b", 3)]),
        (
            Change(make_df(("a", 6), ("a", 6)), removed=make_df(("a", 0))),
            [("a", 6), ("a", 6), ("b", 3)],
        ),
    ]
    with using(spark, {SMALL_CHANGES_SETTING: small_changes}):
        for batch_id, (change, expected) in enumerate(steps):
            live_tables.commit(batch_id, {"t": change})
            assert to_multiset(LiveTables.open(spark, output).read("t")) == to_multiset(
                expected
            )


def test_only_unreferenced_releases_are_superseded(spark, output):
    specs = {"fixed": TableSpec(spark.range(1)), "growing": TableSpec(spark.range(1))}
    live_tables = LiveTables.resume_or_start(spark, output, specs)
    release_folders = []
    with using(spark, {SMALL_CHANGES_SETTING: "3"}):
        for batch_id in range(4):
            live_tables.commit(batch_id, {"growing": Change(spark.range(1))})
            release_folders.append(f"{output}/{get_latest_release(spark, output).name}")
    assert live_tables.read("growing").count() == 5
    assert live_tables.superseded_folders() == release_folders[:2]


def get_bucket_ids(files):
    return {re.search(r"_bucket=(\d+)", file)[1] for file in files}


def test_commit_rewrites_only_affected_buckets_and_leaves_no_stale_rows(spark, output):
    def with_note(ids_df):
        return ids_df.selectExpr("id", "sha2(string(id), 256) AS note")

    live_tables = LiveTables.resume_or_start(
        spark, output, {"t": TableSpec(with_note(spark.range(800)), ["id"])}
    )
    assert len(get_bucket_ids(live_tables.read("t").inputFiles())) == 8
    steps = [
        (0, Change(with_note(spark.range(1))), 800),
        (
            7,
            Change(with_note(spark.range(500)).selectExpr("7L AS id", "note")),
            799 + 500,
        ),
        (7, Change(with_note(spark.range(0)), removed=spark.range(7, 8)), 799),
    ]
    for batch_id, (key, change, expected_count) in enumerate(steps):
        files_before = set(live_tables.read("t").inputFiles())
        live_tables.commit(batch_id, {"t": change})
        files_after = set(live_tables.read("t").inputFiles())
        affected_buckets = set(
            map(str, live_tables.buckets_of("t", spark.range(key, key + 1)))
        )
        assert (
            get_bucket_ids(files_before - files_after)
            == get_bucket_ids(files_after - files_before)
            == affected_buckets
        )
        parquet_df = spark.read.parquet(*files_after)
        assert parquet_df.columns == ["id", "note"]
        assert parquet_df.count() == live_tables.read("t").count() == expected_count


def test_rejects_incompatible_table_format(spark, output):
    create_release(spark, output).publish(batch_id=0, tables={})
    with pytest.raises(ValueError, match="another format"):
        LiveTables.open(spark, output)


def test_append_only_table_compacts_only_small_files(spark, output, monkeypatch):
    monkeypatch.setattr("tidyforce.streaming.tables.SMALL_CHANGE_BYTES", 10_000)
    live_tables = LiveTables.resume_or_start(
        spark, output, {"log": TableSpec(spark.range(100))}
    )
    live_tables.commit(0, {"log": Change(spark.range(50_000))})
    base_files = set(live_tables.read("log").inputFiles())
    with using(spark, {SMALL_CHANGES_SETTING: "2"}):
        for batch_id in range(1, 5):
            live_tables.commit(batch_id, {"log": Change(spark.range(1))})
            files = set(live_tables.read("log").inputFiles())
            assert base_files < files and len(files) == len(base_files) + 1
    assert live_tables.read("log").count() == 50_104


@pytest.mark.parametrize(
    ("name", "streamed", "row", "most_buckets"),
    [
        (
            "stream_staff_lifecycle",
            "demographic_updates",
            (1, make_timestamp(1), 7, 41, None),
            1,
        ),
        (
            "stream_clean_feeds",
            "layoff_feed_a",
            ("Giant", "", "", 6, "", "1/2/1950", "", "", 1),
            3,
        ),
    ],
)
def test_single_row_batch_reads_only_required_buckets(
    spark, tmp_path, output, monkeypatch, name, streamed, row, most_buckets
):
    source = FileStreamSource(
        tmp_path / "in",
        employee_demographics=[(n, "Ana", "Roe", 40, None, None) for n in range(100)],
        layoff_feed_a=[
            ("Giant", "", "Art", 5, "", f"1/2/19{n:02}", "", "", 1) for n in range(99)
        ],
    )
    getattr(streams, name)(spark, source.folder, output)
    source.deliver(streamed, [row])
    original_read, scanned_files = LiveTables.read, []

    def read_spy(tables, *args):
        df = original_read(tables, *args)
        scanned_files.extend(df.inputFiles() if tables.batch_id == 0 else [])
        return df

    monkeypatch.setattr(LiveTables, "read", read_spy)
    result_df = getattr(streams, name)(spark, source.folder, output)
    assert_matches_sql(result_df, source.folder, getattr(streams_sql, name.upper()))
    assert 0 < len(get_bucket_ids(scanned_files)) <= most_buckets
