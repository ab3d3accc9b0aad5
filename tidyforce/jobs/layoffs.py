"""Batch jobs for layoff data. Each publishes its tables atomically and returns the release."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidyforce.operators.compare import have_same_rows
from tidyforce.operators.conform import conform, get_shared_columns
from tidyforce.operators.constraints import ConstraintError
from tidyforce.operators.dedup import keep_best
from tidyforce.operators.mutate import upsert
from tidyforce.plans import (
    cleaning,
    companies,
    count_model,
    feeds,
    industry_model,
    reports,
)
from tidyforce.plans.cleaning import DEFAULT_RULES, MEASURES, LabelRules
from tidyforce.plans.quality import summarize_table
from tidyforce.schemas import LAYOFF_DATE_COL, LAYOFF_FEED_A, LAYOFF_RECORDS
from tidyforce.sources.csv_files import parse_by_header, read_lines
from tidyforce.sources.releases import (
    Release,
    publish_table_updates,
    get_latest_release,
    create_release,
    publish,
)
from tidyforce.sources.tables import CLEANED_FOLDER
from tidyforce.sources.workspace import scratch_scope, store

# An incoming record updates the existing records that match it on these columns.
UPSERT_KEY = ("company", "location", LAYOFF_DATE_COL)

_STAGING_TABLES = ("staged_a", "staged_b", "staged_fixes")


def merge_feeds(feed_a: DataFrame, feed_b: DataFrame, output: str) -> Release:
    """Publish the feeds' distinct union as ``merged``, with staged inputs and ``quarantine``."""
    release, (feed_a, feed_b) = _stage_inputs(output, feed_a, feed_b)
    return release.write(
        merged=feeds.merged(feed_a, feed_b),
        quarantine=conform(feed_b, feed_a.schema).rejected,
    ).publish()


def cast_feed(feed: DataFrame, output: str, strict: bool = False) -> Release:
    """Cast a feed's layoff columns from strings to their schema types and publish as ``typed``.

    Unparseable rows go to ``quarantine``. If ``strict``, they fail the job instead.
    """
    shared_columns = get_shared_columns(feed.schema, LAYOFF_RECORDS)
    valid_df, rejected_df = feeds.typed(
        feed, StructType([LAYOFF_RECORDS[name] for name in shared_columns])
    )
    release = create_release(feed.sparkSession, output).write(
        typed=valid_df, quarantine=rejected_df
    )
    if strict:
        _require_empty_quarantine(release)
    return release.publish()


@scratch_scope()
def clean_feeds(
    feed_a: DataFrame,
    feed_b: DataFrame,
    fixes: DataFrame,
    output: str,
    rules: LabelRules = DEFAULT_RULES,
    run_id: str | None = None,
    strict: bool = False,
) -> Release:
    """Run the main cleaning job and publish ``layoffs``, with staged copies of the inputs.

    Unparseable rows go to ``quarantine``. If ``strict``, they fail the job instead.
    """
    release, (feed_a, feed_b, fixes) = _stage_inputs(output, feed_a, feed_b, fixes)
    release.write(
        layoffs=cleaning.clean(feeds.union_feeds(feed_a, feed_b), fixes, rules),
        quarantine=feeds.find_unparseable_reports(feed_a, feed_b),
    )
    if strict:
        _require_empty_quarantine(release)
    return release.publish(run_id=run_id)


@scratch_scope()
def clean_csv_folder(
    folder: str, fixes: DataFrame, output: str, line_end: str | None = None
) -> Release:
    """Recursively import a folder of CSV files in any layout and clean their rows.

    Publishes ``layoffs`` and the imported ``records``, plus ``rejected_files``, ``bad_lines`` and
    ``quarantine`` (unparseable rows), which each include the source file and rejection reason.
    """
    spark = fixes.sparkSession
    imported = parse_by_header(read_lines(spark, folder, line_end), LAYOFF_FEED_A.names)
    release = create_release(spark, output).write(**imported._asdict())
    records = release.read("records")
    return release.write(
        layoffs=cleaning.clean(store(conform(records, LAYOFF_FEED_A).rows), fixes),
        quarantine=conform(records, LAYOFF_RECORDS).rejected,
    ).publish()


@scratch_scope()
def rank_from_feeds(
    feed_a: DataFrame,
    feed_b: DataFrame,
    fixes: DataFrame,
    output: str,
    run_id: str | None = None,
) -> Release:
    """Clean the feeds into ``output/cleaned``, then publish ``top_companies`` to ``output/report``.

    If the previous run stopped between the two steps, its cleaned output is reused, provided that
    the feeds and fixes still contain the same rows and the ``run_id`` matches.
    """

    def rank_companies(layoffs: DataFrame) -> dict[str, DataFrame]:
        return {"top_companies": reports.top_companies(layoffs)}

    return _clean_and_report(
        (feed_a, feed_b, fixes), rank_companies, output, "report", run_id
    )


@scratch_scope()
def report_from_feeds(
    feed_a: DataFrame,
    feed_b: DataFrame,
    fixes: DataFrame,
    output: str,
    run_id: str | None = None,
) -> Release:
    """Clean the feeds into ``output/cleaned``, then publish the ten reports to ``output/reports``.

    Also publishes a data quality ``summary``. Interrupted runs resume as in ``rank_from_feeds``.
    """

    def build_reports_with_summary(layoffs: DataFrame) -> dict[str, DataFrame]:
        return {
            **reports.build_report_suite(layoffs),
            "summary": summarize_table(layoffs),
        }

    return _clean_and_report(
        (feed_a, feed_b, fixes), build_reports_with_summary, output, "reports", run_id
    )


@scratch_scope()
def upsert_feed(records: DataFrame, feed: DataFrame, output: str) -> Release:
    """Upsert an incremental feed into the existing records and publish the result as ``layoffs``.

    The target is ``layoffs`` in ``output``; ``records`` only seeds it if it does not exist yet.
    """
    if (
        latest_release := get_latest_release(feed.sparkSession, output)
    ) and "layoffs" in latest_release.schemas:
        records = latest_release.read("layoffs")
    valid_df, rejected_df = feeds.typed(feed, required=["company", LAYOFF_DATE_COL])
    deduplicated_df = store(keep_best(valid_df, UPSERT_KEY, MEASURES))
    merged_df = upsert(
        records.select(LAYOFF_RECORDS.names), deduplicated_df, UPSERT_KEY, MEASURES
    )
    return publish_table_updates(output, layoffs=merged_df, quarantine=rejected_df)


@scratch_scope()
def run_reports(layoffs: DataFrame, output: str) -> Release:
    """Publish the ten standard reports as separate tables."""
    return publish(output, **reports.build_report_suite(layoffs))


def extract_for_dashboards(layoffs: DataFrame, output: str) -> Release:
    """Publish the compact ``extract`` table used for dashboard rollups."""
    return publish(output, extract=reports.build_dashboard_extract(layoffs))


def build_company_table(layoffs: DataFrame, output: str) -> Release:
    """Publish ``companies`` with consecutive ids."""
    return publish(output, companies=companies.company_table(layoffs))


@scratch_scope()
def impute_counts(layoffs: DataFrame, output: str) -> Release:
    """Publish count ``estimates`` and their ``evaluation`` on held-out reports."""
    release = create_release(layoffs.sparkSession, output)
    release.write(estimates=count_model.estimate_counts(layoffs))
    return release.write(
        evaluation=count_model.evaluate(release.read("estimates"))
    ).publish()


@scratch_scope()
def impute_industries(layoffs: DataFrame, output: str) -> Release:
    """Publish industry ``predictions`` and their ``evaluation`` on held-out companies."""
    release = create_release(layoffs.sparkSession, output)
    release.write(predictions=industry_model.predict_industries(layoffs))
    return release.write(
        evaluation=industry_model.evaluate(release.read("predictions"))
    ).publish()


def _stage_inputs(output: str, *inputs: DataFrame) -> tuple[Release, list[DataFrame]]:
    """Snapshot both feeds and any fixes into a new release, so every pass reads the same rows."""
    get_shared_columns(inputs[1].schema, inputs[0].schema)
    staged_tables = dict(zip(_STAGING_TABLES, inputs))
    release = create_release(inputs[0].sparkSession, output).write(**staged_tables)
    return release, list(map(release.read, staged_tables))


def _clean_and_report(
    inputs: tuple[DataFrame, DataFrame, DataFrame],
    build_reports: Callable[[DataFrame], dict[str, DataFrame]],
    output: str,
    report_folder: str,
    run_id: str | None,
) -> Release:
    spark = inputs[0].sparkSession
    cleaning_root = f"{output}/{CLEANED_FOLDER}"
    report_root = f"{output}/{report_folder}"
    cleaned_release = get_latest_release(spark, cleaning_root)
    report_release = get_latest_release(spark, report_root)
    is_report_pending = cleaned_release and not (
        report_release and report_release.notes.get("source") == cleaned_release.name
    )
    if not (
        is_report_pending
        and cleaned_release.notes["run_id"] == run_id
        and _matches_staged_inputs(cleaned_release, inputs)
    ):
        cleaned_release = clean_feeds(*inputs, cleaning_root, run_id=run_id)
    release = create_release(spark, report_root).write(
        **build_reports(cleaned_release.read("layoffs"))
    )
    return release.publish(source=cleaned_release.name)


def _matches_staged_inputs(release: Release, inputs: tuple[DataFrame, ...]) -> bool:
    """Return whether the release staged exactly these inputs and has not been updated since."""
    return not release.carried and all(
        name in release.schemas and have_same_rows(release.read(name), df)
        for name, df in zip(_STAGING_TABLES, inputs)
    )


def _require_empty_quarantine(release: Release) -> None:
    if rejected_row := release.read("quarantine").first():
        raise ConstraintError(
            f"{rejected_row.reason}; see {release.path('quarantine')}"
        )
