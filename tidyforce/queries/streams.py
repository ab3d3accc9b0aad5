"""Entry points for running the streaming jobs on a folder of input tables.

By default, a job processes the available files and stops. Set ``every`` to a trigger interval such
as ``"30 seconds"`` to keep it running. Rerun with the same ``output`` to resume a stopped job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidyforce.plans.staff_changes import with_employment_status
from tidyforce.sources.tables import read_staff, read_table, stream_table
from tidyforce.sources.workspace import generate_scratch_path
from tidyforce.streaming import layoffs, staff
from tidyforce.streaming.tables import LiveTables

# Split a large backlog into micro-batches so an interruption loses at most one batch of work.
FILES_PER_BATCH = 10_000


def stream_clean_feeds(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the cleaned layoff table from both streaming feeds."""
    inputs = (
        stream_table(spark, folder, "layoff_feed_a", files_per_batch),
        stream_table(spark, folder, "layoff_feed_b", files_per_batch),
        read_table(spark, folder, "company_fixes"),
    )
    return _run_streaming_job(layoffs.keep_clean, inputs, output, every).read("layoffs")


def stream_dedup_records(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate a stream of reports, upserting the top-ranked report for each layoff event."""
    inputs = (stream_table(spark, folder, "layoff_records", files_per_batch),)
    return _run_streaming_job(layoffs.keep_best_reports, inputs, output, every).read(
        "layoffs"
    )


def stream_monthly_layoffs(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update monthly and running totals from a stream of reports."""
    inputs = (stream_table(spark, folder, "layoff_records", files_per_batch),)
    return _run_streaming_job(layoffs.keep_monthly_totals, inputs, output, every).read(
        "months"
    )


def stream_propagate_hires(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Propagate streaming salary inserts to the demographics table, rejecting duplicate IDs."""
    inputs = (
        stream_table(spark, folder, "salary_inserts", files_per_batch),
        read_table(spark, folder, "employee_demographics"),
    )
    return _run_streaming_job(staff.propagate_hires, inputs, output, every).read(
        "demographics"
    )


def stream_retention_purge(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Apply streaming demographic updates, continually purging employees aged 60 or over."""
    inputs = (
        stream_table(spark, folder, "demographic_updates", files_per_batch),
        read_table(spark, folder, "employee_demographics"),
    )
    return _run_streaming_job(staff.purge_retirees, inputs, output, every).read(
        "demographics"
    )


def stream_staff_lifecycle(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Process hires, updates and purges together and return salary rows with employment status."""
    inputs = (
        stream_table(spark, folder, "salary_inserts", files_per_batch),
        stream_table(spark, folder, "demographic_updates", files_per_batch),
        *read_staff(spark, folder),
    )
    tables = _run_streaming_job(staff.run_lifecycle, inputs, output, every)
    return with_employment_status(tables.read("salary"), tables.read("demographics"))


def _run_streaming_job(
    job: Callable[..., StreamingQuery],
    inputs: Sequence[DataFrame],
    output: str | None,
    every: str | None,
) -> LiveTables:
    spark = inputs[0].sparkSession
    output = output or generate_scratch_path(spark)
    job(*inputs, output, every).awaitTermination()
    return LiveTables.open(spark, output)
