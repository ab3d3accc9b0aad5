"""Streaming jobs that incrementally update the layoff tables as reports arrive.

Late reports are always accepted, so there are no watermarks. Each job produces the same table as
its batch equivalent, regardless of arrival order, batch sizes and restarts. Read the tables with
``LiveTables.open(spark, output)``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidyforce.operators.dedup import keep_best_streaming, keep_best
from tidyforce.operators.entities import ENTITY
from tidyforce.plans import cleaning, feeds, recleaning, reports
from tidyforce.schemas import LAYOFF_RECORDS
from tidyforce.sources.workspace import checkpoint
from tidyforce.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    union_streams,
    start_streaming_query,
    part,
)
from tidyforce.streaming.tables import (
    BUCKETS_SETTING,
    Change,
    LiveTables,
    Merge,
    TableSpec,
)

# With one row per month, a few state partitions and one bucket suffice for any cluster size.
_SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4", BUCKETS_SETTING: "1"}


def keep_clean(
    feed_a: DataFrame,
    feed_b: DataFrame,
    fixes: DataFrame,
    output: str,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
    rules: cleaning.LabelRules = cleaning.DEFAULT_RULES,
) -> StreamingQuery:
    """Incrementally clean two streaming feeds into the ``layoffs`` and ``quarantine`` tables.

    A new row can affect previously cleaned rows, so raw rows are retained in ``received`` and each
    batch reprocesses the affected events identified by ``plans.recleaning``. ``fixes`` and
    ``rules`` must not change for the lifetime of an ``output``.
    """

    def process_batch(batch_df: DataFrame, tables: LiveTables) -> dict[str, Change]:
        new_a = part(batch_df, "feed_a")
        new_b = part(batch_df, "feed_b")
        raw_df = checkpoint(recleaning.with_event_key(feeds.union_feeds(new_a, new_b)))
        changes = {
            "received": Change(raw_df),
            "quarantine": Change(feeds.find_unparseable_reports(new_a, new_b)),
        }
        if tables.batch_id < 0:
            deduped = recleaning.clean_through_first_dedup(raw_df, fixes, rules).held()
            candidates = recleaning.get_industry_candidates(deduped, rules)
            stale_keys = None
        else:
            readers = (
                partial(_read_buckets_for_keys, tables, name)
                for name in ("received", "offers")
            )
            raw_df, candidates = recleaning.find_affected_events(
                raw_df, *readers, fixes, rules
            )
            deduped = recleaning.clean_through_first_dedup(raw_df, fixes, rules)
            stale_keys = recleaning.get_cleaned_keys(raw_df, fixes, rules)
        cleaned_df = cleaning.clean(deduped, fixes, rules)
        return {
            **changes,
            "offers": Change(candidates),
            "layoffs": Change(cleaned_df, removed=stale_keys),
        }

    table_specs = {
        "layoffs": TableSpec(LAYOFF_RECORDS, cleaning.SAME_EVENT),
        "quarantine": TableSpec(feeds.find_unparseable_reports(feed_a, feed_b).schema),
        "received": TableSpec(
            recleaning.with_event_key(feed_a).schema, bucket_by=recleaning.EVENT_KEY
        ),
        "offers": TableSpec(
            recleaning.CANDIDATES_SCHEMA, recleaning.EVENT_KEY, bucket_by=[ENTITY]
        ),
    }
    return start_streaming_query(
        union_streams(feed_a=feed_a, feed_b=feed_b),
        table_specs,
        process_batch,
        output,
        every,
    )


def keep_best_reports(
    records: DataFrame, output: str, every: str | None = DEFAULT_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Deduplicate reports into ``layoffs``, keeping the highest-ranked report for each layoff.

    The query is stateless because the table already holds the best report so far. Each batch is
    deduplicated and then merged with the stored reports.
    """
    dedup_args = {"by": cleaning.SAME_LAYOFF, "highest": cleaning.BEST_OF_LAYOFF}

    def process_batch(batch_df: DataFrame, _: LiveTables) -> dict[str, Merge]:
        return {
            "layoffs": Merge(
                keep_best_streaming(batch_df, **dedup_args),
                partial(keep_best, **dedup_args),
            )
        }

    table_specs = {
        "layoffs": TableSpec(
            records.schema.toNullable(), cleaning.SAME_LAYOFF, grouped=True
        )
    }
    return start_streaming_query(records, table_specs, process_batch, output, every)


def keep_monthly_totals(
    records: DataFrame, output: str, every: str | None = DEFAULT_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Maintain each month's report count, total and running total in ``months``."""
    monthly_df = reports.aggregate_by_month(records)

    def process_batch(batch_df: DataFrame, _: LiveTables) -> dict[str, Change]:
        return {"months": Change(reports.with_running_total(batch_df))}

    table_specs = {
        "months": TableSpec(
            reports.with_running_total(monthly_df).schema, key=[reports.MONTH]
        )
    }
    return start_streaming_query(
        monthly_df,
        table_specs,
        process_batch,
        output,
        every,
        "complete",
        _SMALL_STATE_SETTINGS,
    )


def _read_buckets_for_keys(tables: LiveTables, name: str, keys: DataFrame) -> DataFrame:
    return tables.read(name, tables.buckets_of(name, keys))
