"""Incremental cleaning: find the rows to reprocess when new rows arrive.

Every cleaning step is scoped to one event (a company's reports for one date), except that a missing
industry is imputed with the maximum across the company. Each cleaned event is therefore stored with
its *candidate* industry. New rows only require reprocessing their own events and the donor event
that holds the maximum candidate. A company's other events are reprocessed only if that maximum
changes.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from tidyforce.functions.parsing import parse_date
from tidyforce.functions.text import match_key
from tidyforce.operators.entities import ENTITY, entity_key
from tidyforce.operators.grouping import group_by_key
from tidyforce.operators.joins import lookup
from tidyforce.operators.keys import Exact
from tidyforce.operators.unions import union_with_label, union_all
from tidyforce.plans import cleaning, feeds
from tidyforce.plans.cleaning import LabelRules, CleaningState
from tidyforce.schemas import LAYOFF_DATE_COL, build_schema
from tidyforce.sources.workspace import checkpoint, store

_DAY = "_day"
EVENT_KEY = (ENTITY, _DAY)
CANDIDATES_SCHEMA = build_schema(
    **{ENTITY: StringType(), _DAY: DateType()},
    company=StringType(),
    industry=StringType(),
)

# Takes a DataFrame of keys and returns a superset of the stored rows that match them.
HistoryReader = Callable[[DataFrame], DataFrame]


class AffectedEvents(NamedTuple):
    """The raw ``rows`` to reprocess, and the new or changed industry candidates (``offers``)."""

    rows: DataFrame
    offers: DataFrame


def with_event_key(raw: DataFrame) -> DataFrame:
    """Add the ``EVENT_KEY`` columns to raw rows. Rows the merge treats as equal share a key."""
    return raw.withColumns(
        {ENTITY: entity_key("company"), _DAY: parse_date(match_key(LAYOFF_DATE_COL))}
    )


def find_affected_events(
    new_rows: DataFrame,
    read_history: HistoryReader,
    read_candidates: HistoryReader,
    corrections: DataFrame,
    rules: LabelRules,
) -> AffectedEvents:
    """Find the events that ``new_rows`` can change.

    Reads only the candidates of companies in ``new_rows`` and the history of affected events.
    A date correction links all of a company's dates, so they are always reprocessed together.
    """
    new_keys = store(new_rows.select(*EVENT_KEY).distinct())
    entities = new_keys.select(ENTITY)
    stored_candidates = checkpoint(_within(read_candidates(entities), entities))
    date_corrected_entities = (
        corrections.where(F.isnotnull(LAYOFF_DATE_COL))
        .select(entity_key("company").alias(ENTITY))
        .distinct()
    )
    affected_keys = store(
        new_keys.union(
            _within(stored_candidates, date_corrected_entities).select(*EVENT_KEY)
        ).distinct()
    )
    unchanged_candidates = _exclude_keys(stored_candidates, affected_keys)
    affected_rows = checkpoint(
        new_rows.unionByName(_within(read_history(affected_keys), affected_keys))
    )
    new_candidates = store(
        get_industry_candidates(
            clean_through_first_dedup(affected_rows, corrections, rules), rules
        )
    )

    donors = unchanged_candidates.groupBy(ENTITY, "company").agg(
        F.max_by(_DAY, "industry").alias(_DAY)
    )
    stale_events = _within(
        unchanged_candidates,
        store(
            _find_changed_entities(
                stored_candidates, unchanged_candidates.unionByName(new_candidates)
            )
        ),
    )
    additional_keys = store(
        _exclude_keys(
            donors.select(*EVENT_KEY).union(stale_events.select(*EVENT_KEY)),
            affected_keys,
        )
    )
    additional_rows = checkpoint(
        _within(read_history(additional_keys), additional_keys)
    )
    return AffectedEvents(affected_rows.unionByName(additional_rows), new_candidates)


def get_cleaned_keys(
    raw: DataFrame, corrections: DataFrame, rules: LabelRules
) -> DataFrame:
    """Return every (company, date) key under which the raw rows may have been stored."""
    reports = cleaning.apply_corrections(
        cleaning.standardize(feeds.typed(raw).rows, rules), corrections, rules
    )
    return reports.select(*cleaning.SAME_EVENT).distinct()


def clean_through_first_dedup(
    raw: DataFrame, corrections: DataFrame, rules: LabelRules
) -> CleaningState:
    """Clean raw rows through the first deduplication, after which industry candidates are final."""
    return cleaning.run_steps_through(
        raw.drop(*EVENT_KEY), corrections, rules, "deduplicated"
    )


def get_industry_candidates(
    deduplicated: CleaningState, rules: LabelRules
) -> DataFrame:
    """Return the maximum industry of each event that has a parseable row."""

    def aggregate_candidates(df: DataFrame) -> DataFrame:
        reports = cleaning.standardize(df, rules).withColumnRenamed(
            LAYOFF_DATE_COL, _DAY
        )
        # Including the entity in the key avoids a shuffle when rows are already partitioned by it.
        return group_by_key(
            reports, [ENTITY, "company", _DAY], industry=F.max("industry")
        )

    return union_all(
        aggregate_candidates(part.rows) for part in deduplicated.parts
    ).select(CANDIDATES_SCHEMA.names)


def _find_changed_entities(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return entities with a company whose maximum candidate industry has changed."""
    max_industries = (
        union_with_label("time", {"before": previous, "now": current})
        .groupBy(ENTITY, "company")
        .pivot("time", ["before", "now"])
        .agg(F.max("industry"))
    )
    return max_industries.where("before IS DISTINCT FROM now").select(ENTITY)


def _within(df: DataFrame, keys: DataFrame) -> DataFrame:
    return lookup(
        df, keys, list(map(Exact, keys.columns)), "left_semi", nulls_match=True
    )


def _exclude_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    return lookup(
        df, keys, list(map(Exact, keys.columns)), "left_anti", nulls_match=True
    )
