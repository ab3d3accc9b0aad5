"""Cleaning steps for layoff reports and the end-to-end pipeline that runs them on the raw feeds."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidyforce.functions.text import is_null_or_empty
from tidyforce.operators import labels
from tidyforce.operators.compare import diff_by_key
from tidyforce.operators.entities import ENTITY, EntityGroups, Step, split_by_entity
from tidyforce.operators.fill import (
    Lookup,
    fill_from_lookup,
    fill_from_peers,
    fill_small_groups,
    override_from_lookup,
)
from tidyforce.operators.joins import lookup
from tidyforce.operators.unions import union_all
from tidyforce.plans import feeds
from tidyforce.schemas import (
    LAID_OFF_COUNT_COL,
    LAYOFF_DATE_COL,
    LAID_OFF_FRACTION_COL,
    FUNDS_RAISED_COL,
    LAYOFF_RECORDS,
)
from tidyforce.sources.workspace import persist_in_scope

# Deduplication key for reports. It excludes funds, which the sources revise over time.
SAME_REPORT = (
    "company",
    "location",
    "industry",
    LAID_OFF_COUNT_COL,
    LAID_OFF_FRACTION_COL,
    LAYOFF_DATE_COL,
    "stage",
    "country",
)
# Deduplication key for layoffs. The report that ranks highest on BEST_OF_LAYOFF is kept.
SAME_LAYOFF = (
    "company",
    "location",
    "industry",
    LAYOFF_DATE_COL,
    "country",
    LAID_OFF_COUNT_COL,
)
BEST_OF_LAYOFF = (LAID_OFF_FRACTION_COL, FUNDS_RAISED_COL)
# An event covers all of a company's reports on one date, across all locations.
SAME_EVENT = ("company", LAYOFF_DATE_COL)

MEASURES = (LAID_OFF_COUNT_COL, LAID_OFF_FRACTION_COL)
UNKNOWN_STAGE = "unknown"

Fill = Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame]


@dataclass(frozen=True)
class LabelRules:
    """Label normalization rules for all companies, as ``LIKE`` patterns evaluated in order."""

    industries: Mapping[str, str]
    locations: Mapping[str, str]
    countries_with_stray_periods: str


# Known label variants and incorrectly encoded city names in the feeds.
DEFAULT_RULES = LabelRules(
    industries={"Crypto%": "Crypto"},
    locations={"%seldorf": "Dusseldorf", "Malm%": "Malmo"},
    countries_with_stray_periods="United States%",
)


class CleaningState(NamedTuple):
    """Pipeline state for the regular and hot-key companies after the first ``done`` steps."""

    parts: list[EntityGroups]
    done: int = 0

    def held(self) -> CleaningState:
        """Return this state with its DataFrames persisted for reuse by downstream outputs."""
        return CleaningState(
            [replace(part, rows=persist_in_scope(part.rows)) for part in self.parts],
            self.done,
        )


def standardize(reports: DataFrame, rules: LabelRules = DEFAULT_RULES) -> DataFrame:
    """Trim company names, convert empty labels to null, and normalize industries and countries."""
    return (
        reports.transform(labels.trim_columns, ["company"])
        .transform(labels.null_empty_columns, ["industry", "stage"])
        .transform(labels.relabel, "industry", rules.industries)
        .transform(
            labels.strip_trailing, "country", ".", rules.countries_with_stray_periods
        )
    )


def apply_corrections(
    reports: DataFrame,
    fixes: DataFrame,
    rules: LabelRules = DEFAULT_RULES,
    join: Lookup = lookup,
) -> DataFrame:
    """Apply manual location, country and date overrides to all reports of companies in ``fixes``.

    A matching location rule takes precedence over a manual override.
    """
    labeled_df = reports.withColumn(
        "_by_rule", labels.label_by_rules("location", rules.locations)
    )
    corrected_df = override_from_lookup(
        labeled_df, fixes, ["company"], ["location", "country", LAYOFF_DATE_COL], join
    )
    return corrected_df.withColumn("location", F.coalesce("_by_rule", "location")).drop(
        "_by_rule"
    )


def fill_industry(reports: DataFrame, fill: Fill = fill_from_peers) -> DataFrame:
    """Fill null and empty industries from the company's other reports."""
    return fill(
        labels.null_empty_columns(reports, ["industry"]), ["company"], ["industry"]
    )


def fill_industry_from_fixes(reports: DataFrame, fixes: DataFrame) -> DataFrame:
    """Fill null and empty industries using only the manually maintained ``fixes`` table."""
    normalized_df = labels.null_empty_columns(reports, ["industry"])
    return fill_from_lookup(normalized_df, fixes, ["company"], ["industry"])


def complete_events(
    reports: DataFrame,
    also: Sequence[str] = (FUNDS_RAISED_COL,),
    fill: Fill = fill_small_groups,
) -> DataFrame:
    """Fill missing values per event, drop reports with all measures null, and default the stage.

    All columns can be filled in one pass: an event's reports are either all dropped or all kept,
    so a dropped report never supplies the stage or funds of a retained one.
    """
    normalized_df = labels.null_empty_columns(reports, ["stage"])
    filled_df = fill(normalized_df, SAME_EVENT, [*MEASURES, "stage", *also])
    return filled_df.dropna(how="all", subset=MEASURES).fillna({"stage": UNKNOWN_STAGE})


def clean(
    source: DataFrame | CleaningState,
    fixes: DataFrame,
    rules: LabelRules = DEFAULT_RULES,
    last_step: str = "final",
) -> DataFrame:
    """Cast, deduplicate, standardize and fill the layoff reports from ``feeds.union_feeds``.

    Every step operates within a company, so all but the largest companies are shuffled only once.
    Set ``last_step`` to stop after "merged", "typed", "deduplicated" or "filled". Pass the result
    of ``run_steps_through`` as ``source`` to resume from that state.
    """
    return union_all(
        part.rows.drop(ENTITY)
        for part in run_steps_through(source, fixes, rules, last_step).parts
    )


def run_steps_through(
    source: DataFrame | CleaningState,
    fixes: DataFrame,
    rules: LabelRules,
    last_step: str,
) -> CleaningState:
    """Run the remaining steps of ``clean`` through ``last_step`` and return a resumable state."""
    state = (
        source
        if isinstance(source, CleaningState)
        else CleaningState(split_by_entity(source, "company"))
    )
    parts = []
    for companies in state.parts:
        df = companies.rows
        steps = _build_steps(companies, fixes, rules)
        stop_index = list(steps).index(last_step) + 1
        if stop_index < state.done:
            raise ValueError(f"the cleaning is already past the step {last_step!r}")
        for step in islice(steps.values(), state.done, stop_index):
            df = step(df)
        parts.append(replace(companies, rows=df))
    return CleaningState(parts, stop_index)


def audit_steps(
    raw_df: DataFrame, fixes: DataFrame, rules: LabelRules = DEFAULT_RULES
) -> DataFrame:
    """Return the row count, missing value counts and total laid off after each ``clean`` step."""
    metrics = {
        "row_count": F.count("*"),
        "missing_industry": F.count_if(is_null_or_empty("industry")),
        "missing_stage": F.count_if(is_null_or_empty("stage")),
        "missing_count": F.count_if(F.isnull(LAID_OFF_COUNT_COL)),
        "missing_funds": F.count_if(F.isnull(FUNDS_RAISED_COL)),
        "total_letgo": F.sum(LAID_OFF_COUNT_COL),
    }
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
    metric_dfs = [
        companies.describe(_build_steps(companies, fixes, rules), agg_exprs)
        for companies in split_by_entity(raw_df, "company")
    ]
    return (
        union_all(metric_dfs)
        .groupBy("step")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )


def compute_change_set(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the layoffs added, removed or updated between two versions of the cleaned table."""
    key_cols = [name for name in LAYOFF_RECORDS.names if name in SAME_LAYOFF]
    return diff_by_key(
        old_df,
        new_df,
        key_cols,
        {
            "fraction": LAID_OFF_FRACTION_COL,
            "stage": "stage",
            "funds": FUNDS_RAISED_COL,
        },
    )


def _build_steps(
    companies: EntityGroups, fixes: DataFrame, rules: LabelRules
) -> dict[str, Step]:
    """Return the cleaning steps in execution order, keyed by the name of their output.

    Order matters: company names are trimmed only after the first deduplication, industries are
    filled before incomplete reports are dropped, and funds are filled only from retained reports.
    """

    def drop_exact_duplicates(df: DataFrame) -> DataFrame:
        return companies.keep_best(df, LAYOFF_RECORDS.names)

    def cast_to_schema(df: DataFrame) -> DataFrame:
        return feeds.typed(df, StructType([*LAYOFF_RECORDS, df.schema[ENTITY]])).rows

    def deduplicate_reports(df: DataFrame) -> DataFrame:
        return companies.keep_best(df, SAME_REPORT, [FUNDS_RAISED_COL])

    def standardize_and_fill(df: DataFrame) -> DataFrame:
        corrected_df = apply_corrections(
            standardize(df, rules), fixes, rules, companies.lookup
        )
        with_industry_df = fill_industry(
            companies.ready_to_fill(corrected_df), companies.fill
        )
        return complete_events(with_industry_df, also=(), fill=companies.fill)

    def deduplicate_and_fill_funds(df: DataFrame) -> DataFrame:
        layoffs_df = companies.keep_best(df, SAME_LAYOFF, BEST_OF_LAYOFF)
        return companies.fill(
            companies.ready_to_fill(layoffs_df), SAME_EVENT, [FUNDS_RAISED_COL]
        )

    return {
        "merged": drop_exact_duplicates,
        "typed": cast_to_schema,
        "deduplicated": deduplicate_reports,
        "filled": standardize_and_fill,
        "final": deduplicate_and_fill_funds,
    }
