"""Streaming jobs that incrementally update the staff tables as hires and corrections arrive.

Inserts and updates may be late, out of order or duplicated. For each employee, the jobs retain only
the accepted insert and an update history compacted to one row. Each batch recomputes only the
employees it references. Read the tables with ``LiveTables.open(spark, output)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from tidyforce.operators.conform import conform
from tidyforce.operators.unions import union_all
from tidyforce.plans.staff_changes import (
    RETIREMENT_AGE,
    apply_update_history,
    validate_hires,
    compact_update_history,
    exclude_retirees,
)
from tidyforce.sources.workspace import checkpoint, store
from tidyforce.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    union_streams,
    start_streaming_query,
    part,
)
from tidyforce.streaming.tables import Change, LiveTables, TableSpec

_EMPLOYEE_KEY = ["employee_id"]


def propagate_hires(
    inserts: DataFrame,
    demographics: DataFrame,
    output: str,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Add new hires to ``demographics`` and write rejected inserts to ``quarantine``.

    If an earlier insert for a new ID arrives late, it replaces the previously accepted insert,
    which is then rejected.
    """

    def process_batch(batch_df: DataFrame, tables: LiveTables) -> dict[str, Change]:
        changes = _compute_hire_changes(batch_df, _BatchEmployees(tables, batch_df))
        hires_df = conform(changes["hires"].rows, demographics.schema).rows
        return {**changes, "demographics": Change(hires_df)}

    table_specs = {
        "demographics": TableSpec(demographics, _EMPLOYEE_KEY),
        **_define_hiring_tables(inserts, demographics),
    }
    return start_streaming_query(inserts, table_specs, process_batch, output, every)


def purge_retirees(
    updates: DataFrame,
    demographics: DataFrame,
    output: str,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
    age: int = RETIREMENT_AGE,
) -> StreamingQuery:
    """Apply updates to ``demographics``, deleting retirees on initial load and in every batch.

    An employee retired by any update stays deleted, even if a later update lowers their age.
    """

    def process_batch(batch_df: DataFrame, tables: LiveTables) -> dict[str, Change]:
        affected = _BatchEmployees(tables, batch_df)
        history_df = checkpoint(
            compact_update_history(batch_df, affected.rows_in("history"), age)
        )
        active_df = apply_update_history(affected.rows_in("demographics"), history_df)
        return {
            "demographics": Change(active_df, removed=affected.ids),
            "history": Change(history_df),
        }

    table_specs = {
        "demographics": TableSpec(exclude_retirees(demographics, age), _EMPLOYEE_KEY),
        "history": TableSpec(compact_update_history(updates).schema, _EMPLOYEE_KEY),
    }
    return start_streaming_query(updates, table_specs, process_batch, output, every)


def run_lifecycle(
    inserts: DataFrame,
    updates: DataFrame,
    demographics: DataFrame,
    salary: DataFrame,
    output: str,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
    age: int = RETIREMENT_AGE,
) -> StreamingQuery:
    """Process hires, updates and retirements, keeping ``salary`` and ``demographics`` in sync.

    An update to a new hire applies unless it is dated before the hire, regardless of arrival order.
    Salary rows are never deleted; ``is_new_hire`` flags those that came from the stream.
    """

    def process_batch(batch_df: DataFrame, tables: LiveTables) -> dict[str, Change]:
        new_inserts = part(batch_df, "inserts")
        new_updates = part(batch_df, "updates")
        affected = _BatchEmployees(tables, new_inserts, new_updates)
        changes = _compute_hire_changes(new_inserts, affected)
        hires_df = changes["hires"].rows
        history_df = checkpoint(
            compact_update_history(new_updates, affected.rows_in("history"), age)
        )
        existing_df = affected.rows_in("demographics").join(
            hires_df, _EMPLOYEE_KEY, "left_anti"
        )
        employees_df = existing_df.unionByName(hires_df, allowMissingColumns=True)
        return {
            **changes,
            "history": Change(history_df),
            "demographics": Change(
                apply_update_history(employees_df, history_df, "inserted_at"),
                affected.ids,
            ),
            "salary": Change(hires_df.withColumn("is_new_hire", F.lit(True))),
        }

    initial_salary_df = salary.withColumn("is_new_hire", F.lit(False))
    table_specs = {
        "demographics": TableSpec(exclude_retirees(demographics, age), _EMPLOYEE_KEY),
        "salary": TableSpec(
            initial_salary_df, [*_EMPLOYEE_KEY, "is_new_hire"], bucket_by=_EMPLOYEE_KEY
        ),
        "history": TableSpec(compact_update_history(updates).schema, _EMPLOYEE_KEY),
        **_define_hiring_tables(inserts, demographics),
    }
    return start_streaming_query(
        union_streams(inserts=inserts, updates=updates),
        table_specs,
        process_batch,
        output,
        every,
    )


def _define_hiring_tables(
    inserts: DataFrame, demographics: DataFrame
) -> dict[str, TableSpec]:
    quarantine_schema = StructType(
        [*inserts.schema, StructField("reason", StringType())]
    )
    return {
        "starting_ids": TableSpec(
            demographics.select(_EMPLOYEE_KEY), bucket_by=_EMPLOYEE_KEY
        ),
        "hires": TableSpec(inserts.schema, _EMPLOYEE_KEY),
        "quarantine": TableSpec(quarantine_schema, ["insert_id"]),
    }


def _compute_hire_changes(
    inserts: DataFrame, affected: _BatchEmployees
) -> dict[str, Change]:
    """Validate new inserts together with those already accepted for the affected employees."""
    candidates_df = inserts.unionByName(affected.rows_in("hires"))
    validation = validate_hires(candidates_df, affected.rows_in("starting_ids"))
    return {
        "hires": Change(validation.accepted),
        "quarantine": Change(validation.rejected),
    }


class _BatchEmployees:
    """The employees referenced by a batch. Their bucket IDs are the same in all employee tables."""

    def __init__(self, tables: LiveTables, *batch_dfs: DataFrame) -> None:
        # Materialize the IDs so that Spark has the size statistics it needs to broadcast them.
        self.ids = store(
            union_all(df.select(_EMPLOYEE_KEY) for df in batch_dfs).distinct()
        )
        self._tables, self._buckets = tables, tables.buckets_of(
            "demographics", self.ids
        )

    def rows_in(self, table: str) -> DataFrame:
        return self._tables.read(table, self._buckets).join(
            self.ids, _EMPLOYEE_KEY, "left_semi"
        )
