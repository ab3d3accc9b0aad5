"""``NOT NULL``, ``VARCHAR`` and primary key constraints, which Parquet tables do not enforce."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tidyforce.functions.text import quoted
from tidyforce.operators.grouping import group_by, group_by_key
from tidyforce.operators.joins import lookup, drop_null_keys
from tidyforce.operators.mutate import append_rows
from tidyforce.operators.unions import union_all


class ConstraintError(ValueError):
    """Raised for a constraint violation that should fail the job."""


@dataclass(frozen=True)
class Constraints:
    """The constraints on one table. Lengths are in code points, including spaces."""

    not_null: Sequence[str] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    key: str | None = None

    def column_definitions(self, schema: StructType) -> str:
        """Return the column DDL for ``CREATE TABLE``. Spark enforces lengths on later inserts."""

        def to_ddl(column: StructField) -> str:
            limit = self.max_length.get(column.name)
            sql_type = f"VARCHAR({limit})" if limit else column.dataType.simpleString()
            null_clause = " NOT NULL" if column.name in self.not_null else ""
            return f"{quoted(column.name)} {sql_type}{null_clause}"

        return ", ".join(map(to_ddl, schema))

    def reason(self) -> Column:
        """Return a string column listing each row's null and length violations, or null if none."""
        errors = [
            F.when(condition, f"{column} {rule}")
            for column, rule, condition in self._row_rules()
        ]
        return F.nullif(F.concat_ws(", ", *errors), F.lit(""))

    def screen(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Apply null and length checks, returning valid rows and rejected rows with a ``reason``."""
        checked = df.withColumn("reason", self.reason())
        return checked.where("reason IS NULL").drop("reason"), checked.where(
            "reason IS NOT NULL"
        )

    def restricted_to(self, columns: Collection[str]) -> Constraints:
        """Return only the constraints that apply to ``columns``."""
        return Constraints(
            [name for name in self.not_null if name in columns],
            {name: limit for name, limit in self.max_length.items() if name in columns},
            self.key if self.key in columns else None,
        )

    def require_valid(self, df: DataFrame) -> None:
        """Raise ``ConstraintError`` if any row violates a null or length constraint."""
        _, rejected = self.screen(df)
        if invalid_row := rejected.first():
            raise ConstraintError(f"{invalid_row.reason}: {invalid_row[:-1]}")

    def require_unique_key(self, df: DataFrame) -> None:
        """Raise ``ConstraintError`` if any non-null key is duplicated."""
        if self.key:
            key_counts = group_by(
                drop_null_keys(df, [self.key]), [self.key], _rows=F.count("*")
            )
            if duplicate := key_counts.where("_rows > 1").first():
                raise ConstraintError(f"{self.key} {duplicate[0]} comes more than once")

    def violations(
        self, incoming: DataFrame, row_id: str, existing: DataFrame
    ) -> DataFrame:
        """Return one row per distinct ``row_id``, ``column_name`` and ``violation``.

        A key is a duplicate if it also appears in ``existing`` or in an incoming row with a
        different id.
        """

        def build_labels(column: str, rule: str) -> list[Column]:
            return [F.lit(column).alias("column_name"), F.lit(rule).alias("violation")]

        violation_dfs = []
        if rules := self._row_rules():
            errors = [
                F.when(condition, F.struct(build_labels(name, rule)))
                for name, rule, condition in rules
            ]
            violation_dfs.append(incoming.select(row_id, F.inline(F.array(errors))))
        if self.key:
            incoming_keys = incoming.select(self.key, row_id)
            key_stats = group_by_key(
                append_rows(incoming_keys, existing.select(self.key)),
                [self.key],
                _contested=(F.min(row_id) < F.max(row_id))
                | (F.count(row_id) < F.count("*")),
                _claims=F.count(row_id),
            )
            conflicting_keys = key_stats.where("_contested AND _claims > 0")
            duplicates = lookup(
                incoming_keys, conflicting_keys, [self.key], "left_semi"
            )
            violation_dfs.append(
                duplicates.select(row_id, *build_labels(self.key, "duplicate_key"))
            )
        return union_all(violation_dfs).where("violation IS NOT NULL").distinct()

    def _row_rules(self) -> list[tuple[str, str, Column]]:
        null_rules = [(name, "missing", F.isnull(name)) for name in self.not_null]
        length_rules = [
            (name, "too_long", F.length(name) > limit)
            for name, limit in self.max_length.items()
        ]
        return null_rules + length_rules
