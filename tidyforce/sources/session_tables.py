"""Temporary tables scoped to a single Spark session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidyforce.operators.constraints import Constraints
from tidyforce.operators.mutate import append_rows
from tidyforce.sources.tables import create_literal_df
from tidyforce.sources.workspace import checkpoint


def create_session_table(name: str, df: DataFrame) -> DataFrame:
    """Register a snapshot of ``df`` as a temp view, unaffected by later changes to its source."""
    checkpoint(df).createOrReplaceTempView(name)
    return df.sparkSession.table(name)


class SessionTable:
    """An initially empty session table that has a declared schema and supports inserts."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        rules: Constraints = Constraints(),
    ) -> None:
        if rules.key:
            raise ValueError("a session table checks nulls and lengths, but has no key")
        self.name, self._rules = name, rules
        self._empty = self._rows = create_literal_df(spark, [], schema)
        self._rows.createOrReplaceTempView(name)

    def insert(self, df: DataFrame) -> DataFrame:
        """Insert rows that satisfy the constraints and return rejected rows with a ``reason``.

        Columns are matched by name, and missing columns are null. Values are never truncated.
        """
        conformed_df = append_rows(self._empty, df).to(self._empty.schema)
        accepted_df, rejected_df = self._rules.screen(checkpoint(conformed_df))
        self._rows = self._rows.union(accepted_df)
        self._rows.createOrReplaceTempView(self.name)
        return rejected_df

    def read(self) -> DataFrame:
        """Read the table by name from the session catalog."""
        return self._rows.sparkSession.table(self.name)
