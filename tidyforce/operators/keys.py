"""Grouping and join keys shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.types import StringType

from tidyforce.functions.text import composite_key_sql, quoted, strip_accents_sql

KEY_HASH = "_key_hash"
MATCH_KEYS = "_match_keys"


class Exact(str):
    """The name of a string column that must match byte for byte, e.g. ``Exact("file_name")``."""


class Keys:
    """Key columns of a DataFrame. Strings are case- and accent-insensitive unless ``Exact``.

    ``attach`` normalizes these ``loose`` columns into one composite match key, because rows with
    fewer fields sort faster. It also adds a hash of the full key, used to detect hot keys and to
    resolve most sort comparisons on a single number. The hash alone never determines equality.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str]) -> None:
        types = {field.name.lower(): field.dataType for field in rows.schema}
        if missing_cols := [name for name in columns if name.lower() not in types]:
            raise ValueError(
                f"no such key columns: {missing_cols}; the table has {rows.columns}"
            )
        self.types = [types[name.lower()] for name in columns]
        self.loose = [
            name
            for name, data_type in zip(columns, self.types)
            if isinstance(data_type, StringType) and not isinstance(name, Exact)
        ]
        exact_cols = [name for name in columns if name not in self.loose]
        self.compared = [MATCH_KEYS, *exact_cols] if self.loose else exact_cols

    def attach(self, rows: DataFrame) -> DataFrame:
        """Add the match key and hash columns. Group or join the result on ``compared``."""
        hash_expr = (
            f"xxhash64({', '.join(map(quoted, self.compared)) or 0}) AS {KEY_HASH}"
        )
        if not self.loose:
            return rows.selectExpr("*", hash_expr)
        composite_expr = f"{composite_key_sql(self.loose)} AS _packed"
        match_key_expr = f"{strip_accents_sql('_packed')} AS {MATCH_KEYS}"
        return rows.selectExpr("*", composite_expr, match_key_expr, hash_expr).drop(
            "_packed"
        )

    def window(self) -> WindowSpec:
        """Return a window partitioned by key. Requires the columns added by ``attach``."""
        return Window.partitionBy(KEY_HASH, *self.compared)

    def detach(self, rows: DataFrame) -> DataFrame:
        """Drop the columns added by ``attach``."""
        return rows.drop(KEY_HASH, MATCH_KEYS)
