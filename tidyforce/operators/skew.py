"""Utilities for detecting and salting hot keys to mitigate data skew."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyforce.operators.keys import KEY_HASH, Keys
from tidyforce.operators.sizing import get_shuffle_partitions
from tidyforce.sources.tables import create_literal_df
from tidyforce.sources.workspace import store

HOT_KEY_ROWS_SETTING = "spark.tidyforce.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 250_000

# Maximum number of hot keys to collect and broadcast. Larger sets are materialized instead.
MAX_BROADCAST_KEYS = 10_000

# Sampling this many rows of a key at the threshold estimates its row count to within about 5%.
_COUNTED_AT_THRESHOLD = 400

# Each salt bucket targets a quarter of the threshold, which balances the load across tasks.
# Beyond a few buckets per shuffle partition, more would only add replicas of the other join side.
_PIECES_PER_THRESHOLD = 4
_MAX_PIECES_PER_PARTITION = 8

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HotKeys:
    """Hot key hashes and the number of salt buckets for each key.

    DataFrames passed as ``rows`` must include the ``KEY_HASH`` column.
    """

    pieces: DataFrame
    are_few: bool

    def sized(self, table: DataFrame) -> DataFrame:
        """Add a broadcast hint to a table with one row per hot key if there are few hot keys.

        Otherwise Spark picks the join strategy by size and splits skewed partitions if it shuffles.
        """
        return F.broadcast(table) if self.are_few else table

    def only(self, rows: DataFrame) -> DataFrame:
        """Return the rows that have a hot key."""
        return rows.join(self.sized(self.pieces), KEY_HASH, "left_semi").select(
            rows.columns
        )

    def without(self, rows: DataFrame) -> DataFrame:
        """Return the rows that do not have a hot key."""
        return rows.join(self.sized(self.pieces), KEY_HASH, "left_anti").select(
            rows.columns
        )

    def salt(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a salt column that assigns each row to one of its key's buckets.

        The salt is derived from the input partition ID. Unlike a row hash, it spreads exact
        duplicates across buckets, and unlike a random salt, it is stable across task retries.
        """
        return self._with_salt(rows, name, F.spark_partition_id() % F.col("_pieces"))

    def replicate(self, rows: DataFrame, name: str) -> DataFrame:
        """Replicate each row once per salt bucket of its key to match the salted side of a join."""
        return self._with_salt(
            rows, name, F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
        )

    def _with_salt(self, rows: DataFrame, name: str, salt: Column) -> DataFrame:
        joined_df = rows.join(self.sized(self.pieces), KEY_HASH, "left").fillna(
            {"_pieces": 1}
        )
        return joined_df.select(*rows.columns, salt.alias(name))


def find_hot_keys(
    rows: DataFrame, add_hash: Callable[[DataFrame], DataFrame]
) -> HotKeys | None:
    """Return the keys with more rows than ``spark.tidyforce.hotKeyRows``, or None if none do.

    Runs one job that reads only the key columns, samples the rows, adds ``KEY_HASH`` with
    ``add_hash`` and counts per key. The estimate only determines a key's execution path; all rows
    are processed either way.
    """
    spark = rows.sparkSession
    threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    sample_threshold = min(threshold, _COUNTED_AT_THRESHOLD)
    max_buckets = _MAX_PIECES_PER_PARTITION * get_shuffle_partitions(rows)
    num_buckets = F.least(
        F.ceil(F.col("count") * _PIECES_PER_THRESHOLD / sample_threshold),
        F.lit(max_buckets),
    )
    hot_keys_df = (
        add_hash(rows.sample(sample_threshold / threshold, seed=0))
        .groupBy(KEY_HASH)
        .count()
        .where(F.col("count") > sample_threshold)
        .select(KEY_HASH, num_buckets.alias("_pieces"))
    )
    hot_keys = hot_keys_df.take(MAX_BROADCAST_KEYS + 1)
    if len(hot_keys) > MAX_BROADCAST_KEYS:
        _log.warning(
            "over %d keys are hot; raise %s", MAX_BROADCAST_KEYS, HOT_KEY_ROWS_SETTING
        )
        return HotKeys(store(hot_keys_df), are_few=False)
    _log.info("%d keys have more than about %d rows", len(hot_keys), threshold)
    return (
        HotKeys(create_literal_df(spark, hot_keys, hot_keys_df.schema), are_few=True)
        if hot_keys
        else None
    )


def split_hot_groups(
    rows: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups small enough for window functions and hot groups (None if absent)."""
    keys = Keys(rows, by)
    if hot_keys := find_hot_keys(rows, keys.attach):
        keyed_df = keys.attach(rows)
        return keys.detach(hot_keys.without(keyed_df)), keys.detach(
            hot_keys.only(keyed_df)
        )
    return rows, None
