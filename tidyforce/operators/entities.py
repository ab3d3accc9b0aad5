"""Chained group operations scoped to a single entity, such as a company.

Run separately, each deduplication, fill and lookup needs its own shuffle. Partitioning by entity
reduces the whole chain to one shuffle. That is only safe for entities of bounded size, so
``split_by_entity`` isolates the hot entities. Both subsets expose the same operations with the
same results, so a chain only needs to be written once.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyforce.functions.text import match_key
from tidyforce.operators.dedup import keep_best
from tidyforce.operators.fill import fill_bounded_groups, fill_from_peers
from tidyforce.operators.keys import KEY_HASH, Exact
from tidyforce.operators.skew import HotKeys, find_hot_keys
from tidyforce.operators.unions import union_with_label
from tidyforce.sources.tables import create_literal_df
from tidyforce.sources.workspace import store

ENTITY = Exact("_entity")

Columns = Sequence[str]
Step = Callable[[DataFrame], DataFrame]


def entity_key(name_col: str) -> Column:
    """Normalize an entity name into a key that ignores case, accents and surrounding spaces."""
    return F.trim(match_key(name_col))


@dataclass(frozen=True)
class EntityGroups(ABC):
    """The ``rows`` of a set of entities and a strategy for running group operations on them."""

    rows: DataFrame

    @abstractmethod
    def keep_best(self, df: DataFrame, by: Columns, highest: Columns = ()) -> DataFrame:
        """Deduplicate rows with the semantics of ``dedup.keep_best``."""

    @abstractmethod
    def fill(self, df: DataFrame, by: Columns, columns: Columns) -> DataFrame:
        """Fill nulls with the semantics of ``fill.fill_from_peers``."""

    @abstractmethod
    def lookup(self, df: DataFrame, lookup_df: DataFrame, on: Columns) -> DataFrame:
        """Join like ``joins.lookup``, on entity name only, to a table with one row per name."""

    @abstractmethod
    def ready_to_fill(self, df: DataFrame) -> DataFrame:
        """Return ``df``, materialized if subsequent fills will scan it more than once."""

    @abstractmethod
    def describe(
        self, steps: Mapping[str, Step], metrics: Sequence[Column]
    ) -> DataFrame:
        """Run the steps once and return the aggregate ``metrics`` after each ``step``."""


class RegularEntityGroups(EntityGroups):
    """Entities of bounded size, partitioned by entity so that no operation reshuffles them."""

    def keep_best(self, df: DataFrame, by: Columns, highest: Columns = ()) -> DataFrame:
        return keep_best(df, [ENTITY, *by], highest)

    def fill(self, df: DataFrame, by: Columns, columns: Columns) -> DataFrame:
        return fill_bounded_groups(df, [ENTITY, *by], columns)

    def lookup(self, df: DataFrame, lookup_df: DataFrame, on: Columns) -> DataFrame:
        (name_col,) = on
        return _join_by_entity(
            df, _with_entity_join_keys(lookup_df, name_col), name_col
        )

    def ready_to_fill(self, df: DataFrame) -> DataFrame:
        return df

    def describe(
        self, steps: Mapping[str, Step], metrics: Sequence[Column]
    ) -> DataFrame:
        # All steps run in the job's final stage, where Spark counts a retried task only once.
        df, step_metrics = self.rows, {}
        for name, step in steps.items():
            df = step(df).observe(name, *metrics)
            step_metrics[name] = df.agg(*metrics)
        return union_with_label("step", _observe_aggregates(df, step_metrics))


@dataclass(frozen=True)
class HotEntityGroups(EntityGroups):
    """Entities of unbounded size. Rows stay distributed and only aggregates are shuffled."""

    hot: HotKeys

    def keep_best(self, df: DataFrame, by: Columns, highest: Columns = ()) -> DataFrame:
        return keep_best(df, by, highest)

    def fill(self, df: DataFrame, by: Columns, columns: Columns) -> DataFrame:
        return fill_from_peers(df, by, columns)

    def lookup(self, df: DataFrame, lookup_df: DataFrame, on: Columns) -> DataFrame:
        (name_col,) = on
        hashed = _with_entity_join_keys(lookup_df, name_col).withColumn(
            KEY_HASH, F.xxhash64(ENTITY)
        )
        return _join_by_entity(
            df, self.hot.sized(self.hot.only(hashed).drop(KEY_HASH)), name_col
        )

    def ready_to_fill(self, df: DataFrame) -> DataFrame:
        return store(df)

    def describe(
        self, steps: Mapping[str, Step], metrics: Sequence[Column]
    ) -> DataFrame:
        # These steps shuffle and rescan their input, so observed metrics would overcount.
        df, step_metrics = self.rows, {}
        for name, step in steps.items():
            df = store(step(df))
            step_metrics[name] = df.agg(*metrics)
        return union_with_label("step", step_metrics)


def split_by_entity(df: DataFrame, name_col: str) -> list[EntityGroups]:
    """Split ``df`` by ``name_col`` into regular entities and, if there are any, hot entities.

    Each subset gains an ``ENTITY`` column, which every step in the chain must preserve.
    Every key used in the chain must include ``name_col``.
    """

    def with_hash(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn(ENTITY, entity_key(name_col)).withColumn(
            KEY_HASH, F.xxhash64(ENTITY)
        )

    hashed = with_hash(df)
    hot_keys = find_hot_keys(df, with_hash)
    if not hot_keys:
        return [RegularEntityGroups(hashed.drop(KEY_HASH).repartition(ENTITY))]
    return [
        RegularEntityGroups(
            hot_keys.without(hashed).drop(KEY_HASH).repartition(ENTITY)
        ),
        HotEntityGroups(hot_keys.only(hashed).drop(KEY_HASH), hot_keys),
    ]


def _observe_aggregates(
    df: DataFrame, aggregates: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Execute ``df`` and replace each aggregate with the observed metrics of the same name.

    An aggregate is returned unchanged if Spark prunes its observer along with an empty subplan.
    An ``Observation`` would make the session unserializable, and MLlib serializes it with models.
    """
    # With no columns selected, only the row count of each Arrow batch reaches the driver.
    empty_projection = df.select()
    empty_projection.toArrow()
    metrics = empty_projection._jdf.queryExecution().observedMetrics()
    results = dict(aggregates)
    for name in filter(metrics.contains, aggregates):
        row, schema = metrics.apply(name), aggregates[name].schema
        values = [row.get(index) for index in range(len(schema))]
        results[name] = create_literal_df(df.sparkSession, [values], schema)
    return results


def _with_entity_join_keys(df: DataFrame, name_col: str) -> DataFrame:
    return df.withColumns(
        {ENTITY: entity_key(name_col), "_name": match_key(name_col)}
    ).drop(name_col)


def _join_by_entity(df: DataFrame, lookup_df: DataFrame, name_col: str) -> DataFrame:
    lookup_df = lookup_df.withColumnRenamed(ENTITY, "_table_entity")
    # Surrounding spaces are significant in a lookup. A second equality would become part of the
    # join key and trigger another shuffle; a range predicate only filters the matched rows.
    name_matches = match_key(name_col).between(F.col("_name"), F.col("_name"))
    joined = df.join(
        lookup_df, (F.col(ENTITY) == F.col("_table_entity")) & name_matches, "left"
    )
    return joined.drop("_table_entity", "_name")
