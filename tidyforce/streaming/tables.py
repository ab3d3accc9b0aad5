"""Parquet tables that a streaming job updates incrementally by partition.

Every table is partitioned into hash *buckets*. A batch reads only the buckets containing its keys
and rewrites those partitions into a single release. Tables without a key are append-only. Each
table therefore consists of plain Parquet files holding its current rows. All of a job's tables are
committed atomically, and the release records the ID of the batch that produced it.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidyforce.operators.joins import lookup
from tidyforce.operators.keys import KEY_HASH, Keys
from tidyforce.operators.sizing import is_broadcastable, get_shuffle_partitions
from tidyforce.sources.files import Folder
from tidyforce.sources.releases import Release, get_latest_release, create_release
from tidyforce.sources.tables import create_literal_df
from tidyforce.sources.workspace import scratch_scope, store

BUCKETS_SETTING = "spark.tidyforce.streamBuckets"
SMALL_CHANGES_SETTING = "spark.tidyforce.smallChangesPerBucket"
DEFAULT_SMALL_CHANGES = 16
SMALL_CHANGE_BYTES = 16 << 20

_BUCKET_COL = "_bucket"
_STORAGE_FORMAT = "plain_partitions"


class TableSpec(NamedTuple):
    """A table's initial rows or schema, and its key. A table without a key is append-only.

    ``bucket_by`` lists the lookup columns: the key or a subset of it.
    ``grouped`` indicates that the rows come from a group-by on the key. Buckets are then aligned
    with that aggregation's partitions, so the rows can be written without another shuffle.
    """

    start: DataFrame | StructType
    key: Sequence[str] = ()
    bucket_by: Sequence[str] = ()
    grouped: bool = False


class Change(NamedTuple):
    """An upsert in which ``rows`` replace all stored rows with matching keys.

    Keys that appear in ``removed`` but not in ``rows`` are deleted.
    """

    rows: DataFrame
    removed: DataFrame | None = None


class Merge(NamedTuple):
    """A merge of ``rows`` (unique by key) with stored rows. ``choose`` selects one row per key."""

    rows: DataFrame
    choose: Callable[[DataFrame], DataFrame]


Changes = Mapping[str, Change | Merge]


class _BucketPart(NamedTuple):
    """A bucket's folder in one release, relative to the root, and its size in bytes."""

    folder: str
    size: int


@dataclass(frozen=True)
class _TableLayout:
    """A table's manifest entry. In a keyed table, each bucket has a single part."""

    schema: dict
    key: list[str]
    bucket_by: list[str]
    bucket_count: int
    buckets: dict[int, list[_BucketPart]]
    grouped: bool = False


class LiveTables:
    """A snapshot of a streaming job's tables as of its latest committed batch."""

    def __init__(self, release: Release) -> None:
        if release.notes.get("format") != _STORAGE_FORMAT:
            raise ValueError(
                f"{release.root} holds tables of another format; use a new output"
            )
        self._release = release

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> LiveTables:
        """Open the latest snapshot of the tables under ``root``. Reopen to see later batches."""
        release = get_latest_release(spark, root)
        if release is None:
            raise FileNotFoundError(f"no stream has published under {root}")
        return cls(release)

    @classmethod
    def resume_or_start(
        cls, spark: SparkSession, root: str, table_specs: Mapping[str, TableSpec]
    ) -> LiveTables:
        """Open the tables under ``root``, creating them with their initial rows if needed.

        The bucket count is fixed at creation and defaults to ``spark.sql.shuffle.partitions``.
        """
        if release := get_latest_release(spark, root):
            return cls(release)
        bucket_count = int(
            spark.conf.get(
                BUCKETS_SETTING, spark.conf.get("spark.sql.shuffle.partitions")
            )
        )
        layouts, initial_changes = {}, {}
        for name, (df_or_schema, key, bucket_by, grouped) in table_specs.items():
            if isinstance(df_or_schema, DataFrame):
                initial_changes[name] = Change(df_or_schema)
            schema = df_or_schema.schema if name in initial_changes else df_or_schema
            bucket_by = [*(bucket_by or key)]
            layouts[name] = _TableLayout(
                schema.jsonValue(), [*key], bucket_by, bucket_count, {}, grouped
            )
        return cls(
            _publish_changes(
                create_release(spark, root), layouts, initial_changes, batch_id=-1
            )
        )

    @property
    def batch_id(self) -> int:
        """The ID of the last committed batch, or -1 before the first batch."""
        return self._release.notes["batch_id"]

    def buckets_of(self, name: str, keys_df: DataFrame) -> set[int]:
        """Return a table's bucket IDs for the ``bucket_by`` values in ``keys_df``."""
        return _get_bucket_ids(keys_df, self._layout(name))

    def read(self, name: str, bucket_ids: Collection[int] | None = None) -> DataFrame:
        """Read a table's current rows, optionally from only the given buckets."""
        layout = self._layout(name)
        return _read_buckets(
            self._release, layout, layout.buckets if bucket_ids is None else bucket_ids
        )

    def superseded_folders(self) -> list[str]:
        """List earlier release folders that no table references, for a cleanup job to delete."""
        layouts = map(self._layout, self._release.notes["tables"])
        parts = [
            part
            for layout in layouts
            for parts in layout.buckets.values()
            for part in parts
        ]
        referenced = {part.folder.split("/")[0] for part in parts}
        predecessors = self._release.predecessors()
        return [
            f"{self._release.root}/{name}"
            for name in predecessors
            if name not in referenced
        ]

    def commit(self, batch_id: int, changes: Changes) -> None:
        """Atomically publish a batch's changes across all tables."""
        layouts = {name: self._layout(name) for name in self._release.notes["tables"]}
        self._release = _publish_changes(
            self._release.successor(), layouts, changes, batch_id
        )

    def _layout(self, name: str) -> _TableLayout:
        entry = self._release.notes["tables"][name]
        buckets = {
            int(bucket): list(map(_BucketPart._make, parts))
            for bucket, parts in entry["buckets"].items()
        }
        return _TableLayout(**{**entry, "buckets": buckets})


@scratch_scope()
def _publish_changes(
    release: Release,
    layouts: Mapping[str, _TableLayout],
    changes: Changes,
    batch_id: int,
) -> Release:
    layouts, output_dfs = dict(layouts), {}
    for name, change in changes.items():
        df, layouts[name] = _apply_change(release, layouts[name], change)
        output_dfs[name] = _rebalance_by_bucket(df, layouts[name])
    release.write([_BUCKET_COL], **output_dfs)
    for name in changes:
        layout = _add_parts(layouts[name], _list_parts(release, name))
        layouts[name] = (
            layout if layout.key else _compact_small_files(release, name, layout)
        )
    entries = {name: asdict(layout) for name, layout in layouts.items()}
    return release.publish(format=_STORAGE_FORMAT, batch_id=batch_id, tables=entries)


def _apply_change(
    release: Release, layout: _TableLayout, change: Change | Merge
) -> tuple[DataFrame, _TableLayout]:
    """Return the rows to write for a change and the layout without the buckets they replace."""
    incoming_df = change.rows.select(StructType.fromJson(layout.schema).names)
    if not layout.key or not layout.buckets:
        return incoming_df, layout
    incoming_df = store(incoming_df)
    if isinstance(change, Merge):
        bucket_ids = _get_bucket_ids(incoming_df, layout)
        merged_df = _merge_by_key(
            incoming_df,
            _read_buckets(release, layout, bucket_ids),
            layout.key,
            change.choose,
        )
        return merged_df, _drop_buckets(layout, bucket_ids)
    keys_df = incoming_df.select(layout.key)
    if change.removed is not None:
        keys_df = keys_df.unionByName(change.removed.select(layout.key))
    keys_df = store(keys_df.distinct())
    bucket_ids = _get_bucket_ids(keys_df, layout)
    unchanged_df = lookup(
        _read_buckets(release, layout, bucket_ids),
        keys_df,
        layout.key,
        "left_anti",
        nulls_match=True,
    )
    return incoming_df.unionByName(unchanged_df), _drop_buckets(layout, bucket_ids)


def _merge_by_key(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    key_cols: list[str],
    deduplicate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge by key, shuffling only matching stored rows if the incoming keys can be broadcast."""
    keys_df = incoming_df.select(key_cols)
    if not is_broadcastable(keys_df):
        return deduplicate(incoming_df.unionByName(stored_df))
    matched_df = stored_df
    # Prefilter on cheap numeric and date comparisons to skip computing match keys for excluded rows.
    if exact_cols := [
        name for name in key_cols if name not in Keys(keys_df, key_cols).loose
    ]:
        matched_df = lookup(
            matched_df,
            keys_df.select(exact_cols),
            exact_cols,
            "left_semi",
            nulls_match=True,
        )
    matched_df = lookup(matched_df, keys_df, key_cols, "left_semi", nulls_match=True)
    unchanged_df = lookup(stored_df, keys_df, key_cols, "left_anti", nulls_match=True)
    return deduplicate(incoming_df.unionByName(matched_df)).unionByName(unchanged_df)


def _compact_small_files(
    release: Release, name: str, layout: _TableLayout
) -> _TableLayout:
    """Compact accumulated small appends so that the file count does not grow with every batch."""
    threshold = int(
        release.spark.conf.get(SMALL_CHANGES_SETTING, str(DEFAULT_SMALL_CHANGES))
    )
    buckets = dict(layout.buckets)
    parts_to_compact = []
    for bucket, parts in layout.buckets.items():
        small_parts = [part for part in parts[1:] if part.size < SMALL_CHANGE_BYTES]
        if len(small_parts) >= threshold:
            parts_to_compact += small_parts
            buckets[bucket] = [part for part in parts if part not in small_parts]
    if not parts_to_compact:
        return layout
    compacted_df = _rebalance_by_bucket(
        _read_parts(release, layout, parts_to_compact), layout
    )
    release.write([_BUCKET_COL], **{f"{name}_merged": compacted_df})
    return _add_parts(
        replace(layout, buckets=buckets), _list_parts(release, f"{name}_merged")
    )


def _add_parts(layout: _TableLayout, parts: Mapping[int, _BucketPart]) -> _TableLayout:
    updated = {
        bucket: [*layout.buckets.get(bucket, []), part]
        for bucket, part in parts.items()
    }
    return replace(layout, buckets=layout.buckets | updated)


def _drop_buckets(layout: _TableLayout, bucket_ids: Collection[int]) -> _TableLayout:
    remaining = {
        bucket: parts
        for bucket, parts in layout.buckets.items()
        if bucket not in bucket_ids
    }
    return replace(layout, buckets=remaining)


def _get_bucket_ids(keys_df: DataFrame, layout: _TableLayout) -> set[int]:
    buckets_df = _add_bucket_column(keys_df, layout).select(_BUCKET_COL).distinct()
    return {bucket for (bucket,) in buckets_df.collect()}


def _add_bucket_column(df: DataFrame, layout: _TableLayout) -> DataFrame:
    keys = Keys(df, layout.bucket_by)
    # Spark assigns groups to shuffle partitions by the ``hash`` of the grouping columns.
    hash_col = F.hash(KEY_HASH, *keys.compared) if layout.grouped else KEY_HASH
    bucket = F.pmod(hash_col, F.lit(layout.bucket_count)).cast("int")
    return keys.detach(keys.attach(df).withColumn(_BUCKET_COL, bucket))


def _rebalance_by_bucket(df: DataFrame, layout: _TableLayout) -> DataFrame:
    """Rebalance so that each small bucket gets one file and large buckets are split across tasks.

    Grouped rows skip the rebalance if each partition already contains whole buckets.
    """
    bucketed_df = _add_bucket_column(df, layout)
    if layout.grouped and layout.bucket_count % get_shuffle_partitions(df) == 0:
        return bucketed_df
    return bucketed_df.hint("rebalance", _BUCKET_COL)


def _list_parts(release: Release, table: str) -> dict[int, _BucketPart]:
    parts = {}
    for name in Folder(release.spark, release.path(table)).names():
        if name.startswith(f"{_BUCKET_COL}="):
            size = Folder(release.spark, f"{release.path(table)}/{name}").size()
            parts[int(name.partition("=")[2])] = _BucketPart(
                f"{release.name}/{table}/{name}", size
            )
    return parts


def _read_parts(
    release: Release, layout: _TableLayout, parts: Sequence[_BucketPart]
) -> DataFrame:
    schema = StructType.fromJson(layout.schema)
    if not parts:
        return create_literal_df(release.spark, [], schema)
    paths = [f"{release.root}/{part.folder}" for part in parts]
    return release.spark.read.schema(schema).parquet(*paths)


def _read_buckets(
    release: Release, layout: _TableLayout, bucket_ids: Iterable[int]
) -> DataFrame:
    parts = [part for bucket in bucket_ids for part in layout.buckets.get(bucket, [])]
    return _read_parts(release, layout, parts)
