"""Materialization of intermediate results in shared storage, where they survive executor loss."""

from __future__ import annotations

import atexit
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tidyforce.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@dataclass(frozen=True)
class _PersistedDataFrame:
    rows: DataFrame

    def remove(self) -> None:
        self.rows.unpersist()


# Resources created by ``store`` and ``persist_in_scope`` per open scratch scope, innermost first.
_scopes: ContextVar[tuple[list[Folder | _PersistedDataFrame], ...]] = ContextVar(
    "scratch_scopes", default=()
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a folder that ends with the process.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="tidyforce-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def generate_scratch_path(spark: SparkSession, prefix: str = "output") -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/tidyforce/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so that a plan can reuse it without recomputation."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def store(rows: DataFrame, *, outlive_scope: bool = False) -> DataFrame:
    """Materialize a DataFrame as Parquet and read it back.

    This is slower to write than ``checkpoint`` but takes about a quarter of the space. It also
    gives Spark accurate size statistics, so a small result can be broadcast. With
    ``outlive_scope``, the files belong to the parent of the current ``scratch_scope``, if any.
    """
    spark = rows.sparkSession
    path = generate_scratch_path(spark, "step")
    rows.write.parquet(path)
    if scopes := _scopes.get()[1 if outlive_scope else 0 :]:
        scopes[0].append(Folder(spark, path))
    return spark.read.schema(rows.schema).parquet(path)


def persist_in_scope(rows: DataFrame) -> DataFrame:
    """Eagerly persist a DataFrame to executor disks until the current ``scratch_scope`` exits.

    Unlike ``checkpoint``, this preserves partitioning information, avoiding another shuffle.
    As with shuffle files, the data is recomputed if an executor is lost.
    """
    rows = rows.persist(StorageLevel.DISK_ONLY)
    if scopes := _scopes.get():
        scopes[0].append(_PersistedDataFrame(rows))
    # Materialize the cache now so that concurrent readers do not each compute the rows.
    rows.count()
    return rows


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up intermediate results when the block or decorated function exits.

    Deletes the folders written by ``store`` and unpersists the DataFrames cached by
    ``persist_in_scope`` within the scope. Results that depend on those folders must be published
    before it exits. Nothing else is removed.
    """
    resources: list[Folder | _PersistedDataFrame] = []
    token = _scopes.set((resources, *_scopes.get()))
    try:
        yield
    finally:
        _scopes.reset(token)
        for resource in resources:
            resource.remove()
