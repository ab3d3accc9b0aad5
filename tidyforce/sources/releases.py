"""Atomic publishing of Parquet tables.

A job writes its tables to a new versioned folder, then commits by writing a manifest. Readers use
the latest folder that has a manifest. As a result, a failed run leaves the previous release intact,
a rerun never duplicates rows, and a table can be rebuilt from its own previous version. A release
that updates only some tables references the existing files of the others. Nothing is overwritten
or deleted. Concurrent writers to the same output folder are not supported.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidyforce.sources.files import Folder

MANIFEST_FILE = "_release.json"
_RELEASE_NAME_PATTERN = re.compile(r"v([0-9]{9})-[0-9a-f]{8}")

_log = logging.getLogger(__name__)


@dataclass
class Release:
    """One version of a job's tables, visible to readers of ``root`` once published.

    ``carried`` maps each unchanged table to the earlier release that contains its files.
    """

    spark: SparkSession
    root: str
    name: str
    schemas: dict[str, StructType] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    carried: dict[str, str] = field(default_factory=dict)

    @property
    def number(self) -> int:
        """The release's sequence number, starting at 1."""
        return _parse_release_number(self.name)

    def path(self, table_name: str) -> str:
        """Return the path of a table's Parquet folder."""
        return f"{self.root}/{self.carried.get(table_name, self.name)}/{table_name}"

    def read(self, table_name: str) -> DataFrame:
        """Read a table from this release."""
        return self.spark.read.schema(self.schemas[table_name]).parquet(
            self.path(table_name)
        )

    def write(
        self, partition_by: Sequence[str] = (), /, **tables: DataFrame
    ) -> Release:
        """Write tables concurrently so that a small table does not leave the cluster idle."""
        self.carried = {
            name: source for name, source in self.carried.items() if name not in tables
        }

        def write_table(name: str) -> None:
            tables[name].write.parquet(
                self.path(name), partitionBy=list(partition_by) or None
            )

        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(write_table), name)
                for name in tables
            ]
        for future in futures:
            future.result()
        self.schemas.update({name: df.schema for name, df in tables.items()})
        return self

    def publish(self, **notes: Any) -> Release:
        """Atomically publish all written tables, storing ``notes`` as JSON metadata."""
        self.notes = notes
        schemas = {name: schema.jsonValue() for name, schema in self.schemas.items()}
        manifest = json.dumps(
            {"schemas": schemas, "notes": notes, "carried": self.carried}
        )
        Folder(self.spark, f"{self.root}/{self.name}").write_text(
            MANIFEST_FILE, manifest
        )
        _log.info("published %s in %s/%s", list(self.schemas), self.root, self.name)
        return self

    def predecessors(self) -> list[str]:
        """List the names of earlier releases, including unpublished ones left by failed runs."""
        names = _list_release_names(Folder(self.spark, self.root))
        return [name for name in names if _parse_release_number(name) < self.number]

    def successor(self) -> Release:
        """Create the next release as an empty, unpublished draft."""
        return _create_draft_release(self.spark, self.root, self.number + 1)

    def amended(self) -> Release:
        """Create the next release as a draft that inherits every table it does not rewrite."""
        carried = {name: self.carried.get(name, self.name) for name in self.schemas}
        return replace(self.successor(), schemas=dict(self.schemas), carried=carried)


def _parse_release_number(name: str) -> int:
    return int(_RELEASE_NAME_PATTERN.fullmatch(name).group(1))


def _create_draft_release(spark: SparkSession, root: str, number: int) -> Release:
    # The random suffix prevents a rerun from colliding with files left by a failed run.
    return Release(spark, root, f"v{number:09d}-{uuid.uuid4().hex[:8]}")


def _list_release_names(folder: Folder) -> list[str]:
    """List the published and unpublished releases in a folder, oldest first."""
    return list(filter(_RELEASE_NAME_PATTERN.fullmatch, folder.names()))


def get_latest_release(spark: SparkSession, root: str) -> Release | None:
    """Return the latest published release under ``root``, or None if there is none."""
    folder = Folder(spark, root)
    for name in reversed(_list_release_names(folder)):
        if manifest_json := folder.read_text(f"{name}/{MANIFEST_FILE}"):
            manifest = json.loads(manifest_json)
            schemas = {
                table: StructType.fromJson(schema)
                for table, schema in manifest["schemas"].items()
            }
            carried = manifest.get("carried", {})
            return Release(spark, root, name, schemas, manifest["notes"], carried)
    return None


def create_release(spark: SparkSession, root: str) -> Release:
    """Create an empty draft release that will supersede the latest one under ``root``."""
    latest = get_latest_release(spark, root)
    return latest.successor() if latest else _create_draft_release(spark, root, 1)


def publish(root: str, **tables: DataFrame) -> Release:
    """Write tables to a new release and publish it."""
    spark = next(iter(tables.values())).sparkSession
    return create_release(spark, root).write(**tables).publish()


def publish_table_updates(root: str, **tables: DataFrame) -> Release:
    """Publish new versions of the given tables, preserving the other tables and the metadata."""
    latest = get_latest_release(next(iter(tables.values())).sparkSession, root)
    if latest is None:
        return publish(root, **tables)
    return latest.amended().write(**tables).publish(**latest.notes)


def read_published(spark: SparkSession, root: str, table_name: str) -> DataFrame:
    """Read a table from the latest published release under ``root``."""
    release = get_latest_release(spark, root)
    if release is None:
        raise FileNotFoundError(f"nothing is published under {root}")
    return release.read(table_name)
