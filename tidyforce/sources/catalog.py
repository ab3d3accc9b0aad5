"""Register tables and views in the Spark SQL catalog."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tidyforce.functions.text import match_key_sql, quoted
from tidyforce.schemas import TABLES
from tidyforce.sources.files import Folder
from tidyforce.sources.releases import Release
from tidyforce.sources.tables import read_table


def register_views(spark: SparkSession, folder: str) -> None:
    """Register a temp view per input table in ``folder`` and the ``match_key(text)`` SQL function.

    Comparing, grouping or sorting by ``match_key`` ignores case and accents.
    """
    entry_names = set(Folder(spark, folder).names())
    for name in TABLES:
        if f"{name}.parquet" in entry_names:
            read_table(spark, folder, name).createOrReplaceTempView(name)
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION match_key(text STRING) RETURNS STRING "
        f"RETURN {match_key_sql('text')}"
    )


def replace_namespace(
    release: Release, namespace: str, ddl_by_table: Mapping[str, str]
) -> None:
    """Replace a namespace's contents with release tables, given as a map of name to column DDL.

    Only catalog entries are dropped, never files. Raises ``ValueError`` if the namespace contains
    a managed table, because dropping it would also delete its data.
    """
    spark, database = release.spark, quoted(namespace)
    _create_namespace(release, database)
    existing_tables = [
        table for table in spark.catalog.listTables(database) if not table.isTemporary
    ]
    if managed_tables := [
        table.name for table in existing_tables if table.tableType == "MANAGED"
    ]:
        raise ValueError(
            f"replacing {namespace} would delete the data of {managed_tables}"
        )
    for table in existing_tables:
        object_type = "VIEW" if table.tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {object_type} {database}.{quoted(table.name)}")
    register_release_tables(release, namespace, ddl_by_table)


def register_release_tables(
    release: Release, namespace: str, ddl_by_table: Mapping[str, str]
) -> None:
    """Point the given catalog tables at a release's locations, creating any that are missing."""
    spark = release.spark
    _create_namespace(release, quoted(namespace))
    for name, column_ddl in ddl_by_table.items():
        table = f"{quoted(namespace)}.{quoted(name)}"
        params = {"path": Folder(spark, release.path(name)).location}
        if spark.catalog.tableExists(table):
            spark.sql(f"ALTER TABLE {table} SET LOCATION :path", params)
        else:
            spark.sql(
                f"CREATE TABLE {table} ({column_ddl}) USING parquet LOCATION :path",
                params,
            )


def _create_namespace(release: Release, database: str) -> None:
    location = Folder(release.spark, f"{release.root}/namespace").location
    release.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :home", {"home": location}
    )
