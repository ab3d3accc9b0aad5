"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import unicodedata
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidyforce.operators.skew import HOT_KEY_ROWS_SETTING
from tidyforce.schemas import LAYOFF_RECORDS, TABLES
from tidyforce.sources.tables import create_literal_df

# Force large-data code paths on small tables: hot keys, shuffle joins and many partitions.
LARGE_DATA_CONF = {
    HOT_KEY_ROWS_SETTING: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def table(spark, schema, rows):
    """Create a DataFrame from tuples, given a StructType or DDL schema."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return create_literal_df(spark, rows, schema)


def records(spark, *reports):
    """Create a DataFrame of layoff records from dicts, filling omitted columns with null."""
    rows = [tuple(map(report.get, LAYOFF_RECORDS.names)) for report in reports]
    return table(spark, LAYOFF_RECORDS, rows)


def to_multiset(rows):
    """Convert a DataFrame or list of rows to a multiset, rounding floats to 12 significant digits."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def write_parquet_file(path: Path, schema, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    row_dicts = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), path)


def write_tables(folder: Path, tables):
    """Write each input table as three Parquet files. Tables not provided are written empty."""
    for name, schema in TABLES.items():
        for part in range(3):
            rows = tables.get(name, [])[part::3]
            write_parquet_file(
                folder / f"{name}.parquet" / f"{part}.parquet", schema, rows
            )
    return str(folder)


def run_duckdb_query(folder, sql):
    """Run a DuckDB query over the tables in a folder and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(folder, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, folder, sql):
    """Assert that a DataFrame matches a DuckDB query's columns, types and rows, ignoring row order."""
    expected = run_duckdb_query(folder, sql)
    actual_schema = to_arrow_schema(df.schema)
    assert (actual_schema.names, actual_schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    actual_rows = to_multiset(df)
    expected_rows = to_multiset([row.values() for row in expected.to_pylist()])
    assert (
        actual_rows == expected_rows
    ), f"extra: {list(actual_rows - expected_rows)[:3]}, missing: {list(expected_rows - actual_rows)[:3]}"


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan as a string."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return (
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    ).toString()


def fold(text):
    """Lowercase text and strip accents using Python's own Unicode database."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(
        c for c in decomposed if not unicodedata.category(c).startswith("M")
    ).lower()


def find_components_brute_force(items, has_edge):
    """Return the connected components of a list using pairwise comparison."""
    unvisited, components = list(items), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            remaining = []
            for candidate in unvisited:
                (component if has_edge(node, candidate) else remaining).append(
                    candidate
                )
            unvisited = remaining
        components.append(component)
    return components
