"""Cross-cutting tests for the corpus queries."""

from __future__ import annotations

import re
import subprocess
import sys

import duckdb
import pytest
from pyspark import cloudpickle

from tests.support import to_multiset, get_executed_plan
from tidyforce.cli import main
from tidyforce.llm import (
    extraction,
    jaccard,
    language_model,
    queries,
    queries_sql,
    toxicity,
    warc,
)
from tidyforce.llm.__main__ import COMMANDS
from tidyforce.sources.releases import read_published


@pytest.mark.parametrize("name", ["near_copy_components", "archived_pages"])
def test_query_matches_reference_sql(spark, small_folder, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{small_folder}/{table}.parquet").create_view(
                table
            )
        expected = connection.sql(getattr(queries_sql, name.upper()))
        result = getattr(queries, name)(spark, small_folder)
        assert (result.columns, to_multiset(result)) == (
            expected.columns,
            to_multiset(expected.fetchall()),
        )


@pytest.mark.parametrize("name", ["page_main_texts", "secret_spans", "toxicity_scores"])
def test_plan_has_single_scan_and_no_shuffle(spark, small_folder, name):
    plan = get_executed_plan(getattr(queries, name)(spark, small_folder))
    assert "Exchange" not in plan and plan.count("Scan parquet") == 1


@pytest.mark.parametrize("name", ["secret_spans", "quality_verdicts"])
def test_plan_has_no_python_udfs_or_cross_joins(spark, small_folder, name):
    plan = get_executed_plan(getattr(queries, name)(spark, small_folder))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_command_publishes_result(spark, small_folder, output):
    commands = {query.__name__: query for query in COMMANDS}
    main(
        ["document_fingerprints", small_folder, "--output", output, "--show", "1"],
        commands,
    )
    published_df = read_published(spark, output, "result")
    assert (
        published_df.count() == queries.read_corpus_table(spark, small_folder).count()
    )


def test_executor_code_unpickles_without_package_installed(tmp_path):
    callables = [extraction.main_text, jaccard.shingle_sets, language_model._Shard]
    callables += [toxicity._verdicts, warc._read_task, warc._write_task]
    script = (
        "import pickle, sys; sys.modules['tidyforce'] = None; "
        "assert pickle.load(sys.stdin.buffer)[0]('<article>Hi') == 'Hi'"
    )
    command = [sys.executable, "-c", script]
    subprocess.run(
        command, input=cloudpickle.dumps(callables), cwd=tmp_path, check=True
    )
