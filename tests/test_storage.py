"""Tests for atomic releases and shared storage of intermediate results."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import to_multiset
from tidyforce.sources import workspace
from tidyforce.sources.releases import (
    get_latest_release,
    create_release,
    publish,
    read_published,
)


def mock_session_without_checkpoint_dir(master):
    """Return a mock session, since a real session's checkpoint directory cannot be unset."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_republish_replaces_tables_and_preserves_previous_release(spark, output):
    first = publish(output, numbers=spark.range(3))
    second = publish(output, numbers=first.read("numbers").where("id > 0"))
    assert (first.number, second.number) == (1, 2)
    assert to_multiset(read_published(spark, output, "numbers")) == to_multiset(
        [(1,), (2,)]
    )
    assert first.read("numbers").count() == 3


def test_publish_is_atomic_when_one_table_fails(spark, output):
    publish(output, good=spark.range(1), bad=spark.range(1))
    failing_df = spark.range(5).select(
        F.raise_error("out of order").cast("long").alias("id")
    )
    with pytest.raises(PySparkException, match="out of order"):
        publish(output, good=spark.range(5), bad=failing_df)
    assert read_published(spark, output, "good").count() == 1
    assert publish(output, good=spark.range(7)).number == 2
    assert read_published(spark, output, "good").count() == 7


def test_written_tables_are_not_visible_until_published(spark, output):
    draft = create_release(spark, output).write(numbers=spark.range(3))
    with pytest.raises(FileNotFoundError):
        read_published(spark, output, "numbers")
    draft.publish(day="Monday")
    assert get_latest_release(spark, output).notes == {"day": "Monday"}


def test_publish_preserves_unrelated_files_in_output_folder(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    publish(str(tmp_path), numbers=spark.range(1))
    publish(str(tmp_path), numbers=spark.range(2))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_intermediate_results_are_written_to_shared_folder(spark):
    folder = workspace.get_shared_folder(spark).removeprefix("file:")
    assert all(folder in path for path in workspace.store(spark.range(3)).inputFiles())
    assert workspace.checkpoint(spark.range(3)).count() == 3
    assert folder in spark.sparkContext.getCheckpointDir()


def test_scratch_scope_deletes_only_its_own_intermediate_results(spark, output):
    def files_exist(df):
        return all(Path(urlparse(file).path).exists() for file in df.inputFiles())

    unscoped_df = workspace.store(spark.range(3))
    with workspace.scratch_scope():
        scoped_df = workspace.store(unscoped_df)
        with workspace.scratch_scope():
            nested_df = workspace.store(scoped_df)
        assert files_exist(scoped_df) and not files_exist(nested_df)
        release = publish(output, numbers=scoped_df)
    assert files_exist(unscoped_df) and not files_exist(scoped_df)
    assert release.read("numbers").count() == 3


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = mock_session_without_checkpoint_dir("yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert workspace.get_shared_folder(cluster_session) == "hdfs:///shared"


def test_local_session_reuses_default_shared_folder():
    local_session = mock_session_without_checkpoint_dir("local[2]")
    assert workspace.get_shared_folder(local_session) == workspace.get_shared_folder(
        local_session
    )
