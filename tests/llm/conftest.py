from __future__ import annotations

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tidyforce.session import using


@pytest.fixture(autouse=True)
def few_tasks(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.leafNodeDefaultParallelism": "3",
    }
    with using(spark, settings):
        yield


@pytest.fixture
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])
