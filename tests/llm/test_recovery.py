"""Tests that results are unchanged when Spark recomputes the final stages after shuffle file loss.

This also verifies that no operator cleans up a table that its result still depends on.
"""

from __future__ import annotations

import pytest

from tests.support import to_multiset
from tests.test_recovery import simulate_shuffle_loss
from tidyforce.llm import queries


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_pieces,
        queries.language_model_scores,
        queries.document_fingerprints,
    ],
)
def test_result_is_unchanged_after_shuffle_file_loss(spark, small_folder, query):
    result = query(spark, small_folder)
    before = to_multiset(result)
    simulate_shuffle_loss(spark)
    assert before and to_multiset(result) == before
