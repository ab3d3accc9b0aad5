"""Tests for the five pipeline stages, individually and end to end. The token is a fake test value."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    get_max_text_by_id,
    documents,
    generate_text,
)
from tests.support import to_multiset
from tidyforce.llm.queries import read_corpus_table
from tidyforce.session import using
from tidyforce.sources.workspace import SHARED_FOLDER_SETTING

STAGES = dict(corpus_pipeline.STAGES)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_and_empty_input(
    spark, small_folder, odd_docs, no_docs, name
):
    result = STAGES[name](spark, odd_docs, small_folder)
    output_rows = to_multiset(result)
    input_rows = to_multiset(odd_docs)
    if name == "packing":
        assert {row[0] for row in output_rows} == {
            doc_id for doc_id, *_ in EDGE_CASE_ROWS
        }
    else:
        assert result.dtypes == odd_docs.dtypes and set(output_rows) <= set(input_rows)
    if name in ("toxicity", "secret_scans"):
        assert output_rows == input_rows
    if name == "ngram_jaccard_join":
        assert sorted(row[0] for row in output_rows.elements()) == sorted(
            get_max_text_by_id(EDGE_CASE_ROWS).keys() - {5, 9}
        )
    if name == "mixing":
        assert all(count <= 3 * input_rows[row] for row, count in output_rows.items())
    assert STAGES[name](spark, no_docs, small_folder).collect() == []


def test_redaction_updates_n_chars(spark, small_folder):
    text = generate_text(1, 20)
    docs = documents(spark, [f"{text} token = 'abc123def' é"])
    (row,) = corpus_pipeline.redact_secrets(spark, docs, small_folder).collect()
    assert (row.text, row.n_chars) == (f"{text} [SECRET]' é", len(row.text))


def test_stage_outputs_propagate_to_packed_sequences(
    spark, medium_folder, tmp_path, monkeypatch
):
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def wrapper(session, docs, folder):
            stage_inputs[name] = docs.select("doc_id", "text").collect()
            return stage(session, docs, folder)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_on_stage(*entry) for entry in STAGES.items()]
    )
    with using(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with using(spark, {SHARED_FOLDER_SETTING: str(tmp_path)}):
            packed_df = corpus_pipeline.run(spark, medium_folder)
    assert len(list((tmp_path / "tidyforce").iterdir())) == 1

    raw, non_toxic, deduplicated, redacted, mixed = stage_inputs.values()
    toxic = (
        read_corpus_table(spark, medium_folder, "labels").where("toxic = 1").collect()
    )
    assert sum(row.doc_id in dict(non_toxic) for row in toxic) <= 0.1 * len(toxic)
    assert (
        len(raw)
        > len(non_toxic)
        > len(deduplicated)
        == len({text for _, text in deduplicated})
        > len(raw) / 2
    )
    assert dict(redacted).keys() == dict(deduplicated).keys()
    assert any('token = "' in text for _, text in deduplicated)
    assert not any('token = "' in text for _, text in redacted)
    assert set(mixed) < set(redacted) and max(to_multiset(mixed).values()) <= 3
    assert to_multiset(packed_df.where("start = 0").select("doc_id")) == to_multiset(
        [row[:1] for row in mixed]
    )
