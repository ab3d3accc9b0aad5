"""Tests for tokenization, cutting-stock planning and sequence packing."""

from __future__ import annotations

import itertools
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_passes_columns_through,
    documents,
    with_conflicting_columns,
)
from tests.support import to_multiset, table
from tidyforce.llm.cutting_stock import find_best_pattern, plan_bins, solve_relaxation
from tidyforce.llm.packing import assemble_sequences, pack_pieces
from tidyforce.llm.queries import (
    TOKENIZER_FILE,
    pack_documents,
    packed_pieces,
    read_corpus_table,
)
from tidyforce.llm.tokens import tokenize_and_split


def get_tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(rows, max_length, tokenizer_file=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), max_length):
            piece = ids[start : start + max_length]
            yield doc_id, start, len(piece), len(ids), piece.tobytes()


def get_sequence_lengths(packed):
    """Return each sequence's length, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(packed, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


def assert_valid_packing(packed, rows):
    expected = [
        (*piece, zlib.crc32(ids)) for *piece, ids in expected_pieces(rows, 2048)
    ]
    assert to_multiset(
        [(p.doc_id, p.start, p.length, p.doc_tokens, p.ids_crc32) for p in packed]
    ) == to_multiset(expected)
    assert max(get_sequence_lengths(packed)) <= 2048


@pytest.mark.parametrize("seed", range(10))
def test_knapsack_finds_highest_value_pattern(seed):
    widths = np.array([3, 4, 7, 9])
    prices = np.random.default_rng(seed).uniform(-0.2, 1, 4)
    feasible = [p for p in itertools.product(range(7), repeat=4) if widths @ p <= 20]
    value, pattern = find_best_pattern(widths, prices, 20)
    assert widths @ pattern <= 20
    assert (
        value
        == pytest.approx(prices @ pattern)
        == pytest.approx(max(feasible @ prices))
    )


def test_column_generation_beats_first_fit_decreasing():
    # First-fit decreasing needs 1,100 bins here; the optimal solution fills exactly 900.
    widths = np.array([23, 26, 27, 51])
    demand = np.array([1200, 600, 600, 600])
    assert solve_relaxation(widths, demand, 100)[1].sum() == pytest.approx(900)
    assert sum(n_bins for _, n_bins in plan_bins(widths, demand, 100)) == 900


@pytest.mark.parametrize("most", [2, 100, 10**11])
def test_plan_meets_demand_exactly(most):
    widths = np.arange(1, 129)
    demand = np.random.default_rng(most).integers(1, most + 1, len(widths))
    plan = plan_bins(widths, demand, 128)
    assert all(0 < widths @ pattern <= 128 and n_bins > 0 for pattern, n_bins in plan)
    assert (sum(pattern * n_bins for pattern, n_bins in plan) == demand).all()


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_pieces_match_full_text_tokenization(spark, name, by_word):
    rng = random.Random(1)
    parts = [*"aJİΣé 1.'\t\n ̣́̌̈́가Å\x00\x85😀", "'s", "  "]
    parts += ["<|endoftext|>", "क़", "שּׁ", "ཱི"]
    rows = [(n, "".join(rng.choices(parts, k=n % 60)), "") for n in range(1500)]
    pieces = tokenize_and_split(
        documents(spark, rows),
        get_tokenizer_path(name),
        end_id=1,
        max_length=16,
        by_word=by_word,
    )
    assert to_multiset(pieces) == to_multiset(expected_pieces(rows, 16, name))


def test_handles_edge_case_documents(odd_docs, no_docs):
    assert_valid_packing(pack_documents(odd_docs).collect(), EDGE_CASE_ROWS)
    assert pack_documents(no_docs).collect() == []


def test_packs_sample_documents_with_little_padding(spark, medium_folder):
    packed = packed_pieces(spark, medium_folder).collect()
    assert_valid_packing(packed, read_corpus_table(spark, medium_folder).collect())
    assert np.mean(get_sequence_lengths(packed)) > 0.99 * 2048


def test_packs_duplicate_pieces_and_preserves_columns(spark):
    pieces = table(spark, "doc_id long, start long, length long", [(None, 0, 4)] * 9)
    packed = pack_pieces(
        with_conflicting_columns(pieces).withColumn("Offset", F.lit(-1)), 12
    ).collect()
    assert get_sequence_lengths(packed) == [12, 12, 12]
    assert_passes_columns_through(packed)


@pytest.mark.parametrize("length", [None, 0, 13])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 12"):
        pack_pieces(
            table(spark, "doc_id long, start long, length long", [(1, 0, length)]), 12
        )


def test_pads_sequences_unless_length_is_power_of_two(spark):
    pieces = [(0, 2, [7]), (0, 0, [5, 6]), (1, 0, [1, 2, 3, 4])]
    rows = [
        (*position, len(ids), np.array(ids, "<u4").tobytes())
        for *position, ids in pieces
    ]
    packed = table(
        spark, "sequence_id long, offset long, length long, ids binary", rows
    )
    sequences = sorted(assemble_sequences(packed, 8, pad_id=9).collect())
    assert [
        (row.offsets, np.frombuffer(row.ids, "<u4").tolist()) for row in sequences
    ] == [
        ([0, 2], [5, 6, 7, 9, 9, 9, 9, 9]),
        ([0], [1, 2, 3, 4]),
    ]
