"""Tests for training the block classifier on HTML landmarks. The inline pages are synthetic."""

from __future__ import annotations

import math
import re

import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.support import table
from tidyforce.llm import block_training
from tidyforce.llm.block_training import (
    fit,
    extract_training_examples,
    train_block_weights,
)
from tidyforce.llm.extraction import BlockWeights, main_text
from tidyforce.llm.queries import read_corpus_table

ARTICLE_TEXT = "The ferry left at dawn, and nobody on the quay had expected it to come back so soon."
PAGE = f'<nav><a href="/">Home</a></nav><div class="ad">{ARTICLE_TEXT}</div><article><p>{ARTICLE_TEXT}</article>'


def strip_landmarks(page):
    generic_html = re.sub(
        r"<(/?)(article|aside|footer|form|header|main|nav)\b", r"<\1div", page
    )
    return re.sub(r' (class|id|role)="[^"]*"', "", generic_html)


def test_extracts_articles_from_held_out_pages_without_landmarks(spark, medium_folder):
    pages = read_corpus_table(spark, medium_folder, "pages")
    weights = train_block_weights(pages.where("page_id % 4 != 0"))
    held_out = [row.html for row in pages.where("page_id % 4 = 0").collect()]
    n_correct = sum(
        main_text(strip_landmarks(page), unmarked=weights) == main_text(page)
        for page in held_out
    )
    assert n_correct >= 0.9 * len(held_out) > 0


def test_fit_recovers_known_log_odds():
    baseline = (1, 0, 0, 0, 0, 0)
    prose = (1, 0, 0, 1, 0, 0)
    examples = [
        (baseline, True, 1),
        (baseline, False, 3),
        (prose, True, 4),
        (prose, False, 1),
    ]
    weights = fit(examples, BlockWeights(), penalty=1e-6)
    assert weights.bias == pytest.approx(-math.log(3), abs=1e-3)
    assert weights.prose_tag == pytest.approx(math.log(12), abs=1e-3)
    assert weights.link_share == BlockWeights().link_share


def test_keeps_article_lists_and_tables_unseen_in_training():
    weights = fit(extract_training_examples(PAGE) * 1000, BlockWeights(), penalty=5)
    page = f"<article><p>{ARTICLE_TEXT}<ul><li>Ropes<li>Lanterns</ul><table><tr><td>Crates<td>42</table>"
    blocks = main_text(page, unmarked=weights).split("\n\n")
    assert blocks == [ARTICLE_TEXT, "Ropes", "Lanterns", "Crates", "42"]


def test_training_skips_unusable_pages_and_duplicates(spark):
    long_page = PAGE + "<div>Long." * 5000
    htmls = [None, "", "<nav>Menu", ARTICLE_TEXT, PAGE, PAGE, PAGE, long_page]
    rows = [(None, page) for page in htmls]
    pages = with_conflicting_columns(table(spark, "page_id long, html string", rows))
    examples = extract_training_examples(PAGE) + extract_training_examples(long_page)
    assert train_block_weights(pages) == fit(examples, BlockWeights(), penalty=5)
    assert train_block_weights(pages.limit(0)) == BlockWeights()


def test_max_pages_limits_sample_size(spark, monkeypatch):
    pages = table(spark, "html string", [(f"{PAGE}{number}",) for number in range(300)])
    monkeypatch.setattr(
        block_training, "fit", lambda examples, *_: max(ex[2] for ex in examples)
    )
    assert 10 <= round(train_block_weights(pages, max_pages=30)) <= 30
