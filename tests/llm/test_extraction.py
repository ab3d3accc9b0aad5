"""Tests for main-text extraction and its minimum-cut solver. The pages are synthetic."""

from __future__ import annotations

import html
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import assert_passes_columns_through, with_conflicting_columns
from tests.support import table
from tidyforce.llm.extraction import BlockWeights, extract_main_text, main_text
from tidyforce.llm.min_cut import find_source_side
from tidyforce.llm.queries import page_main_texts, read_corpus_table

FIRST_PARAGRAPH = "The ferry left at dawn, and nobody on the quay had expected it to come back so soon."
SECOND_PARAGRAPH = "By noon the harbour master had counted every crate twice and found that none was lost."
MENU = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "Sport", "Weather")
)


@pytest.mark.parametrize("seed", range(40))
def test_min_cut_minimizes_cost_then_source_side_size(seed):
    rng = random.Random(seed)
    node_scores = [rng.randint(-6, 6) for _ in range(8)]
    edges = [(*rng.sample(range(8), 2), rng.randint(0, 5)) for _ in range(12)]

    def cost(labels):
        unary_cost = sum(
            abs(score)
            for score, label in zip(node_scores, labels)
            if (score > 0) != label
        )
        return unary_cost + sum(
            weight for a, b, weight in edges if labels[a] != labels[b]
        ), sum(labels)

    expected = min(itertools.product([False, True], repeat=8), key=cost)
    assert tuple(find_source_side(node_scores, edges)) == expected


@pytest.mark.parametrize(
    "page",
    [
        f"""<html><head><title>Site</title><style>p{{}}</style><script>x="</p>"</script></head>
        <body class="has-sidebar"><header><h1>Daily Made-Up</h1></header><nav><ul>{MENU}</ul></nav>
        <div id="cookieNotice"><p>{SECOND_PARAGRAPH}</p></div><!-- <p>a comment</p> -->
        <main><article><header><h1>Ferry</h1></header><p>{FIRST_PARAGRAPH}<div class="ad">{SECOND_PARAGRAPH}</div>
        <p>{SECOND_PARAGRAPH}<span hidden>unseen</span></article>
        <section class="comments"><article><p>{FIRST_PARAGRAPH}</p></article></section></main>
        <aside><p>{FIRST_PARAGRAPH}</p></aside><form><p>{SECOND_PARAGRAPH}</p><button>Go</button></form>
        <footer>{FIRST_PARAGRAPH}</footer>""",
        f"""<div><ul>{MENU}</ul></div><div><h1>Ferry</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div>
        <div><div><a href="/a">About</a> | <a href="/t">Terms</a></div><div>© 2026</div></div>""",
        f"""<form><table><tr><td><ul>{MENU}</ul><td><h1>Ferry</h1><p><b>{FIRST_PARAGRAPH}<br><p>{SECOND_PARAGRAPH}
        </table></form>""",
    ],
    ids=["landmarks", "bare_divs", "table_in_a_form"],
)
def test_extracts_only_article_text(page):
    assert main_text(page) == f"Ferry\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"


def test_neighbors_override_low_confidence_labels_in_both_directions():
    boilerplate = "Ask at the desk for more"
    page = f"<div><p>{FIRST_PARAGRAPH}<div>Then rain</div><p>{SECOND_PARAGRAPH}</div>"
    page += f"<ul>{MENU}<li>{boilerplate}. {boilerplate}.{MENU}"
    unsmoothed = main_text(page, BlockWeights(adjacency=0, siblings=0))
    assert "Then rain" not in unsmoothed and boilerplate in unsmoothed
    assert main_text(page) == f"{FIRST_PARAGRAPH}\n\nThen rain\n\n{SECOND_PARAGRAPH}"


def test_decodes_html_entities_and_collapses_whitespace():
    page = "<article><p> Fish\n\t&amp; chi<i>ps</i><br>&#233;&#x1F600;&lt;p&gt; </p><p> </p><p>x"
    assert main_text(page) == "Fish & chips é\U0001f600<p>\n\nx"


def test_preserves_text_before_malformed_markup():
    for malformed in (
        "<![bogus[ x ]]>",
        "<![ x",
        "<?php",
        "<!",
        "</>",
        "&#" + "9" * 5000,
    ):
        assert main_text(f"<article><p>{FIRST_PARAGRAPH}</p>{malformed}").startswith(
            FIRST_PARAGRAPH
        )


@pytest.mark.parametrize("tag", ["button", "select", "svg", "video"])
def test_unclosed_control_ends_with_parent_block(tag):
    assert (
        main_text(f"<nav><{tag}>Open</nav><article><p>{FIRST_PARAGRAPH}</p></article>")
        == FIRST_PARAGRAPH
    )


@pytest.mark.parametrize(
    ("start", "end"), [("span hidden", "span"), ("button", "button")]
)
def test_block_in_hidden_markup_does_not_close_enclosing_block(start, end):
    hidden_markup = f"<{start}><div>one</div>two</{end}>"
    page = f'<div class="post">{FIRST_PARAGRAPH}{hidden_markup}<p>{SECOND_PARAGRAPH}</p></div>'
    assert main_text(page) == f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"


def test_anchor_id_does_not_mark_heading_as_boilerplate():
    page = f'<article><p>{FIRST_PARAGRAPH}<h2 id="related-work">Related work</h2><p>{SECOND_PARAGRAPH}</article>'
    assert main_text(page) == f"{FIRST_PARAGRAPH}\n\nRelated work\n\n{SECOND_PARAGRAPH}"


@pytest.mark.parametrize(
    "names", ["has-comments", "post category-social-life", "post tag-cookies"]
)
def test_descriptive_classes_do_not_mark_article_as_boilerplate(names):
    comments = f'<div class="comments">{f"<p>{SECOND_PARAGRAPH}" * 5}</div>'
    assert (
        main_text(f'<article class="{names}"><p>{FIRST_PARAGRAPH}</article>{comments}')
        == FIRST_PARAGRAPH
    )


def test_handles_edge_case_pages(spark):
    nested_page = "<article>" + "<div>Deep." * 20_000
    rows = [
        (1, None),
        (2, ""),
        (3, "<nav>Menu"),
        (4, nested_page),
        (None, FIRST_PARAGRAPH),
        (None, FIRST_PARAGRAPH),
    ]
    pages = with_conflicting_columns(table(spark, "page_id long, html string", rows))
    result = extract_main_text(pages.withColumn("text", F.lit(0))).collect()
    nested_text = "\n\n".join(["Deep."] * 20_000)
    assert [row.text for row in result] == [
        "",
        "",
        "",
        nested_text,
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
    ]
    assert_passes_columns_through(result)
    assert extract_main_text(pages.limit(0)).collect() == []


def test_extracts_articles_from_sample_pages(spark, small_folder):
    pages = read_corpus_table(spark, small_folder, "pages")
    html_by_id = dict(pages.select("page_id", "html").collect())
    result = page_main_texts(spark, small_folder).collect()
    assert len(result) == len(html_by_id)
    for row in result:
        article = re.search(
            "<article>(.*)</article>", html_by_id[row.page_id], re.DOTALL
        )[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        assert (row.text, row.n_chars) == (
            "\n\n".join(filter(None, blocks)),
            len(row.text),
        )
