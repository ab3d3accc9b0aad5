"""Main text extraction from web pages by minimum-cut labelling of text blocks.

A linear classifier scores each block with the log-odds of being content. The scores become edge
capacities to the source (content) or the sink (boilerplate). Smoothness edges connect each block
to the next block and to its next sibling in the element tree, with higher weights for blocks that
are closer in the tree. Maximum flow then finds the minimum-cost labelling of the whole page, so a
short line inside an article is kept and an isolated sentence between menus is dropped. See Pang
and Lee, "A sentimental education" (ACL 2004).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyforce.llm.expressions import null_to_empty
from tidyforce.llm.html_blocks import Block, Element, parse_blocks, tree_distance
from tidyforce.llm.min_cut import find_source_side

_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_SENTENCE_ENDS = tuple(".!?…。！？")

# Scale log-odds to integer capacities so that the max-flow computation is exact.
_CAPACITY_SCALE = 100


class TextFeatures(NamedTuple):
    """Block features that do not depend on layout markers. Field names match ``BlockWeights``."""

    bias: int
    log_length: float
    ends_sentence: bool
    prose_tag: bool
    title: bool
    link_share: float


@dataclass(frozen=True)
class BlockWeights:
    """Feature weights in log-odds, and penalties for labelling neighbouring blocks differently."""

    bias: float = -3.5
    log_length: float = 0.8
    ends_sentence: float = 0.7
    prose_tag: float = 0.8
    title: float = 2.0
    link_share: float = -5.0
    in_article: float = 3.0
    beside_article: float = -5.0
    in_furniture: float = -14.0
    adjacency: float = 3.0
    siblings: float = 0.7


def extract_main_text(
    pages: DataFrame,
    html_column: str = "html",
    weights: BlockWeights = BlockWeights(),
    unmarked: BlockWeights | None = None,
) -> DataFrame:
    """Add a ``text`` column with each page's content blocks in order, separated by blank lines.

    If given, ``unmarked`` replaces ``weights`` for pages without article markup.
    ``block_training`` learns those weights from the pages that have it.

    Each page is processed independently, without a shuffle. Duplicate rows are preserved, other
    columns pass through unchanged, and empty input returns an empty DataFrame. Null or empty HTML
    and pages without content produce an empty string. Ties are labelled as boilerplate. An
    existing ``text`` column is overwritten.
    """

    @F.arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(html.as_py(), weights, unmarked) for html in batch), pa.string()
        )

    return pages.withColumn("text", extract(null_to_empty(html_column)))


def main_text(
    html: str,
    weights: BlockWeights = BlockWeights(),
    unmarked: BlockWeights | None = None,
) -> str:
    """Return the content blocks of a single page, separated by blank lines."""
    blocks = parse_blocks(html)
    has_article = any(block.is_marked_content for block in blocks)
    if unmarked and not has_article:
        weights = unmarked
    scores = [
        round(_CAPACITY_SCALE * _log_odds(b, has_article, weights)) for b in blocks
    ]
    is_content = find_source_side(scores, _smoothness_edges(blocks, weights))
    return "\n\n".join(block.text for block, keep in zip(blocks, is_content) if keep)


def extract_text_features(block: Block) -> TextFeatures:
    """Compute the classifier's text features for a block."""
    return TextFeatures(
        bias=1,
        log_length=math.log(len(block.text)),
        ends_sentence=block.text.endswith(_SENTENCE_ENDS),
        prose_tag=block.element.tag in _PROSE_TAGS,
        title=block.element.tag == "h1",
        link_share=block.link_share,
    )


def _log_odds(block: Block, page_has_article: bool, weights: BlockWeights) -> float:
    element = block.element
    features = extract_text_features(block)
    return (
        sum(
            getattr(weights, name) * value
            for name, value in zip(features._fields, features)
        )
        + weights.in_article * element.in_article
        + weights.beside_article * (page_has_article and not element.in_article)
        + weights.in_furniture * element.in_furniture
    )


def _smoothness_edges(
    blocks: list[Block], weights: BlockWeights
) -> Iterator[tuple[int, int, int]]:
    last_child_index: dict[Element | None, int] = {}
    for index, block in enumerate(blocks):
        if index:
            distance = tree_distance(blocks[index - 1].element, block.element)
            yield index - 1, index, round(
                _CAPACITY_SCALE * weights.adjacency / (1 + distance)
            )
        parent = block.element.parent
        if parent in last_child_index:
            yield last_child_index[parent], index, round(
                _CAPACITY_SCALE * weights.siblings
            )
        last_child_index[parent] = index
