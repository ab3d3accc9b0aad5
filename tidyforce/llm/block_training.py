"""Weakly supervised training of the ``extraction`` block classifier on an unlabeled crawl.

Many pages mark their main content with a tag, role or class. These landmarks provide weak labels
for their blocks, which are used to fit a crawl-specific logistic regression on length,
punctuation, tag and link features. These are the only signals on pages without landmarks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tidyforce.llm.expressions import null_to_empty
from tidyforce.llm.extraction import BlockWeights, TextFeatures, extract_text_features
from tidyforce.llm.html_blocks import parse_blocks

# A block's feature vector, its content label, and the number of pages with that combination.
TrainingExample = tuple[Sequence[float], bool, int]
_EXAMPLES = pa.list_(
    pa.struct(
        {
            "features": pa.list_(pa.float64()),
            "is_content": pa.bool_(),
            "pages": pa.int64(),
        }
    )
)

_MAX_STEPS, _TOLERANCE = 1000, 1e-7


def train_block_weights(
    pages: DataFrame,
    html_column: str = "html",
    *,
    max_pages: int = 1000,
    prior: BlockWeights = BlockWeights(),
    penalty: float = 5.0,
) -> BlockWeights:
    """Refit the ``TextFeatures`` weights of ``prior`` for use as ``unmarked`` in ``extract_main_text``.

    Samples at most ``max_pages`` whole pages by HTML hash. Each (features, label) pair counts once
    per page, so long pages cannot dominate. ``penalty`` sets the L2 regularization toward ``prior``.
    Pages are deduplicated by HTML, and other columns are ignored. Null or empty pages and pages
    without landmarks yield no examples; if there are no examples, ``prior`` is returned.

    Features are rounded to one decimal place, so fewer than 40,000 rows are collected to the driver.
    """

    @F.arrow_udf(from_arrow_type(_EXAMPLES))
    def extract_examples_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_training_examples(html.as_py()) for html in html_batch], _EXAMPLES
        )

    html_hash = F.xxhash64("html")
    examples_df = (
        pages.select(null_to_empty(html_column).alias("html"))
        .where(F.pmod(html_hash, max(pages.count(), 1)) < max_pages)
        .distinct()
        .select(html_hash.alias("draw"), extract_examples_udf("html").alias("examples"))
        .orderBy("draw")
        .limit(max_pages)
        .select(F.inline("examples"))
        .groupBy("features", "is_content")
        .sum("pages")
    )
    return fit(sorted(examples_df.collect()), prior, penalty)


def extract_training_examples(html: str) -> list[TrainingExample]:
    """Return a page's distinct training examples, or an empty list if it has no marked content."""
    blocks = parse_blocks(html)
    if not any(block.is_marked_content for block in blocks):
        return []
    distinct_examples = {
        (
            tuple(round(float(value), 1) for value in extract_text_features(block)),
            block.is_marked_content,
        )
        for block in blocks
    }
    return [(*example, 1) for example in sorted(distinct_examples)]


def fit(
    examples: Sequence[TrainingExample], prior: BlockWeights, penalty: float
) -> BlockWeights:
    """Fit a logistic regression with a Gaussian prior. A Hessian upper bound prevents divergence."""
    if not examples:
        return prior
    features, labels, counts = (np.array(column, float) for column in zip(*examples))
    weights = prior_weights = np.array(
        [getattr(prior, name) for name in TextFeatures._fields]
    )
    hessian_bound = features.T * counts @ features / 4 + penalty * np.eye(
        len(prior_weights)
    )
    for _ in range(_MAX_STEPS):
        errors = (1 + np.tanh(features @ weights / 2)) / 2 - labels
        gradient = features.T @ (counts * errors) + penalty * (weights - prior_weights)
        step = np.linalg.solve(hessian_bound, gradient)
        weights = weights - step
        if np.abs(step).max() < _TOLERANCE:
            break
    return replace(prior, **dict(zip(TextFeatures._fields, weights.round(3).tolist())))
