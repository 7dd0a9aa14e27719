"""Extract the main text of web pages using a minimum cut between content and boilerplate.

Each block's log-odds of being content come from a logistic classifier and the page's markup, and are
used as source and sink capacities. Smoothness edges between consecutive blocks and between siblings
penalise labelling nearby blocks differently. As a result, a short line within an article is kept,
while a long sentence surrounded by menus is dropped.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.arrays import make_row_udf, sigmoid
from starforge.llm.columns import draw, utf8
from starforge.llm.html_blocks import Block, Element
from starforge.llm.html_layout import Layout, is_title
from starforge.llm.min_cut import solve_min_cut

# Log-odds weight of each block feature before any training.
PRIOR_WEIGHTS = {
    "bias": -3.0,
    "length": 1.5,
    "link_share": -5.0,
    "ends_sentence": 0.3,
    "paragraph": 0.5,
    "title": 3.5,
    "stock_phrase": -2.0,
    "in_story": 4.0,
}
# Log-odds offsets for blocks marked as boilerplate, inside a marked article, or outside a marked article.
BOILERPLATE = -20.0
ARTICLE = 3.0
BESIDE_ARTICLE = -3.0
# Cut costs for consecutive siblings (halved for each extra step of tree distance)
# and for non-consecutive siblings.
NEIGHBOUR_COST, SIBLING_COST = 1.0, 0.5

_CAPACITY_SCALE = 100
_PARAGRAPH_TAGS = ("p", "blockquote", "pre")
_SENTENCE_TERMINATORS = tuple(".!?\"'”»)。")
# Phrases typical of notices and ads. Only checked in short blocks.
_BOILERPLATE_PHRASE_PATTERN = re.compile(
    "©|advertisement|all rights reserved|cookies|log in|newsletter|privacy policy|share this|sign in"
    "|sponsored|subscribe"
)
_SHORT_BLOCK_CHARS = 200


def extract_block_features(layout: Layout) -> np.ndarray:
    """Return a feature matrix with one row per block and columns in `PRIOR_WEIGHTS` order."""
    rows = [
        (
            1.0,
            min(math.log1p(len(block.text) / 20) / 3, 1.0),
            block.link_share,
            block.text.endswith(_SENTENCE_TERMINATORS),
            block.owner.tag in _PARAGRAPH_TAGS,
            is_title(block),
            len(block.text) < _SHORT_BLOCK_CHARS
            and bool(_BOILERPLATE_PHRASE_PATTERN.search(block.text.lower())),
            block.owner in layout.story,
        )
        for block in layout.blocks
    ]
    return np.array(rows, np.float64).reshape(-1, len(PRIOR_WEIGHTS))


def compute_markup_log_odds(layout: Layout) -> list[float]:
    def get_log_odds(owner: Element) -> float:
        if owner in layout.boilerplate:
            return BOILERPLATE
        if owner in layout.article:
            return ARTICLE
        return BESIDE_ARTICLE if layout.article else 0.0

    return [get_log_odds(block.owner) for block in layout.blocks]


def build_smoothness_edges(blocks: Sequence[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield pairs of block indices with the cost of labelling the two blocks differently."""
    last_index_by_parent: dict[Element | None, int] = {}
    for index, block in enumerate(blocks):
        if index:
            tree_distance = (
                blocks[index - 1].owner.depth
                + block.owner.depth
                - 2 * block.shared_depth
            )
            yield index - 1, index, NEIGHBOUR_COST * 0.5 ** max(tree_distance - 2, 0)
        sibling_index = last_index_by_parent.get(block.owner.parent, index)
        if sibling_index < index - 1:
            yield sibling_index, index, SIBLING_COST
        last_index_by_parent[block.owner.parent] = index


def html_to_main_text(html: bytes, weights: np.ndarray) -> str:
    layout = _parse_layout(html)
    log_odds = extract_block_features(layout) @ weights + compute_markup_log_odds(
        layout
    )
    edges = (
        (u, v, round(cost * _CAPACITY_SCALE))
        for u, v, cost in build_smoothness_edges(layout.blocks)
    )
    is_content = solve_min_cut(
        np.rint(log_odds * _CAPACITY_SCALE).astype(int).tolist(), edges
    )
    return "\n".join(
        block.text
        for block, keep in zip(layout.blocks, is_content, strict=True)
        if keep
    )


def fit_block_weights(
    pages: DataFrame,
    sample_pages: int = 500,
    sample_blocks: int = 20_000,
    prior_strength: float = 0.1,
) -> np.ndarray:
    """Fit the block classifier on a crawl, using weak labels from pages with article markup.

    Samples about `sample_pages` pages and uses at most `sample_blocks` blocks. The weights are regularised
    towards `PRIOR_WEIGHTS`, and equal them if no sampled page has a marked article.
    """

    def label_blocks(html: bytes) -> list[tuple[np.ndarray, bool]]:
        layout = _parse_layout(html)
        log_odds = compute_markup_log_odds(layout)
        if ARTICLE not in log_odds:
            return []
        return [
            (row, score == ARTICLE)
            for row, score in zip(extract_block_features(layout), log_odds, strict=True)
        ]

    blocks = make_row_udf(
        label_blocks, "array<struct<features:array<double>,is_content:boolean>>"
    )(utf8("html"))
    sample = pages.filter(draw("html") < sample_pages / max(pages.count(), 1))
    sample = sample.select(draw("html").alias("turn"), blocks.alias("blocks")).select(
        "turn", F.inline("blocks")
    )
    rows = sample.orderBy(*sample.columns).limit(sample_blocks).toArrow()
    prior = weights = np.array(list(PRIOR_WEIGHTS.values()))
    if len(rows):
        features = np.stack(rows["features"].to_numpy())
        is_content = rows["is_content"].to_numpy()
        # Features lie in [0, 1], which bounds the curvature of the loss and gives a safe step size.
        step_size = 1 / (len(prior) / 4 + prior_strength)
        for _ in range(300):
            errors = sigmoid(features @ weights) - is_content
            weights = weights - step_size * (
                errors @ features / len(rows) + prior_strength * (weights - prior)
            )
    return weights


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] = tuple(PRIOR_WEIGHTS.values())
) -> DataFrame:
    """Replace `html` with `text`, which holds the content blocks in document order, one per line.

    Runs in one pass without a shuffle. Character references are decoded and whitespace within a block is
    collapsed. Null, empty and boilerplate-only pages produce an empty string. Pages are never truncated
    by length or depth. Duplicate rows are preserved, an existing `text` column is overwritten, and empty
    input returns no rows.
    """
    weights = np.asarray(weights, np.float64)
    extract_udf = make_row_udf(lambda html: html_to_main_text(html, weights), "string")
    return pages.withColumn("text", extract_udf(utf8("html"))).drop("html")


def _parse_layout(html: bytes) -> Layout:
    return Layout(html.decode("utf-8-sig", errors="replace"))
