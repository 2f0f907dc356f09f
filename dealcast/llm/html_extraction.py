"""Extract the main text of web pages, removing boilerplate with a minimum graph cut.

Each text block is a node. The classifier's log odds that it is content set the capacity of its
source or sink edge. Consecutive blocks are connected by edges weighted by DOM proximity. Maximum
flow then finds the minimum-cost labelling, which keeps short lines inside an article and drops
isolated sentences among menus.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode, xxhash64

from dealcast.functions.draws import DEFAULT_SEED, hash_uniform
from dealcast.llm.batches import map_texts
from dealcast.llm.corpus import valid_utf8_text
from dealcast.llm.html_blocks import (
    ARTICLE,
    ARTICLE_LENGTH,
    FORM,
    FURNITURE,
    HEADING_TAGS,
    UNMARKED,
    Block,
    Element,
    extract_blocks,
)
from dealcast.llm.html_story import HEADLINE, OUTSIDE, classify_block_positions
from dealcast.llm.min_cut import min_cut_labels
from dealcast.models.arrays import sigmoid

# Prior log-odds weights, in feature order: intercept, log length, link density, ends a sentence,
# is a paragraph, is a heading, contains a copyright sign or pipe separator.
PRIOR_WEIGHTS = (-4.5, 1.25, -5.0, 1.5, 1.0, 2.5, -3.0)

# Clip the text feature score to this magnitude so that explicit markup can override it.
_SHAPE_LIMIT = 6.0
_MARKUP_LOG_ODDS = {FURNITURE: -16.0, FORM: -16.0, ARTICLE: 7.0}
_LINK_LIST_SHARE = 0.8

# Penalty for unmarked blocks on pages that already have enough text marked as article content.
_BESIDE_ARTICLE_LOG_ODDS = -6.0

# Layout labels take precedence over markup labels, except for boilerplate and forms.
_POSITION_LOG_ODDS = {OUTSIDE: -10.0, HEADLINE: 10.0}

_ADJACENCY, _PROXIMITY = 0.25, 2.5
_MAX_TREE_DISTANCE = 4
_CAPACITY_UNITS = 100


def _block_features(block: Block) -> tuple[float, ...]:
    text, tag = block.text, block.element.tag
    return (
        1.0,
        math.log(len(text)),
        block.link_share,
        text.rstrip("\"')»”’").endswith((".", "!", "?", ":", "…", "。")),
        tag in ("p", "blockquote", "pre"),
        tag in HEADING_TAGS,
        "©" in text or " | " in text,
    )


@dataclass(frozen=True)
class BlockClassifier:
    """A logistic model that scores blocks as content from text features, markup and layout."""

    weights: tuple[float, ...] = PRIOR_WEIGHTS

    def log_odds(self, blocks: Sequence[Block]) -> list[float]:
        """Return the log odds that each block of a page is content rather than boilerplate."""
        article_length = sum(
            len(block.text) for block in blocks if block.element.mark == ARTICLE
        )
        unmarked_log_odds = _BESIDE_ARTICLE_LOG_ODDS * (
            article_length >= ARTICLE_LENGTH
        )
        text_scores = list(map(self._by_shape, blocks))
        layout_labels = classify_block_positions(
            blocks, [score > 0 for score in text_scores]
        )
        return [
            score + _context_log_odds(block, layout_label, unmarked_log_odds)
            for block, score, layout_label in zip(blocks, text_scores, layout_labels)
        ]

    def _by_shape(self, block: Block) -> float:
        return max(
            -_SHAPE_LIMIT,
            min(_SHAPE_LIMIT, math.sumprod(self.weights, _block_features(block))),
        )


def _context_log_odds(
    block: Block, layout_label: int, unmarked_log_odds: float
) -> float:
    if block.may_be_content and layout_label in _POSITION_LOG_ODDS:
        return _POSITION_LOG_ODDS[layout_label]
    if block.element.mark == ARTICLE and block.link_share > _LINK_LIST_SHARE:
        return 0.0
    return _MARKUP_LOG_ODDS.get(block.element.mark, unmarked_log_odds)


def fit_block_classifier(
    pages: DataFrame, sample_pages: int = 2000, max_blocks: int = 50_000
) -> BlockClassifier:
    """Fit the text feature weights using labels derived from the markup.

    The model generalizes to pages without such markup. Training uses at most ``max_blocks`` blocks
    from about ``sample_pages`` pages. With no labelled blocks, the prior weights are unchanged.
    """
    sample_key = hash_uniform("labelled pages", DEFAULT_SEED, "html")
    sample_df = pages.select("html").filter(sample_key * pages.count() < sample_pages)
    page_examples = map_texts(
        valid_utf8_text("html"), _extract_training_examples, "array<array<double>>"
    )
    examples = (
        sample_df.select(
            sample_key.alias("page"),
            posexplode(page_examples).alias("place", "example"),
        )
        .orderBy(xxhash64("page", "place"))
        .limit(max_blocks)
        .toArrow()["example"]
    )
    rows = (
        examples.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(PRIOR_WEIGHTS) + 1)
    )
    return BlockClassifier(
        tuple(_fit_regularised_logistic(rows[:, :-1], rows[:, -1]).tolist())
    )


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier | None = None
) -> DataFrame:
    """Extract the main content of each page's full ``html`` into ``text``, without a shuffle.

    Content blocks are joined in page order, separated by a blank line. Null, empty and
    boilerplate-only pages produce an empty string. Blocks with equal cost under either label are
    dropped. All rows are returned, including duplicates. An existing ``text`` column is replaced
    and other columns are preserved. If ``classifier`` is omitted, one is fitted on ``pages``.
    """
    extract = partial(main_text, classifier=classifier or fit_block_classifier(pages))

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(extract, html_batch.to_pylist()), pa.string())

    return pages.withColumn(
        "text", map_texts(valid_utf8_text("html"), extract_batch, "string")
    )


def main_text(html: str, classifier: BlockClassifier) -> str:
    """Return the main text of one page."""
    blocks = extract_blocks(html)
    scaled_log_odds = [
        round(_CAPACITY_UNITS * log_odds) for log_odds in classifier.log_odds(blocks)
    ]
    content_mask = min_cut_labels(scaled_log_odds, _build_block_edges(blocks))
    return "\n\n".join(
        block.text for block, is_content in zip(blocks, content_mask) if is_content
    )


def _build_block_edges(blocks: Sequence[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield weighted edges linking each block to its predecessor and previous same-tag sibling."""
    last_index_by_key = {}
    for index, block in enumerate(blocks):
        if index:
            proximity = _tree_proximity(blocks[index - 1].element, block.element)
            yield index - 1, index, round(
                _CAPACITY_UNITS * (_ADJACENCY + _PROXIMITY * proximity)
            )
        sibling_key = block.element.parent, block.element.tag
        if last_index_by_key.get(sibling_key, index) < index - 1:
            yield last_index_by_key[sibling_key], index, round(
                _CAPACITY_UNITS * _PROXIMITY / 2
            )
        last_index_by_key[sibling_key] = index


def _tree_proximity(left: Element, right: Element) -> float:
    """Return DOM proximity: 1 for siblings, halved per extra step, and 0 for distant elements."""
    left_path = _ancestors(left)
    right_path = _ancestors(right)
    distances = (
        steps + right_path.index(node)
        for steps, node in enumerate(left_path)
        if node in right_path
    )
    return 0.5 ** max(next(distances, math.inf) - 2, 0)


def _ancestors(element: Element) -> list[Element]:
    path = [element]
    while len(path) < _MAX_TREE_DISTANCE and path[-1].parent:
        path.append(path[-1].parent)
    return path


def _extract_training_examples(sources: pa.Array) -> pa.Array:
    def extract_examples(html: str) -> list[list[float]]:
        labelled_blocks = (
            block for block in extract_blocks(html) if block.element.mark != UNMARKED
        )
        return [
            [*map(float, _block_features(block)), float(block.element.mark == ARTICLE)]
            for block in labelled_blocks
        ]

    return pa.array(
        map(extract_examples, sources.to_pylist()), pa.list_(pa.list_(pa.float64()))
    )


def _fit_regularised_logistic(
    features: np.ndarray, labels: np.ndarray, reg_param: float = 0.5
) -> np.ndarray:
    """Minimise mean log loss plus ``reg_param`` times half the squared L2 distance from the prior.

    The penalty is strong because a crawl's labelled pages may all come from a few templates.
    Updates use an upper bound on the Hessian, so they never overshoot.
    """
    weights = prior = np.array(PRIOR_WEIGHTS)
    num_rows = max(len(labels), 1)
    hessian_bound = features.T @ features / (4 * num_rows) + reg_param * np.eye(
        len(prior)
    )
    for _ in range(100):
        errors = sigmoid(features @ weights) - labels
        gradient = features.T @ errors / num_rows + reg_param * (weights - prior)
        weights = weights - np.linalg.solve(hessian_bound, gradient)
    return weights
