"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A linear classifier scores each block with the log odds that it is content. This is the cost difference between its
two labels, and becomes the capacity of its source or sink edge. Adjacent blocks and sibling blocks are connected
by smoothness edges that penalize differing labels. The minimum cut gives the labelling with the lowest total cost,
so a one-word paragraph is kept with the surrounding article, while a long notice is dropped with its footer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from matchmill.llm.html_blocks import HEADINGS, Block, Element, Page
from matchmill.llm.html_regions import Regions
from matchmill.llm.mincut import find_min_cut

_PROSE_TAGS = HEADINGS | {"p", "pre", "blockquote"}
_SENTENCE_ENDS = tuple('.!?:"”»。！？')

_MAX_TREE_DISTANCE = 6
_UNITS_PER_NAT = 1_000


class Weights(NamedTuple):
    """Classifier coefficients (log odds per unit of each feature) and cut costs for the two edge types.

    The defaults are the prior from which ``train_block_classifier`` starts.
    """

    bias: float = -2.5
    log_length: float = 0.5
    sentence: float = 0.5
    prose_tag: float = 1.0
    link_share: float = -5.5
    surrounding: float = -12.0
    in_article: float = 2.0
    in_body: float = 3.0
    elsewhere: float = -2.0
    headline: float = 3.5
    adjacent: float = 1.5
    sibling: float = 0.75


BLOCK_FEATURES = Weights._fields[: Weights._fields.index("adjacent")]


def block_features(page: Page, regions: Regions) -> np.ndarray:
    """Build a feature matrix with one row per block and one column per name in ``BLOCK_FEATURES``."""

    def featurize(block: Block) -> tuple[float, ...]:
        element = block.element
        is_headline = block.element is regions.headline
        in_article = element in regions.article
        in_body = element in regions.body
        return Weights(
            bias=1.0,
            log_length=max(-1.5, min(math.log(len(block.text) / 50), 3.0)),
            sentence=block.text.endswith(_SENTENCE_ENDS),
            prose_tag=element.tag in _PROSE_TAGS,
            link_share=block.link_share**2,
            surrounding=element in regions.surrounding and not is_headline,
            in_article=in_article,
            in_body=in_body,
            elsewhere=not (in_article or in_body or is_headline),
            headline=is_headline,
        )[: len(BLOCK_FEATURES)]

    return np.array(list(map(featurize, page.blocks)), float).reshape(
        -1, len(BLOCK_FEATURES)
    )


def _tree_distance(left: Element, right: Element) -> int:
    distance = 0
    while left is not right and distance < _MAX_TREE_DISTANCE:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return distance


def _smoothness_edges(
    blocks: list[Block], weights: Weights
) -> Iterator[tuple[int, int, float]]:
    """Yield edges between adjacent blocks, with weights that decay with tree distance, and between nearest siblings."""
    for i, (left, right) in enumerate(pairwise(blocks)):
        yield i, i + 1, weights.adjacent / max(
            _tree_distance(left.element, right.element) - 1, 1
        )
    last_child: dict[Element | None, int] = {}
    for i, block in enumerate(blocks):
        if block.element.parent in last_child:
            yield last_child[block.element.parent], i, weights.sibling
        last_child[block.element.parent] = i


def extract_page_text(source: str, weights: Weights = Weights()) -> str:
    """Return the text of a page's content blocks in document order, separated by blank lines."""
    page = Page(source)
    log_odds = block_features(page, Regions(page)) @ weights[: len(BLOCK_FEATURES)]
    capacities = np.rint(_UNITS_PER_NAT * log_odds).astype(int).tolist()
    edges = (
        (u, v, round(_UNITS_PER_NAT * cost))
        for u, v, cost in _smoothness_edges(page.blocks, weights)
    )
    return "\n\n".join(
        block.text
        for block, is_content in zip(page.blocks, find_min_cut(capacities, edges))
        if is_content
    )


def extract_main_text(pages: DataFrame, weights: Weights = Weights()) -> DataFrame:
    """Replace ``html`` with ``text``: the article without menus, headers, footers, ads, forms and comments.

    Character references are decoded and whitespace within a block is collapsed. Pages are parsed in full, regardless
    of length or nesting depth. Null pages, empty pages and pages without content yield an empty string. A block is
    dropped if its two labels have equal cost. Other columns pass through, but an existing ``text`` is overwritten.
    Rows, including duplicates, are processed independently and without a shuffle.
    """

    @arrow_udf("string")
    def extract(sources: pa.Array) -> pa.Array:
        decoded = (
            (source.as_py() or b"").decode(errors="replace") for source in sources
        )
        return pa.array(
            (extract_page_text(source, weights) for source in decoded),
            pa.string(),
            size=len(sources),
        )

    return pages.withColumn("text", extract(col("html").cast("binary"))).drop("html")
