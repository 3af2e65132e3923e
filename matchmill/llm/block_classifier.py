"""Train the classifier that scores HTML blocks as content or boilerplate, using weak supervision.

Labels come from pages whose markup identifies the article. Each such page is passed to a logistic regression
twice, with and without its semantic hints, so that the classifier generalizes to sites that have none. The
weights are regularized toward a prior, which dominates wherever the corpus provides no signal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchmill.llm.arrays import to_matrix, matrix_to_list_array, to_numpy
from matchmill.llm.extraction import BLOCK_FEATURES, Weights, block_features
from matchmill.llm.html_blocks import Page
from matchmill.llm.html_regions import Regions, strip_semantic_hints
from matchmill.llm.rows import hash_fraction

# At this precision there are fewer than 130,000 distinct (features, label) combinations, regardless of page length.
_DECIMALS = 1
_TOLERANCE = 1e-7


def _extract_page_examples(html: str) -> Iterator[pa.RecordBatch]:
    page = Page(html)
    regions = Regions(page)
    if not regions.article:
        return
    content_elements = (regions.article - regions.surrounding) | {regions.headline}
    labels = [block.element in content_elements for block in page.blocks]
    features_with_hints = block_features(page, regions)
    strip_semantic_hints(page)
    features = np.vstack(
        [features_with_hints, block_features(page, Regions(page))]
    ).round(_DECIMALS)
    yield pa.record_batch(
        {
            "features": matrix_to_list_array(features),
            "is_content": pa.array(2 * labels, pa.bool_()),
        }
    )


def _extract_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for html in batch["html"]:
            yield from _extract_page_examples(html.as_py().decode(errors="replace"))


def fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Minimize the mean log loss plus ``penalty / 2`` times the squared L2 distance from the prior.

    Uses Newton steps with an upper bound on the Hessian (Böhning and Lindsay, 1988), which converge globally.
    """
    weighted_features = features.T * counts / counts.sum()
    inverse_hessian = np.linalg.inv(
        weighted_features @ features / 4 + penalty * np.eye(len(prior))
    )
    weights = prior
    while True:
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        step = inverse_hessian @ (
            weighted_features @ (probabilities - labels) + penalty * (weights - prior)
        )
        weights = weights - step
        if np.abs(step).max() <= _TOLERANCE:
            return weights


def train_block_classifier(
    pages_df: DataFrame,
    sample_size: int = 1_000,
    prior: Weights = Weights(),
    penalty: float = 0.01,
) -> Weights:
    """Fit the classifier weights on about ``sample_size`` whole pages, sampled by a hash of ``html``.

    Pages are deduplicated, and the driver collects only one count per (features, label) combination. Null and
    empty pages, and pages without article markup, are skipped; if none remain, the prior is returned.
    Edge costs always keep their prior values. Only the ``html`` column is read.
    """
    sampled_df = pages_df.filter("html is not null").filter(
        hash_fraction("html") * pages_df.count() < sample_size
    )
    html_df = sampled_df.selectExpr("binary(html) as html").distinct()
    examples_df = html_df.mapInArrow(
        _extract_examples, "features array<double>, is_content boolean"
    )
    example_counts = examples_df.groupBy("features", "is_content").count().toArrow()
    if not len(example_counts):
        return prior
    prior_weights = np.array(prior[: len(BLOCK_FEATURES)], float)
    labels = to_numpy(example_counts["is_content"])
    counts = to_numpy(example_counts["count"])
    weights = fit_logistic_regression(
        to_matrix(example_counts["features"]), labels, counts, prior_weights, penalty
    )
    return prior._replace(**dict(zip(BLOCK_FEATURES, weights.round(3).tolist())))
