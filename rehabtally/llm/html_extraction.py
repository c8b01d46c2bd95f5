"""Extract article text from web pages using minimum-cut labelling.

Each text block is a graph node, connected to the source or sink according to a classifier's log
odds that it is content. Blocks that are close in the text or element tree are connected to each
other, and a max-flow computation finds the minimum-cost labelling.

The classifier is weakly supervised and needs no manual labels. Labels come from semantic markup,
which is excluded from the features so that the model generalizes to pages without such markup.
"""

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from rehabtally.llm.columns import deterministic_uniform
from rehabtally.llm.html_blocks import Page
from rehabtally.llm.html_features import (
    PRIOR_WEIGHTS,
    extract_block_evidence,
    build_block_edges,
)
from rehabtally.llm.min_cut import find_source_partition
from rehabtally.llm.tasks import map_texts

_BLOCKS_PER_SAMPLED_PAGE = 64
# Strength of the L2 regularization towards the prior weights, per labelled block.
_PRIOR_STRENGTH = 0.01
_NEWTON_STEPS = 12
# Clipping bound for the classifier's log odds, followed by the offsets added for markup.
_MAX_LOG_ODDS = 5.0
_MARKED_CONTENT_LOG_ODDS = 2.5
_MARKED_BOILERPLATE_LOG_ODDS = -10.0
_OUTSIDE_CONTENT_LOG_ODDS = -2.0
_CAPACITY_PER_LOG_ODDS = 100


def fit_block_classifier(
    pages_df: DataFrame,
    sample_pages: int = 500,
    id_col: str = "page_id",
    html_col: str = "html",
) -> np.ndarray:
    """Fit logistic regression weights on markup-labelled blocks from up to ``sample_pages`` pages.

    The weights are regularized towards ``PRIOR_WEIGHTS`` and equal them if no block is labelled.
    """
    sample_key = deterministic_uniform("page sample", id_col).alias("draw")
    fraction = 2 * sample_pages / max(1, pages_df.count())
    candidates_df = pages_df.select(sample_key, col(html_col).alias("html")).filter(
        col("draw") < fraction
    )
    sample_df = candidates_df.orderBy("draw", "html").limit(sample_pages)
    labelled_df = map_texts(
        sample_df, _sample_labelled_blocks, "blocks array<array<double>>", [], "html"
    )
    examples = np.array(
        sorted(itertools.chain(*labelled_df.toArrow()["blocks"].to_pylist()))
    )
    prior = np.array(list(PRIOR_WEIGHTS.values()))
    return (
        _fit_logistic_regression(examples[:, 1:], examples[:, 0], prior)
        if len(examples)
        else prior
    )


def extract_articles(
    pages_df: DataFrame,
    weights: np.ndarray,
    keep: Sequence[Column | str] = ("page_id", "url"),
    html_col: str = "html",
    smoothness: float = 1.0,
) -> DataFrame:
    """Return the ``keep`` columns and article ``text`` (one block per line) for each input row.

    HTML entities are decoded and whitespace within a block is collapsed to single spaces. Null
    pages and pages without an article produce an empty string. Ties favour keeping a block.
    """

    def extract_batch(documents: Sequence[bytes]) -> list[list[str]]:
        return [
            [
                extract_article_text(d.decode(errors="replace"), weights, smoothness)
                for d in documents
            ]
        ]

    return map_texts(pages_df, extract_batch, "text string", keep, html_col)


def extract_article_text(
    html: str, weights: np.ndarray, smoothness: float = 1.0
) -> str:
    """Extract the article text from a single page.

    ``smoothness`` is the penalty, in log odds, for labelling adjacent siblings differently.
    """
    page = Page(html)
    if not page.blocks:
        return ""
    features, marks = zip(*extract_block_evidence(page))
    unmarked_offset = _OUTSIDE_CONTENT_LOG_ODDS if 1 in marks else 0.0
    offsets = {
        1: _MARKED_CONTENT_LOG_ODDS,
        0: unmarked_offset,
        -1: _MARKED_BOILERPLATE_LOG_ODDS,
    }
    log_odds = (
        (np.array(features) @ weights).clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS).tolist()
    )
    terminal_capacities = [
        _log_odds_to_capacity(logit + offsets[mark])
        for logit, mark in zip(log_odds, marks)
    ]
    edges = (
        (a, b, _log_odds_to_capacity(smoothness * strength))
        for a, b, strength in build_block_edges(page)
    )
    content_blocks = itertools.compress(
        page.blocks, find_source_partition(terminal_capacities, edges)
    )
    return "\n".join(block.text for block in content_blocks)


def _log_odds_to_capacity(log_odds: float) -> int:
    return round(log_odds * _CAPACITY_PER_LOG_ODDS)


def _sample_labelled_blocks(documents: Sequence[bytes]) -> list[list]:
    """Sample evenly spaced markup-labelled blocks from each page as ``[label, *features]`` rows."""
    page_samples = []
    for document in documents:
        evidence = extract_block_evidence(Page(document.decode(errors="replace")))
        examples = [
            list(map(float, [mark > 0, *features]))
            for features, mark in evidence
            if mark
        ]
        page_samples.append(examples[:: len(examples) // _BLOCKS_PER_SAMPLED_PAGE + 1])
    return [page_samples]


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit weights with Newton's method, scaling each step so no weight changes by more than 1."""
    weights = prior.copy()
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (probs - labels) / len(labels)
        hessian = (features.T * probs * (1 - probs)) @ features / len(labels)
        step = np.linalg.solve(
            hessian + _PRIOR_STRENGTH * np.eye(len(prior)),
            gradient + _PRIOR_STRENGTH * (weights - prior),
        )
        weights -= step / max(1.0, np.abs(step).max())
    return weights
