"""Extract the main text of web pages with a conditional random field (CRF) over the DOM tree.

Each node has one of three states: FRAME (a wrapper around the article), CONTENT or FURNITURE
(boilerplate). Each edge has a potential over the parent and child states, which depends on the
child's features. Each text run adds evidence for its own state, weighted by its fraction of the
page, so that many short paragraphs count no more than one long one. Upward and downward sum-product
passes give each run's exact marginal probability of being content. The weights are trained to
maximise the conditional likelihood of labelled pages.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.columns import apply_row_udf, utf8_bytes, with_struct_fields
from gaugeflow.llm.fitting import bounded_sample, minimise
from gaugeflow.llm.html_examples import generate_example_pages
from gaugeflow.llm.html_tree import (
    NUM_FEATURES,
    KIND_IDS,
    Forest,
    Run,
    levels,
    is_marked_boilerplate,
    node_features,
)

FRAME, CONTENT, FURNITURE = STATES = range(3)
# Log-potential mask over (parent, child) states. Children of FURNITURE must be FURNITURE, and
# children of CONTENT cannot be FRAME.
_TRANSITION_MASK = np.array([[0, 0, 0], [-np.inf, 0, 0], [-np.inf, -np.inf, 0]])
# Each feature has one weight row per parent state, one shared across them, and one for evidence.
_SHARED, _EVIDENCE = 3, 4
_WEIGHTS_SHAPE = NUM_FEATURES, 5, len(STATES)
_MAX_BATCH_NODES = 20_000
_MAX_BATCH_CHARS = 2 << 20


def extract_main_text(
    pages: DataFrame, weights: np.ndarray, html_column: str = "html"
) -> DataFrame:
    """Add `text` (runs with content probability above 0.5) and `confidence` (their mean probability).

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks
    are joined with LF. A line break ends a block. Malformed markup is closed as in a browser. A row's
    result depends only on its own full page. Pages that are null, empty or have no content produce
    empty text and a confidence of 0.
    """

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for forest in _iter_forests(batch):
                content_probs = content_marginals(forest, weights).tolist()
                content_runs = [
                    [run for run in runs if content_probs[run.node] > 0.5]
                    for runs in forest.runs
                ]
                confidences = [
                    sum(content_probs[run.node] for run in runs) / max(1, len(runs))
                    for runs in content_runs
                ]
                yield pa.StructArray.from_arrays(
                    [list(map(_join_text_runs, content_runs)), confidences], fields
                )

    fields = ["text", "confidence"]
    extract_udf = F.arrow_udf(
        extract, "text string, confidence double"
    ).asNondeterministic()
    return with_struct_fields(pages, extract_udf(utf8_bytes(html_column)), fields)


def fit_extractor(
    labelled_pages: DataFrame | None = None,
    *,
    sample_pages: int = 200,
    max_page_bytes: int = 256 << 10,
    made_up_pages: int = 1000,
    l2_penalty: float = 1.0,
) -> np.ndarray:
    """Fit the extractor's weights on at most `sample_pages` rows of `html` and its main `text`.

    Rows with nulls and pages over `max_page_bytes` are skipped. The sample and page size limits bound
    memory for training only. Training also uses `made_up_pages` synthetic pages with varied layouts.
    """
    examples = generate_example_pages(made_up_pages)
    if labelled_pages is not None:
        valid_pages = labelled_pages.select("html", "text").dropna()
        valid_pages = valid_pages.filter(F.octet_length("html") <= max_page_bytes)
        examples += bounded_sample(valid_pages, sample_pages).collect()
    if not examples:
        raise ValueError("there are no pages to learn from")
    forest = Forest()
    for html, _ in examples:
        forest.add_page(html)
    parents = np.array(forest.parents)
    nodes_by_depth = levels(forest.depths)
    states = _derive_target_states(forest, [text for _, text in examples])
    target_pairs = (
        np.arange(len(states)),
        np.where(parents < 0, FRAME, states[parents]),
        states,
    )
    features, text_fractions = node_features(forest)
    # Many nodes have identical features, so compute factors and gradients once per unique row.
    unique_features, group_ids = np.unique(features, axis=0, return_inverse=True)

    def compute_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        transitions, evidence = _compute_log_potentials(
            params.reshape(_WEIGHTS_SHAPE), unique_features
        )
        potentials = (
            transitions[group_ids] + text_fractions[:, None, None] * evidence[group_ids]
        )
        log_partition, expected = sum_product(parents, nodes_by_depth, potentials)
        loss = (
            log_partition
            - potentials[target_pairs].sum()
            + l2_penalty * (params @ params) / 2
        )

        expected[target_pairs] -= 1
        transition_grad = _sum_by_group(group_ids, expected, len(unique_features))
        transition_grad -= np.exp(transitions) * transition_grad.sum(2, keepdims=True)
        evidence_grad = _sum_by_group(
            group_ids,
            np.einsum("n,npc->nc", text_fractions, expected),
            len(unique_features),
        )
        group_grad = np.hstack(
            [transition_grad, transition_grad.sum(1)[:, None], evidence_grad[:, None]]
        )
        gradient = sum(
            _sum_by_group(feature_ids, group_grad, NUM_FEATURES)
            for feature_ids in unique_features.T
        )
        return loss, gradient.ravel() + l2_penalty * params

    return minimise(
        compute_loss, np.zeros(_WEIGHTS_SHAPE).ravel(), max_steps=60
    ).reshape(_WEIGHTS_SHAPE)


def label_by_markup(
    pages: DataFrame,
    html_column: str = "html",
    sample_pages: int = 200,
    max_page_bytes: int = 256 << 10,
) -> DataFrame:
    """Sample pages and return `html` and a `text` label for those with `<article>` markup."""
    sampled_pages = bounded_sample(pages, sample_pages).select(
        F.make_valid_utf8(html_column).alias("html")
    )
    article_pages = sampled_pages.filter(
        f"octet_length(html) <= {max_page_bytes} AND contains(html, '<article')"
    )
    return article_pages.withColumn(
        "text", apply_row_udf(_extract_marked_text, "string", F.col("html"))
    )


def content_marginals(forest: Forest, weights: np.ndarray) -> np.ndarray:
    """Return each node's marginal probability of being content."""
    features, text_fractions = node_features(forest)
    transitions, evidence = _compute_log_potentials(weights, features)
    potentials = transitions + text_fractions[:, None, None] * evidence
    _, pair_marginals = sum_product(
        np.array(forest.parents), levels(forest.depths), potentials
    )
    return pair_marginals[:, :, CONTENT].sum(1)


def sum_product(
    parents: np.ndarray, nodes_by_depth: Sequence[np.ndarray], potentials: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return a forest's log-partition function and each node's joint parent-child marginals.

    `potentials[node, parent state, node state]` is in log space. A root's parent is treated as FRAME.
    """
    child_messages = np.zeros((len(parents) + 1, len(STATES)))
    conditionals = np.empty_like(potentials)
    for nodes in reversed(nodes_by_depth):
        beliefs = potentials[nodes] + child_messages[nodes, None, :]
        max_belief = np.maximum(
            np.maximum(beliefs[..., 0], beliefs[..., 1]), beliefs[..., 2]
        )
        exp_beliefs = np.exp(beliefs - max_belief[..., None])
        normaliser = np.einsum("npc->np", exp_beliefs)
        conditionals[nodes] = exp_beliefs / normaliser[..., None]
        for state, message in enumerate((max_belief + np.log(normaliser)).T):
            np.add.at(child_messages[:, state], parents[nodes], message)

    # In both passes, the extra last row represents a virtual parent of all roots.
    marginals = np.zeros_like(child_messages)
    marginals[-1, FRAME] = 1
    for nodes in nodes_by_depth:
        marginals[nodes] = np.einsum(
            "np,npc->nc", marginals[parents[nodes]], conditionals[nodes]
        )
    return child_messages[-1, FRAME], marginals[parents, :, None] * conditionals


def _compute_log_potentials(
    weights: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the transition (pairwise) and evidence (unary) log-potentials for each feature row."""
    scores = sum(weights[feature_ids] for feature_ids in features.T)
    pair_scores = scores[:, :_SHARED] + scores[:, _SHARED, None] + _TRANSITION_MASK
    return (
        pair_scores - np.logaddexp.reduce(pair_scores, 2, keepdims=True),
        scores[:, _EVIDENCE, None],
    )


def _sum_by_group(group_ids: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    column_sums = [
        np.bincount(group_ids, column, size) for column in rows.reshape(len(rows), -1).T
    ]
    return np.stack(column_sums, 1).reshape(size, *rows.shape[1:])


def _iter_forests(pages: pa.Array) -> Iterator[Forest]:
    forest, n_chars = Forest(), 0
    for page in pages:
        html = page.as_py().decode(errors="replace")
        forest.add_page(html)
        n_chars += len(html)
        if len(forest.parents) >= _MAX_BATCH_NODES or n_chars >= _MAX_BATCH_CHARS:
            yield forest
            forest, n_chars = Forest(), 0
    if forest.runs:
        yield forest


def _join_text_runs(runs: Sequence[Run]) -> str:
    blocks = (
        "".join(run.text for run in block)
        for _, block in groupby(runs, attrgetter("block"))
    )
    return "\n".join(" ".join(block.split()) for block in blocks)


def _extract_marked_text(html: str) -> str | None:
    forest = Forest()
    forest.add_page(html)
    in_article = forest.under(np.array(forest.kinds) == KIND_IDS["article"]) > 0
    is_content = in_article & (forest.under(is_marked_boilerplate(forest)) == 0)
    return (
        _join_text_runs([run for run in forest.runs[0] if is_content[run.node]]) or None
    )


def _derive_target_states(forest: Forest, texts: Sequence[str]) -> np.ndarray:
    """Label nodes with no main text FURNITURE, the article's ancestors FRAME and the rest CONTENT."""
    is_content = np.zeros(len(forest.parents), bool)
    for runs, text in zip(forest.runs, texts):
        lines = set(text.split("\n"))
        for _, block in groupby(runs, attrgetter("block")):
            block = list(block)
            for run in block:
                is_content[run.node] = _join_text_runs([run]) in (
                    lines if len(block) == 1 else text
                )
    parents = np.array(forest.parents)
    content_counts = forest.below(is_content)
    roots = np.maximum.accumulate(np.where(parents < 0, np.arange(len(parents)), 0))
    has_all_content = (
        (content_counts > 0)
        & (content_counts == content_counts[roots])
        & (np.array(forest.kinds) != KIND_IDS["text"])
    )
    states = np.where(content_counts > 0, CONTENT, FURNITURE)
    states[parents[has_all_content & (parents >= 0)]] = FRAME
    return states
