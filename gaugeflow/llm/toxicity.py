"""Toxicity grading using cumulative-link ordinal regression on sparse text features.

A single weight vector maps each text to a margin, and ordered thresholds divide it into grades:
P(grade > k) = sigmoid(margin - threshold k) (McCullagh, "Regression Models for Ordinal Data",
1980). These probabilities sum to the expected severity. Weights are sparse and non-negative, so
benign text around an insult cannot cancel it out. There is no built-in word list.
"""

from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.columns import apply_row_udf, utf8_bytes, with_struct_fields
from gaugeflow.llm.fitting import bounded_sample, minimise, sigmoid, softplus
from gaugeflow.llm.words import normalise_text, iter_word_blocks, hash_words
from gaugeflow.llm.workspace import Workspace

_STEM_BYTES = range(4, 9)
_STEM_MASKS = np.array([(1 << 8 * size) - 1 for size in _STEM_BYTES], np.uint64)
# Stem frequency levels: (minimum count, minimum fraction) of a text's distinct words with the stem.
_FREQUENCY_THRESHOLDS = ((1, 0), (2, 1 / 300), (3, 1 / 1000), (1, 1 / 100))
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Maximum clean rate among texts with a candidate feature, relative to the overall clean rate.
_MAX_CLEAN_RATIO = 0.6
# Minimum log-likelihood ratio for a candidate feature; about 1 in 1,000 reach this by chance.
_MIN_EVIDENCE = 4.8


def text_features(text: bytes) -> np.ndarray:
    """Return the sorted feature ids of a text's words and of its stems at each frequency level.

    A stem is the first 4 to 8 bytes of a word, so inflections unseen in training still match.
    """
    words = list(
        set(
            chain.from_iterable(
                block for _, block in iter_word_blocks(normalise_text(text))
            )
        )
    )
    prefixes = np.array(words, "S8").view("<u8")[:, None]
    stems, counts = np.unique(
        (prefixes & _STEM_MASKS)[prefixes > _STEM_MASKS >> 8], return_counts=True
    )
    stem_features = (
        stems[counts >= max(min_count, min_fraction * len(words))] * _HASH_MULTIPLIER
        + level
        for level, (min_count, min_fraction) in enumerate(_FREQUENCY_THRESHOLDS)
    )
    return np.sort(np.concatenate([hash_words(words), *stem_features]).view(np.int64))


@dataclass(frozen=True)
class SeverityModel:
    """Sorted feature ids, their weights, and increasing thresholds, one per grade above 0."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, text: bytes) -> np.ndarray:
        """Return P(grade > k) for every grade k except the highest."""
        margin = self.weights[
            _find_matching_indices(self.features, text_features(text))
        ].sum()
        return sigmoid(margin - self.thresholds)


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    grade_column: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    split_flagged: int = 1,
    sample_rows: int = 10_000,
    max_features: int = 4000,
    penalty: float = 5.0,
) -> SeverityModel:
    """Fit a severity model on up to `sample_rows` rows of `labels`, graded from 0 (clean) upwards.

    For binary labels, `split_flagged` splits the highest grade into that many grades, using margin
    quantiles from an initial fit. Candidates are the top `max_features` features by log-likelihood
    ratio for toxicity. Each weight's L1 penalty is `penalty` divided by that ratio.

    Labels with a null id, a null grade or no matching document are ignored. If an id has several
    labels, the highest is used. If fewer than two grades remain, the model always predicts 0.
    """
    doc_id = F.col(id_column).alias("id")
    grade = F.col(grade_column).cast("int").alias("grade")
    valid_labels = labels.select(doc_id, grade).filter("id IS NOT NULL AND grade >= 0")
    valid_labels = valid_labels.groupBy("id").agg(F.max("grade").alias("grade"))
    sampled_labels = bounded_sample(
        valid_labels.join(docs.select(doc_id), "id", "left_semi"), sample_rows
    )
    texts = docs.select(doc_id, utf8_bytes(text_column).alias("text"))
    texts = texts.join(F.broadcast(sampled_labels), "id")
    deduped = texts.groupBy("id", "grade").agg(F.min("text").alias("text"))
    feature_ids = apply_row_udf(text_features, "array<bigint>", F.col("text")).alias(
        "features"
    )

    workspace = Workspace(docs.sparkSession, "severity")
    examples = workspace.store("examples", deduped.select("id", "grade", feature_ids))
    features, llr_scores = _select_candidate_features(examples, max_features)
    feature_indices = apply_row_udf(
        lambda ids: _find_matching_indices(features, ids),
        "array<bigint>",
        F.col("features"),
    )
    table = (
        examples.select("id", "grade", feature_indices.alias("columns"))
        .toArrow()
        .sort_by("id")
    )
    workspace.release("examples")

    grades = table["grade"].to_numpy()
    index_lists = table["columns"].combine_chunks()
    if len(set(grades)) < 2:
        return SeverityModel(features[:0], np.empty(0), np.array([np.inf]))
    coo_indices = (
        index_lists.value_parent_indices().to_numpy(),
        index_lists.flatten().to_numpy(),
    )
    weights, thresholds = _fit_cumulative_link(
        *coo_indices, grades, penalty / llr_scores
    )
    if split_flagged > 1:
        margins = np.bincount(coo_indices[0], weights[coo_indices[1]], len(grades))
        is_flagged = grades == grades.max()
        quantiles = np.quantile(
            margins[is_flagged], np.arange(1, split_flagged) / split_flagged
        )
        grades = grades + is_flagged * quantiles.searchsorted(margins)
        weights, thresholds = _fit_cumulative_link(
            *coo_indices, grades, penalty / llr_scores
        )
    is_active = weights > 1e-3
    return SeverityModel(features[is_active], weights[is_active], thresholds)


def with_severity(
    docs: DataFrame, model: SeverityModel, text_column: str = "text"
) -> DataFrame:
    """Add `severity` (expected grade), `p_toxic` (P(grade > 0)) and `grade` (median grade).

    Each row is scored independently on its full text. Null and empty texts get the lowest severity.
    """

    def predict(text: bytes) -> tuple[float, float, int]:
        exceedance_probs = model.exceedance(text)
        return (
            exceedance_probs.sum(),
            exceedance_probs[0],
            np.count_nonzero(exceedance_probs > 0.5),
        )

    prediction = apply_row_udf(
        predict, "severity double, p_toxic double, grade int", utf8_bytes(text_column)
    )
    return with_struct_fields(docs, prediction, ["severity", "p_toxic", "grade"])


def _find_matching_indices(targets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the indices of the `targets` that occur in `values`, which must be sorted."""
    return np.flatnonzero(
        values.searchsorted(targets, "left") < values.searchsorted(targets, "right")
    )


def _select_candidate_features(
    examples: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the features most underrepresented in clean texts.

    Returns the sorted feature ids and the log-likelihood ratio (LLR) of each.
    """
    is_clean = F.expr("int(grade = 0)").alias("clean")
    base_rate = examples.agg(F.avg(is_clean)).first()[0] or 0
    llr_score = F.col("n") * sum(
        F.when(observed > 0, observed * F.ln(observed / expected)).otherwise(0)
        for observed, expected in (
            (F.col("clean"), base_rate),
            (1 - F.col("clean"), 1 - base_rate),
        )
    )
    top_features = (
        examples.select(is_clean, F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.count("*").alias("n"), F.avg("clean").alias("clean"))
        .filter(F.col("clean") <= _MAX_CLEAN_RATIO * base_rate)
        .select("feature", llr_score.alias("evidence"))
        .filter(F.col("evidence") >= _MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "feature")
        .limit(limit)
    )
    return tuple(
        column.to_numpy() for column in top_features.toArrow().sort_by("feature")
    )


def _fit_cumulative_link(
    rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds on the sparse binary matrix with ones at (`rows`, `columns`).

    Weights are parameterised as squares and threshold increments as softplus values, so the
    optimisation is unconstrained.
    """
    n_features = len(penalties)

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[:n_features] ** 2, np.cumsum(
            np.append(params[n_features], softplus(params[n_features + 1 :]))
        )

    def compute_loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack(params)
        margins = np.bincount(rows, weights[columns], len(grades))
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        low = bounds[grades] - margins
        high = bounds[grades + 1] - margins
        # Factor sigmoid(high) - sigmoid(low) into a product for numerical stability in the tails.
        gap_factor = np.maximum(-np.expm1(low - high), 1e-300)
        nll = (softplus(low) + softplus(-high) - np.log(gap_factor)).sum()
        grad_low = sigmoid(low) + (1 / gap_factor - 1)
        grad_high = -sigmoid(-high) - (1 / gap_factor - 1)

        grad_weights = (
            np.bincount(columns, -(grad_low + grad_high)[rows], n_features) + penalties
        )
        grad_thresholds = (
            np.bincount(grades, grad_low)[1:] + np.bincount(grades, grad_high)[:-1]
        )
        grad_steps = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, sigmoid(params[n_features + 1 :])
        )
        return nll + penalties @ weights, np.append(
            2 * params[:n_features] * grad_weights, grad_steps
        )

    return unpack(
        minimise(
            compute_loss_and_grad,
            np.append(np.full(n_features, 0.1), np.ones(grades.max())),
            400,
        )
    )
