"""Score text quality with positive-unlabelled (PU) learning on trusted examples and a corpus.

The corpus is an unlabelled mix of high-quality (positive) and low-quality (negative) texts with an
unknown class prior. The loss on negatives can be estimated without negative labels: it is the loss
on the corpus minus the prior times the loss on trusted texts. The model minimises this unbiased
risk with a non-negativity correction (Kiryo et al., "Positive-Unlabeled Learning with Non-Negative
Risk Estimator", 2017). The prior is estimated from the score distribution of trusted texts
(Garg et al., "Mixture Proportion Estimation and PU Learning", 2021).
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.columns import apply_row_udf, utf8_bytes
from gaugeflow.llm.fitting import bounded_sample, minimise, sigmoid, softplus
from gaugeflow.llm.words import normalise_text, iter_word_blocks, hash_words

_PROSE_MARKS = ".,;:'\"()-"
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    _PROSE_MARKS,
    "!?",
    "".join(set(string.punctuation) - set(_PROSE_MARKS + "!?")),
)
_IN_CLASS = np.array(
    [[chr(b) in char_class for b in range(256)] for char_class in _CHARACTER_CLASSES]
)
_NUM_STATISTICS = len(_CHARACTER_CLASSES) + 7
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_MIN_SPREAD = 0.02
_USUAL_SPREADS = 2
_PENALTY = 0.1
_SHARPNESS = 200
_PRIOR_BINS = 20


def text_statistics(text: bytes) -> np.ndarray:
    """Compute character class ratios, word and line repetition ratios, and length features."""
    n_bytes = max(1, len(text))
    char_class_ratios = (
        _IN_CLASS @ np.bincount(np.frombuffer(text, np.uint8), minlength=256) / n_bytes
    )
    hash_blocks = [
        hash_words(words) for _, words in iter_word_blocks(normalise_text(text))
    ]
    words = np.concatenate([np.empty(0, np.uint64), *hash_blocks])
    n_words = max(1, len(words))
    lines = text.split(b"\n")
    trigrams = np.sort(
        (words[:-2] * _HASH_MULTIPLIER + words[1:-1]) * _HASH_MULTIPLIER + words[2:]
    )
    word_counts = np.unique_counts(words).counts
    return np.array(
        [
            *char_class_ratios,
            np.count_nonzero(words[1:] == words[:-1]) / n_words,
            np.count_nonzero(trigrams[1:] == trigrams[:-1]) / n_words,
            (len(words) - len(word_counts)) / n_words,
            (word_counts.max(initial=1) - 1) / n_words,
            1 - len(set(lines)) / len(lines),
            len(words) / n_bytes,
            np.log1p(len(words)),
        ]
    )


def with_text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add full-text `statistics`, the only input to scoring. Null text is treated as empty."""
    statistics = apply_row_udf(
        text_statistics, "array<double>", utf8_bytes(text_column)
    )
    return docs.withColumn("statistics", statistics)


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on each statistic's deviation above or below the trusted-text mean."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float
    """The estimated fraction of high-quality texts in the corpus."""

    def inputs(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = (statistics - self.centre) / self.spread
        excess = np.maximum(0, np.hstack([z_scores, -z_scores]) - _USUAL_SPREADS)
        return np.column_stack([np.log1p(excess), np.ones(len(statistics))])

    def margins(self, statistics: np.ndarray) -> np.ndarray:
        return self.inputs(statistics) @ self.weights

    def loss_as_bad(self, statistics: np.ndarray) -> np.ndarray:
        return _mean_loss_and_gradient(self.inputs(statistics), self.weights, -1)


def fit_quality(
    trusted: DataFrame, corpus: DataFrame, *, sample_rows: int = 20_000, passes: int = 2
) -> QualityModel:
    """Fit a quality model on the `statistics` of trusted texts and the full unlabelled corpus.

    At most `sample_rows` trusted rows are used. The prior and the corpus loss use every corpus row:
    each of the `passes` computes the full gradient, and a sample of up to `sample_rows` rows only
    approximates the curvature. Persist `corpus` first, as it is read several times.

    If either input is empty, the returned model scores every text 0.5.
    """
    positives, corpus_sample = (
        _to_matrix(
            bounded_sample(df, sample_rows)
            .select("statistics")
            .toArrow()[0]
            .combine_chunks()
        )
        for df in (trusted, corpus)
    )
    zero_weights = np.zeros(2 * _NUM_STATISTICS + 1)
    if not (len(positives) and len(corpus_sample)):
        return QualityModel(
            np.zeros(_NUM_STATISTICS), np.ones(_NUM_STATISTICS), zero_weights, 0.5
        )
    model = QualityModel(
        positives.mean(0), np.maximum(positives.std(0), _MIN_SPREAD), zero_weights, 0.5
    )

    # Estimating the prior only needs a ranking of texts, which is insensitive to the initial prior.
    model = _refit_model(model, positives, corpus_sample)
    model = replace(model, prior=_estimate_prior(model, positives, corpus))
    model = _refit_model(model, positives, corpus_sample)
    for _ in range(passes):
        correction = _corpus_mean(corpus, model.loss_as_bad) - model.loss_as_bad(
            corpus_sample
        )
        model = _refit_model(model, positives, corpus_sample, correction)
    return model


def with_quality_score(df: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability (0 to 1) that a text is high quality given its `statistics`.

    Identical texts get identical scores. Null and empty texts are scored like any other.
    """

    @F.arrow_udf("double")
    def score(statistics: pa.Array) -> pa.Array:
        return pa.array(sigmoid(model.margins(_to_matrix(statistics))))

    return df.withColumn("score", F.round(score("statistics"), 9))


def _to_matrix(statistics: pa.ListArray) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, _NUM_STATISTICS)


def _mean_loss_and_gradient(
    features: np.ndarray, weights: np.ndarray, label: int
) -> np.ndarray:
    """Return the mean logistic loss followed by its gradient, giving all rows `label` (1 or -1)."""
    neg_margins = -label * (features @ weights)
    return np.append(
        softplus(neg_margins).sum(), -label * sigmoid(neg_margins) @ features
    ) / len(features)


def _refit_model(
    model: QualityModel,
    positives: np.ndarray,
    corpus_sample: np.ndarray,
    correction: np.ndarray | None = None,
) -> QualityModel:
    """Refit the weights by minimising the non-negative PU risk.

    `correction` is the corpus's `_mean_loss_and_gradient` minus the sample's at the current
    weights. It is only valid locally, so a proximal term penalises moving away from those weights.
    """
    positives, corpus_sample = model.inputs(positives), model.inputs(corpus_sample)
    l2_penalty = (
        _PENALTY / np.sqrt(len(positives)) * np.append(np.ones(2 * _NUM_STATISTICS), 0)
    )

    def compute_risk(weights: np.ndarray) -> tuple[float, np.ndarray]:
        positive_risk = model.prior * _mean_loss_and_gradient(positives, weights, 1)
        negative_risk = _mean_loss_and_gradient(
            corpus_sample, weights, -1
        ) - model.prior * _mean_loss_and_gradient(positives, weights, -1)
        if correction is not None:
            delta = weights - model.weights
            negative_risk += np.append(
                correction[0] + correction[1:] @ delta, correction[1:]
            )
            positive_risk += np.append(delta @ delta / 2, delta) / np.sqrt(
                len(corpus_sample)
            )
        # Approximate max(0, x) with a sharp softplus, as the kink at 0 would stall the line search.
        risk = positive_risk[0] + softplus(_SHARPNESS * negative_risk[0]) / _SHARPNESS
        gradient = (
            positive_risk[1:]
            + sigmoid(_SHARPNESS * negative_risk[0]) * negative_risk[1:]
        )
        return risk + l2_penalty @ weights**2 / 2, gradient + l2_penalty * weights

    return replace(model, weights=minimise(compute_risk, model.weights))


def _estimate_prior(
    model: QualityModel, positives: np.ndarray, corpus: DataFrame
) -> float:
    """Estimate the class prior from the fractions of corpus and positive rows above a threshold.

    Their ratio equals the prior at a score threshold that only positives reach. The candidate
    threshold with the lowest upper confidence bound is used.
    """
    thresholds = (
        np.quantile(model.margins(positives), np.arange(_PRIOR_BINS) / _PRIOR_BINS)
        - 1e-9
    )

    def compute_pass_rates(statistics: np.ndarray) -> np.ndarray:
        return (model.margins(statistics)[:, None] >= thresholds).mean(0)

    positive_rates = compute_pass_rates(positives)
    corpus_rates = _corpus_mean(corpus, compute_pass_rates)
    best_index = np.argmin(
        (corpus_rates + 1 / np.sqrt(len(positives))) / positive_rates
    )
    return float(
        np.clip(corpus_rates[best_index] / positive_rates[best_index], 0.01, 0.99)
    )


def _corpus_mean(
    corpus: DataFrame, batch_mean_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Compute a corpus-wide mean vector from per-batch means, weighted by row count."""

    def compute_batch_means(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mean = batch_mean_fn(_to_matrix(batch[0]))
            row_counts = np.full(len(mean), len(batch))
            yield pa.record_batch(
                {"place": np.arange(len(mean)), "mean": mean, "n": row_counts}
            )

    batch_means = corpus.select("statistics").mapInArrow(
        compute_batch_means, "place bigint, mean double, n bigint"
    )
    means = batch_means.groupBy("place").agg(F.expr("sum(mean * n) / sum(n)")).collect()
    return np.array([mean for _, mean in sorted(means)])
