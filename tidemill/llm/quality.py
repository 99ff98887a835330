"""A text quality classifier trained with positive-unlabelled (PU) learning.

Style features are extracted once per text. An initial model is trained to separate trusted texts
(the positives) from the unlabelled corpus. Nearly all of its top-scoring texts are positive, so the
fraction of the corpus in that score range, divided by the fraction of trusted texts, estimates the
class prior (best-bin estimation; Garg et al., 2021). The final classifier then minimises the
non-negative PU risk (Kiryo et al., 2017)::

    prior * loss(positives, +1) + max(0, loss(unlabelled, -1) - prior * loss(positives, -1))
"""

import string
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.batches import (
    make_arrow_udf,
    to_byte_buffer,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from tidemill.llm.columns import sanitize_text
from tidemill.llm.fitting import minimise_with_adam, sigmoid
from tidemill.llm.sampling import bounded_sample
from tidemill.llm.steps import Steps, keep
from tidemill.llm.words import distinct, shingles, split_words

STATISTICS = (
    "log of words",
    "log of words per line",
    "mean log of word length",
    "share of short words",
    "share of words in capitals",
    "share of words with digits",
    "share of words with symbols",
    "share of words that end a clause",
    "share of words that exclaim or ask",
    "share of words that repeat the one before",
    "share of words seen before",
    "share of word triples seen before",
)

_SYMBOLS = "#$%&*+<=>@[\\]^_`{|}~"
# Knots of each feature's piecewise linear spline, in standard deviations from the corpus mean.
_KNOTS = (-1.0, 0.0, 1.0)
_MAX_DEVIATIONS = 4.0
_SCORE_BINS = 1000


@dataclass(frozen=True)
class QualityModel:
    """A classifier over ``style`` feature vectors, with its estimated positive class prior."""

    centres: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    prior: float

    def expand(self, features: np.ndarray) -> np.ndarray:
        """Build the linear model's design matrix, with the intercept as the last column."""
        z_scores = ((features - self.centres) / self.scales).clip(
            -_MAX_DEVIATIONS, _MAX_DEVIATIONS
        )
        hinge_terms = [np.maximum(z_scores - knot, 0) for knot in _KNOTS]
        return np.column_stack([z_scores, *hinge_terms, np.ones(len(features))])

    def score(self, style_column: str = "style") -> Column:
        """Return the probability that a text is high quality. Identical texts get equal scores."""

        def predict_quality(features: pa.Array) -> np.ndarray:
            return sigmoid(
                (self.expand(_to_feature_matrix(features)) * self.weights).sum(axis=1)
            )

        return make_arrow_udf(predict_quality, "double")(style_column)


def extract_style_features(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Materialise each row's ID and ``style`` vector, the :data:`STATISTICS` of its full text.

    Training and scoring both use this table, so the texts are read only once. All features are 0
    for a null, empty or blank text.
    """
    features = make_arrow_udf(_compute_style_features, "array<float>")(
        sanitize_text(text_column)
    )
    return keep(docs.select(id_column, features.alias("style")))


def fit_quality_model(
    features: DataFrame,
    trusted_ids: DataFrame,
    id_column: str = "doc_id",
    max_examples: int = 20_000,
    prior: float | None = None,
) -> QualityModel:
    """Fit a model on :func:`extract_style_features` output, with ``trusted_ids`` as positives.

    Weights are fitted on at most ``max_examples`` rows each of positive and unlabelled data. Means,
    standard deviations and the ``prior`` (unless provided) are computed from all rows. Null,
    duplicate and unknown trusted IDs are ignored. With no positives, every score is 0.5.
    """
    fold = F.pmod(F.hash("style"), F.lit(2)).alias("half")
    corpus = features.select(F.col(id_column).alias("id"), "style", fold)
    moments = corpus.agg(
        *(
            F.array(*(agg_func(F.col("style")[i]) for i in range(len(STATISTICS))))
            for agg_func in (F.avg, F.stddev_pop)
        )
    ).first()
    means, stddevs = np.nan_to_num(np.array(moments, float)).round(6)
    n_inputs = len(STATISTICS) * (1 + len(_KNOTS)) + 1
    model = QualityModel(means, stddevs.clip(min=0.02), np.zeros(n_inputs), prior=0.5)

    def sample_examples(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        sample = bounded_sample(df, "id", max_examples).toArrow()
        return (
            model.expand(_to_feature_matrix(sample["style"])),
            sample["half"].to_numpy(),
        )

    with Steps() as steps:
        ids = trusted_ids.select(F.col(id_column).alias("id")).distinct()
        trusted = steps.store(corpus.join(ids, "id", "left_semi"))
        (positives, positive_folds), (unlabelled, unlabelled_folds) = sample_examples(
            trusted
        ), sample_examples(corpus)
        if not len(positives) or not len(unlabelled):
            return model
        if prior is None:
            # Use out-of-fold scores, since a model overestimates the positives it was trained on.
            fold_weights = (
                _fit_logistic_regression(
                    positives[positive_folds != k], unlabelled[unlabelled_folds != k]
                )
                for k in (0, 1)
            )
            fold_0_score, fold_1_score = (
                replace(model, weights=weights).score() for weights in fold_weights
            )
            oof_score = F.when(F.col("half") == 0, fold_0_score).otherwise(fold_1_score)
            prior = _estimate_prior(
                _score_histogram(trusted, oof_score),
                _score_histogram(corpus, oof_score),
            )
    return replace(
        model, weights=_minimise_risk(positives, unlabelled, prior), prior=prior
    )


def _compute_style_features(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    doc_indices = lengths_to_parent_indices(words.counts)
    n_words = words.counts.clip(min=1)
    vocab_bytes, offsets = to_byte_buffer(words.vocabulary)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()

    def average_per_doc(vocab_values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, vocab_values[words.codes], len(texts)) / n_words

    def contains_any(chars: str) -> np.ndarray:
        return (
            np.diff(
                lengths_to_offsets(np.isin(vocab_bytes, list(chars.encode())))[offsets]
            )
            > 0
        )

    def ends_with_any(chars: str) -> np.ndarray:
        return np.isin(vocab_bytes[offsets[1:] - 1], list(chars.encode()))

    doc_word_keys = doc_indices << 32 | words.codes
    n_consecutive_repeats = np.bincount(
        doc_indices[1:], doc_word_keys[1:] == doc_word_keys[:-1], len(texts)
    )
    n_distinct = np.bincount(distinct(doc_word_keys) >> 32, minlength=len(texts))
    trigrams = (hashes for hashes, _ in shingles(words, 3))
    features = [
        np.log(n_words),
        np.log1p(words.counts / (pc.count_substring(texts, "\n").to_numpy() + 1)),
        average_per_doc(np.log(lengths)),
        average_per_doc(lengths <= 3),
        average_per_doc(
            pc.utf8_is_upper(words.vocabulary).to_numpy(zero_copy_only=False)
            & (lengths > 1)
        ),
        average_per_doc(contains_any(string.digits)),
        average_per_doc(contains_any(_SYMBOLS)),
        average_per_doc(ends_with_any(".,;:")),
        average_per_doc(ends_with_any("!?")),
        n_consecutive_repeats / n_words,
        (words.counts - n_distinct) / n_words,
        [
            (len(hashes) - len(distinct(hashes))) / max(len(hashes), 1)
            for hashes in trigrams
        ],
    ]
    values = np.column_stack(features).astype(np.float32).ravel()
    return pa.FixedSizeListArray.from_arrays(values, len(STATISTICS))


def _to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(features).to_numpy().reshape(-1, len(STATISTICS))


def _fit_logistic_regression(
    positives: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    """Fit a class-balanced logistic regression on positive versus unlabelled examples."""
    if not len(positives) or not len(unlabelled):
        return np.zeros(positives.shape[1])

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        positive_grad = -sigmoid(-(positives @ weights)) @ positives / len(positives)
        unlabelled_grad = sigmoid(unlabelled @ weights) @ unlabelled / len(unlabelled)
        return (
            positive_grad + unlabelled_grad + _ridge_gradient(weights, len(positives))
        )

    return minimise_with_adam(
        compute_gradient, np.zeros(positives.shape[1]), steps=200, rate=0.05
    )


def _score_histogram(features: DataFrame, score: Column) -> np.ndarray:
    """Count all rows by score bin, ordered from highest score to lowest."""
    bins = features.select(F.floor((1 - score) * _SCORE_BINS).alias("bin"))
    counts = np.zeros(_SCORE_BINS + 1)
    for bin_index, count in bins.groupBy("bin").count().collect():
        counts[bin_index] = count
    return counts


def _estimate_prior(positive_counts: np.ndarray, corpus_counts: np.ndarray) -> float:
    """Return the corpus-to-positive tail ratio at the cutoff with the lowest upper confidence bound."""
    positive_tail, corpus_tail = (
        np.cumsum(counts) / counts.sum() for counts in (positive_counts, corpus_counts)
    )
    positive_tail, corpus_tail = (
        positive_tail[positive_tail > 0],
        corpus_tail[positive_tail > 0],
    )
    margin = sum(
        np.sqrt(np.log(40) / (2 * counts.sum()))
        for counts in (positive_counts, corpus_counts)
    )
    best_bin = np.argmin((corpus_tail + margin) / positive_tail)
    return float(min(corpus_tail[best_bin] / positive_tail[best_bin], 1.0))


def _minimise_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Minimise the non-negative PU risk under sigmoid loss, warm-starting from a logistic loss fit.

    Sigmoid loss is bounded, making it robust to small errors in the prior, but it is not convex.
    """

    def compute_gradient(
        loss_func: Callable, ridge_strength: float, weights: np.ndarray
    ) -> np.ndarray:
        def compute_risk(
            inputs: np.ndarray, error_sign: int
        ) -> tuple[float, np.ndarray]:
            losses, derivatives = loss_func(error_sign * (inputs @ weights))
            return losses.mean(), error_sign * derivatives @ inputs / len(inputs)

        (unlabelled_risk, unlabelled_grad), (positive_risk, positive_grad) = (
            compute_risk(unlabelled, 1),
            compute_risk(positives, 1),
        )
        grad = prior * compute_risk(positives, -1)[
            1
        ] + ridge_strength * _ridge_gradient(weights, len(positives))
        # A negative-class risk below 0 can only come from overfitting, so drop its gradient.
        return (
            grad + unlabelled_grad - prior * positive_grad
            if unlabelled_risk > prior * positive_risk
            else grad
        )

    initial_weights = minimise_with_adam(
        partial(compute_gradient, _logistic_loss, 1),
        np.zeros(positives.shape[1]),
        400,
        rate=0.05,
    )
    return minimise_with_adam(
        partial(compute_gradient, _sigmoid_loss, 0.25), initial_weights, 200, rate=0.05
    )


def _logistic_loss(errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.logaddexp(0, errors), sigmoid(errors)


def _sigmoid_loss(errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    losses = sigmoid(errors)
    return losses, losses * (1 - losses)


def _ridge_gradient(weights: np.ndarray, n_examples: int) -> np.ndarray:
    """Return the L2 penalty gradient, excluding the intercept. Small samples are penalised more."""
    return np.append(weights[:-1], 0) * (0.001 + 5 / n_examples)
