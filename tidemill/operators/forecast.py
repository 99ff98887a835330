"""Forecast each active key's record count for its next window.

The model is a linear regression. Spark aggregates the examples into exact Gram matrices and the
driver solves for the coefficients, so training takes one pass and is reproducible on any cluster.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions.numbers import WIDE_DECIMAL, truncating_divide
from tidemill.operators.windows import WINDOW_START, with_window_start
from tidemill.plans.reuse import materialize

# The baseline model uses the first two features: the intercept and the current window's count.
_FEATURES = ["one", "n", "n_recent", "n_previous", "n_earlier", "last_ms"]
_N_BASELINE_FEATURES = 2
_TARGET_INDEX = len(_FEATURES)
_N_FOLDS = 3
_WINDOWS_PER_FOLD = 30


def forecast_window_load(
    df: DataFrame, keys: Sequence[str], time_col: str, size_ms: int, cutoff_ms: int
) -> DataFrame:
    """Train on windows ending before ``cutoff_ms`` and score those starting at or after it.

    Returns one row per key and non-empty window, with its count ``n``, the next window's actual
    count ``next_n`` and the forecast ``predicted_n``, which uses no data after the window end.
    The model regresses on ``n``, adding more features if they reduce error on every held-out fold.
    """
    examples = materialize(_build_features(df, keys, time_col, size_ms))
    start_ms = F.col(WINDOW_START)
    weights = _train(
        _compute_gram_matrices(examples.filter(start_ms + size_ms < cutoff_ms), size_ms)
    )
    prediction = sum(
        F.col(name) * float(weight) for name, weight in zip(_FEATURES, weights)
    )
    return examples.filter(start_ms >= cutoff_ms).select(
        *keys,
        WINDOW_START,
        "n",
        "next_n",
        F.greatest(prediction, F.lit(0.0)).alias("predicted_n")
    )


def _build_features(
    df: DataFrame, keys: Sequence[str], time_col: str, size_ms: int
) -> DataFrame:
    """Build per-key window features. Traffic is bursty, so end-of-window activity matters most."""
    offset_ms = F.unix_millis(time_col) - F.col(WINDOW_START)
    counts = (
        with_window_start(df, time_col, size_ms)
        .groupBy(*keys, WINDOW_START)
        .agg(
            F.count("*").alias("n"),
            F.count_if(offset_ms * 5 >= size_ms * 4).alias("n_recent"),
            F.max(offset_ms).alias("last_ms"),
        )
    )
    # Hot keys are not a concern here: the aggregation leaves one row per key and window.
    window_spec = Window.partitionBy(*keys).orderBy(WINDOW_START)

    def count_between(start_offset: int, end_offset: int):
        frame = window_spec.rangeBetween(start_offset * size_ms, end_offset * size_ms)
        return F.coalesce(F.sum("n").over(frame), F.lit(0))

    return counts.withColumns(
        {
            "one": F.lit(1),
            "n_previous": count_between(-1, -1),
            "n_earlier": count_between(-6, -2),
            "next_n": count_between(1, 1),
        }
    )


def _compute_gram_matrices(examples: DataFrame, size_ms: int) -> list[np.ndarray]:
    """Compute the Gram matrix of features and target for each fold of interleaved time blocks."""
    columns = [F.col(name).cast(WIDE_DECIMAL) for name in (*_FEATURES, "next_n")]
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    time_block = truncating_divide(F.col(WINDOW_START), size_ms * _WINDOWS_PER_FOLD)
    product_sums = examples.groupBy(F.pmod(time_block, F.lit(_N_FOLDS))).agg(
        *(F.sum(columns[i] * columns[j]) for i, j in index_pairs)
    )
    fold_grams = []
    for _, *values in sorted(product_sums.collect()):
        gram = np.zeros((len(columns), len(columns)))
        for (i, j), value in zip(index_pairs, values):
            gram[i, j] = gram[j, i] = value
        fold_grams.append(gram)
    return fold_grams


def _train(fold_grams: list[np.ndarray]) -> np.ndarray:
    """Fit the full model if it beats the baseline on every held-out fold, else fit the baseline."""
    total_gram = sum(fold_grams, np.zeros((_TARGET_INDEX + 1, _TARGET_INDEX + 1)))
    if (
        np.linalg.matrix_rank(total_gram[:_N_BASELINE_FEATURES, :_N_BASELINE_FEATURES])
        < _N_BASELINE_FEATURES
    ):
        return np.array([0.0, 1.0])

    def outperforms_baseline(holdout_gram: np.ndarray) -> bool:
        full_weights, baseline_weights = (
            _fit_least_squares(total_gram - holdout_gram, n_features)
            for n_features in (_TARGET_INDEX, _N_BASELINE_FEATURES)
        )
        return _squared_error(holdout_gram, full_weights) < _squared_error(
            holdout_gram, baseline_weights
        )

    return _fit_least_squares(
        total_gram,
        (
            _TARGET_INDEX
            if all(map(outperforms_baseline, fold_grams))
            else _N_BASELINE_FEATURES
        ),
    )


def _fit_least_squares(gram: np.ndarray, n_features: int) -> np.ndarray:
    """Solve least squares on the first ``n_features`` features, scaling each to unit norm."""
    scale = np.sqrt(np.maximum(gram.diagonal()[:n_features], 1.0))
    scaled_gram = gram[:n_features, :n_features] / np.outer(scale, scale)
    return (
        np.linalg.lstsq(scaled_gram, gram[:n_features, _TARGET_INDEX] / scale)[0]
        / scale
    )


def _squared_error(gram: np.ndarray, weights: np.ndarray) -> float:
    residual_weights = np.zeros(_TARGET_INDEX + 1)
    residual_weights[: len(weights)], residual_weights[_TARGET_INDEX] = weights, -1.0
    return residual_weights @ gram @ residual_weights
