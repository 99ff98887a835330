"""Approximate aggregates from fixed-size mergeable sketches, for when exact ones cost too much."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.operators.windows import WINDOW_START, aggregate_windows
from tidemill.streaming.state import State

# 2^14 registers: at most 16 kB per window and a standard error of about 0.8%.
_DISTINCT_LOG_REGISTERS = 14
# Keeps the count error below 0.04% of the total row count.
_TRACKED_KEYS = 10_000
# Limits the quantile rank error to 0.1% of the row count.
_QUANTILE_ACCURACY = 1_000


def build_distinct_sketches(
    df: DataFrame, time_col: str, value: str, size_ms: int
) -> DataFrame:
    """Compute the non-null count ``n`` and a HyperLogLog ``sketch`` per window, batch or stream."""
    sketch = F.hll_sketch_agg(value, _DISTINCT_LOG_REGISTERS).alias("sketch")
    return aggregate_windows(
        df, [], time_col, size_ms, F.count(value).alias("n"), sketch
    )


def estimate_distinct(sketches: DataFrame, sizes_ms: Sequence[int]) -> DataFrame:
    """Merge sketches into ``n`` and ``distinct_estimate`` per ``size_ms`` and window.

    Each size must be a multiple of the window size the sketches were built with.
    """
    start = F.col(WINDOW_START) - F.pmod(WINDOW_START, "size_ms")
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        sketches.withColumn("size_ms", F.explode(F.lit(list(sizes_ms))))
        .groupBy("size_ms", start.alias(WINDOW_START))
        .agg(
            F.sum("n").alias("n"),
            F.least(estimate, F.sum("n")).alias("distinct_estimate"),
        )
    )


def build_frequency_sketch(
    df: DataFrame, key: str, state: State | None = None
) -> DataFrame:
    """Return one row with the exact row count ``n`` and a frequent-items ``sketch`` of ``key``.

    With ``state``, the result also covers all previous micro-batches.
    """
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col(key), F.lit(_TRACKED_KEYS)
    )
    # Aggregate in two stages so that no single task has to merge every partition's sketch.
    partials = df.groupBy(F.pmod(F.spark_partition_id(), F.lit(256))).agg(
        F.count("*").alias("n"), sketch.alias("sketch")
    )
    partials = partials.select("n", "sketch")
    merged = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(_TRACKED_KEYS)
    )
    summary = (
        (state.ahead_of(partials) if state else partials)
        .groupBy(F.lit(0).alias("_all"))
        .agg(F.sum("n").alias("n"), merged.alias("sketch"))
        .drop("_all")
    )
    if state:
        state.replace(state.keep(summary))
    return summary


def find_heavy_hitters(summary: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return the keys whose count ``estimate`` is at least ``min_share`` of ``n``.

    ``summary`` is the output of :func:`build_frequency_sketch`.
    """
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(_TRACKED_KEYS)
    )
    estimates = summary.select(F.inline(top_k).alias(key, "estimate"), "n")
    return estimates.filter(F.col("estimate") >= F.col("n") * min_share)


def estimate_window_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: str,
    size_ms: int,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Estimate quantiles per key and window, along with the exact ``n`` and ``highest`` value.

    Each estimate is a value that occurs in the window.
    """
    estimates = F.percentile_approx(value, list(quantiles.values()), _QUANTILE_ACCURACY)
    exact_aggs = F.count(value).alias("n"), F.max(value).alias("highest")
    windows = aggregate_windows(
        df, keys, time_col, size_ms, *exact_aggs, estimates.alias("_estimates")
    )
    quantile_cols = {name: F.col("_estimates")[i] for i, name in enumerate(quantiles)}
    return windows.withColumns(quantile_cols).drop("_estimates")
