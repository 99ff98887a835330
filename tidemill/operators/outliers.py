"""Per-key outlier detection for 32-bit integer values, based on distance from the mean.

Threshold checks use integer arithmetic. Floating point would misclassify values exactly on the
threshold, and would lose all variance for a key whose values cluster near a 32-bit limit.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.numbers import WIDE_DECIMAL
from tidemill.plans.reuse import broadcast_if_small, join_on_keys, materialize
from tidemill.plans.scan import count, scan, total
from tidemill.streaming.state import State


class _Moments:
    """Moment expressions over the ``_n``, ``_sum`` and ``_squares`` columns of a set of integers.

    Values are centred on the integer nearest to the mean. This keeps the exact terms within
    38 digits and avoids catastrophic cancellation in the floating-point terms.
    """

    def __init__(self):
        self.n = F.col("_n").cast(WIDE_DECIMAL)
        raw_sum = F.col("_sum")
        self.mean = raw_sum.cast("double") / F.col("_n")
        self.centre = F.rint(self.mean).cast("bigint")
        self.sum = raw_sum - self.n * self.centre
        self.squares = F.col("_squares") - self.centre * (raw_sum + self.sum)

    def is_beyond(self, value: Column, sigmas: int) -> Column:
        """Check if ``value`` is more than ``sigmas`` population standard deviations from the mean."""
        # With d = value - centre, (n d - sum)^2 > k^2 (n squares - sum^2) rearranges to
        # n * margin < (k^2 + 1) sum^2, where clamping the margin does not change the result.
        deviation = value - self.centre
        sigmas_squared = sigmas**2
        margin = (
            sigmas_squared * self.squares
            + (2 * self.sum - self.n * deviation) * deviation
        )
        clamped_margin = F.greatest(
            F.least(margin, (sigmas_squared + 1) * self.n), F.lit(-1)
        )
        return self.n * clamped_margin < (sigmas_squared + 1) * self.sum * self.sum

    def z_score(self, value: Column) -> Column:
        mean_offset = self.sum.cast("double") / F.col("_n")
        variance = self.squares.cast("double") / F.col("_n") - mean_offset * mean_offset
        return (value - self.centre - mean_offset) / F.sqrt(variance)


def running_anomalies(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    sigmas: int = 3,
    min_history: int = 10,
    state: State | None = None,
) -> DataFrame:
    """Return rows more than ``sigmas`` standard deviations from their key's prior mean.

    Adds ``n_prior``, ``prior_mean`` and ``z_score``. Nothing is flagged until a key has
    ``min_history`` values with non-zero variance. Flagged values are included in the history.
    """
    long_value = F.col(value).cast("bigint")
    history_folds = {
        "_n": count().before(),
        "_sum": total(long_value.cast(WIDE_DECIMAL)).before(),
        "_squares": total((long_value * long_value).cast(WIDE_DECIMAL)).before(),
    }
    moments = _Moments()
    return (
        scan(df.filter(F.isnotnull(value)), keys, order, history_folds, state=state)
        .filter(F.col("_n") >= min_history)
        .filter(moments.is_beyond(long_value, sigmas) & (moments.squares > 0))
        .select(
            *df.columns,
            F.col("_n").alias("n_prior"),
            moments.mean.alias("prior_mean"),
            moments.z_score(long_value).alias("z_score"),
        )
    )


def compute_clipped_baseline(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    sigmas: int = 3,
    max_passes: int = 10,
) -> DataFrame:
    """Compute each key's mean and range after iterative sigma clipping at ``sigmas`` deviations.

    ``n_passes`` counts the passes that removed values. The input is read once into a per-key
    histogram. Each pass only trims the histogram's tails, so the next pass needs just one row per
    unconverged key, holding its bounds and moments.
    """
    histogram = materialize(
        df.filter(F.isnotnull(value))
        .groupBy(*keys, F.col(value).alias("number"))
        .agg(F.count("*").alias("copies"))
    )
    moments, bin_value = _Moments(), F.col("number")
    min_value = F.col("lowest")
    max_value = F.col("highest")
    weighted_value = F.col("copies").cast(WIDE_DECIMAL) * bin_value
    has_outlier = moments.is_beyond(min_value, sigmas) | moments.is_beyond(
        max_value, sigmas
    )

    inliers = histogram.withColumn("_all", F.lit(None).cast("bigint"))
    final_summaries = []
    for n_passes in range(max_passes + 1):
        summary = materialize(
            inliers.groupBy(*keys)
            .agg(
                F.coalesce(F.max("_all"), F.sum("copies")).alias("_all"),
                F.sum("copies").alias("_n"),
                F.sum(weighted_value).alias("_sum"),
                F.sum(weighted_value * bin_value).alias("_squares"),
                F.min(bin_value).alias("lowest"),
                F.max(bin_value).alias("highest"),
            )
            .withColumn("_goes_on", has_outlier & F.lit(n_passes < max_passes))
        )
        final_summaries.append(
            summary.filter("NOT _goes_on").withColumn("n_passes", F.lit(n_passes))
        )
        unconverged = summary.filter("_goes_on")
        if unconverged.isEmpty():
            break
        inliers = join_on_keys(
            histogram, broadcast_if_small(unconverged), keys, "inner"
        ).filter(
            bin_value.between(min_value, max_value)
            & ~moments.is_beyond(bin_value, sigmas)
        )
    return reduce(DataFrame.unionByName, final_summaries).select(
        *keys,
        "n_passes",
        F.col("_n").alias("n_kept"),
        F.expr("_all - _n AS n_removed"),
        moments.mean.alias("mean"),
        min_value,
        max_value,
    )
