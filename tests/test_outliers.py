"""Test outlier detection at the threshold, where floating-point error would change the result."""

import random
from fractions import Fraction

from tests.support import assert_same_rows, collect_sorted_rows
from tidemill.operators.outliers import compute_clipped_baseline, running_anomalies

INT32_MAX = 2**31 - 1


def table(spark, values_by_key):
    rows = [
        (seq, key, v)
        for key, values in values_by_key.items()
        for seq, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, "seq int, key string, value int")


def reference_sigma_clip(values, max_passes):
    inliers, passes = values, 0
    while True:
        mean = Fraction(sum(inliers), len(inliers))
        variance = sum((value - mean) ** 2 for value in inliers) / len(inliers)
        next_inliers = [
            value for value in inliers if (value - mean) ** 2 <= 9 * variance
        ]
        if next_inliers == inliers or passes == max_passes:
            return (
                passes,
                len(inliers),
                len(values) - len(inliers),
                float(mean),
                min(inliers),
                max(inliers),
            )
        inliers, passes = next_inliers, passes + 1


def test_sigma_clipping_matches_exact_reference(spark):
    rng = random.Random(0)
    values_by_key = {
        "exactly three deviations": [INT32_MAX] * 9 + [INT32_MAX - 1],
        "just beyond": [INT32_MAX] * 10 + [INT32_MAX - 1],
        "never settles": [0] * 30 + [10**power for power in range(9)],
        "constant": [-INT32_MAX] * 4,
        None: [round(rng.gauss(0, 9) * rng.paretovariate(2)) for _ in range(300)],
    }
    baseline_df = compute_clipped_baseline(
        table(spark, values_by_key), ["key"], "value", max_passes=3
    )
    expected = [
        (key, *reference_sigma_clip(values, 3)) for key, values in values_by_key.items()
    ]
    assert_same_rows(baseline_df.collect(), expected)


def test_anomaly_requires_exceeding_threshold_and_nonzero_variance(spark):
    history = [INT32_MAX - 6, INT32_MAX - 4] * 5
    values_by_key = {
        "on the limit": [*history, INT32_MAX - 2],
        "beyond": [*history, INT32_MAX - 1],
        "too little history": [*history[1:], INT32_MAX],
        "no spread": [5] * 10 + [INT32_MAX],
    }
    anomalies_df = running_anomalies(
        table(spark, values_by_key), ["key"], ["seq"], "value"
    )
    assert collect_sorted_rows(anomalies_df) == [
        (10, "beyond", INT32_MAX - 1, 10, INT32_MAX - 5.0, 4.0)
    ]
