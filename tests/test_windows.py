"""Tests for time and count window operators on a shared sample dataset."""

import pytest
from pyspark.errors import PySparkException

from tests.feeds import at
from tests.support import collect_sorted_rows
from tidemill.operators import counting, expiry, windows
from tidemill.operators.windows import WINDOW_END, WINDOW_START

SCHEMA = "seq bigint, key string, time timestamp, value int"
TIMED_VALUES = [
    (1000, 4),
    (2000, 2),
    (4999, 7),
    (5000, 2),
    (8000, 3),
    (9999, 5),
    (10000, 9),
]


@pytest.fixture
def rows(spark):
    data = [(seq, "a", at(ms), value) for seq, (ms, value) in enumerate(TIMED_VALUES)]
    return spark.createDataFrame(data, SCHEMA)


def test_row_on_boundary_belongs_to_next_window(rows):
    sums_df = windows.window_sum(rows, ["key"], "time", "value", 10_000)
    assert collect_sorted_rows(sums_df) == [
        ("a", 0, 10_000, 6, 23),
        ("a", 10_000, 20_000, 1, 9),
    ]


def test_sliding_windows_extend_beyond_first_and_last_rows(rows):
    sums_df = windows.window_sum(rows, ["key"], "time", "value", 15_000, 5_000)
    expected = [(-10_000, 13), (-5_000, 23), (0, 32), (5_000, 19), (10_000, 9)]
    assert collect_sorted_rows(sums_df, WINDOW_START, "total") == expected


def test_window_stats_computes_sum_min_max_and_mean(rows):
    stats_df = windows.window_stats(rows, ["key"], "time", "value", 10_000)
    actual = collect_sorted_rows(
        stats_df, WINDOW_END, "total", "lowest", "highest", "mean", "mean_int"
    )
    assert actual == [(10_000, 23, 2, 7, 23 / 6, 3), (20_000, 9, 9, 9, 9.0, 9)]


def test_window_stats_handles_nulls_and_truncates_toward_zero(spark):
    data = [
        (0, None, at(0), -3),
        (1, None, at(1), -4),
        (2, "b", at(2), None),
        (3, "c", None, 1),
    ]
    stats_df = windows.window_stats(
        spark.createDataFrame(data, SCHEMA), ["key"], "time", "value", 10
    )
    actual = collect_sorted_rows(stats_df, "key", "n", "n_values", "mean", "mean_int")
    assert actual == [(None, 2, 2, -3.5, -3), ("b", 1, 0, None, None)]


def test_window_min_record_breaks_ties_by_earliest_record(rows):
    min_df = windows.window_min_record(rows, ["key"], "time", ["seq"], "value", 10_000)
    assert collect_sorted_rows(min_df, WINDOW_END, "seq", "value") == [
        (10_000, 1, 2),
        (20_000, 6, 9),
    ]


def test_early_firings_accumulate_and_repeat_unchanged_sums(rows):
    firings_df = windows.early_firing_sum(rows, ["key"], "time", "value", 10_000, 5_000)
    expected = [
        (5_000, False, 13),
        (10_000, True, 23),
        (15_000, False, 9),
        (20_000, True, 9),
    ]
    assert collect_sorted_rows(firings_df, "fire_ms", "is_final", "total") == expected
    with pytest.raises(ValueError, match="cannot fire"):
        windows.early_firing_sum(rows, ["key"], "time", "value", 10_000, 3_000)


def test_last_n_product_multiplies_last_three_values(rows):
    products_df = windows.last_n_product(
        rows, ["key"], "time", ["seq"], "value", 10_000, 3
    )
    actual = collect_sorted_rows(
        products_df, WINDOW_START, "n_kept", "n_evicted", "last_product"
    )
    assert actual == [(0, 3, 3, 30), (10_000, 1, 0, 9)]


def test_product_is_exact_beyond_64_bits_and_raises_on_decimal_overflow(
    spark, configure
):
    def compute_product(n):
        input_df = spark.createDataFrame(
            [(seq, "a", at(0), 1 - 2**31) for seq in range(n)], SCHEMA
        )
        products_df = windows.last_n_product(
            input_df, ["key"], "time", ["seq"], "value", 10, n
        )
        return products_df.first().last_product

    configure("spark.sql.ansi.enabled", "false")
    assert compute_product(3) == (1 - 2**31) ** 3
    with pytest.raises(PySparkException, match="38 digits"):
        compute_product(5)


def test_incomplete_count_window_is_not_emitted(rows):
    sums_df = counting.count_window_sum(rows, ["key"], ["seq"], "value", 5)
    assert collect_sorted_rows(
        sums_df, "group_no", "first_seq", "last_seq", "total"
    ) == [(0, 0, 4, 18)]


def test_state_expires_when_gap_equals_ttl(rows):
    totals_df = expiry.ttl_running_total(rows, ["key"], ["seq"], "time", "value", 3_000)
    assert collect_sorted_rows(totals_df, "seq", "running_total") == list(
        enumerate([4, 6, 13, 15, 3, 8, 17])
    )
    lifetimes_df = expiry.compute_state_lifetimes(rows, ["key"], "time", "value", 3_000)
    assert collect_sorted_rows(lifetimes_df) == [
        ("a", 1_000, 8_000, 4, 15, 2),
        ("a", 8_000, 13_000, 3, 17, 3),
    ]


def test_rollup_levels_must_nest(rows):
    with pytest.raises(ValueError, match="multiple"):
        windows.window_rollup(rows, ["key"], "time", "value", [10, 25])


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sum_raises_only_when_final_total_overflows(spark, configure, ansi):
    def compute_total(*values):
        schema = "time timestamp, value bigint"
        input_df = spark.createDataFrame([(at(0), value) for value in values], schema)
        return windows.window_sum(input_df, [], "time", "value", 10).first().total

    configure("spark.sql.ansi.enabled", ansi)
    assert compute_total(2**63 - 1, 2**63 - 1, 1 - 2**63) == 2**63 - 1
    with pytest.raises(PySparkException, match="64 bits"):
        compute_total(2**63 - 1, 1)
