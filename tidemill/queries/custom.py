"""Examples of the extension points, each with sample user-defined functions."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.clock import DAY_MS, SECOND_MS
from tidemill.jobs.readings import custom_windows
from tidemill.jobs.values import custom_keyed_state
from tidemill.operators.custom import (
    Aggregate,
    WindowBounds,
    WindowRecords,
    aggregate_windows_with,
    apply_to_windows,
    reduce_windows,
    transform_records,
)
from tidemill.operators.joins import window_join
from tidemill.operators.windows import WINDOW_END, WINDOW_START
from tidemill.sources.captured import read_table, read_table_repartitioned
from tidemill.sources.replay import replay_in_arrival_order, replay_in_time_order

WINDOW_MS = 10 * SECOND_MS

_TOKEN = re.compile(r"\S+", re.ASCII)
_TWO_TOKENS = re.compile(r"\S\s+\S", re.ASCII)


def extract_word_pairs(lines: DataFrame) -> DataFrame:
    """Extract the bigrams of each line using a filter, a flat-map and a map."""

    def has_two_tokens(record: tuple) -> bool:
        return record.line is not None and _TWO_TOKENS.search(record.line) is not None

    def generate_bigrams(record: tuple) -> Iterator[tuple]:
        for pos, pair in enumerate(pairwise(_TOKEN.findall(record.line))):
            yield record.seq, pos, pair

    def format_bigram(bigram: tuple) -> tuple:
        seq, pos, pair = bigram
        text = " ".join(pair)
        return seq, pos, text, len(text)

    schema = "seq bigint, pos int, word_pair string, n_chars int"
    return transform_records(
        lines.select("seq", "line"),
        schema,
        keep=has_two_tokens,
        expand=generate_bigrams,
        shape=format_bigram,
    )


def smoothed_readings(readings: DataFrame) -> DataFrame:
    """Reduce each sensor's window to an exponentially smoothed integer reading (alpha = 0.5)."""

    def smooth(acc: int, reading: int) -> int:
        total = acc + reading
        return total // 2 if total >= 0 else -(-total // 2)

    def with_window_end(_: tuple, window: WindowBounds, smoothed: int) -> tuple:
        return window.end_ms, smoothed

    return reduce_windows(
        readings.filter("reading IS NOT NULL"),
        keys=["sensor"],
        time="received_at",
        order=["seq"],
        value="reading",
        size_ms=WINDOW_MS,
        combine=smooth,
        finish=with_window_end,
        schema=f"{WINDOW_END} bigint, smoothed bigint",
    ).drop(WINDOW_START)


def reading_variances(readings: DataFrame) -> DataFrame:
    """Compute variance per sensor and window, using exact sums that merge without precision loss."""

    def add(moments: tuple, reading: int | None) -> tuple:
        n, total, sum_sq = moments
        return (
            moments
            if reading is None
            else (n + 1, total + reading, sum_sq + reading * reading)
        )

    def merge(left: tuple, right: tuple) -> tuple:
        return tuple(a + b for a, b in zip(left, right))

    def get_result(moments: tuple) -> tuple:
        n, total, sum_sq = moments
        return (
            (n, total / n, (n * sum_sq - total * total) / (n * n))
            if n
            else (0, None, None)
        )

    schema = "n_values bigint, mean double, pop_variance double"
    variance = Aggregate(lambda: (0, 0, 0), add, merge, get_result, schema)
    windows = aggregate_windows_with(
        readings, ["sensor"], "received_at", "reading", WINDOW_MS, variance
    )
    window_end = (F.col(WINDOW_START) + WINDOW_MS).alias(WINDOW_END)
    return windows.select("sensor", window_end, "n_values", "mean", "pop_variance")


def median_outliers(readings: DataFrame) -> DataFrame:
    """Return readings over five median absolute deviations (MAD) from their sensor's window median."""

    def find_outliers(
        _: tuple, window: WindowBounds, records: WindowRecords
    ) -> Iterator[tuple]:
        if len(records) < 5:
            return
        value_counts = Counter(record.reading for record in records)
        median = _lower_median(value_counts.items())
        mad = _lower_median(
            (abs(value - median), n) for value, n in value_counts.items()
        )
        for record in records:
            if abs(record.reading - median) > 5 * mad:
                yield record.seq, window.end_ms, record.reading, median, mad

    outliers = apply_to_windows(
        readings.filter("reading IS NOT NULL"),
        keys=["sensor"],
        time="received_at",
        order=["seq"],
        size_ms=WINDOW_MS,
        function=find_outliers,
        schema=f"seq bigint, {WINDOW_END} bigint, reading int, median int, deviation bigint",
        columns=["reading"],
    )
    return outliers.selectExpr(
        "seq",
        "sensor",
        WINDOW_END,
        "reading",
        "median AS window_median",
        "deviation AS median_deviation",
    )


def guard_balance(record: tuple, balance: int | None) -> tuple[tuple, int | None]:
    """Apply a record's delta to its key's balance, unless the result would be negative."""
    current_balance = balance or 0
    if record.delta is None or current_balance + record.delta < 0:
        return (record.seq, False, current_balance), balance
    return (
        record.seq,
        True,
        current_balance + record.delta,
    ), current_balance + record.delta


GUARDED_BALANCE = "seq bigint, accepted boolean, balance bigint"


def custom_row_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract word bigrams from the text lines."""
    return extract_word_pairs(read_table_repartitioned(spark, data_dir, "text_lines"))


def custom_window_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's smoothed reading per ten-second window."""
    return smoothed_readings(read_table(spark, data_dir, "readings"))


def custom_mergeable_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's mean and variance per ten-second window."""
    return reading_variances(read_table(spark, data_dir, "readings"))


def custom_window_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlier readings for each sensor and ten-second window."""
    return median_outliers(read_table(spark, data_dir, "readings"))


def stream_custom_window_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`custom_window_function` as a streaming job, where a window may span a restart."""
    replay = replay_in_time_order(spark, data_dir, "readings", unused=["event_at"])
    return replay.through(custom_windows, operator=median_outliers).read("windows")


def custom_keyed_state_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track a non-negative balance per key, preserving state across a restart."""
    replay = replay_in_arrival_order(
        spark, data_dir, "keyed_values", unused=["received_at"]
    )
    replay.through(custom_keyed_state, function=guard_balance, schema=GUARDED_BALANCE)
    return replay.read("records").select("seq", "key_id", "accepted", "balance")


def custom_join_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join clicks to purchases by user and day, and compute the time between each pair."""

    def project_pair(click: Column, purchase: Column) -> list[Column]:
        return [
            click["event_id"].alias("click_id"),
            purchase["event_id"].alias("purchase_id"),
            (F.unix_micros(purchase["ts"]) - F.unix_micros(click["ts"])).alias(
                "gap_us"
            ),
        ]

    events = read_table(spark, data_dir, "events")
    clicks = events.filter("event_type = 'click'")
    purchases = events.filter("event_type = 'purchase'")
    return window_join(
        clicks, purchases, ["user_id"], "ts", "ts", DAY_MS, project_pair
    ).drop(WINDOW_END)


def _lower_median(counts: Iterable[tuple[int, int]]) -> int:
    """Return the median of (value, count) pairs, taking the lower of two middle values."""
    sorted_counts = sorted(counts)
    remaining = (sum(n for _, n in sorted_counts) + 1) // 2
    for value, n in sorted_counts:
        remaining -= n
        if remaining <= 0:
            return value
    raise ValueError("there is no median of nothing")
