"""Batch reports on out-of-order events: their impact, their sources and watermark delay tuning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.operators.watermarks import (
    EventTimeSpec,
    flag_late_events,
    find_window_closers,
)
from tidemill.operators.windows import WINDOW_END
from tidemill.plans.reuse import broadcast_if_small, materialize
from tidemill.plans.scan import max_fold, scan, total


def kept_and_late_counts() -> list[Column]:
    """Return aggregates that count events by their ``is_late`` flag as ``n_kept`` and ``n_late``."""
    return [
        F.count_if(~F.col("is_late")).alias("n_kept"),
        F.count_if("is_late").alias("n_late"),
    ]


def close_latency(
    events: DataFrame, time_spec: EventTimeSpec, arrival_col: str
) -> DataFrame:
    """Return each window's closing event (``closer``) and its on-time and late event counts.

    ``wait_ms`` is the time from the window end to the closing event's ``arrival_col`` timestamp.
    """
    closers = find_window_closers(events, time_spec)
    arrivals = _get_closing_events(events, closers, time_spec).select(
        "closer", arrival_col
    )
    counts = (
        flag_late_events(events, closers, time_spec)
        .groupBy(WINDOW_END, "closer")
        .agg(*kept_and_late_counts())
    )
    wait_ms = (F.unix_millis(arrival_col) - F.col(WINDOW_END)).alias("wait_ms")
    return counts.join(arrivals, "closer", "left").select(
        WINDOW_END, "closer", wait_ms, "n_kept", "n_late"
    )


def attribute_late_drops(
    events: DataFrame, time_spec: EventTimeSpec, key: str
) -> DataFrame:
    """Return the events that caused late drops, with ``n_dropped`` and distinct ``n_keys`` counts."""
    closers = find_window_closers(events, time_spec)
    drop_counts = (
        flag_late_events(events, closers, time_spec)
        .filter("is_late")
        .groupBy("closer")
        .agg(F.count("*").alias("n_dropped"), F.count_distinct(key).alias("n_keys"))
    )
    return (
        _get_closing_events(events, closers, time_spec)
        .join(drop_counts, "closer")
        .drop("closer")
    )


def find_longest_gaps(df: DataFrame, feed_col: str, time_col: str) -> DataFrame:
    """Find each feed's longest gap between consecutive rows, breaking ties by earliest start.

    Returns ``silent_from_ms``, ``silence_ms`` and, for comparison, the feed's ``mean_gap_ms``.
    With per-feed watermarks, a single idle feed prevents all windows from closing.
    """
    timestamp_counts = materialize(
        df.groupBy(feed_col, F.unix_millis(time_col).alias("ms")).count()
    )
    gaps = scan(
        timestamp_counts,
        [feed_col],
        ["ms"],
        {"previous": max_fold(F.col("ms")).before()},
    )
    gap_sort_key = F.expr("struct(previous - ms AS negated_gap, previous)")
    longest_gap = F.min(F.when(F.isnotnull("previous"), gap_sort_key))
    return gaps.groupBy(feed_col).agg(
        longest_gap["previous"].alias("silent_from_ms"),
        (-longest_gap["negated_gap"]).alias("silence_ms"),
        F.try_divide(F.max("ms") - F.min("ms"), F.sum("count") - 1).alias(
            "mean_gap_ms"
        ),
    )


def evaluate_watermark_delays(
    events: DataFrame,
    time_spec: EventTimeSpec,
    keys: Sequence[str],
    delays_ms: Sequence[int],
) -> DataFrame:
    """Count the events and per-key window results that each of ``delays_ms`` would drop.

    A result is *hit* if any of its events is late and *lost* if all are. A single scan covers all
    delays by computing each event's ``overshoot``, the largest delay at which it is still late.
    """
    prior_max_time = max_fold(F.col(time_spec.time_ms)).before()
    overshoot = prior_max_time.then(
        lambda max_ms: F.coalesce(max_ms - (time_spec.window_end - 1), F.lit(-1))
    )
    delays = sorted(set(delays_ms))
    window_stats = (
        scan(events, [], [time_spec.order], {"overshoot": overshoot})
        .groupBy(*keys, time_spec.window_end)
        .agg(
            F.count("*").alias("n"),
            F.min("overshoot").alias("least"),
            *(
                F.expr(f"count_if(overshoot >= {delay}) AS late_{delay}")
                for delay in delays
            ),
        )
    )

    def build_loss_metrics(delay: int) -> Column:
        n_events = F.coalesce(F.sum("n"), F.lit(0))
        n_late = F.coalesce(F.sum(f"late_{delay}"), F.lit(0))
        return F.struct(
            F.lit(delay).cast("bigint").alias("delay_ms"),
            n_events.alias("n_events"),
            n_late.alias("n_late"),
            F.try_divide(n_late, n_events).alias("late_share"),
            F.count_if(F.col(f"late_{delay}") > 0).alias("n_results_hit"),
            F.count_if(F.col("least") >= delay).alias("n_results_lost"),
        )

    return window_stats.agg(
        F.array(*map(build_loss_metrics, delays)).alias("delays")
    ).select(F.inline("delays"))


def estimate_watermark_delays(
    events: DataFrame,
    time_spec: EventTimeSpec,
    feed_col: str,
    is_training: Column,
    percentile: int = 99,
) -> DataFrame:
    """Estimate each feed's ``delay_ms`` as a ``percentile`` of its training lag, and evaluate it.

    An event's lag (``disorder``) is how far it trails its feed's maximum event time so far. Test
    events are counted in ``n_over_learned`` if they exceed the estimated delay and in
    ``n_over_default`` if they exceed ``time_spec.delay_ms``, which is also the fallback for feeds
    without training data. The percentile is exact and computed from a cumulative histogram.
    """
    event_time = F.col(time_spec.time_ms)
    labeled_events = events.select(
        feed_col, time_spec.order, time_spec.time_ms, is_training.alias("trains")
    )
    histogram = materialize(
        scan(
            labeled_events,
            [feed_col],
            [time_spec.order],
            {"disorder": max_fold(event_time).then(lambda max_ms: max_ms - event_time)},
        )
        .groupBy(feed_col, "disorder")
        .agg(
            F.count_if("trains").alias("train"),
            F.count_if(~F.col("trains")).alias("test"),
        )
    )
    train_count = total(F.col("train"))
    cumulative_histogram = scan(
        histogram,
        [feed_col],
        ["disorder"],
        {"below": train_count.before(), "all": train_count.overall()},
    )
    exceeds_default = F.col("disorder") > time_spec.delay_ms
    exceeds_learned = F.when(F.col("all") == 0, exceeds_default).otherwise(
        F.coalesce("below", F.lit(0)) * 100 >= F.col("all") * percentile
    )
    covered_lag = F.when((F.col("all") > 0) & ~exceeds_learned, F.col("disorder"))
    return cumulative_histogram.groupBy(feed_col).agg(
        F.sum("train").alias("n_train"),
        F.sum("test").alias("n_test"),
        F.coalesce(F.max(covered_lag), F.lit(time_spec.delay_ms)).alias("delay_ms"),
        F.sum(F.when(exceeds_learned, F.col("test")).otherwise(0)).alias(
            "n_over_learned"
        ),
        F.sum(F.when(exceeds_default, F.col("test")).otherwise(0)).alias(
            "n_over_default"
        ),
    )


def _get_closing_events(
    events: DataFrame, closers: DataFrame, time_spec: EventTimeSpec
) -> DataFrame:
    closer_positions = broadcast_if_small(closers.select("closer"))
    return events.withColumn("closer", F.col(time_spec.order)).join(
        closer_positions, "closer", "left_semi"
    )
