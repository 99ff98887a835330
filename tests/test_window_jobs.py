"""Tests for output timing and state retention in windowed streaming jobs."""

import time

from tests.feeds import at
from tests.support import collect_sorted_rows
from tidemill.jobs import readings, values, words
from tidemill.streaming.run import FINAL, Trigger


def test_word_windows_are_emitted_on_close(feed):
    line_feed = feed("text_lines")
    line_feed.deliver((0, at(1_000), "a b a")).run(words.word_window_aggregates)
    assert line_feed.read("windows").isEmpty()

    line_feed.deliver((1, at(9_999), " a"), (2, at(10_000), "a")).run(
        words.word_window_aggregates
    )
    closed_rows = [(10_000, "", 1), (10_000, "a", 3), (10_000, "b", 1)]
    assert (
        collect_sorted_rows(line_feed.read("windows"), "window_end_ms", "token", "n")
        == closed_rows
    )
    assert line_feed.saved_state("firings").count() == 1

    line_feed.lose_last_commit().run(words.word_window_aggregates, FINAL)
    windows_df = line_feed.read("windows")
    assert collect_sorted_rows(windows_df, "window_end_ms", "token", "n") == [
        *closed_rows,
        (20_000, "a", 1),
    ]
    assert line_feed.saved_state("firings").isEmpty()
    weight_sums_df = line_feed.read("pairs").groupBy("token").sum("weight")
    assert collect_sorted_rows(
        windows_df.groupBy("token").sum("total")
    ) == collect_sorted_rows(weight_sums_df)


def test_early_sums_are_emitted_before_window_closes(feed):
    line_feed = feed("text_lines")
    line_feed.deliver((0, at(1_000), "a a"), (1, at(5_000), "a")).run(
        words.word_early_sums
    )
    assert collect_sorted_rows(line_feed.read("early_sums"), "fire_ms", "n") == [
        (5_000, 2)
    ]
    assert line_feed.read("windows").isEmpty()

    line_feed.deliver((2, at(9_000), "a"), (3, at(11_000), "a")).run(
        words.word_early_sums
    )
    weights = [
        weight
        for *_, weight in collect_sorted_rows(
            line_feed.read("pairs"), "seq", "pos", "weight"
        )
    ]
    first_window = (10_000, sum(weights[:4]), weights[1] * weights[2] * weights[3])
    assert collect_sorted_rows(
        line_feed.read("windows"), "window_end_ms", "total", "last_product"
    ) == [first_window]

    line_feed.run(words.word_early_sums, FINAL)
    assert collect_sorted_rows(line_feed.read("early_sums"), "fire_ms", "n") == [
        (5_000, 2),
        (15_000, 1),
    ]
    assert collect_sorted_rows(line_feed.read("windows"), "window_end_ms") == [
        (10_000,),
        (20_000,),
    ]


def test_open_window_state_does_not_grow_with_word_count(feed):
    line_feed = feed("text_lines").deliver(
        *((seq, at(1_000), "a " * 50) for seq in range(20))
    )
    line_feed.run(words.word_early_sums)
    assert collect_sorted_rows(line_feed.saved_state("firings"), "fire_ms", "n") == [
        (5_000, 1000),
        (10_000, 1000),
    ]
    assert collect_sorted_rows(line_feed.saved_state("last_rows"), "seq", "pos") == [
        (19, 47),
        (19, 48),
        (19, 49),
    ]


def run_with_idle_period(input_feed, job, idle_ms, **options):
    """Run a live job until it has processed the available input, then idle for ``idle_ms``."""
    paths = input_feed.source, input_feed.output, input_feed.checkpoint
    running_job = job(
        input_feed.spark, *paths, trigger=Trigger(every_ms=200), **options
    )
    try:
        running_job.wait_for_input()
        running_job.wait_for_clock(int(time.time() * 1000) + idle_ms)
    finally:
        running_job.stop()


def test_wall_clock_windows_fire_and_close_once_on_idle_stream(feed):
    line_feed = feed("text_lines").deliver((0, at(0), "a a"))
    run_with_idle_period(
        line_feed,
        words.wall_clock_word_windows,
        3_000,
        size_ms=3_000,
        fire_every_ms=100,
    )
    [(received_ms, first_weight), (_, second_weight)] = collect_sorted_rows(
        line_feed.read("pairs").selectExpr("unix_millis(received_at) AS ms", "weight")
    )
    *early_fire_ms, end_ms = range(
        received_ms // 100 * 100 + 100, received_ms // 3_000 * 3_000 + 3_001, 100
    )
    total = first_weight + second_weight
    closed_df = line_feed.read("windows").filter("is_final")
    assert collect_sorted_rows(line_feed.read("early_sums"), "fire_ms", "total") == [
        (ms, total) for ms in early_fire_ms
    ]
    assert collect_sorted_rows(closed_df, "fire_ms", "total", "last_product") == [
        (end_ms, total, first_weight * second_weight)
    ]
    assert (
        line_feed.saved_state("firings").isEmpty()
        and line_feed.saved_state("last_rows").isEmpty()
    )


def test_idle_wall_clock_state_is_evicted_after_ttl(feed):
    value_feed = feed("keyed_values").deliver((0, at(0), 1, 5))
    run_with_idle_period(
        value_feed, values.expiring_totals, 1_000, wall_clock=True, ttl_ms=1_000
    )
    assert value_feed.saved_state("keys").isEmpty()
    value_feed.deliver((1, at(0), 1, 7)).run(
        values.expiring_totals, wall_clock=True, ttl_ms=1_000
    )
    assert collect_sorted_rows(
        value_feed.read("records"), "had_state", "running_total"
    ) == [(False, 5), (False, 7)]


def test_ranking_covers_window_spanning_multiple_batches(feed):
    line_feed = feed("text_lines")
    line_feed.deliver((0, at(1_000), "b c a")).run(words.top_words, places=2)
    line_feed.deliver((1, at(2_000), "c"), (2, at(12_000), "d")).run(
        words.top_words, places=2
    )
    line_feed.lose_last_commit().run(words.top_words, FINAL, places=2)
    rankings = collect_sorted_rows(
        line_feed.read("rankings"), "window_start_ms", "place", "token", "n"
    )
    assert rankings == [(0, 1, "c", 2), (0, 2, "a", 1), (10_000, 1, "d", 1)]


def test_late_reading_does_not_update_emitted_window(feed):
    sensor_feed = feed("readings")
    for seq, ms in enumerate([1_000, 60_000, 2_000]):
        sensor_feed.deliver((seq, at(0), "s", 7, at(ms))).run(
            readings.watermarked_statistics
        )
    assert collect_sorted_rows(sensor_feed.read("windows"), "window_start_ms", "n") == [
        (0, 1)
    ]
    assert sensor_feed.state_store("windows").count() == 1


def test_sensor_lifetime_spans_restarts_and_is_emitted_after_expiry(feed):
    sensor_feed = feed("readings")
    for seq, (ms, sensor_id) in enumerate(
        [(1_000, None), (10_999, None), (21_000, "other")]
    ):
        assert seq == 0 or sensor_feed.read("lifetimes").isEmpty()
        sensor_feed.deliver((seq, at(ms), sensor_id, seq, None)).run(
            readings.sensor_lifetimes
        )
    assert collect_sorted_rows(sensor_feed.read("lifetimes")) == [
        (None, 1_000, 20_999, 2, 1, 0)
    ]


def test_live_table_includes_open_window_and_batch_replay_is_idempotent(spark, feed):
    value_feed = feed("keyed_values")

    def read_window_sums():
        sums_df = values.window_sum_table(spark, value_feed.output).read(
            values.WINDOW_SUM_KEYS
        )
        return collect_sorted_rows(sums_df, "key_id", "n", "total")

    value_feed.deliver((0, at(1_000), None, 5), (1, at(1_000), 1, None)).run(
        values.live_window_sums
    )
    assert read_window_sums() == [(None, 1, 5), (1, 1, None)]
    value_feed.deliver((2, at(2_000), None, 2)).run(values.live_window_sums)
    value_feed.lose_last_commit().deliver((3, at(3_000), None, 1)).run(
        values.live_window_sums
    )
    assert read_window_sums() == [(None, 3, 8), (1, 1, None)]


def test_wall_clock_state_is_retained_until_ttl_expires(feed):
    value_feed = feed("keyed_values")
    for seq, ttl_ms in enumerate([3_600_000, 3_600_000, 1]):
        value_feed.deliver((seq, at(0), 1, 5))
        value_feed.run(values.expiring_totals, wall_clock=True, ttl_ms=ttl_ms)
    assert collect_sorted_rows(value_feed.read("records"), "seq", "running_total") == [
        (0, 5),
        (1, 10),
        (2, 5),
    ]
