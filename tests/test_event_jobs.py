"""Test event-time semantics on a worked example, and the jobs that process event lines."""

import pytest
from pyspark.errors import PySparkException

from tests.feeds import at
from tests.support import collect_sorted_rows
from tidemill.jobs import events as jobs
from tidemill.operators import watermarks
from tidemill.operators.records import parse_events
from tidemill.streaming.run import FINAL

MINUTE_START_MS = 1_461_756_840_000
EVENT_TIME = watermarks.EventTimeSpec()


def event(seq, second, feed_id=0, received_ms=0):
    return (
        seq,
        at(received_ms),
        feed_id,
        f"000001,{MINUTE_START_MS + round(second * 1000)}",
    )


def make_summary_row(n, *seconds):
    return "000001", n, *(f"2016-04-27 11:34:{second}.000" for second in seconds)


# The event at 21s is behind the watermark, but its window is still open. The event at 34s closes
# that window, so the event at 23s is late.
EVENTS = [event(seq, second) for seq, second in enumerate([22, 26, 32, 21, 34, 35, 23])]
FIRST_WINDOW = make_summary_row(2, 21, 22, 21, 24)
OTHER_WINDOWS = [
    make_summary_row(1, 26, 26, 24, 27),
    make_summary_row(1, 32, 32, 30, 33),
    make_summary_row(2, 34, 35, 33, 36),
]


def test_emits_summary_after_watermark_passes_window(feed):
    lines = feed("event_lines")
    lines.deliver(*EVENTS[:4]).run(jobs.event_time_summary)
    assert collect_sorted_rows(lines.read("summaries")) == []

    lines.deliver(*EVENTS[4:6], (-1, at(0), 0, "code,time")).run(
        jobs.event_time_summary
    )
    lines.lose_last_commit().deliver(EVENTS[6]).run(jobs.event_time_summary)
    assert collect_sorted_rows(lines.read("summaries")) == [FIRST_WINDOW]
    assert collect_sorted_rows(lines.read("quarantine"), "line", "status") == [
        ("code,time", "bad_time")
    ]
    trace = lines.read("trace")
    watermark_rows = collect_sorted_rows(
        trace.selectExpr("seq", f"(watermark_ms - {MINUTE_START_MS}) div 1000 AS s")
    )
    assert watermark_rows == list(enumerate([None, 12, 16, 22, 22, 24, 25]))
    assert collect_sorted_rows(trace.filter("is_behind"), "seq", "is_late") == [
        (3, False),
        (6, True),
    ]

    lines.run(jobs.event_time_summary, FINAL)
    assert collect_sorted_rows(lines.read("summaries")) == sorted(
        [FIRST_WINDOW, *OTHER_WINDOWS]
    )
    assert lines.saved_state("open_windows").isEmpty()
    with pytest.raises(ValueError, match="already declared complete"):
        lines.run(jobs.event_time_summary)


def test_window_closes_when_watermark_reaches_last_millisecond(feed):
    seconds = [33.998, 21, 33.999, 21]
    events = parse_events(
        feed("event_lines").deliver(*map(event, range(4), seconds)).table()
    )
    flagged_df = watermarks.flag_late_events(
        events, watermarks.find_window_closers(events, EVENT_TIME), EVENT_TIME
    )
    assert collect_sorted_rows(flagged_df.filter("is_late"), "seq", "closer") == [
        (3, 2)
    ]
    assert collect_sorted_rows(
        watermarks.watermark_trace(events, EVENT_TIME).filter("is_late"), "seq"
    ) == [(3,)]


def test_idle_feed_keeps_windows_open(feed):
    arrivals = [(50, 0), (21, 0), (30, 1), (22, 0), (40, 1), (23, 0)]
    lines = feed("event_lines").deliver(
        *(event(seq, *arrival) for seq, arrival in enumerate(arrivals))
    )
    events = parse_events(lines.table())
    window_closers = watermarks.find_multi_feed_window_closers(
        events, EVENT_TIME, "feed_id"
    )
    assert collect_sorted_rows(
        watermarks.flag_late_events(events, window_closers, EVENT_TIME).filter(
            "is_late"
        ),
        "seq",
    ) == [(5,)]


def test_backfill_overwrites_previous_results(spark, feed):
    lines = feed("event_lines")
    for events in (EVENTS[:3], EVENTS[3:]):
        jobs.backfill_summaries(spark, lines.deliver(*events).source, lines.output)
    expected = sorted([make_summary_row(3, 21, 23, 21, 24), *OTHER_WINDOWS])
    assert (
        collect_sorted_rows(jobs.summary_table(spark, lines.output).read()) == expected
    )


def test_merge_late_events_is_idempotent(spark, feed):
    lines = feed("event_lines").deliver(*EVENTS, event(7, 1))

    def read_counts():
        summaries = jobs.summary_table(spark, lines.output).read(jobs.SUMMARY_KEYS)
        return [
            row[1:]
            for row in collect_sorted_rows(
                summaries, "window_start_ms", "n_on_time", "n"
            )
        ]

    jobs.publish_on_time_summaries(spark, lines.source, lines.output)
    assert read_counts() == [(2, 2), (1, 1), (1, 1), (2, 2)]
    for _ in range(2):
        jobs.merge_late_events(spark, lines.output)
        assert read_counts() == [(0, 1), (2, 3), (1, 1), (1, 1), (2, 2)]


def test_validation_quarantines_invalid_line_or_fails_in_strict_mode(spark, feed):
    lines = feed("event_lines").deliver((0, at(0), 0, "k,-5"), (1, at(0), 0, "k"))
    with pytest.raises(PySparkException, match="seq 1: no_time"):
        jobs.validate_event_lines(
            spark, lines.source, f"{lines.output}-strict", strict=True
        )
    jobs.validate_event_lines(spark, lines.source, lines.output)
    assert collect_sorted_rows(lines.read("events"), "code", "event_ms") == [("k", 5)]
    assert collect_sorted_rows(lines.read("quarantine"), "line", "status") == [
        ("k", "no_time")
    ]


def test_deduplicates_resends_after_restart(feed):
    lines = feed("event_lines")
    lines.deliver(event(0, 1)).run(jobs.filter_resends)
    resends = [
        event(seq, 1, feed_id=1, received_ms=ms)
        for seq, ms in [(1, 9_999), (2, 10_000)]
    ]
    lines.deliver(*resends).run(jobs.filter_resends)
    assert collect_sorted_rows(lines.read("events"), "seq") == [(0,), (2,)]


def test_id_sequence_continues_after_batch_replay(feed):
    lines = feed("event_lines")
    lines.deliver(*EVENTS[:3]).run(jobs.stamp_ids, lanes=2)
    lines.lose_last_commit().deliver(*EVENTS[3:]).run(jobs.stamp_ids, lanes=2)
    assert collect_sorted_rows(lines.read("records"), "seq", "record_id") == list(
        enumerate(range(2, 9))
    )
