"""Test the sales topic jobs across stops, restarts and batch replays. All data is synthetic."""

import logging
import random
import shutil
from dataclasses import replace
from pathlib import Path
from threading import Event

import pytest

from tests.feeds import sale
from tests.support import collect_sorted_rows
from tidemill.jobs import ingest
from tidemill.jobs import sales as jobs
from tidemill.sinks.tables import VersionedTable
from tidemill.sources.topic import LATEST
from tidemill.streaming.run import Trigger

VALUES = ["a|x|10", "b|x|5", "a|x", "a|x|", "a|x|3|y", "a||4", "a|x|3||", "a|x|abc"]
BEFORE_STOP = [sale(offset, value) for offset, value in enumerate(VALUES)]
AFTER_STOP = [
    BEFORE_STOP[6],
    sale(8, "a|x|-7"),
    sale(9, "||3"),
    sale(9, "||3"),
    sale(10, "b|x|+1"),
]
TOTALS = [("a", 10), ("b", 5), ("a", 14), ("a", 17), ("a", 10), ("", 3), ("b", 6)]


def totals(topic):
    rows = collect_sorted_rows(
        topic.read("totals"), "msg_offset", "sale_key", "running_total"
    )
    return [row[1:] for row in rows]


def test_totals_resume_and_ignore_redeliveries(feed):
    topic = feed("sales_topic")
    topic.deliver(*BEFORE_STOP).run(jobs.running_totals)
    topic.deliver(*AFTER_STOP).run(jobs.running_totals)
    assert totals(topic) == TOTALS
    assert collect_sorted_rows(topic.read("quarantine"), "msg_offset", "msg_value") == [
        (7, b"a|x|abc")
    ]


@pytest.mark.parametrize(
    "unwritten",
    [
        "{output}/totals/micro_batch=1",
        "{checkpoint}/state/totals/version_kind=changes/version_no=2",
    ],
    ids=["output", "state"],
)
def test_totals_recover_from_partially_written_batch(feed, unwritten):
    topic = feed("sales_topic")
    topic.deliver(*BEFORE_STOP).run(jobs.running_totals)
    topic.deliver(*AFTER_STOP[:2]).run(jobs.running_totals).lose_last_commit()
    shutil.rmtree(unwritten.format(output=topic.output, checkpoint=topic.checkpoint))
    topic.deliver(*AFTER_STOP[2:], sale(11, "a|x|1")).run(jobs.running_totals)
    assert totals(topic) == [*TOTALS, ("a", 11)]


@pytest.mark.parametrize("job", [jobs.hot_keys, jobs.current_totals, ingest.land_topic])
def test_records_are_deduplicated_regardless_of_delivery_order(spark, feed, job):
    offsets = [*range(-70, 70), *range(2**20 - 5, 2**20 + 5)]
    records = [
        sale(offset, "a|x|1", partition) for offset in offsets for partition in (0, 1)
    ]
    random.Random(0).shuffle(records)
    topic = feed("sales_topic")
    for batch in (records[:100], records[50:200], records):
        topic.deliver(*batch).run(job)
    if job is jobs.hot_keys:
        count = VersionedTable(spark, f"{topic.output}/hot_keys").read().first().n
    elif job is jobs.current_totals:
        count = (
            VersionedTable(spark, f"{topic.output}/totals")
            .read(["sale_key"])
            .first()
            .total
        )
    else:
        count = topic.read("records").count()
    assert count == len(records)


def test_offsets_are_per_consumer_group_and_rate_limit_drops_no_records(spark, feed):
    topic = feed("sales_topic").deliver(*BEFORE_STOP[:2]).deliver(*BEFORE_STOP[2:5])
    topic.source = replace(topic.source, group_id="slow/one", max_records=1)
    topic.run(ingest.land_topic_in_group).deliver(*BEFORE_STOP[5:])
    assert len(list(Path(topic.output).glob("*/records/micro_batch=*"))) == 2
    for group, lag in (("slow/one", (4, 7, 3, 2_000)), ("new", (None, 7, 8, 7_000))):
        lag_df = ingest.group_lag(
            spark, replace(topic.source, group_id=group), topic.checkpoint
        )
        assert collect_sorted_rows(lag_df) == [(group, 0, *lag)]


def test_streaming_job_consumes_topic_until_stopped(spark, feed):
    topic = feed("sales_topic").deliver(*BEFORE_STOP)
    job_args = topic.source, topic.output, topic.checkpoint
    job = jobs.running_totals(spark, *job_args, trigger=Trigger(every_ms=200))
    job.wait_for_input()
    topic.deliver(*AFTER_STOP)
    job.wait_for_input()
    stop_event = Event()
    stop_event.set()
    job.wait(stop_event)
    assert totals(topic) == TOTALS
    assert not spark.streams.active


def test_checkpointed_offset_overrides_latest_starting_offset(feed):
    topic = feed("sales_topic")
    topic.source = replace(topic.source, starting=LATEST)
    topic.deliver(*BEFORE_STOP).run(jobs.running_totals)
    topic.deliver(*AFTER_STOP).run(jobs.running_totals)
    assert totals(topic) == [("a", -7), ("", 3), ("b", 1)]


def test_totals_bootstrap_from_snapshot_once_without_double_counting(
    spark, feed, tmp_path
):
    topic = feed("sales_topic").deliver(*BEFORE_STOP)
    jobs.snapshot_totals(spark, topic.source, str(tmp_path), before_ms=6_000)
    topic.run(jobs.running_totals, snapshot=str(tmp_path))
    topic.deliver(*AFTER_STOP).run(jobs.running_totals, snapshot=str(tmp_path))
    assert totals(topic) == TOTALS[3:]
    opening_totals = set(
        collect_sorted_rows(topic.read("totals"), "sale_key", "opening_total")
    )
    assert opening_totals == {("", 0), ("a", 14), ("b", 5)}


def test_pending_sales_are_restored_and_reported(spark, feed, caplog):
    topic = feed("sales_topic")
    topic.deliver(*BEFORE_STOP).run(jobs.buffered_sink)
    assert collect_sorted_rows(
        jobs.pending_sales(spark, topic.checkpoint), "sale_key", "amount"
    ) == [("a", 3)]

    with caplog.at_level(logging.INFO, "tidemill"):
        topic.lose_last_commit().deliver(*AFTER_STOP).run(jobs.buffered_sink)
    assert "1 pending sales" in caplog.text
    assert collect_sorted_rows(
        jobs.pending_sales(spark, topic.checkpoint), "sale_key", "amount"
    ) == [("b", 1)]
    flushed_rows = collect_sorted_rows(
        topic.read("releases"), "batch_no", "slot", "amount"
    )
    assert flushed_rows == [
        (0, 0, 10),
        (0, 1, 5),
        (0, 2, 4),
        (1, 0, 3),
        (1, 1, -7),
        (1, 2, 3),
    ]


def test_buffer_over_threshold_after_rescaling_flushes_immediately(spark, feed):
    topic = feed("sales_topic")
    initial_sales = [sale(offset, "a|x|1", partition=offset % 2) for offset in range(4)]
    topic.deliver(*initial_sales).run(jobs.buffered_sink)
    topic.deliver(sale(4, "a|x|1", partition=2)).run(
        jobs.buffered_sink, partitions_per_lane=2
    )
    assert collect_sorted_rows(topic.read("releases"), "msg_offset", "slot") == [
        (0, 0),
        (1, 1),
        (2, 2),
    ]
    assert collect_sorted_rows(
        jobs.pending_sales(spark, topic.checkpoint), "msg_offset"
    ) == [(3,), (4,)]


def test_buffered_sink_rejects_threshold_below_one(feed):
    with pytest.raises(ValueError, match="at least 1"):
        feed("sales_topic").run(jobs.buffered_sink, threshold=0)


def test_batch_is_replayed_when_sink_fails_after_write(spark, feed, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    calls = []

    def flaky_sink(batch_df, batch_id):
        calls.append((batch_id, collect_sorted_rows(batch_df, "sale_key", "total")))
        table.upsert(batch_df, ["sale_key"], batch_id)
        if len(calls) == 2:
            raise ConnectionError("lost the acknowledgement")

    topic = feed("sales_topic")
    topic.deliver(*BEFORE_STOP).run(jobs.current_totals, sink=flaky_sink)
    with pytest.raises(ConnectionError):
        topic.deliver(*AFTER_STOP[:3]).run(jobs.current_totals, sink=flaky_sink)
    topic.run(jobs.current_totals, sink=flaky_sink)
    assert calls[1:] == [(1, [("", 3), ("a", 10)])] * 2
    expected = [("", 1, 3, 9_000), ("a", 4, 10, 8_000), ("b", 1, 5, 1_000)]
    assert collect_sorted_rows(table.read(["sale_key"])) == expected


def test_alert_is_not_repeated_after_total_drops_and_job_restarts(feed):
    topic = feed("sales_topic")
    for sales in ([sale(0, "a|x|10"), sale(1, "a|x|-10")], [sale(2, "a|x|35")]):
        topic.deliver(*sales).run(jobs.target_alerts, targets=[10, 20, 30])
    assert collect_sorted_rows(topic.read("alerts"), "target", "msg_offset") == [
        (10, 0),
        (20, 2),
        (30, 2),
    ]


def test_strict_load_fails_on_bad_amount_and_again_on_restart(spark, feed):
    topic = feed("sales_topic").deliver(
        *BEFORE_STOP, sale(8, "a|x|1"), sale(20, "c|x|1", 1)
    )
    for _ in range(2):
        with pytest.raises(jobs.BadAmountError, match="partition 0 at offset 7"):
            topic.run(jobs.strict_load)
        assert not spark.streams.active
        assert collect_sorted_rows(topic.read("sales"), "msg_offset") == [
            (0,),
            (1,),
            (5,),
            (6,),
            (20,),
        ]
        topic.deliver(sale(9, "a|x|1"))


def test_validation_writes_valid_sales_and_quarantines_invalid_records(spark, feed):
    topic = feed("sales_topic").deliver(*BEFORE_STOP[:3], *BEFORE_STOP[:3])
    jobs.validate_sales(spark, topic.source, topic.output)
    assert collect_sorted_rows(topic.read("sales"), "sale_key", "amount") == [
        ("a", 10),
        ("b", 5),
    ]
    assert collect_sorted_rows(topic.read("quarantine"), "msg_value", "status") == [
        (b"a|x", "field_count")
    ]
