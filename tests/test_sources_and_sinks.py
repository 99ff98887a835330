"""Tests for line and topic sources, table replay, and idempotent batch writes."""

import os
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.feeds import at, sale
from tests.support import collect_sorted_rows
from tidemill.folders import CHECKPOINT_DIR, create_scratch_folder
from tidemill.jobs import ingest
from tidemill.session import BUCKET_BYTES, MIN_REPLAY_CHUNKS
from tidemill.sinks.files import append_batch, read_output, write_atomic
from tidemill.sinks.tables import VersionedTable
from tidemill.sources.captured import SCHEMAS, read_source_snapshot, read_table
from tidemill.sources.lines import read_lines
from tidemill.sources.replay import replay_in_arrival_order
from tidemill.sources.topic import LATEST, Topic, from_kafka
from tidemill.streaming.run import CATCH_UP, Trigger


def test_text_files_are_ingested_verbatim_exactly_once(feed):
    text_feed = feed("text")
    (text_feed.folder / "one.txt").write_bytes(b' a \r\n\n"b"\rc')
    text_feed.run(ingest.land_text).lose_last_commit()
    (text_feed.folder / "two.txt").write_bytes(b"c\n")
    text_feed.run(ingest.land_text)
    assert collect_sorted_rows(text_feed.read("lines")) == [
        ("",),
        (" a ",),
        ('"b"',),
        ("c",),
        ("c",),
    ]


def test_file_is_ingested_once_regardless_of_age(feed):
    text_feed = feed("text")
    (text_feed.folder / "new.txt").write_text("new")
    text_feed.run(ingest.land_text)
    (text_feed.folder / "archive.txt").write_text("old")
    os.utime(text_feed.folder / "archive.txt", (time.time() - 30 * 86_400,) * 2)
    text_feed.run(ingest.land_text).run(ingest.land_text)
    assert collect_sorted_rows(text_feed.read("lines")) == [("new",), ("old",)]


def test_max_bytes_splits_backlog_into_multiple_batches(feed):
    text_feed = feed("text")
    for name in "abc":
        (text_feed.folder / name).write_text(name * 10)
    text_feed.run(ingest.land_text, Trigger(max_bytes=20))
    assert len(collect_sorted_rows(text_feed.read("lines"))) == 3
    assert len(list(Path(text_feed.checkpoint).glob("queries/*/commits/[0-9]"))) == 2
    with pytest.raises(ValueError, match="cannot defer"):
        Trigger(final=True, max_bytes=20)


def test_consumer_settings_are_in_kafka_options_but_not_in_repr():
    # Dummy password, not a real credential.
    settings = {"security.protocol": "SSL", "kafka.ssl.key.password": "made-up"}
    topic = Topic(
        brokers="b:1",
        name="sales",
        group_id="totals",
        max_records=50,
        settings=settings,
    )
    assert topic.kafka_options() == {
        "kafka.bootstrap.servers": "b:1",
        "kafka.group.id": "totals",
        "kafka.security.protocol": "SSL",
        "kafka.ssl.key.password": "made-up",
        "subscribe": "sales",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "50",
    }
    assert "made-up" not in repr(topic)


def test_captured_lines_are_numbered_across_splits_files_and_restarts(
    spark, feed, configure
):
    configure("spark.sql.files.maxPartitionBytes", 4_096)
    text_feed = feed("text")
    for start in range(1, 6_000, 2_000):
        lines = map(str, range(start, start + 2_000))
        (text_feed.folder / f"{start:04}.txt").write_text("\n".join(lines))
        if start > 1:
            text_feed.run(ingest.capture_lines, feed_id=7)
    captured_df = read_source_snapshot(
        spark, f"{text_feed.output}/lines", "event_lines"
    ).dropna()
    assert collect_sorted_rows(captured_df, "seq", "feed_id", "line") == [
        (n, 7, str(n)) for n in range(1, 6_001)
    ]


def test_socket_source_requires_host_and_port(spark):
    assert read_lines(spark, "socket://localhost:9000").select("line").isStreaming
    with pytest.raises(ValueError, match="socket://host:port"):
        read_lines(spark, "socket://localhost")


def test_kafka_records_match_captured_topic_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    actual_df = from_kafka(
        spark.createDataFrame([(None, b"v", "sales", 2, 5, at(5_000))], schema)
    )
    expected_df = spark.createDataFrame(
        [sale(5, "v", partition=2)], SCHEMAS["sales_topic"]
    )
    assert (actual_df.dtypes, actual_df.collect()) == (
        expected_df.dtypes,
        expected_df.collect(),
    )
    assert Topic(
        brokers="broker:9092", name="sales", starting=LATEST
    ).kafka_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "sales",
        "startingOffsets": "latest",
    }


@pytest.mark.parametrize(
    "where",
    [
        {},
        {"folder": "f", "brokers": "b"},
        {"brokers": "b"},
        {"folder": "f", "starting": "x"},
    ],
)
def test_invalid_topic_config_is_rejected(where):
    with pytest.raises(ValueError):
        Topic(**where)


def test_folder_source_is_filtered_by_topic_name(feed):
    topic_feed = feed("sales_topic").deliver(
        sale(0, ""), (1, 0, "refunds", at(0), None, b"other")
    )
    topic_feed.source = Topic(str(topic_feed.folder), name="sales")
    ingested_df = topic_feed.run(ingest.land_topic).read("records")
    assert collect_sorted_rows(ingested_df, "msg_offset", "key_text", "value_text") == [
        (0, None, "")
    ]


@pytest.mark.parametrize("deliveries", [1, 12])
def test_replay_delivers_all_rows_in_order_and_removes_staged_data(
    spark, data_dirs, configure, deliveries
):
    configure(MIN_REPLAY_CHUNKS, deliveries)
    expected_rows = collect_sorted_rows(
        read_table(spark, data_dirs["odd"], "keyed_values")
    )
    replay = replay_in_arrival_order(spark, data_dirs["odd"], "keyed_values")
    final_flags = []
    for trigger in replay:
        replayed_rows = collect_sorted_rows(
            read_source_snapshot(spark, replay.source, "keyed_values")
        )
        assert replayed_rows == expected_rows[: len(replayed_rows)]
        final_flags.append(trigger.final)
    assert replayed_rows == expected_rows
    assert final_flags == [False] * (deliveries - 1) + [True]
    assert not Path(replay.source).exists()


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    assert create_scratch_folder(spark, "test").path.startswith(
        spark.conf.get(CHECKPOINT_DIR)
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "test"
        )


def test_write_atomic_rejects_existing_folder_and_leaves_it_intact(spark, tmp_path):
    (tmp_path / "kept.txt").write_text("kept")
    with pytest.raises(FileExistsError):
        write_atomic(spark.range(1), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["kept.txt"]


def test_append_batch_is_atomic_and_idempotent(spark, tmp_path):
    with pytest.raises(PySparkException, match="disk full"):
        failing_df = spark.range(9).selectExpr(
            "IF(id < 8, id, raise_error('disk full')) AS id"
        )
        append_batch(failing_df, str(tmp_path), 0)
    for _ in range(2):
        append_batch(spark.range(2), str(tmp_path), 0)
    assert collect_sorted_rows(read_output(spark, str(tmp_path))) == [(0,), (1,)]


@pytest.mark.parametrize("writer", [ingest.land_text, ingest.capture_lines])
def test_watch_reads_all_output_rows(spark, feed, writer):
    text_feed = feed("text")
    (text_feed.folder / "lines.txt").write_text("a\nb\nc\n")
    job = ingest.watch(spark, f"{text_feed.run(writer).output}/lines", trigger=CATCH_UP)
    job.wait()
    assert job.queries[0].lastProgress.sink.numOutputRows == 3


def test_small_batch_avoids_full_scan_and_rewrite_of_large_table(
    spark, tmp_path, configure
):
    def make_df(range_args, multiplier):
        return spark.range(*range_args).selectExpr(
            "id AS key", f"xxhash64(id) * {multiplier} AS value"
        )

    configure(BUCKET_BYTES, 50_000)
    table = VersionedTable(spark, str(tmp_path))
    table.upsert(make_df([100_000], 1), ["key"])
    for key in range(18):
        table.upsert(make_df([key, key + 1, 1, 1], 0), ["key"])
    assert [path.name for path in tmp_path.glob("version_kind=full/*")] == [
        "version_no=1"
    ]

    lookup_df = table.read(
        ["key"], among=spark.sql("SELECT explode(array(3, 17, 50)) AS key")
    )
    assert collect_sorted_rows(lookup_df) == [
        (3, 0),
        (17, 0),
        *collect_sorted_rows(make_df([50, 51], 1)),
    ]
    full_df = table.read(["key"])
    scanned_files, total_files = (
        sum("_bucket=" in file for file in df.inputFiles())
        for df in (lookup_df, full_df)
    )
    assert scanned_files <= 3 and total_files >= 16
    assert full_df.selectExpr("count(*)", "count_if(value = 0)").first() == (
        100_000,
        18,
    )


def test_superseded_versions_from_previous_runs_are_listed(spark, tmp_path):
    for _ in range(3):
        table = VersionedTable(spark, str(tmp_path))
        table.replace(spark.range(1))
    assert table.superseded_folders() == [f"{tmp_path}/version_kind=full/version_no=0"]


def test_upsert_compaction_removes_only_versions_from_same_writer(spark, tmp_path):
    def make_df(key, value):
        return spark.sql("SELECT int(?) AS key, int(?) AS value", [key, value])

    VersionedTable(spark, str(tmp_path)).upsert(make_df(9, 9), ["key"])
    table = VersionedTable(spark, str(tmp_path))
    for version in range(1, 36):
        table.upsert(
            make_df(version % 3 or None, version % 35 or None), ["key"], version
        )
    assert collect_sorted_rows(table.read(["key"])) == [
        (None, 33),
        (1, 34),
        (2, None),
        (9, 9),
    ]
    assert collect_sorted_rows(table.read(["key"], before=35)) == [
        (None, 33),
        (1, 34),
        (2, 32),
        (9, 9),
    ]
    versions = sorted(int(path.name.partition("=")[2]) for path in tmp_path.glob("*/*"))
    assert versions == [0, *range(16, 36)]
