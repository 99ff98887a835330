"""Jobs that ingest raw records into a table, report consumer lag, or preview job output."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.folders import create_scratch_folder
from tidemill.operators.audits import partition_lag
from tidemill.operators.records import decode_records
from tidemill.plans.scan import count, scan
from tidemill.sinks.files import read_output
from tidemill.sources.captured import file_stream_reader
from tidemill.sources.lines import ORIGIN, read_lines
from tidemill.sources.topic import TOPIC_ORDER, Topic
from tidemill.streaming.batches import MicroBatchContext, start_foreach_batch
from tidemill.streaming.consumer import consume, flag_consumed_records
from tidemill.streaming.run import (
    LIVE,
    RunningJob,
    Trigger,
    start_parquet_sinks,
    start_console_sink,
    with_wall_clock,
)


def capture_lines(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    feed_id: int = 0,
    by_name: bool = False,
    trigger: Trigger = LIVE,
) -> RunningJob:
    """Append raw lines to ``lines`` with an arrival sequence number and an ingestion timestamp.

    ``source`` is a folder of text files or ``socket://host:port``. The output folder is a source
    for all word and event jobs, so they can restart even though a socket cannot be replayed.
    Files discovered together are ordered by modification time, or by name if ``by_name`` is set.
    """

    def process_batch(batch: MicroBatchContext) -> None:
        numbered_lines = number_lines(batch, batch.stamped("received_at"))
        feed_id_col = F.lit(feed_id).cast("bigint").alias("feed_id")
        batch.append(
            numbered_lines.select("seq", "received_at", feed_id_col, "line"),
            f"{output}/lines",
        )

    lines = read_lines(spark, source, trigger.max_bytes, by_name)
    return start_foreach_batch(
        with_wall_clock(lines, ticking=False), process_batch, checkpoint, trigger
    )


def number_lines(batch: MicroBatchContext, lines: DataFrame) -> DataFrame:
    """Add a ``seq`` column in arrival order, starting at 1 and continuing across batches."""
    # A task reads its splits sequentially, so these IDs preserve line order within each origin.
    lines = batch.keep(lines.withColumn("_line", F.monotonically_increasing_id()))
    numbered_lines = scan(
        lines, [], [ORIGIN, "_line"], {"seq": count()}, state=batch.state("count")
    )
    return numbered_lines.drop(ORIGIN, "_line")


def land_text(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    trigger: Trigger = LIVE,
) -> RunningJob:
    """Incrementally ingest a folder of text files into ``lines``, reading each file once."""
    lines = read_lines(spark, source, trigger.max_bytes).select("line")
    return start_parquet_sinks({"lines": lines}, output, checkpoint, trigger)


def land_topic(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    *,
    trigger: Trigger = LIVE,
) -> RunningJob:
    """Append a topic's decoded records and their offsets to ``records`` exactly once."""

    def process_batch(batch: MicroBatchContext, records: DataFrame) -> None:
        batch.append(records, f"{output}/records")

    return consume(spark, topic, decode_records, process_batch, checkpoint, trigger)


def land_topic_in_group(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    *,
    trigger: Trigger = LIVE,
) -> RunningJob:
    """Ingest a topic using output and checkpoint subfolders specific to its consumer group."""
    group_folders = (
        _get_group_folder(folder, topic) for folder in (output, checkpoint)
    )
    return land_topic(spark, topic, *group_folders, trigger=trigger)


def group_lag(spark: SparkSession, topic: Topic, checkpoint: str) -> DataFrame:
    """Return the consumer group's lag per partition without advancing its offsets."""
    records = topic.landed(spark).select(*TOPIC_ORDER).distinct()
    lag = partition_lag(
        flag_consumed_records(records, _get_group_folder(checkpoint, topic))
    )
    return lag.select(F.lit(topic.group_id).alias("group_id"), "*")


def watch(spark: SparkSession, folder: str, *, trigger: Trigger = LIVE) -> RunningJob:
    """Stream another job's output folder to the console, showing the first rows of each batch."""
    stream = (
        file_stream_reader(spark)
        .schema(read_output(spark, folder).schema)
        .parquet(folder)
    )
    return start_console_sink(
        stream, create_scratch_folder(spark, "watch").path, trigger
    )


def _get_group_folder(folder: str, topic: Topic) -> str:
    if not topic.group_id:
        raise ValueError("the topic needs a group id")
    return f"{folder}/group-{quote(topic.group_id, safe='')}"
