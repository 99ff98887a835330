"""Replay a stored table through a streaming job, for backfills or testing on historical data.

The table is split into consecutive chunks in one distributed write. The chunks land in a source
folder one at a time and the job resumes from its checkpoint for each, so a replay also exercises
stops and restarts. Micro-batch size scales with the cluster, not with the table.
"""

import math
import time
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.folders import Folder, create_scratch_folder
from tidemill.functions.clock import SECOND_MS
from tidemill.plans.reuse import broadcast_if_small, materialize
from tidemill.session import MIN_REPLAY_CHUNKS, get_setting
from tidemill.sinks.files import read_output
from tidemill.sources.captured import read_table, table_path
from tidemill.sources.topic import EARLIEST, Topic, appended_before
from tidemill.streaming.run import CATCH_UP, FINAL, LIVE, RunningJob, Trigger

CHUNK = "delivery"

_CHUNK_BYTES_PER_CORE = 256 * 2**20
_SAMPLE_BYTES_PER_CHUNK = 2**20
# Without a shuffle, every task writes one file per chunk, so many chunks produce small files.
_MAX_FILES_PER_TASK = 8


class Replay:
    """Rows staged for replay in the order of their ``CHUNK`` column, from 0 to ``count - 1``.

    ``source``, ``output`` and ``checkpoint`` are new folders for the job in the shared scratch
    space; ``source_factory`` converts the source path into the argument that the job expects. The
    staged copy is deleted when the replay ends.
    """

    def __init__(
        self, df: DataFrame, count: int, source_factory: Callable[[str], object] = str
    ):
        self.spark = df.sparkSession
        self.count = count
        self._no_rows = df.filter(F.lit(False))
        self._copy = create_scratch_folder(self.spark, "deliveries")
        self._waiting = self._copy / "waiting"
        self._landed = (self._copy / "landed").create()
        self.source = source_factory(self._landed.path)
        self.output = create_scratch_folder(self.spark, "output").path
        self.checkpoint = f"{self.output}/checkpoint"

        if count > _MAX_FILES_PER_TASK:
            df = df.repartitionByRange(CHUNK, F.spark_partition_id())
        # The staged copy is read only once, so dictionary encoding is not worth the cost.
        writer = df.write.option("parquet.enable.dictionary", False).partitionBy(CHUNK)
        writer.parquet(self._waiting.path)

    def __iter__(self) -> Iterator[Trigger]:
        """Land one chunk at a time and yield the trigger to process it with."""
        return replay_in_lockstep(self)

    def through(self, job: Callable[..., RunningJob], **options) -> Self:
        """Restart ``job`` for each chunk and wait for it to finish. The last run uses ``FINAL``."""
        for trigger in self:
            self._start(job, trigger, options).wait()
        return self

    def live(
        self,
        job: Callable[..., RunningJob],
        trigger: Trigger = LIVE,
        close_ms: int = 0,
        **options,
    ) -> Self:
        """Keep ``job`` running and land one chunk per trigger.

        If ``close_ms`` is set, the job then runs without input until processing time passes the
        next multiple of that interval.
        """
        self.land(0)
        running_job = self._start(job, trigger, options)
        try:
            for chunk_index in range(1, self.count + 1):
                running_job.wait_for_input()
                self.land(chunk_index)
            if close_ms:
                running_job.wait_for_clock(
                    math.ceil(time.time() * SECOND_MS / close_ms) * close_ms
                )
        finally:
            running_job.stop()
            self.discard_copy()
        return self

    def read(self, name: str) -> DataFrame:
        """Read the rows that the job has appended to the output called ``name``."""
        return read_output(self.spark, f"{self.output}/{name}")

    def land(self, chunk_index: int) -> None:
        """Move a chunk into the source folder. Do nothing if the index is past the last chunk."""
        if chunk_index >= self.count:
            return
        chunk_dir = self._waiting / f"{CHUNK}={chunk_index}"
        if not chunk_dir.exists():
            self._no_rows.drop(CHUNK).write.parquet(chunk_dir.path)
        chunk_dir.move_to(self._landed / f"{chunk_index:06d}")

    def discard_copy(self) -> None:
        """Delete the staged copy of the rows."""
        self._copy.remove()

    def _start(
        self, job: Callable[..., RunningJob], trigger: Trigger, options: dict
    ) -> RunningJob:
        folders = self.source, self.output, self.checkpoint
        return job(self.spark, *folders, trigger=trigger, **options)


def replay_in_lockstep(*replays: Replay) -> Iterator[Trigger]:
    """Land the next chunk of every replay and yield the trigger to process them with."""
    num_chunks = max(replay.count for replay in replays)
    try:
        for chunk_index in range(num_chunks):
            for replay in replays:
                replay.land(chunk_index)
            yield FINAL if chunk_index == num_chunks - 1 else CATCH_UP
    finally:
        for replay in replays:
            replay.discard_copy()


def replay_in_arrival_order(
    spark: SparkSession, data_dir: str, dataset: str, unused: Sequence[str] = ()
) -> Replay:
    """Replay a captured stream in ``seq`` order, dropping the ``unused`` columns."""
    return _replay_by(spark, data_dir, dataset, F.col("seq"), unused)


def replay_in_time_order(
    spark: SparkSession, data_dir: str, dataset: str, unused: Sequence[str] = ()
) -> Replay:
    """Replay a captured stream in ``received_at`` order, dropping the ``unused`` columns."""
    return _replay_by(spark, data_dir, dataset, F.unix_millis("received_at"), unused)


def run_on_stored_tables(
    spark: SparkSession, job: Callable[..., RunningJob], *sources: object
) -> str:
    """Run an order-independent job directly on stored tables and return its new output folder."""
    output = create_scratch_folder(spark, "output").path
    job(
        spark,
        *sources,
        output,
        f"{output}/checkpoint",
        trigger=build_catch_up_trigger(spark),
    ).wait()
    return output


def build_catch_up_trigger(spark: SparkSession) -> Trigger:
    """Build a trigger that processes a backlog in micro-batches sized for the cluster."""
    return Trigger(
        max_bytes=_CHUNK_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )


def get_topic_stop_times_ms(
    spark: SparkSession, data_dir: str, including: int | None = None
) -> list[int]:
    """Return the timestamps at which to pause a replay of the captured topic, sorted ascending."""
    records = read_table(spark, data_dir, "sales_topic")
    required_points = [] if including is None else [including]
    path = table_path(data_dir, "sales_topic")
    return _compute_split_points(
        records, path, F.unix_millis("appended_at"), required_points
    )


def replay_topic_by_timestamp(
    spark: SparkSession,
    data_dir: str,
    stop_times_ms: Sequence[int] | None = None,
    since_ms: int | None = None,
) -> Replay:
    """Replay the captured topic's values by broker timestamp, optionally from ``since_ms`` on."""
    records = read_table(spark, data_dir, "sales_topic")
    append_time_ms = F.unix_millis("appended_at")
    if since_ms is not None:
        records = records.filter(~appended_before(since_ms))
    if stop_times_ms is None:
        stop_times_ms = _compute_split_points(
            records, table_path(data_dir, "sales_topic"), append_time_ms
        )
    return Replay(
        _assign_chunks(records.drop("msg_key"), append_time_ms, stop_times_ms),
        len(stop_times_ms) + 1,
        Topic,
    )


def replay_topic_by_offset(
    spark: SparkSession,
    data_dir: str,
    stop_times_ms: Sequence[int] | None = None,
    starting: str = EARLIEST,
) -> Replay:
    """Replay the captured topic with each partition in offset order, as a consumer fetches it.

    Chunks are split after each partition's latest offset as of each of ``stop_times_ms``.
    """
    if stop_times_ms is None:
        stop_times_ms = get_topic_stop_times_ms(spark, data_dir)
    records = read_table(spark, data_dir, "sales_topic")
    offset = F.col("msg_offset")
    latest_offsets = [
        F.max(F.when(appended_before(stop_ms), offset)) for stop_ms in stop_times_ms
    ]
    end_offsets = records.groupBy("partition_no").agg(
        F.array(*latest_offsets, F.max(offset)).alias("_ends")
    )
    preceding_ends = F.filter("_ends", lambda end: end.isNull() | (end < offset))
    chunked_df = (
        records.join(broadcast_if_small(materialize(end_offsets)), "partition_no")
        .withColumn(CHUNK, F.size(preceding_ends))
        .drop("_ends")
    )
    return Replay(chunked_df, len(stop_times_ms) + 1, partial(Topic, starting=starting))


def replay_topic_up_to(
    spark: SparkSession, data_dir: str, stop_times_ms: Sequence[int]
) -> Replay:
    """Replay the captured topic as consumed up to each of the ascending ``stop_times_ms``.

    In every partition, a chunk ends before the first record appended at or after its stop time.
    """
    records = read_table(spark, data_dir, "sales_topic")
    offset = F.col("msg_offset")
    stop_offsets = [
        F.min(F.when(~appended_before(stop_ms), offset)) for stop_ms in stop_times_ms
    ]
    end_offsets = records.groupBy("partition_no").agg(
        F.array(*stop_offsets).alias("_ends")
    )
    chunked_df = (
        records.join(broadcast_if_small(materialize(end_offsets)), "partition_no")
        .withColumn(CHUNK, F.size(F.filter("_ends", lambda end: end <= offset)))
        .drop("_ends")
    )
    return Replay(
        chunked_df.filter(F.col(CHUNK) < len(stop_times_ms)), len(stop_times_ms), Topic
    )


def _replay_by(
    spark: SparkSession,
    data_dir: str,
    dataset: str,
    sort_key: Column,
    unused: Sequence[str],
) -> Replay:
    df = read_table(spark, data_dir, dataset)
    split_points = _compute_split_points(df, table_path(data_dir, dataset), sort_key)
    return Replay(
        _assign_chunks(df, sort_key, split_points).drop(*unused), len(split_points) + 1
    )


def _compute_split_points(
    df: DataFrame, path: str, sort_key: Column, required_points: Sequence[int] = ()
) -> list[int]:
    """Return ``required_points`` plus enough ``sort_key`` quantiles to keep chunks manageable."""
    spark = df.sparkSession
    size_bytes = Folder(spark, path).size()
    chunks_needed = math.ceil(size_bytes / build_catch_up_trigger(spark).max_bytes)
    num_chunks = max(
        chunks_needed, get_setting(spark, MIN_REPLAY_CHUNKS) - len(required_points)
    )
    if num_chunks <= 1:
        return sorted(required_points)
    sample_df = df.sample(
        min(1.0, num_chunks * _SAMPLE_BYTES_PER_CHUNK / max(size_bytes, 1)), seed=0
    )
    probabilities = [i / num_chunks for i in range(1, num_chunks)]
    quantiles = sample_df.agg(F.percentile_approx(sort_key, probabilities)).first()[0]
    return sorted({*required_points, *(quantiles or [])})


def _assign_chunks(
    df: DataFrame, sort_key: Column, split_points: Sequence[int]
) -> DataFrame:
    preceding_points = F.filter(
        F.lit(list(split_points)).cast("array<bigint>"), lambda point: point <= sort_key
    )
    return df.withColumn(CHUNK, F.size(preceding_points))
