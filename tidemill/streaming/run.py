"""Streaming query lifecycle: triggers, checkpoints and end-of-input handling."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from threading import Event, Lock

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemill.folders import Folder
from tidemill.functions.clock import SECOND_MS, format_interval
from tidemill.session import defaults

# Null for data records, true for the end-of-input marker, and false for heartbeat ticks.
END_OF_INPUT = "_end_of_input"
WALL_CLOCK = "_wall_clock_ms"

_GRACE_SECONDS = 10
_TICK_SOURCE = "RatePerMicroBatchStream"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"


@dataclass(frozen=True)
class Trigger:
    """Controls when a job runs. Every micro-batch ends with a durable checkpoint.

    With ``every_ms``, the job runs until it is stopped; otherwise it processes the available input
    and stops. ``final`` declares that no more input will arrive, which closes all open windows.
    A failed job is not restarted automatically.

    ``max_bytes`` is a soft limit on how much a micro-batch reads from a folder, oldest files first.
    The remaining files are deferred to later batches.
    """

    every_ms: int | None = None
    final: bool = False
    max_bytes: int | None = None

    def __post_init__(self):
        if self.final and self.every_ms is not None:
            raise ValueError(
                "a final run processes the remaining input once and has no interval"
            )
        if self.final and self.max_bytes is not None:
            raise ValueError(
                "a final run cannot defer input; catch up with the limit first"
            )


LIVE = Trigger(every_ms=5 * SECOND_MS)
CATCH_UP = Trigger()
FINAL = Trigger(final=True)


@dataclass
class RunningJob:
    """A handle to the streaming queries of one job."""

    queries: list[StreamingQuery]
    errors: list[Exception] = field(default_factory=list)
    in_step: Lock = field(default_factory=Lock)
    _offsets: dict[str, list[str] | None] = field(default_factory=dict, init=False)

    def wait(self, stop_event: Event | None = None) -> None:
        """Block until the job terminates or ``stop_event`` is set, then stop all queries.

        If a query fails, stop the others and raise its error.
        """
        try:
            self._wait_until(lambda _: stop_event is not None and stop_event.is_set())
        finally:
            self.stop()

    def wait_for_input(self) -> None:
        """Block until each query's source offsets have advanced since the previous call."""

        def has_advanced(query: StreamingQuery) -> bool:
            progress = query.lastProgress
            previous_offsets = self._offsets.get(query.id)
            self._offsets[query.id] = progress and [
                source.endOffset
                for source in progress.sources
                if not source.description.startswith(_TICK_SOURCE)
            ]
            return self._offsets[query.id] != previous_offsets

        self._wait_until(has_advanced)

    def wait_for_clock(self, timestamp_ms: int) -> None:
        """Block until each query completes a micro-batch started at or after ``timestamp_ms``."""

        def has_reached_timestamp(query: StreamingQuery) -> bool:
            progress = query.lastProgress
            batch_start = progress and datetime.fromisoformat(progress.timestamp)
            return (
                bool(batch_start)
                and batch_start.timestamp() * SECOND_MS >= timestamp_ms
            )

        self._wait_until(has_reached_timestamp)

    def stop(self) -> None:
        """Stop the job. Restarting it with the same checkpoint resumes it.

        An in-flight micro-batch gets a short grace period to finish before it is interrupted.
        """
        if self.in_step.acquire(timeout=_GRACE_SECONDS):
            self.in_step.release()
        for query in self.queries:
            query.stop()

    def _wait_until(self, is_done: Callable[[StreamingQuery], bool]) -> None:
        pending = self.queries
        try:
            while pending:
                pending = [
                    q for q in pending if not (q.awaitTermination(0.1) or is_done(q))
                ]
        except StreamingQueryException as error:
            if self.errors:
                raise self.errors[0] from error
            raise


def with_end_marker(stream: DataFrame, checkpoint: str, trigger: Trigger) -> DataFrame:
    """In a final run, add a marker row to ``stream`` that is null except for ``END_OF_INPUT``.

    Spark has no end-of-stream signal. The marker comes from a second source inside the checkpoint
    folder, so it is delivered exactly once and the job's input is not modified.
    """
    spark = stream.sparkSession
    marker_dir = Folder(spark, f"{checkpoint}/end").create()
    marker_file = marker_dir / "marker"
    if trigger.final and not marker_file.exists():
        marker_file.write_text("The input of this job is complete.\n")
    elif not trigger.final and marker_file.exists():
        raise ValueError(
            f"the input of the job at {checkpoint} was already declared complete"
        )
    markers = spark.readStream.text(marker_dir.path).select(
        F.lit(True).alias(END_OF_INPUT)
    )
    return markers.unionByName(stream, allowMissingColumns=True)


def with_wall_clock(stream: DataFrame, ticking: bool = True) -> DataFrame:
    """Add a ``WALL_CLOCK`` column with the processing time at the start of each micro-batch.

    Spark stores this timestamp in the checkpoint, so a retried batch gets the same value.
    With ``ticking``, Spark's rate source adds a heartbeat row to every trigger, so batches still
    run and processing time advances while the input is idle.
    """
    if ticking:
        reader = stream.sparkSession.readStream
        ticks = reader.load(format="rate-micro-batch", rowsPerBatch=1, numPartitions=1)
        ticks = ticks.select(F.lit(False).alias(END_OF_INPUT))
        stream = ticks.unionByName(stream, allowMissingColumns=True)
    return stream.withColumn(WALL_CLOCK, F.unix_millis(F.current_timestamp()))


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    name: str,
    trigger: Trigger,
) -> RunningJob:
    """Start ``writer`` as a query, checkpointed under ``name`` in the job's ``checkpoint``."""
    if trigger.every_ms is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=format_interval(trigger.every_ms))
    # A query copies the session config on startup, so the defaults are only needed for this call.
    with defaults(spark, _stream_defaults(spark, checkpoint)):
        return RunningJob(
            [writer.start(checkpointLocation=f"{checkpoint}/queries/{name}")]
        )


def start_parquet_sinks(
    streams: Mapping[str, DataFrame], output: str, checkpoint: str, trigger: Trigger
) -> RunningJob:
    """Append each of ``streams`` to ``<output>/<name>`` as Parquet, exactly once."""
    job = RunningJob([])
    try:
        for name, stream in streams.items():
            writer = stream.writeStream.format("parquet").option(
                "path", f"{output}/{name}"
            )
            job.queries += start(
                stream.sparkSession, writer, checkpoint, name, trigger
            ).queries
    except Exception:
        job.stop()
        raise
    return job


def start_console_sink(
    stream: DataFrame,
    checkpoint: str,
    trigger: Trigger = LIVE,
    output_mode: str = "append",
) -> RunningJob:
    """Print each micro-batch of ``stream`` to the console, for use during development."""
    writer = (
        stream.writeStream.format("console")
        .outputMode(output_mode)
        .option("truncate", False)
    )
    return start(stream.sparkSession, writer, checkpoint, "console", trigger)


def _stream_defaults(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    conf = {
        "spark.sql.streaming.stateStore.providerClass": (
            f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Tracking the number of state rows would cost a lookup for every write.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        # Merge sessions before the shuffle, so a hot key is reduced to a few partial sessions.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        # Let AQE partition cached micro-batches by size. They are too short-lived to compress.
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
        "spark.sql.inMemoryColumnarStorage.compressed": "false",
        # With an isolated class loader, every query would recompile all generated code.
        "spark.sql.artifact.isolation.enabled": "false",
    }
    if spark.sparkContext.master.startswith("local"):
        # Every shuffle partition has a state store that must be opened and committed per batch.
        conf["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    if Folder(spark, checkpoint).is_local():
        # On local disks, the default manager spawns a process per rename, and the file system
        # already keeps a checksum of every file.
        conf["spark.sql.streaming.checkpointFileManagerClass"] = (
            f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
        conf["spark.sql.streaming.checkpoint.fileChecksum.enabled"] = "false"
    return conf
