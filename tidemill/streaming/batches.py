"""Stateful ``foreachBatch`` processing with multiple exactly-once outputs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.sinks.files import append_batch
from tidemill.sinks.tables import VersionedTable
from tidemill.streaming.run import END_OF_INPUT, WALL_CLOCK, RunningJob, Trigger, start
from tidemill.streaming.state import State, get_state_table


class MicroBatchContext:
    """The rows of one micro-batch, with access to the job's state and outputs.

    Writes are queued and run concurrently when the batch handler returns. Each is keyed by batch
    ID, so Spark can retry the batch after a failure and only the missing writes are performed.
    """

    def __init__(
        self,
        batch_df: DataFrame,
        batch_id: int,
        checkpoint: str,
        trigger: Trigger,
        state_tables: dict[str, VersionedTable],
    ):
        self.id = batch_id
        self.spark = batch_df.sparkSession
        self._delivered = batch_df
        self._checkpoint = checkpoint
        self._trigger = trigger
        self._tables = state_tables
        self._kept: list[DataFrame] = []
        self._writes: list[Callable[[], None]] = []

    @cached_property
    def rows(self) -> DataFrame:
        """The records of this batch, excluding control rows and columns."""
        df = self._delivered
        if END_OF_INPUT in df.columns:
            df = df.filter(F.isnull(END_OF_INPUT))
        return df.drop(END_OF_INPUT, WALL_CLOCK)

    @cached_property
    def wall_clock_ms(self) -> int | None:
        """The processing time, which never decreases. The stream must use ``with_wall_clock``."""
        return self.state("clock").raise_mark(
            self._delivered.limit(1), F.col(WALL_CLOCK)
        )[1]

    def stamped(self, time_col: str) -> DataFrame:
        """Return this batch's records with :attr:`wall_clock_ms` as a timestamp in ``time_col``."""
        now_ms = F.lit(self.wall_clock_ms).cast("bigint")
        return self.rows.withColumn(time_col, F.timestamp_millis(now_ms))

    @cached_property
    def is_last(self) -> bool:
        """Whether the input ends with this batch. The stream must have an end marker."""
        return (
            self._trigger.final and not self._delivered.filter(END_OF_INPUT).isEmpty()
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` until the batch ends. Lost blocks are recomputed from the source."""
        if not df.is_cached:
            self._kept.append(df.persist())
        return df

    def state(self, name: str) -> State:
        """Return the state called ``name``, for use by a single operator."""
        if name not in self._tables:
            self._tables[name] = get_state_table(self.spark, self._checkpoint, name)

        def get_sibling_state(suffix: str) -> State:
            return self.state(f"{name}_{suffix}")

        return State(
            self._tables[name], self.id, self.keep, self.defer, get_sibling_state
        )

    def append(self, df: DataFrame, output_dir: str) -> None:
        """Append ``df`` to ``output_dir``, once per folder and batch."""
        self.defer(lambda: append_batch(df, output_dir, self.id))

    def defer(self, write: Callable[[], None]) -> None:
        """Queue ``write`` to run with the batch's other writes. It must be idempotent."""
        self._writes.append(write)

    def flush(self) -> None:
        """Run all queued writes concurrently."""
        writes, self._writes = self._writes, []
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(write))
                for write in writes
            ]
        for future in futures:
            future.result()

    def release(self) -> None:
        """Unpersist every DataFrame cached with :meth:`keep`."""
        while self._kept:
            self._kept.pop().unpersist()


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[MicroBatchContext], None],
    checkpoint: str,
    trigger: Trigger,
    output_mode: str = "append",
) -> RunningJob:
    """Start a query that calls ``process_batch`` for every micro-batch of ``stream``."""
    state_tables: dict[str, VersionedTable] = {}
    errors: list[Exception] = []
    batch_lock = Lock()

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = MicroBatchContext(batch_df, batch_id, checkpoint, trigger, state_tables)
        with batch_lock:
            try:
                process_batch(batch)
                batch.flush()
            except Exception as error:
                errors.append(error)
                raise
            finally:
                batch.release()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(run_batch)
    job = start(stream.sparkSession, writer, checkpoint, "batches", trigger)
    return RunningJob(job.queries, errors, batch_lock)


def start_with_state(
    stream: DataFrame,
    operator: Callable[[DataFrame, State], DataFrame],
    output_dir: str,
    checkpoint: str,
    trigger: Trigger,
) -> RunningJob:
    """Apply ``operator(df, state)`` to each micro-batch and append the result to ``output_dir``."""

    def process_batch(batch: MicroBatchContext) -> None:
        batch.append(operator(batch.keep(batch.rows), batch.state("keys")), output_dir)

    return start_foreach_batch(stream, process_batch, checkpoint, trigger)
