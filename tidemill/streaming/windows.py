"""Watermarks, periodic firing and finalization for streaming time windows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.clock import format_interval, shift_time, window_end
from tidemill.operators.windows import (
    WINDOW_END,
    WINDOW_START,
    product_by_rank,
    top_n_per_group,
    with_window_start,
)
from tidemill.plans.reuse import join_on_keys
from tidemill.plans.scan import Fold
from tidemill.streaming.batches import MicroBatchContext
from tidemill.streaming.run import END_OF_INPUT, Trigger, with_end_marker

# Close to the minimum and maximum timestamps, with headroom so window bounds do not overflow.
START_OF_TIME_MS = -9 * 10**15
END_OF_TIME_MS = 9 * 10**15

_WATERMARK_SHIFT_MS = 4 * 10**15
_FIRINGS_STATE = "firings"


def with_watermark(stream: DataFrame, time_col: str, delay_ms: int) -> DataFrame:
    """Add a Spark watermark that lags the maximum observed ``time_col`` by ``delay_ms``.

    Spark's watermark starts at the epoch, so pre-epoch rows would be treated as late. To avoid this,
    ``time_col`` is shifted forward by over 100,000 years. The window operators subtract this
    offset from their bounds.
    """
    return shift_time(stream, time_col, _WATERMARK_SHIFT_MS).withWatermark(
        time_col, format_interval(delay_ms)
    )


def with_job_watermark(
    stream: DataFrame, time_col: str, delay_ms: int, checkpoint: str, trigger: Trigger
) -> DataFrame:
    """Apply :func:`with_watermark` to a job's stream, closing all open windows on a final run.

    Rows with a null timestamp belong to no window and are dropped. The number of records with a
    timestamp is reported in the query progress under the observation name ``input``.
    """
    end_of_time = F.timestamp_millis(F.lit(END_OF_TIME_MS - _WATERMARK_SHIFT_MS))
    marked_df = with_end_marker(stream, checkpoint, trigger).withColumn(
        time_col, F.when(F.col(END_OF_INPUT), end_of_time).otherwise(F.col(time_col))
    )
    is_record = F.isnull(END_OF_INPUT) & F.isnotnull(time_col)
    return (
        with_watermark(marked_df, time_col, delay_ms)
        # observe() blocks predicate pushdown, so the end marker always reaches the watermark.
        .observe("input", F.count_if(is_record).alias("records"))
        .filter(is_record)
        .drop(END_OF_INPUT)
    )


class TimeProgress(NamedTuple):
    """The value of a clock or watermark before and after a micro-batch."""

    earlier_ms: int
    now_ms: int


def advance_watermark(
    batch: MicroBatchContext, df: DataFrame, time_col: str, delay_ms: int
) -> TimeProgress:
    """Advance the job's watermark to the maximum observed ``time_col`` minus ``delay_ms``.

    On the last batch, the watermark advances to ``END_OF_TIME_MS``.
    """
    max_times = batch.state("watermark").raise_mark(df, F.unix_millis(time_col))
    previous_ms, current_ms = (
        START_OF_TIME_MS if ms is None else ms - delay_ms for ms in max_times
    )
    return TimeProgress(previous_ms, END_OF_TIME_MS if batch.is_last else current_ms)


def buffer_open_windows(
    batch: MicroBatchContext,
    df: DataFrame,
    time_col: str,
    size_ms: int,
    delay_ms: int = 0,
) -> DataFrame:
    """Buffer rows by tumbling window and return those whose window closes in this micro-batch.

    This lets any batch operator run on a stream, including those that need ordered or complete
    windows: each window is emitted exactly once and in full, however many batches it spans.
    Buffered rows stay distributed across a table rather than accumulating in one state entry
    per window.

    A window closes when the maximum observed ``time_col`` minus ``delay_ms`` reaches its end, or
    when the input ends. Rows that arrive for a closed window are dropped as late.
    """
    watermark = advance_watermark(batch, df, time_col, delay_ms)
    end_ms = window_end(F.unix_millis(time_col), size_ms)
    state = batch.state("open_windows")
    df = state.ahead_of(df.filter(end_ms > watermark.earlier_ms))
    state.replace(df.filter(end_ms > watermark.now_ms))
    return df.filter(end_ms <= watermark.now_ms)


@dataclass(frozen=True)
class FiringWindows:
    """Tumbling windows that fire at every multiple of ``every_ms``, including the window end.

    State size is bounded per key and open window: one row for each pending firing, plus the last
    ``n`` rows if :meth:`add_last_product` is used. Rows for closed windows are dropped.
    """

    keys: Sequence[str]
    time: str
    size_ms: int
    every_ms: int

    def __post_init__(self):
        if self.every_ms < 1 or self.size_ms % self.every_ms:
            raise ValueError(
                f"a window of {self.size_ms} ms cannot fire every {self.every_ms} ms"
            )

    def fire(
        self,
        batch: MicroBatchContext,
        clock: TimeProgress,
        df: DataFrame,
        folds: Mapping[str, Fold],
    ) -> DataFrame:
        """Return the firings due in this batch, with ``fire_ms``, ``is_final`` and a column per fold.

        Each firing aggregates the rows for its key and window timestamped strictly before ``fire_ms``.
        """
        state = batch.state(_FIRINGS_STATE)
        end_ms = F.col(WINDOW_START) + self.size_ms
        first_fire_ms = window_end(F.unix_millis(self.time), self.every_ms)
        exploded_df = with_window_start(df, self.time, self.size_ms).select(
            *self.keys,
            WINDOW_START,
            F.explode(F.sequence(first_fire_ms, end_ms, F.lit(self.every_ms))).alias(
                "fire_ms"
            ),
            *(fold.value.alias(name) for name, fold in folds.items()),
        )
        firings_df = batch.keep(
            state.ahead_of(exploded_df.filter(F.col("fire_ms") > clock.earlier_ms))
            .groupBy(*self.keys, WINDOW_START, "fire_ms")
            .agg(*(fold.aggregate(name).alias(name) for name, fold in folds.items()))
        )
        is_due = F.col("fire_ms") <= clock.now_ms
        state.replace(firings_df.filter(~is_due))
        boundary_cols = {WINDOW_END: end_ms, "is_final": F.col("fire_ms") == end_ms}
        return firings_df.filter(is_due).withColumns(boundary_cols)

    def add_last_product(
        self,
        batch: MicroBatchContext,
        clock: TimeProgress,
        df: DataFrame,
        final_firings_df: DataFrame,
        *,
        order: Sequence[str],
        value: str,
        n: int,
    ) -> DataFrame:
        """Add ``last_product``, the product of the last ``n`` values, to each closing window."""
        state = batch.state("last_rows")
        end_ms = F.col(WINDOW_START) + self.size_ms
        window_keys = [*self.keys, WINDOW_START]
        incoming_df = with_window_start(df, self.time, self.size_ms).select(
            *window_keys, *order, value
        )
        buffered_df = state.ahead_of(incoming_df.filter(end_ms > clock.earlier_ms))
        last_n_df = batch.keep(
            top_n_per_group(
                buffered_df, window_keys, [F.desc(name) for name in order], n
            )
        )
        state.replace(last_n_df.filter(end_ms > clock.now_ms).drop("place"))
        products_df = (
            last_n_df.filter(end_ms <= clock.now_ms)
            .groupBy(*window_keys)
            .agg(product_by_rank(value, n))
        )
        return join_on_keys(final_firings_df, products_df, window_keys, "inner")

    def is_idle(self, batch: MicroBatchContext, clock: TimeProgress) -> bool:
        """Return whether the batch is empty and has no firings due. The first batch is never idle."""
        pending_df = batch.state(_FIRINGS_STATE).load()
        if pending_df is None or not batch.rows.isEmpty():
            return False
        return pending_df.filter(F.col("fire_ms") <= clock.now_ms).isEmpty()
