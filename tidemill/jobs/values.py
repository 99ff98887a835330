"""Jobs that maintain per-key state over a stream of keys and signed values."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tidemill.functions.clock import SECOND_MS
from tidemill.operators.custom import map_with_state
from tidemill.operators.expiry import ttl_running_min, ttl_running_total
from tidemill.operators.running import running_min_and_prior_total
from tidemill.operators.windows import WINDOW_START, window_sum
from tidemill.sinks.tables import VersionedTable
from tidemill.sources.captured import read_stream
from tidemill.streaming.batches import (
    MicroBatchContext,
    start_foreach_batch,
    start_with_state,
)
from tidemill.streaming.run import LIVE, RunningJob, Trigger, with_wall_clock
from tidemill.streaming.state import State
from tidemill.streaming.windows import with_watermark

_KEY_COLUMNS = ["key_id"]

WINDOW_SUM_KEYS = [*_KEY_COLUMNS, WINDOW_START]


def keyed_state(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    initial_minimum: int | None = 0,
    trigger: Trigger = LIVE,
) -> RunningJob:
    """Append every record to ``records`` with its key's running minimum and prior total.

    The minimum starts at ``initial_minimum``. Pass None to use only the key's observed values.
    """

    def add_running_aggregates(batch_df: DataFrame, state: State) -> DataFrame:
        return running_min_and_prior_total(
            batch_df, _KEY_COLUMNS, ["seq"], "delta", initial_minimum, state
        )

    values = read_stream(spark, source, "keyed_values", trigger.max_bytes).drop(
        "received_at"
    )
    return start_with_state(
        values, add_running_aggregates, f"{output}/records", checkpoint, trigger
    )


def custom_keyed_state(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    function: Callable[[tuple, Any], tuple[tuple | None, Any]],
    schema: str,
    trigger: Trigger = LIVE,
) -> RunningJob:
    """Apply ``function(record, key_state)`` to each record and append the output to ``records``.

    Each record has ``seq``, ``key_id`` and ``delta``. See :func:`map_with_state` for details.
    """

    def apply_function(batch_df: DataFrame, state: State) -> DataFrame:
        return map_with_state(batch_df, _KEY_COLUMNS, ["seq"], function, schema, state)

    values = read_stream(spark, source, "keyed_values", trigger.max_bytes).drop(
        "received_at"
    )
    return start_with_state(
        values, apply_function, f"{output}/records", checkpoint, trigger
    )


def expiring_minimum(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    ttl_ms: int = 10 * SECOND_MS,
    clock_slack_ms: int | None = None,
    trigger: Trigger = LIVE,
) -> RunningJob:
    """Append every record to ``records`` with its key's running minimum, subject to a TTL.

    The minimum expires ``ttl_ms`` after its last write. With ``clock_slack_ms``, expired keys are
    evicted, and the job fails if the clock moves back by more than that slack.
    """

    def add_running_min(batch_df: DataFrame, state: State) -> DataFrame:
        return ttl_running_min(
            batch_df,
            _KEY_COLUMNS,
            "seq",
            "received_at",
            "delta",
            ttl_ms,
            state,
            clock_slack_ms,
        )

    values = read_stream(spark, source, "keyed_values", trigger.max_bytes)
    return start_with_state(
        values, add_running_min, f"{output}/records", checkpoint, trigger
    )


def expiring_totals(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    ttl_ms: int = 10 * SECOND_MS,
    wall_clock: bool = False,
    clock_slack_ms: int | None = None,
    trigger: Trigger = LIVE,
) -> RunningJob:
    """Append every record to ``records`` with its key's running total, subject to a TTL.

    The total expires ``ttl_ms`` after its last write. With ``clock_slack_ms``, expired keys are
    evicted, and the job fails if the clock moves back by more than that slack.
    With ``wall_clock``, processing time replaces the recorded ``received_at``, and expired keys
    are evicted at every trigger, even when no records arrive.
    """
    column_args = _KEY_COLUMNS, ["seq"], "received_at", "delta"

    def add_running_total(batch_df: DataFrame, state: State) -> DataFrame:
        return ttl_running_total(batch_df, *column_args, ttl_ms, state, clock_slack_ms)

    def process_wall_clock_batch(batch: MicroBatchContext) -> None:
        batch_df = batch.keep(batch.stamped("received_at"))
        state = batch.state("keys")
        totals = ttl_running_total(
            batch_df, *column_args, ttl_ms, state, now_ms=batch.wall_clock_ms
        )
        if batch.id == 0 or not batch_df.isEmpty():
            batch.append(totals, f"{output}/records")

    values = read_stream(spark, source, "keyed_values", trigger.max_bytes)
    if wall_clock:
        return start_foreach_batch(
            with_wall_clock(values), process_wall_clock_batch, checkpoint, trigger
        )
    return start_with_state(
        values, add_running_total, f"{output}/records", checkpoint, trigger
    )


def live_window_sums(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    size_ms: int = 10 * SECOND_MS,
    delay_ms: int | None = None,
    trigger: Trigger = LIVE,
) -> RunningJob:
    """Upsert sums into the ``window_sums`` table at every trigger, including open windows.

    With ``delay_ms``, windows behind the watermark are final and their state is evicted.
    Without it, late records can update any window.
    """
    table = window_sum_table(spark, output)

    def process_batch(batch: MicroBatchContext) -> None:
        table.upsert(batch.rows, WINDOW_SUM_KEYS, batch.id)

    values = read_stream(spark, source, "keyed_values", trigger.max_bytes)
    if delay_ms is not None:
        values = with_watermark(values, "received_at", delay_ms)
    sums = window_sum(values, _KEY_COLUMNS, "received_at", "delta", size_ms)
    return start_foreach_batch(
        sums, process_batch, checkpoint, trigger, output_mode="update"
    )


def window_sum_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the output table of :func:`live_window_sums`, upserted by ``WINDOW_SUM_KEYS``."""
    return VersionedTable(spark, f"{output}/window_sums")
