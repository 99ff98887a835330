"""Jobs over a stream of sensor readings."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemill.functions.clock import SECOND_MS
from tidemill.operators.counting import last_n_mean
from tidemill.operators.expiry import compute_state_lifetimes
from tidemill.operators.outliers import running_anomalies
from tidemill.operators.windows import early_firing_sum, window_stats
from tidemill.sources.captured import read_stream
from tidemill.streaming.batches import (
    MicroBatchContext,
    start_foreach_batch,
    start_with_state,
)
from tidemill.streaming.run import (
    LIVE,
    RunningJob,
    Trigger,
    start_parquet_sinks,
    with_end_marker,
)
from tidemill.streaming.state import State
from tidemill.streaming.windows import buffer_open_windows, with_job_watermark

_KEY_COLUMNS = ["sensor"]


def watermarked_statistics(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    size_ms: int = 3 * SECOND_MS,
    delay_ms: int = 10 * SECOND_MS,
    trigger: Trigger = LIVE,
) -> RunningJob:
    """Append each sensor's statistics to ``windows`` as its event-time windows close.

    Spark's watermark lags by one or two micro-batches, so a late reading may still be counted.
    """
    readings = read_stream(spark, source, "readings", trigger.max_bytes)
    watermarked_df = with_job_watermark(
        readings, "event_at", delay_ms, checkpoint, trigger
    )
    stats = window_stats(watermarked_df, _KEY_COLUMNS, "event_at", "reading", size_ms)
    return start_parquet_sinks({"windows": stats}, output, checkpoint, trigger)


def early_sums(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    size_ms: int = 10 * SECOND_MS,
    fire_every_ms: int = 5 * SECOND_MS,
    delay_ms: int = 0,
    trigger: Trigger = LIVE,
) -> RunningJob:
    """Append the running sum per sensor and window to ``firings`` every ``fire_every_ms``."""
    readings = read_stream(spark, source, "readings", trigger.max_bytes)
    watermarked_df = with_job_watermark(
        readings, "received_at", delay_ms, checkpoint, trigger
    )
    firings = early_firing_sum(
        watermarked_df, _KEY_COLUMNS, "received_at", "reading", size_ms, fire_every_ms
    )
    return start_parquet_sinks({"firings": firings}, output, checkpoint, trigger)


def sensor_lifetimes(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    ttl_ms: int = 10 * SECOND_MS,
    delay_ms: int = 0,
    trigger: Trigger = LIVE,
) -> RunningJob:
    """Append a sensor's session summary to ``lifetimes`` after ``ttl_ms`` of inactivity."""
    readings = read_stream(spark, source, "readings", trigger.max_bytes)
    watermarked_df = with_job_watermark(
        readings, "received_at", delay_ms, checkpoint, trigger
    )
    lifetimes = compute_state_lifetimes(
        watermarked_df, _KEY_COLUMNS, "received_at", "reading", ttl_ms
    )
    return start_parquet_sinks({"lifetimes": lifetimes}, output, checkpoint, trigger)


def moving_means(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    last_n: int = 3,
    trigger: Trigger = LIVE,
) -> RunningJob:
    """Append every reading to ``means`` with its sensor's moving mean over ``last_n`` arrivals."""

    def add_moving_mean(readings: DataFrame, state: State) -> DataFrame:
        return last_n_mean(readings, _KEY_COLUMNS, ["seq"], "reading", last_n, state)

    readings = _read_sensor_stream(spark, source, trigger)
    return start_with_state(
        readings, add_moving_mean, f"{output}/means", checkpoint, trigger
    )


def flag_anomalies(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    sigmas: int = 3,
    min_history: int = 10,
    trigger: Trigger = LIVE,
) -> RunningJob:
    """Append readings that are outliers relative to their sensor's history to ``anomalies``."""

    def detect_anomalies(readings: DataFrame, state: State) -> DataFrame:
        return running_anomalies(
            readings, _KEY_COLUMNS, ["seq"], "reading", sigmas, min_history, state
        )

    readings = _read_sensor_stream(spark, source, trigger)
    return start_with_state(
        readings, detect_anomalies, f"{output}/anomalies", checkpoint, trigger
    )


def custom_windows(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    operator: Callable[[DataFrame], DataFrame],
    size_ms: int = 10 * SECOND_MS,
    delay_ms: int = 0,
    trigger: Trigger = LIVE,
) -> RunningJob:
    """Apply ``operator`` to the readings in closed windows and append the result to ``windows``.

    The operator takes a static DataFrame. It receives each complete ``received_at`` window once,
    regardless of how many micro-batches the window spanned.
    """

    def process_batch(batch: MicroBatchContext) -> None:
        closed_window_rows = buffer_open_windows(
            batch, batch.keep(batch.rows), "received_at", size_ms, delay_ms
        )
        batch.append(operator(closed_window_rows), f"{output}/windows")

    readings = read_stream(spark, source, "readings", trigger.max_bytes)
    return start_foreach_batch(
        with_end_marker(readings, checkpoint, trigger),
        process_batch,
        checkpoint,
        trigger,
    )


def _read_sensor_stream(
    spark: SparkSession, source: str, trigger: Trigger
) -> DataFrame:
    readings = read_stream(spark, source, "readings", trigger.max_bytes)
    return readings.select("seq", "sensor", "reading")
