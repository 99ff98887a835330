"""Window aggregates, running values and outliers of the sensor readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.clock import SECOND_MS
from tidemill.jobs import readings as jobs
from tidemill.operators import counting, forecast, outliers, windows
from tidemill.operators.windows import WINDOW_END, WINDOW_START
from tidemill.queries import CUTOVER_MS
from tidemill.sources.captured import read_table
from tidemill.sources.replay import replay_in_arrival_order, replay_in_time_order

_KEY = ["sensor"]
_CLOCK = "received_at"


def tumbling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's count and sum in three-second tumbling windows on arrival time."""
    readings = read_table(spark, data_dir, "readings")
    return windows.window_sum(readings, _KEY, _CLOCK, "reading", 3 * SECOND_MS)


def sliding_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's count and sum in fifteen-second windows sliding every five seconds."""
    readings = read_table(spark, data_dir, "readings")
    return windows.window_sum(
        readings, _KEY, _CLOCK, "reading", 15 * SECOND_MS, 5 * SECOND_MS
    )


def tumbling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's sum, min, max, mean and integer mean per ten-second window."""
    readings = read_table(spark, data_dir, "readings")
    stats = windows.window_stats(readings, _KEY, _CLOCK, "reading", 10 * SECOND_MS)
    return stats.select(
        *_KEY, WINDOW_END, "n_values", "total", "lowest", "highest", "mean", "mean_int"
    )


def tumbling_min_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record with the minimum reading per sensor and ten-second window (earliest if tied)."""
    readings = read_table(spark, data_dir, "readings")
    min_records = windows.window_min_record(
        readings, _KEY, _CLOCK, ["seq"], "reading", 10 * SECOND_MS
    )
    event_ms = F.unix_millis("event_at").alias("event_ms")
    return min_records.select(*_KEY, WINDOW_END, "seq", "reading", event_ms)


def early_firing_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial sums that each sensor's ten-second window would emit every five seconds."""
    readings = read_table(spark, data_dir, "readings")
    return windows.early_firing_sum(
        readings,
        _KEY,
        _CLOCK,
        "reading",
        size_ms=10 * SECOND_MS,
        every_ms=5 * SECOND_MS,
    )


def last_n_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product of the last three readings received per sensor and ten-second window."""
    readings = read_table(spark, data_dir, "readings")
    products = windows.last_n_product(
        readings, _KEY, _CLOCK, ["seq"], "reading", 10 * SECOND_MS, 3
    )
    return products.select(*_KEY, WINDOW_START, "n_kept", "n_evicted", "last_product")


def count_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each sensor's readings in tumbling count windows of five records."""
    readings = read_table(spark, data_dir, "readings")
    return counting.count_window_sum(readings, _KEY, ["seq"], "reading", 5)


def strided_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading a unique ID from one of 64 counters (lanes) that need no coordination."""
    return counting.assign_strided_ids(
        read_table(spark, data_dir, "readings").select("seq"), "seq", 64
    )


def clipped_sensor_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's mean and range after sigma clipping removes spikes and stuck values."""
    baselines = outliers.compute_clipped_baseline(
        read_table(spark, data_dir, "readings"), _KEY, "reading"
    )
    return baselines.withColumnRenamed("n_passes", "n_rounds")


def window_load_forecast(
    spark: SparkSession, data_dir: str, cutover_ms: int = CUTOVER_MS
) -> DataFrame:
    """Forecast each active sensor's reading count for the next ten-second window.

    The model is trained on the windows before the cutover and applied to those after it.
    """
    readings = read_table(spark, data_dir, "readings")
    return forecast.forecast_window_load(
        readings, _KEY, _CLOCK, 10 * SECOND_MS, cutover_ms
    )


def stream_watermarked_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-sensor stats in three-second event-time windows with a ten-second watermark delay."""
    replay = replay_in_arrival_order(
        spark, data_dir, "readings", unused=["seq", _CLOCK]
    )
    stats = replay.through(jobs.watermarked_statistics).read("windows")
    return stats.select(*_KEY, WINDOW_START, "n", "total", "lowest", "highest")


def stream_early_firing_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`early_firing_sum` as a streaming job, emitting each sum once its firing time passes."""
    replay = replay_in_time_order(
        spark, data_dir, "readings", unused=["seq", "event_at"]
    )
    return replay.through(jobs.early_sums).read("firings")


def state_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sensor's readings with a ten-second inactivity gap."""
    replay = replay_in_time_order(
        spark, data_dir, "readings", unused=["seq", "event_at"]
    )
    return replay.through(jobs.sensor_lifetimes).read("lifetimes")


def stream_last_n_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's three-reading moving average in arrival order."""
    replay = replay_in_arrival_order(
        spark, data_dir, "readings", unused=[_CLOCK, "event_at"]
    )
    return replay.through(jobs.moving_means).read("means").drop("reading")


def stream_reading_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings over three standard deviations from the mean of their sensor's prior readings."""
    replay = replay_in_arrival_order(
        spark, data_dir, "readings", unused=[_CLOCK, "event_at"]
    )
    return replay.through(jobs.flag_anomalies).read("anomalies")
