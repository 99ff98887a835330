"""Running aggregate and state TTL queries over the ``keyed_values`` table."""

from pyspark.sql import DataFrame, SparkSession

from tidemill.functions.clock import SECOND_MS
from tidemill.jobs import values as jobs
from tidemill.operators import expiry, running
from tidemill.operators.windows import WINDOW_END
from tidemill.sources.captured import read_table
from tidemill.sources.replay import replay_in_arrival_order, replay_in_time_order
from tidemill.streaming.run import Trigger

_KEY = ["key_id"]
_TTL_MS = 10 * SECOND_MS


def running_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record with its key's running minimum, using no initial value."""
    values_df = read_table(spark, data_dir, "keyed_values").drop("received_at")
    return running.running_min(values_df, _KEY, ["seq"], "delta")


def running_balance_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's balance before and after every record, and its lowest balance so far."""
    values_df = read_table(spark, data_dir, "keyed_values").drop("received_at")
    return running.lowest_balance(values_df, _KEY, "seq", "delta").drop("delta")


def ttl_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals with state that expires ten seconds after the last write."""
    values_df = read_table(spark, data_dir, "keyed_values")
    totals_df = expiry.ttl_running_total(
        values_df, _KEY, ["seq"], "received_at", "delta", _TTL_MS
    )
    return totals_df.drop("received_at", "delta")


def live_state_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys in state at five-second intervals, with and without a TTL."""
    writes_df = read_table(spark, data_dir, "keyed_values").filter("delta IS NOT NULL")
    return expiry.count_live_keys(
        writes_df, _KEY, "received_at", 5 * SECOND_MS, _TTL_MS
    )


def keyed_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record with its key's running minimum (initialized to 0) and prior total."""
    replay = replay_in_arrival_order(
        spark, data_dir, "keyed_values", unused=["received_at"]
    )
    return replay.through(jobs.keyed_state).read("records")


def stream_ttl_running_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each key's running minimum, expiring state ten seconds after the last write."""
    replay = replay_in_arrival_order(spark, data_dir, "keyed_values")
    replay.through(jobs.expiring_minimum)
    return replay.read("records").select("seq", *_KEY, "wrote", "least_so_far")


def stream_ttl_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`ttl_running_total` on a stream, preserving state age across a restart."""
    replay = replay_in_arrival_order(spark, data_dir, "keyed_values")
    replay.through(jobs.expiring_totals)
    return replay.read("records").drop("received_at", "delta")


def stream_wall_clock_ttl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute live totals that expire ten seconds after the last write, in processing time."""
    replay = replay_in_arrival_order(spark, data_dir, "keyed_values")
    live_replay = replay.live(
        jobs.expiring_totals, Trigger(every_ms=SECOND_MS), wall_clock=True
    )
    return live_replay.read("records").withColumnRenamed("received_at", "processed_at")


def stream_early_results_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final snapshot of the continuously updated table of ten-second sums per key."""
    replay = replay_in_time_order(spark, data_dir, "keyed_values", unused=["seq"])
    replay.through(jobs.live_window_sums, delay_ms=0)
    return (
        jobs.window_sum_table(spark, replay.output)
        .read(jobs.WINDOW_SUM_KEYS)
        .drop(WINDOW_END)
    )
