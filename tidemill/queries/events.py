"""Event-time summaries of the timestamped lines, and audits of watermarks and late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.folders import create_scratch_folder
from tidemill.functions.clock import MINUTE_MS, format_utc
from tidemill.jobs import events as jobs
from tidemill.operators import disorder, watermarks
from tidemill.operators.records import OK, parse_events
from tidemill.operators.sketches import estimate_window_quantiles
from tidemill.operators.windows import WINDOW_END, WINDOW_START
from tidemill.plans.reuse import materialize
from tidemill.queries import CUTOVER_MS
from tidemill.sources.captured import read_table, table_path
from tidemill.sources.replay import replay_in_arrival_order

_CLOCK = watermarks.EventTimeSpec()
_DELIVERY_DETAILS = ["received_at", "feed_id"]
_CANDIDATE_DELAYS_MS = [0, 1_000, 2_000, 5_000, 10_000, 20_000, 60_000, 300_000]


def event_time_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize events per code and three-second event-time window, dropping late events."""
    replay = replay_in_arrival_order(
        spark, data_dir, "event_lines", unused=_DELIVERY_DETAILS
    )
    return replay.through(jobs.event_time_summary).read("summaries")


def event_summary_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the event-time summaries from the stored lines, including late events."""
    output_dir = create_scratch_folder(spark, "backfill").path
    jobs.backfill_summaries(spark, table_path(data_dir, "event_lines"), output_dir)
    return jobs.summary_table(spark, output_dir).read()


def late_event_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summaries inserted or updated by merging late events into the published table."""
    output_dir = create_scratch_folder(spark, "corrections").path
    jobs.publish_on_time_summaries(
        spark, table_path(data_dir, "event_lines"), output_dir
    )
    jobs.merge_late_events(spark, output_dir)
    summaries = jobs.summary_table(spark, output_dir).read(jobs.SUMMARY_KEYS)
    return summaries.filter("n > n_on_time").selectExpr(
        *jobs.SUMMARY_KEYS,
        "IF(n_on_time = 0, 'insert', 'update') AS merge_action",
        "n_on_time AS n_before",
        "n AS n_after",
        "first_ms",
        "last_ms",
    )


def event_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's parsed code and event time, or the reason it failed validation."""
    output_dir = create_scratch_folder(spark, "validation").path
    jobs.validate_event_lines(spark, table_path(data_dir, "event_lines"), output_dir)
    events = spark.read.parquet(f"{output_dir}/events").withColumn("status", F.lit(OK))
    lines = events.unionByName(
        spark.read.parquet(f"{output_dir}/quarantine"), allowMissingColumns=True
    )
    event_time = format_utc(F.col("event_ms")).alias("event_time")
    return lines.select("seq", "status", "code", "event_ms", event_time)


def stream_resend_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events that are resent within ten seconds."""
    replay = replay_in_arrival_order(spark, data_dir, "event_lines", unused=["feed_id"])
    replay.through(jobs.filter_resends, clock_slack_ms=None)
    return replay.read("events").select("seq", "code", "event_ms")


def stream_strided_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each line a unique ID from one of 64 counters (lanes) that persist across restarts."""
    replay = replay_in_arrival_order(
        spark, data_dir, "event_lines", unused=_DELIVERY_DETAILS
    )
    records = replay.through(jobs.stamp_ids).read("records")
    return records.select("seq", "lane", "record_id", "line")


def watermark_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with the watermark at its arrival, and whether it was behind it or late."""
    events = materialize(
        _read_events(spark, data_dir).select("seq", "code", "event_ms")
    )
    return watermarks.watermark_trace(events, _CLOCK)


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events and window results that each candidate watermark delay would drop."""
    return disorder.evaluate_watermark_delays(
        _read_events(spark, data_dir), _CLOCK, ["code"], _CANDIDATE_DELAYS_MS
    )


def watermark_jump_blame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that caused late drops by closing windows, with their senders' clock skew."""
    return disorder.attribute_late_drops(
        _read_events(spark, data_dir), _CLOCK, "code"
    ).selectExpr(
        "seq",
        "feed_id",
        "code",
        "event_ms",
        "event_ms - unix_millis(received_at) AS ahead_ms",
        "n_dropped",
        "n_keys AS n_codes",
    )


def window_close_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latency from each window's end to its close, and its completeness at that point."""
    windows = disorder.close_latency(
        _read_events(spark, data_dir), _CLOCK, "received_at"
    )
    return windows.withColumnRenamed("closer", "closing_seq")


def parallel_watermark_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late events per code and window, using the minimum watermark across feeds."""
    events = _read_events(spark, data_dir)
    closing_events = watermarks.find_multi_feed_window_closers(
        events, _CLOCK, "feed_id"
    )
    window_start = (F.col(WINDOW_END) - _CLOCK.size_ms).alias(WINDOW_START)
    flagged_events = watermarks.flag_late_events(events, closing_events, _CLOCK)
    return flagged_events.groupBy("code", window_start).agg(
        *disorder.kept_and_late_counts()
    )


def feed_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feed's longest idle period, which stalls a watermark that waits for all feeds."""
    lines = read_table(spark, data_dir, "event_lines")
    return disorder.find_longest_gaps(lines, "feed_id", "received_at")


def learned_feed_delay(
    spark: SparkSession, data_dir: str, cutover_ms: int = CUTOVER_MS
) -> DataFrame:
    """Fit a watermark delay covering 99% of each feed's pre-cutover events and test it on the rest."""
    is_training = F.unix_millis("received_at") < cutover_ms
    return disorder.estimate_watermark_delays(
        _read_events(spark, data_dir), _CLOCK, "feed_id", is_training
    )


def approx_feed_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 delivery lag per feed and ten-minute window."""
    lags = _read_events(spark, data_dir).withColumn(
        "lag", F.expr("unix_millis(received_at) - event_ms")
    )
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    windows = estimate_window_quantiles(
        lags, ["feed_id"], "received_at", "lag", 10 * MINUTE_MS, quantiles
    )
    return windows.selectExpr(
        "feed_id", WINDOW_START, "n", "highest AS max_lag_ms", *quantiles
    )


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_events(read_table(spark, data_dir, "event_lines"))
