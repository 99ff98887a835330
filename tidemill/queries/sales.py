"""Aggregation, buffering and audit queries over the sales topic."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.folders import create_scratch_folder
from tidemill.functions.clock import HOUR_MS, MINUTE_MS, SECOND_MS
from tidemill.functions.records import SALE_FIELD_COUNT
from tidemill.jobs import ingest
from tidemill.jobs import sales as jobs
from tidemill.operators import audits
from tidemill.operators.buffering import buffer_report
from tidemill.operators.records import OK, classify_sales, parse_sales
from tidemill.operators.windows import WINDOW_START, window_rollup
from tidemill.plans.reuse import materialize
from tidemill.queries import CUTOVER_MS
from tidemill.sinks.files import read_output
from tidemill.sinks.tables import VersionedTable
from tidemill.sources.captured import read_table, table_path
from tidemill.sources.replay import (
    build_catch_up_trigger,
    replay_topic_by_timestamp,
    replay_topic_by_offset,
    replay_topic_up_to,
    run_on_stored_tables,
    get_topic_stop_times_ms,
)
from tidemill.sources.topic import LATEST, POSITION, Topic

_log = logging.getLogger(__name__)


def sales_running_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale with the running total of its key, exactly once across a stop and restart."""
    replay = replay_topic_by_timestamp(spark, data_dir).through(jobs.running_totals)
    return replay.read("totals").drop("appended_at")


def sales_backfill_handover(
    spark: SparkSession, data_dir: str, cutover_ms: int = CUTOVER_MS
) -> DataFrame:
    """Stream running totals from the cutover onward, initializing state from a batch snapshot."""
    snapshot = create_scratch_folder(spark, "snapshot").path
    jobs.snapshot_totals(spark, _stored_topic(data_dir), snapshot, before_ms=cutover_ms)
    replay = replay_topic_by_timestamp(spark, data_dir, since_ms=cutover_ms)
    return (
        replay.through(jobs.running_totals, snapshot=snapshot)
        .read("totals")
        .drop("appended_at")
    )


def sales_buffered_sink_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales each partition's buffer flushes in batches of three, across a restart."""
    replay = replay_topic_by_offset(spark, data_dir).through(jobs.buffered_sink)
    return replay.read("releases").select(
        *POSITION, "batch_no", "slot", "sale_key", "amount"
    )


def buffered_sink_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales still buffered in the checkpoint after a restart and final shutdown."""
    replay = replay_topic_by_offset(spark, data_dir).through(jobs.buffered_sink)
    pending_df = jobs.pending_sales(spark, replay.checkpoint)
    return pending_df.select(*POSITION, "slot", "sale_key", "amount")


def buffered_sink_rescale(
    spark: SparkSession, data_dir: str, cutover_ms: int = CUTOVER_MS
) -> DataFrame:
    """Return the sales flushed after the sink resumes at the cutover with half as many buffers."""
    stops_ms = get_topic_stop_times_ms(spark, data_dir, including=cutover_ms)
    replay = replay_topic_by_timestamp(spark, data_dir, stops_ms)
    for chunk_index, trigger in enumerate(replay):
        fan_in = 2 if chunk_index > stops_ms.index(cutover_ms) else 1
        job_args = (
            replay.source,
            f"{replay.output}/lanes_of_{fan_in}",
            replay.checkpoint,
        )
        jobs.buffered_sink(
            spark, *job_args, partitions_per_lane=fan_in, by_clock=True, trigger=trigger
        ).wait()
    is_carried_over = (F.unix_millis("appended_at") < cutover_ms).alias("carried")
    flushed_df = read_output(spark, f"{replay.output}/lanes_of_2/releases")
    return flushed_df.select(*POSITION, "amount", "lane", "batch_no", is_carried_over)


def buffer_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the buffered sink's flushed sales, pending sales and wait times per partition."""
    sales_df = materialize(_read_sales(spark, data_dir, "appended_at", "amount"))
    return buffer_report(
        sales_df, ["partition_no"], ["msg_offset"], "appended_at", "amount", 3
    )


def stream_count_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each key's sales in tumbling count windows of five, across a restart."""
    windows_df = (
        replay_topic_by_timestamp(spark, data_dir)
        .through(jobs.count_window_sums)
        .read("groups")
    )
    closed_ms = F.unix_millis("last_appended_at").alias("closed_ms")
    return windows_df.select("sale_key", "group_no", "total", closed_ms)


def sales_target_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales at which each key's total first reaches 10,000, 100,000 and 1,000,000."""
    alerts_df = (
        replay_topic_by_timestamp(spark, data_dir)
        .through(jobs.target_alerts)
        .read("alerts")
    )
    return alerts_df.selectExpr(
        "sale_key",
        "target AS target_amount",
        *POSITION,
        "running_total",
        "n AS n_sales",
    )


def sales_totals_upsert_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current totals per key through a caller-supplied sink and return the table."""
    replay = replay_topic_by_timestamp(spark, data_dir)
    table = VersionedTable(spark, f"{replay.output}/totals")
    replay.through(jobs.current_totals, sink=table.sink(["sale_key"]))
    return table.read(["sale_key"])


def approx_hot_sale_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys with roughly 0.5% or more of all sales, without keeping a counter per key."""
    output_path = run_on_stored_tables(spark, jobs.hot_keys, _stored_topic(data_dir))
    hot_keys_df = VersionedTable(spark, f"{output_path}/hot_keys").read()
    return hot_keys_df.selectExpr(
        "sale_key", "estimate AS sales_estimate", "n AS all_sales"
    )


def sales_window_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales statistics per key over ten-second, one-minute and one-hour windows."""
    sales_df = _read_sales(spark, data_dir, "appended_at", "sale_key", "amount")
    sizes_ms = [10 * SECOND_MS, MINUTE_MS, HOUR_MS]
    return window_rollup(
        sales_df, ["sale_key"], "appended_at", "amount", sizes_ms
    ).selectExpr(
        "sale_key",
        "int(size_ms div 1000) AS window_s",
        WINDOW_START,
        "n_values AS n_sales",
        "total",
        "lowest",
        "highest",
        "mean",
    )


def sales_record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each topic record as a valid sale or a rejected record with a reason."""
    output_path = create_scratch_folder(spark, "validation").path
    jobs.validate_sales(spark, _stored_topic(data_dir), output_path)
    status_cols = {"status": F.lit(OK), "n_fields": F.lit(SALE_FIELD_COUNT)}
    valid_df = spark.read.parquet(f"{output_path}/sales").withColumns(status_cols)
    rejected_df = spark.read.parquet(f"{output_path}/quarantine")
    records_df = valid_df.unionByName(rejected_df, allowMissingColumns=True)
    return records_df.select(*POSITION, "status", "n_fields", "sale_key", "amount")


def sales_strict_stop_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the strict load and report how far each partition can load before an invalid amount."""
    try:
        replay_topic_by_offset(spark, data_dir).through(jobs.strict_load)
    except jobs.BadAmountError as error:
        _log.warning("The strict load stopped: %s", error)
    return audits.strict_stop_points(
        classify_sales(read_table(spark, data_dir, "sales_topic"))
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate deliveries and missing offsets per partition."""
    return audits.offset_audit(read_table(spark, data_dir, "sales_topic"))


def topic_tail_ingest(
    spark: SparkSession, data_dir: str, cutover_ms: int = CUTOVER_MS
) -> DataFrame:
    """Return the records ingested by a consumer starting from the latest offsets at the cutover."""
    stops_ms = [
        ms
        for ms in get_topic_stop_times_ms(spark, data_dir, cutover_ms)
        if ms >= cutover_ms
    ]
    replay = replay_topic_by_offset(spark, data_dir, stops_ms, starting=LATEST)
    records_df = replay.through(ingest.land_topic).read("records")
    appended_ms = F.unix_millis("appended_at").alias("appended_ms")
    return records_df.select(*POSITION, appended_ms, "key_text", "value_text")


def consumer_group_lag(
    spark: SparkSession, data_dir: str, cutover_ms: int = CUTOVER_MS
) -> DataFrame:
    """Report lag for two consumer groups, one stopped at the cutover and one 30 minutes later."""
    stops_ms = {"totals": cutover_ms, "buffer": cutover_ms + 30 * MINUTE_MS}
    replay = replay_topic_up_to(spark, data_dir, list(stops_ms.values()))
    for chunk_index, _ in enumerate(replay):
        for group in list(stops_ms)[chunk_index:]:
            job_args = (
                replace(replay.source, group_id=group),
                replay.output,
                replay.checkpoint,
            )
            ingest.land_topic_in_group(
                spark, *job_args, trigger=build_catch_up_trigger(spark)
            ).wait()
    topics = (replace(_stored_topic(data_dir), group_id=group) for group in stops_ms)
    return DataFrame.union(
        *(ingest.group_lag(spark, topic, replay.checkpoint) for topic in topics)
    )


def _stored_topic(data_dir: str) -> Topic:
    return Topic(folder=table_path(data_dir, "sales_topic"))


def _read_sales(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the partition, offset and ``columns`` of each sale, deduplicating redeliveries."""
    sales_df = parse_sales(read_table(spark, data_dir, "sales_topic"))
    return sales_df.select(*POSITION, *columns).distinct()
