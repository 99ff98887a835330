"""Jobs over timestamped event lines of the form ``code,epoch milliseconds``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.clock import HOUR_MS, SECOND_MS
from tidemill.jobs.ingest import number_lines
from tidemill.operators.counting import assign_strided_ids
from tidemill.operators.expiry import suppress_repeats
from tidemill.operators.records import (
    classify_event_lines,
    parse_events,
    filter_rejected_lines,
    filter_valid_events,
)
from tidemill.operators.watermarks import (
    EventTimeSpec,
    flag_late_events,
    watermark_trace,
    find_window_closers,
)
from tidemill.operators.windows import (
    WINDOW_START,
    format_event_spans,
    aggregate_event_spans,
    merge_event_spans,
)
from tidemill.sinks.files import write_atomic
from tidemill.sinks.tables import VersionedTable
from tidemill.sources.captured import read_source_snapshot, read_stream
from tidemill.sources.lines import read_lines
from tidemill.streaming.batches import (
    MicroBatchContext,
    start_foreach_batch,
    start_with_state,
)
from tidemill.streaming.run import LIVE, RunningJob, Trigger, with_end_marker
from tidemill.streaming.state import State

SUMMARY_KEYS = ["code", WINDOW_START]


def event_time_summary(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    size_ms: int = 3 * SECOND_MS,
    delay_ms: int = 10 * SECOND_MS,
    trigger: Trigger = LIVE,
) -> RunningJob:
    """Aggregate events by code and event-time window, dropping late events.

    Writes each window to ``summaries`` once the watermark passes it, every event and its
    watermark on arrival to ``trace``, and lines without a valid timestamp to ``quarantine``. The
    watermark advances after every event, so the results do not depend on batch boundaries.
    """
    time_spec = EventTimeSpec(size_ms, delay_ms)

    def process_batch(batch: MicroBatchContext) -> None:
        _write_summaries(batch, batch.rows, time_spec, output)

    lines = read_stream(spark, source, "event_lines", trigger.max_bytes).select(
        "seq", "line"
    )
    return start_foreach_batch(
        with_end_marker(lines, checkpoint, trigger), process_batch, checkpoint, trigger
    )


def raw_text_summary(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    size_ms: int = 3 * SECOND_MS,
    delay_ms: int = 10 * SECOND_MS,
    by_name: bool = False,
    trigger: Trigger = LIVE,
) -> RunningJob:
    """Run :func:`event_time_summary` directly on raw text files as they arrive in a folder.

    Lines are ordered file by file. Files discovered together are ordered by modification time,
    or by name if ``by_name`` is set.
    """
    time_spec = EventTimeSpec(size_ms, delay_ms)

    def process_batch(batch: MicroBatchContext) -> None:
        _write_summaries(batch, number_lines(batch, batch.rows), time_spec, output)

    lines = read_lines(spark, source, trigger.max_bytes, by_name)
    return start_foreach_batch(
        with_end_marker(lines, checkpoint, trigger), process_batch, checkpoint, trigger
    )


def filter_resends(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    ttl_ms: int = 10 * SECOND_MS,
    clock_slack_ms: int | None = HOUR_MS,
    trigger: Trigger = LIVE,
) -> RunningJob:
    """Deduplicate events within ``ttl_ms`` and append them to ``events``.

    State is evicted ``clock_slack_ms`` after it expires, and the job fails if the clock moves back
    by more than that. If it is None, state is never evicted and any clock regression is allowed.
    """

    def deduplicate(events: DataFrame, state: State) -> DataFrame:
        dedup_keys = ["event_ms", "code"]
        return suppress_repeats(
            events, dedup_keys, "seq", "received_at", ttl_ms, state, clock_slack_ms
        )

    lines = read_stream(spark, source, "event_lines", trigger.max_bytes)
    stream = parse_events(lines).drop("feed_id")
    return start_with_state(
        stream, deduplicate, f"{output}/events", checkpoint, trigger
    )


def stamp_ids(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    lanes: int = 64,
    trigger: Trigger = LIVE,
) -> RunningJob:
    """Append every line to ``records`` with an ID that stays unique across restarts."""

    def assign_ids(lines: DataFrame, state: State) -> DataFrame:
        return assign_strided_ids(lines, "seq", lanes, state)

    stream = read_stream(spark, source, "event_lines", trigger.max_bytes).select(
        "seq", "line"
    )
    return start_with_state(
        stream, assign_ids, f"{output}/records", checkpoint, trigger
    )


def validate_event_lines(
    spark: SparkSession, source: str, output: str, *, strict: bool = False
) -> None:
    """Parse stored lines into ``events`` and write invalid lines to ``quarantine``.

    With ``strict``, an invalid line fails the job instead, and nothing is written.
    """
    lines = classify_event_lines(
        read_source_snapshot(spark, source, "event_lines"), strict
    )
    write_atomic(filter_valid_events(lines), f"{output}/events")
    write_atomic(filter_rejected_lines(lines), f"{output}/quarantine")


def backfill_summaries(
    spark: SparkSession, source: str, output: str, *, size_ms: int = 3 * SECOND_MS
) -> None:
    """Rebuild the ``summaries`` table from all stored events, including late ones."""
    events = parse_events(read_source_snapshot(spark, source, "event_lines"))
    spans = aggregate_event_spans(events, ["code"], "event_ms", size_ms)
    summary_table(spark, output).replace(format_event_spans(spans, ["code"], size_ms))


def publish_on_time_summaries(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    size_ms: int = 3 * SECOND_MS,
    delay_ms: int = 10 * SECOND_MS,
) -> None:
    """Aggregate the stored on-time events and save late events for a subsequent merge.

    Overwrites the ``summaries`` and ``late_events`` tables.
    """
    time_spec = EventTimeSpec(size_ms, delay_ms)
    events = parse_events(read_source_snapshot(spark, source, "event_lines"))
    flagged_events = flag_late_events(
        events, find_window_closers(events, time_spec), time_spec
    )
    on_time_spans = aggregate_event_spans(
        flagged_events.filter("NOT is_late"), ["code"], "event_ms", size_ms
    )
    summary_table(spark, output).replace(
        on_time_spans.withColumn("n_on_time", F.col("n"))
    )
    _late_event_table(spark, output).replace(
        flagged_events.filter("is_late").select(*events.columns)
    )


def merge_late_events(
    spark: SparkSession, output: str, *, size_ms: int = 3 * SECOND_MS
) -> None:
    """Merge the ``late_events`` table into ``summaries``, upserting only the affected windows.

    Each window's count is recomputed from its ``n_on_time``, so the merge is idempotent.
    """
    summaries = summary_table(spark, output)
    late_spans = aggregate_event_spans(
        _late_event_table(spark, output).read(), ["code"], "event_ms", size_ms
    )
    published = summaries.read(SUMMARY_KEYS).alias("published")
    n_on_time = F.coalesce("published.n_on_time", F.lit(0))
    updates = (
        late_spans.alias("late")
        .join(published, SUMMARY_KEYS, "left")
        .select(
            *SUMMARY_KEYS,
            (n_on_time + F.col("late.n")).alias("n"),
            F.least("late.first_ms", "published.first_ms").alias("first_ms"),
            F.greatest("late.last_ms", "published.last_ms").alias("last_ms"),
            n_on_time.alias("n_on_time"),
        )
    )
    summaries.upsert(updates, SUMMARY_KEYS)


def summary_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the ``summaries`` table written by this module's batch jobs."""
    return VersionedTable(spark, f"{output}/summaries")


def _write_summaries(
    batch: MicroBatchContext, lines: DataFrame, time_spec: EventTimeSpec, output: str
) -> None:
    lines = batch.keep(classify_event_lines(lines))
    trace = batch.keep(
        watermark_trace(filter_valid_events(lines), time_spec, batch.state("watermark"))
    )
    window_state = batch.state("open_windows")
    new_spans = aggregate_event_spans(
        trace.filter("NOT is_late"), ["code"], "event_ms", time_spec.size_ms
    )
    spans = batch.keep(merge_event_spans(window_state.ahead_of(new_spans), ["code"]))
    if batch.is_last:
        is_closed = F.lit(True)
    else:
        watermark = trace.agg(F.max("max_event_ms") - time_spec.delay_ms).scalar()
        is_closed = F.coalesce(
            F.col(WINDOW_START) + time_spec.size_ms - 1 <= watermark, F.lit(False)
        )
    window_state.replace(spans.filter(~is_closed))
    summaries = format_event_spans(spans.filter(is_closed), ["code"], time_spec.size_ms)
    batch.append(summaries, f"{output}/summaries")
    batch.append(trace, f"{output}/trace")
    batch.append(filter_rejected_lines(lines), f"{output}/quarantine")


def _late_event_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, f"{output}/late_events")
