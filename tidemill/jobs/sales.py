"""Jobs over a topic of pipe-delimited sales, ``key|note|amount``.

Every job deduplicates redelivered records and skips records without three fields. The streaming
jobs, except for the strict load, write records with an invalid amount to ``quarantine``.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.numbers import floor_divide, require_positive
from tidemill.operators.audits import first_fatal_offsets, mark_blocked
from tidemill.operators.buffering import release_full_batches
from tidemill.operators.counting import count_window_sum
from tidemill.operators.records import (
    BAD_AMOUNT,
    classify_sales,
    parse_sales,
    filter_rejected_records,
    filter_valid_sales,
)
from tidemill.operators.running import (
    first_to_reach,
    build_opening_state,
    running_total,
    running_total_since_opening,
)
from tidemill.operators.sketches import find_heavy_hitters, build_frequency_sketch
from tidemill.sinks.files import write_atomic
from tidemill.sinks.tables import VersionedTable
from tidemill.sources.topic import TOPIC_ORDER, Topic, appended_before
from tidemill.streaming.batches import MicroBatchContext
from tidemill.streaming.consumer import consume, compute_positions, initialize_positions
from tidemill.streaming.run import LIVE, RunningJob, Trigger
from tidemill.streaming.state import initialize_state, get_state_table

Sink = Callable[[DataFrame, int], None]

_KEY_COLUMNS = ["sale_key"]
_PENDING_STATE = "pending"
_TOTALS_STATE = "totals"

_log = logging.getLogger(__name__)


class BadAmountError(ValueError):
    """Raised by the strict load when a three-field record's amount is not a 32-bit integer."""

    def __init__(self, partition_no: int, msg_offset: int):
        super().__init__(
            f"bad amount in partition {partition_no} at offset {msg_offset}"
        )
        self.partition_no = partition_no
        self.msg_offset = msg_offset


def running_totals(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    *,
    snapshot: str | None = None,
    trigger: Trigger = LIVE,
) -> RunningJob:
    """Append every sale to ``totals`` with the running total of its key over all partitions.

    With the output folder of :func:`snapshot_totals` as ``snapshot``, the first start takes over
    its totals and positions, and each sale also carries its key's ``opening_total``.
    """
    add_total = running_total
    if snapshot:
        add_total = running_total_since_opening

        def load_initial_state() -> DataFrame:
            return build_opening_state(
                spark.read.parquet(f"{snapshot}/totals"), _KEY_COLUMNS, "total"
            )

        initialize_state(spark, checkpoint, _TOTALS_STATE, load_initial_state)
        initialize_positions(
            spark, checkpoint, lambda: spark.read.parquet(f"{snapshot}/positions")
        )

    def process_batch(batch: MicroBatchContext, sales: DataFrame) -> None:
        totals = add_total(
            sales, _KEY_COLUMNS, TOPIC_ORDER, "amount", batch.state(_TOTALS_STATE)
        )
        batch.append(totals, f"{output}/totals")

    return _consume_sales(spark, topic, process_batch, output, checkpoint, trigger)


def snapshot_totals(
    spark: SparkSession, topic: Topic, output: str, *, before_ms: int
) -> None:
    """Sum the stored sales appended before ``before_ms`` to bootstrap a streaming job.

    Writes the sum per key to ``totals`` and the consumed offsets to ``positions``.
    """
    history = topic.landed(spark).filter(appended_before(before_ms))
    totals = (
        parse_sales(history)
        .distinct()
        .groupBy(*_KEY_COLUMNS)
        .agg(F.sum("amount").alias("total"))
    )
    write_atomic(totals, f"{output}/totals")
    write_atomic(compute_positions(history), f"{output}/positions")


def buffered_sink(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    *,
    threshold: int = 3,
    partitions_per_lane: int = 1,
    by_clock: bool = False,
    trigger: Trigger = LIVE,
) -> RunningJob:
    """Buffer sales and flush them to ``releases`` in batches of exactly ``threshold``.

    A lane is a group of ``partitions_per_lane`` adjacent partitions that share one buffer.
    Single-partition lanes use offset order unless ``by_clock`` is set; multi-partition lanes
    always use broker timestamp order. If the job restarts with a different lane size, pending
    sales move to their new buffer ahead of newer ones, and the new lanes number batches from 0.
    """
    require_positive(threshold=threshold, partitions_per_lane=partitions_per_lane)
    buffer_key = {"lane": floor_divide(F.col("partition_no"), partitions_per_lane)}
    order_columns = (
        TOPIC_ORDER if by_clock or partitions_per_lane > 1 else ["msg_offset"]
    )

    restored_sales = pending_sales(spark, checkpoint)
    if restored_sales is not None:
        sale_count, total_amount = restored_sales.agg(
            F.count("*"), F.sum("amount")
        ).first()
        _log.info(
            "Restored %d pending sales worth %d from %s",
            sale_count,
            total_amount or 0,
            checkpoint,
        )

    def process_batch(batch: MicroBatchContext, sales: DataFrame) -> None:
        states = batch.state(_PENDING_STATE), batch.state(
            f"released_by_{partitions_per_lane}"
        )
        flushed_sales = release_full_batches(
            sales, buffer_key, order_columns, threshold, *states
        )
        batch.append(flushed_sales, f"{output}/releases")

    return _consume_sales(spark, topic, process_batch, output, checkpoint, trigger)


def pending_sales(spark: SparkSession, checkpoint: str) -> DataFrame | None:
    """Return the sales pending in :func:`buffered_sink`, or None if the job has never run.

    Each sale includes its buffer ``slot``. Only the checkpoint is read, and it is not modified.
    """
    return get_state_table(spark, checkpoint, _PENDING_STATE).read()


def count_window_sums(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    *,
    size: int = 5,
    trigger: Trigger = LIVE,
) -> RunningJob:
    """Append the sum of every ``size`` consecutive sales per key to ``groups``."""

    def process_batch(batch: MicroBatchContext, sales: DataFrame) -> None:
        window_sums = count_window_sum(
            sales, _KEY_COLUMNS, TOPIC_ORDER, "amount", size, batch.state("groups")
        )
        batch.append(window_sums, f"{output}/groups")

    return _consume_sales(spark, topic, process_batch, output, checkpoint, trigger)


def target_alerts(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    *,
    targets: Sequence[int] = (10_000, 100_000, 1_000_000),
    trigger: Trigger = LIVE,
) -> RunningJob:
    """Append to ``alerts`` the sale at which a key's running total first reaches each target."""

    def process_batch(batch: MicroBatchContext, sales: DataFrame) -> None:
        alerts = first_to_reach(
            sales,
            _KEY_COLUMNS,
            TOPIC_ORDER,
            "amount",
            targets,
            batch.state(_TOTALS_STATE),
        )
        batch.append(alerts, f"{output}/alerts")

    return _consume_sales(spark, topic, process_batch, output, checkpoint, trigger)


def current_totals(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    *,
    sink: Sink | None = None,
    trigger: Trigger = LIVE,
) -> RunningJob:
    """Pass the updated totals for the keys in each batch to ``sink(rows, batch_id)``.

    A batch may be replayed after a failure. The sink then receives the same rows, which are totals
    rather than increments, so upserts are idempotent. The default sink upserts into ``totals``.
    """
    sink = sink or VersionedTable(spark, f"{output}/totals").sink(_KEY_COLUMNS)

    def process_batch(batch: MicroBatchContext, sales: DataFrame) -> None:
        increments = sales.groupBy(*_KEY_COLUMNS).agg(
            F.count("*").alias("n_sales"),
            F.sum("amount").alias("total"),
            F.unix_millis(F.max("appended_at")).alias("last_appended_ms"),
        )
        merge_functions = {"n_sales": F.sum, "total": F.sum, "last_appended_ms": F.max}
        sink(
            batch.state(_TOTALS_STATE).accumulate(
                increments, _KEY_COLUMNS, merge_functions
            ),
            batch.id,
        )

    return _consume_sales(spark, topic, process_batch, output, checkpoint, trigger)


def hot_keys(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    *,
    min_share: float = 0.0045,
    trigger: Trigger = LIVE,
) -> RunningJob:
    """Maintain the ``hot_keys`` table of keys that account for at least ``min_share`` of all sales.

    Counts are estimated from a single fixed-size sketch rather than a counter per key.
    """
    table = VersionedTable(spark, f"{output}/hot_keys")

    def process_batch(batch: MicroBatchContext, sales: DataFrame) -> None:
        sketch = build_frequency_sketch(sales, "sale_key", batch.state("sketch"))
        table.replace(find_heavy_hitters(sketch, "sale_key", min_share), batch.id)

    return _consume_sales(spark, topic, process_batch, output, checkpoint, trigger)


def strict_load(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    *,
    trigger: Trigger = LIVE,
) -> RunningJob:
    """Append sales to ``sales``, failing with :class:`BadAmountError` on an invalid amount.

    The failing batch still commits each partition's sales up to its first invalid amount. Its
    offsets are not checkpointed, so a restart fails on the same record.
    """

    def process_batch(batch: MicroBatchContext, records: DataFrame) -> None:
        stop_offsets = batch.keep(first_fatal_offsets(records))
        sales = filter_valid_sales(records)
        unblocked_sales = (
            mark_blocked(sales, stop_offsets)
            .filter("NOT is_blocked")
            .select(*sales.columns)
        )
        batch.append(unblocked_sales, f"{output}/sales")
        first_failure = stop_offsets.orderBy("partition_no").first()
        if first_failure:
            batch.flush()
            raise BadAmountError(first_failure.partition_no, first_failure.stop_offset)

    return consume(spark, topic, classify_sales, process_batch, checkpoint, trigger)


def validate_sales(spark: SparkSession, topic: Topic, output: str) -> None:
    """Write the stored valid sales to ``sales``, and all other records to ``quarantine``."""
    records = topic.landed(spark)
    write_atomic(parse_sales(records).distinct(), f"{output}/sales")
    write_atomic(
        filter_rejected_records(classify_sales(records)).distinct(),
        f"{output}/quarantine",
    )


def _consume_sales(
    spark: SparkSession,
    topic: Topic,
    process_sales: Callable[[MicroBatchContext, DataFrame], None],
    output: str,
    checkpoint: str,
    trigger: Trigger,
) -> RunningJob:
    def process_batch(batch: MicroBatchContext, records: DataFrame) -> None:
        bad_amounts = filter_rejected_records(records).filter(
            F.col("status") == BAD_AMOUNT
        )
        batch.append(bad_amounts, f"{output}/quarantine")
        process_sales(batch, filter_valid_sales(records))

    return consume(spark, topic, classify_sales, process_batch, checkpoint, trigger)
