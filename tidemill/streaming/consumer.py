"""Exactly-once topic consumption that tolerates duplicate and out-of-order delivery.

A consumer tracks consumed offsets in a bitmap. It also stores each partition's high-water mark
(its highest consumed offset), so records that arrive in order need no bitmap lookup.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.plans.reuse import broadcast_if_small
from tidemill.sources.topic import LATEST, Topic
from tidemill.streaming.batches import MicroBatchContext, start_foreach_batch
from tidemill.streaming.run import RunningJob, Trigger
from tidemill.streaming.state import State, initialize_state, get_state_table

_POSITIONS_STATE = "positions"
_READ_OFFSETS_STATE = "read_offsets"

# Each bitmap word covers 64 offsets. Adjacent words form a block and are stored together.
_BITMAP_KEYS = ["block", "partition_no", "word"]
_BITMAP_EXPRS = (
    "shiftright(msg_offset, 20) AS block",
    "shiftright(msg_offset, 6) AS word",
    "shiftleft(1L, int(msg_offset & 63)) AS bit",
)


def consume(
    spark: SparkSession,
    topic: Topic,
    decode: Callable[[DataFrame], DataFrame],
    process_batch: Callable[[MicroBatchContext, DataFrame], None],
    checkpoint: str,
    trigger: Trigger,
) -> RunningJob:
    """Call ``process_batch(batch, records)`` with each micro-batch's new, deduplicated records.

    ``decode`` transforms the raw records before the shuffle and must preserve ``partition_no`` and
    ``msg_offset``. The topic's starting position only applies if the job has no stored offsets.
    """

    def get_latest_offsets() -> DataFrame:
        return _compute_high_water_marks(topic.landed(spark)).withColumn(
            "joined_after", F.col("top_offset")
        )

    def run_batch(batch: MicroBatchContext) -> None:
        process_batch(
            batch,
            _deduplicate_records(
                batch.rows,
                batch.state(_POSITIONS_STATE),
                batch.state(_READ_OFFSETS_STATE),
            ),
        )

    if topic.folder and topic.starting == LATEST:
        initialize_state(spark, checkpoint, _POSITIONS_STATE, get_latest_offsets)
    records = decode(topic.stream(spark, trigger.max_bytes))
    return start_foreach_batch(records, run_batch, checkpoint, trigger)


def compute_positions(records: DataFrame) -> DataFrame:
    """Build the offset bitmap for ``records``, along with the highest offset in each word."""
    return (
        records.selectExpr("*", *_BITMAP_EXPRS)
        .groupBy(*_BITMAP_KEYS)
        .agg(F.bit_or("bit").alias("bits"), F.max("msg_offset").alias("msg_offset"))
    )


def initialize_positions(
    spark: SparkSession, checkpoint: str, get_positions: Callable[[], DataFrame]
) -> None:
    """Seed the consumed offsets from :func:`compute_positions` output, if none are stored yet."""
    initialize_state(spark, checkpoint, _READ_OFFSETS_STATE, get_positions)
    initialize_state(
        spark,
        checkpoint,
        _POSITIONS_STATE,
        lambda: _compute_high_water_marks(get_positions()),
    )


def flag_consumed_records(records: DataFrame, checkpoint: str) -> DataFrame:
    """Add a ``has_read`` flag for records that the consumer at ``checkpoint`` read or skipped."""
    spark = records.sparkSession
    high_water_marks = get_state_table(spark, checkpoint, _POSITIONS_STATE).read()
    if high_water_marks is None:
        return records.withColumn("has_read", F.lit(False))
    joined_df = records.join(
        broadcast_if_small(high_water_marks), "partition_no", "left"
    )
    flagged_df = _look_up(
        joined_df, get_state_table(spark, checkpoint, _READ_OFFSETS_STATE).read_appended
    )
    return flagged_df.select(*records.columns, "has_read")


def _deduplicate_records(
    records: DataFrame, high_water_state: State, bitmap_state: State
) -> DataFrame:
    """Deduplicate a micro-batch, drop already consumed records and update the offset state."""
    columns = records.columns
    high_water_marks = high_water_state.load()
    if high_water_marks is None:
        new_df = high_water_state.keep(records.distinct())
    else:
        joined_df = records.distinct().join(
            broadcast_if_small(high_water_marks), "partition_no", "left"
        )
        new_df = high_water_state.keep(joined_df)
        needs_lookup = F.expr("coalesce(msg_offset <= top_offset, false)")
        if new_df.filter(needs_lookup).count():
            unread_df = _look_up(
                new_df.filter(needs_lookup), bitmap_state.load_appended
            ).filter("NOT has_read")
            new_df = high_water_state.keep(
                new_df.filter(~needs_lookup).unionByName(
                    unread_df.select(*new_df.columns)
                )
            )
        new_df = new_df.select(*columns)
    high_water_state.replace(_compute_high_water_marks(new_df, high_water_marks))
    bitmap_state.append(compute_positions(new_df), _BITMAP_KEYS[0])
    return new_df


def _look_up(
    records: DataFrame, load_bitmap: Callable[[DataFrame], DataFrame | None]
) -> DataFrame:
    keyed_df = records.selectExpr("*", *_BITMAP_EXPRS)
    has_read = F.expr("msg_offset <= joined_after")
    bitmap_words = load_bitmap(keyed_df.select(*_BITMAP_KEYS))
    if bitmap_words is not None:
        bitmap_df = bitmap_words.groupBy(*_BITMAP_KEYS).agg(
            F.bit_or("bits").alias("bits")
        )
        keyed_df = keyed_df.join(bitmap_df, _BITMAP_KEYS, "left")
        has_read = has_read | F.expr("bits & bit != 0")
    return keyed_df.withColumn("has_read", F.coalesce(has_read, F.lit(False)))


def _compute_high_water_marks(
    records: DataFrame, previous_marks: DataFrame | None = None
) -> DataFrame:
    offsets = records.selectExpr(
        "partition_no",
        "CAST(NULL AS bigint) AS joined_after",
        "msg_offset AS top_offset",
    )
    if previous_marks is not None:
        offsets = offsets.unionByName(previous_marks)
    return offsets.groupBy("partition_no").agg(
        *(F.max(c).alias(c) for c in offsets.columns[1:])
    )
