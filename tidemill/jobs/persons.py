"""Jobs that join streams of age and sex records by name within event-time windows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.clock import MINUTE_MS, SECOND_MS
from tidemill.operators.joins import (
    union_join_inputs,
    compute_join_statistics,
    window_join,
    window_join_batch,
)
from tidemill.sinks.tables import VersionedTable
from tidemill.sources.captured import read_stream, require_column
from tidemill.streaming.batches import (
    MicroBatchContext,
    start_foreach_batch,
    start_with_state,
)
from tidemill.streaming.run import LIVE, RunningJob, Trigger
from tidemill.streaming.state import State

AGE_STATISTICS_KEYS = ["sex", "period_start_ms"]

_NAME_COLUMN = "person_name"
_TIME_COLUMN = "event_at"
_TABLE_KINDS = ("age_records", "sex_records")


def person_records(ages: DataFrame, sexes: DataFrame, size_ms: int) -> DataFrame:
    """Join static age and sex records on name and window, returning one row per matching pair."""
    return window_join(
        *_select_join_inputs(ages, sexes),
        [_NAME_COLUMN],
        _TIME_COLUMN,
        _TIME_COLUMN,
        size_ms,
        _person_columns,
    )


def join_persons(
    spark: SparkSession,
    ages: str,
    sexes: str,
    output: str,
    checkpoint: str,
    *,
    size_ms: int = 3 * SECOND_MS,
    delay_ms: int | None = None,
    trigger: Trigger = LIVE,
) -> RunningJob:
    """Join the age and sex streams on name and window, appending each match to ``persons``.

    With ``delay_ms``, buffered records are evicted once their window is that far behind on both
    sides, which suits unbounded streams. Without it, no record is treated as late, which suits
    bounded streams.
    """

    def join_batch(batch_df: DataFrame, state: State) -> DataFrame:
        return window_join_batch(
            batch_df, [_NAME_COLUMN], _TIME_COLUMN, state, delay_ms, _person_columns
        )

    join_inputs = union_join_inputs(
        *_select_join_inputs(*_read_input_streams(spark, ages, sexes, trigger)),
        [_NAME_COLUMN],
        _TIME_COLUMN,
        size_ms,
    )
    return start_with_state(
        join_inputs, join_batch, f"{output}/persons", checkpoint, trigger
    )


def age_statistics(
    spark: SparkSession,
    ages: str,
    sexes: str,
    output: str,
    checkpoint: str,
    *,
    size_ms: int = 3 * SECOND_MS,
    period_ms: int = MINUTE_MS,
    trigger: Trigger = LIVE,
) -> RunningJob:
    """Upsert the joined records' age statistics per sex and period into ``age_statistics``.

    Late records are never dropped; they update the period they belong to.
    """
    table = age_statistics_table(spark, output)

    def process_batch(batch: MicroBatchContext) -> None:
        updates = compute_join_statistics(
            batch.rows.filter("is_age"),
            batch.rows.filter("is_age IS NULL"),
            keys=[_NAME_COLUMN],
            time=_TIME_COLUMN,
            size_ms=size_ms,
            left_value="age",
            right_class="sex",
            period_ms=period_ms,
            states=(batch.state("records"), batch.state("statistics")),
        )
        batch.defer(lambda: table.upsert(updates, AGE_STATISTICS_KEYS, batch.id))

    age_records, sex_records = _read_input_streams(spark, ages, sexes, trigger)
    age_records = age_records.withColumn("is_age", F.lit(True))
    combined_records = age_records.unionByName(sex_records, allowMissingColumns=True)
    return start_foreach_batch(
        combined_records.drop("seq", "received_at"), process_batch, checkpoint, trigger
    )


def age_statistics_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the output table of :func:`age_statistics`, upserted by ``AGE_STATISTICS_KEYS``."""
    return VersionedTable(spark, f"{output}/age_statistics")


def _read_input_streams(
    spark: SparkSession, ages: str, sexes: str, trigger: Trigger
) -> list[DataFrame]:
    for source in (ages, sexes):
        require_column(spark, source, _TIME_COLUMN)
    return [
        read_stream(spark, *source_and_kind, trigger.max_bytes)
        for source_and_kind in zip((ages, sexes), _TABLE_KINDS)
    ]


def _select_join_inputs(
    ages: DataFrame, sexes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return ages.select(_NAME_COLUMN, _TIME_COLUMN, "seq", "age"), sexes.select(
        _NAME_COLUMN, _TIME_COLUMN, "seq", "sex"
    )


def _person_columns(age: Column, sex: Column) -> list[Column]:
    return [
        age["seq"].alias("age_seq"),
        sex["seq"].alias("sex_seq"),
        sex["sex"].alias("sex"),
        age["age"].alias("age"),
    ]
