"""Operators that buffer records and release them in fixed-size batches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.numbers import Addend, require_positive, truncating_divide
from tidemill.plans.scan import count, scan, total
from tidemill.streaming.state import State

_INTAKE_BATCH_COLUMN = "intake_batch"


def fill_buffers(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], threshold: int
) -> DataFrame:
    """Assign the rows of each key to batches of ``threshold`` rows.

    Adds ``batch_no`` (zero-based per key), ``slot`` (the position in the batch) and
    ``is_released``, which is false for rows still pending in a final, incomplete batch.
    """
    require_positive(threshold=threshold)
    folds = {"_place": count(), "_size": count().overall()}
    return _assign_batch_slots(scan(df, keys, order, folds), threshold)


def release_full_batches(
    df: DataFrame,
    keys: Mapping[str, Column],
    order: Sequence[str],
    threshold: int,
    pending_state: State,
    released_state: State,
) -> DataFrame:
    """Return the new and previously buffered rows that a micro-batch releases.

    This is the streaming equivalent of :func:`fill_buffers`. ``keys`` defines the columns that
    route a row to a buffer. They are recomputed for the rows in ``pending_state``, which always
    sort first, so a job can resume with a different number of buffers. ``released_state`` stores
    each buffer's released row count so that batch numbering continues across micro-batches.
    """
    require_positive(threshold=threshold)
    batch_id = F.lit(pending_state.batch_id).cast("bigint")
    buffered_df = pending_state.ahead_of(
        df.withColumn(_INTAKE_BATCH_COLUMN, batch_id)
    ).drop("slot")
    entries = buffered_df.withColumns({**keys, "_rows": F.lit(1).cast("bigint")})
    # One count row summarises each buffer's released rows. Its null intake batch sorts first.
    entries = released_state.ahead_of(entries)

    n_rows = F.sum("_rows")
    released_state.replace(
        entries.groupBy(*keys).agg((n_rows - n_rows % threshold).alias("_rows"))
    )
    folds = {"_place": total(F.col("_rows")), "_size": total(F.col("_rows")).overall()}
    numbered_df = scan(
        entries, list(keys), [_INTAKE_BATCH_COLUMN, *order], folds
    ).filter(F.isnotnull(_INTAKE_BATCH_COLUMN))
    batched_df = pending_state.keep(
        _assign_batch_slots(numbered_df.drop("_rows"), threshold)
    )
    pending_state.replace(
        batched_df.filter("NOT is_released").select(*buffered_df.columns, "slot")
    )
    return batched_df.filter("is_released").drop("is_released", _INTAKE_BATCH_COLUMN)


def buffer_report(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    time: str,
    value: str,
    threshold: int,
) -> DataFrame:
    """Report the released totals, pending totals and wait times of each key's buffer.

    A released row's wait runs from its own ``time`` to that of the row that completed its batch.
    """
    time_ms = F.unix_millis(time)
    addend = Addend.of(df, value)
    batches = (
        fill_buffers(df, keys, order, threshold)
        .groupBy(*keys, "batch_no")
        .agg(
            F.count("*").alias("n"),
            F.sum(addend.value).alias("amount"),
            F.max(F.when(F.col("slot") == threshold - 1, time_ms)).alias("released_ms"),
            F.sum(time_ms).alias("sum_ms"),
            F.min(time_ms).alias("min_ms"),
        )
    )
    is_full = F.isnotnull("released_ms")

    def sum_where(condition: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(name))), F.lit(0))

    total_wait_ms = F.sum(
        F.expr("CAST(released_ms * n - sum_ms AS decimal(38,0))")
    ).cast("double")
    return batches.groupBy(*keys).agg(
        sum_where(is_full, "n").alias("n_released"),
        addend.narrow(sum_where(is_full, "amount")).alias("amount_released"),
        sum_where(~is_full, "n").alias("n_pending"),
        addend.narrow(sum_where(~is_full, "amount")).alias("amount_pending"),
        F.try_divide(total_wait_ms, sum_where(is_full, "n")).alias("mean_wait_ms"),
        F.max(F.col("released_ms") - F.col("min_ms")).alias("max_wait_ms"),
    )


def _assign_batch_slots(numbered_df: DataFrame, threshold: int) -> DataFrame:
    index = F.col("_place") - 1
    n_rows = F.col("_size")
    columns = {
        "batch_no": truncating_divide(index, threshold),
        "slot": (index % threshold).cast("int"),
        "is_released": index < n_rows - n_rows % threshold,
    }
    return numbered_df.withColumns(columns).drop("_place", "_size")
