"""Operators based on record counts rather than time.

Like the running aggregates, they accept a static DataFrame or a micro-batch with its ``state``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions.numbers import Addend, require_positive, truncating_divide
from tidemill.operators.windows import top_n_per_group
from tidemill.plans.scan import count, scan, total
from tidemill.plans.slices import IS_SPLIT, SLICE, HotKeySlices
from tidemill.streaming.state import State


def assign_strided_ids(
    df: DataFrame, seq_column: str, lanes: int, state: State | None = None
) -> DataFrame:
    """Add a ``lane`` (logical shard) and a unique ``record_id`` without cross-lane coordination.

    A row's lane is ``seq_column`` modulo ``lanes``, and the lane's j-th row gets the id
    ``lane + lanes * j``. Ids are independent of the cluster configuration and of later rows.
    """
    require_positive(lanes=lanes)
    sharded_df = df.withColumn("lane", F.pmod(seq_column, F.lit(lanes)).cast("int"))
    folds = {"record_id": count().then(lambda j: F.col("lane") + lanes * j)}
    return scan(sharded_df, ["lane"], [seq_column], folds, state=state)


def count_window_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    size: int,
    state: State | None = None,
) -> DataFrame:
    """Sum ``value`` per key over tumbling windows of ``size`` rows, emitting only complete windows.

    Returns the keys, a zero-based ``group_no``, ``first_<name>`` and ``last_<name>`` for each
    ``order`` column, and ``total``, which is null if all values in the window are null.
    """
    require_positive(size=size)
    addend = Addend.of(df, value)
    first_cols = {f"first_{name}": F.col(name) for name in order}
    last_cols = {f"last_{name}": F.col(name) for name in order}
    state_cols = {**first_cols, "total": addend.value, "_rows": F.lit(1)}
    entries = df.withColumns(state_cols).select(*keys, *order, *state_cols)
    state_df = state.load_keys_of(df, keys) if state else None
    if state_df is not None:
        # A key's latest window represents all its earlier rows. Its null order columns sort first.
        entries = entries.unionByName(state_df, allowMissingColumns=True)

    index = F.col("_place") - 1
    is_first = (index % size == 0) | F.isnull(order[0])
    is_last = index % size == size - 1
    windows = (
        scan(entries, keys, order, {"_place": total(F.col("_rows"))})
        .groupBy(*keys, truncating_divide(index, size).alias("group_no"))
        .agg(
            *(F.max(F.when(is_first, F.col(name))).alias(name) for name in first_cols),
            *(
                F.max(F.when(is_last, column)).alias(name)
                for name, column in last_cols.items()
            ),
            F.sum("total").alias("total"),
            F.max("_place").alias("_rows"),
        )
    )
    if state:
        windows = state.keep(windows)
        latest_windows = top_n_per_group(windows, keys, [F.desc("group_no")], 1)
        state.upsert(latest_windows.select(*keys, *state_cols), keys)
    return windows.dropna(subset=list(last_cols)).select(
        *keys,
        "group_no",
        *first_cols,
        *last_cols,
        addend.narrow(F.col("total")).alias("total"),
    )


def last_n_mean(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    n: int,
    state: State | None = None,
) -> DataFrame:
    """Add ``n_values``, ``moving_sum`` and ``moving_mean`` over the key's last ``n`` rows.

    Rows with null values count towards ``n``. Each hot-key slice and each micro-batch receives
    copies of up to ``n - 1`` preceding rows, which fill its window frames but are not emitted.
    """
    if n < 2:
        raise ValueError(f"n must be at least 2, got {n}")
    columns = df.columns
    row_struct = F.struct(*order, value)
    newest_first = [F.desc(name) for name in order]
    is_copy = F.lit(True).alias("_is_copy")

    slices = HotKeySlices(df, keys, order)
    state_df = state.load_keys_of(df, keys) if state else None
    df = df.withColumn("_is_copy", F.lit(False))
    if state_df is not None:
        previous_df = state_df.select(*keys, F.inline("last_rows"), is_copy)
        df = df.unionByName(previous_df, allowMissingColumns=True)
    if state:
        latest_df = top_n_per_group(df, keys, newest_first, n - 1)
        state.upsert(
            latest_df.groupBy(*keys).agg(F.collect_list(row_struct).alias("last_rows")),
            keys,
        )

    sliced_df = slices.assign(df)
    if slices.any_split:
        key_window = slices.key_window().orderBy(*order)
        overlap_df = (
            top_n_per_group(
                sliced_df.filter(IS_SPLIT), slices.group, newest_first, n - 1
            )
            .withColumn(
                "_before",
                F.collect_list(row_struct).over(key_window.rowsBetween(1 - n, -1)),
            )
            .withColumn("_is_first", F.lag(SLICE).over(key_window) < F.col(SLICE))
            .filter("_is_first")
            .select(*slices.group, F.inline("_before"), is_copy)
        )
        sliced_df = sliced_df.unionByName(overlap_df, allowMissingColumns=True)

    frame = slices.window().orderBy(*order).rowsBetween(1 - n, Window.currentRow)
    addend = Addend.of(df, value)
    moving_aggs = {
        "n_values": F.count(value).over(frame).cast("int"),
        "moving_sum": addend.narrow(F.sum(addend.value).over(frame)),
    }
    return (
        sliced_df.withColumns(moving_aggs)
        .filter(~F.col("_is_copy"))
        .select(*columns, *moving_aggs, F.expr("moving_sum / n_values AS moving_mean"))
    )
