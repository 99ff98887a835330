"""Join two inputs by key within tumbling windows.

This is not an interval join: two records 1 ms apart on opposite sides of a window boundary do not
match. Null keys and null timestamps never match, and duplicate records multiply the output rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from tidemill.functions.clock import as_utc, format_interval, window_start
from tidemill.functions.numbers import WIDE_DECIMAL
from tidemill.operators.windows import WINDOW_END, WINDOW_START, with_window_start
from tidemill.plans.scan import max_fold, least, scan
from tidemill.plans.tiles import tiled_join
from tidemill.streaming.state import State

PairFunction = Callable[[Column, Column], Sequence[Column]]

_SUMMARY_MERGES = {
    "n": F.sum,
    "n_values": F.sum,
    "total": F.sum,
    "lowest": F.min,
    "highest": F.max,
}


def window_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    size_ms: int,
    pair_fn: PairFunction | None = None,
) -> DataFrame:
    """Return one row per matched pair with the keys, window bounds and columns from ``pair_fn``.

    ``pair_fn`` receives the two records as structs and may return any expressions over them,
    including UDFs. If it is omitted, the records are returned as ``left`` and ``right``.

    Timestamps without a time zone are treated as UTC. Skewed windows in batch inputs are detected
    and tiled. Streams use Spark's native join, which cannot tile; :func:`window_join_batch` can.
    """
    left = _prepare_join_side(left, "left", keys, left_time, size_ms)
    right = _prepare_join_side(right, "right", keys, right_time, size_ms)
    join_keys = [*keys, "window"]
    is_streaming = left.isStreaming or right.isStreaming
    return _project_pairs(
        (
            left.join(right, join_keys)
            if is_streaming
            else tiled_join(left, right, join_keys)
        ),
        keys,
        pair_fn,
    )


def union_join_inputs(
    left: DataFrame, right: DataFrame, keys: Sequence[str], time: str, size_ms: int
) -> DataFrame:
    """Union the joinable records of two streams into one input for :func:`window_join_batch`."""
    left = _prepare_join_side(left, "left", keys, time, size_ms)
    return left.unionByName(
        _prepare_join_side(right, "right", keys, time, size_ms), True
    )


def window_join_batch(
    batch_df: DataFrame,
    keys: Sequence[str],
    time: str,
    state: State,
    delay_ms: int | None = None,
    pair_fn: PairFunction | None = None,
) -> DataFrame:
    """Return the new :func:`window_join` pairs for a micro-batch from :func:`union_join_inputs`.

    Tiling is recomputed per batch, so it adapts to changing key skew. With ``delay_ms``, buffered
    records are evicted once their window end is that far behind the maximum ``time`` of each side.
    Without it they are buffered indefinitely, but a batch reads only the windows it appends to.
    """
    join_keys = ["window", *keys]
    if delay_ms is None:
        buffered = state.load_appended(batch_df.select(*join_keys))
        state.append(batch_df, "window")
    else:
        buffered = state.load()
        max_times_ms = [
            state.sibling(side).raise_mark(batch_df, F.unix_millis(F.col(side)[time]))[
                1
            ]
            for side in ("left", "right")
        ]
        retained = state.ahead_of(batch_df)
        if None not in max_times_ms:
            retained = retained.filter(
                F.unix_millis("window.end") > min(max_times_ms) - delay_ms
            )
        state.replace(retained)

    # _turn 0 joins new left rows to all right rows; _turn 1 joins buffered left to new right rows.
    left = batch_df.filter("left IS NOT NULL").withColumn("_turn", F.lit(0))
    right = batch_df.filter("right IS NOT NULL").withColumn("_turn", F.lit(0))
    if buffered is not None:
        buffered = state.keep(buffered)
        left = left.unionByName(
            buffered.filter("left IS NOT NULL").withColumn("_turn", F.lit(1))
        )
        right = right.withColumn("_turn", F.explode(F.lit([0, 1]))).unionByName(
            buffered.filter("right IS NOT NULL").withColumn("_turn", F.lit(0))
        )
    return _project_pairs(
        tiled_join(left.drop("right"), right.drop("left"), [*join_keys, "_turn"]),
        keys,
        pair_fn,
    )


def compute_join_statistics(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time: str,
    size_ms: int,
    left_value: str,
    right_class: str,
    period_ms: int,
    states: tuple[State, State] | None = None,
) -> DataFrame:
    """Aggregate ``left_value`` over the pairs of a window join, by ``right_class`` and period.

    Returns ``period_start_ms``, ``n``, ``n_values``, ``total``, ``lowest``, ``highest`` and
    ``mean``. Pairs are never materialized: each side is pre-aggregated by key and window, and the
    summaries are multiplied. If ``states`` is provided for the summaries and the results, the
    inputs are treated as a micro-batch and only updated rows are returned.
    """
    if period_ms % size_ms:
        raise ValueError(
            f"a period of {period_ms} ms does not hold whole windows of {size_ms} ms"
        )
    # Lead with the window start so that a window's summaries are co-located in the saved state.
    join_keys = [WINDOW_START, *keys]
    summary_keys = [*join_keys, "_is_left", right_class]
    left = left.select(*keys, time, left_value, F.lit(True).alias("_is_left"))
    right = right.select(*keys, time, right_class, F.lit(False).alias("_is_left"))
    records = left.unionByName(right, allowMissingColumns=True)
    summaries = (
        with_window_start(records.dropna(subset=list(keys)), time, size_ms)
        .groupBy(*summary_keys)
        .agg(
            F.count("*").alias("n"),
            F.count(left_value).alias("n_values"),
            F.sum(left_value).alias("total"),
            F.min(left_value).alias("lowest"),
            F.max(left_value).alias("highest"),
            F.lit(True).alias("_is_new"),
        )
    )
    if states:
        summaries = _merge_summary_state(summaries, join_keys, summary_keys, states[0])

    right_counts = summaries.filter("NOT _is_left").select(
        *join_keys,
        right_class,
        F.col("n").alias("_partners"),
        F.col("_is_new").alias("_are_new"),
    )
    period_start = window_start(F.col(WINDOW_START), period_ms).alias("period_start_ms")
    results = (
        summaries.filter("_is_left")
        .drop(right_class)
        .join(right_counts, join_keys)
        .filter("_is_new OR _are_new")
        .groupBy(right_class, period_start)
        .agg(
            F.expr("sum(n * _partners) AS n"),
            F.expr("sum(n_values * _partners) AS n_values"),
            F.expr(f"sum(CAST(total AS {WIDE_DECIMAL}) * _partners) AS total"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )
    )
    if states:
        results = states[1].accumulate(
            results, [right_class, "period_start_ms"], _SUMMARY_MERGES
        )
    return results.withColumn("mean", F.col("total").cast("double") / F.col("n_values"))


def find_unmatched_records(
    sides: dict[str, DataFrame], join_key: str, time: str, order: str, size_ms: int
) -> DataFrame:
    """Return the records of two named tables that have no match in :func:`window_join`.

    Returns ``side``, ``order``, the join key, ``nearest_ms`` (the time to the closest record with
    that key on the other side) and a ``reason``: no_name, no_time, no_partner, window_edge (missed
    by less than the window size) or too_far. The tables are unioned and ordered by time per key,
    so only each record's nearest neighbours are checked and no pairs are materialized.
    """
    left_name, right_name = sides
    records = DataFrame.unionByName(
        *(
            df.select(
                F.lit(name).alias("side"),
                order,
                join_key,
                F.unix_millis(time).alias("ms"),
            )
            for name, df in sides.items()
        )
    )
    time_ms = F.col("ms")
    is_left = F.col("side") == left_name
    is_joinable = F.isnotnull(join_key) & time_ms.isNotNull()
    left_ms = F.when(is_left, time_ms)
    right_ms = F.when(~is_left, time_ms)
    neighbour_folds = {
        "first_before": max_fold(left_ms).before(),
        "second_before": max_fold(right_ms).before(),
        "first_after": least(left_ms).after(),
        "second_after": least(right_ms).after(),
    }
    prev_other_ms = F.when(is_left, F.col("second_before")).otherwise(
        F.col("first_before")
    )
    next_other_ms = F.when(is_left, F.col("second_after")).otherwise(
        F.col("first_after")
    )
    start_ms = window_start(time_ms, size_ms)
    is_matched = F.coalesce(
        (prev_other_ms >= start_ms) | (next_other_ms < start_ms + size_ms), F.lit(False)
    )
    joinable_unmatched = (
        scan(
            records.filter(is_joinable),
            [join_key],
            ["ms", "side", order],
            neighbour_folds,
        )
        .filter(~is_matched)
        .select(
            *records.columns,
            F.least(time_ms - prev_other_ms, next_other_ms - time_ms).alias(
                "nearest_ms"
            ),
        )
    )
    reason = (
        F.when(F.isnull(join_key), "no_name")
        .when(time_ms.isNull(), "no_time")
        .when(F.isnull("nearest_ms"), "no_partner")
        .when(F.col("nearest_ms") < size_ms, "window_edge")
        .otherwise("too_far")
    )
    unmatched = joinable_unmatched.unionByName(
        records.filter(~is_joinable), allowMissingColumns=True
    )
    return unmatched.select(
        "side", order, join_key, reason.alias("reason"), "nearest_ms"
    )


def _prepare_join_side(
    df: DataFrame, side: str, keys: Sequence[str], time: str, size_ms: int
) -> DataFrame:
    time_type = df.schema[time].dataType if time in df.columns else None
    if isinstance(time_type, TimestampNTZType):
        df = df.withColumn(time, as_utc(F.col(time)))
    elif not isinstance(time_type, TimestampType):
        raise ValueError(
            f"the {side} input needs an event-time column {time!r} of type timestamp"
        )
    window = F.window(time, format_interval(size_ms))
    return df.dropna(subset=list(keys)).select(
        *keys, window, F.struct(*df.columns).alias(side)
    )


def _project_pairs(
    pairs: DataFrame, keys: Sequence[str], pair_fn: PairFunction | None
) -> DataFrame:
    record_cols = F.col("left"), F.col("right")
    return pairs.select(
        *keys,
        F.unix_millis("window.start").alias(WINDOW_START),
        F.unix_millis("window.end").alias(WINDOW_END),
        *(pair_fn(*record_cols) if pair_fn else record_cols),
    )


def _merge_summary_state(
    batch_summaries: DataFrame,
    join_keys: Sequence[str],
    summary_keys: Sequence[str],
    state: State,
) -> DataFrame:
    """Union new and saved summaries for the batch's keys and windows, and upsert their merge."""
    combined = batch_summaries = state.keep(batch_summaries)
    saved_summaries = state.load_keys_of(
        batch_summaries.select(*join_keys), summary_keys
    )
    if saved_summaries is not None:
        combined = batch_summaries.unionByName(
            saved_summaries, allowMissingColumns=True
        )
    merge_aggs = (
        merge_fn(name).alias(name) for name, merge_fn in _SUMMARY_MERGES.items()
    )
    state.upsert(combined.groupBy(*summary_keys).agg(*merge_aggs), summary_keys)
    return combined
