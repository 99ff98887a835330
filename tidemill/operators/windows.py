"""Aggregations per key and time window.

Windows are epoch-aligned and half-open. Null keys form their own group, aggregates ignore null
values, and rows with a null timestamp are dropped. Unless noted, each operator is a standard Spark
aggregation with partial aggregation before the shuffle, and supports both batch DataFrames and
watermarked streams.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions.clock import (
    format_interval,
    get_time_shift_ms,
    format_utc,
    window_start,
)
from tidemill.functions.numbers import (
    Addend,
    checked_product,
    require_positive,
    truncating_divide,
)
from tidemill.plans.reuse import broadcast_if_small, join_on_keys, materialize

WINDOW_START = "window_start_ms"
WINDOW_END = "window_end_ms"


def aggregate_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    size_ms: int,
    *aggregates: Column,
    slide_ms: int | None = None,
) -> DataFrame:
    """Compute ``aggregates`` per key and window, with the window bounds in epoch milliseconds.

    Windows are tumbling by default. With ``slide_ms``, a window starts at every multiple of it.
    """
    shift_ms = get_time_shift_ms(df, time_col)
    window = _spark_window(time_col, size_ms, slide_ms or size_ms, shift_ms)
    aggregated = df.groupBy(*keys, window).agg(*aggregates)
    return aggregated.select(
        *keys,
        (F.unix_millis("window.start") - shift_ms).alias(WINDOW_START),
        (F.unix_millis("window.end") - shift_ms).alias(WINDOW_END),
        *aggregated.columns[len(keys) + 1 :],
    )


def count_and_total(df: DataFrame, value: str) -> list[Column]:
    """Return aggregates for ``n``, the row count, and ``total``, the exact sum of ``value``."""
    return [F.count("*").alias("n"), Addend.of(df, value).total().alias("total")]


def statistics(df: DataFrame, value: str) -> list[Column]:
    """Return aggregates for the counts, sum, minimum, maximum and means of ``value``.

    ``mean`` is a floating-point number, whereas ``mean_int`` is truncated toward zero.
    """
    total = Addend.of(df, value).total()
    n_values = F.count(value)
    return [
        *count_and_total(df, value),
        n_values.alias("n_values"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
        (total / n_values).alias("mean"),
        truncating_divide(total.cast("bigint"), n_values).alias("mean_int"),
    ]


def min_record(value: str, order: Sequence[str], *payload_cols: str) -> Column:
    """Return an aggregate for the record with the minimum ``value``, breaking ties by ``order``."""
    return F.min(F.when(F.isnotnull(value), F.struct(value, *order, *payload_cols)))


def window_sum(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: str,
    size_ms: int,
    slide_ms: int | None = None,
) -> DataFrame:
    """Compute ``n`` and ``total`` per key and tumbling or sliding window."""
    aggregates = count_and_total(df, value)
    return aggregate_windows(
        df, keys, time_col, size_ms, *aggregates, slide_ms=slide_ms
    )


def window_stats(
    df: DataFrame, keys: Sequence[str], time_col: str, value: str, size_ms: int
) -> DataFrame:
    """Compute the :func:`statistics` of ``value`` per key and tumbling window."""
    return aggregate_windows(df, keys, time_col, size_ms, *statistics(df, value))


def window_min_record(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order: Sequence[str],
    value: str,
    size_ms: int,
) -> DataFrame:
    """Return the full row with the minimum non-null ``value`` per key and tumbling window."""
    payload_cols = [name for name in df.columns if name not in (*keys, *order, value)]
    min_agg = min_record(value, order, *payload_cols).alias("_least")
    windows = aggregate_windows(
        df.filter(F.isnotnull(value)), keys, time_col, size_ms, min_agg
    )
    return windows.select(*keys, WINDOW_START, WINDOW_END, "_least.*")


def early_firing_sum(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: str,
    size_ms: int,
    every_ms: int,
) -> DataFrame:
    """Compute cumulative sums per key and tumbling window, firing every ``every_ms``.

    The firing at ``fire_ms`` covers the window's rows strictly before that time. Firings
    accumulate, so a key fires again even without new rows, and the one marked ``is_final`` holds
    the full window sum. On a stream, each firing is emitted when the watermark reaches it.
    """
    if every_ms < 1 or size_ms % every_ms:
        raise ValueError(f"a window of {size_ms} ms cannot fire every {every_ms} ms")
    # A row's firing times are the ends of its sliding windows that end within its tumbling window.
    shift_ms = get_time_shift_ms(df, time_col)
    tumbling_start = window_start(F.unix_millis(time_col) - shift_ms, size_ms)
    firings = df.withColumn(
        "_firing", _spark_window(time_col, size_ms, every_ms, shift_ms)
    )
    firings = firings.filter(
        F.unix_millis("_firing.start") - shift_ms <= tumbling_start
    )
    fire_ms = F.unix_millis("_firing.end") - shift_ms
    return (
        firings.groupBy(*keys, "_firing")
        .agg(*count_and_total(df, value))
        .select(
            *keys,
            window_start(fire_ms - 1, size_ms).alias(WINDOW_START),
            fire_ms.alias("fire_ms"),
            (fire_ms % size_ms == 0).alias("is_final"),
            "n",
            "total",
        )
    )


def with_window_start(df: DataFrame, time_col: str, size_ms: int) -> DataFrame:
    """Add each row's tumbling window start, dropping rows with a null ``time_col``."""
    start = window_start(F.unix_millis(time_col), size_ms)
    return df.filter(F.isnotnull(time_col)).withColumn(WINDOW_START, start)


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with their 1-based rank in ``place``. Batch only.

    Spark limits every group to ``n`` rows in each task before the shuffle.
    """
    require_positive(n=n)
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def product_by_rank(value: str, n: int) -> Column:
    """Aggregate the values from :func:`top_n_per_group` into an exact product, ``last_product``."""
    factors = [F.max(F.when(F.col("place") == i + 1, F.col(value))) for i in range(n)]
    return F.when(F.count(value) > 0, checked_product(factors)).alias("last_product")


def last_n_product(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order: Sequence[str],
    value: str,
    size_ms: int,
    n: int,
    pre_eviction_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Multiply the values of the last ``n`` rows per key and window, evicting the other rows.

    Returns ``n_kept``, ``n_evicted`` and ``last_product``, an exact 38-digit number. A row with a
    null value counts toward ``n`` but is not multiplied. ``pre_eviction_aggs`` are additional
    aggregates of ``value`` over the whole window. Supports batch input and closed stream windows.
    """
    # Wrapping the keys in a struct makes the join null-safe. The leading hash makes sorting cheap.
    window_key = F.struct(*keys, WINDOW_START)
    group_cols = {"_hash": F.xxhash64(window_key), "_window": window_key}
    windowed = with_window_start(df, time_col, size_ms).withColumns(group_cols)

    products = (
        top_n_per_group(windowed, list(group_cols), [F.desc(name) for name in order], n)
        .groupBy(*group_cols)
        .agg(F.max("place").alias("n_kept"), product_by_rank(value, n))
    )
    n_evicted = F.greatest(F.count("*") - n, F.lit(0)).alias("n_evicted")
    window_totals = windowed.groupBy(*group_cols).agg(n_evicted, *pre_eviction_aggs)
    end = (F.col("_window")[WINDOW_START] + size_ms).alias(WINDOW_END)
    return (
        products.join(window_totals, list(group_cols), "left")
        .select("_window.*", end, "*")
        .drop(*group_cols)
    )


def aggregate_event_spans(
    events: DataFrame, keys: Sequence[str], time_ms: str, size_ms: int
) -> DataFrame:
    """Compute ``n``, ``first_ms`` and ``last_ms`` per key and window from epoch milliseconds."""
    start = window_start(F.col(time_ms), size_ms).alias(WINDOW_START)
    return events.groupBy(*keys, start).agg(
        F.count("*").alias("n"),
        F.min(time_ms).alias("first_ms"),
        F.max(time_ms).alias("last_ms"),
    )


def merge_event_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial :func:`aggregate_event_spans` results into one row per key and window."""
    return spans.groupBy(*keys, WINDOW_START).agg(
        F.sum("n").alias("n"),
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
    )


def format_event_spans(
    spans: DataFrame, keys: Sequence[str], size_ms: int
) -> DataFrame:
    """Format the event times and window bounds of :func:`aggregate_event_spans` as UTC strings."""
    return spans.select(
        *keys,
        "n",
        format_utc(F.col("first_ms")).alias("first_time"),
        format_utc(F.col("last_ms")).alias("last_time"),
        format_utc(F.col(WINDOW_START)).alias("window_start"),
        format_utc(F.col(WINDOW_START) + size_ms).alias("window_end"),
    )


def window_rollup(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: str,
    sizes_ms: Sequence[int],
) -> DataFrame:
    """Compute statistics for several window sizes, each a multiple of the previous. Batch only.

    Rows are aggregated once at the finest granularity, and every level is rolled up from that
    result, so the levels are consistent. The ``size_ms`` column identifies the level.
    """
    if any(longer % shorter for shorter, longer in pairwise(sizes_ms)):
        raise ValueError(
            f"each window size must be a multiple of the one before: {sizes_ms}"
        )
    addend = Addend.of(df, value)
    base_windows = (
        with_window_start(df, time_col, sizes_ms[0])
        .groupBy(*keys, WINDOW_START)
        .agg(
            F.count(value).alias("n_values"),
            F.sum(addend.value).alias("total"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
        )
    )
    start = F.col(WINDOW_START) - F.pmod(WINDOW_START, "size_ms")
    return (
        base_windows.withColumn("size_ms", F.explode(F.lit(list(sizes_ms))))
        .groupBy(*keys, "size_ms", start.alias(WINDOW_START))
        .agg(
            F.sum("n_values").alias("n_values"),
            addend.narrow(F.sum("total")).alias("total"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )
        .withColumn("mean", F.col("total") / F.col("n_values"))
    )


def find_trending_keys(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    size_ms: int,
    min_count: int,
    factor: int,
) -> DataFrame:
    """Return keys whose count ``n`` is at least ``factor`` times that of the previous window.

    Counts below ``min_count`` are ignored. ``window_share`` is the key's fraction of the rows in
    its window. Batch only.
    """
    counts = materialize(
        with_window_start(df, time_col, size_ms)
        .groupBy(*keys, WINDOW_START)
        .agg(F.count("*").alias("n"))
    )
    prev_counts = counts.select(
        *keys,
        (F.col(WINDOW_START) + size_ms).alias(WINDOW_START),
        F.col("n").alias("n_before"),
    )
    window_totals = counts.groupBy(WINDOW_START).agg(F.sum("n").alias("_size"))
    return (
        join_on_keys(
            counts.filter(F.col("n") >= min_count),
            prev_counts,
            [*keys, WINDOW_START],
            "left",
        )
        .fillna(0, ["n_before"])
        .filter(F.col("n") >= factor * F.col("n_before"))
        .join(broadcast_if_small(window_totals), WINDOW_START)
        .select(
            *keys, WINDOW_START, "n", "n_before", F.expr("n / _size AS window_share")
        )
    )


def _spark_window(time_col: str, size_ms: int, slide_ms: int, shift_ms: int) -> Column:
    """Build a window expression that is epoch-aligned after subtracting ``shift_ms``."""
    require_positive(size_ms=size_ms, slide_ms=slide_ms)
    return F.window(
        time_col,
        format_interval(size_ms),
        format_interval(slide_ms),
        format_interval(shift_ms % slide_ms),
    )
