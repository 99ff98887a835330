"""Jobs over a stream of text lines, windowed by ingestion time (``received_at``)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.clock import MINUTE_MS, SECOND_MS, format_interval
from tidemill.functions.numbers import truncating_divide
from tidemill.operators.records import tokenize, tokenize_with_weights
from tidemill.operators.sketches import build_distinct_sketches
from tidemill.operators.windows import (
    WINDOW_START,
    aggregate_windows,
    count_and_total,
    top_n_per_group,
)
from tidemill.plans.scan import Fold, count, max_fold, least, total
from tidemill.sources.captured import read_stream
from tidemill.streaming.batches import MicroBatchContext, start_foreach_batch
from tidemill.streaming.run import (
    LIVE,
    RunningJob,
    Trigger,
    start_parquet_sinks,
    with_end_marker,
    with_wall_clock,
)
from tidemill.streaming.windows import (
    TimeProgress,
    FiringWindows,
    advance_watermark,
    with_job_watermark,
)

_TIME_COLUMN = "received_at"
_ORDER_COLUMNS = ["seq", "pos"]


def word_window_aggregates(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    seed: int = 42,
    weight_bound: int = 10,
    size_ms: int = 10 * SECOND_MS,
    delay_ms: int = 0,
    trigger: Trigger = LIVE,
) -> RunningJob:
    """Assign each token a random weight and aggregate the weights per word and window.

    Writes every token and weight to ``pairs``. When a window closes, writes each word's sum,
    means, minimum, maximum and lowest-weight occurrence to ``windows``.
    """
    windows = FiringWindows(["token"], _TIME_COLUMN, size_ms, every_ms=size_ms)

    def process_batch(batch: MicroBatchContext) -> None:
        watermark = advance_watermark(batch, batch.rows, _TIME_COLUMN, delay_ms)
        words = batch.keep(
            tokenize_with_weights(batch.rows, seed, weight_bound, keep_empty=True)
        )
        closed_windows = windows.fire(
            batch, watermark, words, _count_and_sum_aggregates() | _min_max_aggregates()
        )
        batch.append(words, f"{output}/pairs")
        batch.append(
            _with_means(closed_windows).drop("fire_ms", "is_final"), f"{output}/windows"
        )

    lines = read_stream(spark, source, "text_lines", trigger.max_bytes)
    return start_foreach_batch(
        with_end_marker(lines, checkpoint, trigger), process_batch, checkpoint, trigger
    )


def word_early_sums(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    seed: int = 42,
    weight_bound: int = 50,
    size_ms: int = 10 * SECOND_MS,
    fire_every_ms: int = 5 * SECOND_MS,
    keep_last: int = 3,
    delay_ms: int = 0,
    trigger: Trigger = LIVE,
) -> RunningJob:
    """Assign each token a weight and sum the weights per word and window, with early firings.

    Writes every token and weight to ``pairs``, and partial sums to ``early_sums`` as soon as the
    watermark passes a firing time. When the window closes, writes each word's final sum and the
    product of its last ``keep_last`` weights to ``windows``.
    """
    windows = FiringWindows(["token"], _TIME_COLUMN, size_ms, fire_every_ms)

    def process_batch(batch: MicroBatchContext) -> None:
        watermark = advance_watermark(batch, batch.rows, _TIME_COLUMN, delay_ms)
        words = batch.keep(
            tokenize_with_weights(batch.rows, seed, weight_bound, keep_empty=True)
        )
        sums = windows.fire(batch, watermark, words, _count_and_sum_aggregates())
        _write_firings(batch, windows, watermark, words, sums, keep_last, output)

    lines = read_stream(spark, source, "text_lines", trigger.max_bytes)
    return start_foreach_batch(
        with_end_marker(lines, checkpoint, trigger), process_batch, checkpoint, trigger
    )


def wall_clock_word_windows(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    seed: int = 42,
    weight_bound: int = 10,
    size_ms: int = 10 * SECOND_MS,
    fire_every_ms: int = 5 * SECOND_MS,
    keep_last: int = 3,
    trigger: Trigger = LIVE,
) -> RunningJob:
    """Fire and close word windows on processing time, even when no lines arrive.

    Writes every timestamped token and weight to ``pairs``. At the first trigger after a firing
    time, writes partial results to ``early_sums``. At the first trigger after the window ends,
    writes each word's statistics, lowest-weight occurrence and product of its last ``keep_last``
    weights to ``windows``, marked ``is_final``, and evicts the window's state.
    """
    windows = FiringWindows(["token"], _TIME_COLUMN, size_ms, fire_every_ms)

    def process_batch(batch: MicroBatchContext) -> None:
        # Lines are never late in processing time, so the previous clock value does not matter.
        time_progress = TimeProgress(batch.wall_clock_ms, batch.wall_clock_ms)
        if windows.is_idle(batch, time_progress):
            return
        words = batch.keep(
            tokenize_with_weights(
                batch.stamped(_TIME_COLUMN), seed, weight_bound, keep_empty=True
            )
        )
        results = _with_means(
            windows.fire(
                batch,
                time_progress,
                words,
                _count_and_sum_aggregates() | _min_max_aggregates(),
            )
        )
        _write_firings(batch, windows, time_progress, words, results, keep_last, output)

    lines = read_stream(spark, source, "text_lines", trigger.max_bytes)
    return start_foreach_batch(
        with_wall_clock(lines), process_batch, checkpoint, trigger
    )


def sliding_word_counts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    size_ms: int = 15 * SECOND_MS,
    slide_ms: int = 5 * SECOND_MS,
    delay_ms: int = 0,
    trigger: Trigger = LIVE,
) -> RunningJob:
    """Count words in sliding windows, and write each window to ``counts`` when it closes."""
    words = _read_watermarked_words(spark, source, delay_ms, checkpoint, trigger)
    count_expr = F.count("*").alias("n")
    counts = aggregate_windows(
        words, ["token"], _TIME_COLUMN, size_ms, count_expr, slide_ms=slide_ms
    )
    return start_parquet_sinks({"counts": counts}, output, checkpoint, trigger)


def top_words(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    places: int = 5,
    size_ms: int = 10 * SECOND_MS,
    delay_ms: int = 0,
    trigger: Trigger = LIVE,
) -> RunningJob:
    """Write the most frequent words of each window to ``rankings`` when it closes."""

    def process_batch(batch: MicroBatchContext) -> None:
        # The aggregation emits all counts for a window in the same micro-batch.
        sort_order = [F.desc("n"), F.asc("token")]
        rankings = top_n_per_group(batch.rows, [WINDOW_START], sort_order, places)
        batch.append(rankings, f"{output}/rankings")

    words = _read_watermarked_words(spark, source, delay_ms, checkpoint, trigger)
    counts = aggregate_windows(
        words, ["token"], _TIME_COLUMN, size_ms, F.count("*").alias("n")
    )
    return start_foreach_batch(counts, process_batch, checkpoint, trigger)


def vocabulary_sketches(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    size_ms: int = MINUTE_MS,
    delay_ms: int = 0,
    trigger: Trigger = LIVE,
) -> RunningJob:
    """Write a fixed-size sketch of each window's distinct words to ``sketches``.

    The sketches can be merged to estimate distinct counts over longer periods.
    """
    words = _read_watermarked_words(spark, source, delay_ms, checkpoint, trigger)
    sketches = build_distinct_sketches(words, _TIME_COLUMN, "token", size_ms)
    return start_parquet_sinks({"sketches": sketches}, output, checkpoint, trigger)


def wall_clock_word_sums(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    seed: int = 42,
    weight_bound: int = 50,
    size_ms: int = 10 * SECOND_MS,
    trigger: Trigger = LIVE,
) -> RunningJob:
    """Sum word weights in processing-time windows, firing at every trigger.

    Each firing appends the updated sums to ``firings``. A word's last firing in a window is its
    final result; use :func:`wall_clock_word_windows` to have final results flagged explicitly.
    """

    def process_batch(batch: MicroBatchContext) -> None:
        batch.append(batch.rows, f"{output}/firings")

    lines = read_stream(spark, source, "text_lines", trigger.max_bytes)
    timestamped_lines = lines.withColumn(
        _TIME_COLUMN, F.current_timestamp()
    ).withWatermark(_TIME_COLUMN, format_interval(0))
    words = tokenize_with_weights(timestamped_lines, seed, weight_bound)
    aggregates = [
        F.unix_millis(F.max(_TIME_COLUMN)).alias("fire_ms"),
        *count_and_total(words, "weight"),
    ]
    sums = aggregate_windows(words, ["token"], _TIME_COLUMN, size_ms, *aggregates)
    return start_foreach_batch(
        sums, process_batch, checkpoint, trigger, output_mode="update"
    )


def _count_and_sum_aggregates() -> dict[str, Fold]:
    return {"n": count(), "total": total(F.col("weight"))}


def _min_max_aggregates() -> dict[str, Fold]:
    return {
        "highest": max_fold(F.col("weight")),
        "lightest": least(F.struct("weight", *_ORDER_COLUMNS)),
    }


def _with_means(firings: DataFrame) -> DataFrame:
    mean_columns = {
        "mean": F.expr("total / n"),
        "mean_int": truncating_divide(F.col("total"), F.col("n")),
    }
    return firings.withColumns({"lowest": F.col("lightest.weight"), **mean_columns})


def _write_firings(
    batch: MicroBatchContext,
    windows: FiringWindows,
    time_progress: TimeProgress,
    words: DataFrame,
    firings: DataFrame,
    keep_last: int,
    output: str,
) -> None:
    closed_windows = windows.add_last_product(
        batch,
        time_progress,
        words,
        firings.filter("is_final"),
        order=_ORDER_COLUMNS,
        value="weight",
        n=keep_last,
    )
    batch.append(words, f"{output}/pairs")
    batch.append(firings.filter("NOT is_final"), f"{output}/early_sums")
    batch.append(closed_windows, f"{output}/windows")


def _read_watermarked_words(
    spark: SparkSession, source: str, delay_ms: int, checkpoint: str, trigger: Trigger
) -> DataFrame:
    lines = read_stream(spark, source, "text_lines", trigger.max_bytes)
    return tokenize(
        with_job_watermark(lines, _TIME_COLUMN, delay_ms, checkpoint, trigger)
    )
