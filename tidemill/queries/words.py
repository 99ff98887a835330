"""Token queries over stored documents and streamed text lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.clock import HOUR_MS, MINUTE_MS, SECOND_MS, window_end
from tidemill.jobs import words as jobs
from tidemill.operators.records import tokenize, tokenize_with_weights
from tidemill.operators.sketches import estimate_distinct
from tidemill.operators.windows import WINDOW_END, WINDOW_START, find_trending_keys
from tidemill.plans.reuse import materialize
from tidemill.sources.captured import read_table_repartitioned
from tidemill.sources.replay import replay_in_arrival_order, replay_in_time_order
from tidemill.streaming.run import Trigger

_WEIGHT_STATISTICS = (
    "n",
    "total AS weight_sum",
    "lowest AS weight_min",
    "highest AS weight_max",
    "mean AS weight_mean",
    "mean_int AS weight_mean_int",
    "lightest.seq AS min_seq",
    "lightest.pos AS min_pos",
)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each token in the documents."""
    tokens_df = tokenize(read_table_repartitioned(spark, data_dir, "documents"), "text")
    return tokens_df.groupBy("token").agg(F.count("*").alias("n"))


def token_random_weights(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Tokenize each line and assign every token a deterministic pseudorandom weight from 0 to 9."""
    lines_df = read_table_repartitioned(spark, data_dir, "text_lines").select(
        "seq", "line"
    )
    return tokenize_with_weights(lines_df, seed, bound=10)


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words whose count in a minute is at least five and at least triple the prior minute's."""
    tokens_df = tokenize(read_table_repartitioned(spark, data_dir, "text_lines"))
    return find_trending_keys(
        tokens_df, ["token"], "received_at", MINUTE_MS, min_count=5, factor=3
    )


def word_window_aggregates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, means, min, max and argmin of each word's weights per ten-second window."""
    replay = replay_in_time_order(spark, data_dir, "text_lines")
    replay.through(jobs.word_window_aggregates)
    return replay.read("windows").selectExpr("token", WINDOW_END, *_WEIGHT_STATISTICS)


def word_trigger_evictor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each word's weight sum every five seconds, and the product of its last three weights."""
    replay = replay_in_time_order(spark, data_dir, "text_lines").through(
        jobs.word_early_sums
    )
    firings_df = replay.read("early_sums").unionByName(replay.read("windows"), True)
    product = F.col("last_product").cast("bigint")
    weight_sum = F.col("total").alias("weight_sum")
    return firings_df.select("token", WINDOW_START, "fire_ms", weight_sum, product)


def stream_sliding_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in fifteen-second windows that slide every five seconds."""
    replay = replay_in_time_order(spark, data_dir, "text_lines")
    return replay.through(jobs.sliding_word_counts).read("counts")


def window_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent words in each ten-second window."""
    replay = replay_in_time_order(spark, data_dir, "text_lines").through(jobs.top_words)
    return replay.read("rankings").select(WINDOW_START, "place", "token", "n")


def approx_window_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words per minute and per hour."""
    replay = replay_in_time_order(spark, data_dir, "text_lines").through(
        jobs.vocabulary_sketches
    )
    return estimate_distinct(replay.read("sketches"), [MINUTE_MS, HOUR_MS]).selectExpr(
        "int(size_ms div 1000) AS window_s",
        WINDOW_START,
        "n AS n_tokens",
        "distinct_estimate",
    )


def stream_wall_clock_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum word weights in ten-second processing-time windows.

    Windows fire every five seconds while lines arrive.
    """
    replay = replay_in_arrival_order(spark, data_dir, "text_lines")
    return replay.live(jobs.wall_clock_word_sums).read("firings")


def quiet_stream_word_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each word to the aggregates of its ten-second processing-time window.

    Windows close while the stream is idle, without needing further input.
    """
    size_ms = 10 * SECOND_MS
    join_keys = ["token", WINDOW_END]
    replay = replay_in_arrival_order(
        spark, data_dir, "text_lines", unused=["received_at"]
    )
    replay.live(
        jobs.wall_clock_word_windows, Trigger(every_ms=SECOND_MS), close_ms=size_ms
    )
    received_ms = F.unix_millis("received_at")
    time_cols = {"stamp_ms": received_ms, WINDOW_END: window_end(received_ms, size_ms)}
    early_sums_df = replay.read("early_sums").select(
        *join_keys, F.col("total").alias("early_sum")
    )
    # Materialize the aggregates so Spark can split skewed join partitions for very common words.
    aggregates_df = materialize(
        replay.read("windows").join(early_sums_df, join_keys, "left")
    )
    token_cols = "seq", "pos", "token", "stamp_ms", "weight", WINDOW_END
    joined_df = (
        replay.read("pairs")
        .withColumns(time_cols)
        .join(aggregates_df, join_keys, "left")
    )
    return joined_df.selectExpr(
        *token_cols,
        *_WEIGHT_STATISTICS,
        "bigint(last_product) AS last_product",
        "early_sum"
    )
