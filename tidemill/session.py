"""Spark session defaults and tidemill configuration settings."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

MIN_HOT_KEY_ROWS = "spark.tidemill.minHotKeyRows"
MIN_TILE_ROWS = "spark.tidemill.minTileRows"
MAX_BROADCAST_BYTES = "spark.tidemill.maxBroadcastBytes"
BUCKET_BYTES = "spark.tidemill.bucketBytes"
MIN_REPLAY_CHUNKS = "spark.tidemill.minDeliveries"

_DEFAULTS = {
    MIN_HOT_KEY_ROWS: 1_024,
    MIN_TILE_ROWS: 8_192,
    MAX_BROADCAST_BYTES: 64 * 2**20,
    BUCKET_BYTES: 16 * 2**20,
    MIN_REPLAY_CHUNKS: 2,
}
_DEFAULTS_LOCK = threading.Lock()


def get_setting(spark: SparkSession, key: str) -> int:
    """Return a tidemill setting from the session config, falling back to its default."""
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def defaults(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Apply config ``values`` within a ``with`` block, skipping keys the user has already set."""
    with _DEFAULTS_LOCK:
        unset_keys = [key for key in values if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, values[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def session_builder(app_name: str = "tidemill") -> SparkSession.Builder:
    """Return a builder with the CLI's settings. The library also works with any other session."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A micro-batch uses more generated classes than Spark's codegen cache holds by default.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
    )
