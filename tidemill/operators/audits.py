"""Audits of an ingested topic, reported as one row per partition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.operators.records import BAD_AMOUNT, OK
from tidemill.plans.reuse import broadcast_if_small, materialize
from tidemill.plans.scan import max_fold, scan
from tidemill.sources.topic import POSITION


def offset_audit(records: DataFrame) -> DataFrame:
    """Report redelivered records and offset gaps for each partition."""
    offset_counts = materialize(
        records.groupBy(*POSITION).agg(F.count("*").alias("copies"))
    )
    offset = F.col("msg_offset")
    gap = (
        max_fold(offset)
        .before()
        .then(lambda prev: F.coalesce(offset - prev - 1, F.lit(0)))
    )
    return (
        scan(offset_counts, ["partition_no"], ["msg_offset"], {"gap": gap})
        .groupBy("partition_no")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.count("*").alias("n_records"),
            F.count_if(F.col("copies") > 1).alias("n_redelivered"),
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            F.count_if(F.col("gap") > 0).alias("n_gaps"),
            F.sum("gap").alias("n_missing"),
            F.max("gap").alias("longest_gap"),
        )
    )


def partition_lag(records: DataFrame) -> DataFrame:
    """Compute consumer lag per partition from each record's ``has_read`` flag.

    ``behind_ms`` is the time from the oldest to the newest of the ``n_unread`` records.
    """
    unread_ms = F.when(~F.col("has_read"), F.unix_millis("appended_at"))
    return records.groupBy("partition_no").agg(
        F.max(F.when(F.col("has_read"), F.col("msg_offset"))).alias("read_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count_if(~F.col("has_read")).alias("n_unread"),
        F.coalesce(F.max(unread_ms) - F.min(unread_ms), F.lit(0)).alias("behind_ms"),
    )


def first_fatal_offsets(classified_df: DataFrame) -> DataFrame:
    """Return the first offset with a bad amount in each affected partition, as ``stop_offset``."""
    fatal_df = classified_df.filter(F.col("status") == BAD_AMOUNT)
    return fatal_df.groupBy("partition_no").agg(
        F.min("msg_offset").alias("stop_offset")
    )


def mark_blocked(df: DataFrame, stop_offsets: DataFrame) -> DataFrame:
    """Add the partition's ``stop_offset`` and flag the records after it as ``is_blocked``."""
    is_blocked = F.coalesce(F.col("msg_offset") > F.col("stop_offset"), F.lit(False))
    joined_df = df.join(broadcast_if_small(stop_offsets), "partition_no", "left")
    return joined_df.withColumn("is_blocked", is_blocked)


def strict_stop_points(classified_df: DataFrame) -> DataFrame:
    """Report loaded and blocked records per partition for a load that fails on a bad amount."""
    records = materialize(
        classified_df.select(*POSITION, "status", "amount").distinct()
    )
    is_valid = F.col("status") == OK
    is_loaded = is_valid & ~F.col("is_blocked")
    return (
        mark_blocked(records, first_fatal_offsets(records))
        .groupBy("partition_no", "stop_offset")
        .agg(
            F.count_if(F.col("status") == BAD_AMOUNT).alias("n_fatal"),
            F.count_if(is_loaded).alias("n_before"),
            F.sum(F.when(is_loaded, F.col("amount")).otherwise(0)).alias(
                "amount_before"
            ),
            F.count_if(is_valid & F.col("is_blocked")).alias("n_blocked"),
        )
    )
