"""File sinks that write each micro-batch atomically and exactly once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemill.folders import Folder, OwnedFolder

_BATCH_COLUMN = "micro_batch"


def write_atomic(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> OwnedFolder:
    """Atomically write ``df`` as Parquet to a folder that must not already exist.

    Files are written to a hidden staging folder that is then renamed. Like Spark's streaming
    checkpoints, this requires a file system with atomic renames.
    """
    target = OwnedFolder(df.sparkSession, path)
    staging = target.draft()
    df.write.partitionBy(*partition_by).parquet(staging.path)
    staging.move_to(target)
    return target


def write_if_absent(
    df: DataFrame, target: Folder, partition_by: Sequence[str] = ()
) -> OwnedFolder | None:
    """Call :func:`write_atomic`, or return None if ``target`` exists, as on a batch retry."""
    if not target.exists():
        return write_atomic(df, target.path, partition_by)
    # An upstream aggregation commits its state only after all of its rows have been consumed.
    df.write.format("noop").mode("append").save()
    return None


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Idempotently append one micro-batch to an output folder."""
    write_if_absent(df, Folder(df.sparkSession, f"{path}/{_BATCH_COLUMN}={batch_id}"))


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read all micro-batches appended to a job's output folder."""
    return spark.read.parquet(path).drop(_BATCH_COLUMN)
