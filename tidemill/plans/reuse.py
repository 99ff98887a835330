"""Helpers for materializing intermediate results and for broadcast and null-safe joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.folders import create_scratch_folder
from tidemill.session import MAX_BROADCAST_BYTES, get_setting

_ROW_OVERHEAD_BYTES = 64


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared scratch folder and read it back.

    This truncates the lineage in a way that survives executor loss, and later passes read only the
    columns they need.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "table") / "rows"
    rows.write.parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the size limit; larger inputs use a shuffle join.

    Estimating the size scans ``df``, so it should be materialized or cached.
    """
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    size_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return (
        F.broadcast(df)
        if size_bytes <= get_setting(df.sparkSession, MAX_BROADCAST_BYTES)
        else df
    )


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner or left join, keeping one copy of the join keys."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
