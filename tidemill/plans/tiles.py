"""Skew join that spreads the output of a hot join key across multiple tasks.

The output for a join key is the cross product of its left and right rows. Hot keys are salted in
two dimensions to form a grid of tiles: each row is hashed to one salt bucket (band) on its own side
and replicated to every band of the other side, so each pair is produced in exactly one tile.
Adaptive query execution cannot handle this skew, since it only sees the size of a join's input and
not that of its output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.session import MIN_TILE_ROWS, get_setting, get_shuffle_partitions

_BANDS = ["left_bands", "right_bands"]
_SAMPLES_PER_TILE = 256
_TILES_PER_PARTITION = 8


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames, salting hot keys to split them into tiles."""
    grid_sizes_df = _estimate_grid_sizes(left, right, on)
    # Collect the grid sizes once so that both sides and any retried tasks use the same values.
    grid_sizes_arrow = grid_sizes_df.toArrow()
    if not grid_sizes_arrow.num_rows:
        return left.join(right, list(on))
    grids = F.broadcast(
        left.sparkSession.createDataFrame(grid_sizes_arrow, grid_sizes_df.schema)
    )

    def add_salt(df: DataFrame, own_col: str, other_col: str) -> DataFrame:
        # Hashing the partition ID spreads duplicate rows across bands and is stable on retry.
        own_band = F.pmod(F.hash(*df.columns, F.spark_partition_id()), own_col)
        all_bands = F.explode(F.sequence(F.lit(0), F.col(other_col) - 1))
        joined = df.join(grids, F.xxhash64(*on) == F.col("_group"), "left").drop(
            "_group"
        )
        return (
            joined.fillna(1, _BANDS)
            .withColumn(own_col, own_band)
            .withColumn(other_col, all_bands)
        )

    left = add_salt(left, *_BANDS)
    right = add_salt(right, *reversed(_BANDS))
    # Force a shuffle even if one side is small, so that tiles go to different tasks. An explicit
    # partition count stops Spark from coalescing the partitions based on their small input size.
    salted_keys = [*on, *_BANDS]
    num_partitions = get_shuffle_partitions(left.sparkSession)
    left = left.repartition(num_partitions, *salted_keys)
    right = right.repartition(num_partitions, *salted_keys)
    return left.join(right.hint("merge"), salted_keys).drop(*_BANDS)


def _estimate_grid_sizes(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Estimate from a sample how many bands each hot key needs on each side.

    A key's cost is its input row count plus its output row count. A key is hot if its cost exceeds
    a fixed fraction of the average cost per shuffle partition, so the number of grids does not grow
    with the data. Keys are identified by hash; a collision only causes another key to be tiled too.
    """
    spark = left.sparkSession
    min_tile_rows = get_setting(spark, MIN_TILE_ROWS)
    fraction = min(1.0, _SAMPLES_PER_TILE / min_tile_rows)

    def sample_key_hashes(df: DataFrame, is_left: bool) -> DataFrame:
        sample = df.sample(fraction, seed=int(is_left))
        return sample.select(
            F.xxhash64(*on).alias("_group"), F.lit(is_left).alias("_is_left")
        )

    key_counts = (
        sample_key_hashes(left, True)
        .union(sample_key_hashes(right, False))
        .groupBy("_group")
        .agg(
            (F.count_if("_is_left") / fraction).alias("_left"),
            (F.count_if(~F.col("_is_left")) / fraction).alias("_right"),
        )
    )
    cost = F.expr("_left * _right + _left + _right")
    target_cost = key_counts.agg(F.sum(cost)).scalar() / (
        _TILES_PER_PARTITION * get_shuffle_partitions(spark)
    )
    num_tiles = F.ceil(cost / F.greatest(target_cost, F.lit(min_tile_rows)))
    # Keep tiles as square as possible to minimize row replication.
    left_bands = (
        "greatest(1, least(_tiles, round(sqrt(_tiles * _left / greatest(_right, 1)))))"
    )
    return (
        key_counts.withColumn("_tiles", num_tiles)
        .filter("_tiles > 1")
        .withColumn("left_bands", F.expr(left_bands).cast("int"))
        .select(
            "_group",
            "left_bands",
            F.expr("int(ceil(_tiles / left_bands)) AS right_bands"),
        )
    )
