"""Partitioning of pairwise comparisons within large groups across tasks.

A group that fits in one block is a single tile. Larger groups are hash-partitioned into blocks, and
each tile compares a pair of blocks. Large groups usually come from a cluster of near-duplicates, so
each is first assigned a centre. Members close to it form the *core* and need no comparison with
each other, so two core blocks are never paired. The cost of a tight cluster is therefore linear in
its size rather than quadratic.

In other large groups, each block is replicated to many tiles. The tiles are shuffled in several
*passes*, so the replicas on disk at any time take about as much space as the groups themselves.
"""

from collections.abc import Callable, Iterator
from contextlib import closing
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.batches import Columns, map_groups
from tidemill.llm.steps import Steps

# With fewer blocks, a pass would save little disk space and leave CPU cores idle.
_MIN_PASS_BLOCKS = 128


class Tiling(NamedTuple):
    """Rows tagged with their ``block`` and replicated per tile (``low``, ``high``), plus ``core``.

    Each tile is fully contained in one of the ``passes``.
    """

    passes: list[DataFrame]
    core: DataFrame | None


def count_passes(n_blocks: float, capacity: float) -> int:
    """Return the number of passes needed to shuffle ``n_blocks`` at ``capacity`` blocks each."""
    return max(1, ceil(n_blocks / max(capacity, _MIN_PASS_BLOCKS)))


def map_slices(
    df: DataFrame,
    key: str,
    n_slices: int,
    func: Callable[[DataFrame, Steps], DataFrame],
    steps: Steps,
) -> DataFrame:
    """Split ``df`` by hash of ``key``, apply ``func`` to each slice and union the stored results.

    Each slice's intermediate tables are deleted once its result is stored.
    """

    def iter_results() -> Iterator[DataFrame]:
        for i in range(n_slices):
            with Steps() as slice_steps:
                yield func(
                    df.filter(F.pmod(F.xxhash64(key), F.lit(n_slices)) == i),
                    slice_steps,
                )

    with closing(iter_results()) as results:
        return steps.store_each(results)


def cut_into_tiles(
    df: DataFrame,
    key: str,
    member_column: str,
    weight: Column,
    find_centre: Callable[[pa.RecordBatch], bytes],
    is_close: Column,
    steps: Steps,
    *core_aggs: Column,
) -> Tiling:
    """Split each ``key`` group into tiles. ``weight`` is the fraction of a block a member fills.

    ``find_centre`` receives one block of each large group, and ``is_close`` may reference its
    result as the ``centre`` column. Core rows include the aggregates ``core_aggs``, which may
    reference ``is_core``. If no group exceeds one block, the returned ``core`` is None.
    """

    def assign_block(n_blocks: Column) -> Column:
        return F.pmod(F.xxhash64(member_column), n_blocks)

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, weight).otherwise(0)))

    df = steps.store(df)
    single_tile = dict.fromkeys(["block", "low", "high"], F.lit(0).cast("bigint"))
    group_sizes = df.groupBy(key).agg(count_blocks(F.lit(True)).alias("n_blocks"))
    large_groups = steps.store(group_sizes.filter("n_blocks > 1"))
    if large_groups.isEmpty():
        return Tiling([df.withColumns(single_tile)], None)

    with_sizes = steps.store(df.join(large_groups.hint("merge"), key, "left"))
    steps.discard(df)
    large_group_rows = with_sizes.filter(F.isnotnull("n_blocks"))

    def compute_centres(
        blocks: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[Columns]:
        yield blocks[key].take(bounds[:-1]), [
            find_centre(blocks[a:b]) for a, b in pairwise(bounds)
        ]

    first_blocks = large_group_rows.filter(assign_block(F.col("n_blocks")) == 0)
    centres = map_groups(
        first_blocks, [key], [], compute_centres, f"{key} bigint, centre binary"
    )
    with_core_flag = steps.store(
        steps.join_back(large_group_rows, centres, key, "left").select(
            *df.columns, is_close.alias("is_core")
        )
    )
    is_core = F.col("is_core")
    n_outer = F.col("n_outer")
    n_core = F.col("n_core")
    block_counts = count_blocks(~is_core).alias("n_outer"), count_blocks(is_core).alias(
        "n_core"
    )
    summary = steps.store(with_core_flag.groupBy(key).agg(*block_counts, *core_aggs))
    with_counts = steps.store(with_core_flag.join(summary.hint("merge"), key))
    steps.discard(with_core_flag)
    n_tiles = F.when(is_core, n_outer).otherwise(n_outer + n_core)
    block = F.when(is_core, n_outer + assign_block(n_core)).otherwise(
        assign_block(n_outer)
    )
    tiles = (
        with_counts.withColumn("block", block)
        .withColumn(
            "other", F.explode(F.when(n_tiles > 0, F.sequence(F.lit(0), n_tiles - 1)))
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(*df.columns, *single_tile)
    )
    n_replicas = F.sum(n_outer * (n_outer + 2 * n_core))
    n_passes = count_passes(*summary.agg(n_replicas, F.sum(n_outer + n_core)).first())
    pass_index = F.pmod(F.xxhash64(key, "low", "high"), F.lit(n_passes))
    first_pass, *later_passes = (tiles.filter(pass_index == i) for i in range(n_passes))
    small_group_rows = (
        with_sizes.filter(F.isnull("n_blocks"))
        .select(*df.columns)
        .withColumns(single_tile)
    )
    return Tiling(
        [small_group_rows.union(first_pass), *later_passes], with_counts.filter(is_core)
    )
