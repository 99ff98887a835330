"""Range partitioning of hot keys into contiguous slices.

``Window.partitionBy(key).orderBy(seq)`` sorts all rows of a key in one task. Partitioning by key
*and slice* instead spreads a hot key across the cluster; the small amount of state shared between
slices is propagated separately. Keys that are not hot are left unsplit.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemill.session import MIN_HOT_KEY_ROWS, get_setting, get_shuffle_partitions

SLICE = "_slice"
IS_SPLIT = "_is_split"
_IS_SPLIT_COPY = "_is_split_copy"

# Limits the size of the split point table and of any table with one row per hot key slice.
MAX_SLICES = 262_144
# The hot key threshold is a quarter of a shuffle partition, and a slice is a quarter of that.
_HOT_KEYS_PER_PARTITION = 4
_SLICES_PER_HOT_KEY = 4
_SAMPLES_PER_SLICE = 12


class HotKeySlices:
    """Split points for the hot keys of ``df``, estimated from a sample.

    Sampling only affects how work is partitioned, never the result. The split points are collected
    once into a local table of at most roughly ``MAX_SLICES`` entries, so a retried task assigns
    every row to the same slice as before.

    Without ``keys`` the whole DataFrame is one sequence. Rows with a null ``order`` sort first.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.keys = list(keys)
        self.order = list(order)
        self._cuts: DataFrame | None = None
        self._most_cuts = 0

        spark = df.sparkSession
        row_count = df.count()
        max_hot_keys = min(
            _HOT_KEYS_PER_PARTITION * get_shuffle_partitions(spark),
            MAX_SLICES // _SLICES_PER_HOT_KEY,
        )
        hot_key_threshold = max(
            get_setting(spark, MIN_HOT_KEY_ROWS), row_count / max_hot_keys
        )
        if row_count > hot_key_threshold:
            self._find_cuts(df, math.ceil(hot_key_threshold / _SLICES_PER_HOT_KEY))

    @property
    def any_split(self) -> bool:
        """Whether at least one key has more than one slice."""
        return self._cuts is not None

    @property
    def most_per_key(self) -> int:
        """The maximum number of slices for any key."""
        return self._most_cuts + 1

    @property
    def group(self) -> list[str]:
        """The columns that identify a slice in the result of :meth:`assign`."""
        return [*self.keys, IS_SPLIT, SLICE]

    def window(self) -> WindowSpec:
        """Return an unordered window partitioned by key and slice."""
        return Window.partitionBy(*self.group)

    def key_window(self) -> WindowSpec:
        """Return an unordered window partitioned by key, for tables with few rows per slice."""
        return Window.partitionBy(*self.keys, IS_SPLIT)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the hot key flag ``IS_SPLIT`` and a ``SLICE`` index that increases with ``order``."""
        if self._cuts is None:
            return df.withColumns({IS_SPLIT: F.lit(False), SLICE: F.lit(0)})
        df = df.withColumn(SLICE, _optimizer_barrier(F.lit(0)))
        if self.keys:
            condition = self._key_hash() == F.col("_key_hash")
            df = df.join(F.broadcast(self._cuts), condition, "left")
        else:
            df = df.withColumn("_cuts", self._cuts.select("_cuts").scalar())
        df = df.withColumns(
            {IS_SPLIT: F.col("_cuts").isNotNull(), "_place": self._place()}
        )
        # Unroll the binary search to keep it inside generated code, where the split points are
        # accessed by reference instead of being copied into every row.
        for power in reversed(range(self._most_cuts.bit_length())):
            step = 1 << power
            slice_expr = (
                f"{SLICE} + IF(get(_cuts, {SLICE} + {step - 1}) <= _place, {step}, 0)"
            )
            df = df.withColumn(SLICE, F.expr(slice_expr))
        return df.drop("_key_hash", "_cuts", "_place").withColumn(
            SLICE, _optimizer_barrier(F.col(SLICE))
        )

    def shuffle_once(self, df: DataFrame) -> DataFrame:
        """Repartition the output of :meth:`assign` by slice in one shuffle shared by all consumers.

        Spark reuses a shuffle only if its consumers read the same rows and columns. Passing them
        through a generator prevents filters and projections from being pushed below the shuffle.
        """
        payload_cols = [name for name in df.columns if name not in self.group]
        payload = F.struct(*payload_cols, F.col(IS_SPLIT).alias(_IS_SPLIT_COPY))
        return df.repartition(*self.group).select(
            *self.group, F.inline(F.array(payload))
        )

    def hand_on(
        self, df: DataFrame, aggregates: Sequence[Column], carry: Column, to: DataFrame
    ) -> DataFrame:
        """Join each slice in ``to`` with a ``carry`` value computed across its key's slices.

        Each hot key slice in ``df`` is summarized with ``aggregates``, and ``carry`` is a window
        function over those summaries. The result has one row per split point and uses a 128-bit
        hash as the join key, so it is safe to broadcast regardless of key length.
        """
        hot_key_rows = df.filter(
            _IS_SPLIT_COPY if _IS_SPLIT_COPY in df.columns else IS_SPLIT
        )
        hash_inputs = [*self.keys, *map(F.isnull, self.keys), SLICE]
        join_keys = {
            f"_address_{seed}": F.xxhash64(F.lit(seed), *hash_inputs)
            for seed in range(2)
        }
        summaries = hot_key_rows.groupBy(*self.group).agg(*aggregates)
        carry_values = summaries.select(
            *(expr.alias(name) for name, expr in join_keys.items()), carry
        )
        conditions = [expr == F.col(name) for name, expr in join_keys.items()]
        return to.join(F.broadcast(carry_values), conditions, "left").drop(*join_keys)

    def _find_cuts(self, df: DataFrame, rows_per_slice: int) -> None:
        stride = min(rows_per_slice, _SAMPLES_PER_SLICE)
        rank = (
            F.row_number().over(Window.partitionBy("_key_hash").orderBy("_place")) - 1
        )
        split_points = (
            df.sample(stride / rows_per_slice, seed=0)
            .select(self._key_hash().alias("_key_hash"), self._place().alias("_place"))
            .withColumn("rank", rank)
            .filter(f"rank > 0 AND rank % {stride} = 0")
            .groupBy("_key_hash")
            .agg(F.sort_array(F.collect_list("_place")).alias("_cuts"))
        )
        if self.keys:
            split_points = split_points.filter(F.size("_cuts") >= _SLICES_PER_HOT_KEY)
        arrow_table = split_points.toArrow()
        if arrow_table.num_rows:
            self._cuts = df.sparkSession.createDataFrame(
                arrow_table, split_points.schema
            )
            self._most_cuts = max(
                len(key_splits) for key_splits in arrow_table["_cuts"]
            )

    def _key_hash(self) -> Column:
        # Hash keys because they may be long. A collision with a hot key only causes extra slicing.
        return F.xxhash64(*self.keys) if self.keys else F.lit(0)

    def _place(self) -> Column:
        return F.col(self.order[0]) if len(self.order) == 1 else F.struct(*self.order)


def _optimizer_barrier(value: Column) -> Column:
    """Wrap ``value`` so the optimizer cannot inline it or trace expressions through it.

    Tracing a join key back through the binary search would double the expression at every step.
    """
    return F.explode(F.array(value))
