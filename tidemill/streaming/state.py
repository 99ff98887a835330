"""Operator state that persists across micro-batches.

Spark's arbitrary stateful operators send all rows of a key to one task, in no particular order.
Operators that need each key's rows *in order* store their state in a table in the job's checkpoint
folder instead. A micro-batch is then an ordinary batch query over the new rows and that table, so
hot keys are split as in any other query, and batch and streaming share one implementation.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.sinks.tables import VersionedTable

# Micro-batch n writes version n + 1, which reserves version 0 for the initial state.
_INITIAL_VERSION = 0


def get_state_table(spark: SparkSession, checkpoint: str, name: str) -> VersionedTable:
    """Return the table backing the job's state called ``name``."""
    return VersionedTable(spark, f"{checkpoint}/state/{name}")


def initialize_state(
    spark: SparkSession,
    checkpoint: str,
    name: str,
    initializer: Callable[[], DataFrame],
) -> VersionedTable:
    """Seed the state called ``name`` from ``initializer()``, unless it already has a version."""
    table = get_state_table(spark, checkpoint, name)
    if table.latest_version() is None:
        table.replace(initializer(), _INITIAL_VERSION)
    return table


@dataclass(frozen=True)
class State:
    """An operator's state, scoped to one micro-batch.

    Reads return the state written by earlier batches, even if this batch is a retry. Writes are
    deferred until the batch ends. ``keep`` caches a DataFrame until then, and ``sibling`` returns
    an additional state by name.
    """

    table: VersionedTable
    batch_id: int
    keep: Callable[[DataFrame], DataFrame]
    defer: Callable[[Callable[[], None]], None]
    sibling: Callable[[str], "State"]

    @property
    def _version(self) -> int:
        return self.batch_id + 1

    def load(self, keys: Sequence[str] = ()) -> DataFrame | None:
        """Load all state rows, or None if no state exists yet. Upserted state requires ``keys``."""
        return self.table.read(keys, before=self._version)

    def load_keys_of(self, df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
        """Load the rows saved by :meth:`upsert` for the keys in ``df``, or None if no state exists.

        Key columns that are missing from ``df`` match any value.
        """
        join_keys = [key for key in keys if key in df.columns]
        if not join_keys:
            return self.load()
        state_df = self.table.read(
            keys, before=self._version, among=df.select(*join_keys)
        )
        return None if state_df is None else self.keep(state_df)

    def load_appended(self, keys_df: DataFrame) -> DataFrame | None:
        """Load rows saved by :meth:`append` that match ``keys_df``, or None if no state exists."""
        return self.table.read_appended(keys_df, before=self._version)

    def ahead_of(self, df: DataFrame) -> DataFrame:
        """Union ``df`` with all rows saved by :meth:`replace`."""
        state_df = self.load()
        return (
            df
            if state_df is None
            else df.unionByName(state_df, allowMissingColumns=True)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the state with ``df``."""
        self.defer(lambda: self.table.replace(df, self._version))

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df``, which must have one row per key, leaving other keys unchanged."""
        if keys:
            self.defer(lambda: self.table.upsert(df, keys, self._version))
        else:
            self.replace(df)

    def append(self, df: DataFrame, key: str) -> None:
        """Append ``df`` to the state, for lookup by ``key`` and any additional columns."""
        self.defer(lambda: self.table.append(df, key, self._version))

    def raise_mark(self, df: DataFrame, value: Column) -> tuple[int | None, int | None]:
        """Advance the high-water mark of the integer column ``value`` using ``df``.

        Return the previous and current marks. Each is None if no value had been seen by then.
        """
        values_df = self.ahead_of(
            df.select(value.alias("new"), F.expr("bigint(NULL) AS mark"))
        )
        previous_mark, current_mark = values_df.agg(
            F.max("mark"), F.max(F.coalesce("new", "mark"))
        ).first()
        if current_mark != previous_mark:
            self.replace(
                df.sparkSession.sql("SELECT bigint(?) AS mark", [current_mark])
            )
        return previous_mark, current_mark

    def accumulate(
        self,
        partial_aggs: DataFrame,
        keys: Sequence[str],
        merge_fns: Mapping[str, Callable[[str], Column]],
    ) -> DataFrame:
        """Merge one row of partial aggregates per key into the state; return the updated rows."""
        merged_df = partial_aggs = self.keep(partial_aggs)
        state_df = self.load_keys_of(partial_aggs, keys)
        if state_df is not None:
            agg_exprs = (
                merge_fn(name).alias(name) for name, merge_fn in merge_fns.items()
            )
            merged_df = self.keep(
                partial_aggs.unionByName(state_df).groupBy(*keys).agg(*agg_exprs)
            )
        self.upsert(merged_df, keys)
        return merged_df
