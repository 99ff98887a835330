"""Running aggregates per key in one shuffle, regardless of key skew.

This is the classic two-level prefix scan. Each slice of a key is scanned independently. The slices
of hot keys are also reduced to one row each, those rows are scanned in turn, and the result is
broadcast back as each slice's carry-in value.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemill.plans.slices import SLICE, HotKeySlices
from tidemill.streaming.state import State


class _WindowFrame(Enum):
    SO_FAR = auto()
    BEFORE = auto()
    AFTER = auto()
    OVERALL = auto()

    def of(self, window: WindowSpec, order: Sequence[str]) -> WindowSpec:
        if self is _WindowFrame.OVERALL:
            return window
        # Spark evaluates unbounded-following frames in quadratic time, so reverse the sort instead.
        ordering = (
            [F.desc(name) for name in order] if self is _WindowFrame.AFTER else order
        )
        frame_end = Window.currentRow if self is _WindowFrame.SO_FAR else -1
        return window.orderBy(*ordering).rowsBetween(
            Window.unboundedPreceding, frame_end
        )


@dataclass(frozen=True)
class Fold:
    """An aggregate over a key's rows up to and including the current row. Nulls are ignored."""

    value: Column
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]
    frame: _WindowFrame = _WindowFrame.SO_FAR
    finish: Callable[[Column], Column] | None = None

    def then(self, finish: Callable[[Column], Column]) -> "Fold":
        """Apply ``finish`` to the output. Later stages and the saved state use the raw value."""
        return replace(self, finish=finish)

    def before(self) -> "Fold":
        """Return the same aggregate over the rows strictly before the current row."""
        return replace(self, frame=_WindowFrame.BEFORE)

    def after(self) -> "Fold":
        """Return the same aggregate over the rows strictly after the current row."""
        return replace(self, frame=_WindowFrame.AFTER)

    def overall(self) -> "Fold":
        """Return the same aggregate over all rows of the key."""
        return replace(self, frame=_WindowFrame.OVERALL)


def total(value: Column) -> Fold:
    """Return a running sum of ``value``, which is null until the first non-null value."""
    return Fold(value, F.sum, lambda left, right: F.coalesce(left + right, left, right))


def count() -> Fold:
    """Return a running row count."""
    return total(F.lit(1))


def least(value: Column) -> Fold:
    """Return a running minimum of ``value``, which is null until the first non-null value."""
    return Fold(value, F.min, F.least)


def max_fold(value: Column) -> Fold:
    """Return a running maximum of ``value``, which is null until the first non-null value."""
    return Fold(value, F.max, F.greatest)


def latest(condition: Column, order: Sequence[str], *fields: Column | str) -> Fold:
    """Track the latest row matching ``condition`` as a struct of ``order`` and ``fields``."""
    return max_fold(F.when(condition, F.struct(*order, *fields)))


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *stages: Mapping[str, Fold],
    state: State | None = None,
    retain: Column | None = None,
) -> DataFrame:
    """Add one column per fold, computed over each key's rows sorted by ``order``.

    A stage maps new column names to folds and may reference columns from previous stages.
    ``order`` must be unique within a key, and nulls sort first. Null keys form their own group,
    and without ``keys`` the whole DataFrame is one sequence. ``df`` is read several times, so
    materialize or cache it if it is expensive to compute.

    With ``state``, ``df`` is a micro-batch that continues the previous ones: one row per key,
    holding every fold's latest value, is loaded before the scan and saved after it. Keys whose
    state row does not satisfy ``retain`` are evicted.
    """
    folds = {name: fold for stage in stages for name, fold in stage.items()}
    original_cols = df.columns
    saved_state = None
    if state:
        saved_state = (
            state.load(keys) if retain is not None else state.load_keys_of(df, keys)
        )

    slices = HotKeySlices(df, keys, order)
    if saved_state is not None:
        seed_rows = saved_state.select(*keys, F.struct(*folds).alias("_saved"))
        df = df.unionByName(seed_rows, allowMissingColumns=True)

    def get_fold_input(name: str) -> Column:
        if saved_state is None:
            return folds[name].value
        return F.when(F.isnull("_saved"), folds[name].value).otherwise(
            F.col("_saved")[name]
        )

    scanned = slices.assign(df)
    if slices.any_split and len(stages) > 1:
        scanned = slices.shuffle_once(scanned)
    for stage in stages:
        inputs = scanned.withColumns(
            {_input_column_name(name): get_fold_input(name) for name in stage}
        )
        scanned = _scan_stage(inputs, slices, stage)

    if state:
        if len(stages) > 1:
            # The final state depends on the earlier stages, so avoid recomputing them.
            inputs = scanned = state.keep(scanned)
        final_state = inputs.groupBy(*keys).agg(*_build_fold_aggregates(folds))
        if retain is None:
            state.upsert(final_state, keys)
        else:
            state.replace(final_state.filter(retain))
    if saved_state is not None:
        scanned = scanned.filter(F.isnull("_saved"))
    finalized_cols = {
        name: fold.finish(F.col(name)) for name, fold in folds.items() if fold.finish
    }
    return scanned.select(*original_cols, *folds).withColumns(finalized_cols)


def _scan_stage(
    inputs: DataFrame, slices: HotKeySlices, folds: Mapping[str, Fold]
) -> DataFrame:
    def scan_slice(name: str, fold: Fold) -> Column:
        return fold.aggregate(_input_column_name(name)).over(
            fold.frame.of(slices.window(), slices.order)
        )

    def compute_carry(name: str, fold: Fold) -> Column:
        frame = _WindowFrame.BEFORE if fold.frame is _WindowFrame.SO_FAR else fold.frame
        return (
            fold.aggregate(name)
            .over(frame.of(slices.key_window(), [SLICE]))
            .alias(name)
        )

    def apply_carry(name: str, fold: Fold) -> Column:
        combine = F.coalesce if fold.frame is _WindowFrame.OVERALL else fold.combine
        return combine(F.col("_carry")[name], F.col(name))

    scanned = inputs.withColumns(
        {name: scan_slice(name, fold) for name, fold in folds.items()}
    )
    if not slices.any_split:
        return scanned
    carry = F.struct(
        *(compute_carry(name, fold) for name, fold in folds.items())
    ).alias("_carry")
    return (
        slices.hand_on(inputs, _build_fold_aggregates(folds), carry, to=scanned)
        .withColumns({name: apply_carry(name, fold) for name, fold in folds.items()})
        .drop("_carry")
    )


def _build_fold_aggregates(folds: Mapping[str, Fold]) -> list[Column]:
    return [
        fold.aggregate(_input_column_name(name)).alias(name)
        for name, fold in folds.items()
    ]


def _input_column_name(name: str) -> str:
    return f"_input_{name}"
