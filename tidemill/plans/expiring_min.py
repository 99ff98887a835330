"""A running minimum with a time to live (TTL), computed per slice.

Whether a row writes to the state depends on all previous writes, which no window function can
express, so each slice is scanned in Python. Each slice of a hot key must start from the final state
of the previous slice. To find those states without scanning the whole key in one task, every slice
is first reduced to a transition table, whose *steps* map any possible start state to the slice's
final state. Tables of adjacent slices are composed in a tree reduction, and the actual states are
then propagated back down the tree.

A table has only a few steps unless values keep increasing, and never more than the key has rows
within one TTL. No task receives more than ``_FAN_IN`` tables.

Entries have a sort position ``place``, a timestamp ``at_us`` and an ``amount``. A start state is
an entry with a null ``place``: it sorts first, so it always writes.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemill.plans.slices import IS_SPLIT, SLICE, HotKeySlices
from tidemill.plans.sorted_groups import merge_schemas, map_sorted_groups

# Matches the number of slices per shuffle partition.
_FAN_IN = 16
_STATE = ["at_us", "amount"]
# Bounds on the possible start states of a slice.
_BOUNDS = ["first_expiry_us", "last_expiry_us", "highest"]


class _FirstWrite(NamedTuple):
    """A candidate first write in a transition table, and the resulting final state."""

    from_end: int
    latest_us: int
    lowest: int
    final_state: tuple[int, int]


def compute_expiring_min(
    entries: DataFrame,
    slices: HotKeySlices,
    ttl_us: int,
    keep: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Replace each entry's ``amount`` with the unexpired running minimum and add a ``wrote`` flag.

    ``keep`` materializes or caches a DataFrame that is read twice.
    """
    entries = slices.assign(entries)
    if slices.any_split:
        steps = _reduce_slice_steps(
            _rows_as_steps(entries.filter(IS_SPLIT), slices, ttl_us), slices, ttl_us
        )
        start_states = _compute_slice_start_states(
            steps, slices, slices.most_per_key, ttl_us, keep
        )
        entries = entries.unionByName(start_states, allowMissingColumns=True)
    schema = merge_schemas(entries.select("place", *_STATE).schema, "wrote boolean")
    scan_slice = partial(_scan_slice, ttl_us=ttl_us)
    return map_sorted_groups(entries, slices.group, ["place"], scan_slice, schema)


def _scan_slice(_: tuple, entries: Iterator[tuple], ttl_us: int) -> Iterator[tuple]:
    current_min = written_us = None
    for entry in entries:
        within_ttl = current_min is not None and entry.at_us - written_us < ttl_us
        wrote = entry.amount is not None and (
            not within_ttl or entry.amount <= current_min
        )
        if wrote:
            current_min = entry.amount
            written_us = entry.at_us
        yield entry.place, entry.at_us, (
            current_min if within_ttl or wrote else None
        ), wrote


def _rows_as_steps(entries: DataFrame, slices: HotKeySlices, ttl_us: int) -> DataFrame:
    """Convert each row to a ``part`` with a single step.

    The step's ``latest_us`` and ``lowest`` determine whether it overwrites a given state.
    """
    written_us = F.when(F.isnotnull("amount"), F.col("at_us"))
    agg_funcs = dict(zip(_BOUNDS, (F.min, F.max, F.max)))
    values = (written_us + ttl_us, written_us + ttl_us, F.col("amount"))
    aggregates = [
        agg(value).alias(name) for (name, agg), value in zip(agg_funcs.items(), values)
    ]
    preceding = (
        slices.key_window().orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    )
    bounds = F.struct(
        *(agg(name).over(preceding).alias(name) for name, agg in agg_funcs.items())
    )
    return slices.hand_on(
        entries, aggregates, bounds.alias("_bounds"), to=entries
    ).select(
        *slices.group,
        F.col("place").alias("part"),
        F.lit(0).alias("step"),
        F.col("at_us").alias("latest_us"),
        F.col("amount").alias("lowest"),
        *_STATE,
        "_bounds.*",
    )


def _reduce_slice_steps(
    parts: DataFrame, slices: HotKeySlices, ttl_us: int
) -> DataFrame:
    """Compose the transition tables of each slice's parts into one table per slice."""
    schema = parts.select("step", "latest_us", "lowest", *_STATE, *_BOUNDS).schema
    reverse_order = [F.desc("part"), F.desc("step")]
    compose = partial(_compose_steps, ttl_us=ttl_us)
    return map_sorted_groups(parts, slices.group, reverse_order, compose, schema)


def _compute_slice_start_states(
    steps: DataFrame,
    slices: HotKeySlices,
    n_slices: int,
    ttl_us: int,
    keep: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the ``at_us`` and ``amount`` of the last write before each of a key's ``n_slices``."""
    parent_slice = F.floor(F.col(SLICE) / _FAN_IN).cast("int")
    parts = steps.withColumns({"part": F.col(SLICE), SLICE: parent_slice})
    if n_slices > _FAN_IN:
        parts = keep(parts)
        parent_steps = _reduce_slice_steps(parts, slices, ttl_us)
        start_states = _compute_slice_start_states(
            parent_steps, slices, -(-n_slices // _FAN_IN), ttl_us, keep
        )
        parts = parts.unionByName(start_states, allowMissingColumns=True)
    schema = parts.select("part", *_STATE).schema
    propagate = partial(_propagate_state, ttl_us=ttl_us)
    start_states = map_sorted_groups(
        parts, slices.group, ["part", "step"], propagate, schema
    )
    return start_states.drop(SLICE).withColumnRenamed("part", SLICE)


def _compose_steps(
    _: tuple, backwards: Iterator[tuple], ttl_us: int
) -> Iterator[tuple]:
    """Compose parts into one table, where the first step to overwrite a state sets the final state.

    A step can only be the first write if it has a later time or lower value than all preceding
    steps. Iterating in reverse, two monotonic stacks track these candidates, and a binary search
    finds the next write after each part. Adjacent steps with the same final state are merged. Steps
    that cannot overwrite any possible start state are pruned, as are those following a step that
    overwrites all of them.
    """
    time_stack: list[_FirstWrite] = []
    amount_stack: list[_FirstWrite] = []

    def resolve_final_state(at_us: int, amount: int) -> tuple[int, int]:
        n_past_expiry = bisect_right(
            time_stack, -(at_us + ttl_us), key=lambda write: -write.latest_us
        )
        n_at_or_below = bisect_right(amount_stack, amount, key=attrgetter("lowest"))
        next_writes = [
            stack[n - 1]
            for stack, n in ((time_stack, n_past_expiry), (amount_stack, n_at_or_below))
            if n
        ]
        return max(next_writes).final_state if next_writes else (at_us, amount)

    from_end = 0
    for _, steps in groupby(backwards, attrgetter("part")):
        writes = []
        for step in steps:
            if step.lowest is not None:
                from_end += 1
                final_state = resolve_final_state(step.at_us, step.amount)
                writes.append(
                    _FirstWrite(from_end, step.latest_us, step.lowest, final_state)
                )
        for write in writes:
            while time_stack and time_stack[-1].latest_us <= write.latest_us:
                time_stack.pop()
            while amount_stack and amount_stack[-1].lowest >= write.lowest:
                amount_stack.pop()
            time_stack.append(write)
            amount_stack.append(write)

    # The last step visited belongs to the first part, whose bounds apply to the composed table.
    bounds = first_expiry_us, last_expiry_us, max_amount = attrgetter(*_BOUNDS)(step)
    # Step 0 is a no-op that ensures a slice without writes still appears in state propagation.
    yield 0, None, None, None, None, *bounds
    runs = groupby(
        sorted({*time_stack, *amount_stack}, reverse=True), attrgetter("final_state")
    )
    for step_number, (final_state, run) in enumerate(runs, start=1):
        _, times, amounts, _ = zip(*run)
        if (
            max_amount is None
            or max(times) >= first_expiry_us
            or min(amounts) <= max_amount
        ):
            yield step_number, max(times), min(amounts), *final_state, *bounds
            if max_amount is None or max(times) >= last_expiry_us:
                return


def _propagate_state(_: tuple, steps: Iterator[tuple], ttl_us: int) -> Iterator[tuple]:
    current_min = written_us = None
    for part, part_steps in groupby(steps, attrgetter("part")):
        if current_min is not None:
            yield part, written_us, current_min
        for step in part_steps:
            if step.amount is None:
                continue
            if (
                current_min is None
                or step.latest_us - written_us >= ttl_us
                or step.lowest <= current_min
            ):
                current_min, written_us = step.amount, step.at_us
                break
