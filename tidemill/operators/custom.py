"""Operators that apply user-defined Python functions to records, windows and keyed state.

Prefer column expressions where possible. Records are passed as named tuples with exact Python
values, and results are tuples matching a declared schema. Spark handles partitioning and sorting.
Records are streamed to the functions; only :func:`apply_to_windows` holds a whole group in memory.

For streaming, pass the window operators the closed windows from
:func:`tidemill.streaming.windows.buffer_open_windows`, and pass :func:`map_with_state` a ``state``.
"""

import pickle
import zlib
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, islice
from operator import itemgetter
from typing import Any, NamedTuple

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.operators.windows import WINDOW_START, with_window_start
from tidemill.plans.slices import SLICE, HotKeySlices
from tidemill.plans.sorted_groups import merge_schemas, map_records, map_sorted_groups
from tidemill.streaming.state import State

_RECORDS_PER_PAGE = 1024
_OPEN_PAGES = 128
_ROWS_PER_PARTIAL_AGGREGATION = 200_000


class WindowBounds(NamedTuple):
    """A half-open window in epoch milliseconds."""

    start_ms: int
    end_ms: int


class WindowRecords(Sequence):
    """A window's records, with list-like indexing, slicing and iteration.

    Full pages are compressed so that a large window uses only a few bytes per record.
    Decompressed pages are kept in an LRU cache.
    """

    def __init__(self, records: Iterator[tuple]):
        self._packed: list[bytes] = []
        self._last = list(islice(records, _RECORDS_PER_PAGE))
        while next_page := list(islice(records, _RECORDS_PER_PAGE)):
            self._packed.append(zlib.compress(pickle.dumps(list(zip(*self._last))), 1))
            self._last = next_page
        self._open: dict[int, list[tuple]] = {}

    def __len__(self) -> int:
        return len(self._packed) * _RECORDS_PER_PAGE + len(self._last)

    def __iter__(self) -> Iterator[tuple]:
        return chain.from_iterable(map(self._page, range(len(self._packed) + 1)))

    def __getitem__(self, index: int | slice) -> tuple | list[tuple]:
        positions = range(len(self))[index]
        if isinstance(index, slice):
            return [self[position] for position in positions]
        page_index, offset = divmod(positions, _RECORDS_PER_PAGE)
        return self._page(page_index)[offset]

    def _page(self, page_index: int) -> list[tuple]:
        if page_index == len(self._packed):
            return self._last
        page = self._open.pop(page_index, None)
        if page is None:
            columns = pickle.loads(zlib.decompress(self._packed[page_index]))
            page = list(map(self._last[0]._make, zip(*columns)))
        if len(self._open) == _OPEN_PAGES:
            del self._open[next(iter(self._open))]
        self._open[page_index] = page
        return page


@dataclass(frozen=True)
class Aggregate:
    """An aggregate supporting partial aggregation. ``result`` returns a tuple matching ``schema``."""

    create: Callable[[], Any]
    add: Callable[[Any, Any], Any]
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], tuple]
    schema: str


def transform_records(
    df: DataFrame,
    schema: str,
    keep: Callable[[tuple], bool] | None = None,
    expand: Callable[[tuple], Iterable] | None = None,
    shape: Callable[[Any], tuple] | None = None,
) -> DataFrame:
    """Filter with ``keep``, flat-map with ``expand`` and map with ``shape``, in one Python pass.

    Each step is optional. Supports static and streaming DataFrames and requires no shuffle.
    """

    def transform_partition(records: Iterator) -> Iterator[tuple]:
        if keep:
            records = filter(keep, records)
        if expand:
            records = chain.from_iterable(map(expand, records))
        return map(shape, records) if shape else records

    return map_records(df, transform_partition, schema)


def reduce_windows(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    order: Sequence[str],
    value: str,
    size_ms: int,
    combine: Callable[[Any, Any], Any],
    schema: str,
    finish: Callable[[tuple, WindowBounds, Any], tuple] | None = None,
    associative: bool = False,
) -> DataFrame:
    """Reduce each key's window in ``order`` with ``combine(acc, value)``.

    The output is the single column of ``schema``, or the tuple returned by
    ``finish(key, bounds, result)``. By default, a window's values are reduced sequentially. Set
    ``associative`` to reduce a hot window in slices and then combine the partial results.
    """
    group_cols = [*keys, WINDOW_START]
    values_df = with_window_start(df, time, size_ms).select(
        *group_cols, *order, F.col(value).alias("_v")
    )
    get_value: Callable[[tuple], Any] = itemgetter(-1)

    if associative:

        def reduce_slice(_: tuple, records: Iterator[tuple]) -> Iterator[tuple]:
            yield (_pickled(reduce(combine, map(itemgetter(-1), records))),)

        slices = HotKeySlices(values_df, group_cols, order)
        sliced_df = slices.assign(values_df)
        values_df = map_sorted_groups(
            sliced_df, slices.group, order, reduce_slice, "_v binary"
        )
        order, get_value = [SLICE], _unpickle_last

    def reduce_window(group_key: tuple, records: Iterator[tuple]) -> Iterator[tuple]:
        result = reduce(combine, map(get_value, records))
        yield (
            finish(group_key[:-1], _bounds(group_key, size_ms), result)
            if finish
            else (result,)
        )

    return map_sorted_groups(values_df, group_cols, order, reduce_window, schema)


def aggregate_windows_with(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    size_ms: int,
    aggregate: Aggregate,
) -> DataFrame:
    """Apply ``aggregate`` to the values of each key and window.

    Each task pre-aggregates its own rows, so only accumulators are shuffled and merged, regardless
    of key skew. An accumulator can be any picklable object.
    """
    group_cols = [*keys, WINDOW_START]
    values_df = with_window_start(df, time, size_ms).select(*group_cols, value)

    def compute_partials(records: Iterator[tuple]) -> Iterator[tuple]:
        while chunk := list(islice(records, _ROWS_PER_PARTIAL_AGGREGATION)):
            partials: dict[tuple, Any] = {}
            for record in chunk:
                group_key = record[:-1]
                acc = (
                    partials[group_key] if group_key in partials else aggregate.create()
                )
                partials[group_key] = aggregate.add(acc, record[-1])
            for group_key, partial in partials.items():
                yield (*group_key, _pickled(partial))

    def merge_partials(_: tuple, partials: Iterator[tuple]) -> Iterator[tuple]:
        yield aggregate.result(reduce(aggregate.merge, map(_unpickle_last, partials)))

    partial_schema = merge_schemas(
        values_df.select(*group_cols).schema, "_partial binary"
    )
    partials_df = map_records(values_df, compute_partials, partial_schema)
    return map_sorted_groups(
        partials_df, group_cols, [], merge_partials, aggregate.schema
    )


def apply_to_windows(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    order: Sequence[str],
    size_ms: int,
    function: Callable[[tuple, WindowBounds, WindowRecords], Iterable[tuple]],
    schema: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Call ``function(key, bounds, records)`` on each key's window to produce zero or more rows.

    ``records`` is a :class:`WindowRecords` holding the whole window, whatever its size, sorted by
    ``order``. Each record has the keys, the window start, ``order`` and ``columns`` (default: all).
    """
    group_cols = [*keys, WINDOW_START]
    selected_cols = dict.fromkeys(
        [*group_cols, *order, *(df.columns if columns is None else columns)]
    )
    windowed_df = with_window_start(df, time, size_ms).select(*selected_cols)

    def process_window(group_key: tuple, records: Iterator[tuple]) -> Iterable[tuple]:
        return function(
            group_key[:-1], _bounds(group_key, size_ms), WindowRecords(records)
        )

    return map_sorted_groups(windowed_df, group_cols, order, process_window, schema)


def map_with_state(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    function: Callable[[tuple, Any], tuple[tuple | None, Any]],
    schema: str,
    state: State | None = None,
) -> DataFrame:
    """Call ``function(record, key_state)`` in ``order`` to get an output and the key's new state.

    The state starts as None, and returning a None state clears it. It can be any picklable object
    and is restored unchanged in later batches. The result contains the keys and all non-None
    outputs. Each call depends on the previous state, so a single task processes all of a key's
    records. For sums, minimums and counts, prefer the ``running`` and ``counting`` operators,
    which distribute hot keys across tasks.
    """
    output_schema = merge_schemas(schema)
    null_output = (None,) * len(output_schema)
    emit_state = state is not None
    record_type = namedtuple("Record", dict.fromkeys([*keys, *df.columns]), rename=True)

    def process_key(_: tuple, entries: Iterator[tuple]) -> Iterator[tuple]:
        key_state = None
        for entry in entries:
            if entry[-1] is not None:
                key_state = _unpickle_last(entry)
                continue
            output, key_state = function(record_type._make(entry[:-1]), key_state)
            if output is not None:
                yield (*output, False, None)
        if emit_state:
            yield (
                *null_output,
                True,
                None if key_state is None else _pickled(key_state),
            )

    entries = df.withColumn("_pickled", F.lit(None).cast("binary"))
    state_df = state.load_keys_of(df, keys) if state else None
    if state_df is not None:
        # State rows have null order columns, so they sort before the key's records.
        entries = entries.unionByName(
            state_df.filter("_pickled IS NOT NULL"), allowMissingColumns=True
        )

    mapped_schema = merge_schemas(output_schema, "_is_state boolean, _pickled binary")
    mapped_df = map_sorted_groups(entries, keys, order, process_key, mapped_schema)
    if state:
        mapped_df = state.keep(mapped_df)
        state.upsert(mapped_df.filter("_is_state").select(*keys, "_pickled"), keys)
    return mapped_df.filter("NOT _is_state").select(*keys, *output_schema.names)


def _bounds(group_key: tuple, size_ms: int) -> WindowBounds:
    return WindowBounds(group_key[-1], group_key[-1] + size_ms)


def _pickled(value: Any) -> bytes:
    try:
        return pickle.dumps(value)
    except (pickle.PicklingError, AttributeError):
        # cloudpickle is much slower, but handles classes that executors cannot import.
        return cloudpickle.dumps(value)


def _unpickle_last(record: tuple) -> Any:
    return pickle.loads(record[-1])
