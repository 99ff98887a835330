"""Stream rows to Python one group at a time, without holding a group in memory.

``applyInPandas`` loads each group in full, has a fixed overhead per group, and converts nullable
64-bit integers to floats. Here Spark sorts each partition, spilling to disk as needed, and the rows
stream through Python in Arrow batches without loss of precision.
"""

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tidemill

_ROWS_PER_BATCH = 10_000

# Pickle the library's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(tidemill)


def merge_schemas(*parts: StructType | str) -> StructType:
    """Concatenate schemas, each a ``StructType`` or DDL string, into one nullable schema."""
    schemas = (
        StructType.fromDDL(part) if isinstance(part, str) else part for part in parts
    )
    return StructType([field for schema in schemas for field in schema]).toNullable()


def map_records(
    rows: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: StructType | str,
) -> DataFrame:
    """Stream each partition through ``transform``, which maps named tuples to ``schema`` tuples."""
    schema = merge_schemas(schema)
    arrow_schema = to_arrow_schema(schema)
    columns = rows.columns

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        make_record = partial(tuple.__new__, namedtuple("Record", columns, rename=True))
        values = chain.from_iterable(
            zip(*map(_as_list, batch.columns)) for batch in batches
        )
        records = map(make_record, values)
        results = iter(transform(records))
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            fields = zip(zip(*chunk, strict=True), arrow_schema, strict=True)
            arrays = [pa.array(values, type=field.type) for values, field in fields]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_sorted_groups(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    handle: Callable[[tuple, Iterator[tuple]], Iterable[tuple]],
    schema: StructType | str,
) -> DataFrame:
    """Call ``handle(group_key, sorted_records)`` once per group.

    ``handle`` yields any number of ``schema`` tuples, each of which is prefixed with the ``group``
    columns. Input records also start with the ``group`` columns, followed by the remaining columns
    in their original order.
    """
    n_keys = len(group)
    payload_cols = [name for name in rows.columns if name not in group]

    def process_groups(records: Iterator[tuple]) -> Iterator[tuple]:
        for group_key, group_records in groupby(records, itemgetter(slice(n_keys))):
            for result in handle(group_key, group_records):
                yield (*group_key, *result)

    sorted_df = (
        rows.repartition(*group)
        .select(*group, *payload_cols)
        .sortWithinPartitions(*group, *order)
    )
    return map_records(
        sorted_df, process_groups, merge_schemas(rows.select(*group).schema, schema)
    )


def _as_list(column: pa.Array) -> list:
    if pa.types.is_integer(column.type) or pa.types.is_string(column.type):
        # Ten times as fast as to_pylist, and still lossless for these types.
        return (
            column.to_pandas(integer_object_nulls=True)
            .to_numpy(object, na_value=None)
            .tolist()
        )
    return column.to_pylist()
