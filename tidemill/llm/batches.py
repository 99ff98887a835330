"""Utilities for running NumPy code on Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tidemill.plans.sorted_groups import merge_schemas

Columns = Sequence[pa.Array | np.ndarray | Sequence]

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Text processing needs many times the input size in memory, so Spark's 64 MiB default is too large.
_TEXT_BATCH_BYTES = 2 * 2**20


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``transform``, which yields columns matching ``schema``."""
    _set_default_batch_bytes(df.sparkSession)
    arrow_schema = to_arrow_schema(merge_schemas(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in transform(batch for batch in batches if batch.num_rows):
            if columns:
                pairs = zip(columns, arrow_schema, strict=True)
                arrays = [_as_array(column, field.type) for column, field in pairs]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(run, merge_schemas(schema))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
    batch_rows: int = 10_000,
) -> DataFrame:
    """Call ``func(batch, bounds)`` on batches of complete groups, each sorted by ``order``.

    Group ``i`` spans rows ``bounds[i]`` to ``bounds[i + 1]`` (exclusive). Small groups are packed
    into batches of about ``batch_rows`` rows so they can be processed together. Each group is
    held in memory, so the caller must limit group size.
    """
    keys = list(keys)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = (
            batch.slice(start, batch_rows)
            for batch in batches
            for start in range(0, batch.num_rows, batch_rows)
        )
        for batch, bounds in _iter_complete_groups(chunks, keys):
            yield from func(batch, bounds)

    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return map_batches(sorted_df, transform, schema)


def make_arrow_udf(
    func: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``func``, which maps Arrow arrays to one value per row."""
    _set_default_batch_bytes(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def run(*arrays: pa.Array) -> pa.Array:
        return _as_array(func(*arrays), arrow_type)

    return F.arrow_udf(run, spark_type)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset
    )
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``. Inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def _iter_complete_groups(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        if not pending[0].select(keys)[:1].equals(batch.select(keys)[-1:]):
            combined = pa.concat_batches(pending)
            run_ends = [
                pc.run_end_encode(combined[key]).run_ends.to_numpy() for key in keys
            ]
            bounds = np.unique(np.concatenate([[0], *run_ends]))[:-1]
            pending = [combined.slice(bounds[-1])]
            yield combined.slice(0, bounds[-1]), bounds
    if pending:
        combined = pa.concat_batches(pending)
        yield combined, np.array([0, combined.num_rows])


def _as_array(values: object, dtype: pa.DataType) -> pa.Array:
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )


def _set_default_batch_bytes(spark: SparkSession) -> None:
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, str(_TEXT_BATCH_BYTES))
