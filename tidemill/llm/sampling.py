"""Deterministic, size-bounded sampling for model fitting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 2**53
_OVERSAMPLING_FACTOR = 4


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by hash of ``key``, or all of them if the input fits.

    The sample is independent of row order and partitioning. Rows are filtered by hash first, so
    only a small multiple of ``max_rows`` is shuffled regardless of table size.
    """
    if max_rows < 1:
        raise ValueError("a sample must be allowed at least one row")
    key_hash = F.pmod(F.xxhash64(key), F.lit(_HASH_RANGE))
    fraction = min(1.0, _OVERSAMPLING_FACTOR * max_rows / max(df.count(), 1))
    sampled = df.filter(key_hash < int(fraction * _HASH_RANGE)).distinct()
    return sampled.orderBy(key_hash, *df.columns).limit(max_rows)
