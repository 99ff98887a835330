"""A versioned Parquet table that supports overwrite, upsert and append using immutable files."""

import math
from collections.abc import Callable, Sequence
from functools import cache, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.folders import Folder, OwnedFolder
from tidemill.plans.reuse import join_on_keys
from tidemill.session import BUCKET_BYTES, get_setting
from tidemill.sinks.files import write_if_absent

_KIND_COLUMN = "version_kind"
_VERSION_COLUMN = "version_no"
_BUCKET_COLUMN = "version_bucket"
_FULL = "full"
_CHANGES = "changes"
_SINCE_PREFIX = "since_"
_MAX_CHANGE_SETS = 15
_MAX_BUCKETS = 2**16


class _Version(NamedTuple):
    number: int
    kind: str

    @property
    def first(self) -> float:
        """The earliest version number that this version covers."""
        if self.kind.startswith(_SINCE_PREFIX):
            return int(self.kind.removeprefix(_SINCE_PREFIX))
        return -math.inf if self.kind == _FULL else self.number


class VersionedTable:
    """A table stored as numbered versions, each either a full snapshot or a change set.

    Writes are idempotent: rewriting an existing version is a no-op. Using the micro-batch ID as
    the version therefore applies a retried batch exactly once, and lets that batch read the table
    as it was ``before`` its first attempt. Concurrent writers are not supported.

    The cost of a small batch does not scale with table size. Versions are compacted only with
    others of similar size, and large versions are hash-bucketed by the first key so that reads
    can prune buckets.

    Superseded versions are deleted only if this instance wrote them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._written: dict[_Version, OwnedFolder] = {}
        self._size_of = cache(lambda version: self._folder_of(version).size())

    def latest_version(self) -> int | None:
        """Return the highest version number, or None if nothing has been written."""
        return max((version.number for version in self._versions()), default=None)

    def read(
        self,
        keys: Sequence[str] = (),
        before: int | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame | None:
        """Read the current snapshot, or return None if no version exists.

        ``keys`` must match the upsert keys, in the same order. ``before`` excludes that version
        and later ones. ``among`` is a DataFrame of key columns used to filter the result.
        """
        versions = self._current(before)
        if not versions:
            return None
        df = self._rows_of(versions, among, keys[0] if keys else None)
        return (
            _get_latest_records(df, keys)
            if len(versions) > 1
            else df.drop(_VERSION_COLUMN)
        )

    def read_appended(
        self, among: DataFrame, before: int | None = None
    ) -> DataFrame | None:
        """Read the appended rows matching ``among``, whose first column must be the table's key."""
        versions = self._current(before)
        return (
            self._rows_of(versions, among, among.columns[0]).drop(_VERSION_COLUMN)
            if versions
            else None
        )

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``, using the next version number by default."""
        self._write(df, _Version(self._next() if version is None else version, _FULL))

    def upsert(
        self, df: DataFrame, keys: Sequence[str], version: int | None = None
    ) -> None:
        """Upsert ``df``, which must have one row per key, using null-safe key matching."""
        self._add(
            df, keys[0], version, lambda merged_df: _get_latest_records(merged_df, keys)
        )

    def append(self, df: DataFrame, key: str, version: int | None = None) -> None:
        """Append ``df`` to the table, using ``key`` as the lookup key for later reads."""
        self._add(df, key, version, lambda merged_df: merged_df.drop(_VERSION_COLUMN))

    def sink(self, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
        """Return a ``foreachBatch``-style callback that upserts into this table."""
        return lambda df, batch_id: self.upsert(df, keys, batch_id)

    def superseded_folders(self) -> list[str]:
        """List the obsolete folders left by earlier runs, which the table's owner may delete."""
        return [self._folder_of(version).path for version in self._superseded()]

    def _add(
        self,
        df: DataFrame,
        key: str,
        version: int | None,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        version_no = self._next() if version is None else version
        current_versions = self._current(before=version_no)
        to_compact = self._due_for_merging(current_versions)
        if not to_compact:
            self._write(
                df, _Version(version_no, _CHANGES if current_versions else _FULL)
            )
            return
        merged_df = merge_fn(
            self._rows_of(to_compact).unionByName(
                df.withColumn(_VERSION_COLUMN, F.lit(version_no))
            )
        )
        target_buckets = sum(map(self._size_of, to_compact)) // get_setting(
            self.spark, BUCKET_BYTES
        )
        if target_buckets > 1:
            num_buckets = min(2 ** (target_buckets.bit_length() - 1), _MAX_BUCKETS)
            bucket = F.format_string(
                f"%d_of_{num_buckets}", _hash(F.col(key)) % num_buckets
            )
            merged_df = merged_df.withColumn(_BUCKET_COLUMN, bucket).hint(
                "rebalance", _BUCKET_COLUMN
            )
        kind = (
            _FULL
            if to_compact == current_versions
            else f"{_SINCE_PREFIX}{to_compact[0].first}"
        )
        self._write(merged_df, _Version(version_no, kind))

    def _due_for_merging(self, versions: list[_Version]) -> list[_Version]:
        """Select the newest versions to compact if there are too many or a large one is unbucketed."""
        sizes = list(map(self._size_of, versions))
        threshold = 2 * get_setting(self.spark, BUCKET_BYTES)
        oversized = (
            i
            for i, v in enumerate(versions)
            if sizes[i] >= threshold and not self._buckets(v)
        )
        start = next(oversized, min(len(versions), _MAX_CHANGE_SETS))
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return versions[start:]

    def _folder_of(self, version: _Version) -> Folder:
        return (
            self.folder
            / f"{_KIND_COLUMN}={version.kind}/{_VERSION_COLUMN}={version.number}"
        )

    def _buckets(self, version: _Version) -> list[str]:
        return _list_partition_values(self._folder_of(version), _BUCKET_COLUMN)

    def _versions(self) -> list[_Version]:
        return sorted(
            _Version(int(version_no), kind)
            for kind in _list_partition_values(self.folder, _KIND_COLUMN)
            for version_no in _list_partition_values(
                self.folder / f"{_KIND_COLUMN}={kind}", _VERSION_COLUMN
            )
        )

    def _next(self) -> int:
        latest = self.latest_version()
        return 0 if latest is None else latest + 1

    def _current(self, before: int | None) -> list[_Version]:
        return _get_snapshot_versions(
            self._versions(), math.inf if before is None else before
        )

    def _superseded(self) -> list[_Version]:
        # Retain the snapshot before the latest version for batch retries and slow readers.
        versions = self._versions()
        latest = max((version.number for version in versions), default=0)
        retained = _get_snapshot_versions(versions, latest)
        return [v for v in versions if v.number < latest and v not in retained]

    def _rows_of(
        self,
        versions: Sequence[_Version],
        among: DataFrame | None = None,
        key: str | None = None,
    ) -> DataFrame:
        unbucketed_paths, buckets_by_path = [], {}
        for version in versions:
            path, buckets = self._folder_of(version).path, self._buckets(version)
            buckets_by_path |= {
                f"{path}/{_BUCKET_COLUMN}={name}": name.split("_of_")
                for name in buckets
            }
            unbucketed_paths += [] if buckets else [path]
        bucket_paths = list(buckets_by_path)
        if bucket_paths and among is not None and key in among.columns:
            cast_key = F.col(key).cast(
                self._scan(bucket_paths[:1]).schema[key].dataType
            )
            hashes = [
                value for (value,) in among.select(_hash(cast_key)).distinct().collect()
            ]
            get_bucket_ids = cache(
                lambda num_buckets: {str(value % int(num_buckets)) for value in hashes}
            )
            bucket_paths = [
                path
                for path, (i, n) in buckets_by_path.items()
                if i in get_bucket_ids(n)
            ] or bucket_paths[:1]
        df = reduce(
            DataFrame.unionByName,
            map(self._scan, filter(None, [unbucketed_paths, bucket_paths])),
        )
        if among is None:
            return df
        return join_on_keys(df, among.distinct(), among.columns, "left_semi")

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.option("basePath", self.folder.path)
        return reader.parquet(*paths).drop(_KIND_COLUMN, _BUCKET_COLUMN)

    def _write(self, df: DataFrame, version: _Version) -> None:
        partition_by = [_BUCKET_COLUMN] if _BUCKET_COLUMN in df.columns else []
        if folder := write_if_absent(df, self._folder_of(version), partition_by):
            self._written[version] = folder
        if version.kind != _CHANGES and len(self._written) > 1:
            for superseded in self._written.keys() & self._superseded():
                self._written.pop(superseded).remove()
            self._size_of.cache_clear()


def _get_snapshot_versions(versions: list[_Version], before: float) -> list[_Version]:
    """Select from sorted ``versions`` those that form the snapshot preceding version ``before``."""
    snapshot_versions = []
    for version in reversed(versions):
        if version.number < before:
            snapshot_versions.insert(0, version)
            before = version.first
    return snapshot_versions


def _list_partition_values(folder: Folder, column: str) -> list[str]:
    return [
        name.partition("=")[2]
        for name in folder.names()
        if name.startswith(f"{column}=")
    ]


def _hash(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(_MAX_BUCKETS))


def _get_latest_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    if not keys:
        raise ValueError(
            "an upserted table must be read with the keys it was upserted by"
        )
    columns = [name for name in df.columns if name != _VERSION_COLUMN]
    agg_exprs = [
        F.max_by(name, _VERSION_COLUMN).alias(name)
        for name in columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(*columns)
