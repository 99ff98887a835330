"""Helpers to materialise an operator's intermediate tables and join its results to the input."""

import uuid
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.folders import OwnedFolder, create_scratch_folder

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Steps:
    """Context manager for intermediate tables in the shared scratch folder, deleted on exit.

    A materialised step survives executor loss, so its upstream shuffle files are freed immediately.
    An operator's peak disk usage is then that of its largest step, not the sum of all steps.
    """

    def __init__(self) -> None:
        self._folders: list[OwnedFolder] = []
        self._folder_of: dict[DataFrame, OwnedFolder] = {}

    def __enter__(self) -> "Steps":
        return self

    def __exit__(self, *exc_info: object) -> None:
        for folder in self._folders:
            folder.remove()

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialise ``rows`` eagerly. The result is readable until the ``with`` block exits."""
        folder = create_scratch_folder(rows.sparkSession, "step")
        self._folders.append(folder)
        stored_df = _write(rows, folder)
        self._folder_of[stored_df] = folder
        return stored_df

    def store_each(self, dfs: Iterable[DataFrame]) -> DataFrame:
        """Store ``dfs`` sequentially, so only one has shuffle files at a time, and union them."""
        return reduce(lambda left, right: left.union(right), map(self.store, dfs))

    def discard(self, stored_df: DataFrame) -> None:
        """Delete a table returned by :meth:`store`. It must not be read again."""
        folder = self._folder_of.pop(stored_df)
        self._folders.remove(folder)
        folder.remove()

    def advance(self, rows: DataFrame) -> DataFrame:
        """:meth:`store` ``rows`` and delete all earlier steps, which must not be read again."""
        stored_df = self.store(rows)
        while len(self._folders) > 1:
            self._folders.pop(0).remove()
        return stored_df

    def join_back(
        self, rows: DataFrame, summary: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to a ``summary`` that has one row per ``key``, tolerating skewed keys.

        Adaptive execution splits a skewed key only if both sides come directly from a shuffle, so
        the summary is materialised first. It grows with the corpus and is never broadcast.
        """
        return rows.join(self.store(summary).hint("merge"), key, how)


def keep(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` eagerly into a table retained for the lifetime of the application."""
    return _write(rows, create_scratch_folder(rows.sparkSession, "result"))


def enrich_from_lookup(
    rows: DataFrame,
    key: Column,
    lookup: DataFrame,
    derive: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Join ``rows`` to ``lookup`` and add the columns that ``derive`` builds from each match.

    The first column of ``lookup`` must be unique and is joined on ``key``. ``derive`` receives the
    matching row as a struct, or null. Lookup columns cannot collide with those of ``rows``. This
    is a plain left join, so adaptive execution splits skewed keys.
    """
    key_column = temp_column_name()
    match_column = temp_column_name()
    matches = lookup.select(
        F.col(lookup.columns[0]).alias(key_column), F.struct("*").alias(match_column)
    )
    joined = rows.withColumn(key_column, key).join(
        matches.hint("merge"), key_column, "left"
    )
    return joined.withColumns(dict(derive(F.col(match_column)))).drop(
        key_column, match_column
    )


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().int}"


def _write(rows: DataFrame, folder: OwnedFolder) -> DataFrame:
    spark = rows.sparkSession
    path = (folder / "rows").path
    conf_was_unset = spark.conf.get(_FREE_SHUFFLES, None) is None
    if conf_was_unset:
        spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        if conf_was_unset:
            spark.conf.unset(_FREE_SHUFFLES)
    return spark.read.schema(rows.schema).parquet(path)
