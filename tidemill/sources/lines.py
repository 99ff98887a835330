"""Streaming source for raw text lines from a folder or a TCP socket."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from tidemill.sources.captured import file_stream_reader

ORIGIN = "origin"


def read_lines(
    spark: SparkSession,
    source: str,
    max_bytes: int | None = None,
    order_by_path: bool = False,
) -> DataFrame:
    """Read a stream with one ``line`` per record, delimited by LF, CR or CRLF.

    ``source`` is a folder of UTF-8 text files, or ``socket://host:port``. A socket is read over a
    single connection and cannot be replayed after a failure, so use it only for experiments.
    ``ORIGIN`` identifies the input split that a line came from. It sorts files by modification
    time and then path, or by path alone if ``order_by_path`` is set.
    """
    address = urlsplit(source)
    if address.scheme != "socket":
        split_cols = "_metadata.file_path, _metadata.file_block_start"
        sort_cols = (
            split_cols
            if order_by_path
            else f"_metadata.file_modification_time, {split_cols}"
        )
        lines = file_stream_reader(spark, max_bytes).text(source)
        return lines.selectExpr("value AS line", f"struct({sort_cols}) AS {ORIGIN}")
    if not address.hostname or not address.port:
        raise ValueError(
            f"a socket source is written socket://host:port, got {source!r}"
        )
    options = {"host": address.hostname, "port": address.port, "numPartitions": 1}
    lines = spark.readStream.load(format="socket", **options)
    return lines.selectExpr("value AS line", f"0 AS {ORIGIN}")
