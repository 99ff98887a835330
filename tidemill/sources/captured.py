"""Schemas of the captured streams, with batch and streaming readers.

A receiver tags every record with ``seq``, a unique arrival sequence number, and ``received_at``,
its ingestion time. Shuffles do not preserve arrival order, so it has to be stored in the data.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tidemill.folders import Folder

_ROW_GROUP_BYTES = 64 * 2**20
# By default, Spark ignores a new file that is more than a week older than the latest one.
_MAX_FILE_AGE = "10000000d"
_SCHEMA_INFERENCE_ERROR = "UNABLE_TO_INFER_SCHEMA"
_ARRIVAL_SCHEMA = "seq bigint, received_at timestamp"

SCHEMAS = {
    "readings": f"{_ARRIVAL_SCHEMA}, sensor string, reading int, event_at timestamp",
    "keyed_values": f"{_ARRIVAL_SCHEMA}, key_id bigint, delta bigint",
    "text_lines": f"{_ARRIVAL_SCHEMA}, line string",
    "event_lines": f"{_ARRIVAL_SCHEMA}, feed_id bigint, line string",
    "age_records": f"{_ARRIVAL_SCHEMA}, person_name string, age int, event_at timestamp",
    "sex_records": f"{_ARRIVAL_SCHEMA}, person_name string, sex string, event_at timestamp",
    "sales_topic": (
        "msg_offset bigint, partition_no bigint, topic string, appended_at timestamp,"
        " msg_key binary, msg_value binary"
    ),
    "events": "event_id bigint, ts timestamp, user_id bigint, event_type string",
    "documents": "doc_id bigint, text string",
}


def read_table(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Read ``<data_dir>/<dataset>.parquet``, treating timestamps without a time zone as UTC."""
    return spark.read.schema(SCHEMAS[dataset]).parquet(table_path(data_dir, dataset))


def read_table_repartitioned(
    spark: SparkSession, data_dir: str, dataset: str
) -> DataFrame:
    """Like :func:`read_table`, but for expensive per-row work such as tokenization.

    A table too small to have one row group per core is repartitioned across all cores.
    """
    df = read_table(spark, data_dir, dataset)
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        Folder(spark, table_path(data_dir, dataset)).size()
        < num_cores * _ROW_GROUP_BYTES
    )
    return df.repartition(num_cores, df.columns[0]) if is_small else df


def table_path(data_dir: str, dataset: str) -> str:
    """Return the path of the captured ``dataset`` under ``data_dir``."""
    return f"{data_dir}/{dataset}.parquet"


def read_source_snapshot(spark: SparkSession, source: str, dataset: str) -> DataFrame:
    """Read the current contents of a streaming source as a batch DataFrame."""
    return (
        spark.read.schema(SCHEMAS[dataset])
        .option("recursiveFileLookup", True)
        .parquet(source)
    )


def file_stream_reader(
    spark: SparkSession, max_bytes: int | None = None
) -> DataStreamReader:
    """Return a recursive file stream reader that reads up to ``max_bytes`` per micro-batch."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    return (
        reader if max_bytes is None else reader.option("maxBytesPerTrigger", max_bytes)
    )


def read_stream(
    spark: SparkSession, source: str, dataset: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream ``dataset`` records from a folder of Parquet files or from a single Parquet file."""
    location = Folder(spark, source)
    if location.is_file():
        # Spark cannot stream from a file path, but accepts a glob that matches only that file.
        source = f"{location.parent.path}/{{{location.name}}}"
    return file_stream_reader(spark, max_bytes).schema(SCHEMAS[dataset]).parquet(source)


def require_column(spark: SparkSession, source: str, column: str) -> None:
    """Raise if the source files lack ``column``, which an explicit schema would read as null."""
    try:
        columns = spark.read.option("recursiveFileLookup", True).parquet(source).columns
    except AnalysisException as error:
        if error.getCondition() == _SCHEMA_INFERENCE_ERROR:
            return
        raise
    if column not in columns:
        raise ValueError(f"{source} has no column {column!r}")
