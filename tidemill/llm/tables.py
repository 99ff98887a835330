"""Corpus table readers and the 20% label holdout used for evaluation.

=================  ===========================================================
``documents``      ``doc_id``, ``text`` and any additional columns
``labels``         ``doc_id``, ``quality`` and ``toxic``, 0 or 1, for some ids
``benchmark``      ``item_id``, ``text``
``embeddings``     ``vec_id``, ``embedding``
``conversations``  ``conv_id``, ``turn``, ``role``, ``text``
=================  ===========================================================
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.sources.captured import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out(id_column: str) -> Column:
    """Return whether the CRC-32 of the id, cast to string, is a multiple of 5; false for null."""
    return (F.crc32(F.col(id_column).cast("string")) % 5).eqNullSafe(0)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the holdout set."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out("doc_id"))
