"""Helpers for building small synthetic test corpora."""

import random

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "id",
        "digest",
        "count",
        "size",
        "group",
        "words",
        "start",
        "score",
        "rank",
        "label",
    ),
    *(
        "document",
        "style",
        "tag",
        "leaf",
        "place",
        "section",
        "ids",
        "root",
        "first",
        "toxic",
    ),
)


def table(spark, rows, schema, add_conflicting_cols=True):
    """Build a three-partition DataFrame, by default with dummy columns to expose name collisions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    data = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    df = spark.createDataFrame(data, schema).repartition(3)
    extra_cols = [
        name
        for name in CONFLICTING_COLUMN_NAMES
        if add_conflicting_cols and name not in df.columns
    ]
    return df.select("*", *(F.lit("other").alias(name) for name in extra_cols))


def documents(spark, rows, add_conflicting_cols=True):
    return table(spark, rows, "doc_id bigint, text string", add_conflicting_cols)


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate random sentences from stop words and synthetic words, some of them non-ASCII."""
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sa",
        "vel",
        "dor",
        "ni",
        "pe",
        "ul",
        "r\xe9",
    ]
    words = [
        (
            rng.choice(["a", "of", "to", "in"])
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randrange(2, 5)))
        )
        for _ in range(n_words)
    ]
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
    )
