"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the directory of the corpus tables. Every stage except the last preserves the columns
of ``docs``, regardless of their names. Null text is treated as empty text, duplicate rows are
removed by the near-duplicate stage, and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.folders import Folder
from tidemill.llm.decontamination import drop_contaminated
from tidemill.llm.jaccard import drop_near_duplicates
from tidemill.llm.line_templates import drop_recurring_lines
from tidemill.llm.packing import explode_pieces, pack_documents
from tidemill.llm.steps import Steps, keep, temp_column_name
from tidemill.llm.tables import read_corpus_table, training_labels
from tidemill.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity_model
from tidemill.session import session_builder
from tidemill.sinks.files import write_atomic


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags."""
    model = fit_toxicity_model(docs, training_labels(spark, sf_dir))
    return docs.filter(model.score("text") < TOXICITY_THRESHOLD)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match a recurring template, and drop documents left blank as a result.

    If an ``n_chars`` column exists, it is recomputed for the modified documents.
    """
    dropped_count_col = temp_column_name()
    cleaned_df = drop_recurring_lines(docs, count_column=dropped_count_col)
    is_modified = F.col(dropped_count_col) > 0
    if "n_chars" in docs.columns:
        n_chars = F.when(
            is_modified, F.length("text").try_cast(docs.schema["n_chars"].dataType)
        )
        cleaned_df = cleaned_df.withColumn(
            "n_chars", n_chars.otherwise(F.col("n_chars"))
        )
    return cleaned_df.filter(~is_modified | F.col("text").rlike(r"\S")).drop(
        dropped_count_col
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at Jaccard similarity >= 0.8 on 5-word shingles, keeping each cluster's min ID."""
    return drop_near_duplicates(docs)


def reject_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return one row per piece with its token IDs."""
    return explode_pieces(pack_documents(docs))


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", keep_one_of_near_duplicates),
    ("decontamination", reject_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet.

    Each result is deleted once the next is written, so the scratch directory holds at most two.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with Steps() as steps:
        for _, stage in filter_stages:
            docs = steps.advance(stage(spark, docs, sf_dir))
        return keep(final_stage(spark, docs, sf_dir))


def run_resumable(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Like :func:`run`, but persist each stage's result to ``<output>/<stage name>``.

    Writes are atomic and stages with existing output are skipped, so a failed run resumes at its
    first incomplete stage. Use a new ``output`` directory when the input changes.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage_dir = Folder(spark, output) / name
        if not stage_dir.exists():
            write_atomic(stage(spark, docs, data_dir), stage_dir.path)
        docs = spark.read.parquet(stage_dir.path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument("--output", required=True, help="gets one folder per stage")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.getActiveSession()
        or session_builder("corpus_pipeline").getOrCreate()
    )
    run_resumable(spark, args.data_dir, args.output)


if __name__ == "__main__":
    main()
