"""Recovery from executor loss and application failure. All texts and turns are synthetic."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import documents, generate_prose, table
from tests.llm.test_corpus_reports import write_tables
from tests.support import collect_sorted_rows
from tidemill.llm import steps
from tidemill.llm.chat import audit_windows, format_conversations
from tidemill.llm.packing import explode_pieces, pack_documents
from tidemill.llm.repeats import remove_repeats
from tidemill.llm.search import top_matches


def simulate_executor_loss(spark):
    """Drop all cached blocks and unregister all shuffle outputs."""
    spark_env = spark._jsc.sc().env()
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def make_docs_with_shared_passage(spark):
    rng = random.Random(0)
    passage = generate_prose(rng, 40)
    return documents(
        spark,
        [(n, f"{generate_prose(rng, 9 * n)} {passage}") for n in range(40)],
        False,
    )


def nearest(spark):
    rows = [(n, {n % 3: n, 7: n % 5}) for n in range(30)]
    vectors = table(spark, rows, "id bigint, weights map<bigint, bigint>")
    return top_matches(vectors, vectors, k=3, block_rows=8)


def windows(spark):
    turns = make_docs_with_shared_passage(spark).selectExpr(
        "doc_id % 4 AS conv_id", "doc_id AS turn", "'assistant' AS role", "text"
    )
    return audit_windows(format_conversations(turns))


RECOVERY_CASES = {
    "search": nearest,
    "chat": windows,
    "repeats": lambda spark: remove_repeats(
        make_docs_with_shared_passage(spark)
    ).select("doc_id", "kept"),
    "packing": lambda spark: explode_pieces(
        pack_documents(make_docs_with_shared_passage(spark))
    ),
}


@pytest.mark.parametrize("name", RECOVERY_CASES)
def test_recomputes_same_rows_after_shuffle_loss(spark, name):
    result_df = RECOVERY_CASES[name](spark)
    expected = sorted(result_df.collect())
    simulate_executor_loss(spark)
    assert sorted(result_df.collect()) == expected != []


def test_pipeline_recovers_from_executor_loss_after_each_step(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    texts, leaked_text = {
        doc_id: generate_prose(rng, 80) for doc_id in range(100)
    }, generate_prose(rng, 12)
    texts |= {doc_id: f"{texts[doc_id]} nitwit" for doc_id in range(10)}
    texts |= {doc_id: f"Page {doc_id} of this site" for doc_id in range(20, 35)}
    texts |= {41: texts[40], 42: texts[40] + " more", 50: f"{texts[50]} {leaked_text}"}
    docs = [(doc_id, text, len(text)) for doc_id, text in texts.items()]
    labels = [(doc_id, int(doc_id < 10)) for doc_id in texts]
    input_dir = write_tables(spark, tmp_path, docs, labels, [(1, leaked_text)])
    original_write = steps._write

    def write_with_executor_loss(df, target):
        stored_df = original_write(df, target)
        simulate_executor_loss(spark)
        return stored_df

    monkeypatch.setattr(steps, "_write", write_with_executor_loss)
    packed_df = corpus_pipeline.run(spark, input_dir).filter("start = 0")
    dropped_ids = {*range(10), *range(21, 35), 41, 42, 50}
    assert collect_sorted_rows(packed_df, "doc_id") == [
        (doc_id,) for doc_id in texts if doc_id not in dropped_ids
    ]


def test_failed_pipeline_resumes_from_first_incomplete_stage(
    spark, tmp_path, monkeypatch
):
    input_dir = write_tables(
        spark, tmp_path, [(n, "text", 4) for n in range(6)], [], []
    )
    argv = ["--data-dir", input_dir, "--output", f"{input_dir}/output"]
    started_stages = []

    def make_filter_stage(name, condition):
        def apply(spark, docs, data_dir):
            started_stages.append(name)
            return docs.filter(condition)

        return name, apply

    even_stage = make_filter_stage("even", "doc_id % 2 = 0")
    failing_condition = F.when(
        F.col("doc_id") == 4, F.raise_error("disk full")
    ).otherwise(True)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [even_stage, make_filter_stage("positive", failing_condition)],
    )
    with pytest.raises(Exception, match="disk full"):
        corpus_pipeline.main(argv)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [even_stage, make_filter_stage("positive", "doc_id > 0")],
    )
    corpus_pipeline.main(argv)
    assert started_stages == ["even", "positive", "positive"]
    assert collect_sorted_rows(
        spark.read.parquet(f"{input_dir}/output/positive"), "doc_id"
    ) == [(2,), (4,)]


def test_advance_deletes_only_earlier_steps(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    with steps.Steps() as checkpoints:
        df = spark.range(3)
        for _ in range(3):
            df = checkpoints.advance(df.selectExpr("id + 1 AS id"))
            assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
        assert collect_sorted_rows(df) == [(3,), (4,), (5,)]
    assert set(checkpoint_dir.iterdir()) == existing_paths


def test_discard_deletes_only_given_step(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    with steps.Steps() as checkpoints:
        retained_df = checkpoints.store(spark.range(2))
        expected_paths = set(checkpoint_dir.iterdir())
        checkpoints.discard(checkpoints.store(spark.range(3)))
        assert set(checkpoint_dir.iterdir()) == expected_paths
        assert collect_sorted_rows(retained_df) == [(0,), (1,)]
    assert set(checkpoint_dir.iterdir()) == existing_paths
