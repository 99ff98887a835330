"""Test the corpus reports and pipeline on stored datasets and synthetic edge-case tables."""

import hashlib
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import test_line_templates, test_repeats, test_secret_scan
from tests.llm.corpora import generate_prose, table
from tests.llm.test_chat import sha256
from tests.llm.test_packing import read_tokenizer_definition
from tests.support import (
    assert_same_rows,
    connect,
    sort_rows,
    collect_sorted_rows,
    run_ahead,
)
from tidemill.llm import queries, queries_sql
from tidemill.llm.line_templates import TemplateTreeConfig
from tidemill.llm.steps import keep
from tidemill.llm.tables import read_corpus_table


def fetch_documents(db):
    return db.sql("SELECT doc_id, text FROM documents ORDER BY doc_id").fetchall()


def check_lines(rows, db):
    expected = test_line_templates.brute_force_drop_recurring_lines(
        fetch_documents(db), TemplateTreeConfig()
    )
    assert sort_rows(row[:2] for row in rows) == expected != fetch_documents(db)


def check_repeats(rows, db):
    actual = [
        (r.doc_id, r.n_bytes - r.n_removed, r.n_spans, r.kept_sha256)
        for r in sorted(rows)
    ]
    assert actual == [
        (
            doc_id,
            len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, retained_bytes, spans in test_repeats.brute_force_remove_repeats(
            fetch_documents(db), 100
        )
    ]


def check_secrets(rows, db):
    for row, (_, text) in zip(sorted(rows), fetch_documents(db), strict=True):
        spans = [
            ":".join(map(str, span)) for span in test_secret_scan.brute_force_scan(text)
        ]
        assert row.base_sha256 == sha256(",".join(spans))
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(spans) <= set(row.spans.split(","))


def check_pieces(rows, db):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    pieces = iter(sorted(rows))
    for doc_id, text in fetch_documents(db):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        start = 0
        while start < len(ids):
            piece = next(pieces)
            crc = zlib.crc32(ids[start : start + piece.length])
            assert piece[:5] == (doc_id, start, piece.length, crc, len(ids))
            start += piece.length
    assert next(pieces, None) is None
    assert sum(row.length for row in rows) > 0.99 * 2048 * len(
        {row.sequence_id for row in rows}
    )


def held_out_recalls(rows, db, label_col):
    """Return the recall for classes 0 and 1 on the held-out set."""
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    labels = dict(db.sql(f"SELECT doc_id, {label_col} FROM labels").fetchall())
    pairs = [(labels.get(row.doc_id), row.predicted) for row in rows if row.held_out]
    return [
        np.mean([predicted == k for label, predicted in pairs if label == k])
        for k in (0, 1)
    ]


def check_toxicity(rows, db):
    clean_recall, toxic_recall = held_out_recalls(rows, db, "toxic")
    # Label noise limits recall: 5% of the texts labelled toxic contain no abuse.
    assert clean_recall >= 0.97 and toxic_recall >= 0.85


def check_quality(rows, db):
    assert min(held_out_recalls(rows, db, "quality")) >= 0.97


CHECKS = {
    ("nearest_embeddings", "sf0.01"): None,
    ("benchmark_overlap", "sf0.01"): None,
    ("near_duplicate_components", "sf0.01"): None,
    ("documents_without_boilerplate", "sf0.01"): check_lines,
    ("repeated_passages", "sf0.01"): check_repeats,
    ("secret_findings", "sf0.01"): check_secrets,
    ("packed_pieces", "sf0.01"): check_pieces,
    ("toxicity_scores", "sf0.1"): check_toxicity,
    ("quality_scores", "sf0.1"): check_quality,
}


def get_scale_dir(data_dirs, scale):
    return str(Path(data_dirs["typical"]).with_name(scale))


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    def run_query(name, scale):
        df = getattr(queries, name)(spark, get_scale_dir(data_dirs, scale))
        return df.dtypes, df.collect()

    with run_ahead(request, run_query) as get_result:
        yield get_result


@pytest.mark.parametrize(("name", "scale"), CHECKS)
def test_report(request, results, data_dirs, name, scale):
    (dtypes, rows), db = results(request.node), connect(get_scale_dir(data_dirs, scale))
    if check := CHECKS[name, scale]:
        check(rows, db)
        return
    expected = db.sql(getattr(queries_sql, name.upper()))
    actual_schema = [(column, db.sqltype(dtype)) for column, dtype in dtypes]
    assert actual_schema == list(zip(expected.columns, expected.types))
    assert_same_rows(rows, expected.fetchall())


def write_tables(spark, data_dir, docs, labels, benchmark_items):
    tables = {
        "documents": ("doc_id bigint, text string, n_chars bigint", docs),
        "labels": ("doc_id bigint, toxic int", labels),
        "benchmark": ("item_id bigint, text string", benchmark_items),
    }
    for name, (schema, rows) in tables.items():
        table(spark, rows, schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_applies_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    texts = {doc_id: generate_prose(rng, 80) for doc_id in range(100)}
    toxic_ids = range(10)
    footer_ids = range(20, 35)
    benchmark_text = generate_prose(rng, 12)
    cleaned_texts = {doc_id: texts[doc_id] for doc_id in footer_ids[1:]}
    texts |= {doc_id: f"{texts[doc_id]} nitwit" for doc_id in toxic_ids}
    texts |= {
        doc_id: f"{texts[doc_id]}\nPage {doc_id} of this site" for doc_id in footer_ids
    }
    texts |= {35: "Page 35 of this site", 41: texts[40], 42: texts[40] + " more"}
    texts |= {
        50: f"{texts[50]} {benchmark_text}",
        60: None,
        61: "",
        62: "long " * 50_000,
        None: "no id",
    }
    docs = [(doc_id, text, text and len(text) or 0) for doc_id, text in texts.items()]
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(100)]
    data_dir = write_tables(
        spark, tmp_path, [*docs, docs[70]], labels, [(1, benchmark_text)]
    )

    df = read_corpus_table(spark, data_dir, "documents")
    input_dtypes, remaining_ids = df.dtypes, set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [toxic_ids, [35], [41, 42], [50]]
    ):
        df = keep(stage(spark, df, data_dir))
        remaining_ids -= set(dropped_ids)
        assert df.dtypes == input_dtypes
        assert {
            doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")
        } == remaining_ids
    final_texts = texts | cleaned_texts
    expected = [
        (doc_id, final_texts[doc_id], len(final_texts[doc_id] or ""))
        for doc_id in remaining_ids
    ]
    assert_same_rows(collect_sorted_rows(df, "doc_id", "text", "n_chars"), expected)
    first_pieces_df = corpus_pipeline.STAGES[-1][1](spark, df, data_dir).filter(
        "start = 0"
    )
    assert collect_sorted_rows(first_pieces_df, "doc_id") == collect_sorted_rows(
        df, "doc_id"
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], []))
        )
        == []
    )
