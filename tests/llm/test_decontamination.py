"""Test n-gram decontamination against a brute-force search. All benchmark items are synthetic."""

import random
import re

import pytest

from tests.llm.corpora import documents, generate_prose, table
from tests.support import sort_rows, collect_sorted_rows
from tidemill.llm import decontamination
from tidemill.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tidemill.llm.steps import keep
from tidemill.session import MAX_BROADCAST_BYTES


def benchmark(spark, items):
    return table(spark, items, "item_id bigint, text string")


def brute_force_contamination(doc_id, text, items):
    def tokenize(raw_text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (raw_text or "").encode().lower()
        )

    doc_words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        width = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        } - {()}
        for start in range(len(doc_words)):
            if tuple(doc_words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return doc_id, len(doc_words), sorted(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("max_broadcast_bytes", [2**20, 0])
def test_matches_brute_force_with_and_without_broadcast(
    spark, configure, max_broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(MAX_BROADCAST_BYTES, max_broadcast_bytes)
    rng = random.Random(0)
    question = generate_prose(rng, 25).split()
    items = [
        (1, " ".join(question)),
        (10, " ".join(question[5:15])),
        (2, "Caf\xe9 au lait"),
    ]
    items += [items[0], (2, "solo"), (None, "no name"), (3, None), (4, " ?! ")]
    texts = [
        f"{generate_prose(rng, 5)} {' - '.join(question[:n]).title()}!"
        for n in (9, 10, 11, 25)
    ]
    texts += [
        None,
        "",
        "CAF\xe9_AU\nLAIT",
        "CAF\xc9 au lait",
        "solos",
        "no name, no name; solo",
    ]
    texts += [generate_prose(rng, 30_000) + " solo" * 30_000]
    rows = [*enumerate(texts), (1, texts[1]), (1, texts[2]), (None, "solo")]
    result_df = find_contamination(documents(spark, rows), benchmark(spark, items))
    expected = sort_rows(brute_force_contamination(*row, items) for row in rows)
    assert (
        collect_sorted_rows(result_df, "doc_id", "n_words", "hit_words", "items")
        == expected
    )


def test_word_boundaries_match_brute_force(spark):
    chars = [*map(chr, range(256)), "\u2028", "\u212a", "\u3000", "\U0001f600"]
    items = [(1, "left right"), (2, "leftkright")]
    rows = [(i, f"{char}Left{char}RIGHT{char}") for i, char in enumerate(chars)]
    rows += [(-i, f"Left{char}RIGHT") for i, char in enumerate(chars, 1)]
    result_df = find_contamination(documents(spark, rows), benchmark(spark, items))
    expected = sort_rows(brute_force_contamination(*row, items) for row in rows)
    assert (
        collect_sorted_rows(result_df, "doc_id", "n_words", "hit_words", "items")
        == expected
    )


def test_removes_contaminated_documents_or_spans(spark):
    benchmark_df = benchmark(spark, [(1, "what is two plus two")])
    clean_rows = [(2, "Two plus one."), (3, None)]
    docs = documents(spark, [(1, "> Quiz: What is TWO plus two? Four."), *clean_rows])
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark_df, n=3)
    ) == collect_sorted_rows(documents(spark, clean_rows))
    cleaned_df = remove_contaminated_spans(docs, benchmark_df, n=3)
    assert collect_sorted_rows(cleaned_df) == collect_sorted_rows(
        documents(spark, [(1, "> Quiz: Four."), *clean_rows])
    )


def test_handles_empty_benchmark_or_corpus(spark):
    result_df = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert collect_sorted_rows(result_df, "n_words", "hit_words", "items") == [
        (2, [], [])
    ]
    assert (
        collect_sorted_rows(
            find_contamination(documents(spark, []), benchmark(spark, [(1, "a")]))
        )
        == []
    )


def test_plan_avoids_python_udfs_and_materializes_only_matched_ngrams(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(decontamination, "keep", lambda df: df.explain() or keep(df))
    find_contamination(
        documents(spark, [(1, "a b")]), benchmark(spark, [(1, "a")])
    ).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Python" not in plan
    assert not re.search(r"Filter .*slice\(", plan)
