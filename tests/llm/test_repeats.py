"""Test suffix sorting against ``sorted`` and substring deduplication against brute force."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, generate_prose
from tests.support import sort_rows, collect_sorted_rows
from tidemill.llm.repeats import remove_repeats
from tidemill.llm.suffix_sort import sort_suffixes


def brute_force_remove_repeats(rows, length):
    def sort_key(row):
        return (
            row[0] is None,
            row[0] or 0,
            hashlib.sha256((row[1] or "").encode()).digest(),
        )

    seen, results = set(), {}
    for row in sorted(set(rows), key=sort_key):
        text = (row[1] or "").encode()
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if text[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(text[start : start + length])
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results[row] = (
            row[0],
            deduplicated,
            [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
        )
    return sort_rows(results[row] for row in rows)


def collect_results(df):
    rows = df.select("doc_id", "kept", "removed").collect()
    return sort_rows(
        (doc_id, deduplicated, list(map(tuple, spans)))
        for doc_id, deduplicated, spans in rows
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"\0", b"\xff", b"a" * 30, b"ab" * 11]), min_size=50
    ),
    st.integers(8, 50),
    st.sampled_from([0, 8, 24]),
)
def test_suffix_sort_is_stable_at_any_depth(fragments, depth, shallow_depth):
    text = b"".join(fragments)
    starts = np.arange(len(text) - depth + 1)
    suffixes, is_group_start = sort_suffixes(
        np.frombuffer(text, np.uint8), starts, starts % 2, depth, shallow_depth
    )
    keys = [(start % 2, text[start : start + depth]) for start in starts.tolist()]
    assert suffixes.tolist() == sorted(starts.tolist(), key=keys.__getitem__)
    assert [keys[start] for start in suffixes[is_group_start]] == sorted(set(keys))


@pytest.mark.parametrize(("length", "bucket_rows"), [(100, 4096), (100, 3), (9, 40)])
def test_remove_repeats_matches_brute_force(spark, length, bucket_rows):
    rng = random.Random(length)
    passage = generate_prose(rng, 60)
    long_text = generate_prose(rng, 12_000)
    texts = [
        generate_prose(rng, 9)
        + passage[: rng.randrange(90, 300)]
        + generate_prose(rng, 9)
        for _ in range(40)
    ]
    texts += [f"<{passage[-size:]}>" for size in range(90, 102)]
    texts += [
        None,
        "",
        "short",
        "short",
        "a" * 100,
        "a" * 101,
        "\xe9" * 400,
        "de " * 30_000,
    ]
    texts += [
        long_text + passage,
        long_text[60_000:70_000],
        passage,
        passage,
        passage * 3,
    ]
    texts += ["z" * 70_000, "z" * 120 + "!"]
    rows = list(zip(rng.sample(range(-99, 99), len(texts)), texts))
    rows += [
        *rows[:5],
        (None, passage),
        (None, "b" * 150),
        (rows[7][0], rows[7][1] + " and more"),
    ]
    result_df = remove_repeats(documents(spark, rows), length, bucket_rows=bucket_rows)
    assert collect_results(result_df) == brute_force_remove_repeats(rows, length)


def test_empty_input_preserves_columns_and_returns_no_rows(spark):
    docs = documents(spark, [])
    result_df = remove_repeats(docs)
    assert result_df.columns == [*docs.columns, "kept", "removed"]
    assert collect_sorted_rows(result_df) == []
