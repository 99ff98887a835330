"""Test top-k search against brute-force pairwise scoring."""

import random

import pytest

from tests.llm.corpora import table
from tests.support import collect_sorted_rows
from tidemill.llm.queries import nearest_embeddings
from tidemill.llm.search import top_matches

SCHEMA = "id bigint, weights map<bigint, bigint>"


def brute_force_top_matches(queries, corpus, k, skip_own_id):
    scores_by_query = {}
    for query_id, query in queries:
        for match_id, match in corpus:
            if (
                None in (query_id, query, match_id, match)
                or skip_own_id
                and query_id == match_id
            ):
                continue
            score = sum(
                (weight or 0) * (match.get(term) or 0) for term, weight in query.items()
            )
            scores = scores_by_query.setdefault(query_id, {})
            scores[match_id] = max(score, scores.get(match_id, score))
    return sorted(
        (query_id, rank, *match)
        for query_id, scores in scores_by_query.items()
        for rank, match in enumerate(
            sorted(scores.items(), key=lambda m: (-m[1], m[0]))[:k], 1
        )
    )


@pytest.mark.parametrize(
    ("k", "block_rows", "skip_own_id"), [(4, 7, True), (200, 4096, False)]
)
def test_sparse_vectors_with_ties_duplicates_and_nulls(
    spark, k, block_rows, skip_own_id
):
    rng = random.Random(0)
    corpus = [
        (
            vec_id,
            {
                term: rng.randrange(-2, 3)
                for term in rng.sample(range(-3, 9), vec_id % 5)
            },
        )
        for vec_id in range(90)
    ]
    corpus += [
        *corpus[:9],
        (3, {0: 2**31}),
        (None, {0: 9}),
        (91, None),
        (92, {0: None, 2**40: 1}),
    ]
    queries = [*corpus[::2], (500, {77: 1})]
    input_dfs = table(spark, queries, SCHEMA), table(spark, corpus, SCHEMA)
    result_df = top_matches(
        *input_dfs, k, skip_own_id=skip_own_id, block_rows=block_rows
    )
    assert collect_sorted_rows(result_df) == brute_force_top_matches(
        queries, corpus, k, skip_own_id
    )


def test_empty_queries_or_corpus_returns_no_matches(spark):
    vectors_df = table(spark, [(1, {1: 1})], SCHEMA)
    empty_df = table(spark, [], SCHEMA)
    assert (
        collect_sorted_rows(
            top_matches(vectors_df, empty_df, 3).union(
                top_matches(empty_df, vectors_df, 3)
            )
        )
        == []
    )


def test_large_weight_scores_are_exact_or_clamped_on_overflow(spark):
    queries = table(spark, [(0, {0: 2**62, 1: 2**62 - 1})], SCHEMA)
    corpus = table(
        spark, [(1, {0: 8, 1: -8}), (2, {0: 4}), (3, {0: -4}), (4, {1: 1})], SCHEMA
    )
    actual = collect_sorted_rows(
        top_matches(queries, corpus, 4), "rank", "match_id", "score"
    )
    assert actual == [
        (1, 2, 2**63 - 1),
        (2, 4, 2**62 - 1),
        (3, 1, 8),
        (4, 3, 1 - 2**63),
    ]


def test_ignores_invalid_embeddings(spark, tmp_path):
    invalid_vectors = [None, [None, 1.0], [float("nan")], [float("-inf")]]
    rows = [(0, [1.0, -0.001]), (1, [0.5]), (2, []), (3, [0.0, 1.0, 7.0])]
    rows += [(50 * i, vector) for i, vector in enumerate(invalid_vectors, 1)]
    embeddings_df = table(spark, rows, "vec_id bigint, embedding array<float>")
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    result_df = nearest_embeddings(spark, str(tmp_path))
    assert collect_sorted_rows(result_df) == [
        (0, 1, 1, 256 * 128),
        (0, 2, 2, 0),
        (0, 3, 3, -256),
    ]
