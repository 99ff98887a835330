"""Exact top-k search by inner product, with term-at-a-time accumulation.

Queries are partitioned into blocks and the corpus into shards, both of bounded size. Each
(block, shard) pair, or *cell*, is scored in one task. Nothing is broadcast, so both sides may be of
any size.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemill.llm.batches import Columns, map_groups, lengths_to_parent_indices

_MAX_SCORE = 2**63 - 1
_NO_SCORE = -(2**63)
# Queries scored per pass over the postings, sized so their accumulators fit in the CPU cache.
_QUERIES_PER_PASS = 32


def top_matches(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    id_column: str = "id",
    vector_column: str = "weights",
    skip_own_id: bool = False,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``match_id`` and ``score``.

    A vector is a map from integer terms to integer weights; missing terms and null weights count
    as 0. Every corpus row is scored, even if it shares no term with the query. Ranks start at 1,
    ties go to the smaller id, and a query gets fewer than ``k`` rows only if there are fewer ids.

    Scores are exact, but clamped to the 64-bit range. Rows with a null id or vector are ignored.
    Rows that share an id are treated as one item with their maximum score.
    """
    if k < 1 or block_rows < 1:
        raise ValueError("k and block_rows must be at least 1")
    n_blocks, n_shards = (
        max(1, math.ceil(df.count() / block_rows)) for df in (queries, corpus)
    )

    def assign_cells(
        df: DataFrame,
        partition_column: str,
        n_partitions: int,
        replica_column: str,
        n_replicas: int,
    ) -> DataFrame:
        return _prepare_vectors(df, id_column, vector_column).select(
            "*",
            F.lit(partition_column == "block").alias("is_query"),
            F.pmod(F.xxhash64("id", "entries"), F.lit(n_partitions))
            .cast("int")
            .alias(partition_column),
            F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))).alias(
                replica_column
            ),
        )

    cells = assign_cells(queries, "block", n_blocks, "shard", n_shards).unionByName(
        assign_cells(corpus, "shard", n_shards, "block", n_blocks)
    )
    top_k_per_shard = map_groups(
        cells,
        ["block", "shard"],
        ["is_query", "id"],
        partial(_search_cells, k=k, skip_own_id=skip_own_id),
        "query_id bigint, match_id bigint, score bigint",
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "match_id")
    return (
        top_k_per_shard.groupBy("query_id", "match_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "match_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    entries = F.map_entries(F.col(vector_column).cast("map<bigint, bigint>"))
    vectors = df.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.filter(entries, lambda entry: entry["value"] != 0).alias("entries"),
    )
    return vectors.dropna().distinct()


def _search_cells(
    cells: pa.RecordBatch, bounds: np.ndarray, k: int, skip_own_id: bool
) -> Iterator[Columns]:
    for start, stop in pairwise(bounds):
        cell = cells[start:stop]
        n_shard_rows = cell["is_query"].false_count
        if not n_shard_rows:
            continue
        shard = cell[:n_shard_rows]
        block = cell[n_shard_rows:]
        index = _build_inverted_index(shard["entries"])
        may_overflow = (
            _max_l2_norm(shard["entries"]) * _max_l2_norm(block["entries"])
            > _MAX_SCORE / 2
        )
        corpus_ids, group_starts = np.unique(shard["id"].to_numpy(), return_index=True)
        for offset in range(0, block.num_rows, _QUERIES_PER_PASS):
            queries = block.slice(offset, _QUERIES_PER_PASS)
            query_ids = queries["id"].to_numpy()
            scores = np.zeros(
                (n_shard_rows, queries.num_rows), object if may_overflow else np.int64
            )
            _accumulate_scores(index, queries["entries"], scores)
            scores = scores.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)
            scores = np.maximum.reduceat(scores, group_starts).T.copy()
            if skip_own_id:
                scores[query_ids[:, None] == corpus_ids] = _NO_SCORE
            query_idx, match_idx = np.nonzero(_top_k_mask(scores, k))
            yield query_ids[query_idx], corpus_ids[match_idx], scores[
                query_idx, match_idx
            ]


def _build_inverted_index(
    vectors: pa.ListArray,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each term to its posting list of row indices and weights."""
    terms, weights = (column.to_numpy() for column in vectors.flatten().flatten())
    rows = lengths_to_parent_indices(vectors.value_lengths().to_numpy())
    order = np.argsort(terms, kind="stable")
    unique_terms, starts = np.unique(terms[order], return_index=True)
    postings = np.split(order, starts[1:])
    return {
        term: (rows[idx], weights[idx])
        for term, idx in zip(unique_terms.tolist(), postings)
    }


def _max_l2_norm(vectors: pa.ListArray) -> float:
    """Return the largest L2 norm. The product of two norms bounds any partial inner product."""
    weights = vectors.flatten().field("value").to_numpy().astype(float)
    squared_norms = np.bincount(
        lengths_to_parent_indices(vectors.value_lengths().to_numpy()), weights**2
    )
    return math.sqrt(squared_norms.max(initial=0))


def _accumulate_scores(index: dict, queries: pa.ListArray, scores: np.ndarray) -> None:
    """Fill one dense column of ``scores`` per query, scatter-adding one posting list at a time."""
    for term, (query_indices, query_weights) in _build_inverted_index(queries).items():
        if term in index:
            rows, weights = index[term]
            factors = np.zeros(len(queries), scores.dtype)
            factors[query_indices] = query_weights
            scores[rows] += weights[:, None] * factors


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's top ``k`` scores without sorting. Ties go to the lowest index."""
    k = min(k, scores.shape[1])
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    n_remaining = k - is_above.sum(axis=1, keepdims=True)
    return (is_above | is_tied & (is_tied.cumsum(axis=1) <= n_remaining)) & (
        scores != _NO_SCORE
    )
