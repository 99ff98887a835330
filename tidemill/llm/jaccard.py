"""Exact Jaccard self-join on word shingles, using a grouped prefix join (Bouros et al., 2012).

1. Deduplicate documents by shingle set, and put sets with the same size and prefix into one
   *group*. Only groups are indexed.
2. Filter pairs of groups (:mod:`tidemill.llm.prefix_filter`) to get small, overlapping *clusters*
   of candidate groups.
3. Expand each cluster's groups into their sets, and use bitmaps to prune those that cannot be
   similar. Verify the rest in tiles of bounded size (:mod:`tidemill.llm.tiling`). Each tile emits
   a spanning forest and a link count per set, so no step materialises all pairs within a cluster
   of near-duplicates.
4. Merge the forests into connected components.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.batches import (
    Columns,
    make_arrow_udf,
    map_groups,
    lengths_to_parent_indices,
)
from tidemill.llm.columns import text_digest, sanitize_text
from tidemill.llm.components import find_connected_components
from tidemill.llm.prefix_filter import (
    SimilarityConfig,
    find_candidate_clusters,
    meets_jaccard_threshold,
    compute_signatures,
    split_clusters,
    union_components,
)
from tidemill.llm.steps import Steps, keep, temp_column_name
from tidemill.llm.tiling import cut_into_tiles
from tidemill.llm.words import distinct

_POSTINGS_PER_SET = 8
_BITMAPS_PER_SET = 8
_SHINGLES_PER_SET = 512
_COLUMNS_AT_ONCE = 2048


def link_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_sets: int = 768,
    sketch_bits: int = 20,
) -> DataFrame:
    """Find near-duplicates and return each row's id, ``n_shingles``, ``component_id``, ``n_links``.

    Words are split on ASCII whitespace and compared after lowercasing A-Z; shingles are compared
    by 64-bit hash. A text shorter than the shingle length is a single shingle. ``n_links`` counts
    the other rows similar to this one, and ``component_id`` is the smallest id in the connected
    component, including the row's own. The similarity threshold is inclusive.

    Null, empty and blank texts have no shingles or links. Duplicate rows link to each other. Rows
    with a null id link normally; ``component_id`` is null only if all ids in the component are.

    Each tile compares two blocks of about ``block_sets`` sets, or fewer if the sets are large.
    Frequent shingles are detected with ``2**sketch_bits`` counters. Neither setting affects the
    result.
    """
    with Steps() as steps:
        linked = _assign_components(
            docs, similarity, id_column, text_column, block_sets, sketch_bits, steps
        )
        return keep(
            linked.select(
                F.col("document.id").alias(id_column),
                F.col("size").alias("n_shingles"),
                F.col("first.id").alias("component_id"),
                "n_links",
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_sets: int = 768,
    sketch_bits: int = 20,
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`link_near_duplicates` component, unchanged.

    Ties on id are broken by the smallest text SHA-256. Texts without words are all kept, except
    that rows with the same id and text are always deduplicated.
    """
    key = temp_column_name()

    def build_key(doc_id: Column, digest: Column) -> Column:
        return F.concat_ws(":", doc_id.cast("bigint"), F.hex(digest)).alias(key)

    with Steps() as steps:
        linked = _assign_components(
            docs, similarity, id_column, text_column, block_sets, sketch_bits, steps
        )
        canonical = keep(
            linked.select(
                build_key(F.col("first.id"), F.col("first.digest"))
            ).distinct()
        )
    keyed_docs = docs.select("*", build_key(F.col(id_column), text_digest(text_column)))
    return keyed_docs.dropDuplicates([key]).join(canonical.hint("merge"), key).drop(key)


def _document_key(doc_id: Column, digest: Column) -> Column:
    """Build a struct that identifies a document and sorts by id, nulls last."""
    return F.struct(
        doc_id.isNull().alias("unnamed"), doc_id.alias("id"), digest.alias("digest")
    )


def _assign_components(
    docs: DataFrame,
    similarity: SimilarityConfig,
    id_column: str,
    text_column: str,
    block_sets: int,
    sketch_bits: int,
    steps: Steps,
) -> DataFrame:
    """Assign each row to a connected component.

    Returns ``document``, ``size``, ``n_links`` and ``first``, the component's canonical document.
    """
    texts = docs.select(
        F.col(id_column).cast("bigint").alias("id"),
        text_digest(text_column).alias("digest"),
        sanitize_text(text_column).alias("text"),
    )
    doc_key = _document_key(F.col("id"), F.col("digest")).alias("document")
    group_key = F.xxhash64("size", "prefix").alias("group")
    signatures = steps.store(
        compute_signatures(texts, similarity, sketch_bits).select(
            doc_key, "set_key", group_key, "size", "prefix", "histogram", "bitmap"
        )
    )
    documents = steps.store(signatures.select("document", "set_key", "size"))
    non_empty = signatures.filter("size > 0")
    sets = steps.store(
        non_empty.groupBy("set_key", "group", "size").agg(
            F.min("document").alias("document"),
            F.count("*").alias("copies"),
            F.first("bitmap").alias("bitmap"),
        )
    )
    shared_histogram = F.when(
        F.min("histogram") == F.max("histogram"), F.min("histogram")
    )
    # On a hash collision both groups are indexed, so their members only gain extra candidates.
    groups = steps.store(
        non_empty.groupBy("group", "size", "prefix").agg(
            shared_histogram.alias("histogram"),
            (F.min("set_key") != F.max("set_key")).alias("is_mixed"),
        )
    )
    steps.discard(signatures)
    within_groups = groups.filter("is_mixed").select(
        F.col("group").alias("cluster"), "group"
    )
    across_groups = find_candidate_clusters(
        groups, similarity, _POSTINGS_PER_SET * block_sets, steps
    )
    candidates = steps.store(across_groups.union(within_groups).distinct())
    steps.discard(groups)
    with Steps() as scratch:
        weight = _block_weight(_BITMAPS_PER_SET * block_sets)
        clusters = scratch.store(
            split_clusters(candidates, sets, similarity, weight, scratch)
        )
        merged = _merge_overlapping_clusters(clusters, scratch)
        members = steps.store(merged.join(sets.drop("group", "bitmap"), "set_key"))
    unique_texts = texts.drop("id").dropDuplicates(["digest"])
    with Steps() as scratch:
        verified = steps.store(
            _verify_candidates(members, unique_texts, similarity, block_sets, scratch)
        )

    roots = find_connected_components(verified.select("set_key", "linked_to"), steps)
    link_counts = verified.groupBy("set_key").agg(F.sum("links").alias("links"))
    linked_sets = steps.store(
        sets.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
        .join(link_counts, "set_key", "left")
        .select(
            "set_key",
            "document",
            F.coalesce("root", "set_key").alias("root"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
        .filter("n_links > 0")
    )
    canonical = linked_sets.groupBy("root").agg(F.min("document").alias("first"))
    assignments = steps.join_back(linked_sets.drop("document"), canonical, "root")
    return documents.join(assignments.hint("merge"), "set_key", "left").select(
        "document",
        "size",
        F.coalesce("first", "document").alias("first"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _block_weight(block_sets: int) -> Column:
    """Return the fraction of a block that a set occupies: higher for large sets, capped at 1."""
    return F.least(
        F.greatest(F.col("size") / _SHINGLES_PER_SET, F.lit(1)) / block_sets, F.lit(1)
    )


def _merge_overlapping_clusters(clusters: DataFrame, steps: Steps) -> DataFrame:
    """Merge each cluster into the overlapping cluster with the smallest id.

    Returns each ``set_key`` with its sorted ``clusters``. The same near-duplicates are found under
    many shingles, with slightly different members. A single merge pass combines them into one
    cluster without chaining unrelated clusters together, as a transitive closure would.
    """
    by_set = clusters.groupBy("set_key").agg(F.min("cluster").alias("least"))
    targets = (
        clusters.join(by_set, "set_key")
        .groupBy("cluster")
        .agg(F.min("least").alias("into"))
    )
    return (
        steps.join_back(clusters, targets, "cluster")
        .groupBy("set_key")
        .agg(F.sort_array(F.collect_set("into")).alias("clusters"))
    )


def _verify_candidates(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_sets: int,
    steps: Steps,
) -> DataFrame:
    """Return verified edges (``set_key``, ``linked_to``) with partial ``links`` counts per set.

    Jaccard distance satisfies the triangle inequality. Sets within half the distance threshold of
    a large cluster's centre are therefore all linked, and are compared only with the other sets.
    """
    memberships = (
        members.selectExpr("*", "document.digest")
        .join(texts.hint("merge"), "digest")
        .selectExpr("*", "posexplode(clusters) AS (rank, cluster)")
        .withColumn("earlier", F.slice("clusters", 1, F.col("rank")))
        .select("cluster", "set_key", "size", "copies", "earlier", "text")
    )
    is_close = make_arrow_udf(
        partial(_are_close_to_centres, similarity=similarity), "boolean"
    )
    passes, core = cut_into_tiles(
        memberships,
        "cluster",
        "set_key",
        _block_weight(block_sets),
        partial(_majority_set, similarity=similarity),
        is_close("text", "centre") & (F.size("earlier") == 0),
        steps,
        F.expr("min(set_key) FILTER (WHERE is_core) AS linked_to"),
        F.expr("sum(copies) FILTER (WHERE is_core) AS core_copies"),
    )
    tile_keys = ["cluster", "low", "high"]
    verify = partial(_verify_tiles, similarity=similarity)
    schema = "set_key binary, linked_to binary, links bigint"
    links = steps.store_each(
        map_groups(tiles, tile_keys, ["set_key"], verify, schema) for tiles in passes
    )
    if core is None:
        return links
    return links.union(core.selectExpr("set_key", "linked_to", "core_copies - copies"))


def _majority_set(rows: pa.RecordBatch, similarity: SimilarityConfig) -> bytes:
    sets = [distinct(hashes) for hashes, _ in similarity.shingles(rows["text"])]
    hashes, counts = np.unique(np.concatenate(sets), return_counts=True)
    return hashes[2 * counts > len(sets)].tobytes()


def _are_close_to_centres(
    texts: pa.Array, centres: pa.Array, similarity: SimilarityConfig
) -> list[bool]:
    threshold = (1 + similarity.ratio) / 2
    is_close = []
    for (hashes, _), centre in zip(similarity.shingles(texts), centres.to_pylist()):
        combined = np.concatenate(
            [distinct(hashes), np.frombuffer(centre or b"", np.uint64)]
        )
        is_close.append(
            meets_jaccard_threshold(
                len(combined) - len(distinct(combined)), len(combined), threshold
            )
        )
    return is_close


def _verify_tiles(
    rows: pa.RecordBatch, bounds: np.ndarray, similarity: SimilarityConfig
) -> Iterator[Columns]:
    sets = [distinct(hashes) for hashes, _ in similarity.shingles(rows["text"])]
    earlier = rows["earlier"].to_numpy(zero_copy_only=False)
    copies = rows["copies"].to_numpy()
    low, high, block = (rows[name].to_numpy() for name in ("low", "high", "block"))
    roots = np.arange(rows.num_rows)
    link_counts = np.zeros(rows.num_rows, np.int64)
    threshold = similarity.ratio
    for start, stop in pairwise(bounds):
        tile = slice(start, stop)
        adjacency = _similarity_mask(sets[tile], threshold)
        # Count each pair once: in the tile for its blocks, in the lowest-id cluster it shares.
        adjacency &= _intersection_sizes(earlier[tile]) == 0
        if low[start] != high[start]:
            adjacency &= block[tile, None] != block[tile]
        link_counts[tile] = adjacency @ copies[tile]
        roots[tile] = start + union_components(
            np.arange(stop - start), *np.nonzero(np.triu(adjacency))
        )
    matched = np.flatnonzero(link_counts)
    yield rows["set_key"].take(matched), rows["set_key"].take(
        roots[matched]
    ), link_counts[matched]


def _similarity_mask(sets: Sequence[np.ndarray], ratio: Fraction) -> np.ndarray:
    sizes = np.array([len(members) for members in sets])
    return meets_jaccard_threshold(
        _intersection_sizes(sets), sizes[:, None] + sizes, ratio
    )


def _intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes, with zeros on the diagonal.

    Computed by multiplying the incidence matrix by its transpose, using only shared elements.
    """
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    elements = elements[order]
    set_ids = lengths_to_parent_indices([len(members) for members in sets])[order]
    is_duplicate = np.zeros(len(elements) + 1, bool)
    is_duplicate[1:-1] = elements[1:] == elements[:-1]
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, _COLUMNS_AT_ONCE):
        chunk = slice(*np.searchsorted(columns, [start, start + _COLUMNS_AT_ONCE]))
        incidence = np.zeros((len(sets), columns[chunk][-1] - start + 1), np.float32)
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(overlaps, 0)
    return overlaps
