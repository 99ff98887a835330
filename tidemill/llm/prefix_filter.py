"""Prefix filtering to generate candidates for a similarity join on shingle sets.

Under a global shingle ordering, two sets that meet the threshold must share a shingle among their
first few elements, their *prefixes*. Any ordering is correct, but putting rare shingles first
yields fewer candidates. Here, shingles that are frequent in a corpus-wide sketch sort last, and the
rest sort longest first, since long phrases rarely recur by chance.

Each posting carries only a fixed-size histogram, which cannot distinguish long texts: any two that
quote the same passage would pass. Candidates are therefore filtered again using bitmaps that scale
with set size (:mod:`tidemill.llm.bitmaps`) before any text is shuffled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.batches import (
    Columns,
    make_arrow_udf,
    map_batches,
    map_groups,
    lengths_to_parent_indices,
)
from tidemill.llm.bitmaps import build_bitmap, make_hamming_distance, majority_bitmap
from tidemill.llm.steps import Steps
from tidemill.llm.tiling import count_passes, cut_into_tiles, map_slices
from tidemill.llm.words import distinct, shingles, split_words

_SIGNATURE = (
    "id bigint, digest binary, set_key binary, size bigint, prefix array<bigint>, "
    "histogram binary, bitmap binary"
)
_HISTOGRAM_BINS = 64
_COUNTERS_PER_ROW = 2**13
# Approximate factor by which a posting grows when its histogram is attached.
_POSTING_GROWTH = 6
# Number of copies of a set's bitmap that fit in the storage used by its prefix.
_BITMAPS_PER_PREFIX = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle ``width`` (in words) and the Jaccard ``threshold`` at which texts are similar."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0.01 <= self.threshold <= 1:
            raise ValueError(f"not a usable similarity: {self}")

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, avoiding floating-point error at the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def shingles(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Return the shingle hashes and lengths for each text after ASCII lowercasing."""
        return shingles(split_words(pc.ascii_lower(texts)), self.width)


def meets_jaccard_threshold(
    overlap: np.ndarray, size_sums: np.ndarray, ratio: Fraction
) -> np.ndarray:
    """Check whether set pairs meet the Jaccard threshold, given their overlap and summed sizes."""
    return (
        overlap * (ratio.numerator + ratio.denominator) >= size_sums * ratio.numerator
    )


def compute_signatures(
    texts: DataFrame, similarity: SimilarityConfig, sketch_bits: int
) -> DataFrame:
    """Replace each ``text`` with its shingle set's key, size, prefix, histogram and bitmap."""
    frequencies = _estimate_shingle_frequencies(texts, similarity, sketch_bits)
    frequencies_broadcast = texts.sparkSession.sparkContext.broadcast(frequencies)

    def build_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        ratio = similarity.ratio
        for batch in batches:
            batch_shingles = similarity.shingles(batch["text"])
            signatures = [
                _build_signature(*doc_shingles, frequencies_broadcast.value, ratio)
                for doc_shingles in batch_shingles
            ]
            yield batch["id"], batch["digest"], *zip(*signatures)

    return map_batches(texts, build_signatures, _SIGNATURE)


def find_candidate_clusters(
    groups: DataFrame, similarity: SimilarityConfig, block_rows: int, steps: Steps
) -> DataFrame:
    """Return ``(cluster, group)`` rows in which potentially similar groups share a cluster.

    Within each prefix shingle's posting list, group pairs are filtered by size, position and
    histogram. Candidate pairs are not materialised, since their number can be quadratic; instead,
    each connected component is labelled with its minimum group ID. In a long list, groups whose
    histogram is close to the list's median are assigned to one cluster without pairwise comparison.

    The fraction of shared postings grows with the corpus. Posting lists are therefore processed in
    enough slices that each, histograms included, fits in the storage used by the raw postings.
    """
    postings = groups.select(
        "group", F.posexplode("prefix").alias("position", "shingle")
    )
    group_features = groups.select("group", "size", "histogram")
    with Steps() as index_steps:
        shared_postings = index_steps.store(
            index_steps.join_back(
                postings, _representative_shingles(postings), "shingle"
            )
        )
        n_postings = groups.agg(F.sum(F.size("prefix"))).first()[0] or 0
        row_budget = n_postings / _POSTING_GROWTH
        n_slices = count_passes(
            shared_postings.count() / block_rows, row_budget / block_rows
        )
        process_slice = partial(
            _filter_posting_lists, ratio=similarity.ratio, block_rows=block_rows
        )
        return map_slices(
            shared_postings.join(group_features, "group"),
            "shingle",
            n_slices,
            process_slice,
            steps,
        )


def split_clusters(
    clusters: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    weight: Column,
    steps: Steps,
) -> DataFrame:
    """Split ``clusters`` into connected components using the bitmap filter.

    ``sets`` provides each set's ``group``, ``size`` and ``bitmap``; ``weight`` is the fraction of a
    block the bitmap occupies. Returns ``(cluster, set_key)`` rows, omitting sets with no candidates.
    """
    set_features = sets.select("group", "set_key", "size", "bitmap")
    memberships = clusters.join(set_features.hint("merge"), "group")
    membership_blocks, set_blocks = (
        df.agg(F.sum(weight)).first()[0] or 0 for df in (memberships, sets)
    )
    n_slices = count_passes(membership_blocks, _BITMAPS_PER_PREFIX * set_blocks)
    process_slice = partial(_split_by_bitmaps, ratio=similarity.ratio, weight=weight)
    return map_slices(memberships, "cluster", n_slices, process_slice, steps).distinct()


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the given pairs and return ``roots``, the minimum index in each element's component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def _representative_shingles(postings: DataFrame) -> DataFrame:
    """Deduplicate posting lists with multiple groups, returning the minimum ``shingle`` of each.

    All shingles in a shared passage have the same posting list. The first shingle two groups share
    is the minimum for its list, so dropping the others loses no candidate pairs.
    """
    list_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("length"),
        F.min("group").alias("least"),
        F.bit_xor("group").alias("xor"),
    )
    grouped_lists = list_stats.filter("length > 1").groupBy("length", "least", "xor")
    return grouped_lists.agg(F.min("shingle").alias("shingle")).select("shingle")


def _filter_posting_lists(
    postings: DataFrame, steps: Steps, ratio: Fraction, block_rows: int
) -> DataFrame:
    histogram_filter_udf = make_arrow_udf(
        partial(_passes_histogram_filter, ratio=ratio), "boolean"
    )
    passes, core = cut_into_tiles(
        postings,
        "shingle",
        "group",
        F.lit(1 / block_rows),
        _median_histogram,
        histogram_filter_udf("size", "histogram", "centre"),
        steps,
        F.min(F.when(F.col("is_core"), F.col("group"))).alias("cluster"),
    )
    tile_keys = ["shingle", "low", "high"]
    filter_pairs = partial(_filter_group_pairs, ratio=ratio)
    schema = "cluster bigint, group bigint"
    clusters = steps.store_each(
        map_groups(
            tiles.drop("block"), tile_keys, ["size"], filter_pairs, schema
        ).distinct()
        for tiles in passes
    )
    return clusters if core is None else clusters.union(core.select("cluster", "group"))


def _split_by_bitmaps(
    seats: DataFrame, steps: Steps, ratio: Fraction, weight: Column
) -> DataFrame:
    bitmap_filter_udf = make_arrow_udf(
        partial(_passes_bitmap_filter, ratio=ratio), "boolean"
    )
    passes, core = cut_into_tiles(
        seats,
        "cluster",
        "set_key",
        weight,
        lambda block: majority_bitmap(block["bitmap"]),
        bitmap_filter_udf("size", "bitmap", "centre"),
        steps,
        F.min(F.when(F.col("is_core"), F.col("group"))).alias("part"),
    )
    tile_keys = ["cluster", "low", "high"]
    filter_pairs = partial(_filter_set_pairs, ratio=ratio)
    schema = "cluster bigint, set_key binary"
    subclusters = steps.store_each(
        map_groups(tiles, tile_keys, ["size"], filter_pairs, schema) for tiles in passes
    )
    return (
        subclusters
        if core is None
        else subclusters.union(core.select("part", "set_key"))
    )


def _estimate_shingle_frequencies(
    texts: DataFrame, similarity: SimilarityConfig, sketch_bits: int
) -> np.ndarray:
    """Estimate log document frequency above collision noise for ``2**sketch_bits`` hash buckets."""
    n_counters = 2**sketch_bits

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counters = np.zeros(n_counters, np.uint32)
        for batch in batches:
            sets = [
                distinct(hashes) for hashes, _ in similarity.shingles(batch["text"])
            ]
            np.add.at(
                counters,
                np.concatenate(sets).view(np.int64) & n_counters - 1,
                np.uint32(1),
            )
        for start in range(0, n_counters, _COUNTERS_PER_ROW):
            if (chunk := counters[start : start + _COUNTERS_PER_ROW]).any():
                yield [start], [chunk.tobytes()]

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, chunk in zip(*(column.to_pylist() for column in batch.columns)):
                totals[start] = totals.get(start, 0) + np.frombuffer(
                    chunk, np.uint32
                ).astype(int)
        yield list(totals), [chunk.tobytes() for chunk in totals.values()]

    schema = "start int, counters binary"
    partial_counts = map_batches(texts.select("text"), count_shingles, schema)
    counters = np.zeros(n_counters, int)
    with Steps() as steps:
        totals = steps.store(
            map_batches(partial_counts.repartition("start"), merge_counts, schema)
        )
        for start, chunk in totals.collect():
            counters[start : start + _COUNTERS_PER_ROW] = np.frombuffer(chunk, int)
    p16, median, p84 = np.percentile(counters, [16, 50, 84])
    excess = (counters - median) / (2 * (p84 - p16) + 4)
    return np.log2(2 * excess.clip(min=0.5)).clip(max=15).astype(np.uint8)


def _build_signature(
    hashes: np.ndarray, sizes: np.ndarray, frequencies: np.ndarray, ratio: Fraction
) -> tuple[bytes, int, np.ndarray, bytes, bytes]:
    unique_hashes = distinct(hashes)
    # Rank layout: 4 bits of frequency, 6 bits of inverted length and 53 bits of the shingle hash.
    ranks = (
        frequencies[hashes.view(np.int64) & len(frequencies) - 1].astype(np.int64) << 6
    )
    ranks = (ranks + 63 - np.minimum(sizes, 63)) << 53 | (hashes >> np.uint64(11)).view(
        np.int64
    )
    prefix = distinct(ranks)[
        : len(unique_hashes) - ceil(len(unique_hashes) * ratio) + 1
    ]
    bins = (unique_hashes % np.uint64(_HISTOGRAM_BINS)).view(np.int64)
    histogram = np.bincount(bins, minlength=_HISTOGRAM_BINS).astype(np.uint8)
    set_key = xxhash.xxh3_128_digest(unique_hashes.tobytes())
    return (
        set_key,
        len(unique_hashes),
        prefix,
        histogram.tobytes(),
        build_bitmap(unique_hashes, len(prefix)),
    )


def _decode_histograms(column: pa.Array) -> np.ndarray:
    """Decode each histogram into a row of counts, treating nulls as all zeros."""
    data = b"".join(column.fill_null(bytes(_HISTOGRAM_BINS)).to_pylist())
    return np.frombuffer(data, np.uint8).reshape(-1, _HISTOGRAM_BINS)


def _histogram_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a lower bound on the symmetric difference size of sets with these histograms."""
    # Counts wrap around at 256, so the smaller modular difference is a lower bound.
    return np.minimum(left - right, right - left).sum(axis=1, dtype=np.int64)


def _median_histogram(postings: pa.RecordBatch) -> bytes:
    return (
        np.median(_decode_histograms(postings["histogram"]), axis=0)
        .astype(np.uint8)
        .tobytes()
    )


def _passes_histogram_filter(
    sizes: pa.Array, own: pa.Array, centres: pa.Array, ratio: Fraction
) -> np.ndarray:
    size_sums = 2 * sizes.to_numpy()
    distances = _histogram_distance(
        _decode_histograms(pc.coalesce(own, centres)), _decode_histograms(centres)
    )
    return meets_jaccard_threshold((size_sums - distances) // 2, size_sums, ratio)


def _passes_bitmap_filter(
    sizes: pa.Array, own: pa.Array, centres: pa.Array, ratio: Fraction
) -> np.ndarray:
    size_sums = 2 * sizes.to_numpy()
    indices = np.arange(len(own))
    centres = pc.coalesce(centres, own)
    distances = make_hamming_distance(pa.concat_arrays([own, centres]))(
        indices, indices + len(own)
    )
    # Folding a bitmap to a much smaller width would make any set appear similar.
    is_comparable = (
        pc.binary_length(own).to_numpy() <= 2 * pc.binary_length(centres).to_numpy()
    )
    return is_comparable & meets_jaccard_threshold(
        (size_sums - distances) // 2, size_sums, ratio
    )


def _filter_group_pairs(
    rows: pa.RecordBatch, bounds: np.ndarray, ratio: Fraction
) -> Iterator[Columns]:
    sizes = rows["size"].to_numpy()
    positions = rows["position"].to_numpy()
    has_histogram = rows["histogram"].is_valid().to_numpy(zero_copy_only=False)
    histograms = _decode_histograms(rows["histogram"])
    suffix_sizes = sizes - positions

    def filter_candidates(left: np.ndarray, offset: int) -> np.ndarray:
        # Positional filter: if this is the first shared shingle, only it and later ones can match.
        left = left[
            meets_jaccard_threshold(
                np.minimum(suffix_sizes[left], suffix_sizes[left + offset]),
                sizes[left] + sizes[left + offset],
                ratio,
            )
        ]
        right = left + offset
        size_sums = sizes[left] + sizes[left + offset]
        distances = _histogram_distance(histograms[left], histograms[right]) * (
            has_histogram[left] & has_histogram[right]
        )
        return left[
            meets_jaccard_threshold((size_sums - distances) // 2, size_sums, ratio)
        ]

    labels, is_paired = _connect_candidate_pairs(rows, bounds, ratio, filter_candidates)
    yield labels, rows["group"].filter(is_paired)


def _filter_set_pairs(
    rows: pa.RecordBatch, bounds: np.ndarray, ratio: Fraction
) -> Iterator[Columns]:
    sizes = rows["size"].to_numpy()
    hamming_distance = make_hamming_distance(rows["bitmap"])

    def filter_candidates(left: np.ndarray, offset: int) -> np.ndarray:
        size_sums = sizes[left] + sizes[left + offset]
        return left[
            meets_jaccard_threshold(
                (size_sums - hamming_distance(left, left + offset)) // 2,
                size_sums,
                ratio,
            )
        ]

    labels, is_paired = _connect_candidate_pairs(rows, bounds, ratio, filter_candidates)
    yield labels, rows["set_key"].filter(is_paired)


def _connect_candidate_pairs(
    rows: pa.RecordBatch,
    bounds: np.ndarray,
    ratio: Fraction,
    filter_candidates: Callable[[np.ndarray, int], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Find connected components by comparing rows at increasing offsets, vectorised across tiles.

    ``filter_candidates(left, offset)`` keeps the indices ``left`` that may match ``left + offset``.
    Returns the minimum group ID in each paired row's component, and a mask of the paired rows.
    """
    groups = rows["group"].to_numpy()
    sizes = rows["size"].to_numpy()

    # Tiles are sorted by size, so binary search finds where candidates become too large to match.
    tile_keys = lengths_to_parent_indices(np.diff(bounds)) << 40
    max_sizes = sizes * ratio.denominator // ratio.numerator
    ends = np.searchsorted(tile_keys + sizes, tile_keys + max_sizes, side="right")
    roots = np.arange(len(groups))
    active_rows = np.arange(len(groups))
    offset = 1
    while len(active_rows := active_rows[active_rows + offset < ends[active_rows]]):
        left = filter_candidates(
            active_rows[roots[active_rows] != roots[active_rows + offset]], offset
        )
        roots = union_components(roots, left, left + offset)
        offset = offset + 1

    labels = groups.copy()
    np.minimum.at(labels, roots, groups)
    is_paired = np.bincount(roots)[roots] > 1
    return labels[roots[is_paired]], is_paired
