"""Exact substring deduplication using a distributed suffix array.

A *window* is a substring of the minimum length. Its *anchor* is a content-defined substring of it
(a minimiser), so equal windows have equal anchors and adjacent windows usually share one. The
suffix array is bucketed by anchor:

1. Deduplicate identical texts and count anchors across the corpus. A window whose anchor occurs
   once is unique, which prunes most of a corpus without sorting it.
2. Shuffle the remaining *candidate* windows to their anchor's bucket as overlapping segments.
3. Sort each bucket with deep-shallow sorting and keep the first occurrence of each window.
4. Remove all other candidate windows.

Skewed buckets are salted. Each salted partition is sorted independently, and its first occurrences
are deduplicated in a second sort that is bucketed by a hash of the whole window.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.batches import (
    Columns,
    make_arrow_udf,
    to_byte_buffer,
    from_byte_buffer,
    map_batches,
    map_groups,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from tidemill.llm.columns import text_digest
from tidemill.llm.steps import Steps, enrich_from_lookup, keep
from tidemill.llm.suffix_sort import WORD_BYTES, sort_suffixes, sliding_uint64_view
from tidemill.llm.words import HASH_MULTIPLIER

_WINDOWS_PER_CHUNK = 2**16
_SEGMENTS_PER_BATCH = 2048
_RUN_SCHEMA = "id bigint, digest binary, start int, stop int"
_SEGMENT_SCHEMA = (
    f"{_RUN_SCHEMA}, anchor bigint, lead int, occurrences bigint, bytes binary"
)
_REMOVAL_RESULT_TYPE = (
    "struct<kept: binary, removed: array<struct<start: bigint, end: bigint>>>"
)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_rows: int = 4096,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also starts earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same text. Substrings
    are matched against the original input, may overlap and never cross texts. Adds ``removed``, the
    maximal removed spans as byte offsets with exclusive ends, and ``kept``, the remaining bytes.
    ``kept`` is binary because a span boundary may fall inside a multi-byte character.

    Null and short texts have nothing removed. Null ids sort last. Rows with the same id and text
    count as one document and get the same result; different texts with the same id are ordered by
    SHA-256. Buckets with more than ``bucket_rows`` segments are salted, without affecting results.
    """
    if not WORD_BYTES <= min_bytes <= _WINDOWS_PER_CHUNK // 2:
        raise ValueError(
            f"min_bytes must be from {WORD_BYTES} to {_WINDOWS_PER_CHUNK // 2}"
        )
    doc_id = F.col(id_column).cast("bigint")
    digest = text_digest(text_column)
    content = F.coalesce(text_column, F.lit("")).cast("binary")
    texts = docs.filter(F.octet_length(text_column) >= min_bytes).select(
        doc_id.alias("id"), digest.alias("digest"), content.alias("text")
    )
    list_anchors_udf = make_arrow_udf(
        partial(_list_anchors, length=min_bytes), "array<bigint>"
    )
    with Steps() as steps:
        distinct_texts = steps.store(
            texts.select("digest", "id", list_anchors_udf("text").alias("anchors"))
            .groupBy("digest")
            .agg(F.min("id").alias("id"), F.first("anchors").alias("anchors"))
        )
        shared_anchors = steps.store(_find_shared_anchors(distinct_texts, steps))
        candidates = (
            texts.drop("id").dropDuplicates(["digest"]).join(shared_anchors, "digest")
        )
        segments = steps.store(
            map_batches(
                candidates,
                partial(_extract_segments, length=min_bytes),
                _SEGMENT_SCHEMA,
            )
        )
        window_runs = _classify_window_runs(segments, min_bytes, bucket_rows)
        lookup = keep(
            distinct_texts.select("digest", "id").join(window_runs, "digest", "left")
        )

    def build_output_columns(match: Column) -> dict[str, Column]:
        is_duplicate = match.isNotNull() & ~match["id"].eqNullSafe(doc_id)
        dedup_udf = make_arrow_udf(
            partial(_remove_duplicate_spans, length=min_bytes), _REMOVAL_RESULT_TYPE
        )
        result = dedup_udf(content, is_duplicate, match["runs"])
        return {"kept": result["kept"], "removed": result["removed"]}

    return enrich_from_lookup(docs, digest, lookup, build_output_columns)


def _find_shared_anchors(distinct_texts: DataFrame, steps: Steps) -> DataFrame:
    """Return each text's anchors that occur more than once in the corpus, with their counts."""
    # Use a compact join key per text. A hash collision only adds anchors that will never match.
    tagged = distinct_texts.withColumn("tag", F.xxhash64("digest"))
    postings = tagged.select("tag", F.explode("anchors").alias("anchor"))
    repeated_anchors = postings.groupBy("anchor").count().filter("count > 1")
    return (
        steps.join_back(postings, repeated_anchors, "anchor")
        .groupBy("tag")
        .agg(F.flatten(F.collect_list(F.array("anchor", "count"))).alias("shared"))
        .join(tagged, "tag")
        .select("digest", "id", "shared")
    )


def _classify_window_runs(
    segments: DataFrame, length: int, bucket_rows: int
) -> DataFrame:
    """Return each text's window ``runs``: start, stop, 1 (candidate) or -1 (first occurrence)."""

    def deduplicate_windows(
        df: DataFrame, salt: Column, with_bytes: bool = False
    ) -> DataFrame:
        return map_groups(
            df.select(
                "anchor", salt.alias("salt"), "id", "digest", "start", "lead", "bytes"
            ),
            ["anchor", "salt"],
            [F.asc_nulls_last("id"), "digest", "start"],
            partial(_find_first_occurrences, length=length, with_bytes=with_bytes),
            f"{_RUN_SCHEMA}, bytes binary" if with_bytes else _RUN_SCHEMA,
            _SEGMENTS_PER_BATCH,
        )

    # Using sqrt(n) salts limits both the partition size and the number of partitions to merge.
    salt = F.pmod(F.xxhash64("digest", "start"), F.ceil(F.sqrt("occurrences")))
    is_skewed = F.col("occurrences") > bucket_rows
    window_bytes = F.col("bytes").substr(
        F.col("place") - F.col("start") + 1, F.lit(length)
    )
    partially_deduplicated = (
        deduplicate_windows(segments.filter(is_skewed), salt, with_bytes=True)
        .withColumn("place", F.explode(F.sequence("start", F.col("stop") - 1)))
        .withColumns({"bytes": window_bytes, "start": F.col("place"), "lead": F.lit(0)})
        .withColumn("anchor", F.xxhash64("bytes"))
    )
    buckets = segments.filter(~is_skewed).unionByName(
        partially_deduplicated, allowMissingColumns=True
    )

    def add_sign(runs: DataFrame, sign: int) -> DataFrame:
        return runs.select("digest", F.array("start", "stop", F.lit(sign)).alias("run"))

    return (
        add_sign(segments.filter(F.isnull("anchor")), 1)
        .union(add_sign(deduplicate_windows(buckets, F.lit(0)), -1))
        .groupBy("digest")
        .agg(F.flatten(F.collect_set("run")).alias("runs"))
    )


def _anchored_runs(text: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield runs of windows sharing an anchor as starts, stops, anchor hashes and positions."""
    anchor_words = max(1, length // (3 * WORD_BYTES))
    n_positions = length - anchor_words * WORD_BYTES + 1
    words = sliding_uint64_view(text)
    n_windows = len(text) - length + 1
    step = _WINDOWS_PER_CHUNK - n_positions
    for offset in range(0, n_windows, step):
        count = min(step, n_windows - offset)
        # Pack a 16-bit hash above a 16-bit position, so the minimum is the leftmost smallest hash.
        hashes = words[offset : offset + count + n_positions - 1] * HASH_MULTIPLIER
        minima = (hashes >> np.uint64(48)).astype(np.uint32) << np.uint32(16)
        minima |= np.arange(len(minima), dtype=np.uint32)
        width = 1
        while width < n_positions:
            shift = min(width, n_positions - width)
            minima = np.minimum(minima[:-shift], minima[shift:])
            width += shift
        edges = np.concatenate(
            [[0], np.flatnonzero(minima[1:] != minima[:-1]) + 1, [count]]
        )
        positions = (minima[edges[:-1]] & 0xFFFF).astype(np.int64) + offset
        anchors = np.zeros(len(positions), np.uint64)
        for word_index in range(anchor_words):
            # Add in place; otherwise NumPy may give a large result the byte order of ``words``.
            anchors += words[positions + word_index * WORD_BYTES]
            anchors *= HASH_MULTIPLIER
            anchors ^= anchors >> np.uint64(32)
        yield edges[:-1] + offset, edges[1:] + offset, anchors.view(np.int64), positions


def _list_anchors(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Return each text's anchors, capping consecutive repeats (as in periodic text) at two."""
    anchor_lists = []
    for text in texts.to_pylist():
        anchors = np.concatenate([run[2] for run in _anchored_runs(text, length)])
        is_redundant = (anchors[2:] == anchors[1:-1]) & (anchors[2:] == anchors[:-2])
        anchor_lists.append(np.concatenate([anchors[:2], anchors[2:][~is_redundant]]))
    return anchor_lists


def _extract_segments(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[Columns]:
    for batch in batches:
        rows = []
        documents = zip(*(batch[name].to_pylist() for name in ("id", "digest", "text")))
        for (doc_id, digest, text), shared_anchors in zip(documents, batch["shared"]):
            occurrences = dict(shared_anchors.values.to_numpy().reshape(-1, 2).tolist())
            rows += [
                (doc_id, digest, *row)
                for row in _iter_text_segments(text, occurrences, length)
            ]
        yield list(zip(*rows))


def _iter_text_segments(
    text: bytes, occurrences: dict[int, int], length: int
) -> Iterator[tuple]:
    """Yield distinct segments with a shared anchor, then candidate runs with a null anchor."""
    seen, candidate_runs = set(), []
    for runs in _anchored_runs(text, length):
        for start, stop, anchor, position in zip(*(column.tolist() for column in runs)):
            if anchor not in occurrences:
                continue
            if candidate_runs and candidate_runs[-1][1] == start:
                candidate_runs[-1][1] = stop
            else:
                candidate_runs.append([start, stop])
            segment = text[start : stop + length - 1]
            if segment not in seen:
                seen.add(segment)
                yield start, stop, anchor, position - start, occurrences[
                    anchor
                ], segment
    for start, stop in candidate_runs:
        yield start, stop, None, None, None, None


def _find_first_occurrences(
    segments: pa.RecordBatch, bounds: np.ndarray, length: int, with_bytes: bool
) -> Iterator[Columns]:
    """Yield the runs of windows that are first occurrences within their bucket."""
    data, offsets = to_byte_buffer(segments["bytes"])
    n_windows = np.diff(offsets) - length + 1
    starts = concat_ranges(offsets[:-1], n_windows)
    # Equal windows also have the same anchor offset, so use it to subdivide each bucket.
    first_bucket = (lengths_to_parent_indices(np.diff(bounds)) + 1) * length - segments[
        "lead"
    ].to_numpy()
    suffixes, is_first = sort_suffixes(
        data, starts, concat_ranges(first_bucket, n_windows), length
    )

    keep_mask = np.zeros(len(data) + 1, bool)
    keep_mask[suffixes[is_first] + 1] = True
    begins, ends = np.flatnonzero(keep_mask[1:] != keep_mask[:-1]).reshape(-1, 2).T
    rows = np.searchsorted(offsets, begins, side="right") - 1
    shift = segments["start"].to_numpy()[rows] - offsets[rows]
    runs = [
        segments["id"].take(rows),
        segments["digest"].take(rows),
        begins + shift,
        ends + shift,
    ]
    if with_bytes:
        sizes = ends - begins + length - 1
        runs.append(
            from_byte_buffer(
                data[concat_ranges(begins, sizes)], lengths_to_offsets(sizes)
            )
        )
    yield runs


def _remove_duplicate_spans(
    texts: pa.Array, copies: pa.Array, runs: pa.Array, length: int
) -> list[tuple]:
    results = []
    for text, is_duplicate, doc_runs in zip(
        texts.to_pylist(), copies.to_pylist(), runs
    ):
        if is_duplicate:
            spans = [(0, len(text))]
        else:
            spans = (
                _find_duplicate_spans(doc_runs.values.to_numpy(), length)
                if doc_runs.is_valid
                else []
            )
        edges = [0, *(edge for span in spans for edge in span), len(text)]
        kept_bytes = b"".join(
            text[start:end] for start, end in zip(edges[::2], edges[1::2])
        )
        results.append((kept_bytes, spans))
    return results


def _find_duplicate_spans(runs: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Return the maximal byte spans covered by candidate windows that are not first occurrences."""
    starts, stops, signs = runs.reshape(-1, 3).T
    edges, edge_indices = np.unique(
        np.concatenate([starts, stops]), return_inverse=True
    )
    coverage = np.cumsum(np.bincount(edge_indices, np.concatenate([signs, -signs])))
    duplicate_indices = np.flatnonzero(coverage > 0)
    if not len(duplicate_indices):
        return []
    begins = edges[duplicate_indices]
    ends = edges[duplicate_indices + 1] + length - 1
    gap = begins[1:] > ends[:-1]
    return list(
        zip(begins[np.append(True, gap)].tolist(), ends[np.append(gap, True)].tolist())
    )
