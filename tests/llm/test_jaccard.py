"""Test the Jaccard join against an all-pairs comparison, and connected components on path graphs."""

import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, generate_prose
from tests.support import sort_rows, collect_sorted_rows, run_ahead
from tidemill.llm import jaccard, prefix_filter, tiling
from tidemill.llm.batches import map_groups
from tidemill.llm.bitmaps import build_bitmap, make_hamming_distance
from tidemill.llm.components import find_connected_components
from tidemill.llm.jaccard import drop_near_duplicates, link_near_duplicates
from tidemill.llm.prefix_filter import SimilarityConfig
from tidemill.llm.steps import Steps


def brute_force_near_duplicates(rows, width, threshold):
    def build_shingles(text):
        words = re.findall(rb"\S+", (text or "").encode().lower())
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = [build_shingles(text) for _, text in rows]
    min_similarity = Fraction(str(threshold))
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and len(a & b) >= min_similarity * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]

    def find_component_id(start):
        visited = {start}
        while frontier := {j for i in visited for j in adjacency[i]} - visited:
            visited |= frontier
        return min(
            (rows[i][0] for i in visited if rows[i][0] is not None), default=None
        )

    ids = [doc_id for doc_id, _ in rows]
    return sort_rows(
        zip(
            ids,
            map(len, shingle_sets),
            map(find_component_id, range(len(rows))),
            map(len, adjacency),
        )
    )


def make_corpus():
    rng = random.Random(0)

    def mutate_words(words, n_edits):
        positions = rng.sample(range(len(words)), n_edits)
        return " ".join(
            f"new{rng.randrange(9)}" if i in positions else w
            for i, w in enumerate(words)
        )

    base_words = generate_prose(rng, 70).split()
    long_doc_words = generate_prose(rng, 6_000).split()
    unique_words = [f"w{i}" for i in range(160)]
    texts = [mutate_words(base_words, rng.randrange(4)) for _ in range(70)]
    texts += [" ".join(unique_words[start : start + 60]) for start in range(0, 100, 3)]
    texts += [" ".join(unique_words[:size]) for size in range(1, 24)]
    texts += [" ".join(rng.choices("abc", k=rng.randrange(1, 40))) for _ in range(40)]
    texts += [mutate_words(long_doc_words, n_edits) for n_edits in (0, 60, 400)]
    texts += [
        None,
        "",
        " \t\n",
        "",
        "One\x0bTWO",
        " one two\r\n",
        "\xc9 a",
        "\xe9 a",
        "one\xa0two",
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return [
        *rows,
        *rows[:3],
        (None, texts[0]),
        (None, "no id"),
        (rows[9][0], "another text"),
    ]


@pytest.fixture(scope="module")
def results(request, spark):
    def run_join(width, threshold, block_sets, sketch_bits):
        settings = {"block_sets": block_sets, "sketch_bits": sketch_bits}
        docs = documents(spark, make_corpus())
        return collect_sorted_rows(
            link_near_duplicates(docs, SimilarityConfig(width, threshold), **settings)
        )

    with run_ahead(request, run_join) as get_result:
        yield get_result


@pytest.mark.parametrize(
    ("width", "threshold", "block_sets", "sketch_bits"),
    [(3, 0.9, 768, 20), (5, 0.8, 2, 12), (1, 0.5, 5, 0), (2, 1.0, 1, 4)],
)
def test_join_matches_brute_force(
    request, results, width, threshold, block_sets, sketch_bits
):
    assert results(request.node) == brute_force_near_duplicates(
        make_corpus(), width, threshold
    )


def test_dense_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    tile_row_counts = []

    def map_groups_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return map_groups(tiles, *args)

    for module in (prefix_filter, jaccard):
        monkeypatch.setattr(module, "map_groups", map_groups_spy)
    text = generate_prose(random.Random(0), 100)
    docs = documents(spark, [(doc_id, f"{text} {doc_id}") for doc_id in range(2_000)])
    result_df = link_near_duplicates(docs, block_sets=20)
    assert collect_sorted_rows(result_df) == [
        (doc_id, 97, 0, 1_999) for doc_id in range(2_000)
    ]
    assert sum(tile_row_counts) < 2_000


def test_long_texts_with_low_overlap_are_not_replicated_to_tiles(spark, monkeypatch):
    tile_row_counts = {"histogram": 0, "text": 0}

    def map_groups_spy(tiles, *args):
        for column in tile_row_counts.keys() & tiles.columns:
            tile_row_counts[column] += tiles.count()
        return map_groups(tiles, *args)

    for module in (prefix_filter, jaccard):
        monkeypatch.setattr(module, "map_groups", map_groups_spy)
    rng = random.Random(0)
    passage = " ".join(f"quotation{i}" for i in range(50))
    rows = [(doc_id, f"{generate_prose(rng, 4_000)} {passage}") for doc_id in range(40)]
    rows.append((40, rows[0][1] + " more"))
    # A single counter simulates a saturated sketch, which cannot identify the passage as frequent.
    result_df = link_near_duplicates(
        documents(spark, rows), block_sets=32, sketch_bits=0
    )
    assert collect_sorted_rows(result_df) == brute_force_near_duplicates(rows, 5, 0.8)
    assert tile_row_counts["text"] == 2
    assert tile_row_counts["histogram"] < 2 * len(rows)


def test_join_matches_brute_force_with_multiple_slices_and_passes(spark, monkeypatch):
    for module in (prefix_filter, tiling):
        monkeypatch.setattr(module, "count_passes", lambda n_blocks, capacity: 2)
    result_df = link_near_duplicates(
        documents(spark, make_corpus()), block_sets=3, sketch_bits=0
    )
    assert collect_sorted_rows(result_df) == brute_force_near_duplicates(
        make_corpus(), 5, 0.8
    )


def test_long_list_is_distributed_across_passes_without_splitting_tiles(spark):
    df = spark.range(400).selectExpr("0L AS list", "id")
    with Steps() as steps:
        passes, _ = tiling.cut_into_tiles(
            df, "list", "id", F.lit(1 / 16), lambda block: b"", F.lit(False), steps
        )
        tile_sizes = [
            collect_sorted_rows(tiles.groupBy("low", "high").count(), "count")
            for tiles in passes
        ]
    rows_per_pass = [sum(size for (size,) in pass_sizes) for pass_sizes in tile_sizes]
    assert sum(map(len, tile_sizes)) == 25 * 26 // 2
    assert sum(rows_per_pass) == 25 * 400
    assert max(rows_per_pass) < sum(rows_per_pass) / 3


def test_hamming_distance_is_lower_bound_across_bitmap_widths():
    hashes = np.random.default_rng(0).integers(2**64, size=9_000, dtype=np.uint64)
    sets = [
        hashes[start:][:size]
        for start in (0, 3, 4_000)
        for size in (0, 9, 160, 170, 4_000)
    ]
    bitmaps = pa.array([build_bitmap(members, len(members) // 5) for members in sets])
    left, right = np.triu_indices(len(sets))
    exact_distances = np.array(
        [len(np.setxor1d(sets[x], sets[y])) for x, y in zip(left, right)]
    )
    bitmap_distances = make_hamming_distance(bitmaps)(left, right)
    assert (bitmap_distances <= exact_distances).all()
    assert ((bitmap_distances == 0) == (exact_distances == 0)).all()


def test_deduplication_keeps_one_unmodified_row_per_component(spark):
    text = generate_prose(random.Random(0), 100)
    unique_rows = [
        (1, text + " more"),
        (4, None),
        (5, ""),
        (6, "alone"),
        (None, "no id"),
    ]
    docs = documents(
        spark, [*unique_rows, *unique_rows, (2, text), (3, text), (None, text)]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        documents(spark, unique_rows)
    )


def test_empty_input_produces_no_links(spark):
    assert collect_sorted_rows(link_near_duplicates(documents(spark, []))) == []


def test_connected_components_map_shuffled_paths_to_min_node(spark):
    nodes = random.Random(0).sample(range(200), 200)
    paths = nodes[:150], nodes[150:]
    edges = [pair for path in paths for pair in zip(path, path[1:])] + [(999, 999)]
    with Steps() as steps:
        roots = collect_sorted_rows(
            find_connected_components(
                spark.createDataFrame(edges, "a int, b int"), steps
            )
        )
    assert roots == sorted(
        (n, min(path)) for path in paths for n in path if n != min(path)
    )
