import math
import tracemalloc

import numpy as np
import pyarrow as pa

from leadloom.llm import definitions, queries, topk
from tests.llm.support import run_sql
from tests.support import assert_same_rows, table, collect_sorted

VECTORS_SCHEMA = "vec_id long, embedding array<double>, score string"


def reference_top_k(query_rows, candidate_rows, k):
    def quantize_valid_vectors(vectors):
        return [
            (vec_id, [math.floor(256 * x) for x in vector])
            for vec_id, vector in vectors
            if None not in (vec_id, vector)
            and all(x is not None and math.isfinite(x) for x in vector)
        ]

    best_scores = {}
    for query_id, left in quantize_valid_vectors(query_rows):
        for vec_id, right in quantize_valid_vectors(candidate_rows):
            score = min(
                max(sum(a * b for a, b in zip(left, right)), -(2**63)), 2**63 - 1
            )
            scores = best_scores.setdefault(query_id, {})
            if vec_id != query_id:
                scores[vec_id] = max(score, scores.get(vec_id, score))
    return [
        (query_id, rank, vec_id, best_scores[query_id][vec_id])
        for query_id in sorted(best_scores)
        for rank, vec_id in enumerate(
            sorted(
                best_scores[query_id],
                key=lambda vec_id: (-best_scores[query_id][vec_id], vec_id),
            )[:k],
            1,
        )
    ]


def search(spark, query_rows, candidate_rows, k, **options):
    return collect_sorted(
        topk.top_k_inner_products(
            table(spark, VECTORS_SCHEMA, query_rows),
            table(spark, VECTORS_SCHEMA, candidate_rows),
            k,
            **options,
        )
    )


def test_query_matches_reference_sql(spark, sample_folder):
    expected = run_sql(definitions.NEAREST_EMBEDDINGS, sample_folder)
    assert_same_rows(queries.nearest_embeddings(spark, sample_folder), expected)


def test_matches_brute_force_with_multiple_tiles_query_blocks_and_ties(
    spark, monkeypatch
):
    monkeypatch.setattr(topk, "CANDIDATES_PER_TILE", 64)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1500, 27)) * rng.random((1500, 1)) / 20
    vectors[::3] = vectors[0]
    rows = [(int(vec_id), vectors[vec_id].tolist()) for vec_id in rng.permutation(1500)]
    assert search(spark, rows[:30], rows, 5, block_components=400) == reference_top_k(
        rows[:30], rows, 5
    )


def test_handles_edge_case_vectors(spark):
    vectors = [
        None,
        [],
        [0.0] * 9,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [-0.001, 2.0],
        [1.0] * 5000,
        [-1.0],
    ]
    vectors += [[4e6 + 1 / 256, 1.0], [4e6 + 3 / 256, -1.0], [1e30], [-1e30], [2e30]]
    rows = [*enumerate(vectors), (6, vectors[6]), (8, [3.0]), (None, [1.0])]
    for k in (2, 20):
        assert search(spark, rows, rows, k) == reference_top_k(rows, rows, k)
    assert (
        search(spark, [], rows, 5)
        == search(spark, rows, [], 5)
        == search(spark, rows[6:7], rows[6:7], 5)
        == []
    )


def test_pruning_keeps_only_pairs_that_meet_score_threshold():
    vectors = np.random.default_rng(1).normal(size=(1000, 64))
    (tile,) = topk.build_tiles(
        [pa.record_batch({"id": range(1000), "vector": vectors.tolist()})], 1000, 256
    )
    matrix = tile.values.reshape(64, -1)
    thresholds = np.sort(matrix.T @ matrix, axis=1)[:, -5]
    rows, columns = topk.prune_candidate_pairs(
        tile, tile, tile.values[0].T @ tile.values[0], thresholds
    )
    assert sorted(zip(rows, columns)) == sorted(
        zip(*np.nonzero(matrix.T @ matrix >= thresholds[:, None]))
    )


def test_oversized_vector_gets_separate_tile_to_avoid_padding():
    vectors = [[0.5] * 64] * topk.CANDIDATES_PER_TILE
    vectors[1000] = [0.5] * 200_000
    batch = pa.record_batch({"id": range(len(vectors)), "vector": vectors})
    tracemalloc.start()
    tile_sizes = [
        len(tile.ids)
        for tile in topk.build_tiles([batch], topk.CANDIDATES_PER_TILE, 256)
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert tile_sizes == [len(vectors) - 1, 1] and peak_bytes < 30 << 20
