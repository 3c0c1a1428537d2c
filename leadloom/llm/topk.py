"""Exact top-k inner-product search using columnar branch and bound.

Candidates are stored in dimension-major order and scores are accumulated one block of dimensions at a time. By
Cauchy-Schwarz, the remaining dimensions contribute at most the product of the two vectors' residual norms. Pairs
whose upper bound falls below their query's k-th best score are pruned, and the remaining pairs are compacted.
"""

import io
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadloom.llm.arrays import expand_ranges, positions_in_runs
from leadloom.llm.joins import iter_bounded_blocks
from leadloom.llm.steps import SINGLE_ROW_READ_SETTINGS, materialize_step
from leadloom.operators.combine import union_all
from leadloom.session import temporary_defaults

DIMENSIONS_PER_BLOCK = 8
CANDIDATES_PER_TILE = 2048
QUERIES_PER_BATCH = 128
COMPONENTS_PER_TILE = 1 << 20
# Below this fraction of unpruned pairs, scoring a list of pairs is cheaper than a dense matrix product.
COMPACTION_THRESHOLD = 0.1
INT64_INFO = np.iinfo(np.int64)


class VectorTile(NamedTuple):
    """Vectors in columnar layout, indexed as `values[block, dimension, vector]`.

    `rest[block]` holds the residual norms after that block, and `longest` is the largest vector norm.
    """

    ids: np.ndarray
    values: np.ndarray
    rest: np.ndarray
    longest: float


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: float = 256.0,
    block_components: int = 2_000_000,
) -> DataFrame:
    """Return the top `k` candidates per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Each component x is quantized to
    floor(scale * x), and the score is the exact inner product, clamped to the int64 range. Ties are broken by the
    smaller `vec_id`, and a query never matches its own id. Shorter vectors are zero-padded. Rows with a null id, a
    null vector, or a null or non-finite component are skipped. Duplicate rows count once, and if different vectors
    share an id, the highest score is used. The result is empty if either input is empty.

    Candidates are tiled and materialized once, and never shuffled. Queries are broadcast in blocks bounded by
    `block_components` values, and each task returns only its local top `k` per query. Vectors may have any dimension.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark, block_results = candidates.sparkSession, []
    tiles = materialize_step(
        _usable(candidates).mapInArrow(
            partial(_serialize_tiles, scale=scale), "tile binary"
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    for block in iter_bounded_blocks(
        _usable(queries), F.size("embedding") + 1, block_components
    ):
        broadcast_queries = spark.sparkContext.broadcast(block)
        search = partial(_search_partition, queries=broadcast_queries, k=k, scale=scale)
        local_top_k = tiles.mapInArrow(search, "query_id long, vec_id long, score long")
        scores = local_top_k.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        ranked = scores.select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        with temporary_defaults(spark, SINGLE_ROW_READ_SETTINGS):
            block_results.append(materialize_step(ranked.filter(F.col("rank") <= k)))
        broadcast_queries.destroy()
    return union_all(block_results)


def _usable(vectors: DataFrame) -> DataFrame:
    all_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    return vectors.filter(F.isnotnull("vec_id") & all_finite).select(
        F.col("vec_id").cast("long"), "embedding"
    )


def _search_partition(
    batches: Iterator[pa.RecordBatch], queries: Broadcast, k: int, scale: float
) -> Iterator[pa.RecordBatch]:
    query_tiles = list(
        build_tiles(
            queries.value.combine_chunks().to_batches(), QUERIES_PER_BATCH, scale
        )
    )
    results = [np.empty((3, 0), np.int64) for _ in query_tiles]
    for tile in (
        _deserialize_tile(serialized.as_py())
        for batch in batches
        for serialized in batch["tile"]
    ):
        results = [
            search_tile(query_tile, tile, top_k, k)
            for query_tile, top_k in zip(query_tiles, results)
        ]
    for query_tile, (rows, ids, scores) in zip(query_tiles, results):
        yield pa.record_batch(
            {"query_id": query_tile.ids[rows], "vec_id": ids, "score": scores}
        )


def build_tiles(
    batches: Iterator[pa.RecordBatch], size: int, scale: float
) -> Iterator[VectorTile]:
    """Yield tiles of up to `size` quantized vectors of similar dimension.

    Each tile is limited to `COMPONENTS_PER_TILE` components after padding, unless it holds a single vector.
    """
    for batch in batches:
        lengths = batch.column(1).value_lengths().to_numpy()
        pending = np.argsort(lengths, kind="stable")
        while len(pending):
            padded_sizes = lengths[pending[:size]] * np.arange(
                1, len(pending[:size]) + 1
            )
            selected, pending = np.split(
                pending, [max(1, np.count_nonzero(padded_sizes <= COMPONENTS_PER_TILE))]
            )
            ids, vectors = batch.take(selected).columns
            vector_indices, dimensions = expand_ranges(
                np.zeros(len(ids), np.int64), lengths[selected]
            )
            num_blocks = max(1, -(-lengths[selected[-1]] // DIMENSIONS_PER_BLOCK))
            values = np.zeros((num_blocks, DIMENSIONS_PER_BLOCK, len(ids)))
            components = np.clip(
                vectors.flatten().to_numpy().astype(float), -1e100, 1e100
            )
            values.reshape(-1, len(ids))[dimensions, vector_indices] = np.floor(
                scale * components
            )
            yield _build_tile(ids.to_numpy(), values)


def _build_tile(ids: np.ndarray, values: np.ndarray) -> VectorTile:
    suffix_norms = np.sqrt(np.cumsum((values**2).sum(axis=1)[::-1], axis=0)[::-1])
    return VectorTile(
        ids,
        values,
        np.vstack([suffix_norms[1:], np.zeros(len(ids))]),
        suffix_norms[0].max(),
    )


def _serialize_tiles(
    batches: Iterator[pa.RecordBatch], scale: float
) -> Iterator[pa.RecordBatch]:
    """Build and serialize candidate tiles, storing a tile as int16 when all its components fit."""
    for tile in build_tiles(batches, CANDIDATES_PER_TILE, scale):
        buffer = io.BytesIO()
        fits_int16 = np.abs(tile.values).max() < 2**15
        np.savez(
            buffer,
            ids=tile.ids,
            values=tile.values.astype(np.int16 if fits_int16 else float),
        )
        yield pa.record_batch({"tile": [buffer.getvalue()]})


def _deserialize_tile(serialized: bytes) -> VectorTile:
    arrays = np.load(io.BytesIO(serialized))
    return _build_tile(arrays["ids"], arrays["values"].astype(float))


def search_tile(
    queries: VectorTile, tile: VectorTile, top_k: np.ndarray, k: int
) -> np.ndarray:
    """Merge one tile of candidates into `top_k`, in which each column is (query index, candidate id, score)."""
    scores = queries.values[0].T @ tile.values[0]
    if top_k.shape[1] < k * len(queries.ids):
        seed_candidates = np.argsort(-scores, axis=1)[:, : 8 * k]
        rows = np.arange(len(scores)).repeat(seed_candidates.shape[1])
        top_k = _merge_top_k(top_k, queries, tile, rows, seed_candidates.ravel(), k)
    kth = top_k[:, positions_in_runs(top_k[0]) == k - 1]
    thresholds = np.full(len(scores), -np.inf)
    thresholds[kth[0]] = np.where(
        kth[2] > INT64_INFO.min, kth[2] - 1e-9 * queries.longest * tile.longest, -np.inf
    )
    return _merge_top_k(
        top_k,
        queries,
        tile,
        *prune_candidate_pairs(queries, tile, scores, thresholds),
        k,
    )


def prune_candidate_pairs(
    queries: VectorTile, tile: VectorTile, scores: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) indices of the pairs that meet their query's score threshold.

    `scores` holds the partial inner products over the first block of dimensions.
    """
    block = 0
    last_block = min(len(queries.values), len(tile.values)) - 1
    while True:
        active = (
            scores + np.outer(queries.rest[block], tile.rest[block])
            >= thresholds[:, None]
        )
        if (
            block == last_block
            or np.count_nonzero(active) < COMPACTION_THRESHOLD * active.size
        ):
            break
        block += 1
        scores = scores + queries.values[block].T @ tile.values[block]
    (rows, columns), scores = np.nonzero(active), scores[active]
    for block in range(block + 1, last_block + 1):
        scores += np.einsum(
            "dp,dp->p", queries.values[block][:, rows], tile.values[block][:, columns]
        )
        active = (
            scores + queries.rest[block, rows] * tile.rest[block, columns]
            >= thresholds[rows]
        )
        rows = rows[active]
        columns = columns[active]
        scores = scores[active]
    return rows, columns


def _merge_top_k(
    top_k: np.ndarray,
    queries: VectorTile,
    tile: VectorTile,
    rows: np.ndarray,
    columns: np.ndarray,
    k: int,
) -> np.ndarray:
    """Merge the given pairs into `top_k`, keeping the best `k` distinct candidates per query."""
    scored_pairs = np.array(
        [rows, tile.ids[columns], _exact_scores(queries, tile, rows, columns)]
    )
    merged = np.hstack([top_k, scored_pairs[:, queries.ids[rows] != scored_pairs[1]]])
    merged = merged[:, np.lexsort((~merged[2], merged[1], merged[0]))]
    merged = merged[
        :, (positions_in_runs(merged[0]) == 0) | (positions_in_runs(merged[1]) == 0)
    ]
    merged = merged[:, np.lexsort((merged[1], ~merged[2], merged[0]))]
    return merged[:, positions_in_runs(merged[0]) < k]


def _exact_scores(
    queries: VectorTile, tile: VectorTile, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the exact inner products of the given pairs, clamped to the int64 range.

    Doubles add integers exactly only below 2**53, so large norms fall back to Python's arbitrary-precision integers.
    """
    to_exact = (
        np.asarray
        if queries.longest * tile.longest < 2**52
        else np.frompyfunc(int, 1, 1)
    )
    blocks = zip(queries.values, tile.values)
    scores = sum(
        (to_exact(left[:, rows]) * to_exact(right[:, columns])).sum(axis=0)
        for left, right in blocks
    )
    return np.clip(scores, INT64_INFO.min, INT64_INFO.max).astype(np.int64)
