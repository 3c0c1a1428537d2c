"""Near-duplicate detection using SimHash fingerprints and a grid range join on per-segment popcounts.

Each fingerprint is embedded as a point whose coordinates are the popcounts of its segments. Flipping a bit changes
one coordinate by one, so the Manhattan distance between points is a lower bound on the Hamming distance between
fingerprints. Points within distance d differ along at most d axes. Each grid therefore ignores d groups of axes
and partitions the rest into unit cells, so any two such points share a cell in at least one grid. Candidate pairs
within a cell are filtered by Manhattan distance and then verified by exact Hamming distance.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from leadloom.llm.arrays import find_run_starts, mix64
from leadloom.llm.components import connected_components, union_sets
from leadloom.llm.joins import skew_aware_join
from leadloom.llm.steps import release_freed_memory, materialize_step
from leadloom.session import materialize

HASH_SEED = 42
SEGMENT_BITS = 2
NUM_DIMENSIONS = 64 // SEGMENT_BITS
SHINGLES_PER_BATCH = 1 << 15
CELLS_PER_BATCH = 1 << 18


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash fingerprint of a text as a long.

    The text is split on ASCII whitespace, with A-Z lowercased. Every shingle, including duplicates, is hashed with
    XXH64, and a fingerprint bit is set if it is set in more than half of the hashes. A text with fewer than
    `shingle_words` words is treated as one shingle. Null texts and texts with no words return 0.
    """

    def compute_simhash(content: bytes | None) -> int:
        words = (content or b"").lower().split()
        width = min(shingle_words, len(words))
        num_shingles = len(words) - width + 1
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, num_shingles, SHINGLES_PER_BATCH):
            shingles = zip(
                *(
                    words[start + shift : start + shift + SHINGLES_PER_BATCH]
                    for shift in range(width)
                )
            )
            hashes = np.fromiter(
                map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
        return int.from_bytes(
            np.packbits(2 * bit_counts > num_shingles), "little", signed=True
        )

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = [
            compute_simhash(content.as_py())
            for content in texts.cast(pa.large_binary())
        ]
        release_freed_memory()
        return pa.array(fingerprints, pa.int64())

    return simhash(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    divided_groups: int = 3,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each (`doc_id`, `text`) row.

    Two documents are connected if their fingerprints differ in at most `max_distance` bits. `component_id` is the
    smallest `doc_id` in the connected component. Null and empty texts have fingerprint 0 and are matched normally.
    Each id must identify a single text. Duplicate rows each get a result, and rows with a null id are dropped. Long
    texts are not truncated. Other columns are ignored. Empty input returns an empty result.
    """
    fingerprints = docs.filter("doc_id is not null").select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return cluster_fingerprints(
        materialize_step(fingerprints), max_distance, divided_groups
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    divided_groups: int = 3,
) -> DataFrame:
    """Keep one row with the smallest `doc_id` from each group in `near_duplicate_groups`, preserving all columns."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance, divided_groups)
    id_stats = groups.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.expr("bool_or(doc_id = component_id) as kept")
    )
    duplicate_ids = materialize(id_stats.filter("not kept or rows > 1"))
    unique_docs = skew_aware_join(
        docs.filter("doc_id is not null"),
        duplicate_ids.select("doc_id"),
        "doc_id",
        "anti",
    )
    repeated_docs = skew_aware_join(
        docs, duplicate_ids.filter("kept").select("doc_id"), "doc_id", "semi"
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id"]))


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    divided_groups: int = 3,
    slice_points: int = 512,
) -> DataFrame:
    """Add `component_id` to (`doc_id`, `fingerprint`) rows.

    Identical fingerprints are deduplicated before the join. To mitigate skew, a cell with more than `slice_points`
    points is split into slices, and each pair of slices is compared in its own tile, spreading the cell across many
    tasks. Each task emits only the edges needed to connect its matches.

    `divided_groups` trades shuffle volume against comparisons and does not affect the result. At distance 3, the
    default creates 20 grids, and 3 in a million unrelated pairs become candidates. For billions of fingerprints, a
    value of 9 creates 220 grids and lowers that rate to 13 in a billion.
    """
    if max_distance < 0 or not 0 < divided_groups <= NUM_DIMENSIONS - max_distance:
        raise ValueError(
            f"The distance and the divided groups must add up to at most {NUM_DIMENSIONS}"
        )
    points = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").cast("long").alias("node")
        )
    )
    grids = grid_axes(max_distance, divided_groups)
    cell_points = points.mapInArrow(
        partial(_assign_cells, grids=grids), "cell long, fingerprint long, node long"
    )
    tile_points = (
        _with_tiles(cell_points, slice_points)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    edges = tile_points.mapInArrow(
        partial(_link_tiles, max_distance=max_distance), "node long, parent long"
    )
    components = points.join(connected_components(edges), "node", "left").select(
        "fingerprint", F.coalesce("parent", "node").alias("component_id")
    )
    return skew_aware_join(fingerprints, components, "fingerprint", spread="doc_id")


def embed_fingerprints(fingerprints: np.ndarray) -> np.ndarray:
    """Return one row of per-segment popcounts for each fingerprint."""
    segments = fingerprints.view(np.uint64)[:, None] >> np.arange(
        0, 64, SEGMENT_BITS, dtype=np.uint64
    )
    return np.bitwise_count(segments & (2**SEGMENT_BITS - 1)).view(np.int8)


def grid_axes(max_distance: int, divided_groups: int) -> np.ndarray:
    """Return one boolean mask per grid, marking the axes it partitions into cells."""
    num_groups = max_distance + divided_groups
    axis_groups = np.arange(NUM_DIMENSIONS) % num_groups
    return np.array(
        [
            np.isin(axis_groups, selected)
            for selected in combinations(range(num_groups), divided_groups)
        ]
    )


def _assign_cells(
    batches: Iterator[pa.RecordBatch], grids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Assign each point a cell per grid by hashing the grid and coordinates. Collisions only add comparisons."""
    multipliers = (
        mix64(np.arange(1, grids.size + 1, dtype=np.uint64)).reshape(grids.shape)
        * grids
    )
    chunk_size = max(1, CELLS_PER_BATCH // len(grids))
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            fingerprints, nodes = (
                column.to_numpy() for column in batch.slice(start, chunk_size).columns
            )
            cells = (
                (
                    (embed_fingerprints(fingerprints) + 1).astype(np.uint64)
                    @ multipliers.T
                )
                .view(np.int64)
                .ravel()
            )
            yield pa.record_batch(
                {
                    "cell": cells,
                    "fingerprint": fingerprints.repeat(len(grids)),
                    "node": nodes.repeat(len(grids)),
                }
            )


def _with_tiles(cell_points: DataFrame, slice_points: int) -> DataFrame:
    skewed_cells = (
        cell_points.groupBy("cell")
        .agg(F.ceil(F.count("*") / slice_points).alias("slices"))
        .filter("slices > 1")
    )
    num_slices = F.coalesce("slices", F.lit(1))
    slice_id = F.pmod(F.xxhash64("fingerprint"), num_slices)
    tile = F.xxhash64("cell", F.least(slice_id, "other"), F.greatest(slice_id, "other"))
    return (
        skew_aware_join(cell_points, skewed_cells, "cell", spread="fingerprint")
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_slices - 1)))
        .select(tile.alias("tile"), "fingerprint", "node")
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from rows sorted by tile. Each batch's last tile is buffered, as it may continue in the next."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        complete, pending = np.hsplit(rows, [find_run_starts(rows[0]).max(initial=0)])
        yield _spanning_forest_edges(*complete, max_distance)
    yield _spanning_forest_edges(*pending, max_distance)


def _spanning_forest_edges(
    tiles: np.ndarray, fingerprints: np.ndarray, nodes: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    node_ids, node_indices = np.unique(nodes, return_inverse=True)
    roots = np.arange(len(node_ids))
    points = embed_fingerprints(fingerprints)
    tile_ends = np.searchsorted(tiles, tiles, "right")
    rows, offset = np.arange(len(tiles)), 1
    while len(rows := rows[rows + offset < tile_ends[rows]]):
        candidates = rows[
            np.abs(points[rows] - points[rows + offset]).sum(axis=1, dtype=np.int8)
            <= max_distance
        ]
        differing_bits = (
            fingerprints[candidates] ^ fingerprints[candidates + offset]
        ).view(np.uint64)
        matches = candidates[np.bitwise_count(differing_bits) <= max_distance]
        union_sets(roots, node_indices[matches], node_indices[matches + offset])
        offset += 1
    has_parent = node_ids != node_ids[roots]
    return pa.record_batch(
        {"node": node_ids[has_parent], "parent": node_ids[roots[has_parent]]}
    )
