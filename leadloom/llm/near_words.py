"""Find all word pairs at edit distance 1 using k-d tree range queries over letter-count vectors.

A word of length n is compared with words of length n and n + 1. Each is represented by the letter counts of its first
n // 2 and last n - n // 2 letters; counting the halves separately distinguishes most anagrams. A single edit removes
at most one letter from that vector and adds at most one, so the L1 distance is at most two.

For each length, the top tree levels are fitted on a sample and partition the words into cells. A word is indexed in
one cell and queries every cell whose bounding box is in range. Each cell then searches a local tree for candidates
and verifies their letter order.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.llm.joins import skew_aware_join
from leadloom.llm.kdtree import KdTree
from leadloom.llm.learning import uniform
from leadloom.session import materialize

# Letters whose code points are equal modulo this value share a dimension. Collisions can only reduce a distance.
NUM_DIMENSIONS = 32
SAMPLED_PER_CELL = 64
MAX_SAMPLED_WORDS = 200_000
MAX_SAMPLED_LENGTH = 128
LETTERS_PER_BATCH = 1 << 20
# A word's role in a cell: indexed word, query from the same cell, or query from another cell.
RESIDENT, AT_HOME, VISITOR = range(3)


def find_one_edit_pairs(
    words_df: DataFrame, cell_words: int = 8192, tile_letters: int = 1_000_000
) -> DataFrame:
    """Given distinct words with an `id`, return each pair at edit distance 1 once, as ids `left` and `right`.

    Each cell targets about `cell_words` indexed words. To handle skew that the sample missed, indexed and query words
    exceeding `tile_letters` are split into slices, and each pair of slices is processed as a separate task. Neither
    setting affects the result.
    """
    assign_cells = partial(
        _assign_cells, tops=fit_partition_trees(words_df, cell_words)
    )
    schema = "cell struct<length long, leaf long>, part long, id long, word string"
    assigned_df = materialize(
        words_df.select(F.col("id").cast("long"), "word").mapInArrow(
            assign_cells, schema
        )
    )
    is_indexed = F.col("part") == RESIDENT
    letter_totals = (
        F.sum(F.when(side, F.length("word") + 1).otherwise(0))
        for side in (is_indexed, ~is_indexed)
    )
    slices_df = assigned_df.groupBy("cell").agg(
        F.array(*(F.ceil(size / tile_letters) for size in letter_totals)).alias(
            "slices"
        )
    )
    sliced_df = skew_aware_join(
        assigned_df, slices_df.filter("array_max(slices) > 1"), "cell", spread="id"
    )
    index_slices, query_slices = (
        F.greatest(F.col("slices")[side], F.lit(1)) for side in (0, 1)
    )
    salt = F.pmod(
        F.xxhash64("id"), F.when(is_indexed, index_slices).otherwise(query_slices)
    )
    tiles = F.when(
        is_indexed, F.sequence(salt * query_slices, (salt + 1) * query_slices - 1)
    ).otherwise(F.sequence(salt, index_slices * query_slices - 1, query_slices))
    tiled_df = sliced_df.select(
        "cell", F.explode(tiles).alias("tile"), "part", "id", "word"
    )
    return tiled_df.groupBy("cell", "tile").applyInArrow(
        _search_tile, "left long, right long"
    )


def fit_partition_trees(words_df: DataFrame, cell_words: int) -> dict[int, KdTree]:
    """Fit a tree that partitions each common word length into cells. Other lengths get a single cell each."""
    fraction = min(
        1.0, SAMPLED_PER_CELL / cell_words, MAX_SAMPLED_WORDS / max(1, words_df.count())
    )
    sample_df = words_df.filter(
        (uniform("word") < fraction) & (F.length("word") <= MAX_SAMPLED_LENGTH)
    ).select("word")
    by_length = defaultdict(list)
    for word in sample_df.toArrow()["word"].to_pylist():
        by_length[len(word)].append(word)
    return {
        length: KdTree(
            letter_counts(spell(words, length), length),
            leaf_size=fraction * cell_words,
            tight=False,
        )
        for length, words in by_length.items()
        if len(words) > fraction * cell_words
    }


def spell(words: list[str], length: int) -> np.ndarray:
    """Encode equal-length words as a matrix of code points, one row per word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(
        len(words), length
    )


def letter_counts(code_points: np.ndarray, length: int) -> np.ndarray:
    """Return letter-count vectors for the tree of `length`. The middle letter of a longer word is skipped."""
    prefix_len = length // 2
    dims = np.hstack(
        [
            code_points[:, :prefix_len] % NUM_DIMENSIONS,
            code_points[:, code_points.shape[1] - length + prefix_len :]
            % NUM_DIMENSIONS
            + NUM_DIMENSIONS,
        ]
    )
    bins = np.arange(len(code_points))[:, None] * 2 * NUM_DIMENSIONS + dims
    return (
        np.bincount(bins.ravel(), minlength=len(code_points) * 2 * NUM_DIMENSIONS)
        .reshape(-1, 2 * NUM_DIMENSIONS)
        .astype(np.int32)
    )


def is_one_edit_apart(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Check whether each pair differs by exactly one substitution or insertion. Inputs hold one word per column."""
    length = len(shorter)
    mismatches = longer[:length] != shorter
    if len(longer) == length:
        return mismatches.sum(axis=0) == 1
    return ~(np.logical_or.accumulate(mismatches) & (longer[1:] != shorter)).any(axis=0)


def _group_by_length(
    words: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[pa.RecordBatch | pa.Table, np.ndarray]]:
    lengths = pc.utf8_length(words["word"]).to_numpy()
    for length in np.unique(lengths):
        group = words.filter(lengths == length)
        yield group, spell(group["word"].to_numpy(zero_copy_only=False), length)


def _assign_cells(
    batches: Iterator[pa.RecordBatch], tops: dict[int, KdTree]
) -> Iterator[pa.RecordBatch]:
    """Assign words to cells. To avoid duplicate pairs, a word never queries a lower-numbered cell of its length."""

    def find_cells(
        code_points: np.ndarray, length: int, moves: int
    ) -> tuple[np.ndarray, np.ndarray]:
        if length in tops:
            return tops[length].leaves_near(letter_counts(code_points, length), moves)
        return np.arange(len(code_points)), np.zeros(len(code_points), np.int64)

    def build_batch(
        words: pa.RecordBatch, length: int, leaves: np.ndarray, roles: np.ndarray | int
    ) -> pa.RecordBatch:
        cell = pa.StructArray.from_arrays(
            [np.full(len(leaves), length), leaves], ["length", "leaf"]
        )
        columns = {
            "cell": cell,
            "part": np.full(len(leaves), roles),
            "id": words["id"],
            "word": words["word"],
        }
        return pa.record_batch(columns)

    for batch in batches:
        for words, code_points in _group_by_length(batch):
            length = code_points.shape[1]
            word_idx, leaves = find_cells(code_points, length, moves=0)
            own_leaves = leaves[np.argsort(word_idx)]
            yield build_batch(words, length, own_leaves, RESIDENT)
            word_idx, leaves = find_cells(code_points, length, moves=1)
            word_idx, leaves = (
                word_idx[leaves >= own_leaves[word_idx]],
                leaves[leaves >= own_leaves[word_idx]],
            )
            yield build_batch(
                words.take(word_idx),
                length,
                leaves,
                np.where(leaves == own_leaves[word_idx], AT_HOME, VISITOR),
            )
            word_idx, leaves = find_cells(code_points, length - 1, moves=1)
            yield build_batch(words.take(word_idx), length - 1, leaves, VISITOR)


def _search_tile(tile: pa.Table) -> pa.Table:
    is_indexed = tile["part"].to_numpy() == RESIDENT
    pairs = [np.empty((2, 0), np.int64)]
    for indexed_words, indexed_codes in _group_by_length(tile.filter(is_indexed)):
        tree = KdTree(letter_counts(indexed_codes, indexed_codes.shape[1]))
        for query_words, query_codes in _group_by_length(tile.filter(~is_indexed)):
            query_idx, match_idx = np.hstack(
                [
                    np.empty((2, 0), np.int64),
                    *_find_verified_pairs(tree, query_codes, indexed_codes),
                ]
            )
            left = query_words["id"].to_numpy()[query_idx]
            right = indexed_words["id"].to_numpy()[match_idx]
            dedup_mask = (query_words["part"].to_numpy()[query_idx] == VISITOR) | (
                left < right
            )
            pairs.append([left[dedup_mask], right[dedup_mask]])
    return pa.table(dict(zip(("left", "right"), np.hstack(pairs))))


def _find_verified_pairs(
    tree: KdTree, query_codes: np.ndarray, indexed_codes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the (query, indexed) row indices of range query candidates that are exactly one edit apart."""
    batch_size = 1 + LETTERS_PER_BATCH // (1 + query_codes.shape[1])
    longer = query_codes.T.copy()
    shorter = indexed_codes.T.copy()
    for candidates in map(
        np.array, tree.points_near(letter_counts(query_codes, len(shorter)), moves=1)
    ):
        for start in range(0, candidates.shape[1], batch_size):
            batch = candidates[:, start : start + batch_size]
            yield batch[
                :,
                is_one_edit_apart(
                    longer.take(batch[0], axis=1), shorter.take(batch[1], axis=1)
                ),
            ]
