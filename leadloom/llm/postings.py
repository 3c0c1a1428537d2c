"""Positional inverted index with phrase and proximity search.

The index is partitioned by document. Each segment covers a few megabytes of whole documents and stores one row per
term with its delta-encoded positions, so posting lists stay bounded in size even for the most frequent term.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm.arrays import (
    decode_varints,
    encode_varints,
    expand_ranges,
    join_bytes,
    sizes_to_offsets,
    slice_by_budget,
    split_bytes,
)
from leadloom.llm.joins import iter_bounded_blocks
from leadloom.llm.steps import release_freed_memory
from leadloom.llm.words import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    split_words,
    text_blocks,
)
from leadloom.operators.combine import union_all
from leadloom.session import SMALL_ARROW_BATCHES, materialize, temporary_defaults

INDEX_SCHEMA = "segment long, term string, occurrences long, positions binary, doc_ids array<long>, sizes array<long>"
MATCH_SCHEMA = "segment long, slot long, doc_id long, item_id string, start long, stop long, exact boolean"
# Sentinel term for the row listing a segment's documents and their lengths. Safe because words are never empty.
DOCUMENT_LIST_TERM = ""
WINDOWS_PER_BATCH = 50_000
CANDIDATES_PER_BATCH = 1_000_000
POSITION_BITS = 32


class PositionalIndex:
    """Inverted index stored at `path`. Words are runs of ASCII letters, digits and non-ASCII text, A-Z lowercased."""

    def __init__(self, spark: SparkSession, path: str):
        self.rows = spark.read.schema(INDEX_SCHEMA).parquet(path)

    @classmethod
    def build(
        cls, docs_df: DataFrame, path: str, segment_bytes: int = 8 << 20
    ) -> "PositionalIndex":
        """Index all words in the (`doc_id`, `text`) rows and write to the new directory `path`, without a shuffle."""
        texts_df = docs_df.select(F.col("doc_id").cast("long"), "text")
        with temporary_defaults(docs_df.sparkSession, SMALL_ARROW_BATCHES):
            texts_df.mapInArrow(
                partial(_build_inverted_index, segment_bytes=segment_bytes),
                INDEX_SCHEMA,
            ).write.parquet(path)
        return cls(docs_df.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return `doc_id` and `n_words` for each indexed row, keyed by `segment` and `slot`."""
        doc_lists_df = self.rows.filter(F.col("term") == DOCUMENT_LIST_TERM)
        exploded_df = doc_lists_df.select(
            "segment",
            F.posexplode(F.arrays_zip("doc_ids", "sizes")).alias("slot", "doc"),
        )
        return exploded_df.selectExpr(
            "segment",
            "bigint(slot) as slot",
            "doc.doc_ids as doc_id",
            "doc.sizes as n_words",
        )

    def search(
        self,
        items_df: DataFrame,
        window: int,
        slop: int = 0,
        block_bytes: int = 8 << 20,
    ) -> DataFrame:
        """Return the word ranges [`start`, `stop`) where a document matches windows of a query item.

        Items are (`item_id`, `text`) rows. A window is `window` consecutive words of an item, or the whole item if it
        is shorter. A window matches when its words appear in order with at most `slop` intervening words in total,
        and is `exact` if there are none. Overlapping or adjacent matches with the same item and `exact` flag are merged.

        Items are broadcast in blocks of `block_bytes`, by measured size. Only the postings of their terms are shuffled.
        """
        if window < 1 or slop < 0:
            raise ValueError(
                "A window needs at least one word, and the slop cannot be negative"
            )
        items_df = items_df.select(F.col("item_id").cast("string"), "text").filter(
            "text is not null"
        )
        row_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
        return union_all(
            self._search_block(block, window, slop)
            for block in iter_bounded_blocks(items_df, row_bytes, block_bytes)
        )

    def _search_block(self, items: pa.Table, window: int, slop: int) -> DataFrame:
        spark = self.rows.sparkSession
        words = split_words(items["text"].combine_chunks(), ALPHANUMERIC_TABLE)
        broadcast_items = spark.sparkContext.broadcast((items["item_id"], *words))

        def search_segment(rows: pa.Table) -> pa.Table:
            item_ids, *item_words = broadcast_items.value
            matches = _search_segment(
                rows, item_ids, TokenizedTexts(*item_words), window, slop
            )
            release_freed_memory()
            return matches

        terms = pa.table(
            {
                "term": pa.concat_arrays(
                    [words.vocabulary.cast(pa.string()), pa.array([DOCUMENT_LIST_TERM])]
                )
            }
        )
        postings_df = self.rows.join(
            F.broadcast(spark.createDataFrame(terms)), "term", "semi"
        )
        matches_df = materialize(
            postings_df.groupBy("segment").applyInArrow(search_segment, MATCH_SCHEMA)
        )
        broadcast_items.destroy()
        return matches_df


def _build_inverted_index(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    segments = (
        batch[block]
        for batch in batches
        for block in text_blocks(batch["text"], segment_bytes)
    )
    for segment_id, docs in enumerate(segments, TaskContext.get().partitionId() << 32):
        yield from _build_segment_index(segment_id, docs)
        release_freed_memory()


def _build_segment_index(
    segment_id: int, docs: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    words = split_words(docs["text"], ALPHANUMERIC_TABLE)
    positions = np.sort(_posting_keys(words.codes, np.arange(len(words.codes)))) & (
        2**POSITION_BITS - 1
    )
    occurrences = np.bincount(words.codes)
    term_offsets = sizes_to_offsets(occurrences)
    deltas = np.diff(positions, prepend=0)
    deltas[term_offsets[:-1]] = positions[term_offsets[:-1]]
    encoded, byte_offsets = encode_varints(deltas)
    posting_lists = split_bytes(encoded, byte_offsets[term_offsets])
    nulls = pa.nulls(len(occurrences), pa.list_(pa.int64()))
    yield _build_index_batch(
        segment_id,
        [DOCUMENT_LIST_TERM],
        [0],
        [b""],
        [docs["doc_id"].to_pylist()],
        [words.sizes()],
    )
    yield _build_index_batch(
        segment_id, words.vocabulary, occurrences, posting_lists, nulls, nulls
    )


def _build_index_batch(
    segment_id: int, terms, occurrences, positions, doc_ids, sizes
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "segment": np.full(len(terms), segment_id),
            "term": pa.array(terms, pa.string()),
            "occurrences": pa.array(occurrences, pa.int64()),
            "positions": pa.array(positions, pa.binary()),
            "doc_ids": pa.array(doc_ids, pa.list_(pa.int64())),
            "sizes": pa.array(sizes, pa.list_(pa.int64())),
        }
    )


def _posting_keys(term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return (term_ids.astype(np.int64) << POSITION_BITS) + positions


class Postings(NamedTuple):
    """A segment's postings for the query terms, stored as sorted keys that pack term id and position."""

    keys: np.ndarray
    term_offsets: np.ndarray

    @classmethod
    def decode(cls, rows: pa.Table, vocabulary: pa.Array) -> "Postings":
        rows = rows.take(pc.index_in(vocabulary, rows["term"].cast(vocabulary.type)))
        occurrences = pc.fill_null(rows["occurrences"], 0).to_numpy()
        term_offsets = sizes_to_offsets(occurrences)
        term_ids = np.repeat(np.arange(len(vocabulary)), occurrences)
        prefix_sums = sizes_to_offsets(decode_varints(join_bytes(rows["positions"])))
        keys = _posting_keys(
            term_ids, prefix_sums[1:] - prefix_sums[term_offsets][term_ids]
        )
        return cls(np.append(keys, np.iinfo(np.int64).max), term_offsets)

    def next_position(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position, or a value far past the segment if none."""
        keys = _posting_keys(term_ids, positions)
        return positions + (self.keys[np.searchsorted(self.keys, keys)] - keys)


def _search_segment(
    rows: pa.Table, item_ids: pa.Array, items: TokenizedTexts, window: int, slop: int
) -> pa.Table:
    doc_list = rows.filter(pc.equal(rows["term"], DOCUMENT_LIST_TERM))
    doc_offsets = sizes_to_offsets(doc_list["sizes"][0].values.to_numpy())
    postings = Postings.decode(rows, items.vocabulary)
    matches = np.empty((5, 0), np.int64)
    for item_idx, phrases in _iter_window_batches(items, window):
        for phrase_idx, starts, stops in _match_phrases(postings, phrases, slop):
            slots = np.searchsorted(doc_offsets, starts, "right") - 1
            is_exact = stops - starts == phrases.shape[1]
            doc_starts = doc_offsets[slots]
            ranges = np.array(
                [
                    slots,
                    item_idx[phrase_idx],
                    is_exact,
                    starts - doc_starts,
                    stops - doc_starts,
                ]
            )
            matches = _merge_ranges(
                np.hstack([matches, ranges[:, stops <= doc_offsets[slots + 1]]])
            )
    slots, item_idx, is_exact, starts, stops = matches
    return pa.table(
        {
            "segment": pa.repeat(doc_list["segment"][0], len(slots)),
            "slot": slots,
            "doc_id": doc_list["doc_ids"][0].values.take(slots),
            "item_id": item_ids.take(item_idx),
            "start": starts,
            "stop": stops,
            "exact": is_exact > 0,
        }
    )


def _iter_window_batches(
    items: TokenizedTexts, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of equal-length windows as item indices and a term id matrix with one row per window."""
    sizes = items.sizes()
    widths = np.minimum(sizes, window)
    for width in np.unique(widths[widths > 0]):
        item_idx, window_starts = expand_ranges(
            items.offsets[:-1], np.where(widths == width, sizes - width + 1, 0)
        )
        for start in range(0, len(item_idx), WINDOWS_PER_BATCH):
            batch = slice(start, start + WINDOWS_PER_BATCH)
            yield item_idx[batch], items.codes[
                window_starts[batch, None] + np.arange(width)
            ]


def _match_phrases(
    postings: Postings, phrases: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the phrase indices, start positions and stop positions of matches.

    Candidate starts come from each phrase's rarest term. The remaining terms, rarest first, filter the candidates to
    those where the term occurs within `slop` of its expected offset. A final pass verifies the term order.
    """
    occurrences = np.diff(postings.term_offsets)
    rarity_order = np.argsort(occurrences[phrases], axis=1)
    sorted_terms = np.take_along_axis(phrases, rarity_order, axis=1)
    for batch in slice_by_budget(
        occurrences[sorted_terms[:, 0]] * (slop + 1), CANDIDATES_PER_BATCH
    ):
        phrase_idx, posting_idx = expand_ranges(
            postings.term_offsets[sorted_terms[batch, 0]],
            occurrences[sorted_terms[batch, 0]],
        )
        phrase_idx += batch.start
        anchor_starts = (
            postings.keys[posting_idx] & (2**POSITION_BITS - 1)
        ) - rarity_order[phrase_idx, 0]
        phrase_idx = phrase_idx.repeat(slop + 1)
        starts = (anchor_starts[:, None] - np.arange(slop + 1)).ravel()
        phrase_idx = phrase_idx[starts >= 0]
        starts = starts[starts >= 0]
        for rank in range(1, phrases.shape[1]):
            expected = starts + rarity_order[phrase_idx, rank]
            is_match = (
                postings.next_position(sorted_terms[phrase_idx, rank], expected)
                <= expected + slop
            )
            phrase_idx = phrase_idx[is_match]
            starts = starts[is_match]
        stops = starts
        for offset in range(phrases.shape[1]):
            positions = postings.next_position(phrases[phrase_idx, offset], stops)
            is_match = positions <= starts + (offset + slop if offset else 0)
            phrase_idx = phrase_idx[is_match]
            starts = starts[is_match]
            stops = positions[is_match] + 1
        yield phrase_idx, starts, stops


def _merge_ranges(ranges: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent ranges with equal keys. Each column holds (*keys, start, stop)."""
    if not ranges.size:
        return ranges
    ranges = ranges[:, np.lexsort(ranges[::-1])]
    group_offsets = (
        np.cumsum(np.diff(ranges[:-2], prepend=-1).any(axis=0)) << POSITION_BITS
    )
    max_stops = np.maximum.accumulate(ranges[-1] + group_offsets)
    run_starts = np.flatnonzero(
        ranges[-2] + group_offsets > np.append(-1, max_stops[:-1])
    )
    return np.vstack(
        [ranges[:-1, run_starts], np.maximum.reduceat(ranges[-1], run_starts)]
    )
