"""Cross-document substring deduplication using Rabin-Karp hashes of sliding word windows.

Every window of every text is hashed. Each block of texts is deduplicated locally and sends each distinct hash to its
shard only once, so even a passage found in a third of all documents does not become a hot key. The shards identify
windows that also occur under a smaller `doc_id`, and those windows are merged into maximal word intervals.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from xxhash import xxh3_128_digest

from leadloom.llm.arrays import (
    decode_varints,
    encode_varints,
    expand_ranges,
    find_sorted,
    first_occurrence_indices,
    join_bytes,
    sizes_to_offsets,
    find_run_starts,
    mix64,
    split_bytes,
)
from leadloom.llm.joins import skew_aware_join
from leadloom.llm.steps import materialize_step
from leadloom.llm.words import (
    IDENTITY_TABLE,
    split_words,
    text_blocks,
    estimate_text_bytes,
)

# Moduli for three independent hashes (the largest primes below 2**32) and their shared base.
PRIMES = (4294967291, 4294967279, 4294967231)
BASE = 2654435761
MIN_SHARDS = 128
TEXT_BYTES_PER_SHARD = 6 << 20
BLOCK_BYTES = 2 << 20
WINDOWS_PER_MERGE = 1_500_000
IS_SPACE = np.array([bytes([code]).isspace() for code in range(256)])

SHARD_CHUNK_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "size": pa.int64(),
        "keys": pa.binary(),
        "doc_ids": pa.binary(),
        "starts": pa.binary(),
    }
)
SPAN_TYPE = pa.struct({"start": pa.int64(), "stop": pa.int64()})
REMOVAL_RESULT_TYPE = pa.struct(
    {"text": pa.binary(), "n_words": pa.int64(), "removed": pa.list_(SPAN_TYPE)}
)


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove from each `text` every run of `window` words that also occurs in a document with a smaller `doc_id`.

    Adds `n_words` (before removal), `n_removed` and `removed`, the maximal word intervals as zero-based `start` and
    `stop` offsets. Words are split on ASCII whitespace and compared exactly. Windows are matched against the original
    input, and passages repeated only within one document are kept. The remaining text keeps its spelling and
    whitespace. Two windows are considered equal if they have the same shard and 64-bit key. Shard size does not grow
    with the corpus, so the false positive probability per window stays below 1e-12 at any scale.

    Null text stays null. Null and empty texts have no words, and texts shorter than the window are unchanged. A very
    long text is processed in full as its own block. Each id must identify a single text. Duplicate rows get the same
    result and are not matched against each other, and rows with a null id are excluded from matching. Other columns
    pass through unless they share a name with an added column. Empty input returns an empty result.
    """
    if window < 1:
        raise ValueError("The window must be at least one word")
    keyed_docs = docs.drop("n_words", "n_removed", "removed").select(
        F.struct("*").alias("doc"), F.col("doc_id").cast("long")
    )
    docs_with_repeats = skew_aware_join(
        keyed_docs, find_repeated_windows(docs, window), "doc_id"
    )
    deduplicated = docs_with_repeats.select(
        "doc", _remove_spans(F.col("doc.text"), F.col("repeats"), window).alias("cut")
    )
    return deduplicated.select(
        F.col("doc")
        .withField("text", F.coalesce(F.col("cut.text").cast("string"), "doc.text"))
        .alias("doc"),
        "cut.n_words",
        F.expr(
            "aggregate(cut.removed, 0L, (total, span) -> total + span.stop - span.start)"
        ).alias("n_removed"),
        "cut.removed",
    ).select("doc.*", "n_words", "n_removed", "removed")


def find_repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return `repeats` per affected `doc_id`: ranges of start positions of windows also found in an earlier document.

    If a window occurs several times in a document, only its first position is guaranteed to be listed.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    shards = max(
        MIN_SHARDS, math.ceil(estimate_text_bytes(texts) / TEXT_BYTES_PER_SHARD)
    )

    def find_shard_duplicates(
        pieces: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_group_by_document, _find_duplicate_occurrences(pieces))

    shard_chunks = texts.mapInArrow(
        partial(_deduplicate_block_windows, window=window, shards=shards),
        from_arrow_schema(SHARD_CHUNK_SCHEMA),
    )
    duplicates = shard_chunks.groupBy("shard").applyInArrow(
        find_shard_duplicates, "doc_id long, starts array<int>"
    )
    starts = F.col("starts")
    run_starts = F.filter(
        starts, lambda start, i: ~F.get(starts, i - 1).eqNullSafe(start - 1)
    )
    run_ends = F.filter(
        starts, lambda start, i: ~F.get(starts, i + 1).eqNullSafe(start + 1)
    )
    repeats = F.zip_with(
        run_starts,
        run_ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("stop")),
    )
    sorted_starts = F.sort_array(F.array_distinct(F.flatten(F.collect_list(starts))))
    return materialize_step(
        duplicates.groupBy("doc_id")
        .agg(sorted_starts.alias("starts"))
        .select("doc_id", repeats.alias("repeats"))
    )


def rabin_karp(values: np.ndarray, window: int, prime: int) -> np.ndarray:
    """Compute the polynomial hash of every `window` consecutive 32-bit values in base `BASE`, modulo `prime`.

    Instead of rolling a single hash forward, this computes all hashes at once by repeatedly doubling their width.
    """

    def concat_hashes(
        left: np.ndarray, right: np.ndarray, right_width: int
    ) -> np.ndarray:
        total = left[: len(right)] * pow(BASE, right_width, prime) + right
        return total - total // prime * prime

    hashes = values = values.astype(np.uint64)
    width = 1
    for bit in f"{window:b}"[1:]:
        hashes = concat_hashes(hashes, hashes[width:], width)
        width = 2 * width
        if bit == "1":
            hashes = concat_hashes(hashes, values[width:], 1)
            width = width + 1
    return hashes


class HashedWindows(NamedTuple):
    """Window `i` starts at word `starts[i]` of text `owners[i]`. The sharding hash `routes` is independent of `keys`."""

    owners: np.ndarray
    starts: np.ndarray
    keys: np.ndarray
    routes: np.ndarray


def hash_windows(texts: pa.Array, window: int) -> HashedWindows:
    words = split_words(texts, IDENTITY_TABLE)
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = (
        np.frombuffer(b"".join(map(xxh3_128_digest, vocabulary)), np.uint32)
        .reshape(-1, 4)
        .T
    )
    text_indices, positions = expand_ranges(
        words.offsets[:-1], np.maximum(words.sizes() - window + 1, 0)
    )
    high, low, shard_hashes = (
        rabin_karp(lane[words.codes], window, prime)[positions]
        for lane, prime in zip(word_hashes, PRIMES)
    )
    return HashedWindows(
        text_indices,
        positions - words.offsets[text_indices],
        high << 32 | low,
        shard_hashes,
    )


class Sightings(NamedTuple):
    """Window occurrences, stored as parallel arrays of hash keys, document ids and starting word positions."""

    keys: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray

    def take(self, selection: np.ndarray) -> "Sightings":
        return Sightings(*(column[selection] for column in self))


def _deduplicate_block_windows(
    batches: Iterator[pa.RecordBatch], window: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """For each block, yield chunks with each key's first occurrence and keyless chunks with the local duplicates."""
    for batch in batches:
        for block in text_blocks(batch["text"], BLOCK_BYTES):
            docs = batch[block].sort_by("doc_id")
            windows = hash_windows(docs["text"], window)
            seen = Sightings(
                windows.keys, docs["doc_id"].to_numpy()[windows.owners], windows.starts
            )
            first_indices = first_occurrence_indices(seen.keys)
            distinct_indices = np.flatnonzero(
                first_indices == np.arange(len(first_indices))
            )
            local_duplicates = seen.take(seen.doc_ids[first_indices] < seen.doc_ids)
            yield _serialize_occurrences(
                seen.take(distinct_indices),
                windows.routes[distinct_indices] % shards,
                with_keys=True,
            )
            yield _serialize_occurrences(
                local_duplicates,
                mix64(local_duplicates.doc_ids.view(np.uint64)) % shards,
                with_keys=False,
            )


def _serialize_occurrences(
    seen: Sightings, shard_ids: np.ndarray, with_keys: bool
) -> pa.RecordBatch:
    """Serialize occurrences into one row per shard. Delta-encoding the ids reduces each to about 11 bytes."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    seen = seen.take(order)
    shard_ids = shard_ids[order].view(np.int64)
    shard_starts = find_run_starts(shard_ids)
    bounds = np.append(shard_starts, len(order))
    deltas = np.diff(seen.doc_ids, prepend=0)
    deltas[shard_starts] = seen.doc_ids[shard_starts]
    keys = (
        split_bytes(seen.keys, bounds)
        if with_keys
        else pa.nulls(len(shard_starts), pa.binary())
    )
    encoded = map(encode_varints, (deltas.view(np.uint64), seen.starts))
    varint_columns = (split_bytes(data, offsets[bounds]) for data, offsets in encoded)
    return pa.record_batch(
        [shard_ids[shard_starts], np.diff(bounds), keys, *varint_columns],
        schema=SHARD_CHUNK_SCHEMA,
    )


def _deserialize_occurrences(pieces: pa.RecordBatch) -> Sightings:
    sizes = pieces["size"].to_numpy()
    prefix_sums = sizes_to_offsets(decode_varints(join_bytes(pieces["doc_ids"])))
    doc_ids = prefix_sums[1:] - np.repeat(
        prefix_sums[sizes_to_offsets(sizes)[:-1]], sizes
    )
    keys = np.frombuffer(join_bytes(pieces["keys"]), np.uint64)
    return Sightings(
        keys, doc_ids, decode_varints(join_bytes(pieces["starts"])).astype(np.int32)
    )


def _find_duplicate_occurrences(
    pieces: Iterator[pa.RecordBatch],
) -> Iterator[Sightings]:
    """Yield a shard's occurrences whose key also appears under a smaller id. Only each key's earliest stay in memory."""
    buffered, num_unmerged = [], 0
    for batch in pieces:
        yield _deserialize_occurrences(batch.filter(batch["keys"].is_null()))
        buffered.append(
            _deserialize_occurrences(batch.filter(batch["keys"].is_valid()))
        )
        num_unmerged += len(buffered[-1].keys)
        if num_unmerged > WINDOWS_PER_MERGE:
            earliest, duplicates = _split_first_occurrences(buffered)
            buffered, num_unmerged = [earliest], 0
            yield duplicates
    yield _split_first_occurrences(buffered)[1]


def _split_first_occurrences(chunks: list[Sightings]) -> tuple[Sightings, Sightings]:
    seen = Sightings(*map(np.concatenate, zip(*chunks)))
    seen = seen.take(np.argsort(seen.keys))
    run_starts = find_run_starts(seen.keys)
    counts = np.diff(run_starts, append=len(seen.keys))
    is_duplicate = seen.doc_ids > np.repeat(
        np.minimum.reduceat(seen.doc_ids, run_starts), counts
    )
    return seen.take(~is_duplicate), seen.take(is_duplicate)


def _group_by_document(seen: Sightings) -> pa.RecordBatch:
    order = np.argsort(seen.doc_ids)
    doc_offsets = find_run_starts(seen.doc_ids[order])
    starts = pa.ListArray.from_arrays(
        np.append(doc_offsets, len(order)), seen.starts[order]
    )
    return pa.record_batch(
        {"doc_id": seen.doc_ids[order[doc_offsets]], "starts": starts}
    )


def removal_intervals(
    texts: pa.Array, repeats: pa.Array, window: int
) -> list[np.ndarray]:
    """Return each text's maximal (start, stop) intervals covering all occurrences of the windows in its `repeats`."""
    windows = hash_windows(texts, window)
    start, stop = (field.to_numpy() for field in repeats.flatten().flatten())
    range_indices, starts = expand_ranges(start, stop - start)
    text_indices = np.repeat(np.arange(len(texts)), repeats.value_lengths().to_numpy())[
        range_indices
    ]
    is_listed = np.zeros(len(windows.keys), bool)
    is_listed[
        find_sorted(windows.owners << 32 | windows.starts, text_indices << 32 | starts)[
            1
        ]
    ] = True
    is_duplicate = is_listed[
        first_occurrence_indices(windows.keys ^ mix64(windows.owners.view(np.uint64)))
    ]
    text_indices = windows.owners[is_duplicate]
    starts = windows.starts[is_duplicate]
    interval_offsets = np.flatnonzero(
        np.diff(text_indices << 32 | starts, prepend=-window - 1) > window
    )
    intervals = np.column_stack(
        [
            starts[interval_offsets],
            np.maximum.reduceat(starts, interval_offsets) + window,
        ]
    )
    return np.split(
        intervals,
        np.searchsorted(text_indices[interval_offsets], np.arange(1, len(texts))),
    )


def _remove_spans(text: Column, repeats: Column, window: int) -> Column:
    """Return a struct of the deduplicated `text` (null if unchanged), `n_words` and the `removed` intervals."""

    def remove_intervals(content: bytes, intervals: np.ndarray | None) -> tuple:
        is_space = IS_SPACE[np.frombuffer(b" " + content, np.uint8)]
        word_starts = np.flatnonzero(is_space[:-1] > is_space[1:])
        if intervals is None:
            return None, len(word_starts), []
        bounds = [
            0,
            *np.append(word_starts, len(content))[intervals.ravel()],
            len(content),
        ]
        remaining_text = b"".join(
            content[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
        )
        return remaining_text, len(word_starts), list(map(tuple, intervals.tolist()))

    @F.arrow_udf(from_arrow_type(REMOVAL_RESULT_TYPE))
    def remove_passages(texts: pa.Array, repeat_ranges: pa.Array) -> pa.Array:
        rows = []
        for block in text_blocks(texts, BLOCK_BYTES):
            repeats_mask = repeat_ranges[block].is_valid()
            intervals = iter(
                removal_intervals(
                    texts[block].filter(repeats_mask),
                    repeat_ranges[block].drop_null(),
                    window,
                )
            )
            for content, has_repeats in zip(
                texts[block].cast(pa.large_binary()).to_pylist(),
                repeats_mask.to_pylist(),
            ):
                rows.append(
                    remove_intervals(
                        content or b"", next(intervals) if has_repeats else None
                    )
                )
        return pa.array(rows, REMOVAL_RESULT_TYPE)

    return remove_passages(text, repeats)
