"""An n-gram language model that stores its counts in log-frequency Bloom filters.

Every word and n-gram in the training texts is counted by its 64-bit hash, without pruning. The hashes are range
partitioned into shards. Each shard stores exact unigram counts and a Bloom filter of higher-order n-gram counts.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from leadloom.llm.arrays import (
    GOLDEN_GAMMA,
    decode_varints,
    encode_varints,
    find_sorted,
    join_bytes,
    sizes_to_offsets,
    find_run_starts,
    mix64,
    split_bytes,
)
from leadloom.llm.bloom import LogFrequencyCode
from leadloom.llm.steps import (
    LARGE_ROW_SETTINGS,
    materialize_partitioned_step,
    materialize_step,
)
from leadloom.llm.words import (
    BLOCK_BYTES,
    split_words,
    text_blocks,
    estimate_text_bytes,
)
from leadloom.operators.combine import union_all
from leadloom.session import materialize, temporary_defaults

# End-of-text token, also used as the context of the first word. The empty string is safe because no word is empty.
BOUNDARY_TOKEN_HASH = np.uint64(xxh64_intdigest(b""))
MIN_SHARDS = 64
TEXT_BYTES_PER_SHARD = 24 << 20
MERGE_BYTES = 32 << 20
BROADCAST_CHUNK_BYTES = 8 << 20
TOKENS_PER_BATCH = 1 << 14
PARTIAL_COUNTS_SCHEMA = "shard long, order long, keys binary, counts binary"
SHARD_SCHEMA = (
    "shard long, words binary, word_counts binary, ngrams binary, tokens long"
)
BLOCK_SCHEMA = "doc_ids array<long>, sizes binary, hashes binary, codes binary"
COUNT_LOOKUP_SCHEMA = "block long, order long, gaps binary, halves binary"
SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


class Smoothing(NamedTuple):
    """Parameters for interpolating a context's relative frequencies with the next lower order's probabilities.

    A context seen c times gets the weight `max_weight * c / (c + half_count)`.
    """

    max_weight: float = 0.35
    half_count: float = 20.0


class BloomLanguageModel(NamedTuple):
    """A trained model: its materialized `shards`, total and distinct training token counts, and storage parameters."""

    shards: DataFrame | None
    shard_count: int
    largest_shard_bytes: int
    tokens: int
    distinct: int
    order: int
    code: LogFrequencyCode


def train_language_model(
    docs: DataFrame,
    order: int = 2,
    frequency_code: LogFrequencyCode = LogFrequencyCode(),
) -> BloomLanguageModel:
    """Count the n-grams of every `text` up to `order` and write them to shared storage.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended; null and empty texts have
    only the end token. Duplicate rows are each counted. Counts are pre-aggregated per block before the shuffle, so
    even the most frequent word emits one entry per block. Shard count grows with the corpus; shard size does not.
    """
    if order < 1 or frequency_code.base <= 1:
        raise ValueError("The order must be at least 1, and the base above 1")
    shard_count = max(
        MIN_SHARDS, math.ceil(order * estimate_text_bytes(docs) / TEXT_BYTES_PER_SHARD)
    )

    def build_shard(
        key: tuple[pa.Scalar, ...], pieces: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _build_shard(key[0].as_py(), pieces, frequency_code)

    partial_counts = docs.select("text").mapInArrow(
        partial(_count_blocks, order=order, shards=shard_count), PARTIAL_COUNTS_SCHEMA
    )
    shards = materialize_partitioned_step(
        partial_counts.groupBy("shard").applyInArrow(build_shard, SHARD_SCHEMA), "shard"
    )
    stats = shards.selectExpr(
        "max(length(words) + length(word_counts) + length(ngrams))",
        "sum(tokens)",
        "sum(length(words)) div 8",
    ).first()
    return BloomLanguageModel(
        shards, shard_count, *(stat or 0 for stat in stats), order, frequency_code
    )


def score_texts(
    docs: DataFrame,
    model: BloomLanguageModel,
    smoothing: Smoothing = Smoothing(),
    broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each (`doc_id`, `text`) row.

    `score` is the text's log10 probability under the model. `base_score` uses only the exact unigram counts, with
    add-0.5 smoothing and a single bucket for out-of-vocabulary words. Null and empty texts are scored as one end
    token, and long texts are not truncated. Duplicate rows each get a result and other columns are ignored.
    A model trained on no text scores everything 0, and empty input gives an empty result.

    Texts are tokenized and hashed once into materialized blocks of token codes, which are never shuffled. The model is
    broadcast in shard groups of up to `broadcast_bytes`. Each group makes one pass over the codes and looks up only the
    n-grams in its hash range; the lookup results are then merged per block. Cost grows with the number of passes,
    so `score_texts_by_shuffle` is cheaper for models with more than about 50 groups.
    """
    encoded_blocks = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _encode_blocks, BLOCK_SCHEMA
    )
    shards, model = model.shards, model._replace(shards=None)
    shards_per_group = max(1, broadcast_bytes // max(1, model.largest_shard_bytes))
    lookups = []

    def score_block(block: pa.Table, block_lookups: pa.Table) -> pa.Table:
        return pa.table(_score_block_counts(block, block_lookups, model, smoothing))

    with temporary_defaults(docs.sparkSession, LARGE_ROW_SETTINGS):
        blocks = materialize_step(
            encoded_blocks.withColumn("block", F.monotonically_increasing_id())
        )
        for start in range(
            0, model.shard_count if model.tokens else 1, shards_per_group
        ):
            broadcasts = list(
                _broadcast_in_pieces(
                    shards.filter(
                        F.col("shard").between(start, start + shards_per_group - 1)
                    )
                )
            )
            lookup_counts = partial(
                _lookup_block_counts, pieces=broadcasts, model=model
            )
            lookups.append(
                materialize_step(
                    blocks.select("block", "hashes", "codes").mapInArrow(
                        lookup_counts, COUNT_LOOKUP_SCHEMA
                    )
                )
            )
            for broadcast in broadcasts:
                broadcast.destroy()
        cogrouped = (
            blocks.select("block", "doc_ids", "sizes")
            .groupBy("block")
            .cogroup(union_all(lookups).groupBy("block"))
        )
        return materialize_step(cogrouped.applyInArrow(score_block, SCORE_SCHEMA))


def _encode_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token count per text, the distinct token hashes, and each token's index into those hashes."""
    words = split_words(texts)
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.append(
        np.fromiter(map(xxh64_intdigest, vocabulary), np.uint64, len(vocabulary)),
        BOUNDARY_TOKEN_HASH,
    )
    return (
        words.sizes() + 1,
        hashes,
        np.insert(words.codes, words.offsets[1:], len(vocabulary)),
    )


def _places(sizes: np.ndarray) -> np.ndarray:
    return np.arange(sizes.sum()) - np.repeat(sizes_to_offsets(sizes)[:-1], sizes)


def _ngram_hashes(tokens: np.ndarray, order: int) -> list[np.ndarray]:
    """Hash the n-gram ending at each token, for each n up to `order`. The first tokens' context wraps around."""
    keys = [tokens]
    for _ in range(1, order):
        keys.append(mix64(np.roll(keys[-1], 1) * GOLDEN_GAMMA + tokens))
    return keys


def ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's position in its text and, for each n, the hash of the n-gram ending at that token.

    N-grams are valid from position n - 2 onward, since the boundary token precedes the first word.
    """
    sizes, hashes, codes = _encode_tokens(texts)
    return _places(sizes), _ngram_hashes(hashes[codes], order)


def _shard_boundaries(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shard IDs of the sorted `keys` and the offsets that delimit each shard's keys."""
    shard_ids = ((keys >> 32) * shards >> 32).view(np.int64)
    starts = find_run_starts(shard_ids)
    return shard_ids[starts], np.append(starts, len(keys))


def _count_block(texts: pa.Array, order: int, shards: int) -> Iterator[pa.RecordBatch]:
    """Yield the block's partial counts: one row of distinct keys and their counts per order and shard."""
    positions, keys_by_order = ngram_keys(texts, order)
    for n, keys in enumerate(keys_by_order, 1):
        unique_keys, counts = np.unique(keys[positions >= n - 2], return_counts=True)
        (shard_ids, bounds), (encoded, offsets) = _shard_boundaries(
            unique_keys, shards
        ), encode_varints(counts)
        packed = {
            "keys": split_bytes(unique_keys, bounds),
            "counts": split_bytes(encoded, offsets[bounds]),
        }
        yield pa.record_batch(
            {"shard": shard_ids, "order": np.full(len(shard_ids), n), **packed}
        )


def _count_blocks(
    batches: Iterator[pa.RecordBatch], order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch["text"]):
            yield from _count_block(batch["text"][block], order, shards)


def _split_by_ngram_order(
    pieces: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[pa.RecordBatch | pa.Table, np.ndarray]]:
    """Yield the unigram rows, then the higher-order rows, each with their concatenated keys."""
    is_unigram = pieces["order"].to_numpy() == 1
    for rows in (pieces.filter(is_unigram), pieces.filter(~is_unigram)):
        yield rows, np.frombuffer(join_bytes(rows["keys"]), np.uint64)


def _build_shard(
    shard: int, pieces: Iterator[pa.RecordBatch], frequency_code: LogFrequencyCode
) -> pa.RecordBatch:
    word_counts = CountAccumulator()
    ngram_counts = CountAccumulator()
    for batch in pieces:
        for accumulator, (rows, keys) in zip(
            (word_counts, ngram_counts), _split_by_ngram_order(batch)
        ):
            accumulator.add(keys, decode_varints(join_bytes(rows["counts"])))
    keys, counts = word_counts.totals()
    return pa.record_batch(
        {
            "shard": [shard],
            "words": [keys.tobytes()],
            "word_counts": [counts.astype(np.min_scalar_type(counts.sum())).tobytes()],
            "ngrams": [frequency_code.encode(*ngram_counts.totals())],
            "tokens": [counts.sum()],
        }
    )


class CountAccumulator:
    """Sums counts by key, merging incrementally so that memory use scales with the number of distinct keys."""

    def __init__(self):
        self._parts = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
        self._unmerged = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self._parts.append((keys, counts))
        self._unmerged += keys.nbytes + counts.nbytes
        if self._unmerged > MERGE_BYTES:
            self._parts, self._unmerged = [self.totals()], 0

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*self._parts))
        sort_indices = np.argsort(keys)
        starts = find_run_starts(keys[sort_indices])
        return keys[sort_indices[starts]], np.add.reduceat(counts[sort_indices], starts)


def _lookup_shard_counts(
    shard: dict | None, order: int, keys: np.ndarray, frequency_code: LogFrequencyCode
) -> np.ndarray:
    if shard and order > 1:
        return frequency_code.estimate(shard["ngrams"], keys)
    counts = np.zeros(len(keys))
    if shard:
        found, indices = find_sorted(np.frombuffer(shard["words"], np.uint64), keys)
        counts[found] = np.frombuffer(
            shard["word_counts"], np.min_scalar_type(shard["tokens"])
        )[indices]
    return counts


def _lookup_ngram_counts(
    texts: pa.Array, order: int, lookup_counts: Callable[[int, np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's position and the counts of the n-grams ending at it. `lookup_counts` receives sorted keys."""
    positions, keys_by_order = ngram_keys(texts, order)
    counts = np.zeros((len(positions), order))
    for n, keys in enumerate(keys_by_order, 1):
        unique_keys, inverse = np.unique(keys[positions >= n - 2], return_inverse=True)
        counts[positions >= n - 2, n - 1] = lookup_counts(n, unique_keys)[inverse]
    return positions, counts


def _compute_scores(
    doc_ids: pa.Array,
    positions: np.ndarray,
    ngram_counts: np.ndarray,
    model: BloomLanguageModel,
    smoothing: Smoothing,
) -> pa.RecordBatch:
    """Score `_lookup_ngram_counts` output. Capping counts at their sub-n-gram counts corrects many false positives."""
    word_counts = counts = ngram_counts[:, 0]
    unigram_probabilities = probabilities = (counts + 0.5) / (
        model.tokens + 0.5 * (model.distinct + 1)
    )
    for n in range(2, model.order + 1):
        context_counts = np.where(positions >= n - 2, np.roll(counts, 1), 0)
        counts = np.minimum(ngram_counts[:, n - 1], np.minimum(counts, context_counts))
        weight_per_count = smoothing.max_weight / (
            context_counts + smoothing.half_count
        )
        probabilities = (
            weight_per_count * counts
            + (1 - weight_per_count * context_counts) * probabilities
        )
    doc_starts = np.flatnonzero(positions == 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_tokens": np.diff(doc_starts, append=len(positions)),
            "n_known": np.add.reduceat(word_counts > 0, doc_starts),
            "base_score": np.add.reduceat(np.log10(unigram_probabilities), doc_starts),
            "score": np.add.reduceat(np.log10(probabilities), doc_starts),
        }
    )


def _broadcast_in_pieces(shards: DataFrame) -> Iterator[Broadcast]:
    """Broadcast the shards in chunks, streaming them so that the driver holds only one chunk at a time."""
    sc = shards.sparkSession.sparkContext
    chunk = {}
    chunk_bytes = 0
    for row in shards.toLocalIterator():
        chunk[row.shard] = row.asDict()
        chunk_bytes += len(row.words) + len(row.word_counts) + len(row.ngrams)
        if chunk_bytes > BROADCAST_CHUNK_BYTES:
            yield sc.broadcast(chunk)
            chunk, chunk_bytes = {}, 0
    yield sc.broadcast(chunk)


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per block of texts, holding its `_encode_tokens` output."""
    for docs in (
        batch[block] for batch in batches for block in text_blocks(batch["text"])
    ):
        sizes, hashes, codes = _encode_tokens(docs["text"])
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
                "sizes": [sizes.tobytes()],
                "hashes": [hashes.tobytes()],
                "codes": [codes.astype(np.min_scalar_type(len(hashes))).tobytes()],
            }
        )


class ShardGroup:
    """Consecutive model shards, keyed by shard ID, that together cover one contiguous hash range."""

    def __init__(self, shards: dict[int, dict], model: BloomLanguageModel):
        self._shards, self._model = shards, model
        self._lowest, self._highest = (
            self._first_key(min(shards)),
            self._first_key(max(shards) + 1) - 1,
        )

    def token_counts(
        self, hashes: np.ndarray, codes: np.ndarray, order: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last-token indices and counts of a block's n-grams of this order in the group's hash range."""
        if order == 1:
            in_range = self._covers(hashes)
            counts = np.zeros(len(hashes))
            counts[in_range] = self._counts(1, hashes[in_range])
            token_indices = np.flatnonzero(in_range.take(codes))
            return token_indices, counts[codes[token_indices]]
        token_indices, keys = map(
            np.concatenate, zip(*self._own_ngrams(hashes, codes, order))
        )
        return token_indices, self._counts(order, keys)

    def _own_ngrams(
        self, hashes: np.ndarray, codes: np.ndarray, order: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield in-range n-gram indices and keys. Every group hashes every n-gram, so batches are sized for the CPU cache."""
        padded = np.pad(codes, (order - 1, 0), "wrap")
        for start in range(0, len(codes), TOKENS_PER_BATCH):
            keys = _ngram_hashes(
                hashes.take(padded[start : start + TOKENS_PER_BATCH + order - 1]), order
            )[-1][order - 1 :]
            in_range_indices = np.flatnonzero(self._covers(keys))
            yield start + in_range_indices, keys[in_range_indices]

    def _counts(self, order: int, keys: np.ndarray) -> np.ndarray:
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        (shard_ids, bounds), counts = _shard_boundaries(
            unique_keys, self._model.shard_count
        ), np.zeros(len(unique_keys))
        shards = [self._shards.get(shard_id) for shard_id in shard_ids]
        keys_per_shard = np.diff(bounds)
        if order == 1:
            for shard, key_slice in zip(shards, map(slice, bounds[:-1], bounds[1:])):
                counts[key_slice] = _lookup_shard_counts(
                    shard, order, unique_keys[key_slice], self._model.code
                )
        else:
            shard_exists = np.array([shard is not None for shard in shards], bool)
            filters = [shard["ngrams"] for shard in shards if shard]
            has_filter = np.repeat(shard_exists, keys_per_shard)
            filter_indices = np.repeat(
                np.arange(len(filters)), keys_per_shard[shard_exists]
            )
            counts[has_filter] = self._model.code.estimate_among(
                filters, filter_indices, unique_keys[has_filter]
            )
        return counts[inverse]

    def _covers(self, keys: np.ndarray) -> np.ndarray:
        return (keys >= self._lowest) & (keys <= self._highest)

    def _first_key(self, shard: int) -> int:
        return (
            (shard << 32) + self._model.shard_count - 1
        ) // self._model.shard_count << 32


def _lookup_block_counts(
    batches: Iterator[pa.RecordBatch],
    pieces: list[Broadcast],
    model: BloomLanguageModel,
) -> Iterator[pa.RecordBatch]:
    """Yield the broadcast shards' nonzero counts (in units of 0.5) and delta-encoded token indices per block and order."""
    # A reused worker still holds buffers from earlier tasks. Release them before loading the shards to limit peak memory.
    pa.default_memory_pool().release_unused()
    if not (
        shards := {
            shard_id: shard
            for broadcast in pieces
            for shard_id, shard in broadcast.value.items()
        }
    ):
        return
    group = ShardGroup(shards, model)
    for block in (row for batch in batches for row in batch.to_pylist()):
        hashes = np.frombuffer(block["hashes"], np.uint64)
        codes = np.frombuffer(block["codes"], np.min_scalar_type(len(hashes)))
        for order in range(1, model.order + 1):
            token_indices, counts = group.token_counts(hashes, codes, order)
            nonzero = counts > 0
            columns = {
                "gaps": np.diff(token_indices[nonzero], prepend=0),
                "halves": (2 * counts[nonzero]).astype(np.int64),
            }
            packed = {
                name: [encode_varints(values)[0].tobytes()]
                for name, values in columns.items()
            }
            yield pa.record_batch(
                {"block": [block["block"]], "order": [order], **packed}
            )


def _score_block_counts(
    block: pa.Table, lookups: pa.Table, model: BloomLanguageModel, smoothing: Smoothing
) -> pa.RecordBatch:
    positions = _places(np.frombuffer(block["sizes"][0].as_py(), np.int64))
    counts = np.zeros((model.order, len(positions)))
    for row in lookups.to_pylist():
        counts[row["order"] - 1][np.cumsum(decode_varints(row["gaps"]))] = (
            decode_varints(row["halves"]) / 2
        )
    return _compute_scores(
        block["doc_ids"][0].values, positions, counts.T, model, smoothing
    )


def score_texts_by_shuffle(
    docs: DataFrame, model: BloomLanguageModel, smoothing: Smoothing = Smoothing()
) -> DataFrame:
    """Compute the same result as `score_texts` in one pass by shuffling each block's distinct n-grams to their shards.

    Shards are replicated across enough salt values (`lane`) to bound the number of lookups per task.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    shards, model, text_bytes = (
        model.shards,
        model._replace(shards=None),
        max(1, estimate_text_bytes(texts)),
    )
    salt_count = math.ceil(
        model.order * text_bytes / TEXT_BYTES_PER_SHARD / model.shard_count
    )

    def build_requests(docs: pa.Table) -> pa.Table:
        partial_counts = pa.Table.from_batches(
            _count_block(docs["text"].combine_chunks(), model.order, model.shard_count)
        )
        return partial_counts.append_column(
            "block", pa.repeat(docs["block"][0], len(partial_counts))
        )

    def query_shard(pieces: pa.Table, shard_table: pa.Table) -> pa.Table:
        shard = next(iter(shard_table.to_pylist()), None)
        results = []
        for order, (rows, keys) in enumerate(_split_by_ngram_order(pieces), 1):
            bounds = (
                sizes_to_offsets(pc.binary_length(rows["keys"]).to_numpy())
                // keys.itemsize
            )
            counts = split_bytes(
                _lookup_shard_counts(shard, order, keys, model.code), bounds
            )
            results.append(
                rows.select(["block", "shard", "order"]).append_column("counts", counts)
            )
        return pa.concat_tables(results)

    def score_block(docs: pa.Table, block_lookups: pa.Table) -> pa.Table:
        def lookup_counts(order: int, keys: np.ndarray) -> np.ndarray:
            return np.frombuffer(
                join_bytes(
                    block_lookups.filter(pc.field("order") == order).sort_by("shard")[
                        "counts"
                    ]
                )
            )

        positions_and_counts = _lookup_ngram_counts(
            docs["text"].combine_chunks(), model.order, lookup_counts
        )
        scores = _compute_scores(
            docs["doc_id"].combine_chunks(), *positions_and_counts, model, smoothing
        )
        return pa.table(scores).append_column("count", docs["count"])

    block_id = F.pmod(
        F.xxhash64("doc_id", "text"), F.lit(math.ceil(text_bytes / BLOCK_BYTES))
    )
    blocks = materialize(
        texts.groupBy("doc_id", "text").count().withColumn("block", block_id)
    )
    requests = (
        blocks.groupBy("block")
        .applyInArrow(build_requests, f"{PARTIAL_COUNTS_SCHEMA}, block long")
        .drop("counts")
    )
    replicated_shards = shards.withColumn(
        "lane", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salt_count - 1)))
    )
    salted_requests = requests.withColumn("lane", F.col("block") % salt_count).groupBy(
        "shard", "lane"
    )
    lookups = salted_requests.cogroup(
        replicated_shards.groupBy("shard", "lane")
    ).applyInArrow(query_shard, "block long, shard long, order long, counts binary")
    cogrouped = blocks.groupBy("block").cogroup(lookups.groupBy("block"))
    scores = cogrouped.applyInArrow(score_block, f"{SCORE_SCHEMA}, count long")
    return scores.withColumn("count", F.explode(F.sequence(F.lit(1), "count"))).drop(
        "count"
    )
