import math
import random
import zlib
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest

from leadloom.llm import language_model, queries
from leadloom.llm.bloom import LogFrequencyCode
from leadloom.llm.language_model import (
    Smoothing,
    score_texts,
    score_texts_by_shuffle,
    train_language_model,
)
from tests.llm.support import DOCS_SCHEMA, random_text
from tests.support import table, collect_sorted


def reference_tokenize(text):
    return [*(text or "").encode().lower().split(), b""]


def reference_scores(train_texts, docs, order):
    """Yield expected scores using a dictionary of quantised counts instead of a Bloom filter."""
    counts, (max_weight, half_count) = Counter(), Smoothing()
    for padded in ([b"", *reference_tokenize(text)] for text in train_texts):
        for stop in range(2, len(padded) + 1):
            counts.update(
                tuple(padded[stop - n : stop]) for n in range(1, min(order, stop) + 1)
            )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    denominator = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)

    def estimate_count(ngram):
        if len(ngram) == 1 or not counts[ngram]:
            return counts[ngram]
        return min(
            (3 * 2 ** (counts[ngram].bit_length() - 1) - 1) / 2,
            estimate_count(ngram[1:]),
            estimate_count(ngram[:-1]),
        )

    for doc_id, text in docs:
        padded, base_score, score = (b"", *reference_tokenize(text)), 0.0, 0.0
        for stop in range(2, len(padded) + 1):
            probability = (counts[padded[stop - 1 : stop]] + 0.5) / denominator
            base_score += math.log10(probability)
            for ngram in (
                padded[stop - n : stop] for n in range(2, min(order, stop) + 1)
            ):
                if context_count := estimate_count(ngram[:-1]):
                    weight = max_weight * context_count / (context_count + half_count)
                    probability = (
                        weight * estimate_count(ngram) / context_count
                        + (1 - weight) * probability
                    )
            score += math.log10(probability)
        n_known = sum(counts[(token,)] > 0 for token in padded[1:])
        yield doc_id, len(padded) - 1, n_known, pytest.approx(
            base_score
        ), pytest.approx(score)


def test_bloom_filter_never_underestimates_level_and_has_few_false_positives():
    rng = np.random.default_rng(0)
    code = LogFrequencyCode()
    keys = rng.integers(0, 2**64, 40_000, np.uint64)
    counts = rng.zipf(1.5, 20_000)
    encoded = code.encode(keys[:20_000], counts)
    bucket_midpoints = (3 * 2 ** np.floor(np.log2(counts)) - 1) / 2
    estimates = code.estimate(encoded, keys[:20_000])
    assert (estimates >= bucket_midpoints).all()
    assert (estimates > bucket_midpoints).mean() < 0.012
    assert (code.estimate(encoded, keys[20_000:]) > 0).mean() < 0.012


def test_batched_filter_lookup_matches_individual_lookups():
    rng = np.random.default_rng(1)
    code = LogFrequencyCode()
    sizes = [3, 0, 9000, 1, 500]
    query_keys = [rng.integers(0, 2**64, size, np.uint64) for size in sizes]
    filters = [
        code.encode(keys[::2], rng.zipf(1.5, len(keys[::2]))) for keys in query_keys
    ]
    batched_estimates = code.estimate_among(
        filters, np.repeat(np.arange(len(sizes)), sizes), np.concatenate(query_keys)
    )
    assert np.array_equal(
        batched_estimates, np.concatenate(list(map(code.estimate, filters, query_keys)))
    )


def score_in_three_broadcasts(docs, model):
    with patch.object(
        language_model,
        "_broadcast_in_pieces",
        wraps=language_model._broadcast_in_pieces,
    ) as broadcast_spy:
        scores = score_texts(
            docs, model, broadcast_bytes=22 * model.largest_shard_bytes
        )
    assert [call.args[0].count() for call in broadcast_spy.call_args_list] == [
        22,
        22,
        20,
    ]
    return scores


@pytest.mark.parametrize(
    "order, score",
    [
        (2, score_texts),
        (3, score_texts),
        (3, score_in_three_broadcasts),
        (3, score_texts_by_shuffle),
    ],
)
def test_scores_match_reference_implementation(spark, order, score):
    rng = random.Random(order)
    train_texts = [
        None,
        "",
        "Ka\tLO\x0bmi",
        "Ka\tLO\x0bmi",
        "É é\xa0x",
        *(random_text(rng, 80) for _ in range(40)),
    ]
    docs = [
        *enumerate([*train_texts[:8], "never seen", random_text(rng, 30_000)]),
        *[(10, "ka lo")] * 2,
    ]
    model = train_language_model(
        table(spark, DOCS_SCHEMA, enumerate(train_texts)),
        order,
        LogFrequencyCode(probes=30),
    )
    scored = score(table(spark, f"{DOCS_SCHEMA}, score string", docs), model)
    assert collect_sorted(scored) == list(reference_scores(train_texts, docs, order))


@pytest.mark.parametrize("score", [score_texts, score_texts_by_shuffle])
def test_empty_tables(spark, score):
    model = train_language_model(table(spark, DOCS_SCHEMA, []))
    docs = table(spark, DOCS_SCHEMA, [(1, "a b")])
    assert collect_sorted(score(docs, model)) == [(1, 3, 0, 0.0, 0.0)]
    assert score(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("shard_count", [1, 7, 67])
def test_every_ngram_is_probed_by_exactly_one_shard_group(shard_count):
    rng = np.random.default_rng(shard_count)
    boundaries = [
        -(-(shard << 32) // shard_count) << 32 for shard in range(shard_count)
    ]
    hashes = np.array(
        [*boundaries, *((boundary - 1) % 2**64 for boundary in boundaries)], np.uint64
    )
    codes = rng.integers(0, len(hashes), 2 * language_model.TOKENS_PER_BATCH + 1)
    model = language_model.BloomLanguageModel(
        None, shard_count, 0, 0, 0, 3, LogFrequencyCode()
    )
    for order, keys in enumerate(language_model._ngram_hashes(hashes[codes], 3), 1):
        expected_shards = np.array(
            [(int(key) >> 32) * shard_count >> 32 for key in keys]
        )
        for shard in range(shard_count):
            token_indices, _ = language_model.ShardGroup(
                {shard: None}, model
            ).token_counts(hashes, codes, order)
            assert np.array_equal(
                token_indices, np.flatnonzero(expected_shards == shard)
            )


def test_texts_are_read_once_across_multiple_broadcasts(spark):
    rng = random.Random(5)
    rows_read = spark.sparkContext.accumulator(0)
    rows = [
        (None, "ka lo"),
        (None, None),
        *((doc_id, random_text(rng, 80)) for doc_id in range(40)),
    ]
    docs = table(spark, DOCS_SCHEMA, rows)
    model = train_language_model(docs)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    scored = score_in_three_broadcasts(docs.mapInArrow(count_rows, DOCS_SCHEMA), model)
    assert Counter(scored.collect()) == Counter(score_texts(docs, model).collect())
    assert rows_read.value == scored.count() == len(rows)


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample_folder
):
    docs = collect_sorted(
        queries.read(spark, sample_folder, "documents"), "doc_id", "text"
    )
    train_texts = [
        text for doc_id, text in docs if zlib.crc32(str(doc_id).encode()) % 5 != 1
    ]
    scored = queries.language_model_scores(spark, sample_folder)
    expected = [row[:4] for row in reference_scores(train_texts, docs, 1)]
    assert (
        collect_sorted(scored, "doc_id", "n_tokens", "n_known", "base_score")
        == expected
    )
    held_out = scored.where("held_out").toPandas()
    assert len(held_out) == len(docs) - len(train_texts)
    assert set(held_out.train_tokens) == {
        sum(len(reference_tokenize(text)) for text in train_texts)
    }
    assert (held_out.score > held_out.base_score).mean() > 0.7
