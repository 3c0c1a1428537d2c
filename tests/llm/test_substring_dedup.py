import random
from contextlib import nullcontext
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from leadloom.llm import definitions, queries, substring_dedup
from leadloom.llm.substring_dedup import (
    BASE,
    PRIMES,
    rabin_karp,
    remove_repeated_passages,
)
from tests.llm.support import DOCS_SCHEMA, random_text, run_sql, without_broadcasts
from tests.support import assert_same_rows, settings, table, collect_sorted


def reference_substring_dedup(docs, window):
    """Yield each document's ID, retained words, total word count, removed word count and removed intervals."""
    tokenized = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in sorted(docs)
    ]
    first_doc_by_window = {}
    for doc_id, words in tokenized:
        removed = set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_by_window.setdefault(words[start : start + window], doc_id)
                < doc_id
            ):
                removed.update(range(start, start + window))
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        retained_words = [word for i, word in enumerate(words) if i not in removed]
        yield doc_id, retained_words, len(words), len(removed), [
            (run[0], run[-1] + 1) for run in runs
        ]


def found(deduped_df):
    rows = collect_sorted(
        deduped_df, "doc_id", "text", "n_words", "n_removed", "removed"
    )
    return [
        (doc_id, text.encode().split(), *counts, list(map(tuple, spans)))
        for doc_id, text, *counts, spans in rows
    ]


@pytest.mark.parametrize("window", [2, 7, 13, 64, 100, 101])
def test_rabin_karp_matches_reference_rolling_hash(window):
    values = np.random.default_rng(window).integers(0, 2**32, 100).tolist()
    prime = PRIMES[0]
    expected, rolling_hash = [], 0
    for i, value in enumerate(values):
        outgoing = values[i - window] if i >= window else 0
        expected.append(
            rolling_hash := (
                rolling_hash * BASE + value - outgoing * pow(BASE, window, prime)
            )
            % prime
        )
    assert (
        rabin_karp(np.array(values, np.uint32), window, prime).tolist()
        == expected[window - 1 :]
    )


@pytest.mark.parametrize("window, joins", [(1, nullcontext), (5, without_broadcasts)])
def test_matches_brute_force_across_multiple_blocks_and_merges(
    spark, monkeypatch, window, joins
):
    for name, value in {
        "BLOCK_BYTES": 500,
        "WINDOWS_PER_MERGE": 50,
        "MIN_SHARDS": 3,
    }.items():
        monkeypatch.setattr(substring_dedup, name, value)
    rng = random.Random(window)
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 500), 200)]
    words = ["a", "b", "A", "é\xa0x", "c\n", "\td"]
    docs = [
        (doc_id, " ".join(rng.choices(words, k=rng.randrange(30)) * rng.randint(1, 3)))
        for doc_id in ids
    ]
    with joins(), settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "9"}
    ):
        assert found(
            remove_repeated_passages(table(spark, DOCS_SCHEMA, docs), window)
        ) == list(reference_substring_dedup(docs, window))


def test_preserves_whitespace_and_matches_windows_against_original_text(spark):
    docs = [
        (1, "b c d"),
        (2, "a\n\nb c\td  e\nf"),
        (3, "c d e"),
        (4, "a e f"),
        (5, "x y z x y z"),
    ]
    deduped_df = remove_repeated_passages(table(spark, DOCS_SCHEMA, docs), window=3)
    assert [row[1] for row in collect_sorted(deduped_df)] == [
        "b c d",
        "a\n\ne\nf",
        "",
        "a e f",
        "x y z x y z",
    ]


def test_deduplicates_windows_within_block_before_shuffle():
    batch = pa.record_batch({"doc_id": range(1000), "text": ["again " * 50] * 1000})
    unique_windows, duplicates = substring_dedup._deduplicate_block_windows(
        [batch], window=13, shards=16
    )
    assert unique_windows["size"].to_pylist() == [1]
    assert (
        sum(duplicates["size"].to_pylist())
        == 999 * 38
        > 10 * max(duplicates["size"].to_pylist())
    )


def test_handles_edge_case_rows(spark):
    long_text = random_text(random.Random(0), 400_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        *[(4, "one two three")] * 2,
        *[(5, "one two three four")] * 2,
    ]
    rows += [
        (6, "one two"),
        (7, long_text),
        (8, f"new {long_text} end"),
        (None, "one two three"),
    ]
    schema = (
        f"{DOCS_SCHEMA}, n_words string, removed string, repeats string, cut string"
    )
    deduped_df = remove_repeated_passages(
        table(spark, schema, [(*row, "lost", "lost", "mine", "too") for row in rows]), 3
    )
    assert set(collect_sorted(deduped_df, "repeats", "cut")) == {("mine", "too")}
    assert collect_sorted(deduped_df, "doc_id", "text", "n_words", "n_removed") == [
        (1, None, 0, 0),
        (2, "", 0, 0),
        (3, " \n", 0, 0),
        *[(4, "one two three", 3, 0)] * 2,
        *[(5, "four", 4, 3)] * 2,
        (6, "one two", 2, 0),
        (7, long_text, 400_000, 0),
        (8, "new end", 400_002, 400_000),
        (None, "one two three", 3, 0),
    ]
    assert remove_repeated_passages(table(spark, DOCS_SCHEMA, [])).count() == 0


def test_query_matches_reference_sql(spark, sample_folder):
    removals = queries.repeated_passage_removals(spark, sample_folder).toArrow()
    assert sum(removals["n_removed"].to_pylist()) > 1000
    assert_same_rows(
        removals, run_sql(definitions.REPEATED_PASSAGE_REMOVALS, sample_folder)
    )
