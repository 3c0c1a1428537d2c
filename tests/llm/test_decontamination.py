import random
import re

import pytest

from leadloom.llm import definitions, queries
from leadloom.llm.decontamination import drop_contaminated, measure_contamination
from leadloom.llm.postings import PositionalIndex
from tests.llm.support import DOCS_SCHEMA, random_text, run_sql
from tests.support import assert_same_rows, table, collect_sorted

ITEMS_SCHEMA = "item_id long, text string"


def reference_tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_match_positions(doc, item, window, slop):
    doc, item, positions = reference_tokenize(doc), reference_tokenize(item), set()
    for phrase in (
        item[offset : offset + window]
        for offset in range(max(len(item) - window + 1, bool(item)))
    ):
        for start in (pos for pos, word in enumerate(doc) if word == phrase[0]):
            candidates = iter(enumerate(doc[start : start + len(phrase) + slop], start))
            matched = [
                next((pos for pos, word in candidates if word == term), None)
                for term in phrase
            ]
            positions.update(
                range(start, matched[-1] + 1) if None not in matched else ()
            )
    return positions


def test_query_matches_reference_sql(spark, sample_folder):
    actual = queries.benchmark_contamination(spark, sample_folder).toArrow()
    assert any(actual["contaminated"].to_pylist())
    assert_same_rows(
        actual, run_sql(definitions.BENCHMARK_CONTAMINATION, sample_folder)
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_matches_brute_force(spark, tmp_path, slop):
    rng = random.Random(slop)

    def make_text(max_words):
        return " ".join(
            rng.choices(
                ["a", "A,", "b", "c-d", "É", "é", "7"], k=rng.randint(0, max_words)
            )
        )

    docs = [
        *enumerate([None, "", "?!", *(make_text(60) for _ in range(80))]),
        (5, "b b b b b"),
        (5, "b b b b b"),
    ]
    items = [
        *enumerate(
            [None, "...", "unseen a", "b b b b b b", *(make_text(9) for _ in range(12))]
        ),
        (3, "7 7 7"),
    ]
    index = PositionalIndex.build(
        table(spark, DOCS_SCHEMA, docs), str(tmp_path / "index"), segment_bytes=500
    )
    expected = []
    for doc_id, doc in docs:
        hits = [
            (str(item_id), find_match_positions(doc, item, 4, slop))
            for item_id, item in items
        ]
        n_words = len(reference_tokenize(doc))
        n_hit = len(set().union(*(positions for _, positions in hits)))
        item_ids = sorted({item_id for item_id, positions in hits if positions})
        expected.append(
            (doc_id, n_words, n_hit, item_ids, n_hit > 0 and 2 * n_hit >= n_words)
        )
    assert collect_sorted(
        measure_contamination(index, table(spark, ITEMS_SCHEMA, items), 4, slop, 50)
    ) == sorted(expected)


def test_search_returns_word_ranges_across_item_blocks(spark, tmp_path):
    docs = table(
        spark,
        DOCS_SCHEMA,
        [(1, "so red fox runs, red old fox"), (2, "red"), (3, "fox")],
    )
    index = PositionalIndex.build(docs.coalesce(1), str(tmp_path / "index"))
    items = table(spark, ITEMS_SCHEMA, [(7, "Red fox"), (8, "so"), (None, "old")])
    assert collect_sorted(
        index.search(items, 13, slop=1, block_bytes=4),
        "doc_id",
        "start",
        "stop",
        "item_id",
        "exact",
    ) == [
        (1, 0, 1, "8", True),
        (1, 1, 3, "7", True),
        (1, 4, 7, "7", False),
        (1, 5, 6, None, True),
    ]


def test_drops_documents_with_five_percent_overlap_at_any_position(spark):
    rng = random.Random(0)
    item = " ".join(f"q{i}" for i in range(13))
    texts = [
        f"{random_text(rng, 247)} {item}",
        f"{random_text(rng, 248)} {item}",
        item[3:],
        None,
    ]
    texts.append(random_text(rng, 190_000) + f" {item}" * 800)
    docs = table(
        spark,
        f"{DOCS_SCHEMA}, contaminated string, segment string",
        [(*row, "a", "b") for row in enumerate(texts)],
    )
    clean_docs = drop_contaminated(docs, table(spark, ITEMS_SCHEMA, [(1, item)] * 2))
    assert collect_sorted(clean_docs, "doc_id", "contaminated", "segment") == [
        (doc_id, "a", "b") for doc_id in (1, 2, 3)
    ]


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            table(spark, DOCS_SCHEMA, [(1, None)]), table(spark, ITEMS_SCHEMA, [])
        ).count()
        == 1
    )
    assert (
        drop_contaminated(
            table(spark, DOCS_SCHEMA, []), table(spark, ITEMS_SCHEMA, [(1, "a")])
        ).count()
        == 0
    )
