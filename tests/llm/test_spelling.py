import random
from contextlib import nullcontext
from itertools import combinations, permutations

import numpy as np
import pytest

from leadloom.llm.kdtree import KdTree
from leadloom.llm.near_words import letter_counts, find_one_edit_pairs, spell
from leadloom.llm.spelling import count_words, group_variants, word_occurrences
from tests.llm.support import DOCS_SCHEMA, without_broadcasts
from tests.support import table, collect_sorted

COUNTS_SCHEMA = "word string, n long"


def generate_single_edits(word, alphabet):
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {
        head + char + tail[skip:]
        for head, tail in splits
        for char in ["", *alphabet]
        for skip in (0, 1)
    } - {word}


def reference_corrections(counts):
    alphabet = set("".join(counts))
    corrections = {}
    neighbours = {}
    for word, n in counts.items():
        neighbours[word] = generate_single_edits(word, alphabet) & counts.keys()
        best = min(
            neighbours[word],
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        corrections[word] = best if best is not None and counts[best] >= 2 * n else None
    for word in sorted(counts):
        root = word
        while corrections[root] is not None:
            root = corrections[root]
        yield word, corrections[word], root, counts[word], len(
            neighbours[word]
        ), counts.get(corrections[word])


def test_kdtree_range_search_matches_brute_force():
    points, queries = np.random.default_rng(0).multinomial(
        7, [0.4, 0.3, 0.1, 0.1, 0.1], size=(2, 1500)
    )
    actual = {
        pair
        for batch in KdTree(points).points_near(queries, moves=1)
        for pair in zip(*batch)
    }
    distances = np.abs(queries[:, None] - points).sum(axis=2)
    assert actual == set(zip(*np.nonzero(distances <= 2)))


def test_sampled_kdtree_covers_all_points_and_prunes_most_leaves():
    points = np.random.default_rng(1).multinomial(9, [1 / 12] * 12, size=2000)
    tree = KdTree(points[:500], leaf_size=8, tight=False)
    point_ids, leaf_ids = tree.leaves_near(points, moves=0)
    assert sorted(point_ids) == list(range(2000))
    visited = set(zip(*tree.leaves_near(points, moves=1)))
    leaf_by_point = dict(zip(point_ids, leaf_ids))
    neighbours = zip(*np.nonzero(np.abs(points[:, None] - points).sum(axis=2) <= 2))
    assert all((left, leaf_by_point[right]) in visited for left, right in neighbours)
    assert len(visited) < 0.25 * 2000 * len(set(leaf_ids))


def test_single_edit_changes_letter_counts_by_at_most_two():
    for word in ("a", "ab", "banana", "bandana"):
        for variant in generate_single_edits(word, "abz"):
            length = min(len(word), len(variant))
            left, right = (
                letter_counts(spell([token], len(token)), length)
                for token in (word, variant)
            )
            assert np.abs(left - right).sum() <= 2


@pytest.mark.parametrize(
    "cell_words, joins", [(8192, nullcontext), (70, without_broadcasts)]
)
def test_group_variants_matches_brute_force(spark, cell_words, joins):
    rng = random.Random(cell_words)
    words = {"".join(rng.choices("abcá😀", k=rng.randrange(8))) for _ in range(3000)}
    counts = {word: int(2 ** rng.expovariate(0.4)) for word in sorted(words)}
    with joins():
        grouped_df = group_variants(
            table(spark, COUNTS_SCHEMA, counts.items()), cell_words=cell_words
        )
    assert collect_sorted(grouped_df) == list(reference_corrections(counts))


def test_tiling_large_anagram_group_finds_all_pairs(spark):
    words = [
        "".join(head + tail)
        for head in permutations("abcd")
        for tail in permutations("efg")
    ]
    words += [word[:-1] for word in words[::6]] + [
        word[:-1] + "x" for word in words[::6]
    ]
    pairs_df = find_one_edit_pairs(
        table(spark, "id long, word string", enumerate(words)),
        cell_words=64,
        tile_letters=100,
    )
    expected = [
        (left, right)
        for left, right in combinations(range(len(words)), 2)
        if words[right] in generate_single_edits(words[left], "abcdefgx")
    ]
    assert sorted(tuple(sorted(pair)) for pair in pairs_df.collect()) == expected


def test_correction_chain_resolves_to_root_and_ties_break_alphabetically(spark):
    counts = [("a" * length, 2**length) for length in range(1, 21)] + [
        ("tie", 1),
        ("tin", 2),
        ("die", 2),
    ]
    by_word = {
        row.word: row
        for row in group_variants(table(spark, COUNTS_SCHEMA, counts)).collect()
    }
    assert (by_word["a"].form, by_word["a"].root, by_word["tie"].form) == (
        "aa",
        "a" * 20,
        "die",
    )


def test_handles_edge_case_rows(spark):
    # The misspellings are synthetic test data.
    long_word = "ab" * 50_000
    rows = [
        (1, None),
        (2, ""),
        *[(3, "Colour, COLOUR2colour; Émile color tiny")] * 3,
        (None, "colour émile"),
    ]
    rows.append((4, f"{long_word} " * 6 + f"{long_word[1:]} " * 3))
    docs_df = table(
        spark,
        f"{DOCS_SCHEMA}, word string, n string",
        [(*row, "other", "other") for row in rows],
    )
    assert collect_sorted(group_variants(count_words(word_occurrences(docs_df)))) == [
        (long_word, None, long_word, 6, 1, None),
        (long_word[1:], long_word, long_word, 3, 1, 6),
        ("color", "colour", "colour", 3, 1, 10),
        ("colour", None, "colour", 10, 1, None),
        ("Émile", None, "Émile", 3, 0, None),
    ]
    counts_df = table(
        spark,
        f"{COUNTS_SCHEMA}, id string",
        [(None, 5), ("x", None), ("y", 0), ("z", 1), ("z", 1)],
    )
    assert collect_sorted(group_variants(counts_df)) == [("z", None, "z", 2, 0, None)]
    assert (
        group_variants(
            count_words(word_occurrences(table(spark, DOCS_SCHEMA, [])))
        ).count()
        == 0
    )
