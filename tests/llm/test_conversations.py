"""Tests for conversation repair. All chat turns in this file are synthetic."""

import hashlib
import heapq
import random
import re
from collections import Counter, defaultdict
from functools import reduce
from itertools import pairwise, product

import pytest

from leadloom.llm import audit_trails, conversations, queries
from leadloom.llm.audit_trails import Trail
from leadloom.llm.conversations import (
    repair_conversations,
    get_repaired_turns,
    summarize_repairs,
)
from leadloom.llm.turn_grammar import EditCosts
from tests.llm.support import without_broadcasts
from tests.support import settings, table, collect_sorted

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
VALID_ROLES_PATTERN = re.compile("(s?(ua)+)?")


def reference_repair(rows, defects, costs):
    """Find the minimum-cost repair by best-first search over edit sequences, validating roles with the regex alone."""
    frontier, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, position, initials, lines = heapq.heappop(frontier)
        is_valid_prefix = any(
            VALID_ROLES_PATTERN.fullmatch(initials + suffix)
            for suffix in ("", "a", "ua")
        )
        if not is_valid_prefix or (position, initials) in visited:
            continue
        visited.add((position, initials))
        if position == len(rows) and VALID_ROLES_PATTERN.fullmatch(initials):
            return cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()
        candidates = [
            (costs.insert, "I", 0, role, "") for role in ("user", "assistant")
        ]
        if position < len(rows):
            heapq.heappush(
                frontier,
                (cost + costs.delete, audit + "D", position + 1, initials, lines),
            )
            (_, original_role, text), penalty = rows[position], costs.truncated * (
                defects[position] == "truncated"
            )
            if defects[position] not in ("blank", "duplicate"):
                candidates.append((penalty, "K", 1, original_role or "?", text))
                candidates += [
                    (penalty + costs.rerole, "R", 1, role, text)
                    for role in ("user", "assistant")
                ]
        for edit_cost, edit, consumed, role, text in candidates:
            state = (
                position + consumed,
                initials + role[0],
                (*lines, f"{role}:{text}"),
            )
            heapq.heappush(frontier, (cost + edit_cost, audit + edit, *state))


def reference_conversations(turns, costs=EditCosts()):
    grouped = defaultdict(list)
    for conv_id, *row in turns:
        grouped[conv_id].append(row)
    for conv_id, rows in sorted(grouped.items()):
        rows.sort(key=lambda row: [(value is not None, value) for value in row])
        defects, seen = [], set()
        for _, role, text in rows:
            stripped = (text or "").strip(" \t\n\v\f\r")
            checks = {
                "blank": not stripped,
                "duplicate": (role, text) in seen,
                "truncated": stripped[-1:] not in ".!?",
            }
            defects.append(
                next((name for name, detected in checks.items() if detected), None)
            )
            seen.add((role, text))
        turn_numbers = {row[0] for row in rows} - {None}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        invalid_transitions = sum(
            a + b not in ("su", "ua", "au")
            for a, b in pairwise((row[1] or "?")[0] for row in rows)
        )
        yield conv_id, gaps, *map(
            defects.count, conversations.DEFECT_TYPES
        ), invalid_transitions, *reference_repair(rows, defects, costs)


def random_turns(rng, num_conversations):
    roles = [
        "user",
        "user",
        "assistant",
        "assistant",
        "system",
        "tool",
        "User",
        "agent",
        "",
        None,
    ]
    texts = [None, "", " \v", "Again.", "Again.", "cut", "\xa0"]
    return [
        (
            conv_id,
            rng.choice([None, *range(12)]),
            rng.choice(roles),
            rng.choice([*texts, *[f"{turn_index}?\n"] * 12]),
        )
        for conv_id in range(num_conversations)
        for turn_index in range(rng.randint(1, 12))
    ]


@pytest.mark.parametrize("modulus", [audit_trails.MODULUS, 3, 1])
def test_trails_sort_lexicographically_despite_hash_collisions(monkeypatch, modulus):
    monkeypatch.setattr(audit_trails, "MODULUS", modulus)
    rng, trails = random.Random(modulus), [Trail()]
    for _ in range(150):
        trails.append(Trail(rng.choice(trails[-4:]), rng.randrange(2)))
    assert all(
        (left < right) == (left.letters() < right.letters())
        for left, right in product(trails, repeat=2)
    )


def test_compares_long_trails_without_materializing_them(monkeypatch):
    prefix = reduce(Trail, [1] * 5000, Trail())
    lesser, greater = (
        reduce(Trail, suffix, prefix) for suffix in ([0] + [9] * 3000, [1] + [0] * 2000)
    )
    monkeypatch.delattr(Trail, "letters")
    assert prefix < lesser < greater and not greater < lesser


@pytest.mark.parametrize(
    "stretch_turns, costs",
    [(4096, EditCosts()), (3, EditCosts()), (2, EditCosts(2, 2, 1, 1))],
)
def test_repairs_match_reference_implementation(spark, stretch_turns, costs):
    turns = random_turns(random.Random(stretch_turns), 400)
    edits_df = repair_conversations(
        table(spark, TURNS_SCHEMA, turns), costs, stretch_turns
    )
    assert collect_sorted(summarize_repairs(edits_df)) == list(
        reference_conversations(turns, costs)
    )


def test_records_edit_applied_to_each_turn(spark):
    turns = [
        (1, 0, "system", "Be kind."),
        (1, 1, "assistant", "Hello?"),
        (1, 2, "assistant", "Hello?"),
    ]
    turns += [(1, 3, "assistant", "Hi!"), (2, 5, "user", "Bye.")]
    edits_df = repair_conversations(
        table(spark, TURNS_SCHEMA, turns), EditCosts(delete=9)
    )
    assert [
        row[1:]
        for row in collect_sorted(
            edits_df, "position", "edit", "cost", "fault", "turn", "original_role"
        )
    ] == [
        ("K", 0, None, 0, "system"),
        ("R", 1, None, 1, "assistant"),
        ("D", 9, "duplicate", 2, "assistant"),
        ("K", 0, None, 3, "assistant"),
        ("K", 0, None, 5, "user"),
        ("I", 5, None, None, None),
    ]
    lines = [
        f"{role}:{text}"
        for _, _, role, text in collect_sorted(get_repaired_turns(edits_df))
    ]
    assert lines == [
        "system:Be kind.",
        "user:Hello?",
        "assistant:Hi!",
        "user:Bye.",
        "assistant:",
    ]


def test_splits_skewed_conversation_across_tasks(spark):
    turns_df = spark.range(60_000, numPartitions=4).selectExpr(
        "if(id < 45000, 0, id div 3) as conv_id",
        "id as turn",
        "if(id % 3 = 2, 'assistant', 'user') as role",
        "if(id % 3 = 1, 'Same.', id || '.') as text",
    )
    with without_broadcasts(), settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        edits_df = repair_conversations(turns_df).filter("conv_id = 0")
    partitions_df = edits_df.selectExpr(
        f"position.place div {conversations.ROW_IDS_PER_PARTITION}"
    ).distinct()
    (summary,) = summarize_repairs(edits_df).collect()
    assert partitions_df.count() >= 5
    assert (summary.duplicate, summary.cost, summary.audit) == (
        14_999,
        30_000,
        "DKK" + "KDK" * 14_999,
    )


def test_handles_edge_case_inputs(spark):
    long_text = "word " * 500_000 + "end."
    rows = [
        (None, None, None, None),
        (None, None, None, "Why?"),
        (None, 7, "assistant", long_text),
    ]
    rows += [(1, 0, "user", "Hi.")] * 3 + [
        (2, -(2**63), "user", ""),
        (2, 2**63 - 1, "user", ""),
    ]
    turns_df = table(
        spark,
        f"{TURNS_SCHEMA}, place string, fault string, edit string",
        [(*row, "x", "y", "z") for row in rows],
    )
    empty_hash = hashlib.sha256().hexdigest()
    assert collect_sorted(summarize_repairs(repair_conversations(turns_df))) == [
        (1, 0, 0, 2, 0, 2, 6, "DDD", empty_hash),
        (2, 2**63 - 1, 2, 0, 0, 1, 4, "DD", empty_hash),
        (
            None,
            0,
            1,
            0,
            0,
            2,
            3,
            "DRK",
            hashlib.sha256(f"user:Why?\nassistant:{long_text}".encode()).hexdigest(),
        ),
    ]
    assert (
        summarize_repairs(repair_conversations(table(spark, TURNS_SCHEMA, []))).count()
        == 0
    )
    with pytest.raises(ValueError, match="insertion"):
        repair_conversations(turns_df, EditCosts(insert=0))


def test_repaired_conversations_query_returns_alternating_roles(spark, sample_folder):
    initials = defaultdict(str)
    for conv_id, _, role, _ in collect_sorted(
        queries.repaired_conversations(spark, sample_folder)
    ):
        initials[conv_id] += role[0]
    assert Counter(
        bool(VALID_ROLES_PATTERN.fullmatch(roles)) for roles in initials.values()
    ).keys() == {True}
