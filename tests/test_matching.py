"""Tests for lead-to-account matching. All company names are synthetic."""

import random
from datetime import datetime

import pytest

from leadloom.definitions import definition
from leadloom.funnel.models import FunnelModels
from leadloom.operators import substrings
from leadloom.operators.combine import lookup
from tests.support import (
    assert_same_rows,
    run_sql,
    table,
    collect_sorted,
    write_raw_tables,
)


def write_matching_inputs(folder, accounts, leads) -> str:
    events = [
        {
            "lead_id": lead_id,
            "company_name": name,
            "created_at": "2026-01-01",
            "ingested_at": datetime(2026, 1, 1),
        }
        for lead_id, name in leads
    ]
    return write_raw_tables(
        folder,
        crm_accounts=[{"account": name} for name in accounts],
        lead_events=events,
    )


def test_match_rules_apply_in_precedence_order(spark, tmp_path):
    expected = [
        ("ACME, Tools", "Acme Tools", "exact_name_match", "high"),
        ("Acme Tools West", "Acme Tools", "lead_prefix_account_match", "medium"),
        ("Bright", "Bright Bay Boats", "account_prefix_lead_match", "medium"),
        ("All of Acme Tools", "Acme Tools", "lead_contains_account_match", "low"),
        ("Bay Boat", "Bright Bay Boats", "account_contains_lead_match", "low"),
        (
            "A " + "long preamble " * 200 + "Acme",
            "Acme",
            "lead_contains_account_match",
            "low",
        ),
        ("The Acme", None, "unmatched", "low"),
        ("???", None, "unmatched", "low"),
    ]
    accounts = ["Acme", "Acme Tools", "Acme Tools.", "Bright Bay Boats", "!!!"]
    folder = write_matching_inputs(
        tmp_path, accounts, [(row[0], row[0]) for row in expected]
    )
    resolved_df = FunnelModels.from_folder(spark, folder).resolved_lead_accounts
    assert collect_sorted(
        resolved_df, "company_name", "account", "match_type", "match_confidence_band"
    ) == sorted(expected)


def test_name_length_ranks_fuzzy_candidates_but_not_exact_matches(spark, tmp_path):
    folder = write_matching_inputs(
        tmp_path, ["Ash", "Birchwood"], [("lead", "Ash"), ("lead", "Birchwood")]
    )
    models = FunnelModels.from_folder(spark, folder).keep("name_matches")
    assert collect_sorted(models.fuzzy_account_matches, "account") == [("Birchwood",)]
    assert collect_sorted(models.resolved_lead_accounts, "account") == [("Ash",)]


@pytest.mark.parametrize("model", ["fuzzy_account_matches", "resolved_lead_accounts"])
def test_substring_join_matches_all_pairs_comparison(spark, tmp_path, model):
    rng = random.Random(3)

    def make_random_name(min_length):
        return "".join(rng.choices("aabbcA -", k=rng.randint(min_length, 12)))

    folder = write_matching_inputs(
        tmp_path,
        {make_random_name(6) for _ in range(80)},
        [(str(rng.randrange(900)), make_random_name(0)) for _ in range(1500)],
    )
    assert_same_rows(
        FunnelModels.from_folder(spark, folder).by_name(model),
        run_sql(definition(model), folder),
    )


def test_join_input_size_scales_linearly_with_name_length(spark, monkeypatch):
    join_inputs = []
    accounts_df = table(
        spark, "name string", [("acme",), ("a very long account name",)]
    )
    monkeypatch.setattr(
        substrings,
        "lookup",
        lambda df, *args: join_inputs.append(df) or lookup(df, *args),
    )
    for repeats in (400, 4000):
        lead_df = table(spark, "id int, name string", [(1, "acme " * repeats)])
        substrings.extract_candidate_substrings(
            lead_df, "name", accounts_df, same_initial=True
        )
    short_input_size, long_input_size = (
        df.selectExpr("sum(length(to_json(struct(*))))").first()[0]
        for df in join_inputs
    )
    assert long_input_size == pytest.approx(10 * short_input_size, rel=0.1)
