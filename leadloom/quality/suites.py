"""Column test suites for the warehouse models."""

from leadloom.funnel.marts import AGE_BUCKETS
from leadloom.funnel.matching import CONFIDENCE_BANDS, CONFIDENCE
from leadloom.funnel.opportunities import DEAL_STAGES
from leadloom.quality.column_tests import (
    ColumnTest,
    accepted_range,
    accepted_values,
    expression,
    not_null,
    unique,
)

MAX_DEAL_VALUE = 1_000_000
ENGAGED_UNLESS_PROSPECT = "deal_stage = 'Prospecting' or engage_date is not null"


def primary_key_tests(model: str, column: str) -> list[ColumnTest]:
    return [not_null(model, column), unique(model, column)]


def release_tests() -> list[ColumnTest]:
    """Return the tests that a build must pass before release."""
    return [
        *primary_key_tests("staged_accounts", "account"),
        *primary_key_tests("staged_leads", "lead_id"),
        *primary_key_tests("staged_opportunities", "opportunity_id"),
        accepted_values("staged_opportunities", "deal_stage", DEAL_STAGES),
        accepted_range("staged_opportunities", "close_value", 0, MAX_DEAL_VALUE),
        expression("staged_opportunities", "engage_date", ENGAGED_UNLESS_PROSPECT),
        not_null("enriched_opportunities", "deal_stage"),
        *primary_key_tests("resolved_lead_accounts", "lead_id"),
        *primary_key_tests("funnel_fact", "lead_id"),
        accepted_values("funnel_fact", "deal_stage", DEAL_STAGES),
        *primary_key_tests("sales_team_rollup", "sales_agent"),
        accepted_range("sales_team_rollup", "win_rate", 0, 1),
        accepted_range("executive_overview", "win_rate", 0, 1),
        accepted_range("executive_overview", "leakage_ratio", 0, 1),
    ]


def structure_tests() -> list[ColumnTest]:
    """Return key, accepted-value and range tests for the remaining models.

    A failure indicates a problem in the build rather than in the source data.
    """
    strategies = ("deterministic", "fuzzy", "unmatched")
    stage_events = ("lead_created", "opportunity_engaged", "opportunity_closed")
    reasons = (
        "stalled_mid_funnel",
        "closed_lost_no_value",
        "closed_lost_with_value",
        "healthy_or_won",
    )
    return [
        *primary_key_tests("staged_products", "product"),
        *primary_key_tests("staged_sales_teams", "sales_agent"),
        *primary_key_tests("enriched_opportunities", "opportunity_id"),
        not_null("exact_account_matches", "lead_id"),
        accepted_values(
            "exact_account_matches", "match_type", ("exact_name_match", "unmatched")
        ),
        *primary_key_tests("fuzzy_account_matches", "lead_id"),
        accepted_values(
            "fuzzy_account_matches",
            "match_type",
            [name for name in CONFIDENCE if name != "unmatched"],
        ),
        accepted_range("fuzzy_account_matches", "match_confidence", 0, 1),
        accepted_values("resolved_lead_accounts", "match_strategy", strategies),
        accepted_values(
            "resolved_lead_accounts",
            "match_confidence_band",
            (*CONFIDENCE_BANDS, "low"),
        ),
        *primary_key_tests("lead_opportunity_stitch", "lead_id"),
        not_null("funnel_stage_events", "lead_id"),
        accepted_values("funnel_stage_events", "stage_event", stage_events),
        *primary_key_tests("funnel_velocity", "lead_id"),
        accepted_values("funnel_velocity", "match_strategy", strategies),
        not_null("funnel_velocity", "is_mid_funnel_stalled"),
        not_null("funnel_velocity", "was_slow_closed"),
        accepted_values("funnel_fact", "leakage_reason", reasons),
        accepted_values(
            "funnel_fact",
            "stage_age_bucket",
            ("not_applicable", *AGE_BUCKETS, "20_plus_days"),
        ),
        not_null("funnel_fact", "is_leakage_point"),
        accepted_range("sales_team_rollup", "opportunities_total", 0),
        *primary_key_tests("metric_contract_report", "metric_name"),
        accepted_values("metric_contract_report", "approval_status", ("approved",)),
        *(
            test
            for overview in ("executive_overview", "public_sector_overview")
            for test in (
                not_null(overview, "regional_office"),
                not_null(overview, "metric_month"),
                accepted_range(overview, "total_opportunities", 0),
            )
        ),
        accepted_range("public_sector_overview", "win_rate", 0, 1),
        accepted_range("public_sector_overview", "leakage_ratio", 0, 1),
    ]
