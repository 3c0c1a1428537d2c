"""Boundary tests for thresholds, ties and rounding, using hand-calculated expected values."""

from datetime import date, datetime

import pytest

from leadloom.analytics import executive
from leadloom.cost import anomalies, backtest, forecast
from leadloom.cost.entries import clean_history
from leadloom.funnel import marts
from leadloom.funnel.movements import compute_stage_movements
from leadloom.quality import backfill
from tests.support import table, collect_sorted

TODAY = date(2026, 6, 16)
JUNE = date(2026, 6, 1)
MAY = date(2026, 5, 1)
OVERVIEW_SCHEMA = """
    regional_office string, metric_month date, total_opportunities long, won_opportunities long,
    lost_opportunities long, avg_cycle_days double, avg_stage_age_days double, win_rate double, leakage_ratio double"""


def make_office_metrics(name: str, month: date = JUNE, **overrides) -> dict:
    defaults = {
        "total_opportunities": 30,
        "won_opportunities": 2,
        "lost_opportunities": 1,
        "avg_cycle_days": 5.0,
    }
    defaults |= {"avg_stage_age_days": 5.0, "win_rate": 0.5, "leakage_ratio": 0.1}
    return {"regional_office": name, "metric_month": month, **defaults, **overrides}


def make_query_history(spark, **daily_credits_by_tag: dict[int, float]):
    rows = [
        {
            "query_text": "",
            "query_tag": tag,
            "start_time": datetime(2026, 6, day),
            "credits_used_compute": credits,
        }
        for tag, daily_credits in daily_credits_by_tag.items()
        for day, credits in daily_credits.items()
    ]
    return clean_history(table(spark, "query_history", rows))


def test_stage_age_buckets_and_leakage_reasons(spark):
    schema = "current_stage_age_days int, is_mid_funnel_stalled boolean, current_deal_stage string, close_value double"
    cases = [
        (-1, False, "Lost", None, "0_to_4_days", "closed_lost_no_value", True),
        (4, False, "Lost", 0.0, "0_to_4_days", "closed_lost_no_value", True),
        (5, False, "Lost", -1.0, "5_to_9_days", "closed_lost_with_value", False),
        (9, False, "lost", 0.0, "5_to_9_days", "healthy_or_won", False),
        (10, False, "Won", 0.0, "10_to_19_days", "healthy_or_won", False),
        (19, True, "Lost", 0.0, "10_to_19_days", "stalled_mid_funnel", True),
        (20, True, "Engaging", None, "20_plus_days", "stalled_mid_funnel", True),
        (None, False, None, None, "not_applicable", "healthy_or_won", False),
    ]
    fact_df = marts.classify_leakage(table(spark, schema, cases))
    assert (
        collect_sorted(
            fact_df,
            *fact_df.columns[:4],
            "stage_age_bucket",
            "leakage_reason",
            "is_leakage_point"
        )
        == cases
    )


def test_brief_flags_intervention_at_each_threshold(spark):
    rows = [
        make_office_metrics("a", leakage_ratio=0.5),
        make_office_metrics("a", date(2026, 2, 1), leakage_ratio=0.25),
        make_office_metrics("b", win_rate=0.25),
        make_office_metrics("c", avg_cycle_days=60.0),
        make_office_metrics(
            "d", leakage_ratio=0.499, win_rate=0.251, avg_cycle_days=59.9
        ),
        make_office_metrics("e", leakage_ratio=0.9, lost_opportunities=0),
        make_office_metrics("f", avg_cycle_days=None),
        make_office_metrics("gone", MAY),
    ]
    brief_df = executive.build_latest_month_brief(table(spark, OVERVIEW_SCHEMA, rows))
    assert collect_sorted(
        brief_df, "regional_office", "action_status", "leakage_rank", "leakage_delta_pp"
    ) == [
        ("a", "Intervene", 2, 25.0),
        ("b", "Intervene", 4, None),
        ("c", "Intervene", 5, None),
        ("d", "Monitor", 3, None),
        ("e", "Insufficient Data", 1, None),
        ("f", "Monitor", 6, None),
    ]


def test_dashboard_rounds_half_away_from_zero_and_keeps_twelve_months(spark):
    midpoints = {
        "avg_cycle_days": 201 / 200,
        "avg_stage_age_days": -1 / 8,
        "win_rate": 1 / 32,
        "leakage_ratio": 3 / 160,
    }
    overview_df = table(
        spark,
        OVERVIEW_SCHEMA,
        [
            make_office_metrics("a", date(2025, 6, 1), **midpoints),
            make_office_metrics("old", date(2025, 5, 1)),
        ],
    )
    assert collect_sorted(
        executive.build_dashboard_view(overview_df, TODAY), *midpoints
    ) == [(1.01, -0.13, 0.0313, 0.0188)]


def test_tied_offices_share_rank_and_leave_gap(spark):
    rows = [
        make_office_metrics("a", avg_stage_age_days=10.0),
        make_office_metrics("b", avg_stage_age_days=10.5),
    ]
    rows += [
        make_office_metrics(
            "c", leakage_ratio=0.05, win_rate=0.6, avg_stage_age_days=None
        )
    ]
    rows += [
        make_office_metrics("d", date(2025, 12, 1), avg_stage_age_days=10.5),
        make_office_metrics("old", date(2025, 11, 1)),
    ]
    ranked_df = executive.rank_offices(table(spark, OVERVIEW_SCHEMA, rows), TODAY)
    expected = [("a", 1, 2, None), ("b", 1, 2, 1), ("c", 3, 1, None), ("d", 1, 1, 1)]
    assert (
        collect_sorted(
            ranked_df,
            "regional_office",
            "leakage_rank",
            "win_rate_rank",
            "stage_age_rank",
        )
        == expected
    )


def test_backfill_passes_at_minimums_and_fails_with_one_row_missing(spark):
    rates = {"win_rate": 0.85, "leakage_ratio": 0.05}
    minimal_rows = [
        make_office_metrics(name, date(2026, month, 1), **rates)
        for name in "abc"
        for month in range(1, 7)
    ]
    assert (
        collect_sorted(
            backfill.evaluate_acceptance(table(spark, OVERVIEW_SCHEMA, minimal_rows)),
            "accepted",
        )
        == [(True,)] * 9
    )
    failed_df = backfill.evaluate_acceptance(
        table(spark, OVERVIEW_SCHEMA, minimal_rows[1:])
    ).filter("not passed")
    assert collect_sorted(failed_df) == [
        ("months_failing_volume", 1.0, False, False),
        ("rows_total", 17.0, False, False),
    ]


def test_monthly_viability_allows_up_to_five_percent_unknown_offices(spark):
    rows = [
        make_office_metrics("a", month, total_opportunities=total)
        for month, total in ((MAY, 570), (JUNE, 569))
    ]
    viability_df = backfill.evaluate_monthly_viability(
        table(
            spark,
            OVERVIEW_SCHEMA,
            [
                *rows,
                make_office_metrics("Unknown"),
                make_office_metrics("Unknown", MAY),
            ],
        )
    )
    assert collect_sorted(
        viability_df, "metric_month", "unknown_ok", "named_offices"
    ) == [(MAY, True, 1), (JUNE, False, 1)]


def test_daily_cost_is_anomalous_only_beyond_outlier_threshold(spark):
    baseline = {1: 1.0, 2: 1.0, 3: 3.0, 4: 3.0}
    entries_df = make_query_history(
        spark,
        beyond={**baseline, 9: 5.5},
        within={**baseline, 9: 5.4},
        short={1: 2.0, 2: 2.5},
        new={1: 9.0},
    )
    anomalies_df = anomalies.latest_day_anomalies(entries_df)
    assert collect_sorted(
        anomalies_df,
        "query_tag",
        "z_score",
        "lower_bound",
        "upper_bound",
        "percentile_rank",
        "status",
    ) == [
        ("beyond", pytest.approx(3.0310889), -2.0, 6.0, 80.0, "anomaly"),
        ("new", 0.0, None, None, 0.0, "insufficient-history"),
        ("short", 0.0, 2.0, 2.0, 50.0, "anomaly"),
        ("within", pytest.approx(2.9444864), -2.0, 6.0, 80.0, "ok"),
    ]


def test_trend_forecast_uses_positive_slope_or_falls_back_to_mean(spark):
    entries_df = make_query_history(
        spark,
        rising={day: 1.0 + 2 * (day - 1) for day in range(1, 17)},
        stopped={1: 120.0},
    )
    trend_df = forecast.forecast_linear_trend(entries_df, date(2026, 6, 15))
    assert collect_sorted(trend_df, "slope", "intercept", "forecast_end_of_month") == [
        (-3.0, 29.0, 240.0),
        (2.0, 1.0, 255.0),
    ]


def test_regression_gate_and_backtest_block_only_above_twenty_percent(spark):
    backtest_df = backtest.backtest_regression_gate(
        make_query_history(spark, tag={1: 100.0, 2: 120.0, 3: 0.0, 4: 133.0, 5: 160.0})
    )
    assert collect_sorted(
        backtest_df,
        "cost_day",
        "history_days",
        "expected_blocked",
        "observed_blocked",
        "is_aligned",
    ) == [
        (date(2026, 6, 1), 0, False, None, None),
        (date(2026, 6, 2), 1, False, False, True),
        (date(2026, 6, 3), 2, False, False, True),
        (date(2026, 6, 4), 2, True, False, False),
        (date(2026, 6, 5), 3, True, True, True),
    ]


def test_alert_precision_and_recall_have_wilson_intervals(spark):
    outcomes_df = table(
        spark,
        "outcome string",
        zip(["aligned", "false_positive", "missed", "missed", "missed"]),
    )
    (scores,) = collect_sorted(backtest.score_alerts(outcomes_df))
    assert scores == pytest.approx(
        (2, 4, 1, 1, 3, 0.5, 0.25, 0.09453, 0.90547, 0.04559, 0.69936, 75), abs=1e-5
    )


def test_classifies_all_stage_movement_types(spark):
    first_date, second_date, third_date = (date(2026, 1, day) for day in (1, 8, 15))
    schema = "opportunity_id string, valid_from date, valid_to date, deal_stage string, close_value double"
    versions = [
        ("a", first_date, second_date, "Engaging", 5.0),
        ("a", third_date, None, "Won", 7.0),
        ("c", third_date, None, "Lost", None),
    ]
    versions += [
        ("b", first_date, third_date, None, -2.0),
        ("b", third_date, None, "Won", 3.0),
    ]
    assert collect_sorted(
        compute_stage_movements(
            table(spark, schema, versions), [third_date, first_date, second_date]
        )
    ) == [
        (second_date, first_date, "removed", "Engaging", None, 1, 5.0, 0.0),
        (second_date, first_date, "stayed", None, None, 1, -2.0, -2.0),
        (third_date, second_date, "added", None, "Lost", 1, 0.0, 0.0),
        (third_date, second_date, "moved", None, "Won", 1, -2.0, 3.0),
        (third_date, second_date, "returned", None, "Won", 1, 0.0, 7.0),
    ]
