"""Tests for approximate aggregates against exact results, and for scoring models on held-out data."""

import math
from datetime import date, datetime

import pytest

from leadloom.cost.queries import approx_query_cost_percentiles
from leadloom.definitions import definition
from leadloom.funnel import metrics, queries, scoring
from tests.support import run_sql, read_report_summary, table, collect_sorted


@pytest.fixture
def folder(data_dir):
    return str(data_dir / "sf0.01")


def assert_near_rank(estimate, values, quantile, rank_error):
    count = len(values)
    min_rank = max(math.floor((quantile - rank_error) * count), 1)
    max_rank = math.ceil((quantile + rank_error) * count)
    assert estimate in sorted(values)[min_rank - 1 : max_rank]


def area_under_roc(scores_pdf, probability_col: str) -> float:
    ranks = scores_pdf[probability_col].rank()[scores_pdf.label == 1]
    positives = (scores_pdf.label == 1).sum()
    return (ranks.sum() - positives * (positives + 1) / 2) / (
        positives * (len(scores_pdf) - positives)
    )


def test_campaign_reach_is_within_five_percent(spark, folder):
    exact = run_sql(
        f"""select campaign, period, count(*), count(distinct lead_id), count(distinct email_hash)
            from (select *, coalesce(utm_campaign, '') as campaign,
                         unnest([strftime(created_at, '%Y-%m'), 'all']) as period
                  from ({definition("staged_leads")}))
            group by 1, 2 order by 1, 2""",
        folder,
    )
    for estimate, row in zip(
        collect_sorted(queries.approx_campaign_reach(spark, folder)),
        exact.to_pylist(),
        strict=True,
    ):
        expected = tuple(row.values())
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05)


def test_cycle_percentiles_are_within_rank_error(spark, folder):
    deals_pdf = (
        run_sql(definition("enriched_opportunities"), folder)
        .to_pandas()
        .query("not is_open and cycle_days >= 0")
    )
    groups = deals_pdf.groupby(
        [
            deals_pdf.regional_office.fillna("Unknown"),
            deals_pdf.product_series.fillna("Unknown"),
        ]
    ).cycle_days
    for row, (key, cycle_days) in zip(
        collect_sorted(queries.approx_cycle_percentiles(spark, folder)),
        groups,
        strict=True,
    ):
        assert row[:3] == (*key, len(cycle_days))
        for estimate, quantile in zip(row[3:], (0.5, 0.9, 0.99)):
            assert_near_rank(estimate, cycle_days, quantile, 0.005)


def test_cost_percentiles_are_within_rank_error(spark, folder):
    history_pdf = run_sql(definition("query_cost_entries"), folder).to_pandas()
    groups = history_pdf.groupby(["warehouse_name", "transformation_layer"])
    for row, (key, entries_pdf) in zip(
        collect_sorted(approx_query_cost_percentiles(spark, folder)),
        groups,
        strict=True,
    ):
        assert row[:3] == (*key, len(entries_pdf))
        for estimates, values in (
            (row[3:6], entries_pdf.elapsed_seconds),
            (row[6:], entries_pdf.credits_used),
        ):
            for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99)):
                assert_near_rank(estimate, values, quantile, 0.002)


def test_deal_model_auc_and_calibration_on_held_out_deals(spark, folder, tmp_path):
    enriched_df = queries.enriched_opportunities(spark, folder)
    scores_pdf = scoring.score_deals(
        enriched_df, queries.DEAL_TRAINING_END, str(tmp_path)
    ).toPandas()
    test_pdf = scores_pdf[scores_pdf.data_split == "test"]
    assert scores_pdf.win_probability.between(0, 1).all()
    assert area_under_roc(test_pdf, "win_probability") >= 0.62
    assert test_pdf.win_probability.mean() == pytest.approx(
        test_pdf.label.mean(), abs=0.08
    )
    reported_auc = read_report_summary(tmp_path / "quality")["area_under_roc"]
    assert reported_auc == pytest.approx(
        area_under_roc(test_pdf, "win_probability"), abs=0.01
    )


def test_lead_model_auc_on_held_out_leads(spark, folder):
    scores_pdf = queries.lead_engagement_score(spark, folder).toPandas()
    leads_pdf = run_sql(definition("resolved_lead_accounts"), folder).to_pandas()
    test_pdf = scores_pdf[scores_pdf.data_split == "test"].merge(
        leads_pdf, on="lead_id"
    )
    assert len(scores_pdf) == len(leads_pdf)
    assert (scores_pdf.label.isna() == (scores_pdf.data_split == "pending")).all()
    assert area_under_roc(test_pdf, "engagement_probability") >= 0.85
    assert (
        area_under_roc(test_pdf[test_pdf.account.notna()], "engagement_probability")
        >= 0.6
    )


def test_single_class_training_data_yields_constant_probability(
    spark, folder, tmp_path
):
    enriched_df = queries.enriched_opportunities(spark, folder).where(
        "deal_stage != 'Lost'"
    )
    scores_df = scoring.score_deals(
        enriched_df, queries.DEAL_TRAINING_END, str(tmp_path)
    )
    assert collect_sorted(scores_df.select("win_probability").distinct()) == [(0.5,)]


def test_earlier_deals_exclude_deals_on_or_after_lead_creation_date(spark):
    leads = [("a", datetime(2026, 1, day, 23)) for day in (1, 2, 3)] + [
        (None, datetime(2026, 1, 4))
    ]
    deals = [("a", date(2026, 1, day)) for day in (1, 1, 2, 9)] + [
        ("a", None),
        (None, date(2026, 1, 1)),
    ]
    result_df = scoring.with_earlier_deals(
        table(spark, "account string, lead_created_at timestamp_ntz", leads),
        table(spark, "account string, engage_date date", deals),
    )
    assert [
        count
        for _, count in collect_sorted(result_df, "lead_created_at", "earlier_deals")
    ] == [0, 2, 3, 0]


def test_acquisition_cost_aggregates_spend_by_campaign_and_month(spark):
    timestamp = datetime(2026, 1, 5)
    fact_df = table(
        spark,
        "utm_campaign string, lead_created_at timestamp_ntz, engaged_at timestamp_ntz",
        [
            (None, timestamp, timestamp),
            ("", timestamp, timestamp),
            ("free", timestamp, timestamp),
            ("idle", timestamp, None),
        ],
    )
    spend_df = table(
        spark,
        "utm_campaign string, lead_month date, marketing_spend int",
        [
            ("", timestamp.date(), 70),
            (None, timestamp.date(), 30),
            ("idle", timestamp.date(), 5),
        ],
    )
    costs = collect_sorted(
        metrics.compute_acquisition_cost(fact_df, spend_df),
        "utm_campaign",
        "marketing_spend",
        "cac_proxy",
    )
    assert costs == [("", 100, 50), ("free", None, None), ("idle", 5, None)]
