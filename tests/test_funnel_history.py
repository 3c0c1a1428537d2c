"""Tests for point-in-time funnel snapshots and revenue reconciliation."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from leadloom.clock import REPORTING_DATE
from leadloom.funnel.models import FunnelModels
from leadloom.funnel.point_in_time import build_facts_as_of, build_funnel_snapshots
from leadloom.funnel.revenue import link_won_deals, reconcile_revenue
from leadloom.operators.history import init_history
from leadloom.plans import queries
from tests.support import assert_same_rows, collect_sorted

SNAPSHOT_DATES = [*queries.EARLIER_SNAPSHOTS, REPORTING_DATE]


@pytest.fixture(scope="module")
def histories(spark, odd_folder):
    return queries.lead_resolution_snapshot(
        spark, odd_folder
    ), queries.opportunity_history_snapshot(spark, odd_folder)


@pytest.fixture(scope="module")
def models(spark, odd_folder):
    return FunnelModels.from_folder(spark, odd_folder).keep(
        "resolved_lead_accounts", "funnel_fact"
    )


def reference_facts(leads, deals, as_of_date):
    """Yield (lead_id, (office, month), is_won, is_leakage) for each lead as of the given date."""
    leads, deals = (
        [
            row
            for row in rows
            if row.valid_from <= as_of_date < (row.valid_to or date.max)
        ]
        for rows in (leads, deals)
    )
    for lead in leads:
        created_date = lead.created_at.date()
        account_deals = (
            deal
            for deal in deals
            if lead.account and deal.account == lead.account and deal.engage_date
        )
        candidates = [
            deal
            for deal in account_deals
            if 0 <= (deal.engage_date - created_date).days <= 120
        ]
        if deal := min(
            candidates,
            key=lambda deal: (deal.engage_date, deal.opportunity_id),
            default=None,
        ):
            is_stalled = deal.is_open and (as_of_date - deal.engage_date).days > 10
            is_leakage = is_stalled or (
                deal.deal_stage == "Lost" and not deal.close_value
            )
            office = "Unknown" if deal.regional_office is None else deal.regional_office
            yield lead.lead_id, (
                office,
                deal.engage_date.replace(day=1),
            ), deal.deal_stage == "Won", is_leakage
        else:
            yield lead.lead_id, ("Unknown", created_date.replace(day=1)), False, False


def reference_funnel(leads, deals, dates):
    previous_groups = {}
    for snapshot_date in dates:
        counts, current_groups = defaultdict(Counter), {}
        for lead_id, group, is_won, is_leakage in reference_facts(
            leads, deals, snapshot_date
        ):
            current_groups[lead_id], has_moved = (
                group,
                previous_groups.get(lead_id, group) != group,
            )
            counts[group].update(
                total=1,
                won=is_won,
                leaks=is_leakage,
                new=lead_id not in previous_groups,
                moved_in=has_moved,
            )
        for lead_id, group in previous_groups.items():
            counts[group].update(moved_out=current_groups.get(lead_id) != group)
        for group, group_counts in sorted(counts.items()):
            ratios = (
                (
                    group_counts[name] / group_counts["total"]
                    if group_counts["total"]
                    else None
                )
                for name in ("won", "leaks")
            )
            metrics = (
                group_counts["total"],
                group_counts["won"],
                group_counts["leaks"],
                *ratios,
                group_counts["new"],
                group_counts["moved_in"],
                group_counts["moved_out"],
            )
            yield snapshot_date, *group, *metrics
        previous_groups = current_groups


def test_point_in_time_funnel_matches_python_reference(spark, odd_folder, histories):
    rows = collect_sorted(queries.point_in_time_funnel(spark, odd_folder))
    assert rows == list(
        reference_funnel(
            *(history_df.collect() for history_df in histories), SNAPSHOT_DATES
        )
    )
    assert any(row[-1] for row in rows)


def test_snapshots_handle_arbitrary_dates_and_removed_or_restored_leads(histories):
    leads_df, deals_df = histories
    adjusted_valid_to = F.when(
        F.crc32("lead_id") % 3 == 0, F.lit(SNAPSHOT_DATES[1])
    ).otherwise(F.col("valid_to"))
    restored_df = leads_df.filter(
        "crc32(lead_id) % 6 = 0 and valid_to is null"
    ).withColumn("valid_from", F.lit(SNAPSHOT_DATES[3]))
    leads_df = leads_df.withColumn("valid_to", adjusted_valid_to).union(restored_df)
    dates = [
        date(2020, 1, 1),
        SNAPSHOT_DATES[0] + timedelta(days=1),
        SNAPSHOT_DATES[2],
        date(2027, 1, 1),
    ]
    rows = collect_sorted(
        build_funnel_snapshots(leads_df, deals_df, [*reversed(dates), dates[2]])
    )
    assert rows == list(reference_funnel(leads_df.collect(), deals_df.collect(), dates))
    assert any(row[3] == 0 for row in rows)
    assert collect_sorted(build_funnel_snapshots(leads_df, deals_df, dates[:3])) == [
        row for row in rows if row[0] < dates[3]
    ]
    assert build_funnel_snapshots(leads_df, deals_df, []).count() == 0


def test_initial_snapshot_facts_match_fact_table(models):
    snapshots = (models.resolved_lead_accounts, models.enriched_opportunities)
    histories = (init_history(df, models.today) for df in snapshots)
    assert_same_rows(
        build_facts_as_of(*histories, [models.today]).drop("snapshot_date"),
        models.funnel_fact,
    )


def test_revenue_reconciliation_matches_crm_and_funnel_totals(models):
    enriched_df = models.enriched_opportunities
    fact_df = models.funnel_fact
    reconciled_df = reconcile_revenue(
        link_won_deals(enriched_df, fact_df, models.staged_accounts)
    )
    totals = reconciled_df.agg(
        *map(F.sum, ("deals", "crm_value", "linked_leads", "funnel_value"))
    ).first()
    won_totals = (
        df.filter("deal_stage = 'Won'").agg(F.count("*"), F.sum("close_value"))
        for df in (enriched_df, fact_df)
    )
    assert list(totals) == pytest.approx(
        [total for totals_df in won_totals for total in totals_df.first()]
    )
