"""Predefined funnel queries over a folder of raw Parquet tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from leadloom.clock import REPORTING_DATE
from leadloom.funnel import estimates, groups, marts, metrics, revenue, scoring, staging
from leadloom.funnel.journeys import ENGAGEMENT_WINDOW_DAYS
from leadloom.funnel.models import FunnelModels
from leadloom.session import materialize, new_scratch_path
from leadloom.sources.feeds import read_table

DEAL_TRAINING_END = date(2026, 3, 1)
LEAD_TRAINING_END = date(2025, 11, 1)


def staged_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned and typed CRM accounts; unparseable numbers become null."""
    return FunnelModels.from_folder(spark, folder).staged_accounts


def staged_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned and typed CRM opportunities; unparseable dates and values become null."""
    return FunnelModels.from_folder(spark, folder).staged_opportunities


def staged_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid lead events with hashed emails and UTC creation timestamps."""
    return FunnelModels.from_folder(spark, folder).staged_leads


def enriched_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    """Return every opportunity with its account, product and sales team attributes."""
    return FunnelModels.from_folder(spark, folder).enriched_opportunities


def exact_account_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Left join lead events to accounts on normalized name."""
    return FunnelModels.from_folder(spark, folder).exact_account_matches


def fuzzy_account_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best account for each lead whose company name equals, contains or is contained in an account name."""
    return FunnelModels.from_folder(spark, folder).fuzzy_account_matches


def resolved_lead_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each lead to one account, preferring exact over fuzzy matches and keeping unmatched leads."""
    return FunnelModels.from_folder(spark, folder).resolved_lead_accounts


def lead_opportunity_stitch(spark: SparkSession, folder: str) -> DataFrame:
    """Link each lead to its account's first opportunity engaged within 120 days."""
    return FunnelModels.from_folder(spark, folder).lead_opportunity_stitch


def funnel_stage_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the created, engaged and closed events for each lead."""
    return FunnelModels.from_folder(spark, folder).funnel_stage_events


def funnel_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Return stage durations for each lead, with flags for stalled and slow-closing deals."""
    return FunnelModels.from_folder(spark, folder).funnel_velocity


def funnel_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per lead with its outcome, velocity and leakage reason."""
    return FunnelModels.from_folder(spark, folder).funnel_fact


def sales_team_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate opportunity counts, win rate and deal values by sales agent."""
    return FunnelModels.from_folder(spark, folder).sales_team_rollup


def executive_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate volume, win rate, leakage and cycle time by office and month."""
    return FunnelModels.from_folder(spark, folder).executive_overview


def public_sector_overview(spark: SparkSession, folder: str) -> DataFrame:
    """The executive overview for public-sector customers only."""
    return FunnelModels.from_folder(spark, folder).public_sector_overview


def metric_contract_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the six governed metrics with their contract metadata and current values."""
    return FunnelModels.from_folder(spark, folder).metric_contract_report


def pseudonymized_sales_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales team table with names replaced by hashes."""
    return staging.pseudonymize_sales_teams(
        read_table(spark, folder, "crm_sales_teams")
    )


def campaign_acquisition_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the conversion rate and cost per engaged lead by campaign and month."""
    return metrics.compute_acquisition_cost(
        FunnelModels.from_folder(spark, folder).funnel_fact
    )


def segment_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate customer lifetime value by sector and quarter."""
    return metrics.compute_lifetime_value(
        FunnelModels.from_folder(spark, folder).funnel_fact
    )


def leakage_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate funnel leakage by reason and office."""
    return marts.aggregate_leakage_reasons(
        FunnelModels.from_folder(spark, folder).funnel_fact
    )


def stage_velocity_by_office(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the lead count and average cycle time by stage age bucket and office."""
    return marts.aggregate_stage_ages(
        FunnelModels.from_folder(spark, folder).funnel_fact
    )


def won_revenue_tie_out(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile CRM and funnel won revenue, showing double-counted deals and why unlinked deals have no lead."""
    models = FunnelModels.from_folder(spark, folder)
    fact = materialize(
        models.funnel_fact.select("opportunity_id", "account", "lead_created_at")
    )
    return revenue.reconcile_revenue(
        revenue.link_won_deals(
            models.enriched_opportunities, fact, models.staged_accounts
        )
    )


def approx_campaign_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct lead and contact counts per campaign, monthly and overall."""
    return estimates.estimate_campaign_reach(
        FunnelModels.from_folder(spark, folder).staged_leads
    )


def approx_cycle_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of cycle time by office and product series."""
    return estimates.estimate_cycle_percentiles(
        FunnelModels.from_folder(spark, folder).enriched_opportunities
    )


def account_ultimate_parent(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's ultimate parent and the size of its corporate group."""
    return groups.with_group_size(
        groups.find_ultimate_parents(
            FunnelModels.from_folder(spark, folder).staged_accounts
        )
    )


def corporate_group_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate leads, wins and leakage by corporate group."""
    models = FunnelModels.from_folder(spark, folder)
    return groups.aggregate_funnel_by_group(
        groups.find_ultimate_parents(models.staged_accounts), models.funnel_fact
    )


def deal_win_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each opportunity's win probability with a model trained on closed deals."""
    opportunities = FunnelModels.from_folder(spark, folder).enriched_opportunities
    return scoring.score_deals(
        opportunities, DEAL_TRAINING_END, new_scratch_path(spark, "deal-model")
    )


def lead_engagement_score(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each lead converts to an engaged opportunity."""
    models = FunnelModels.from_folder(spark, folder)
    return scoring.score_leads(
        materialize(models.lead_opportunity_stitch),
        models.staged_opportunities,
        models.staged_accounts,
        train_before=LEAD_TRAINING_END,
        test_before=REPORTING_DATE - timedelta(days=ENGAGEMENT_WINDOW_DAYS),
        folder=new_scratch_path(spark, "lead-model"),
    )
