"""The funnel fact table and the aggregates used by dashboards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.logic import all_matches, first_match, is_true
from leadloom.functions.statistics import fraction_where
from leadloom.functions.text import contains_any
from leadloom.funnel.opportunities import CLOSED_STAGES

UNKNOWN_OFFICE = "Unknown"
# Stage age buckets and their exclusive upper bounds in days.
AGE_BUCKETS = {"0_to_4_days": 5, "5_to_9_days": 10, "10_to_19_days": 20}
# A sector is public if it is one of these names or contains one of these fragments.
PUBLIC_SECTORS = ("federal", "state", "education", "nonprofit")
PUBLIC_SECTOR_FRAGMENTS = ("gov", "public", "municip")


def classify_leakage(velocity: DataFrame) -> DataFrame:
    """Build the fact table: one row per lead with its outcome, velocity and leakage reason."""
    is_stalled = F.col("is_mid_funnel_stalled")
    stage_age = F.col("current_stage_age_days")
    is_lost = F.col("deal_stage") == "Lost"
    is_lost_without_value = is_lost & (F.coalesce("close_value", F.lit(0.0)) == 0)
    reason_rules = [
        (is_stalled, "stalled_mid_funnel"),
        (is_lost_without_value, "closed_lost_no_value"),
        (is_lost, "closed_lost_with_value"),
    ]
    bucket_rules = [
        (stage_age.isNull(), "not_applicable"),
        *((stage_age < upper_bound, name) for name, upper_bound in AGE_BUCKETS.items()),
    ]
    return velocity.withColumnRenamed("current_deal_stage", "deal_stage").withColumns(
        {
            "leakage_reason": first_match(reason_rules, "healthy_or_won"),
            "stage_age_bucket": first_match(bucket_rules, "20_plus_days"),
            "is_leakage_point": is_true(is_stalled | is_lost_without_value),
        }
    )


def roll_up_sales_teams(opportunities: DataFrame) -> DataFrame:
    """Aggregate enriched opportunities by sales agent. A deal with a null stage is not counted as won, lost or open."""
    stage = F.col("deal_stage")
    return opportunities.groupBy("sales_agent", "manager", "regional_office").agg(
        F.count("*").alias("opportunities_total"),
        F.count_if(stage == "Won").alias("opportunities_won"),
        F.count_if(stage == "Lost").alias("opportunities_lost"),
        F.count_if(~stage.isin(*CLOSED_STAGES)).alias("opportunities_open"),
        fraction_where(stage == "Won").alias("win_rate"),
        F.avg("close_value").alias("avg_close_value"),
        F.max("close_value").alias("max_close_value"),
    )


def office_month_keys() -> tuple[Column, Column]:
    """Return the office and month grouping keys used by the overviews."""
    return (
        F.coalesce("regional_office", F.lit(UNKNOWN_OFFICE)).alias("regional_office"),
        F.trunc(F.coalesce("engaged_at", "lead_created_at"), "month").alias(
            "metric_month"
        ),
    )


def build_office_month_overview(fact: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Aggregate funnel metrics by office and month. `total_opportunities` counts leads, with or without a deal."""
    stage = F.col("deal_stage")
    return fact.groupBy(*extra_group_cols, *office_month_keys()).agg(
        F.count("*").alias("total_opportunities"),
        F.count_if(stage == "Won").alias("won_opportunities"),
        F.count_if(stage == "Lost").alias("lost_opportunities"),
        F.count_if("is_leakage_point").alias("leakage_points"),
        F.avg("total_cycle_days").alias("avg_cycle_days"),
        F.avg("current_stage_age_days").alias("avg_stage_age_days"),
        fraction_where(stage == "Won").alias("win_rate"),
        fraction_where(F.col("is_leakage_point")).alias("leakage_ratio"),
    )


def is_public_sector() -> Column:
    sector = F.lower(F.trim("sector"))
    return sector.isin(*PUBLIC_SECTORS) | contains_any(sector, PUBLIC_SECTOR_FRAGMENTS)


def build_overview_by_audience(fact: DataFrame) -> DataFrame:
    """The executive and the public-sector overview from one pass over the facts."""
    audiences = all_matches(
        [(F.lit(True), "executive"), (is_public_sector(), "public-sector")]
    )
    return build_office_month_overview(
        fact.withColumn("audience", F.explode(audiences)), "audience"
    )


def aggregate_leakage_reasons(fact: DataFrame) -> DataFrame:
    """Compute the leakage count and average stage age by reason and office."""
    return (
        fact.filter("is_leakage_point")
        .groupBy("leakage_reason", "regional_office")
        .agg(
            F.count("*").alias("leakage_events"),
            F.avg("current_stage_age_days").alias("avg_stage_age_days"),
        )
    )


def aggregate_stage_ages(fact: DataFrame) -> DataFrame:
    """Compute the lead count and average cycle time by stage age bucket and office."""
    return fact.groupBy("stage_age_bucket", "regional_office").agg(
        F.count("*").alias("opportunities"),
        F.avg("total_cycle_days").alias("avg_total_cycle_days"),
    )
