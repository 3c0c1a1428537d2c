"""Executive views built on the monthly office overview.

Window functions here run on the aggregated overview (one row per office and month), never on lead-level data.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions.logic import snap_to_zero, first_match, is_true

# Intervention thresholds, applied only to offices with enough closed deals to evaluate.
MIN_CLOSED_OUTCOMES = 3
INTERVENE_LEAKAGE_RATIO = 0.5
INTERVENE_WIN_RATE = 0.25
INTERVENE_CYCLE_DAYS = 60
TOP_LEAKS = 8
PROLONGED_STAGE_DAYS = 10
# Decimal places shown on dashboards.
DASHBOARD_DECIMALS = {
    "avg_cycle_days": 2,
    "avg_stage_age_days": 2,
    "win_rate": 4,
    "leakage_ratio": 4,
}


def is_within_last_months(today: date, months: int) -> Column:
    return F.col("metric_month") >= F.add_months(F.lit(today.replace(day=1)), -months)


def list_offices(overview: DataFrame) -> DataFrame:
    """Return the distinct offices available as report filters."""
    return (
        overview.select("regional_office")
        .dropna()
        .distinct()
        .orderBy("regional_office")
    )


def compute_kpi_trend(overview: DataFrame) -> DataFrame:
    """Compute monthly KPIs with month-over-month deltas. Rates and cycle days are unweighted means across offices."""
    monthly_kpis = overview.groupBy("metric_month").agg(
        F.sum("total_opportunities").alias("total_opportunities"),
        *(
            F.avg(name).alias(name)
            for name in ("win_rate", "leakage_ratio", "avg_cycle_days")
        ),
    )
    month_window = Window.orderBy("metric_month")

    def compute_delta(name: str) -> Column:
        return F.col(name) - F.lag(name).over(month_window)

    return monthly_kpis.withColumns(
        {
            "previous_month": F.lag("metric_month").over(month_window),
            "total_delta": compute_delta("total_opportunities"),
            "win_rate_delta_pp": snap_to_zero(100 * compute_delta("win_rate")),
            "leakage_delta_pp": snap_to_zero(100 * compute_delta("leakage_ratio")),
            "cycle_delta_days": snap_to_zero(compute_delta("avg_cycle_days")),
            "is_latest": F.lead("metric_month").over(month_window).isNull(),
        }
    )


def build_latest_month_brief(overview: DataFrame) -> DataFrame:
    """Rank offices by leakage for the latest month and assign each an action status."""
    leakage = F.col("leakage_ratio")
    closed_count = F.col("won_opportunities") + F.col("lost_opportunities")
    needs_action = (
        (leakage >= INTERVENE_LEAKAGE_RATIO)
        | (F.col("win_rate") <= INTERVENE_WIN_RATE)
        | (F.col("avg_cycle_days") >= INTERVENE_CYCLE_DAYS)
    )
    action = first_match(
        [
            (closed_count < MIN_CLOSED_OUTCOMES, "Insufficient Data"),
            (needs_action, "Intervene"),
        ],
        "Monitor",
    )
    prior_leakage = F.lag(leakage).over(
        Window.partitionBy("regional_office").orderBy("metric_month")
    )
    recency_rank = F.rank().over(Window.orderBy(F.desc("metric_month")))
    leakage_rank = F.row_number().over(
        Window.partitionBy("metric_month").orderBy(leakage.desc(), "regional_office")
    )
    return (
        overview.withColumn("prior_leakage_ratio", prior_leakage)
        .withColumn("recency", recency_rank)
        .filter("recency = 1")
        .select(
            "regional_office",
            "metric_month",
            "total_opportunities",
            "win_rate",
            "leakage_ratio",
            "avg_cycle_days",
            "prior_leakage_ratio",
            (100 * (leakage - F.col("prior_leakage_ratio"))).alias("leakage_delta_pp"),
            closed_count.alias("closed_outcomes"),
            action.alias("action_status"),
            leakage_rank.alias("leakage_rank"),
        )
        .withColumn("is_top_leak", F.col("leakage_rank") <= TOP_LEAKS)
    )


def rank_offices(overview: DataFrame, today: date, months: int = 6) -> DataFrame:
    """Rank offices by leakage and win rate within each recent month, and rank prolonged stage ages across months."""
    month_window = Window.partitionBy("metric_month")
    is_prolonged = is_true(F.col("avg_stage_age_days") > PROLONGED_STAGE_DAYS)
    age_rank = F.rank().over(Window.orderBy(F.desc_nulls_last("avg_stage_age_days")))
    return overview.filter(is_within_last_months(today, months)).select(
        "metric_month",
        "regional_office",
        "total_opportunities",
        "leakage_ratio",
        "win_rate",
        "avg_stage_age_days",
        F.rank()
        .over(month_window.orderBy(F.desc("leakage_ratio")))
        .alias("leakage_rank"),
        F.rank().over(month_window.orderBy(F.desc("win_rate"))).alias("win_rate_rank"),
        is_prolonged.alias("is_prolonged"),
        F.when(is_prolonged, age_rank).alias("stage_age_rank"),
    )


def build_dashboard_view(
    overview: DataFrame, today: date, months: int = 12
) -> DataFrame:
    """Filter an overview to recent months and round its metrics for display."""
    rounded_cols = {
        name: F.round(name, decimals) for name, decimals in DASHBOARD_DECIMALS.items()
    }
    return overview.filter(is_within_last_months(today, months)).withColumns(
        rounded_cols
    )
