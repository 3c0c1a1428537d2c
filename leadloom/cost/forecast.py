"""Month-end cost forecasts and production cost estimates for pre-production workloads."""

from calendar import monthrange
from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions.logic import snap_to_zero
from leadloom.functions.statistics import percent_change
from leadloom.functions.times import timestamp_lit
from leadloom.outcome import Outcome
from leadloom.sources.reports import publish

# Query tag prefix -> owning team. The first matching prefix takes precedence.
TEAM_OWNERS = {
    "stg_crm_": "crm-data",
    "stg_": "ingestion",
    "crm_": "sales-systems",
    "fct_": "analytics",
    "dim_": "analytics",
    "bi_": "reporting",
}
PRE_PRODUCTION_ENVS = ("staging", "ci", "dev")


def team_owner(tag: Column, owners: Mapping[str, str]) -> Column:
    matches = (
        F.when(F.lower(tag).startswith(prefix.lower()), team)
        for prefix, team in owners.items()
    )
    return F.coalesce(*matches, F.lit(None).cast("string"))


def _filter_month_to_date(entries: DataFrame, last_day: date) -> DataFrame:
    start = F.col("start_time")
    return entries.filter(
        (start >= timestamp_lit(last_day.replace(day=1)))
        & (start < timestamp_lit(last_day + timedelta(days=1)))
    )


def _days_in_month(day: date) -> int:
    return monthrange(day.year, day.month)[1]


def forecast_budget(
    entries: DataFrame,
    last_day: date,
    owners: Mapping[str, str] = TEAM_OWNERS,
    alert_pct: float = 80.0,
) -> DataFrame:
    """Forecast month-end credits per tag from the mean daily spend through `last_day`, the last full day of data.

    A tag is flagged when its forecast exceeds `alert_pct` percent of its month-to-date spend.
    """
    mtd_credits = F.col("current_monthly_burn")
    forecast = mtd_credits * (_days_in_month(last_day) / last_day.day)
    return (
        _filter_month_to_date(entries, last_day)
        .groupBy("query_tag")
        .agg(F.sum("credits_used").alias("current_monthly_burn"))
        .select(
            "query_tag",
            team_owner(F.col("query_tag"), owners).alias("team_owner"),
            mtd_credits,
            forecast.alias("forecast_end_of_month"),
            F.lit(0.75).alias("confidence"),
            F.when(forecast > mtd_credits * alert_pct / 100, "trending-over-budget")
            .otherwise("ok")
            .alias("allocation_alert"),
        )
    )


def report_budget(forecasts: DataFrame, folder: str) -> Outcome:
    total = F.coalesce(F.sum("forecast_end_of_month"), F.lit(0.0))
    return publish(forecasts, folder, "forecasts", total_forecast=total)


def forecast_linear_trend(entries: DataFrame, last_day: date) -> DataFrame:
    """Forecast month-end credits per tag from a least-squares linear fit of daily spend.

    Days without entries count as zero, so the fit needs only two sums and no date spine.
    The daily rate is the slope when it is positive, and the mean daily spend otherwise.
    """
    elapsed_days = last_day.day
    days_in_month = _days_in_month(last_day)
    mean_day = (elapsed_days - 1) / 2
    sum_of_squares = elapsed_days * (elapsed_days * elapsed_days - 1) / 12
    mtd_credits = F.col("current_monthly_burn")
    slope = F.col("slope")
    centered_day = F.dayofmonth("start_time") - 1 - mean_day
    fitted_slope = F.coalesce(
        F.try_divide(
            F.sum(centered_day * F.col("credits_used")), F.lit(sum_of_squares)
        ),
        F.lit(0.0),
    )
    daily_rate = F.when(slope > 0, slope).otherwise(mtd_credits / elapsed_days)
    return (
        _filter_month_to_date(entries, last_day)
        .groupBy("query_tag")
        .agg(
            F.sum("credits_used").alias("current_monthly_burn"),
            snap_to_zero(fitted_slope).alias("slope"),
        )
        .withColumns(
            {
                "intercept": snap_to_zero(
                    mtd_credits / elapsed_days - slope * mean_day
                ),
                "daily_rate": daily_rate,
                "forecast_end_of_month": mtd_credits
                + daily_rate * (days_in_month - elapsed_days),
                "confidence": F.lit(0.7 + 0.25 * elapsed_days / days_in_month),
            }
        )
    )


def estimate_production_cost(
    entries: DataFrame,
    multiplier: float = 5.0,
    trend: float = 0.5,
    production_cost: float | None = None,
) -> DataFrame:
    """Scale each pre-production environment's monthly cost to production size and compare it with actual cost.

    Actual cost is the sum of the same month's 'prod' entries, unless a monthly `production_cost` is provided.
    The impact is zero when the actual cost is zero or negative.
    """
    credits = F.col("monthly_credits")
    actual_credits = F.col("actual_prod_credits")
    prod_credits = F.when(F.col("environment") == "prod", credits).otherwise(0.0)
    monthly_prod_credits = F.sum(prod_credits).over(Window.partitionBy("cost_month"))
    estimated_credits = multiplier * credits
    return (
        entries.filter(F.col("environment").isin("prod", *PRE_PRODUCTION_ENVS))
        .groupBy("environment", F.trunc("start_time", "month").alias("cost_month"))
        .agg(F.sum("credits_used").alias("monthly_credits"))
        .withColumns(
            {
                "estimated_prod_today": estimated_credits,
                "estimated_prod_steady": multiplier * (credits + trend),
                "actual_prod_credits": (
                    monthly_prod_credits
                    if production_cost is None
                    else F.lit(float(production_cost))
                ),
            }
        )
        .filter("environment != 'prod'")
        .withColumns(
            {
                "forecast_impact": F.when(
                    actual_credits > 0, estimated_credits - actual_credits
                ).otherwise(0.0),
                "forecast_impact_pct": F.coalesce(
                    percent_change(estimated_credits, actual_credits), F.lit(0.0)
                ),
                "confidence": 0.75 + 0.05 / F.greatest(credits, F.lit(1.0)),
            }
        )
    )
