"""Governed metric definitions shared across reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.statistics import fraction_where
from leadloom.functions.text import null_to_empty, or_default
from leadloom.operators.combine import explode_rows

CONTRACT_VERSION = "1.0.0"
EFFECTIVE_FROM = date(2026, 4, 1)
# Governed metrics with their grain and time grain.
METRIC_GRAINS = {
    "leakage_ratio": ("lead_opportunity", "daily"),
    "win_rate": ("lead_opportunity", "daily"),
    "conversion_ratio_lead_to_engaged": ("lead", "daily"),
    "avg_cycle_days": ("lead_opportunity", "monthly"),
    "cac_proxy": ("campaign_period", "monthly"),
    "ltv_proxy": ("customer_segment", "quarterly"),
}
# Planning assumptions used as defaults when the caller does not supply actuals.
TOTAL_SPEND = 1_000_000.0
CAMPAIGN_MONTH_SPEND = 5000.0
REPEAT_FACTOR = 1.5


def compute_metric_values(
    fact: DataFrame, spend: float = TOTAL_SPEND, repeat_factor: float = REPEAT_FACTOR
) -> DataFrame:
    """Return a single row with one column per governed metric."""
    is_won = F.col("deal_stage") == "Won"
    return fact.agg(
        fraction_where(F.col("is_leakage_point")).alias("leakage_ratio"),
        fraction_where(is_won).alias("win_rate"),
        fraction_where(F.col("engaged_at").isNotNull()).alias(
            "conversion_ratio_lead_to_engaged"
        ),
        F.avg("total_cycle_days").alias("avg_cycle_days"),
        F.try_divide(F.lit(float(spend)), F.count("engaged_at")).alias("cac_proxy"),
        (F.avg(F.when(is_won, F.col("close_value"))) * repeat_factor).alias(
            "ltv_proxy"
        ),
    )


def build_metric_contracts(
    fact: DataFrame, spend: float = TOTAL_SPEND, repeat_factor: float = REPEAT_FACTOR
) -> DataFrame:
    """Return one row per governed metric with its contract metadata and current value."""
    contracts = explode_rows(
        {
            "metric_name": name,
            "contract_version": CONTRACT_VERSION,
            "effective_from": EFFECTIVE_FROM,
            "approval_status": "approved",
            "grain": grain,
            "time_grain": time_grain,
            "metric_value": F.col(name),
        }
        for name, (grain, time_grain) in METRIC_GRAINS.items()
    )
    return compute_metric_values(fact, spend, repeat_factor).select(contracts)


def compute_acquisition_cost(
    fact: DataFrame, spend: DataFrame | float = CAMPAIGN_MONTH_SPEND
) -> DataFrame:
    """Compute the conversion rate and cost per engaged lead by campaign and month.

    `spend` is either a fixed amount per campaign and month, or a DataFrame of utm_campaign, lead_month and
    marketing_spend, which is summed to that grain. Campaign months missing from the DataFrame get a null cost.
    """
    campaign = null_to_empty("utm_campaign").alias("utm_campaign")
    monthly_metrics = fact.groupBy(
        campaign, F.trunc("lead_created_at", "month").alias("lead_month")
    ).agg(
        F.count("*").alias("leads"),
        F.count("engaged_at").alias("engaged_leads"),
        fraction_where(F.col("engaged_at").isNotNull()).alias("conversion_ratio"),
    )
    if isinstance(spend, DataFrame):
        monthly_spend = spend.groupBy(
            campaign, F.trunc("lead_month", "month").alias("lead_month")
        ).agg(F.sum("marketing_spend").cast("double").alias("marketing_spend"))
        monthly_metrics = monthly_metrics.join(
            monthly_spend, ["utm_campaign", "lead_month"], "left"
        )
    else:
        monthly_metrics = monthly_metrics.withColumn(
            "marketing_spend", F.lit(float(spend))
        )
    return monthly_metrics.withColumn(
        "cac_proxy", F.try_divide("marketing_spend", "engaged_leads")
    )


def compute_lifetime_value(
    fact: DataFrame, repeat_factor: float = REPEAT_FACTOR
) -> DataFrame:
    """Estimate lifetime value by sector and quarter as the average won value times the repeat business factor."""
    return (
        fact.filter("deal_stage = 'Won'")
        .groupBy(
            or_default("sector", "unknown").alias("sector"),
            F.trunc("engaged_at", "quarter").alias("engaged_quarter"),
        )
        .agg(
            F.count("*").alias("won_leads"),
            F.count_distinct("opportunity_id").alias("won_deals"),
            F.avg("close_value").alias("avg_won_value"),
        )
        .withColumn("ltv_proxy", F.col("avg_won_value") * repeat_factor)
    )
