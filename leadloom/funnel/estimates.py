"""Approximate funnel metrics, computed with sketches that use fixed memory per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.text import null_to_empty

# 2**14 HyperLogLog (HLL) registers give a standard error of about 0.8 percent.
SKETCH_BITS = 14
CYCLE_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def estimate_campaign_reach(leads: DataFrame) -> DataFrame:
    """Estimate distinct leads and contacts per campaign and month, merging HLL sketches for the 'all' rollup."""
    month = F.substring(F.col("created_at").cast("date").cast("string"), 1, 7)
    monthly_sketches = leads.groupBy(
        null_to_empty("utm_campaign").alias("utm_campaign"), month.alias("month")
    ).agg(
        F.count("*").alias("events"),
        F.hll_sketch_agg("lead_id", SKETCH_BITS).alias("leads"),
        F.hll_sketch_agg("email_hash", SKETCH_BITS).alias("contacts"),
    )
    return (
        monthly_sketches.withColumn(
            "period_label", F.explode(F.array("month", F.lit("all")))
        )
        .groupBy("utm_campaign", "period_label")
        .agg(
            F.sum("events").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("leads")).alias("approx_leads"),
            F.hll_sketch_estimate(F.hll_union_agg("contacts")).alias("approx_contacts"),
        )
    )


def estimate_cycle_percentiles(
    enriched_opportunities: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate sales cycle length percentiles for closed deals per regional office and product series."""
    group_keys = ["regional_office", "product_series"]
    quantiles = F.percentile_approx(
        "cycle_days", list(CYCLE_QUANTILES.values()), accuracy
    )
    return (
        enriched_opportunities.filter("not is_open and cycle_days >= 0")
        .fillna("Unknown", group_keys)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("deals"),
            *(quantiles[i].alias(name) for i, name in enumerate(CYCLE_QUANTILES)),
        )
    )
