"""Freshness checks for source loads and incoming leads."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.logic import first_match
from leadloom.functions.text import null_to_empty
from leadloom.functions.times import hours_between, timestamp_lit
from leadloom.outcome import Outcome

REQUIRED_SOURCES = ("crm_opportunities", "marketing_leads")
MAX_LOAD_AGE_HOURS = 2.0


def evaluate_load_freshness(
    audit: DataFrame,
    now: datetime,
    max_hours: float = MAX_LOAD_AGE_HOURS,
    required: Sequence[str] = REQUIRED_SOURCES,
) -> DataFrame:
    """Return the age of each source's last successful load, including required sources that have never loaded."""
    required_names = F.lit(list(required)).cast("array<string>")
    required_df = audit.sparkSession.range(1, numPartitions=1).select(
        F.explode(required_names).alias("source_name")
    )
    succeeded_at = F.when(F.col("status") == "success", F.col("loaded_at"))
    age = F.col("age_hours")
    return (
        audit.unionByName(required_df, allowMissingColumns=True)
        .groupBy(
            "source_name",
            F.array_contains(required_names, F.col("source_name")).alias("is_required"),
        )
        .agg(F.max(succeeded_at).alias("last_success_at"))
        .withColumn(
            "age_hours", hours_between(F.col("last_success_at"), timestamp_lit(now))
        )
        .withColumn(
            "verdict",
            first_match(
                [(age.isNull(), "missing"), (age > max_hours, "stale")], "fresh"
            ),
        )
    )


def check_load_freshness(
    audit: DataFrame,
    now: datetime,
    max_hours: float = MAX_LOAD_AGE_HOURS,
    required: Sequence[str] = REQUIRED_SOURCES,
) -> Outcome:
    """Check load freshness and report all missing or stale required sources in a single failure message."""
    freshness_df = evaluate_load_freshness(audit, now, max_hours, required)
    breaches = (
        freshness_df.filter("is_required and verdict != 'fresh'")
        .orderBy("source_name")
        .take(len(required))
    )
    return Outcome.of_failures(
        freshness_df, [f"{row.source_name} is {row.verdict}" for row in breaches]
    )


def evaluate_lead_freshness(
    leads: DataFrame,
    now: datetime,
    warn_hours: float = 48,
    error_hours: float = 96,
    lookback_days: int = 30,
) -> DataFrame:
    """Return the age of the latest lead in the lookback window, per channel and for the whole feed."""
    created_at = F.col("created_at")
    recent_created_at = F.when(
        created_at >= timestamp_lit(now.date() - timedelta(days=lookback_days)),
        created_at,
    )
    channels = leads.groupBy(null_to_empty("utm_source").alias("scope_key")).agg(
        F.count(recent_created_at).alias("recent_events"),
        F.max(recent_created_at).alias("latest_created_at"),
    )
    feed = channels.selectExpr(
        "'feed' as scope",
        "'all' as scope_key",
        "coalesce(sum(recent_events), 0) as recent_events",
        "max(latest_created_at) as latest_created_at",
    )
    age = F.col("age_hours")
    return (
        feed.unionByName(channels.withColumn("scope", F.lit("utm_source")))
        .withColumn(
            "age_hours", hours_between(F.col("latest_created_at"), timestamp_lit(now))
        )
        .withColumn(
            "status",
            first_match(
                [(age <= warn_hours, "pass"), (age <= error_hours, "warn")], "error"
            ),
        )
    )
