"""Point-in-time funnel snapshots, rebuilt from the opportunity and lead match histories."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions.logic import is_true
from leadloom.funnel.journeys import lead_journeys, velocity
from leadloom.funnel.marts import classify_leakage, office_month_keys
from leadloom.operators.history import get_versions_as_of

# Number of consecutive dates that share an account key in the lead-to-opportunity join. Only affects performance.
DATES_PER_KEY = 8


def build_facts_as_of(
    match_history: DataFrame,
    opportunity_history: DataFrame,
    snapshot_dates: Iterable[date],
) -> DataFrame:
    """Build the fact table for each `snapshot_date` from the versions valid then, using it as the reporting date.

    The date is added to the lead key and scopes the lead-to-opportunity join, so a single join covers all dates.
    """
    snapshot_dates = sorted(set(snapshot_dates))
    date_index = (
        F.array_position(
            F.lit(snapshot_dates).cast("array<date>"), F.col("snapshot_date")
        )
        - 1
    )
    account_key = F.when(
        F.isnotnull("account"),
        F.struct(F.floor(date_index / DATES_PER_KEY).alias("period"), "account"),
    )
    lead_key = F.when(F.isnotnull("lead_id"), F.struct("snapshot_date", "lead_id"))
    leads = get_versions_as_of(match_history, snapshot_dates).withColumns(
        {"lead_id": lead_key, "account": account_key}
    )
    deals = get_versions_as_of(opportunity_history, snapshot_dates).withColumn(
        "account", account_key
    )
    journeys = lead_journeys(leads, deals, stored=True, scope=("snapshot_date",))
    facts = classify_leakage(velocity(journeys, today=F.col("lead_id.snapshot_date")))
    original_keys = {key: F.col(key)[key] for key in ("lead_id", "account")}
    return facts.select("lead_id.snapshot_date", "*").withColumns(original_keys)


def build_funnel_snapshots(
    match_history: DataFrame,
    opportunity_history: DataFrame,
    snapshot_dates: Iterable[date],
) -> DataFrame:
    """Aggregate funnel metrics by snapshot date, office and month, with lead movements since the previous snapshot.

    `new_leads` were absent from the previous snapshot, `moved_in` were in another group, and `moved_out` have left
    this one. A group that loses all its leads appears in one more snapshot with zero counts. Adding a later date
    never changes the rows of an earlier one.
    """
    snapshot_dates = sorted(set(snapshot_dates))
    date_array = F.lit(snapshot_dates).cast("array<date>")
    leads = build_facts_as_of(
        match_history, opportunity_history, snapshot_dates
    ).select(
        "lead_id",
        F.array_position(date_array, F.col("snapshot_date")).cast("int").alias("step"),
        F.struct(*office_month_keys()).alias("group"),
        is_true(F.col("deal_stage") == "Won").alias("won"),
        F.col("is_leakage_point").alias("leaks"),
    )
    date_position = F.col("step")
    group = F.col("group")
    lead_window = Window.partitionBy("lead_id").orderBy("step")
    previous_group = F.when(
        F.lag(date_position).over(lead_window) == date_position - 1,
        F.lag(group).over(lead_window),
    )
    next_group = F.when(
        F.lead(date_position).over(lead_window) == date_position + 1,
        F.lead(group).over(lead_window),
    )
    leaves_group = (date_position < len(snapshot_dates)) & ~next_group.eqNullSafe(group)
    # Emit an extra row for each lead that leaves its group, counted as `moved_out` in the next snapshot.
    exploded = leads.withColumns(
        {"before": previous_group, "leaves": leaves_group}
    ).withColumn("gone", F.explode(F.sequence(F.lit(0), F.col("leaves").cast("int"))))
    is_present = F.col("gone") == 0
    total_count, won_count, leakage_count = (
        F.count_if(is_present & flag)
        for flag in (F.lit(True), F.col("won"), F.col("leaks"))
    )
    snapshot_date = F.element_at(date_array, date_position + F.col("gone")).alias(
        "snapshot_date"
    )
    return exploded.groupBy(
        snapshot_date, "group.regional_office", "group.metric_month"
    ).agg(
        total_count.alias("total_opportunities"),
        won_count.alias("won_opportunities"),
        leakage_count.alias("leakage_points"),
        F.try_divide(won_count, total_count).alias("win_rate"),
        F.try_divide(leakage_count, total_count).alias("leakage_ratio"),
        F.count_if(is_present & F.isnull("before")).alias("new_leads"),
        F.count_if(is_present & (F.col("before") != group)).alias("moved_in"),
        F.count_if(~is_present).alias("moved_out"),
    )
