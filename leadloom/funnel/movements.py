"""Deal stage transitions and their value between consecutive snapshots."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.logic import first_match, is_true


def compute_stage_movements(
    history: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Aggregate deal counts and values from the opportunity history by snapshot date, movement type and stage pair.

    A deal is 'added', 'returned' after an absence, 'removed', 'moved' to another stage, or it 'stayed'. Each deal has
    at most one version per snapshot, so its versions are collected into an array and compared without a self-join.
    """

    def get_version_as_of(as_of_date: Column) -> Column:
        return F.get(
            F.filter(
                "versions",
                lambda v: (v.valid_from <= as_of_date)
                & ~is_true(v.valid_to <= as_of_date),
            ),
            0,
        )

    date_array = F.lit(sorted(snapshot_dates)).cast("array<date>")
    date_pairs = F.arrays_zip(
        date_array.alias("previous_date"),
        F.slice(date_array, 2, len(snapshot_dates)).alias("snapshot_date"),
    )
    before, after = F.col("before"), F.col("after")
    movement_rules = [
        (after.isNull(), "removed"),
        (before.isNull() & (F.col("first_seen") < F.col("previous_date")), "returned"),
        (before.isNull(), "added"),
        (before.deal_stage.eqNullSafe(after.deal_stage), "stayed"),
    ]
    versions = F.collect_list(
        F.struct("valid_from", "valid_to", "deal_stage", "close_value")
    ).alias("versions")
    return (
        history.groupBy("opportunity_id")
        .agg(versions, F.min("valid_from").alias("first_seen"))
        .select("*", F.inline(date_pairs).alias("previous_date", "snapshot_date"))
        .withColumns(
            {
                "before": get_version_as_of(F.col("previous_date")),
                "after": get_version_as_of(F.col("snapshot_date")),
            }
        )
        .filter("snapshot_date is not null and coalesce(before, after) is not null")
        .groupBy(
            "snapshot_date",
            "previous_date",
            first_match(movement_rules, "moved").alias("movement"),
            before.deal_stage.alias("from_stage"),
            after.deal_stage.alias("to_stage"),
        )
        .agg(
            F.count("*").alias("deals"),
            F.coalesce(F.sum(before.close_value), F.lit(0.0)).alias("value_before"),
            F.coalesce(F.sum(after.close_value), F.lit(0.0)).alias("value_after"),
        )
    )
