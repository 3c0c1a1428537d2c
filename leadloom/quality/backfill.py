"""Completeness checks on backfilled history for executive reporting."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions.logic import round_for_comparison
from leadloom.functions.statistics import fraction_where
from leadloom.funnel.marts import UNKNOWN_OFFICE
from leadloom.operators.combine import aggregate_to_rows

# Per-month thresholds.
MIN_MONTH_TOTAL = 90
MIN_OFFICE_TOTAL = 30
MIN_OFFICES = 3
MAX_UNKNOWN_SHARE = 0.05
WIN_RATE_RANGE = (0.05, 0.85)
LEAKAGE_RANGE = (0.05, 0.8)
# Thresholds for the full history.
MIN_MONTHS = 6
MIN_ROWS = 18
MIN_FILL_RATE = 0.8


def evaluate_monthly_viability(overview: DataFrame) -> DataFrame:
    """Return monthly volume, outcome, office attribution and rate metrics with a pass/fail flag for each check."""
    total = F.col("total_opportunities")
    is_unknown = F.col("regional_office") == UNKNOWN_OFFICE
    monthly_df = overview.groupBy("metric_month").agg(
        *(
            F.sum(name).alias(name)
            for name in (
                "total_opportunities",
                "won_opportunities",
                "lost_opportunities",
            )
        ),
        F.count_if(~is_unknown).alias("named_offices"),
        F.count_if(total < MIN_OFFICE_TOTAL).alias("thin_offices"),
        F.try_divide(F.sum(F.when(is_unknown, total).otherwise(0)), F.sum(total)).alias(
            "unknown_office_ratio"
        ),
        F.avg("win_rate").alias("mean_win_rate"),
        F.avg("leakage_ratio").alias("mean_leakage_ratio"),
    )
    offices_ok = (F.col("named_offices") >= MIN_OFFICES) & (F.col("thin_offices") == 0)
    return monthly_df.withColumns(
        {
            "volume_ok": (total >= MIN_MONTH_TOTAL) & offices_ok,
            "outcomes_ok": F.expr("won_opportunities > 0 and lost_opportunities > 0"),
            "unknown_ok": F.col("unknown_office_ratio") <= MAX_UNKNOWN_SHARE,
            "rates_ok": round_for_comparison("mean_win_rate").between(*WIN_RATE_RANGE)
            & round_for_comparison("mean_leakage_ratio").between(*LEAKAGE_RANGE),
        }
    )


def evaluate_acceptance(overview: DataFrame) -> DataFrame:
    """Return the nine acceptance criteria with their observed values. The backfill is accepted only if all pass."""

    def build_row(name: str, observed: Column, passed: Column) -> dict:
        return {
            "criterion": name,
            "observed_value": observed.cast("double"),
            "passed": passed,
        }

    def fill_rate(name: str) -> Column:
        return F.coalesce(fraction_where(F.col(name) != 0), F.lit(0.0))

    minimums = [
        ("distinct_months", F.count_distinct("metric_month"), MIN_MONTHS),
        ("rows_total", F.count("*"), MIN_ROWS),
        ("distinct_offices", F.count_distinct("regional_office"), MIN_OFFICES),
        ("cycle_filled_share", fill_rate("avg_cycle_days"), MIN_FILL_RATE),
        ("stage_age_filled_share", fill_rate("avg_stage_age_days"), MIN_FILL_RATE),
    ]
    failure_counts = {
        check: F.count_if(~F.col(f"{check}_ok"))
        for check in ("volume", "outcomes", "unknown", "rates")
    }
    coverage_df = aggregate_to_rows(
        overview,
        (build_row(name, value, value >= minimum) for name, value, minimum in minimums),
    )
    monthly_checks_df = aggregate_to_rows(
        evaluate_monthly_viability(overview),
        (
            build_row(f"months_failing_{check}", count, count == 0)
            for check, count in failure_counts.items()
        ),
    )
    return coverage_df.unionByName(monthly_checks_df).withColumn(
        "accepted", F.bool_and("passed").over(Window.partitionBy())
    )
