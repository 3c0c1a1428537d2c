"""Backtests of cost alerts and the cost regression gate against historical data."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadloom.cost.attribution import sum_by_period, sum_by_scope
from leadloom.cost.forecast import forecast_budget
from leadloom.cost.regression import (
    THRESHOLDS,
    measure_changes,
    filter_new_tags,
    with_baseline,
)
from leadloom.functions.logic import round_for_comparison, first_match, is_true
from leadloom.functions.statistics import percent_change, wilson_interval
from leadloom.outcome import Outcome
from leadloom.session import checkpoint
from leadloom.sources.reports import write_report


def classify_tags(
    entries_df: DataFrame,
    current_start: datetime,
    last_day: date,
    thresholds: Mapping[str, float] = THRESHOLDS,
) -> DataFrame:
    """Classify tags by comparing budget alerts with the regressions and new tags observed since `current_start`.

    Each tag is `aligned` (alerted and observed), `false_positive` (alerted only) or `missed` (observed only).
    """
    baseline_df, current_df = sum_by_period(entries_df, current_start)
    comparison_df = with_baseline(current_df, baseline_df)
    forecast_df = forecast_budget(entries_df, last_day)
    regressions_df = measure_changes(comparison_df, thresholds).filter(
        "is_regression and scope = 'query_tag'"
    )
    observed_df = regressions_df.select("scope_key").union(
        filter_new_tags(comparison_df).select("scope_key")
    )
    alerts_df = forecast_df.filter("allocation_alert = 'trending-over-budget'")
    tags_df = alerts_df.selectExpr("query_tag", "true as alerted").union(
        observed_df.selectExpr("scope_key", "false")
    )
    outcome = first_match(
        [(F.bool_and("alerted"), "false_positive"), (F.bool_or("alerted"), "aligned")],
        "missed",
    )
    return tags_df.groupBy("query_tag").agg(outcome.alias("outcome"))


def score_alerts(tags_df: DataFrame) -> DataFrame:
    """Return a single row with alert precision, recall and their Wilson confidence intervals."""
    outcome = F.col("outcome")
    true_positives = F.col("aligned_tags")
    counts_df = tags_df.agg(
        F.count_if(outcome != "missed").alias("alert_tags"),
        F.count_if(outcome != "false_positive").alias("regression_tags"),
        *(
            F.count_if(outcome == name).alias(f"{name}_tags")
            for name in ("aligned", "false_positive", "missed")
        ),
    )
    precision = F.try_divide(true_positives, "alert_tags")
    recall = F.try_divide(true_positives, "regression_tags")
    precision_low, precision_high = wilson_interval(true_positives, F.col("alert_tags"))
    recall_low, recall_high = wilson_interval(true_positives, F.col("regression_tags"))
    has_both_metrics = precision.isNotNull() & recall.isNotNull()
    return counts_df.withColumns(
        {
            "forecast_precision": precision,
            "forecast_recall": recall,
            "precision_low": precision_low,
            "precision_high": precision_high,
            "recall_low": recall_low,
            "recall_high": recall_high,
            "alignment_gap_pct": F.when(
                has_both_metrics, 100 * (1 - F.least(precision, recall))
            ),
        }
    )


def report_backtest(tags_df: DataFrame, folder: str) -> Outcome:
    """Write a backtest report with the alert scores and per-tag outcomes."""
    tags_df = checkpoint(tags_df)
    scores_df = score_alerts(tags_df)
    write_report(tags_df.sparkSession, folder, scores_df.first().asDict(), tags=tags_df)
    return Outcome(scores_df)


def backtest_regression_gate(
    entries_df: DataFrame, thresholds: Mapping[str, float] = THRESHOLDS
) -> DataFrame:
    """Compare the expected and observed gate decisions for each day.

    The expected decision uses the mean of all prior days as its baseline; the observed one uses the latest prior day.
    Days with no cost are excluded from both baselines. The unpartitioned window holds only one row per calendar day.
    """
    dated_df = entries_df.withColumn("cost_day", F.col("start_time").cast("date"))
    sums_df = checkpoint(sum_by_scope(dated_df, "cost_day").drop("bytes_scanned"))
    prior_days_window = Window.orderBy("cost_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    has_cost = F.expr("credits_used > 0 or elapsed_seconds > 0")
    daily_totals_df = sums_df.filter("scope = 'totals'").select(
        "cost_day",
        "credits_used",
        "elapsed_seconds",
        F.count_if(has_cost).over(prior_days_window).cast("int").alias("history_days"),
        F.avg(F.when(has_cost, F.col("credits_used")))
        .over(prior_days_window)
        .alias("baseline_credits"),
        F.avg(F.when(has_cost, F.col("elapsed_seconds")))
        .over(prior_days_window)
        .alias("baseline_elapsed"),
        F.max(F.when(has_cost, F.col("cost_day")))
        .over(prior_days_window)
        .alias("baseline_day"),
    )
    current_df = sums_df.join(
        daily_totals_df.select("cost_day", "baseline_day"), "cost_day"
    )
    comparison_df = with_baseline(
        current_df,
        sums_df.withColumnRenamed("cost_day", "baseline_day"),
        "baseline_day",
    )
    regressions_df = measure_changes(comparison_df, thresholds, "cost_day").filter(
        "is_regression"
    )
    blocked_df = (
        regressions_df.select("cost_day")
        .union(filter_new_tags(comparison_df).select("cost_day"))
        .distinct()
    )

    credits_delta = percent_change(F.col("credits_used"), F.col("baseline_credits"))
    elapsed_delta = percent_change(F.col("elapsed_seconds"), F.col("baseline_elapsed"))
    expected_blocked = is_true(
        (round_for_comparison(credits_delta) > thresholds["credits_used"])
        | (round_for_comparison(elapsed_delta) > thresholds["elapsed_seconds"])
    )
    observed_blocked = F.when(F.col("history_days") > 0, is_true(F.col("blocked")))
    return (
        daily_totals_df.join(
            blocked_df.withColumn("blocked", F.lit(True)), "cost_day", "left"
        )
        .withColumns(
            {
                "credits_delta_pct": credits_delta,
                "elapsed_delta_pct": elapsed_delta,
                "expected_blocked": expected_blocked,
                "observed_blocked": observed_blocked,
                "is_aligned": expected_blocked == observed_blocked,
            }
        )
        .drop("baseline_day", "blocked")
    )
