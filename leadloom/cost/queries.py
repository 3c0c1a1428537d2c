"""Predefined cost queries over a folder of raw Parquet tables. Reports are written to the shared folder."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.clock import REPORTING_DATE, REPORTING_TIME
from leadloom.cost import (
    anomalies,
    attribution,
    backtest,
    entries,
    forecast,
    governance,
    optimization,
    regression,
)
from leadloom.session import new_scratch_path
from leadloom.sources.feeds import read_table
from leadloom.sources.reports import publish, write_report

CURRENT_PERIOD_START = REPORTING_TIME - timedelta(days=30)
LAST_FULL_DAY = REPORTING_DATE - timedelta(days=1)
MONTHLY_PRODUCTION_CREDITS = 35.0


def query_cost_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Load the query history as cost entries labeled by tag, warehouse and transformation layer."""
    return entries.clean_history(read_table(spark, folder, "query_history"))


def query_cost_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate credits, elapsed time and bytes scanned per tag, warehouse and layer, and in total."""
    return attribution.report_attribution(
        query_cost_entries(spark, folder), new_scratch_path(spark, "attribution")
    ).rows


def approx_query_cost_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and tail percentiles of elapsed time and credits per warehouse and layer."""
    return attribution.compute_cost_percentiles(query_cost_entries(spark, folder))


def recent_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 2000 queries from the last 24 hours."""
    return entries.get_latest_entries(query_cost_entries(spark, folder), REPORTING_TIME)


def new_query_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tags first seen in the last 30 days, with their cost totals."""
    return regression.find_new_tags_since(
        query_cost_entries(spark, folder), CURRENT_PERIOD_START
    )


def query_cost_regression_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the last 30 days' cost with the earlier baseline and flag whether the release is blocked."""
    report_dir = new_scratch_path(spark, "cost-gate")
    baseline, current = attribution.sum_by_period(
        query_cost_entries(spark, folder), CURRENT_PERIOD_START
    )
    write_report(
        spark,
        f"{report_dir}/baseline",
        {"until": CURRENT_PERIOD_START},
        attribution=baseline,
    )
    write_report(
        spark,
        f"{report_dir}/current",
        {"from": CURRENT_PERIOD_START},
        attribution=current,
    )
    outcome = regression.check_regressions(
        spark,
        f"{report_dir}/baseline",
        f"{report_dir}/current",
        f"{report_dir}/verdict",
    )
    if outcome.rows is None:
        empty_changes = regression.measure_changes(
            regression.with_baseline(current, baseline)
        )
        return empty_changes.withColumn("blocked", F.lit(False))
    return outcome.rows


def query_cost_budget_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast month-end credits per tag at the current run rate, with the owning team and a budget alert."""
    forecasts = forecast.forecast_budget(
        query_cost_entries(spark, folder), LAST_FULL_DAY
    )
    return forecast.report_budget(forecasts, new_scratch_path(spark, "budget")).rows


def cost_trend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast month-end credits per tag from a linear fit of daily spend."""
    return forecast.forecast_linear_trend(
        query_cost_entries(spark, folder), LAST_FULL_DAY
    )


def cross_environment_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the production cost of each pre-production environment's workloads."""
    estimates = forecast.estimate_production_cost(query_cost_entries(spark, folder))
    return publish(estimates, new_scratch_path(spark, "environments"), "forecasts").rows


def daily_cost_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Flag tags whose latest daily spend is anomalous relative to their history."""
    return anomalies.latest_day_anomalies(query_cost_entries(spark, folder))


def query_pattern_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most expensive queries, flagging likely full scans."""
    patterns = optimization.detect_full_scans(query_cost_entries(spark, folder))
    return publish(
        patterns,
        new_scratch_path(spark, "patterns"),
        "patterns",
        hint_count=F.count_if("has_hint"),
    ).rows


def cost_optimization_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Build a backlog of costly full scans, ranked by expected credits saved per hour of effort."""
    backlog = optimization.build_backlog(query_cost_entries(spark, folder))
    return optimization.report_backlog(backlog, new_scratch_path(spark, "backlog")).rows


def peer_scan_hints(spark: SparkSession, folder: str) -> DataFrame:
    """Find queries that scan far more bytes per row than others with the same tag."""
    return optimization.find_peer_outliers(query_cost_entries(spark, folder))


def query_join_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count joins by type in each query's text."""
    return optimization.count_joins(read_table(spark, folder, "query_history"))


def cost_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision and recall of the budget alerts against observed regressions."""
    tags = backtest.classify_tags(
        query_cost_entries(spark, folder), CURRENT_PERIOD_START, LAST_FULL_DAY
    )
    return backtest.report_backtest(tags, new_scratch_path(spark, "backtest")).rows


def rolling_cost_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compare daily cost with the mean of prior days and report whether the day-over-day regression gate agrees."""
    return backtest.backtest_regression_gate(query_cost_entries(spark, folder))


def cost_governance_run(spark: SparkSession, folder: str) -> DataFrame:
    """Build one scorecard per query tag from the cost reports: spend, regression, forecast and backlog."""
    history = read_table(spark, folder, "query_history")
    report_dir = new_scratch_path(spark, "governance")
    return governance.run_governance(
        history,
        report_dir,
        CURRENT_PERIOD_START,
        LAST_FULL_DAY,
        MONTHLY_PRODUCTION_CREDITS,
    ).rows
