"""Predefined reliability queries over a directory of raw Parquet tables. Reports go to the shared directory."""

from pyspark.sql import DataFrame, SparkSession

from leadloom.clock import REPORTING_TIME
from leadloom.cost import backtest
from leadloom.cost import queries as cost
from leadloom.reliability import health, release
from leadloom.session import new_scratch_path
from leadloom.sources.feeds import read_table


def health_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Check each run's data freshness and job duration against their thresholds."""
    return health.check_runs(_load_run_metrics(spark, folder))


def service_health_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each service's daily status and error budget burn rate."""
    return health.report_health(
        read_table(spark, folder, "service_runs"), new_scratch_path(spark, "health")
    ).rows


def release_validation_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Report the release status and blockers for each on-call review."""
    entries = cost.query_cost_entries(spark, folder)
    reports = read_table(spark, folder, "ops_reports")
    scores = backtest.score_alerts(
        backtest.classify_tags(entries, cost.CURRENT_PERIOD_START, cost.LAST_FULL_DAY)
    )
    daily_backtest = backtest.backtest_regression_gate(entries)
    return release.report_releases(
        reports, daily_backtest, scores, new_scratch_path(spark, "release")
    ).rows


def _load_run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return health.compute_run_metrics(read_table(spark, folder, "service_runs"))
