"""CLI commands that analyse costs from the warehouse's query history."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import SparkSession

from leadloom.cost import (
    attribution,
    backtest,
    entries,
    forecast,
    governance,
    optimization,
    regression,
)
from leadloom.cost.queries import query_cost_entries
from leadloom.outcome import Outcome
from leadloom.sources.feeds import read_table
from leadloom.sources.reports import publish


def cost_attribution(
    spark: SparkSession,
    tables: str,
    report: str,
    now: datetime,
    lookback_hours: float | None = None,
    tag_prefix: str | None = None,
) -> Outcome:
    """Attribute credits to tags, warehouses and layers."""
    entries_df = entries.select_entries(
        query_cost_entries(spark, tables), now, lookback_hours, tag_prefix
    )
    return attribution.report_attribution(entries_df, report)


def cost_gate(
    spark: SparkSession,
    baseline: str,
    current: str,
    report: str,
    max_credits_pct: float = regression.THRESHOLDS["credits_used"],
    max_elapsed_pct: float = regression.THRESHOLDS["elapsed_seconds"],
    max_new_tags: int = 0,
    strict: bool = False,
) -> Outcome:
    """Compare two attribution reports, and fail on regressions or new tags."""
    thresholds = {"credits_used": max_credits_pct, "elapsed_seconds": max_elapsed_pct}
    return regression.check_regressions(
        spark, baseline, current, report, thresholds, max_new_tags, strict
    )


def cost_new_tags(
    spark: SparkSession, tables: str, since: datetime, max_new_tags: int = 0
) -> Outcome:
    """Fail if the number of new query tags exceeds the limit."""
    return regression.check_new_tags(
        query_cost_entries(spark, tables), since, max_new_tags
    )


def cost_budget(
    spark: SparkSession,
    tables: str,
    report: str,
    now: datetime,
    owners: Sequence[str] = (),
    alert_pct: float = 80.0,
) -> Outcome:
    """Forecast month-end credits per tag. Owners are given as an ordered list of PREFIX=TEAM pairs."""
    team_owners = dict(owner.split("=", 1) for owner in owners) or forecast.TEAM_OWNERS
    forecast_df = forecast.forecast_budget(
        query_cost_entries(spark, tables), _last_full_day(now), team_owners, alert_pct
    )
    return forecast.report_budget(forecast_df, report)


def cost_environments(
    spark: SparkSession,
    tables: str,
    report: str,
    multiplier: float = 5.0,
    production_cost: float | None = None,
) -> Outcome:
    """Estimate the production cost of pre-production workloads and compare it with a measured or given monthly cost."""
    entries_df = query_cost_entries(spark, tables)
    estimates_df = forecast.estimate_production_cost(
        entries_df, multiplier, production_cost=production_cost
    )
    return publish(estimates_df, report, "forecasts")


def cost_patterns(
    spark: SparkSession, tables: str, report: str, limit: int = 20
) -> Outcome:
    """List the most expensive queries and flag likely full scans."""
    return publish(
        optimization.detect_full_scans(query_cost_entries(spark, tables), limit),
        report,
        "patterns",
    )


def cost_backlog(
    spark: SparkSession, tables: str, report: str, approval_required: bool = False
) -> Outcome:
    """Build a ranked optimization backlog from expensive full scans."""
    backlog_df = optimization.build_backlog(
        query_cost_entries(spark, tables), approval_required
    )
    return optimization.report_backlog(backlog_df, report)


def cost_backtest(
    spark: SparkSession, tables: str, since: datetime, report: str, now: datetime
) -> Outcome:
    """Backtest budget alerts against the regressions observed since the given time."""
    tags_df = backtest.classify_tags(
        query_cost_entries(spark, tables), since, _last_full_day(now)
    )
    return backtest.report_backtest(tags_df, report)


def cost_governance(
    spark: SparkSession,
    tables: str,
    since: datetime,
    production_cost: float,
    report: str,
    now: datetime,
    max_credits_pct: float = regression.THRESHOLDS["credits_used"],
    max_elapsed_pct: float = regression.THRESHOLDS["elapsed_seconds"],
) -> Outcome:
    """Write all cost reports and a scorecard per tag; fail on regressions or new tags since the given time."""
    thresholds = {"credits_used": max_credits_pct, "elapsed_seconds": max_elapsed_pct}
    history_df = read_table(spark, tables, "query_history")
    return governance.run_governance(
        history_df, report, since, _last_full_day(now), production_cost, thresholds
    )


def _last_full_day(now: datetime) -> date:
    return now.date() - timedelta(days=1)


JOBS = (
    cost_attribution,
    cost_gate,
    cost_new_tags,
    cost_budget,
    cost_environments,
    cost_patterns,
    cost_backlog,
    cost_backtest,
    cost_governance,
)
