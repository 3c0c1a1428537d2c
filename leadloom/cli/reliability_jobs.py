"""CLI commands that process service telemetry and on-call reviews."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from leadloom.cost import backtest
from leadloom.cost.queries import query_cost_entries
from leadloom.outcome import Outcome
from leadloom.reliability.chain import run_chain
from leadloom.reliability.dashboard import report_dashboard
from leadloom.reliability.handover import ReleaseArtifacts, run_handover
from leadloom.reliability.health import Objectives, report_health
from leadloom.reliability.incidents import report_incidents
from leadloom.reliability.policies import READINESS_COMPONENTS, ReleasePolicy
from leadloom.reliability.release import report_releases
from leadloom.reliability.runbooks import AlertPolicy, report_runbooks
from leadloom.sources.feeds import read_table


def health(
    spark: SparkSession,
    tables: str,
    report: str,
    freshness_hours: float = Objectives.freshness_hours,
    duration_minutes: float = Objectives.duration_minutes,
    budget_minutes: float = Objectives.budget_minutes,
) -> Outcome:
    """Report each service's daily health, and fail if any day is unhealthy."""
    objectives = Objectives(
        freshness_hours, duration_minutes, budget_minutes=budget_minutes
    )
    return report_health(read_table(spark, tables, "service_runs"), report, objectives)


def dashboard(
    spark: SparkSession, tables: str, report: str, now: datetime, strict: bool = False
) -> Outcome:
    """Write the operational dashboard."""
    runs_df = read_table(spark, tables, "service_runs")
    deps_df = read_table(spark, tables, "service_dependencies")
    return report_dashboard(runs_df, deps_df, now, report, strict=strict)


def runbooks(
    spark: SparkSession,
    tables: str,
    report: str,
    primary: str = AlertPolicy.primary_contact,
    secondary: str = AlertPolicy.secondary_contact,
    ticket_queue: str = AlertPolicy.ticket_queue,
) -> Outcome:
    """Identify and route the on-call reviews that trigger an incident."""
    policy = AlertPolicy(
        primary_contact=primary, secondary_contact=secondary, ticket_queue=ticket_queue
    )
    return report_runbooks(read_table(spark, tables, "ops_reports"), report, policy)


def incidents(
    spark: SparkSession, tables: str, report: str, strict: bool = False
) -> Outcome:
    """Assess each on-call review; in strict mode, fail on unsent notifications."""
    return report_incidents(
        read_table(spark, tables, "ops_reports"), report, strict=strict
    )


def reliability(spark: SparkSession, tables: str, report: str) -> Outcome:
    """Run the health check, dashboard, runbook and incident priority stages for each day of telemetry."""
    runs_df = read_table(spark, tables, "service_runs")
    deps_df = read_table(spark, tables, "service_dependencies")
    return run_chain(runs_df, deps_df, report)


def release_gate(
    spark: SparkSession,
    tables: str,
    since: datetime,
    report: str,
    now: datetime,
    min_coverage: float = ReleasePolicy.min_artifact_coverage,
    min_readiness: float = ReleasePolicy.min_operational_readiness_score,
    weights: Sequence[float] = (1.0, 1.0, 1.0, 1.0),
    strict: bool = False,
) -> Outcome:
    """Validate each on-call review for release. Weights apply to health, dashboard, runbook and incident, in order."""
    policy = ReleasePolicy(
        min_coverage,
        min_readiness,
        dict(zip(READINESS_COMPONENTS, weights, strict=True)),
    )
    entries_df = query_cost_entries(spark, tables)
    scores_df = backtest.score_alerts(
        backtest.classify_tags(entries_df, since, now.date() - timedelta(days=1))
    )
    reports_df = read_table(spark, tables, "ops_reports")
    return report_releases(
        reports_df,
        backtest.backtest_regression_gate(entries_df),
        scores_df,
        report,
        policy,
        strict,
    )


def handover(
    spark: SparkSession,
    tables: str,
    since: datetime,
    report: str,
    now: datetime,
    validation_policy: str | None = None,
    handover_policy: str | None = None,
    evidence_bundle: str | None = None,
    last_rehearsal: datetime | None = None,
    strict: bool = False,
) -> Outcome:
    """Check each on-call review for handover readiness using the JSON validation and handover policies."""
    artifacts = ReleaseArtifacts(
        validation_policy, handover_policy, evidence_bundle, last_rehearsal
    )
    reports_df = read_table(spark, tables, "ops_reports")
    entries_df = query_cost_entries(spark, tables)
    return run_handover(
        reports_df,
        entries_df,
        artifacts,
        since,
        now.date() - timedelta(days=1),
        report,
        strict,
    )


JOBS = (health, dashboard, runbooks, incidents, reliability, release_gate, handover)
