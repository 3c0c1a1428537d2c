"""Release gate that validates a service's report coverage, cost backtest results and operational readiness."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.logic import (
    all_matches,
    round_for_comparison,
    first_match,
    is_true,
)
from leadloom.functions.text import strip
from leadloom.operators.combine import lookup
from leadloom.outcome import Outcome
from leadloom.reliability.incidents import EVIDENCE, assess_incidents, check_evidence
from leadloom.reliability.policies import ReleasePolicy
from leadloom.reliability.runbooks import DASHBOARD, HEALTH
from leadloom.session import materialize
from leadloom.sources.reports import write_report


def blocked_status(strict: bool) -> str:
    return "error" if strict else "warning"


def validate_releases(
    reports: DataFrame,
    daily_backtest: DataFrame,
    policy: ReleasePolicy = ReleasePolicy(),
    strict: bool = False,
    incidents: DataFrame | None = None,
) -> DataFrame:
    """Compute artifact coverage, readiness score and blockers for each on-call review.

    `daily_backtest` is the output of `backtest.backtest_regression_gate`. Pass the output of `assess_incidents` as
    `incidents` to avoid recomputing it.
    """
    incidents = assess_incidents(reports) if incidents is None else incidents
    weights = policy.readiness_weights
    has_cost = F.isnotnull("history_days")
    has_baseline = is_true(F.col("history_days") > 0)
    artifact_checks = {
        "cost_report": has_cost,
        "forecast_report": has_cost,
        "baseline_report": has_baseline,
        "regression_report": has_baseline,
        **{
            name: F.isnotnull(EVIDENCE[name])
            for name in ("health_report", "dashboard_report", "runbook_report")
        },
        "incident_report": F.lit(True),
    }
    incident_score = first_match(
        [(~F.col("incident_open"), 1.0), (F.col("is_sufficient"), 0.75)], 0.5
    )
    scores = {
        "health_score": (_status_score(HEALTH), weights["health"]),
        "dashboard_score": (_status_score(DASHBOARD), weights["dashboard"]),
        "runbook_score": (F.lit(1.0), weights["runbook"]),
        "incident_score": (incident_score, weights["incident_operations"]),
    }
    coverage = sum(
        is_present.cast("int") for is_present in artifact_checks.values()
    ) / len(artifact_checks)
    readiness = sum(score * weight for score, weight in scores.values()) / sum(
        weights.values()
    )
    blockers = all_matches(
        [
            (F.col("validation_coverage") < 1, "artifact_missing"),
            (
                F.col("validation_coverage") < policy.min_artifact_coverage,
                "artifact_coverage_threshold",
            ),
            (~F.col("is_aligned"), "regression_backtest_mismatch"),
            (
                round_for_comparison("readiness_score")
                < policy.min_operational_readiness_score,
                "operational_readiness_threshold",
            ),
        ]
    )
    reviews = (
        reports.withColumn("cost_day", F.col("reported_at").cast("date"))
        .join(incidents.select("report_id", "incident_open"), "report_id")
        .join(check_evidence(reports).select("report_id", "is_sufficient"), "report_id")
    )
    return (
        lookup(
            reviews,
            daily_backtest.select("cost_day", "history_days", "is_aligned"),
            ["cost_day"],
        )
        .withColumns({"validation_coverage": coverage, "readiness_score": readiness})
        .select(
            "report_id",
            "service",
            "validation_coverage",
            "readiness_score",
            blockers.alias("blockers"),
            F.when(F.size(blockers) == 0, "ok")
            .otherwise(blocked_status(strict))
            .alias("status"),
            F.struct(*(score.alias(name) for name, (score, _) in scores.items())).alias(
                "scores"
            ),
            all_matches(
                (~is_present, name) for name, is_present in artifact_checks.items()
            ).alias("missing_reports"),
        )
    )


def _status_score(status_column: str) -> Column:
    status = F.lower(strip(status_column))
    return first_match(
        [(status.isin("ok", "healthy"), 1.0), (status == "degraded", 0.5)], 0.0
    )


def report_releases(
    reports: DataFrame,
    daily_backtest: DataFrame,
    alert_scores: DataFrame,
    folder: str,
    policy: ReleasePolicy = ReleasePolicy(),
    strict: bool = False,
    incidents: DataFrame | None = None,
) -> Outcome:
    """Write the validation results and the effective policy. In strict mode any blocker fails the run.

    `alert_scores` is the single-row output of `backtest.score_alerts`. An alignment gap above the policy threshold
    is advisory and never blocks a release.
    """
    validations = materialize(
        validate_releases(reports, daily_backtest, policy, strict, incidents)
    )
    blocked_count = validations.filter("status != 'ok'").count()
    gap_pct = alert_scores.first().alignment_gap_pct or 0
    is_mismatched = gap_pct > policy.max_forecast_mismatch_pct
    advice = (
        [f"Budget alerts and cost regressions are {gap_pct:.0f}% out of line"]
        if is_mismatched
        else []
    )
    status = blocked_status(strict) if blocked_count else "ok"
    summary = {
        "status": status,
        "blocked_reviews": blocked_count,
        "advice": advice,
        "policy": policy.document(),
    }
    write_report(reports.sparkSession, folder, summary, validations=validations)
    result = validations.drop("scores", "missing_reports")
    return Outcome(
        result, status != "error", status, f"{blocked_count} reviews with blockers"
    )
