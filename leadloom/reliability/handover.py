"""End-to-end release gate: validate each on-call review, then make the final go/no-go decision for handover."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.cost import backtest
from leadloom.functions.logic import all_matches, round_for_comparison, first_match
from leadloom.functions.times import timestamp_lit
from leadloom.outcome import Outcome
from leadloom.reliability.incidents import assess_incidents
from leadloom.reliability.policies import HandoverPolicy, ReleasePolicy
from leadloom.reliability.release import blocked_status, report_releases
from leadloom.reliability.runbooks import AlertPolicy
from leadloom.session import materialize
from leadloom.sources import files
from leadloom.sources.reports import write_report

REHEARSAL_INTERVAL = timedelta(days=30)


@dataclass(frozen=True)
class ReleaseArtifacts:
    """Release inputs: paths to the two JSON policy files and the evidence bundle, and the last rehearsal time.

    Omitted policies fall back to the defaults. If `last_rehearsal` is not set, a rehearsal is considered due.
    """

    validation_policy: str | None = None
    handover_policy: str | None = None
    evidence_bundle: str | None = None
    last_rehearsal: datetime | None = None


def decide_handovers(
    reviews: DataFrame,
    has_bundle: bool,
    last_rehearsal: datetime | None,
    policy: HandoverPolicy,
    strict: bool = False,
) -> DataFrame:
    """Return the handover scores, blockers and status for each review.

    `reviews` must include the validation columns (`readiness_score`, `status`), the incident columns (`incident_open`,
    `response_readiness`, `open_p1_failures`) and the review columns (`reported_at`, `has_runbook`).
    """
    has_runbook = F.col("has_runbook")
    response = F.col("response_readiness")
    score_components = {
        "validation": first_match([(F.col("status") == "ok", 0.45)], 0.315),
        "evidence_bundle": F.lit(0.25 if has_bundle else 0.0),
        "incident_response": first_match(
            [
                (~F.col("incident_open") | (response == "ready"), 0.3),
                (response == "degraded", 0.18),
            ],
            0.06,
        ),
    }
    report_presence = {
        "validation_report": F.lit(True),
        "incident_report": F.lit(True),
        "runbook_report": has_runbook,
        "evidence_bundle": F.lit(has_bundle),
    }
    overdue = (
        F.col("reported_at") >= timestamp_lit(last_rehearsal + REHEARSAL_INTERVAL)
        if last_rehearsal
        else F.lit(True)
    )
    scored_df = reviews.select(
        "report_id",
        "service",
        "readiness_score",
        F.col("status").alias("validation_status"),
        round_for_comparison(sum(score_components.values())).alias(
            "defense_readiness_score"
        ),
        (
            sum(present.cast("int") for present in report_presence.values())
            / len(report_presence)
        ).alias("handover_coverage"),
        F.when(has_runbook, F.col("open_p1_failures"))
        .otherwise(0)
        .alias("open_p1_failures"),
        (~has_runbook | overdue).alias("rehearsal_due"),
        F.struct(
            *(component.alias(name) for name, component in score_components.items())
        ).alias("points"),
        all_matches(
            (~present, name) for name, present in report_presence.items()
        ).alias("missing_reports"),
    )
    blocker_checks = {
        "defense_readiness_score": lambda score: score
        < policy.min_defense_readiness_score,
        "handover_coverage": lambda coverage: coverage < policy.min_handover_coverage,
        "open_p1_failures": lambda failures: failures > policy.max_open_p1_failures,
        "rehearsal_due": lambda due: due & policy.require_rehearsal_not_due,
    }
    blockers = all_matches(
        (is_blocking(F.col(name)), name) for name, is_blocking in blocker_checks.items()
    )
    status = F.when(F.size("blockers") == 0, F.col("validation_status")).otherwise(
        blocked_status(strict)
    )
    return scored_df.withColumn("blockers", blockers).withColumn("status", status)


def run_handover(
    reports: DataFrame,
    cost_entries: DataFrame,
    artifacts: ReleaseArtifacts,
    since: datetime,
    last_full_day: date,
    folder: str,
    strict: bool = False,
) -> Outcome:
    """Write the `validation` and `handover` reports under `folder`, each with its policy, and return the decisions.

    Budget alerts are backtested on `cost_entries` from `since` to `last_full_day`. Both policies are validated
    before any processing starts. In strict mode, a blocker in either step fails the run.
    """
    spark = reports.sparkSession
    release_policy = ReleasePolicy.load(spark, artifacts.validation_policy)
    policy = HandoverPolicy.load(spark, artifacts.handover_policy)
    has_bundle = bool(artifacts.evidence_bundle) and files.is_file(
        spark, artifacts.evidence_bundle
    )

    incidents = materialize(
        assess_incidents(reports, AlertPolicy(), "severe", "promoted_patterns")
    )
    cost_backtest = backtest.backtest_regression_gate(
        cost_entries, release_policy.cost_thresholds()
    )
    alerts = backtest.score_alerts(
        backtest.classify_tags(cost_entries, since, last_full_day)
    )
    validation = report_releases(
        reports,
        cost_backtest,
        alerts,
        f"{folder}/validation",
        release_policy,
        strict,
        incidents,
    )
    reviews = (
        reports.select(
            "report_id",
            "reported_at",
            F.isnotnull("incident_timeline").alias("has_runbook"),
        )
        .join(
            validation.rows.select("report_id", "readiness_score", "status"),
            "report_id",
        )
        .join(
            incidents.withColumn(
                "open_p1_failures", F.col("severe") + F.col("promoted_patterns")
            ),
            "report_id",
        )
    )
    decisions = materialize(
        decide_handovers(reviews, has_bundle, artifacts.last_rehearsal, policy, strict)
    )

    blocked_count = decisions.filter("status != 'ok'").count()
    status = blocked_status(strict) if blocked_count else "ok"
    summary = {
        "status": status,
        "held_reviews": blocked_count,
        "evidence_bundle": {"path": artifacts.evidence_bundle, "present": has_bundle},
        "last_rehearsal": artifacts.last_rehearsal,
        "policy": policy.document(),
    }
    write_report(spark, f"{folder}/handover", summary, decisions=decisions)
    return Outcome(
        decisions.drop("points", "missing_reports"),
        status != "error",
        status,
        f"{blocked_count} reviews held back",
    )
