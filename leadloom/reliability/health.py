"""Health checks and error budget tracking for service runs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.logic import first_match
from leadloom.functions.parsing import finite_or_null, parse_moment
from leadloom.functions.times import hours_between
from leadloom.operators.combine import explode_rows
from leadloom.outcome import Outcome
from leadloom.session import checkpoint, materialize
from leadloom.sources.reports import write_report

STATUSES = ("healthy", "degraded", "unhealthy", "skipped")
FAILING_STATUSES = ("degraded", "unhealthy")
DEGRADED_FACTOR = 1.5
# Cost of one failing check by status: error budget minutes consumed, and burn rate in minutes per hour.
BUDGET_MINUTES = {"degraded": 15.0, "unhealthy": 45.0}
BURN_MINUTES = {"degraded": 0.5, "unhealthy": 1.5}
HOURS_PER_MONTH = 720


@dataclass(frozen=True)
class Objectives:
    """The service-level objectives and the monthly error budget."""

    freshness_hours: float = 24.0
    duration_minutes: float = 120.0
    cost_per_record: float = 0.001
    budget_minutes: float = 720.0


def classify_health(value: Column, limit: Column) -> Column:
    levels = [
        (value.isNull(), "skipped"),
        (value <= limit, "healthy"),
        (value <= DEGRADED_FACTOR * limit, "degraded"),
    ]
    return first_match(levels, "unhealthy")


def compute_run_metrics(runs: DataFrame) -> DataFrame:
    """Compute metrics for each run, deduplicating repeated deliveries."""
    return compute_telemetry_metrics(runs).distinct()


def compute_telemetry_metrics(runs: DataFrame) -> DataFrame:
    """Compute metrics per telemetry row, with null for invalid values. Use when duplicates do not affect the result."""
    duration = finite_or_null(F.col("duration_seconds"))
    cost = finite_or_null(F.col("cost_per_record"))
    return runs.select(
        "run_id",
        "service",
        "observed_at",
        hours_between(parse_moment("last_updated_utc"), F.col("observed_at")).alias(
            "freshness_hours"
        ),
        F.when(duration > 0, duration).alias("latency_seconds"),
        F.when(cost != 0, cost).alias("cost_per_record"),
    )


def check_runs(metrics: DataFrame, objectives: Objectives = Objectives()) -> DataFrame:
    """Check each run's data freshness and job duration against the objectives."""
    checks = [
        ("data_freshness", F.col("freshness_hours"), objectives.freshness_hours),
        ("job_duration", F.col("latency_seconds") / 60, objectives.duration_minutes),
    ]
    exploded_checks = explode_rows(
        {"check_type": name, "measured_value": value, "limit_value": float(limit)}
        for name, value, limit in checks
    )
    return (
        metrics.select("run_id", "service", "observed_at", exploded_checks)
        .select(
            "run_id",
            "check_type",
            "service",
            "observed_at",
            "measured_value",
            "limit_value",
        )
        .withColumn(
            "status", classify_health(F.col("measured_value"), F.col("limit_value"))
        )
        .withColumn(
            "timeline_event",
            F.when(F.col("status").isin(*FAILING_STATUSES), "health_signal"),
        )
    )


def compute_daily_health(
    checks: DataFrame, objectives: Objectives = Objectives()
) -> DataFrame:
    """Compute the worst status and the monthly error budget consumed for each service and day."""

    def total_minutes(minutes_by_status: dict[str, float]) -> Column:
        return sum(
            F.col(f"{status}_checks") * minutes
            for status, minutes in minutes_by_status.items()
        )

    counts = checks.groupBy(
        "service", F.col("observed_at").cast("date").alias("report_date")
    ).agg(
        F.count("*").alias("total_checks"),
        *(
            F.count_if(F.col("status") == status).alias(f"{status}_checks")
            for status in STATUSES
        ),
    )
    status_cases = (
        (F.col(f"{status}_checks") > 0, status)
        for status in ("unhealthy", "degraded", "healthy")
    )
    consumed_minutes = total_minutes(BUDGET_MINUTES)
    burn_rate = total_minutes(BURN_MINUTES) / (
        objectives.budget_minutes / HOURS_PER_MONTH
    )
    return counts.withColumns(
        {
            "overall_status": first_match(status_cases, "skipped"),
            "consumed_minutes": consumed_minutes,
            "remaining_minutes": F.greatest(
                objectives.budget_minutes - consumed_minutes, F.lit(0.0)
            ),
            "burn_rate_24h": burn_rate,
            "burn_rate_7d": burn_rate / 2,
            "budget_status": first_match(
                [(burn_rate >= 2, "critical"), (burn_rate >= 1, "warning")], "healthy"
            ),
        }
    )


def report_health(
    runs: DataFrame, folder: str, objectives: Objectives = Objectives()
) -> Outcome:
    """Write the daily reports and a timeline of failing checks. The outcome fails if any day is unhealthy."""
    checks = check_runs(materialize(compute_run_metrics(runs)), objectives)
    reports = checkpoint(compute_daily_health(checks, objectives))
    unhealthy_count = reports.filter("overall_status = 'unhealthy'").count()
    status = "unhealthy" if unhealthy_count else "ok"
    events = checks.filter("timeline_event is not null")
    summary = {"status": status, "unhealthy_reports": unhealthy_count}
    write_report(runs.sparkSession, folder, summary, reports=reports, timeline=events)
    return Outcome(
        reports,
        not unhealthy_count,
        status,
        f"{unhealthy_count} unhealthy service days",
    )
