"""CLI commands that stream from a landing folder. Each stream resumes from its checkpoint on restart."""

from datetime import timedelta
from pkgutil import resolve_name

from pyspark.sql import SparkSession

from leadloom.analytics.audit_log import AuditLog
from leadloom.analytics.prompts import REQUESTS_PER_MINUTE
from leadloom.funnel.staging import stage_accounts
from leadloom.outcome import Outcome
from leadloom.plans.warehouse import Warehouse
from leadloom.sources.feeds import read_table, stream_feed
from leadloom.sources.tables import AppendedTable
from leadloom.streaming import admission, counters, leads
from leadloom.streaming.bursts import BurstTable


def stream_leads(
    spark: SparkSession, landing: str, target: str, audit: str, every: str | None = None
) -> Outcome:
    """Ingest lead events, deduplicating redeliveries."""
    bronze_table = leads.lead_table(spark, target)
    events_df = stream_feed(spark, landing, "lead_events")
    leads.ingest_leads(
        events_df, bronze_table, AppendedTable(spark, audit), every
    ).awaitTermination()
    return Outcome(bronze_table.read() if bronze_table.exists() else None)


def stream_bursts(
    spark: SparkSession,
    landing: str,
    target: str,
    gap_hours: float = 24.0,
    every: str | None = None,
) -> Outcome:
    """Group redeliveries of each lead event into bursts by inactivity gap, with no cutoff for late-arriving data."""
    table = BurstTable(spark, target, timedelta(hours=gap_hours))
    leads.start_burst_stream(
        stream_feed(spark, landing, "lead_events"), table, every=every
    ).awaitTermination()
    return Outcome(table.read() if table.exists() else None)


def stream_matches(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    target: str,
    every: str | None = None,
) -> Outcome:
    """Incrementally update the best account match for each lead."""
    table = leads.resolution_table(spark, target)
    accounts_df = stage_accounts(Warehouse(spark, warehouse).crm["crm_accounts"].read())
    leads.start_resolution_stream(
        stream_feed(spark, landing, "lead_events"), accounts_df, table, every
    ).awaitTermination()
    return Outcome(table.read() if table.exists() else None)


def stream_prompts(
    spark: SparkSession, landing: str, target: str, every: str | None = None
) -> Outcome:
    """Count prompts per session and minute."""
    table = counters.prompt_rate_table(spark, target)
    counters.start_prompt_rate_stream(
        stream_feed(spark, landing, "prompt_requests"), table, every=every
    ).awaitTermination()
    return Outcome(table.read() if table.exists() else None)


def stream_admissions(
    spark: SparkSession,
    landing: str,
    tables: str,
    target: str,
    log: str,
    model: str | None = None,
    recorded_replies: bool = False,
    per_minute: int = REQUESTS_PER_MINUTE,
    lateness_minutes: float = 0.0,
    every: str | None = None,
) -> Outcome:
    """Rate-limit prompts across batches and runs, then route and log each admitted prompt once."""
    router = (
        read_table(spark, tables, "prompt_model_replies")
        if recorded_replies
        else model and resolve_name(model)
    )
    requests_df = stream_feed(spark, landing, "prompt_requests")
    teams_df = read_table(spark, tables, "crm_sales_teams")
    decision_table = admission.DecisionTable(spark, target)
    allowed_lateness = timedelta(minutes=lateness_minutes)
    admission.start_admission_stream(
        requests_df,
        teams_df,
        decision_table,
        AuditLog(spark, log),
        router,
        per_minute,
        allowed_lateness,
        every,
    ).awaitTermination()
    return Outcome(decision_table.read() if decision_table.exists() else None)


def stream_burn(
    spark: SparkSession,
    landing: str,
    target: str,
    budget: float = counters.DAILY_BUDGET_CREDITS,
    every: str | None = None,
) -> Outcome:
    """Track each warehouse's daily credits against its budget."""
    table = counters.daily_burn_table(spark, target, budget)
    counters.start_daily_burn_stream(
        stream_feed(spark, landing, "query_history"), table, every
    ).awaitTermination()
    return Outcome(table.read() if table.exists() else None)


JOBS = (
    stream_leads,
    stream_bursts,
    stream_matches,
    stream_prompts,
    stream_admissions,
    stream_burn,
)
