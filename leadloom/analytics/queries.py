"""Predefined reporting queries over a folder of raw Parquet tables. Reports are written to the shared folder."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from leadloom.analytics import anomalies, answers, executive, packs, prompts, templates
from leadloom.clock import REPORTING_DATE, REPORTING_TIME
from leadloom.funnel.marts import build_overview_by_audience
from leadloom.funnel.models import FunnelModels
from leadloom.funnel.queries import executive_overview, funnel_fact
from leadloom.session import new_scratch_path
from leadloom.sources.feeds import read_table

FOCUS_OFFICES = ("Orvane", "Élsmark", "Port Sarrow", "Unknown")
FOCUS_DAYS = 90
PACK_NAME = "public-sector-and-executive-reporting-pack"
PACK_VERSION = "1.0.0"


def monthly_kpi_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly KPIs with month-over-month deltas."""
    return executive.compute_kpi_trend(executive_overview(spark, folder))


def executive_brief(spark: SparkSession, folder: str) -> DataFrame:
    """Return each office's funnel leakage rank and action status for the latest month."""
    return executive.build_latest_month_brief(executive_overview(spark, folder))


def office_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Rank offices by leakage, win rate and stage age for recent months."""
    return executive.rank_offices(executive_overview(spark, folder), REPORTING_DATE)


def executive_query_pack(spark: SparkSession, folder: str) -> DataFrame:
    """The rounded twelve-month views for executives and for public-sector reporting."""
    return executive.build_dashboard_view(
        build_overview_by_audience(funnel_fact(spark, folder)), REPORTING_DATE
    )


def kpi_anomaly_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Find offices whose latest win rate, leakage or cycle time deviates from their historical baseline."""
    return anomalies.run_monitor(
        executive_overview(spark, folder), new_scratch_path(spark, "anomalies")
    ).rows


def anomaly_alert_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the anomaly findings into a single-row alert summary."""
    return anomalies.summarize_findings(kpi_anomaly_monitor(spark, folder))


def report_offices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct offices available as report filters."""
    return executive.list_offices(executive_overview(spark, folder))


def governed_template_query(spark: SparkSession, folder: str) -> DataFrame:
    """Run the monthly overview template for the focus offices over the last 90 days and export the result as CSV."""
    start_date = REPORTING_DATE - timedelta(days=FOCUS_DAYS)
    models = FunnelModels.from_folder(spark, folder)
    report = templates.run_template(
        models, templates.DEFAULT_TEMPLATE, FOCUS_OFFICES, start_date, REPORTING_DATE
    )
    return templates.export_csv(
        templates.DEFAULT_TEMPLATE, report, new_scratch_path(spark, "template")
    )


def prompt_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keyword-matched template and mentioned offices for each prompt."""
    requests = read_table(spark, folder, "prompt_requests")
    teams = read_table(spark, folder, "crm_sales_teams")
    return prompts.route_by_keywords(requests, teams).select(
        "request_id", "template_key", "offices"
    )


def prompt_rate_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Flag which prompts pass a limit of ten accepted requests per session in a sliding one-minute window."""
    requests = read_table(spark, folder, "prompt_requests").select(
        "request_id", "session_id", "requested_at", "prompt"
    )
    return prompts.apply_rate_limit(requests).drop("prompt")


def prompt_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Write all admitted prompts to the audit log and read it back."""
    requests = read_table(spark, folder, "prompt_requests")
    teams = read_table(spark, folder, "crm_sales_teams")
    return prompts.log_prompts(
        requests, teams, new_scratch_path(spark, "prompt-log")
    ).drop("explanation")


def prompt_model_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each prompt's template and offices from its recorded model reply, falling back to keywords if invalid."""
    requests = read_table(spark, folder, "prompt_requests")
    teams = read_table(spark, folder, "crm_sales_teams")
    routed = prompts.route_by_replies(
        requests, teams, read_table(spark, folder, "prompt_model_replies")
    )
    return routed.select(
        "request_id", "template_key", "offices", "routing_mode", "explanation"
    )


def prompt_to_answer_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return chart points for each admitted prompt, routed by the model's recorded replies."""
    requests = read_table(spark, folder, "prompt_requests")
    replies = read_table(spark, folder, "prompt_model_replies")
    models = FunnelModels.from_folder(spark, folder).keep("funnel_fact")
    root = new_scratch_path(spark, "assistant")
    return answers.answer_prompts(
        requests, models, f"{root}/log", f"{root}/answers", replies
    )


def reporting_pack_release(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the standard dashboard queries as a pack, then run it and return each statement's row count."""
    root = new_scratch_path(spark, "pack")
    models = FunnelModels.from_folder(spark, folder).keep("funnel_fact")
    assets = packs.save_dashboard_queries(spark, f"{root}/queries", REPORTING_DATE)
    pack_path = f"{root}/pack.json"
    packs.publish_pack(
        spark,
        assets,
        f"{root}/queries",
        pack_path,
        PACK_NAME,
        PACK_VERSION,
        REPORTING_TIME,
        strict=True,
    )
    return packs.run_pack(spark, pack_path, models.layer("marts"))
