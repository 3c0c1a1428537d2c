"""CLI commands that generate reports from a built warehouse."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pkgutil import resolve_name

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from leadloom.analytics import anomalies, answers, executive, packs, prompts, templates
from leadloom.funnel import revenue, scoring
from leadloom.funnel.journeys import ENGAGEMENT_WINDOW_DAYS
from leadloom.funnel.movements import compute_stage_movements
from leadloom.funnel.point_in_time import build_funnel_snapshots
from leadloom.outcome import Outcome
from leadloom.plans.warehouse import Warehouse
from leadloom.sources.feeds import read_table
from leadloom.sources.reports import publish


def brief(spark: SparkSession, warehouse: str, report: str) -> Outcome:
    """Rank offices for the latest month and recommend an action for each."""
    overview_df = Warehouse(spark, warehouse).read("executive_overview")
    return publish(executive.build_latest_month_brief(overview_df), report, "offices")


def monitor_kpis(
    spark: SparkSession, warehouse: str, report: str, sensitivity: float = 2.0
) -> Outcome:
    """Report KPI anomalies and fail if any has high or critical severity."""
    return anomalies.run_monitor(
        Warehouse(spark, warehouse).read("executive_overview"), report, sensitivity
    )


def template(
    spark: SparkSession,
    warehouse: str,
    report: str,
    now: datetime,
    name: str = templates.DEFAULT_TEMPLATE,
    offices: Sequence[str] = (),
    start: date | None = None,
    end: date | None = None,
    row_cap: int = templates.ROW_CAP,
) -> Outcome:
    """Run a governed report template and write its result as CSV."""
    models = Warehouse(spark, warehouse).as_built(now.date())
    result_df = templates.run_template(models, name, offices, start, end, row_cap)
    return Outcome(templates.export_csv(name, result_df, report))


def log_prompts(
    spark: SparkSession,
    tables: str,
    log: str,
    per_minute: int = prompts.REQUESTS_PER_MINUTE,
) -> Outcome:
    """Apply admission checks to prompts, route them and append them to the audit log."""
    requests_df = read_table(spark, tables, "prompt_requests")
    teams_df = read_table(spark, tables, "crm_sales_teams")
    return Outcome(prompts.log_prompts(requests_df, teams_df, log, per_minute))


def answer_prompts(
    spark: SparkSession,
    tables: str,
    warehouse: str,
    log: str,
    report: str,
    now: datetime,
    model: str | None = None,
    recorded_replies: bool = False,
    per_minute: int = prompts.REQUESTS_PER_MINUTE,
    row_cap: int | None = None,
) -> Outcome:
    """Check, route, log and answer prompts. Routing uses a model (MODULE:FUNCTION), recorded replies or keywords."""
    router = (
        read_table(spark, tables, "prompt_model_replies")
        if recorded_replies
        else model and resolve_name(model)
    )
    requests_df = read_table(spark, tables, "prompt_requests")
    models = Warehouse(spark, warehouse).as_built(now.date())
    return Outcome(
        answers.answer_prompts(
            requests_df, models, log, report, router, per_minute, row_cap
        )
    )


def _asset(described: str) -> packs.Asset:
    file_name, _, rest = described.partition(":")
    name, _, audience = rest.partition(":")
    return packs.Asset(file_name, name or file_name, audience or "general")


def pack_manifest(
    spark: SparkSession,
    pack: str,
    files: Sequence[str],
    report: str,
    name: str = "reporting-pack",
    version: str = "1.0.0",
    strict: bool = False,
) -> Outcome:
    """Write a manifest with the size, checksum and contents of each pack file, given as FILE[:NAME[:AUDIENCE]]."""
    assets_df = packs.create_assets_df(spark, list(map(_asset, files)))
    return Outcome(packs.write_manifest(assets_df, pack, report, name, version, strict))


def pack_release(
    spark: SparkSession,
    pack: str,
    warehouse: str,
    report: str,
    now: datetime,
    files: Sequence[str] = (),
    name: str = "reporting-pack",
    version: str = "1.0.0",
    strict: bool = False,
) -> Outcome:
    """Publish FILE[:NAME[:AUDIENCE]] files (default: the standard dashboards) as pack.json and run each statement."""
    assets = list(map(_asset, files)) or packs.save_dashboard_queries(
        spark, pack, now.date()
    )
    packs.publish_pack(
        spark, assets, pack, f"{report}/pack.json", name, version, now, strict
    )
    marts = Warehouse(spark, warehouse).as_built(now.date()).layer("marts")
    return Outcome(packs.run_pack(spark, f"{report}/pack.json", marts))


def deal_movements(spark: SparkSession, warehouse: str, report: str) -> Outcome:
    """Report deal stage transitions between consecutive snapshots."""
    history = Warehouse(spark, warehouse).opportunity_history
    return publish(
        compute_stage_movements(history.read(), history.dates()), report, "movements"
    )


def funnel_history(
    spark: SparkSession, warehouse: str, report: str, dates: Sequence[date] = ()
) -> Outcome:
    """Report the funnel as of the given dates, defaulting to every snapshot date."""
    store = Warehouse(spark, warehouse)
    leads = store.resolution_history
    deals = store.opportunity_history
    return publish(
        build_funnel_snapshots(leads.read(), deals.read(), dates or leads.dates()),
        report,
        "funnel",
    )


def tie_out_revenue(
    spark: SparkSession, warehouse: str, report: str, now: datetime
) -> Outcome:
    """Reconcile won revenue between the CRM and the funnel."""
    models = Warehouse(spark, warehouse).as_built(now.date())
    linked_deals_df = revenue.link_won_deals(
        models.enriched_opportunities, models.funnel_fact, models.staged_accounts
    )
    totals = {name: F.sum(name) for name in ("deals", "crm_value", "funnel_value")}
    return publish(
        revenue.reconcile_revenue(linked_deals_df), report, "revenue", **totals
    )


def score_deals(
    spark: SparkSession, warehouse: str, train_before: date, report: str
) -> Outcome:
    """Train and save the deal model, and score every opportunity."""
    opportunities_df = Warehouse(spark, warehouse).read("enriched_opportunities")
    return publish(
        scoring.score_deals(opportunities_df, train_before, report), report, "scores"
    )


def score_leads(
    spark: SparkSession, warehouse: str, train_before: date, report: str, now: datetime
) -> Outcome:
    """Train and save the engagement model, and score every lead."""
    models = Warehouse(spark, warehouse).as_built(now.date())
    test_before = now.date() - timedelta(days=ENGAGEMENT_WINDOW_DAYS)
    inputs = (
        models.lead_opportunity_stitch,
        models.staged_opportunities,
        models.staged_accounts,
    )
    return publish(
        scoring.score_leads(*inputs, train_before, test_before, report),
        report,
        "scores",
    )


JOBS = (
    brief,
    monitor_kpis,
    template,
    log_prompts,
    answer_prompts,
    pack_manifest,
    pack_release,
    deal_movements,
    funnel_history,
    tie_out_revenue,
    score_deals,
    score_leads,
)
