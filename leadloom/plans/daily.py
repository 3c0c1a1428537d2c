"""The daily job: ingest landed files, build all models, run the checks and decide whether to release."""

from datetime import datetime
from functools import partial

from pyspark.sql import functions as F

from leadloom.funnel.models import FunnelModels
from leadloom.outcome import Outcome
from leadloom.plans.bronze import run_hourly
from leadloom.plans.build import build_models, update_histories
from leadloom.plans.warehouse import Warehouse
from leadloom.quality import column_tests, expectations, rules, saved_queries, suites
from leadloom.session import run_concurrently
from leadloom.sources.reports import write_report


def run_checks(
    warehouse: Warehouse, models: FunnelModels, now: datetime
) -> dict[str, Outcome]:
    """Run every check required for a release, even if some fail."""
    enriched = models.enriched_opportunities
    statements = saved_queries.dashboard_statements(models.today)
    checks = {
        "model_tests": partial(
            column_tests.run_tests, suites.release_tests(), models.by_name
        ),
        "business_rules": partial(rules.run_rules, models),
        "saved_queries": partial(
            saved_queries.validate_statements,
            warehouse.spark,
            statements,
            models.layer("marts"),
        ),
        "quality_audit": partial(
            expectations.run_audit, enriched, warehouse.quality_audit, now
        ),
        "expectations": partial(expectations.run_expectations, enriched),
    }
    return dict(
        zip(
            checks,
            run_concurrently(warehouse.spark, lambda check: check(), checks.values()),
        )
    )


def run_daily(
    warehouse: Warehouse,
    crm_folder: str,
    lead_folder: str,
    export_folder: str,
    report_folder: str,
    now: datetime,
) -> Outcome:
    """Run the daily pipeline and return the stored executive overview with a `released` flag.

    Failed checks block the release, not the build. Every step can be retried without duplicating rows, so an
    interrupted run is resumed by rerunning it.
    """
    ingestion = run_hourly(warehouse, crm_folder, lead_folder, export_folder, now)
    models = warehouse.from_bronze(now.date())
    build_models(warehouse, models)
    update_histories(warehouse, models)
    outcomes = {"ingestion": ingestion, **run_checks(warehouse, models, now)}
    warehouse.publish("observability")

    failed = [name for name, outcome in outcomes.items() if not outcome.ok]
    check_results = {
        name: {"status": outcome.status, "message": outcome.message}
        for name, outcome in outcomes.items()
    }
    summary = {"run_at": now, "released": not failed, "checks": check_results}
    write_report(
        warehouse.spark,
        report_folder,
        summary,
        **{name: outcome.rows for name, outcome in outcomes.items()}
    )
    overview = models.executive_overview.withColumn("released", F.lit(not failed))
    return Outcome(
        overview, not failed, "withheld" if failed else "released", ", ".join(failed)
    )
