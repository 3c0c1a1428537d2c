"""CLI commands that run data quality checks on a built warehouse or its raw feeds."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

from leadloom.outcome import Outcome
from leadloom.plans.warehouse import Warehouse
from leadloom.quality import (
    backfill,
    column_tests,
    expectations,
    freshness,
    parity,
    rules,
    saved_queries,
    suites,
)
from leadloom.quality.source_contracts import count_violations, read_sources
from leadloom.session import checkpoint


def check_sources(spark: SparkSession, tables: str) -> Outcome:
    """Fail if any raw values violate the source contracts."""
    violation_counts_df = checkpoint(count_violations(read_sources(spark, tables)))
    return Outcome.of_checks(
        violation_counts_df, "failed_rows > 0", "table_name", "column_name", "rule_name"
    )


def check_freshness(
    spark: SparkSession,
    warehouse: str,
    now: datetime,
    max_hours: float = freshness.MAX_LOAD_AGE_HOURS,
) -> Outcome:
    """Fail if a required source has had no recent successful load."""
    return freshness.check_load_freshness(
        Warehouse(spark, warehouse).ingestion_audit.read(), now, max_hours
    )


def check_lead_feed(
    spark: SparkSession,
    warehouse: str,
    now: datetime,
    warn_hours: float = 48,
    error_hours: float = 96,
) -> Outcome:
    """Fail if the lead feed has produced no new leads within the error threshold."""
    ages_df = freshness.evaluate_lead_freshness(
        Warehouse(spark, warehouse).leads.read(), now, warn_hours, error_hours
    )
    return Outcome.of_checks(
        ages_df, "scope = 'feed' and status = 'error'", "scope", "status"
    )


def check_models(
    spark: SparkSession, warehouse: str, now: datetime, with_structure: bool = False
) -> Outcome:
    """Run the declared column tests."""
    tests = suites.release_tests() + (
        suites.structure_tests() if with_structure else []
    )
    return column_tests.run_tests(
        tests, Warehouse(spark, warehouse).as_built(now.date()).by_name
    )


def check_rules(spark: SparkSession, warehouse: str, now: datetime) -> Outcome:
    """List the records that violate a business rule."""
    return rules.run_rules(Warehouse(spark, warehouse).as_built(now.date()))


def check_expectations(
    spark: SparkSession, warehouse: str, required_share: float = 1.0
) -> Outcome:
    """Evaluate the expectations on the enriched opportunities."""
    suite = [
        replace(item, required_share=required_share)
        for item in expectations.OPPORTUNITY_EXPECTATIONS
    ]
    return expectations.run_expectations(
        Warehouse(spark, warehouse).read("enriched_opportunities"), suite
    )


def audit_quality(spark: SparkSession, warehouse: str, now: datetime) -> Outcome:
    """Run the baseline opportunity checks and record the results in the quality audit table."""
    target = Warehouse(spark, warehouse)
    outcome = expectations.run_audit(
        target.read("enriched_opportunities"), target.quality_audit, now
    )
    target.publish("observability")
    return outcome


def check_parity(
    spark: SparkSession,
    warehouse: str,
    replica: str,
    report: str,
    tolerance: float = parity.TOLERANCE,
    strict: bool = False,
) -> Outcome:
    """Compare key metrics between a warehouse and its replica."""
    replica_table = Warehouse(spark, replica).models["funnel_fact"]
    primary_df = Warehouse(spark, warehouse).read("funnel_fact")
    return parity.check_parity(
        primary_df,
        replica_table.read() if replica_table.exists() else None,
        report,
        tolerance,
        strict,
    )


def check_saved_queries(
    spark: SparkSession, warehouse: str, now: datetime, files: Sequence[str] = ()
) -> Outcome:
    """Run saved SQL statements, one per file, against the marts. Defaults to the standard dashboard queries."""
    statements = {
        Path(file).stem: Path(file).read_text(encoding="utf-8") for file in files
    }
    marts = Warehouse(spark, warehouse).as_built(now.date()).layer("marts")
    return saved_queries.validate_statements(
        spark, statements or saved_queries.dashboard_statements(now.date()), marts
    )


def check_backfill(spark: SparkSession, warehouse: str) -> Outcome:
    """Validate the backfilled data against the acceptance criteria."""
    criteria_df = backfill.evaluate_acceptance(
        Warehouse(spark, warehouse).read("executive_overview")
    )
    return Outcome.of_checks(criteria_df, "not passed", "criterion")


JOBS = (
    check_sources,
    check_freshness,
    check_lead_feed,
    check_models,
    check_rules,
    check_expectations,
    audit_quality,
    check_parity,
    check_saved_queries,
    check_backfill,
)
