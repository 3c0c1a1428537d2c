"""Predefined data quality queries over a folder of raw Parquet tables. Reports are written to the shared folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.clock import REPORTING_DATE, REPORTING_TIME
from leadloom.funnel.models import FunnelModels
from leadloom.funnel.queries import (
    enriched_opportunities,
    executive_overview,
    staged_leads,
)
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
from leadloom.session import checkpoint, new_scratch_path
from leadloom.sources.feeds import read_table
from leadloom.sources.tables import AppendedTable


def model_test_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Return the result of each column test required for a release."""
    models = FunnelModels.from_folder(spark, folder).keep(
        "resolved_lead_accounts", "lead_journeys"
    )
    return column_tests.evaluate_tests(suites.release_tests(), models.by_name)


def model_structure_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the results of the key, accepted-value and range tests on the remaining models."""
    models = FunnelModels.from_folder(spark, folder).keep(
        "resolved_lead_accounts", "lead_journeys"
    )
    return column_tests.evaluate_tests(suites.structure_tests(), models.by_name)


def business_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records that violate a business rule."""
    models = FunnelModels.from_folder(spark, folder).keep(
        "resolved_lead_accounts", "lead_journeys"
    )
    return rules.find_violations(models)


def quality_audit_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the baseline opportunity checks and return the audit rows written."""
    audit = AppendedTable(spark, new_scratch_path(spark, "quality-audit"))
    return expectations.run_audit(
        enriched_opportunities(spark, folder), audit, REPORTING_TIME
    ).rows


def expectation_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pass ratio of each expectation on the enriched opportunities."""
    return expectations.evaluate_expectations(enriched_opportunities(spark, folder))


def source_contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing keys, unparseable dates and numbers, and unknown stages in the raw tables."""
    return count_violations(read_sources(spark, folder))


def ingestion_freshness_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each source had a successful load within the last two hours."""
    return freshness.evaluate_load_freshness(
        read_table(spark, folder, "ingestion_audit"), REPORTING_TIME
    )


def lead_source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Check the freshness of the lead feed and each of its channels."""
    return freshness.evaluate_lead_freshness(
        staged_leads(spark, folder), REPORTING_TIME
    )


def backfill_monthly_viability(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each month of history is complete enough for reporting."""
    return backfill.evaluate_monthly_viability(executive_overview(spark, folder))


def backfill_acceptance(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the acceptance criteria for a historical backfill."""
    return backfill.evaluate_acceptance(checkpoint(executive_overview(spark, folder)))


def metric_parity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare key metrics against a replica built from the latest weekly opportunity extract."""
    primary = FunnelModels.from_folder(spark, folder).keep("resolved_lead_accounts")
    extracts = read_table(spark, folder, "crm_opportunity_extracts")
    latest_extract_date = extracts.agg(F.max("extract_date")).scalar()
    replica = FunnelModels.from_folder(spark, folder)
    replica.bronze["crm_opportunities"] = extracts.filter(
        F.col("extract_date") == latest_extract_date
    )
    replica.resolved_lead_accounts = primary.resolved_lead_accounts
    return parity.check_parity(
        primary.funnel_fact, replica.funnel_fact, new_scratch_path(spark, "parity")
    ).rows


def saved_query_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each standard dashboard query runs and returns rows."""
    marts = (
        FunnelModels.from_folder(spark, folder)
        .keep("executive_overview")
        .layer("marts")
    )
    return saved_queries.validate_statements(
        spark, saved_queries.dashboard_statements(REPORTING_DATE), marts
    ).rows
