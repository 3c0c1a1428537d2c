"""Tests for the data quality checks, using tables that violate them."""

from datetime import date, datetime

import pytest

from leadloom.funnel.models import FunnelModels
from leadloom.quality import column_tests as tests
from leadloom.quality import parity, rules, saved_queries, source_contracts
from leadloom.quality.expectations import Expectation, run_audit, run_expectations
from leadloom.sources.schemas import MissingColumnsError
from leadloom.sources.tables import AppendedTable
from tests.support import table, collect_sorted

FACT_SCHEMA = "deal_stage string, is_leakage_point boolean, total_cycle_days int, close_value double, engaged_at timestamp_ntz"


@pytest.fixture
def rows(spark):
    return table(
        spark,
        "name string, amount int",
        [("a", 1), ("a", 5), ("a", None), ("b", 9), (None, 0), (None, -1)],
    )


def test_failure_counts_for_each_column_test_type(rows):
    checks = [
        tests.accepted_range("t", "amount", 0, 5),
        tests.accepted_values("t", "name", ["b"]),
        tests.expression("t", "amount", "amount < 100"),
        tests.not_null("t", "name"),
        tests.unique("t", "name"),
    ]
    result = tests.run_tests(checks, lambda _: rows)
    assert not result.ok
    assert [
        count for _, count in collect_sorted(result.rows, "test_type", "failures")
    ] == [2, 1, 0, 2, 1]
    assert [check.failing(rows).count() for check in checks] == [2, 1, 0, 2, 1]


def test_min_pass_ratio_applies_per_expectation(rows):
    suite = [
        Expectation("mostly", "amount >= 0", 0.8),
        Expectation("always", "amount >= 0"),
        Expectation("idle", "amount > null"),
    ]
    result = run_expectations(rows, suite)
    assert (result.ok, result.message) == (False, "always")
    assert collect_sorted(result.rows, "expectation", "pass_ratio") == [
        ("always", 0.8),
        ("idle", None),
        ("mostly", 0.8),
    ]


def test_audit_records_every_check_of_every_run(spark, rows, tmp_path):
    audit = AppendedTable(spark, str(tmp_path))
    checks = [Expectation("bad", "amount > 0"), Expectation("good", "true")]
    assert [
        run_audit(rows, audit, datetime(2026, 1, day), checks).message for day in (1, 2)
    ] == ["bad", "bad"]
    assert collect_sorted(audit.read(), "failed_rows", "status") == 2 * [
        (0, "passed")
    ] + 2 * [(2, "failed")]


def test_parity_fails_on_drift_and_one_sided_null(spark):
    primary_df = table(
        spark, FACT_SCHEMA, [("Won", True, 3)] + 99 * [("Lost", True, None)]
    )
    replica_df = table(spark, FACT_SCHEMA, [("Lost", False, None)])
    results = collect_sorted(
        parity.compare_metrics(primary_df, replica_df),
        "metric_name",
        "passed",
        "passed_strict",
    )
    assert results == [
        ("avg_cycle_days", False, False),
        ("leakage_ratio", False, False),
        ("win_rate", True, False),
    ]


def test_invalid_and_write_statements_are_reported(spark, rows):
    statements = {
        "empty": "select * from mart where false -- none",
        "runtime": "select int(name) from mart where name = 'b'",
        "unknown": "select nothing from mart",
        "works": "with t as (select * from mart) select * from t;\n",
        "writes": "drop view mart",
    }
    result = saved_queries.validate_statements(spark, statements, {"mart": rows})
    assert (result.ok, result.message) == (False, "runtime; unknown; writes")
    assert collect_sorted(
        result.rows.filter("error_message is null"), "statement_name", "has_rows"
    ) == [("empty", False), ("works", True)]
    assert not saved_queries.validate_statements(spark, {}, {}).ok


def test_error_lists_missing_source_columns(spark, data_dir):
    sources = source_contracts.read_sources(spark, str(data_dir / "sf0.001"))
    sources["crm_opportunities"] = sources["crm_opportunities"].drop(
        "deal_stage", "account"
    )
    with pytest.raises(
        MissingColumnsError, match="crm_opportunities .* account, deal_stage"
    ):
        source_contracts.count_violations(sources)


def test_all_nine_rules_fail_on_corrupted_models(spark):
    # Synthetic data that violates every rule, used as a stub for each model.
    corrupted_df = spark.sql(
        """select 'x' as lead_id, 'x' as opportunity_id, 'x' as regional_office, 'Won' as deal_stage, -1 as close_value,
                  date '2026-01-02' as engage_date, explode(array(date '2026-01-01', null)) as close_date,
                  -1 as days_to_engage, -1 as lead_to_engage_days, 0 as engage_to_close_days, 0 as total_cycle_days,
                  0.9 as match_confidence, 'high' as match_confidence_band, 1.5 as win_rate,
                  boolean(null) as is_leakage_point"""
    )
    models = FunnelModels({}, date(2026, 1, 3))
    models.enriched_opportunities = models.funnel_velocity = (
        models.lead_opportunity_stitch
    ) = corrupted_df
    models.resolved_lead_accounts = models.funnel_fact = corrupted_df
    models.executive_overview = models.public_sector_overview = corrupted_df
    result = rules.run_rules(models)
    assert not result.ok
    assert len(result.message.split("; ")) == 9
