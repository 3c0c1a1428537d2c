"""Tests for the parameters, reports and exit codes of the cost and reliability commands."""

from datetime import datetime

import pytest

from leadloom.cli import main
from tests.support import read_report_section, read_report_summary, write_raw_tables

NOW = datetime(2026, 6, 16)


def query(query_id: str, tag: str, day: int, credits: float) -> dict:
    return {
        "query_id": query_id,
        "query_text": "",
        "query_tag": tag,
        "environment": "ci",
        "bytes_scanned": 10**6,
        "start_time": datetime(2026, 6, day),
        "credits_used_compute": credits,
    }


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_raw_tables(
        tmp_path_factory.mktemp("tables"),
        query_history=[
            query("a", "fct_x", 1, 20.0),
            query("b", "fct_x", 15, 26.0),
            query("c", "new", 15, 40.0),
        ],
        service_runs=[(1, "api", NOW, "2026-06-14", 9000.0, 0.001)],
        ops_reports=[
            (
                1,
                "api",
                NOW,
                {"overall_status": "unhealthy"},
                None,
                None,
                {"dispatch_status": "sent"},
            ),
            (2, "web", NOW, {"overall_status": "degraded"}),
            (3, "web", NOW),
        ],
    )


@pytest.fixture
def run(tmp_path):
    def run_command(job: str, *flags: str, report: str = "report") -> int:
        return main(["--show=0", job, f"--report={tmp_path / report}", *flags])

    return run_command


def test_cost_gate_compares_stored_reports(tables, run, tmp_path):
    for name, day in (("baseline", 2), ("current", 16), ("empty", 10)):
        assert (
            run(
                "cost-attribution",
                f"--tables={tables}",
                f"--now=2026-06-{day:02}",
                "--lookback-hours=24",
                report=name,
            )
            == 0
        )
    assert read_report_summary(tmp_path / "current")["totals"]["credits_used"] == 66
    assert read_report_summary(tmp_path / "empty")["status"] == "no-data"

    gate_args = ("cost-gate", f"--current={tmp_path / 'current'}")
    valid_baseline = f"--baseline={tmp_path / 'baseline'}"
    empty_baseline = f"--baseline={tmp_path / 'empty'}"
    assert run(*gate_args, valid_baseline, "--max-new-tags=1") == 1
    assert {"fct_x", "all"} <= {
        row["scope_key"]
        for row in read_report_section(tmp_path / "report", "regressions")
    }
    assert run(*gate_args, valid_baseline, "--max-credits-pct=230") == 1
    assert (
        run(*gate_args, valid_baseline, "--max-credits-pct=230", "--max-new-tags=1")
        == 0
    )
    assert [
        run(*gate_args, empty_baseline, "--strict"),
        run(*gate_args, empty_baseline),
    ] == [1, 0]
    assert read_report_summary(tmp_path / "report")["status"] == "skipped"


def test_new_tags_check_fails_above_limit(tables):
    command = ["--show=0", "cost-new-tags", f"--tables={tables}", "--since=2026-06-10"]
    assert [main(command), main([*command, "--max-new-tags=1"])] == [1, 0]


def test_tag_prefix_is_literal(tables, run, tmp_path):
    run("cost-attribution", f"--tables={tables}", "--tag-prefix=fct_")
    assert [
        row["query_id"]
        for row in read_report_section(tmp_path / "report", "dearest_queries")
    ] == ["b", "a"]


def test_budget_applies_owners_and_alert_threshold(tables, run, tmp_path):
    run(
        "cost-budget",
        f"--tables={tables}",
        f"--now={NOW}",
        "--alert-pct=200",
        "--owners",
        "f=first",
        "fct_=second",
    )
    forecasts = {
        row["query_tag"]: (row["team_owner"], row["allocation_alert"])
        for row in read_report_section(tmp_path / "report", "forecasts")
    }
    assert forecasts == {"fct_x": ("first", "ok"), "new": (None, "ok")}
    assert read_report_summary(tmp_path / "report")["total_forecast"] == 172


def test_backlog_is_written_in_rank_order(tables, run, tmp_path):
    run("cost-backlog", f"--tables={tables}", "--approval-required")
    items = read_report_section(tmp_path / "report", "backlog")
    assert [(item["query_id"], item["status"]) for item in items] == [
        (name, "ready-for-review") for name in "cba"
    ]
    assert read_report_summary(tmp_path / "report")["total_potential_savings"] == 43


def test_production_estimate_applies_multiplier(tables, run, tmp_path):
    run("cost-environments", f"--tables={tables}", "--multiplier=2")
    assert [
        row["estimated_prod_today"]
        for row in read_report_section(tmp_path / "report", "forecasts")
    ] == [172]


def test_health_check_uses_configured_thresholds(tables, run, tmp_path):
    assert run("health", f"--tables={tables}") == 1
    assert (
        run(
            "health",
            f"--tables={tables}",
            "--freshness-hours=48",
            "--budget-minutes=360",
        )
        == 0
    )
    assert [
        event["check_type"]
        for event in read_report_section(tmp_path / "report", "timeline")
    ] == ["job_duration"]
    (daily_report,) = read_report_section(tmp_path / "report", "reports")
    assert (daily_report["remaining_minutes"], daily_report["budget_status"]) == (
        345,
        "warning",
    )


def test_dashboard_nests_details_and_skips_without_telemetry(tables, run, tmp_path):
    assert run("dashboard", f"--tables={tables}") == 0
    (record,) = read_report_section(tmp_path / "report", "services")
    assert (
        record["operational_status"],
        len(record["indicators"]),
        len(record["trends"]),
    ) == ("critical", 3, 2)
    empty_tables_arg = f"--tables={write_raw_tables(tmp_path)}"
    assert [
        run("dashboard", empty_tables_arg, "--strict"),
        run("dashboard", empty_tables_arg),
    ] == [1, 0]


def test_only_severe_incidents_are_routed_to_secondary_contact(tables, run, tmp_path):
    run(
        "runbooks",
        f"--tables={tables}",
        "--primary=one",
        "--secondary=two",
        "--ticket-queue=queue",
    )
    routes = sorted(
        (row["report_id"], row["recipient"])
        for row in read_report_section(tmp_path / "report", "routes")
    )
    assert routes == [(1, "one"), (1, "queue"), (1, "two"), (2, "one"), (2, "queue")]
    assert len(read_report_section(tmp_path / "report", "timeline")) == 2


def test_unsent_notifications_fail_only_in_strict_mode(tables, run, tmp_path):
    assert [
        run("incidents", f"--tables={tables}"),
        run("incidents", f"--tables={tables}", "--strict"),
    ] == [0, 1]
    blockers = {
        row["report_id"]: row["strict_blockers"]
        for row in read_report_section(tmp_path / "report", "incidents")
    }
    assert blockers == {
        1: ["escalation_not_sent"],
        2: ["dispatch_not_sent", "escalation_not_sent"],
        3: [],
    }


def test_governance_writes_all_reports_before_failing(tables, run, tmp_path):
    options = ("cost-governance", f"--tables={tables}", f"--now={NOW}")
    assert run(*options, "--since=2026-06-10", "--production-cost=30") == 1
    assert [
        row["forecast_impact"]
        for row in read_report_section(tmp_path / "report", "environment_forecast")
    ] == [400]
    assert run(*options, "--since=2026-07-01", "--production-cost=0") == 0
    assert [
        row["forecast_impact"]
        for row in read_report_section(tmp_path / "report", "environment_forecast")
    ] == [0]
    assert (
        len(read_report_section(tmp_path / "report", "backlog")),
        read_report_section(tmp_path / "report", "new_tags"),
    ) == (3, [])


def test_reliability_pipeline_forward_fills_indicators_and_suppresses_fourth_incident(
    run, tmp_path
):
    runs = [
        (day, "api", datetime(2026, 6, day), None, 9000.0 if day == 2 else None)
        for day in range(1, 6)
    ]
    assert (
        run("reliability", f"--tables={write_raw_tables(tmp_path, service_runs=runs)}")
        == 0
    )
    incidents = sorted(
        read_report_section(tmp_path / "report", "incidents"),
        key=lambda row: row["report_date"],
    )
    priorities = [
        (row["incident_priority"], row["priority_confidence"]) for row in incidents
    ]
    assert priorities == [
        ("none", 0.9),
        ("p1", 0.95),
        ("p2", 0.95),
        ("p2", 0.95),
        ("p2", 0.58),
    ]


def test_release_gate_applies_weights_and_fails_in_strict_mode(tables, run, tmp_path):
    options = (
        f"--tables={tables}",
        f"--now={NOW}",
        "--since=2026-06-10",
        "--min-coverage=0.25",
    )
    assert (
        run("release-gate", *options, "--strict", "--weights", "1", "0", "1", "0") == 1
    )
    rows = {
        row["report_id"]: row
        for row in read_report_section(tmp_path / "report", "validations")
    }
    assert (rows[2]["readiness_score"], rows[2]["blockers"], rows[2]["status"]) == (
        0.75,
        ["artifact_missing"],
        "error",
    )
    assert rows[1]["scores"]["incident_score"] == 0.5
    assert (len(rows[3]["missing_reports"]), len(rows[3]["blockers"])) == (7, 3)
