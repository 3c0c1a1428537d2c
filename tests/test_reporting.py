"""Tests for anomaly alerts, templates, the prompt assistant and reporting packs. All prompts are synthetic."""

import hashlib
import json
from collections import defaultdict
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from leadloom.analytics import anomalies, executive, packs, prompts, queries, templates
from leadloom.definitions import definition
from leadloom.funnel.models import FunnelModels
from leadloom.sources.schemas import MissingColumnsError
from tests.support import (
    run_sql,
    read_report_section,
    read_report_summary,
    table,
    collect_sorted,
)

OVERVIEW_SCHEMA = "regional_office string, metric_month date, win_rate double, leakage_ratio double, avg_cycle_days double"


def make_overview(spark, **win_rates):
    rows = [
        (office, date(2026, month, 1), rate)
        for office, rates in win_rates.items()
        for month, rate in enumerate(rates, 1)
    ]
    return table(spark, OVERVIEW_SCHEMA, rows)


def make_requests(spark, texts, first_id=0):
    requested_at = datetime(2026, 6, 1, 0, 0, 0, 123456)
    return table(
        spark,
        "prompt_requests",
        [
            (request_id, "s", requested_at, text)
            for request_id, text in enumerate(texts, first_id)
        ],
    )


@pytest.fixture
def teams(spark):
    return table(
        spark,
        "crm_sales_teams",
        [("a", None, "London"), ("b", None, "Paris"), ("c", None, "")],
    )


@pytest.fixture(scope="module")
def models(spark, data_dir):
    return FunnelModels.from_folder(spark, str(data_dir / "sf0.001")).keep(
        "funnel_fact"
    )


def test_monitor_reports_severe_findings_and_fails(spark, tmp_path):
    overview_df = make_overview(
        spark,
        Flat=[0.1] * 4,
        Short=[0.1, 0.1, None, 0.9],
        Step=[0.1, 0.1, 0.1, 0.099],
        Dip=[0.2, 0.5, 0.8, 0.4],
    )
    result = anomalies.run_monitor(overview_df, str(tmp_path))
    assert not result.ok
    assert collect_sorted(
        result.rows, "finding_rank", "regional_office", "severity"
    ) == [(1, "Dip", "medium"), (2, "Step", "critical")]
    summary = read_report_summary(tmp_path)
    assert (summary["anomaly_count"], summary["severe_count"], summary["offices"]) == (
        2,
        1,
        ["Dip", "Step"],
    )
    assert summary["top_findings"] == [
        "Dip / win_rate: decrease",
        "Step / win_rate: decrease",
    ]
    assert "z infinite, critical" in (tmp_path / "summary.md").read_text()
    assert len(read_report_section(tmp_path, "chart_data")) == 2


def test_sensitivity_controls_detection_of_small_changes(spark):
    overview_df = make_overview(spark, London=[0.40, 0.42, 0.41, 0.42])
    assert collect_sorted(
        anomalies.find_anomalies(overview_df, sensitivity=1.0), "severity"
    ) == [("medium",)]
    assert collect_sorted(
        anomalies.summarize_findings(anomalies.find_anomalies(overview_df))
    ) == [(0, 0, [], [], [], "No anomalies were found.")]
    with pytest.raises(MissingColumnsError, match="leakage_ratio"):
        anomalies.find_anomalies(overview_df.drop("leakage_ratio"))


def test_offices_are_distinct_and_sorted(spark):
    assert [
        row[0]
        for row in executive.list_offices(
            make_overview(spark, b=[0.1, 0.2], a=[0.1])
        ).collect()
    ] == ["a", "b"]


@pytest.mark.parametrize("name", templates.TEMPLATES)
def test_date_filter_applies_only_to_monthly_templates(models, name):
    result_df = templates.run_template(
        models, name, ["Orvane", "x' or '1' = '1"], end=date(2000, 1, 1), row_cap=1
    )
    assert collect_sorted(result_df, "regional_office") == (
        [] if "Monthly" in name else [("Orvane",)]
    )


def test_templates_default_to_unfiltered_and_reject_unknown_names(models):
    assert (
        templates.run_template(models, templates.DEFAULT_TEMPLATE).count()
        == models.executive_overview.count()
    )
    with pytest.raises(ValueError, match="Unknown template"):
        templates.run_template(models, "Everything")


def test_model_routing_validates_replies_and_falls_back_to_keywords(spark, teams):
    replies = {
        "why are we slow": '{"template_key": "Pipeline Velocity", "offices": ["Paris", "Atlantis"]}',
        "no offices": '{"template_key": "Pipeline Velocity"}',
        "stalled deals in london": "I would rather not say",
        "best agent": '{"template_key": "Payroll", "offices": ["Paris"]}',
    }
    requests_df = make_requests(spark, [*replies, "federal outage", " "])
    routed_df = prompts.route_by_model(
        requests_df, teams, lambda payload: replies[json.loads(payload)["prompt"]]
    )
    assert collect_sorted(
        routed_df,
        "request_id",
        "template_key",
        "offices",
        "routing_mode",
        "model_error",
    ) == [
        (0, "Pipeline Velocity", ["Paris"], "llm", None),
        (1, "Pipeline Velocity", [], "llm", None),
        (2, "Leakage Reason Analysis", ["London"], "heuristic", None),
        (3, "Executive Monthly Overview", ["Paris"], "llm", None),
        (
            4,
            "Public Sector Monthly Overview",
            [],
            "heuristic",
            "KeyError('federal outage')",
        ),
    ]


def test_valid_reply_requires_strict_json_object_and_successful_call(spark):
    offices = ["Office 4999", "office 7", 7, "Office 10", "Office 10"]
    valid = json.dumps({"template_key": " Pipeline Velocity", "offices": offices})
    invalid = [
        valid + " I hope this helps",
        f"[{valid}]",
        valid.replace('"', "'"),
        valid[:-1],
        "[" * 5000,
        " ",
    ]
    invalid.append('{"confidence": NaN}')
    replies = [
        (0, "m", "ok", valid),
        (1, "m", "timeout", valid),
        (10, "m", "ok", ""),
        (11, "m", "ok", None),
    ]
    replies += [
        (request_id, "m", "ok", text) for request_id, text in enumerate(invalid, 2)
    ]
    teams_df = table(
        spark, "crm_sales_teams", [(str(i), None, f"Office {i}") for i in range(5000)]
    )
    requests_df = make_requests(spark, ["office 0"] * 12)
    replies_df = table(spark, "prompt_model_replies", replies)
    routed_df = prompts.route_by_replies(requests_df, teams_df, replies_df)
    assert collect_sorted(routed_df, "request_id", "routing_mode", "offices") == [
        (0, "llm", ["Office 4999", "Office 10", "Office 10"]),
        *((request_id, "heuristic", ["Office 0"]) for request_id in range(1, 10)),
        *((request_id, "llm", []) for request_id in (10, 11)),
    ]


def test_rate_limit_and_audit_log_match_sequential_replay(spark, odd_folder):
    routes = {
        row["request_id"]: row
        for row in run_sql(definition("prompt_routing"), odd_folder).to_pylist()
    }
    requests = pq.read_table(f"{odd_folder}/prompt_requests.parquet").to_pylist()
    sessions = defaultdict(list)
    expected_decisions = []
    expected_log = []
    for row in sorted(
        requests, key=lambda row: (row["requested_at"], row["request_id"])
    ):
        request_id, session_id, ts = (
            row["request_id"],
            row["session_id"],
            row["requested_at"],
        )
        if request_id not in routes:
            continue
        window = [
            accepted
            for prev_ts, accepted in sessions[session_id]
            if ts - prev_ts <= timedelta(seconds=60)
        ]
        accepted = sum(window) < 10
        sessions[session_id].append((ts, accepted))
        expected_decisions.append(
            (request_id, session_id, ts, len(window), sum(window), accepted)
        )
        if accepted:
            route = (
                row["prompt"].strip(),
                routes[request_id]["template_key"],
                routes[request_id]["offices"],
                "heuristic",
            )
            expected_log.append(
                (
                    request_id,
                    session_id,
                    ts,
                    row["data_source"],
                    *route,
                    row["date_start"],
                    row["date_end"],
                )
            )
    assert collect_sorted(queries.prompt_rate_limit(spark, odd_folder)) == sorted(
        expected_decisions
    )
    assert collect_sorted(queries.prompt_audit_log(spark, odd_folder)) == sorted(
        expected_log
    )


def test_audit_log_preserves_existing_entries_and_full_prompt_text(
    spark, teams, tmp_path
):
    path = str(tmp_path / "log")
    text = 'Leaks in "PARIS"\n\\ é'
    first_batch_df = make_requests(spark, [None, f" {text}\t", "over the limit"])
    prompts.log_prompts(first_batch_df, teams, path, per_minute=1)
    prompts.log_prompts(first_batch_df, teams, path, per_minute=1)
    log_df = prompts.log_prompts(
        make_requests(spark, ["hello"], first_id=9), teams, path
    )
    assert collect_sorted(log_df, "request_id", "prompt", "offices") == [
        (1, text, ["Paris"]),
        (9, "hello", []),
    ]
    assert log_df.first().timestamp_utc.microsecond == 123456


def test_manifest_records_sizes_checksums_and_missing_files(spark, tmp_path):
    pack_dir = tmp_path / "pack"
    report_dir = str(tmp_path / "manifest")
    content = "select 'é'\r\n".encode()
    pack_dir.mkdir()
    (pack_dir / "top 10%.sql").write_bytes(content)
    assets_df = table(spark, "file_name string", [("top 10%.sql",), ("gone.sql",)])
    manifest_df = packs.write_manifest(
        assets_df, str(pack_dir), report_dir, "pack", "2.0"
    )
    assert collect_sorted(manifest_df, "size_bytes", "sha256") == [
        (len(content), hashlib.sha256(content).hexdigest())
    ]
    assert (
        read_report_summary(report_dir)["asset_count"],
        read_report_summary(report_dir)["missing_count"],
    ) == (1, 1)
    with pytest.raises(FileNotFoundError, match="gone.sql"):
        packs.write_manifest(
            assets_df, str(pack_dir), report_dir, "pack", "2.0", strict=True
        )


def test_pack_includes_empty_hidden_and_nested_files(spark, tmp_path):
    files = {
        "_base.sql": "select 1",
        "empty.sql": "",
        "sub/b.sql": "select 2",
        "b.sql": "select 3",
    }
    (tmp_path / "sub").mkdir()
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    assets = [packs.Asset(name, name.upper(), "all") for name in [*files, "sub"]]
    packs.publish_pack(
        spark,
        assets,
        str(tmp_path),
        f"{tmp_path}/pack.json",
        "pack",
        "1",
        datetime(2026, 1, 1),
    )
    pack = json.loads((tmp_path / "pack.json").read_text())
    assert pack["asset_count"] == 4
    assert [
        (asset["name"], asset["audience"], asset["sql_text"], asset["sha256"])
        for asset in pack["assets"]
    ] == [
        (name.upper(), "all", text, hashlib.sha256(text.encode()).hexdigest())
        for name, text in files.items()
    ]


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    sql = "-- it's; first\nselect ';', 'a\\';' as `b;`; /* ; */ select 2;\n-- done"
    assert packs.split_statements(sql) == ["select ';', 'a\\';' as `b;`", "select 2"]
