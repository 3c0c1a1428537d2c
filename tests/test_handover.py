"""Tests for policy file loading and handover decisions."""

import json
from datetime import datetime, timedelta

import pytest

from leadloom.cli import main
from leadloom.reliability.policies import HandoverPolicy, PolicyError, ReleasePolicy
from tests.support import read_report_section, read_report_summary, write_raw_tables
from tests.test_operations import NOW, query

HEALTHY = {"overall_status": "healthy"}
SENT = {"dispatch_status": "sent"}
LAST_REHEARSAL = NOW - timedelta(days=30)


def make_review(
    report_id: int, reported_at: datetime = NOW - timedelta(seconds=1), **overrides
) -> dict:
    defaults = {
        "health_report": HEALTHY,
        "dashboard_report": {"operational_status": "ok"},
        "incident_timeline": [],
    }
    return {
        "report_id": report_id,
        "service": f"service {report_id}",
        "reported_at": reported_at,
        **defaults,
        **overrides,
    }


@pytest.fixture
def write_policy(tmp_path):
    def write(policy_cls, **fields) -> str:
        path = tmp_path / f"{policy_cls.__name__}.json"
        path.write_text(
            json.dumps({"contract_version": policy_cls.CONTRACT_VERSION, **fields})
        )
        return str(path)

    return write


@pytest.fixture
def handover(spark, tmp_path):
    reviews = [
        make_review(1),
        make_review(2, NOW),
        make_review(3, incident_timeline=None),
        make_review(
            4, health_report={"overall_status": "unhealthy"}, dispatch_report=SENT
        ),
    ]
    history = [query(str(day), "fct_x", day, 1.0) for day in (14, 15, 16)]
    tables_dir = write_raw_tables(tmp_path, ops_reports=reviews, query_history=history)
    base_args = (
        f"--tables={tables_dir}",
        f"--report={tmp_path / 'report'}",
        f"--now={NOW}",
        "--since=2026-06-15",
    )
    return lambda *flags: main(
        [
            "--show=0",
            "handover",
            *base_args,
            f"--last-rehearsal={LAST_REHEARSAL}",
            *flags,
        ]
    )


def read_decisions(tmp_path) -> list[tuple]:
    rows = sorted(
        read_report_section(tmp_path / "report" / "handover", "decisions"),
        key=lambda row: row["report_id"],
    )
    return [
        (
            row["defense_readiness_score"],
            row["handover_coverage"],
            row["blockers"],
            row["status"],
        )
        for row in rows
    ]


def test_default_policies_block_unready_services_and_strict_mode_fails(
    handover, tmp_path
):
    (bundle_path := tmp_path / "bundle.json").write_text("{}")
    assert handover(f"--evidence-bundle={bundle_path}", "--strict") == 1
    assert read_decisions(tmp_path) == [
        (1.0, 1.0, [], "ok"),
        (1.0, 1.0, ["rehearsal_due"], "error"),
        (0.865, 0.75, ["handover_coverage", "rehearsal_due"], "error"),
        (0.625, 1.0, ["defense_readiness_score", "open_p1_failures"], "error"),
    ]


def test_lenient_policy_propagates_validation_status_and_is_recorded(
    handover, write_policy, tmp_path
):
    lenient_thresholds = {
        "min_defense_readiness_score": 0,
        "min_handover_coverage": 0.5,
        "max_open_p1_failures": 1,
    }
    handover_policy_path = write_policy(
        HandoverPolicy, **lenient_thresholds, require_rehearsal_not_due=False
    )
    release_policy_path = write_policy(
        ReleasePolicy, readiness_weights={"health": 2, "runbook": -1}
    )
    assert (
        handover(
            f"--handover-policy={handover_policy_path}",
            f"--validation-policy={release_policy_path}",
            f"--evidence-bundle={tmp_path}",
        )
        == 0
    )
    expected_warnings = [(0.615, 0.5, [], "warning"), (0.375, 0.75, [], "warning")]
    assert read_decisions(tmp_path) == [(0.75, 0.75, [], "ok")] * 2 + expected_warnings
    weights = read_report_summary(tmp_path / "report" / "validation")["policy"][
        "readiness_weights"
    ]
    assert weights == {
        "health": 2,
        "dashboard": 0.25,
        "runbook": 0,
        "incident_operations": 0.25,
    }
    assert (
        read_report_summary(tmp_path / "report" / "handover")["policy"].items()
        >= lenient_thresholds.items()
    )


def test_invalid_policy_fails_fast(handover, write_policy, tmp_path):
    with pytest.raises(PolicyError, match="contract_version"):
        handover(f"--handover-policy={write_policy(ReleasePolicy)}")
    assert not (tmp_path / "report").exists()


@pytest.mark.parametrize(
    "kind, name, value",
    [
        (ReleasePolicy, "min_artifact_coverage", 1.01),
        (ReleasePolicy, "min_operational_readiness_score", float("nan")),
        (ReleasePolicy, "max_credits_regression_pct", -1),
        (ReleasePolicy, "readiness_weights", [1, 1, 1, 1]),
        (ReleasePolicy, "readiness_weights", {"health": "high"}),
        (HandoverPolicy, "min_handover_coverage", -0.1),
        (HandoverPolicy, "min_defense_readiness_score", True),
        (HandoverPolicy, "max_open_p1_failures", -1),
        (HandoverPolicy, "require_rehearsal_not_due", "no"),
    ],
)
def test_invalid_value_raises_error_with_field_name(
    spark, write_policy, kind, name, value
):
    with pytest.raises(PolicyError, match=name):
        kind.load(spark, write_policy(kind, **{name: value}))


@pytest.mark.parametrize(
    "content, reason",
    [(None, "unreadable"), (b"\xff{", "unreadable"), (b"[]", "JSON object")],
)
def test_rejects_missing_or_malformed_policy_file(spark, tmp_path, content, reason):
    if content:
        (tmp_path / "policy.json").write_bytes(content)
    with pytest.raises(PolicyError, match=reason):
        ReleasePolicy.load(spark, str(tmp_path / "policy.json"))


def test_omitted_fields_and_all_zero_weights_fall_back_to_defaults(spark, write_policy):
    zero_weights = dict.fromkeys(ReleasePolicy().readiness_weights, 0)
    policy = ReleasePolicy.load(
        spark,
        write_policy(
            ReleasePolicy, readiness_weights=zero_weights, min_artifact_coverage=None
        ),
    )
    assert policy == ReleasePolicy.load(spark, None) == ReleasePolicy()
