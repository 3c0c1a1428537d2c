"""Tests for prompt answers with far more result rows than requests. All prompts and people are synthetic."""

import csv
import gzip
from datetime import datetime

import pytest

from leadloom.analytics.answers import answer_prompts
from leadloom.analytics.audit_log import AuditLog
from leadloom.funnel.models import FunnelModels
from leadloom.sources import reports
from tests.support import (
    measured,
    read_report_summary,
    table,
    collect_sorted,
    write_raw_tables,
)

NOW = datetime(2026, 6, 16)
AGENTS = [f"Agent {number:03}" for number in range(400)]


@pytest.fixture(scope="module")
def models(spark, tmp_path_factory):
    folder = write_raw_tables(
        tmp_path_factory.mktemp("agents"), crm_opportunities=list(zip(AGENTS, AGENTS))
    )
    return FunnelModels.from_folder(spark, folder).keep("funnel_fact")


def test_large_answers_are_compressed_and_chart_points_are_not_shuffled(
    spark, models, tmp_path
):
    requests_df = table(
        spark, "prompt_requests", [(i, str(i), NOW, "best agent") for i in range(300)]
    )
    chart_points_df = answer_prompts(
        requests_df, models, f"{tmp_path}/log", str(tmp_path)
    )
    with measured(spark) as metrics:
        rows = collect_sorted(
            chart_points_df, "request_id", "chart_label", "result_rows"
        )
    assert rows == [(i, agent, len(AGENTS)) for i in range(300) for agent in AGENTS]
    assert metrics.shuffled_rows < 5000
    part_files = (
        tmp_path / read_report_summary(tmp_path)["tables"]["Sales Team Performance"]
    ).glob("*.csv.gz")
    written_rows = [
        row
        for part_file in part_files
        for row in csv.DictReader(
            gzip.decompress(part_file.read_bytes()).decode().split("\n")
        )
    ]
    assert sorted(
        (int(row["request_id"]), row["sales_agent"]) for row in written_rows
    ) == [row[:2] for row in rows]


def test_capped_and_empty_answers_report_row_counts_and_compressed_log_is_readable(
    spark, models, tmp_path, monkeypatch
):
    monkeypatch.setattr(reports, "PLAIN_TEXT_ROWS", 1)
    requests_df = table(
        spark,
        "prompt_requests",
        [(1, "s", NOW, "best agent"), (2, "s", NOW, "where do we leak")],
    )
    chart_points_df = answer_prompts(
        requests_df, models, f"{tmp_path}/log", str(tmp_path), row_cap=2
    )
    expected = [(1, 2, AGENTS[0]), (1, 2, AGENTS[1]), (2, 0, None)]
    assert (
        collect_sorted(chart_points_df, "request_id", "result_rows", "chart_label")
        == expected
    )
    assert list(tmp_path.glob("log/*/*/*.json.gz"))
    assert collect_sorted(AuditLog(spark, f"{tmp_path}/log").read(), "request_id") == [
        (1,),
        (2,),
    ]
