"""Tests for rate limiting and audit logging across batches, restarts and failures. All prompts are synthetic."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from leadloom.analytics import prompts
from leadloom.analytics.audit_log import AuditLog
from leadloom.sources.feeds import stream_feed
from leadloom.sources.tables import StreamTable
from leadloom.streaming.admission import DecisionTable, start_admission_stream
from tests.support import write_landing_file, measured, table, collect_sorted
from tests.test_streaming import START


def make_request(
    request_id: int,
    offset_seconds: float,
    session_id: str | None = "s",
    prompt: str = "win rate",
) -> dict:
    requested_at = START + timedelta(seconds=offset_seconds)
    return {
        "request_id": request_id,
        "session_id": session_id,
        "requested_at": requested_at,
        "prompt": prompt,
    }


@pytest.fixture
def teams(spark):
    return table(spark, "crm_sales_teams", [("a", None, "London")])


@pytest.fixture
def decisions(spark, tmp_path):
    return DecisionTable(spark, str(tmp_path / "decisions"))


@pytest.fixture
def log(spark, tmp_path):
    return AuditLog(spark, str(tmp_path / "log"))


@pytest.fixture
def stream(spark, tmp_path, teams, decisions, log):
    def run_stream(file_name: str, requests: list[dict], **options) -> None:
        stream_df = stream_feed(
            spark,
            write_landing_file(tmp_path / "landing", file_name, requests),
            "prompt_requests",
        )
        start_admission_stream(
            stream_df, teams, decisions, log, **options
        ).awaitTermination()

    return run_stream


def test_streaming_decisions_match_batch_regardless_of_run_boundaries(
    spark, stream, decisions, log
):
    rng = random.Random(0)
    offsets = sorted(5 * rng.randrange(50) for _ in range(300))
    requests = [
        make_request(request_id, seconds, rng.choice("aaaabbc"))
        for request_id, seconds in enumerate(offsets)
    ]
    for start, stop in ((0, 17), (17, 140), (140, 300)):
        stream(str(start), requests[start:stop])
    columns = ("request_id", "accepted_in_window", "accepted")
    expected = collect_sorted(
        prompts.apply_rate_limit(table(spark, "prompt_requests", requests)), *columns
    )
    assert collect_sorted(decisions.read(), *columns) == expected
    assert collect_sorted(log.read(), "request_id") == [
        (request_id,) for request_id, _, accepted in expected if accepted
    ]


def test_replayed_batch_consumes_no_quota_and_preserves_logged_routes(
    stream, decisions, log, monkeypatch
):
    stream(
        "1",
        [make_request(1, 0), make_request(2, 0, prompt=" "), make_request(3, 0, None)],
        per_minute=2,
    )
    second_batch = [
        make_request(1, 0),
        make_request(4, 60),
        make_request(4, 60),
        make_request(5, 60),
    ]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDivisionError"
    ):
        patch.setattr(decisions, "add", lambda *args: 1 / 0)
        stream(
            "2",
            second_batch,
            per_minute=2,
            model=lambda payload: '{"template_key": "Pipeline Velocity"}',
        )
    stream("2", second_batch, per_minute=2)
    assert collect_sorted(
        decisions.read(),
        "request_id",
        "accepted_in_window",
        "template_key",
        "routing_mode",
    ) == [
        (1, 0, "Executive Monthly Overview", "heuristic"),
        (4, 1, "Pipeline Velocity", "llm"),
        (5, 2, None, None),
    ]
    assert collect_sorted(log.read(), "request_id", "routing_mode") == [
        (1, "heuristic"),
        (4, "llm"),
    ]


def test_idle_sessions_are_evicted_and_late_request_gets_no_extra_quota(
    stream, decisions
):
    stream(
        "1",
        [
            make_request(1, 0, "idle"),
            make_request(2, 40, "on the edge"),
            make_request(3, 100, "busy"),
        ],
        per_minute=1,
    )
    assert collect_sorted(decisions.remembered(1), "session_id") == [
        ("busy",),
        ("on the edge",),
    ]
    stream(
        "2", [make_request(4, 99, "busy"), make_request(5, 500, "new")], per_minute=1
    )
    assert collect_sorted(decisions.remembered(2), "session_id") == [("new",)]
    assert collect_sorted(decisions.read().filter("not accepted"), "request_id") == [
        (4,)
    ]


def test_rate_limit_window_spans_batch_runs(spark, teams, log):
    batches = [
        [make_request(i, 4 * i) for i in request_ids]
        for request_ids in (range(7), range(7, 15))
    ]
    for requests in (*batches, batches[0]):
        log_df = prompts.log_prompts(
            table(spark, "prompt_requests", requests), teams, log.path
        )
    assert collect_sorted(log_df, "request_id") == [(i,) for i in range(10)]


def test_append_avoids_json_scan_and_retries_without_duplicates(
    spark, teams, log, monkeypatch
):
    def route_requests(*request_ids):
        return prompts.route(
            table(spark, "prompt_requests", [make_request(i, 0) for i in request_ids]),
            teams,
        )

    log.append(route_requests(1, 2))
    with measured(spark) as metrics:
        log.append(route_requests(2, 3))
    assert metrics.scans("json") == 0 < metrics.scans("parquet")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StreamTable, "add", lambda *args: 1 / 0)
        log.append(route_requests(4))
    AuditLog(spark, log.path).append(route_requests(4, 5))
    for entries_df in (log.read(), log.index(), spark.read.json(log.path)):
        assert collect_sorted(entries_df, "request_id") == [
            (1,),
            (2,),
            (3,),
            (4,),
            (5,),
        ]
