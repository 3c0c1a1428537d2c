"""Streaming tests covering restarts and micro-batch replay. All leads, prompts and SQL statements are synthetic."""

import os
import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from leadloom.funnel.staging import stage_accounts
from leadloom.sources import pooling
from leadloom.sources.feeds import stream_feed
from leadloom.sources.tables import AppendedTable, StreamTable
from leadloom.streaming import counters, leads
from leadloom.streaming.bursts import BURST_SCHEMA, BurstTable, merge_bursts
from tests.support import (
    write_landing_file,
    measured,
    get_executed_plan,
    table,
    collect_sorted,
)

START = datetime(2026, 3, 7, 12)


def hours_after_start(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def make_lead(lead_id: str, hours: float, **fields) -> dict:
    return {
        "lead_id": lead_id,
        "created_at": "2020-01-01",
        "ingested_at": hours_after_start(hours),
        **fields,
    }


def make_request(seconds: float, prompt: str = "win rate") -> dict:
    return {
        "request_id": 1,
        "session_id": "s",
        "requested_at": START + timedelta(seconds=seconds),
        "prompt": prompt,
    }


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Stream two batches, failing right after the second is written so that the restart replays it."""
    monkeypatch.setattr(StreamTable, "FAN_IN", 2)

    def run_with_replay(feed, target, start_query, first_batch, second_batch):
        start_query(
            stream_feed(
                spark, write_landing_file(tmp_path / "landing", "1", first_batch), feed
            )
        ).awaitTermination()
        stream_df = stream_feed(
            spark, write_landing_file(tmp_path / "landing", "2", second_batch), feed
        )
        original_add = target.add

        def add_then_fail(*args):
            original_add(*args)
            raise RuntimeError("lost before saving progress")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost before"
        ):
            patch.setattr(target, "add", add_then_fail)
            start_query(stream_df).awaitTermination()
        start_query(stream_df).awaitTermination()

    return run_with_replay


def test_ingest_deduplicates_events_keeping_first_delivery(spark, tmp_path, deliver):
    bronze = leads.lead_table(spark, str(tmp_path / "bronze"))
    audit = AppendedTable(spark, str(tmp_path / "audit"))
    first_batch = [
        make_lead("a", 1, company_name="Later"),
        make_lead("a", 0),
        make_lead("a", 0, company_name="Kept"),
        make_lead("", 0),
    ]
    second_batch = [
        make_lead("a", 9000, utm_campaign=""),
        *[make_lead("b", 0, ingested_at="2026-03-07T14:00:00+02:00")] * 2,
    ]
    second_batch.append(
        make_lead("c", 0, created_at="2021-01-01", ingested_at="yesterday")
    )
    deliver(
        "lead_events",
        bronze,
        lambda events_df: leads.ingest_leads(events_df, bronze, audit),
        first_batch,
        second_batch,
    )
    expected = [("a", "Kept", START), ("b", None, START), ("c", None, None)]
    assert (
        collect_sorted(bronze.read(), "lead_id", "company_name", "ingested_at")
        == expected
    )
    assert collect_sorted(audit.read(), "row_count", "details") == [
        (1, "Stream batch 0: 4 lines, 0 broken, 0 with an unreadable time"),
        (2, "Stream batch 1: 4 lines, 0 broken, 1 with an unreadable time"),
    ]
    partition_df = bronze.read(
        bronze.partitions_of(bronze.read().filter("lead_id = 'c'"))
    )
    assert collect_sorted(partition_df, "lead_id") == [("c",)]
    assert "PartitionFilters: [isnotnull(part" in get_executed_plan(partition_df)


def test_ingest_prunes_unrelated_date_partitions(spark, tmp_path):
    bronze = leads.lead_table(spark, str(tmp_path / "bronze"))
    audit = AppendedTable(spark, str(tmp_path / "audit"))

    def ingest(file_name, events):
        stream_df = stream_feed(
            spark,
            write_landing_file(tmp_path / "landing", file_name, events),
            "lead_events",
        )
        leads.ingest_leads(stream_df, bronze, audit).awaitTermination()

    ingest("empty", [make_lead("", 0)])
    ingest(
        "month",
        [make_lead("a", 0, created_at=f"2020-01-{day:02}") for day in range(1, 21)],
    )
    for file in tmp_path.glob("bronze/*/*/*/part=2020-01-1*/*.parquet"):
        file.write_text("made unreadable for the test")
    ingest("next", [make_lead("a", 1), make_lead("b", 1)])
    first_day_df = bronze.read([date(2020, 1, 1)])
    assert (
        collect_sorted(first_day_df, "lead_id"),
        len(first_day_df.inputFiles()),
    ) == ([("a",), ("b",)], 2)


def test_ingest_pools_small_partitions_and_still_deduplicates(
    spark, tmp_path, deliver, monkeypatch
):
    monkeypatch.setattr(pooling, "POOL_ROWS", 100)
    bronze = leads.lead_table(spark, str(tmp_path / "bronze"))
    audit = AppendedTable(spark, str(tmp_path / "audit"))
    days = [date(2020, 1, 1) + timedelta(days=offset) for offset in range(300)]
    sparse_events = [make_lead("thin", 0, created_at=str(day)) for day in days]
    peak_day_events = [
        make_lead(str(i), 0, created_at=str(days[150])) for i in range(200)
    ]
    second_batch = [
        *sparse_events[::5],
        make_lead("late", 1, created_at=str(days[120])),
    ]
    deliver(
        "lead_events",
        bronze,
        lambda events_df: leads.ingest_leads(events_df, bronze, audit),
        sparse_events + peak_day_events,
        second_batch,
    )
    assert collect_sorted(audit.read(), "row_count") == [(1,), (500,)]
    assert (bronze.read().count(), len(bronze.read().inputFiles())) == (501, 5)
    assert len(bronze.read(through=0).inputFiles()) == 5
    pooled_df, unpooled_df, missing_day_df = (
        bronze.read([day]) for day in (days[120], days[150], date(2030, 1, 1))
    )
    assert (
        collect_sorted(pooled_df, "lead_id"),
        unpooled_df.count(),
        missing_day_df.count(),
    ) == ([("late",), ("thin",)], 201, 0)
    assert [
        len(df.inputFiles()) for df in (pooled_df, unpooled_df, missing_day_df)
    ] == [1, 1, 0]


def test_bursts_end_after_a_gap_of_more_than_a_day(spark, tmp_path, deliver):
    bursts = BurstTable(spark, str(tmp_path / "bursts"))
    first_batch = [
        make_lead("a", 0),
        make_lead("a", 0),
        make_lead("b", 0),
        make_lead("c", 24),
    ]
    second_batch = [
        make_lead("a", 24),
        make_lead("b", 24 + 1e-9),
        make_lead("a", 48),
        make_lead("a", 100),
    ]
    deliver(
        "lead_events",
        bursts,
        lambda events_df: leads.start_burst_stream(events_df, bursts),
        first_batch,
        second_batch,
    )
    assert collect_sorted(bursts.read(), "lead_id", "deliveries") == [
        ("a", 1),
        ("a", 4),
        ("b", 1),
        ("b", 1),
        ("c", 1),
    ]


def test_delivery_counts_include_late_arriving_events(spark, tmp_path, deliver):
    bursts = BurstTable(spark, str(tmp_path / "bursts"))
    first_batch = [
        make_lead("bridged", 0),
        make_lead("bridged", 40),
        make_lead("latest", 500),
    ]
    late_batch = [
        make_lead("bridged", 0, ingested_at="2026-03-08T08:00:00Z"),
        make_lead("alone", -100),
    ]
    late_batch += [
        make_lead("alone", 0, ingested_at=None),
        make_lead("alone", 0, ingested_at="soon"),
    ]
    deliver(
        "lead_events",
        bursts,
        lambda events_df: leads.start_burst_stream(events_df, bursts),
        first_batch,
        late_batch,
    )
    assert collect_sorted(
        bursts.read(), "lead_id", "first_ingested_at", "last_ingested_at", "deliveries"
    ) == [
        ("alone", hours_after_start(-100), hours_after_start(-100), 1),
        ("alone", None, None, 2),
        ("bridged", START, hours_after_start(40), 3),
        ("latest", hours_after_start(500), hours_after_start(500), 1),
    ]


def test_closed_bursts_are_finalized_and_not_reaggregated_on_read(
    spark, tmp_path, deliver
):
    bursts = BurstTable(spark, str(tmp_path / "bursts"))
    first_batch = [make_lead(str(i), hours) for i in range(500) for hours in (0, 20)]
    second_batch = [*(make_lead(str(i), 40) for i in range(500)), make_lead("open", 70)]
    deliver(
        "lead_events",
        bursts,
        lambda events_df: leads.start_burst_stream(events_df, bursts),
        first_batch,
        second_batch,
    )
    assert (
        collect_sorted(bursts.sealed.read(), "state", "deliveries")
        == [("final", 3)] * 500
    )
    assert collect_sorted(bursts.open_bursts(), "lead_id") == [("open",)]
    bursts.add(
        table(
            spark,
            BURST_SCHEMA,
            [
                (
                    "7",
                    datetime(2020, 1, 1),
                    "",
                    hours_after_start(50),
                    hours_after_start(50),
                    1,
                )
            ],
        ),
        2,
    )
    with measured(spark) as metrics:
        assert Counter(collect_sorted(bursts.read(), "deliveries")) == {
            (3,): 499,
            (4,): 1,
            (1,): 1,
        }
    assert metrics.shuffled_rows < 20


def test_bursts_are_unaffected_by_out_of_order_batches_and_failed_finalization(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    bursts = BurstTable(spark, str(tmp_path), seal_every=timedelta(hours=30))
    all_rows = []
    for batch_id, hours in enumerate([50, 60, 150, 20, 170, 300]):
        timestamps = [hours_after_start(hours - rng.randrange(70)) for _ in range(20)]
        all_rows += (
            batch := [
                (rng.choice("abcdefgh"), START, "", ts, ts, 1) for ts in timestamps
            ]
        )
        if batch_id == 2:
            with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
                patch.setattr(bursts.sealed, "add", lambda *args: 1 / 0)
                bursts.add(table(spark, BURST_SCHEMA, batch), batch_id)
            assert sum(row.deliveries for row in bursts.read().collect()) == len(
                all_rows
            )
        bursts.add(table(spark, BURST_SCHEMA, batch), batch_id)
    assert bursts.sealed.batches() == 3
    assert collect_sorted(bursts.read()) == collect_sorted(
        merge_bursts(table(spark, BURST_SCHEMA, all_rows), bursts.gap)
    )


def test_resolution_upserts_new_leads_and_better_matches(spark, tmp_path, deliver):
    accounts_df = stage_accounts(
        table(spark, "crm_accounts", [{"account": "Ash"}, {"account": "Birchwood"}])
    )
    target = leads.resolution_table(spark, str(tmp_path / "resolved"))
    first_batch = [
        make_lead("better", 0, company_name="Ash Co"),
        make_lead("same", 0),
        make_lead("worse", 0, company_name="Ash"),
    ]
    second_batch = [
        make_lead(lead_id, -5, company_name="Birchwood")
        for lead_id in ("better", "new", "worse")
    ] + [make_lead("same", 1)]
    deliver(
        "lead_events",
        target,
        lambda events_df: leads.start_resolution_stream(events_df, accounts_df, target),
        first_batch,
        second_batch,
    )
    upserted_rows = [("better", "Birchwood"), ("new", "Birchwood")]
    assert collect_sorted(target.read(), "lead_id", "account") == [
        *upserted_rows,
        ("same", None),
        ("worse", "Ash"),
    ]
    assert collect_sorted(
        spark.read.parquet(*target.current_folders())
    ) == collect_sorted(target.read())


def test_late_prompts_are_counted_in_their_event_time_minute(spark, tmp_path, deliver):
    target = counters.prompt_rate_table(spark, str(tmp_path / "rate"), per_minute=2)
    first_batch = [
        make_request(0),
        make_request(1),
        make_request(2, " "),
        make_request(864_000),
    ]
    second_batch = [make_request(59.999999), make_request(60)]
    deliver(
        "prompt_requests",
        target,
        lambda requests_df: counters.start_prompt_rate_stream(requests_df, target),
        first_batch,
        second_batch,
    )
    expected = [
        (START, 3, True),
        (START + timedelta(minutes=1), 1, False),
        (START + timedelta(days=10), 1, False),
    ]
    assert (
        collect_sorted(target.read(), "minute_start", "prompts", "over_limit")
        == expected
    )


def test_batches_are_compacted_across_restart_without_state_store(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(StreamTable, "FAN_IN", 4)
    rng = random.Random(0)
    expected = Counter()
    landing_dir = tmp_path / "landing"
    target = counters.prompt_rate_table(spark, str(tmp_path / "rate"))
    for batch_ids, expected_folder_count in (
        (range(11), 2 + 3),
        (range(11, 20), 1 + 1),
    ):
        for batch_id in batch_ids:
            minutes = [rng.randrange(6) for _ in range(5)]
            expected.update(START + timedelta(minutes=minute) for minute in minutes)
            write_landing_file(
                landing_dir,
                str(batch_id),
                [make_request(60 * minute) for minute in minutes],
            )
        query = counters.start_prompt_rate_stream(
            stream_feed(spark, str(landing_dir), "prompt_requests", files_per_batch=1),
            target,
        )
        query.awaitTermination()
        assert (query.lastProgress.batchId, len(target.current_folders())) == (
            batch_ids[-1],
            expected_folder_count,
        )
    assert dict(collect_sorted(target.read(), "minute_start", "prompts")) == expected
    assert "state" not in os.listdir(tmp_path / "rate" / "_progress")


def test_daily_credit_burn_accumulates_across_batches(spark, tmp_path, deliver):
    def make_query(credits, query_text="select 1"):
        return {
            "query_id": "q",
            "query_text": query_text,
            "start_time": START,
            "credits_used_compute": credits,
        }

    target = counters.daily_burn_table(spark, str(tmp_path / "burn"))
    first_batch = [make_query(100.0), make_query(-3.0)]
    second_batch = [make_query(0.5), make_query(9.0, None)]
    deliver(
        "query_history",
        target,
        lambda history_df: counters.start_daily_burn_stream(history_df, target),
        first_batch,
        second_batch,
    )
    assert collect_sorted(target.read()) == [
        ("unknown", date(2026, 3, 7), 3, 100.5, 0.0, 1.005, True)
    ]
