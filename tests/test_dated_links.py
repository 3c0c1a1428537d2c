"""Tests that as-of joins and replays over multiple dates cost little more than for one. All deals are synthetic."""

import math
from datetime import date, timedelta

from pyspark.sql import functions as F

from leadloom.funnel.models import FunnelModels
from leadloom.operators.asof import HOT_KEY_THRESHOLD, join_next_within
from leadloom.plans.backfill import replay_opportunities
from leadloom.plans.warehouse import Warehouse
from tests.support import (
    NO_BROADCAST_CONF,
    measured,
    settings,
    table,
    collect_sorted,
    write_raw_tables,
)


def day(offset: int) -> date:
    return date(2026, 1, 1) + timedelta(days=offset)


def test_events_of_non_hot_keys_are_not_replicated_across_date_buckets(spark):
    events_df = spark.range(3000, numPartitions=1).selectExpr(
        "id as key", "id as event", "date '2026-03-01' as held"
    )
    left_df = spark.range(10).selectExpr("id as key", "date '2026-01-01' as day")
    with settings(spark, NO_BROADCAST_CONF), measured(spark) as metrics:
        joined = collect_sorted(
            join_next_within(
                left_df, events_df, "key", F.col("day"), "held", 120, "event"
            ),
            "key",
            "event",
        )
    assert joined == [(key, key) for key in range(10)]
    assert metrics.shuffled_rows <= 3 * 3000 + 10


def test_hot_and_non_hot_keys_match_brute_force_search_per_scope(spark):
    event_counts = {"crowded": 2 * HOT_KEY_THRESHOLD, "ordinary": 14, None: 3}
    events = [
        (key, n % 2, day(n // 4 * 37 % 400), -n)
        for key, count in event_counts.items()
        for n in range(count)
    ]
    rows = [
        (key, scope, day(n))
        for key in (*event_counts, "absent")
        for scope in (0, 1, 2, None)
        for n in range(-45, 410, 3)
    ]

    def find_next_event(key, scope, start):
        candidates = [
            event[2:] for event in events if key and event[:2] == (key, scope)
        ]
        return min(
            (
                candidate
                for candidate in candidates
                if 0 <= (candidate[0] - start).days <= 40
            ),
            default=(None, None),
        )

    left_df = table(spark, "key string, scope int, day date", rows)
    right_df = table(spark, "key string, scope int, held date, event int", events)
    joined = collect_sorted(
        join_next_within(
            left_df, right_df, "key", F.col("day"), "held", 40, "event", ["scope"]
        )
    )
    assert len(joined) == len(rows) and set(joined) == {
        (*row, *find_next_event(*row)) for row in rows
    }


def test_deal_repeated_across_extracts_is_enriched_once(spark, tmp_path):
    deals = [
        {"opportunity_id": str(i), "account": "Acme", "close_value": "-0.0"}
        for i in range(500)
    ]
    extracts = [
        {**deal, "extract_date": day(week * 7)} for week in range(3) for deal in deals
    ]
    folder = write_raw_tables(
        tmp_path, crm_opportunities=deals[1:], crm_accounts=[("Acme", "Retail")]
    )
    warehouse = Warehouse(spark, f"{folder}/warehouse")
    models = FunnelModels.from_folder(spark, folder)
    with settings(spark, NO_BROADCAST_CONF), measured(spark) as metrics:
        history_df = replay_opportunities(
            warehouse, models, table(spark, "crm_opportunity_extracts", extracts)
        )
    assert metrics.shuffled_rows < 9 * len(deals)
    version_counts_df = history_df.groupBy("sector", "valid_from", "valid_to").count()
    assert collect_sorted(version_counts_df) == [
        ("retail", day(0), models.today, 1),
        ("retail", day(0), None, 499),
    ]
    assert math.copysign(1, history_df.first().close_value) == -1
