"""Tests that load and merge costs scale with the incoming batch, not the stored table. All leads are synthetic."""

import re
from datetime import date

import pytest

from leadloom.funnel.staging import stage_leads
from leadloom.operators.key_filter import bloom_split, bloom_anti_join
from leadloom.plans import bronze
from leadloom.plans.warehouse import Warehouse
from leadloom.sources.tables import HistoryTable
from tests.support import (
    NO_BROADCAST_CONF,
    write_landing_file,
    measured,
    get_executed_plan,
    settings,
    table,
    collect_sorted,
)
from tests.test_warehouse_jobs import NOW, make_lead


@pytest.mark.parametrize(
    "words, most_suspects", [(1 << 20, 1010), (256, 3000), (1, 50_000)]
)
def test_bloom_filter_has_no_false_negatives_and_anti_join_is_exact_at_any_size(
    spark, words, most_suspects
):
    id_ranges = (spark.range(50_000), spark.range(49_000, 51_000))
    stored_df, batch_df = (
        ids_df.selectExpr("id", "string(id % 7) as tag") for ids_df in id_ranges
    )
    candidate_count, excluded_count = (
        df.count() for df in bloom_split(stored_df, batch_df, ["id", "tag"], words)
    )
    assert (
        1000 <= candidate_count <= most_suspects
        and candidate_count + excluded_count == 50_000
    )
    assert collect_sorted(
        bloom_anti_join(batch_df, stored_df, ["id", "tag"], words), "id"
    ) == [(i,) for i in range(50_000, 51_000)]


def test_small_batch_is_parsed_once_and_shuffles_only_batch_keys(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    template_df = stage_leads(table(spark, "lead_events", [make_lead("0")])).drop(
        "lead_id"
    )
    warehouse.leads.write(
        spark.range(200_000)
        .selectExpr("string(id) lead_id")
        .join(template_df)
        .selectExpr("*", "1 load_run")
    )
    landing_dir = write_landing_file(
        tmp_path / "leads", "poll", [make_lead(str(i)) for i in range(199_950, 200_050)]
    )
    with settings(spark, NO_BROADCAST_CONF), measured(spark) as metrics:
        audit_df = bronze.load_leads(warehouse, landing_dir, NOW)
    assert metrics.shuffled_rows < 500 and metrics.scans("json") == 1
    assert collect_sorted(audit_df, "row_count") == [(50,)]
    inserted_df = warehouse.leads.read().filter("load_run = 2")
    assert collect_sorted(inserted_df, "lead_id") == [
        (str(i),) for i in range(200_000, 200_050)
    ]


def test_initial_load_writes_once_and_reload_does_not_shuffle_email_hashes(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    landing_dir = tmp_path / "leads"
    events = [make_lead(str(i), email=f"pat{i}@acme.example") for i in range(10_000)]
    with measured(spark) as initial_metrics:
        bronze.load_leads(warehouse, write_landing_file(landing_dir, "1", events), NOW)
    with settings(spark, NO_BROADCAST_CONF), measured(spark) as reload_metrics:
        bronze.load_leads(
            warehouse, write_landing_file(landing_dir, "2", 2 * [make_lead("new")]), NOW
        )
    assert initial_metrics.written_rows == len(events) + 1
    assert reload_metrics.shuffled_bytes < 64 * len(events)
    assert collect_sorted(
        warehouse.leads.read().filter("load_run = 2"), "lead_id"
    ) == 2 * [("new",)]


def test_merge_shuffles_only_snapshot_and_writes_one_file_per_bucket(spark, tmp_path):
    def make_snapshot(day):
        return spark.range(day, 1000 + day, numPartitions=5).selectExpr(
            "id", f"id < {100 * day} as watched"
        )

    HistoryTable(spark, str(tmp_path), "id", ["watched"], buckets=3).apply(
        make_snapshot(0), date(2026, 1, 1)
    )
    history = HistoryTable(spark, str(tmp_path), "id", ["watched"])
    plan = get_executed_plan(history.merge(make_snapshot(1), date(2026, 1, 2))[0])
    assert (
        re.findall(r"Exchange hashpartitioning\(id#\d+L, (\d+)", plan) == ["3"]
        and "Bucketed: true" in plan
    )
    with measured(spark) as metrics:
        for day in (1, 2):
            history.apply(make_snapshot(day), date(2026, 1, day + 1))
    assert metrics.shuffled_rows == 2000
    assert len(list(tmp_path.glob("write_number=20260103*/*/*=open/*.parquet"))) == 3

    HistoryTable(spark, str(tmp_path), "id", ["watched"], buckets=7).apply(
        make_snapshot(2), date(2026, 1, 4)
    )
    history.apply(make_snapshot(2), date(2026, 1, 5))
    assert len(list(tmp_path.glob("write_number=20260105*/*/*=open/*.parquet"))) == 7
    valid_to_counts_df = (
        history.read().selectExpr("day(valid_to) as day").groupBy("day").count()
    )
    assert collect_sorted(valid_to_counts_df) == [(2, 100), (3, 101), (None, 1000)]
    assert not spark.sql("show tables like 'leadloom_*'").count()
