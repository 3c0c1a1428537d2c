"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from leadloom.cost import queries as cost
from leadloom.funnel import queries as funnel
from leadloom.operators.asof import join_next_within
from leadloom.operators.combine import lookup
from leadloom.operators.ranking import first_per_key
from leadloom.session import checkpoint, new_scratch_path, get_shared_dir
from tests.support import get_executed_plan, settings

# Makes a few thousand rows behave like a table too large to broadcast.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def skewed(spark):
    columns = [
        "if(id % 3 = 0, 0, id) as key",
        "sha2(string(id), 512) as payload",
        "date '2026-01-01' as day",
    ]
    return spark.range(30_000, numPartitions=8).selectExpr(*columns)


def test_lookup_uses_skew_join_against_aggregate(spark, skewed):
    with settings(spark, LARGE_TABLE_CONF):
        joined_df = lookup(skewed, skewed.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_as_of_join_uses_skew_join_without_fan_out(spark, skewed):
    events_df = skewed.selectExpr(
        "key", "payload as event", "date_add(day, pmod(hash(payload), 100)) as held"
    )
    with settings(spark, LARGE_TABLE_CONF):
        joined_df = join_next_within(
            skewed, events_df, "key", F.col("day"), "held", 120, "event"
        )
        assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_first_per_key_prunes_before_the_shuffle(skewed):
    plan = get_executed_plan(first_per_key(skewed, ["key"], [F.asc("payload")]))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("query", [funnel.executive_overview, cost.peer_scan_hints])
def test_expensive_queries_use_only_equi_joins_and_no_python_udfs(
    spark, data_dir, query
):
    plan = get_executed_plan(query(spark, str(data_dir / "sf0.001")))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python|Pandas", plan)


@pytest.mark.parametrize(
    "query",
    [
        funnel.staged_leads,
        cost.query_cost_entries,
    ],
)
def test_row_wise_queries_do_not_shuffle(spark, data_dir, query):
    assert "Exchange" not in get_executed_plan(query(spark, str(data_dir / "sf0.001")))


def test_matching_scans_leads_once_for_names_and_once_for_rows(spark, data_dir):
    resolved_df = funnel.resolved_lead_accounts(spark, str(data_dir / "sf0.001"))
    resolved_df.collect()
    assert (
        get_executed_plan(resolved_df)
        .partition("== Initial Plan")[0]
        .count("FileScan parquet [lead_id")
        == 2
    )


def test_scan_uses_time_filter_pushdown_and_column_pruning(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(
            cost.cost_trend_forecast(spark, str(data_dir / "sf0.001"))
        )
    assert "GreaterThanOrEqual(start_time" in plan
    assert "bytes_scanned" not in plan


def test_intermediate_results_use_session_checkpoint_dir(spark):
    checkpoint_dir = Path(
        urlparse(
            spark.conf.get("spark.checkpoint.dir", None) or get_shared_dir(spark)
        ).path
    )
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert checkpoint(spark.range(3)).count() == 3
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert Path(urlparse(new_scratch_path(spark, "x")).path).parent == checkpoint_dir


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster"])
def test_cluster_session_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "x")


def test_local_session_sets_default_checkpoint_dir_once():
    dirs = []
    context = SimpleNamespace(
        master="local[2]",
        setCheckpointDir=dirs.append,
        getCheckpointDir=lambda: dirs[-1] if dirs else None,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert [get_shared_dir(session), get_shared_dir(session)] == 2 * dirs
