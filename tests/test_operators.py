"""Test the distributed operators against brute-force results on random data with a hot key and many ties."""

import random
import statistics
from collections import Counter
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from leadloom.operators.asof import join_next_within
from leadloom.operators.graph import find_roots, compute_reachability
from leadloom.operators.mentions import with_mentions
from leadloom.operators.quantiles import exact_median, exclusive_quartile
from leadloom.operators.ranking import with_global_rank
from leadloom.operators.rate_limit import rate_limit
from tests.support import settings, table, collect_sorted

KEYS = ["hot", "hot", "hot", "a", "b", "c", ""]
START = datetime(2026, 3, 8)


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def many_small_tasks(spark):
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, conf):
        yield


def test_global_rank_is_gapless_across_range_partitions(spark, rng, many_small_tasks):
    rows = [(rng.randrange(4), row_id) for row_id in range(500)]
    ranked_df = with_global_rank(
        table(spark, "score int, id int", rows), [F.desc("score"), F.asc("id")], "rank"
    )
    expected = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert collect_sorted(ranked_df, "rank", "score", "id") == [
        (rank, *row) for rank, row in enumerate(expected, 1)
    ]


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_median_is_exact_regardless_of_sketch_accuracy(spark, rng, accuracy):
    groups = {
        f"k{size}": [rng.choice([0.0, rng.random(), rng.random()]) for _ in range(size)]
        for size in (1, 2, 3, 4, 999, 3000)
    }
    groups["split"] = [0.0] * 500 + [9.0] * 500
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians_df = exact_median(
        table(spark, "key string, value double", rows),
        ["key"],
        "value",
        "median",
        accuracy,
    )
    assert dict(collect_sorted(medians_df)) == {
        key: statistics.median(values) for key, values in groups.items()
    }


def test_quartiles_use_the_exclusive_method(spark, rng):
    samples = [sorted(rng.random() for _ in range(size)) for size in range(4, 12)]
    values = F.col("values")
    df = table(spark, "values array<double>", [(sample,) for sample in samples])
    for sample, q1, q3 in collect_sorted(
        df, values, exclusive_quartile(values, 1), exclusive_quartile(values, 3)
    ):
        assert [q1, q3] == pytest.approx(statistics.quantiles(sample)[::2])


def test_as_of_join_matches_next_event_within_window(spark, rng):
    def generate_rows(count):
        dates = [
            None,
            *(date(1969, 10, 1) + timedelta(offset) for offset in range(300)),
        ]
        return [
            (row_id, rng.choice([*KEYS, None]), rng.choice(dates))
            for row_id in range(count)
        ]

    def find_expected_event(key, day):
        candidates = [
            (dt, event)
            for event, event_key, dt in events
            if key is not None and event_key == key and dt and day
        ]
        return min(
            ((dt, event) for dt, event in candidates if 0 <= (dt - day).days <= 9),
            default=(None, None),
        )[1]

    rows = generate_rows(900)
    events = generate_rows(200)
    left_df = table(spark, "id int, key string, day date", rows)
    right_df = table(spark, "event int, key string, held date", events)
    joined_df = join_next_within(
        left_df, right_df, "key", F.col("day"), "held", 9, "event"
    )
    assert collect_sorted(joined_df, "id", "event") == [
        (row_id, find_expected_event(key, day)) for row_id, key, day in rows
    ]


def test_rate_limit_counts_only_accepted_requests(spark, rng, many_small_tasks):
    times = [
        START
        + timedelta(seconds=rng.randrange(700), microseconds=rng.choice([0, 0, 1]))
        for _ in range(500)
    ]
    rows = [(i, rng.choice([*KEYS, f"rare{i % 9}"]), ts) for i, ts in enumerate(times)]
    rows += [
        (500 + i, "hot", START + timedelta(hours=1, seconds=60 * (i // 15)))
        for i in range(60)
    ]
    history, expected = [], []
    for request_id, key, ts in sorted(rows, key=lambda row: (row[2], row[0])):
        window = [
            accepted
            for prev_key, prev_ts, accepted in history
            if prev_key == key and ts - prev_ts <= timedelta(seconds=60)
        ]
        history.append((key, ts, sum(window) < 4))
        expected.append((request_id, len(window), sum(window), sum(window) < 4))
    result_df = rate_limit(
        table(spark, "id int, key string, at timestamp_ntz", rows),
        "key",
        "at",
        "id",
        4,
        60,
    )
    assert collect_sorted(
        result_df, "id", "requests_in_window", "accepted_in_window", "accepted"
    ) == sorted(expected)


def test_rate_limit_handles_continuous_sub_second_requests(spark):
    timestamp_expr = (
        "timestamp_ntz '2026-01-01' + make_dt_interval(0, 0, 0, id / 100) as at"
    )
    requests_df = spark.range(60_000).selectExpr(
        "id", "'script' as key", timestamp_expr
    )
    accepted_df = rate_limit(requests_df, "key", "at", "id", 10, 60).filter("accepted")
    assert collect_sorted(accepted_df, "id") == [
        (6001 * minute + offset,) for minute in range(10) for offset in range(10)
    ]


def test_find_roots_handles_long_chains_cycles_and_paths_into_cycles(spark, rng):
    names = [f"n{i:03}" for i in range(260)]
    rng.shuffle(names)
    parents = {name: rng.choice([None, *names[160:]]) for name in names[160:]}
    parents.update(zip(names[:70], [*names[1:70], None]))
    parents.update(zip(names[70:150], [*names[71:150], names[113]]))
    parents.update(
        zip(names[150:160], [*names[151:158], names[150], names[158], names[158]])
    )

    def find_expected_root(node):
        path = [node]
        while parents[path[-1]] and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        cycle_start = parents[path[-1]]
        root = min(path[path.index(cycle_start) :]) if cycle_start else path[-1]
        return node, root, path.index(root), cycle_start is not None

    roots_df = find_roots(table(spark, "node string, parent string", parents.items()))
    assert collect_sorted(roots_df) == [
        find_expected_root(node) for node in sorted(parents)
    ]


def test_reachability_handles_multiple_origin_groups(spark, rng):
    edges = [(rng.randrange(60), rng.randrange(70)) for _ in range(110)] + [
        (0, 0),
        (1, 2),
        (1, 2),
    ]
    seeds = [(origin, rng.sample(range(70), origin % 3)) for origin in range(220)]

    def compute_expected_reachability(origin, nodes):
        visited, frontier, hops = set(), set(nodes), 0
        while frontier:
            visited, hops = visited | frontier, hops + 1
            frontier = {target for node, target in edges if node in frontier} - visited
        return origin, len(visited), hops

    result_df = compute_reachability(
        table(spark, "origin int, nodes array<int>", seeds),
        table(spark, "node int, target int", edges),
    )
    assert collect_sorted(result_df) == [
        compute_expected_reachability(origin, nodes) for origin, nodes in seeds if nodes
    ]


def test_reachability_does_not_rewrite_converged_groups_on_each_hop(spark, monkeypatch):
    paths = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: paths.append(path) or original_write(self, path),
    )
    seeds_df = table(
        spark,
        "origin int, nodes array<int>",
        [(origin, [100 * origin]) for origin in range(3000)],
    )
    chain_df = table(
        spark, "node int, target int", [(node, node + 1) for node in range(11)]
    )
    assert collect_sorted(
        compute_reachability(seeds_df, chain_df).filter("reached > 1")
    ) == [(0, 12, 12)]
    assert sum(pq.read_table(path).num_rows for path in paths) < 2 * 3000 + 300


@pytest.mark.parametrize("more_names", [0, 5000])
def test_finds_mentions_with_small_and_large_name_lists(spark, more_names):
    names = [
        "Orvane",
        "Orvane Coast",
        "Élsmark",
        "orvane",
        "a.c",
        *(f"Office {n}" for n in range(more_names)),
    ]
    texts = [
        "ORVANE COAST and élsmark",
        "elsmark abc",
        "oé" * 30_000 + "orvane",
        "",
        "elsmark abc",
        "office 4999",
    ]
    texts_df = table(spark, "text string", zip(texts))
    names_df = table(spark, "name string", zip(names))
    actual = with_mentions(texts_df, "text", names_df, "found").collect()
    expected = [
        (text, *sorted(name for name in names if name.lower() in text.lower()))
        for text in texts
    ]
    assert Counter((row.text, *row.found) for row in actual) == Counter(expected)
