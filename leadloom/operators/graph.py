"""Graph traversals of unbounded depth over parent links and dependency edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.operators.combine import union_all
from leadloom.operators.ranking import asc_nulls_last, with_global_rank
from leadloom.session import materialize, new_scratch_path

WORD_BITS = 64
HOPS_PER_COMPACTION = 4


def find_roots(links: DataFrame) -> DataFrame:
    """Resolve each node's root: (node, parent) -> (node, root, depth, in_loop).

    Each parent must be null or an existing node. A path that enters a cycle is rooted at the cycle's minimum node.
    Path lengths double with every iteration, so a chain of n links takes about log2(n) joins.
    """
    paths, has_cycles = _run_pointer_doubling(links)
    output_cols = ["node", F.col("reached").alias("root"), F.col("depth").cast("int")]
    rooted = paths.filter("ended").select(*output_cols, F.lit(False).alias("in_loop"))
    if not has_cycles:
        return rooted
    # Only a cycle's minimum node is its own minimum ancestor. Removing its parent link breaks the cycle.
    cycle_paths, _ = _run_pointer_doubling(
        paths.filter("not ended").selectExpr(
            "node", "if(least_ahead = node, null, parent) as parent"
        )
    )
    return rooted.unionByName(
        cycle_paths.select(*output_cols, F.lit(True).alias("in_loop"))
    )


def _run_pointer_doubling(links: DataFrame) -> tuple[DataFrame, bool]:
    """Double each path until it reaches a root or covers a cycle; return the paths and whether any cycle exists.

    Once an iteration completes no path and lowers no minimum ancestor, every cycle has been fully traversed.
    """
    paths = links.selectExpr(
        "node",
        "parent",
        "coalesce(parent, node) as reached",
        "cast(parent is not null as bigint) as depth",
        "parent as least_ahead",
        "parent is null as ended",
    )
    while True:
        extended = (
            paths.filter("not ended")
            .alias("head")
            .join(paths.alias("tail"), F.expr("head.reached = tail.node"))
            .selectExpr(
                "head.node",
                "head.parent",
                "tail.reached",
                "head.depth + tail.depth as depth",
                "least(head.least_ahead, tail.least_ahead) as least_ahead",
                "tail.ended",
                "tail.ended or tail.least_ahead < head.least_ahead as progressed",
            )
        )
        paths = materialize(
            extended.unionByName(
                paths.filter("ended").withColumn("progressed", F.lit(False))
            )
        )
        active_count, progressed_count = paths.selectExpr(
            "count_if(not ended)", "count_if(progressed)"
        ).first()
        if not active_count or not progressed_count:
            return paths, active_count > 0


def compute_reachability(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute (origin, reached, max_hops) from start nodes (origin, nodes) at hop 1 and edges (node, target).

    Runs a multi-source breadth-first search, based on Then et al., "The More the Merrier" (VLDB 2014).
    Origins are packed into 64-bit masks, one bit each, and those with similar start nodes share a batch (`team`).
    A node reached by many origins is thus stored and expanded once per batch, not once per origin. Origins without
    start nodes are excluded.
    """
    origins = with_global_rank(
        start_nodes.filter("size(nodes) > 0"),
        [F.array_min("nodes"), *asc_nulls_last("origin")],
        "seat",
    )
    origins = origins.selectExpr(
        "origin",
        "nodes",
        f"seat div {WORD_BITS} as team",
        f"int(seat % {WORD_BITS}) as bit",
    )
    seeds = origins.selectExpr(
        "team", "explode(nodes) as node", "shiftleft(1L, bit) as fresh"
    )
    origin_stats = (
        _expand_frontiers(seeds, materialize(edges.distinct()))
        .groupBy("team", "fresh")
        .agg(F.count("*").alias("nodes"), F.max("hop").alias("hop"))
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(WORD_BITS - 1))))
        .filter("getbit(fresh, bit) = 1")
        .groupBy("team", "bit")
        .agg(F.sum("nodes").alias("reached"), F.max("hop").alias("max_hops"))
    )
    return origins.join(origin_stats, ["team", "bit"]).select(
        "origin", "reached", "max_hops"
    )


def _expand_frontiers(candidates: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (team, node, fresh, hop), where `fresh` is the bitmask of origins that first reach the node at that hop.

    Each hop writes only its frontier. Every few hops the frontiers are compacted into one table of visited nodes,
    which keeps only the batches that are still active.
    """
    spark, hop, visited_dfs = edges.sparkSession, 1, []
    scratch_path = new_scratch_path(spark, "frontiers")
    while True:
        seen_dfs = [
            df.selectExpr("team", "node", "0L as fresh", "fresh as seen")
            for df in visited_dfs
        ]
        grouped = union_all(
            [candidates.withColumn("seen", F.lit(0)), *seen_dfs]
        ).groupBy("team", "node")
        frontier = grouped.agg(
            F.expr("bit_or(fresh) & ~bit_or(bigint(seen)) as fresh")
        ).filter("fresh != 0")
        frontier.write.parquet(f"{scratch_path}/hop={hop}")
        frontier = spark.read.schema(frontier.schema).parquet(
            f"{scratch_path}/hop={hop}"
        )
        if frontier.isEmpty():
            return spark.read.parquet(scratch_path)
        visited_dfs.append(frontier)
        if len(visited_dfs) > HOPS_PER_COMPACTION:
            active_visits = union_all(visited_dfs).join(
                frontier.select("team").distinct(), "team", "left_semi"
            )
            visited_dfs = [
                materialize(
                    active_visits.groupBy("team", "node").agg(
                        F.bit_or("fresh").alias("fresh")
                    )
                )
            ]
        candidates = frontier.join(edges, "node").selectExpr(
            "team", "target as node", "fresh"
        )
        hop = hop + 1
